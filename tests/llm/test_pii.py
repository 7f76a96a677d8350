"""Identifiers against plain regular expressions, and disguised ones against
their known places. All names, numbers and addresses are made up for the tests."""

import random
import re
import time

import pytest

from trailmix.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(m.start(), m.end(), 0) for m in EMAIL.finditer(text)]
    out += [(m.start(), m.end(), 1) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        d = [int(c) for c in digits(m)][::-1]
        if 14 <= len(d) <= 19 and (sum(d[::2]) + sum(x * 2 - 9 * (x > 4) for x in d[1::2])) % 10 == 0:
            out.append((m.start(), m.end(), 2))
    return out + [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]


def test_plain_spans_equal_the_patterns():
    r = random.Random(1)
    for _ in range(30000):
        text = "".join(r.choice(["a", "b", "@", ".", "-", "1", "0", "9", "+", " ", "(", "4111 1111 1111 1111", "a@b.c", "1.2.3.4", "é", "_"]) for _ in range(r.randint(0, 14)))
        assert pii.plain_spans(text) == expected(text), text


@pytest.mark.parametrize(
    "text",
    [
        "write to [email:ann (at) example (dot) com] today",
        "write to [email:ann.lee at example dot co dot uk] now",
        "é [email:аnn@exаmple.com] ü",
        "é [email:ann\u200b@example.com]",
        "call [phone:plus one five five five double one two three four five six] soon",
        "[card:four one one one one one one one one one one one one one one one]!",
        "host [ip:10 dot 0 dot 0 dot 1] and [ip:１０.0.0.7]",
        "[card:4O12 8888 8888 1881]",
        "[email:BOB[AT]EXAMPLE.COM] or [email:x@y.org]",
        "call [phone:plus 44 20 7946 0958] now",
        "pay [card:4111 1111 1111 111 one] now",
        "host [ip:10.0.0.one] is up",
    ],
)
def test_disguised_identifiers_keep_their_places(text):
    want, plain = [], ""
    for part in re.split(r"(\[(?:email|ip|card|phone):.*?\](?=[ !]|$))", text):
        m = re.fullmatch(r"\[(email|ip|card|phone):(.*)\]", part)
        if m:
            want.append((len(plain), len(plain) + len(m[2]), m[1]))
        plain += m[2] if m else part
    assert [(s, e, pii.KINDS[k]) for s, e, k, _ in pii.find_identifiers(plain)] == want


@pytest.mark.parametrize(
    ("whole", "plain"),
    [("аnn@example.com", "nn@example.com"), ("john dot smith@example.com", "smith@example.com"), ("bob@mail.example (dot) com", "bob@mail.example")],
)
def test_disguised_identifiers_around_plain_ones_are_kept(whole, plain):
    text = f"Ask [{whole}] or x@y.org"
    at, inner = text.index(whole), text.index(plain)
    own = len(text) - len("x@y.org")
    want = {(at, at + len(whole), 0, True), (inner, inner + len(plain), 0, False), (own, len(text), 0, False)}
    found = pii.find_identifiers(text)
    assert set(found) == want and len(found) == 3
    assert pii._mask(text) == "Ask [<email>] or <email>"


def test_disguises_do_not_depend_on_the_text_around_them():
    r = random.Random(3)
    pieces = ["ann", "x.org", "example", " dot ", " at ", "(at)", "[     dot ]", "@", ".", " ", " ", "-", "(", ")", "+", "plus ", "one", "Seven", "double ", "10", "4111 1111 1111 11", "555 0100", "2O7", "3i", "5L", "7"]
    seen = 0
    for _ in range(100_000):
        text = "".join(r.choices(pieces, k=r.randint(2, 9)))
        found = pii.find_identifiers(text)
        assert found == pii.find_identifiers(text + "\n,\u00a0"), text
        seen += sum(x[3] for x in found)
    assert seen > 1000


def test_ordinary_text_has_nothing():
    for text in ["We met at noon. One dot is enough", "at one of two places, three dots", "Seven at ten", "a@b", "1.2.3", "", None]:
        assert pii.find_identifiers(text) == []


def test_very_long_runs_take_linear_time():
    start = time.process_time()
    for piece in ("a", " ", "1", "@", "a@", "1.", "+1 ", "(", "one ", "o1", "dot "):
        pii.find_identifiers(piece * 100_000)
    assert time.process_time() - start < 30


def test_columns_and_masks(spark):
    rows = [(1, "x a@b.io, +1 (555) 010-9999", "k"), (2, None, "k"), (None, "", "k"), (2, None, "k")]
    df = pii.with_identifiers(spark.createDataFrame(rows, "doc_id long, text string, kind string"))
    got = df.withColumn("clean", pii.masked("text")).orderBy("doc_id").collect()
    assert [x.clean for x in got] == ["", "x <email>, <phone>", None, None]
    assert [len(x.identifiers) for x in got] == [0, 2, 0, 0]
    assert df.limit(0).collect() == []


def test_documents_with_odd_rows(spark, tmp_path):
    rows = [(1, "ann@example.com and +1 555 555 1234", "x"), (None, None, "x"), (2, "", "x"), (2, "bob at example dot org", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    got = pii.document_identifiers(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_email, r.n_phone, r.spans, r.n_disguised) for r in got) == [
        ("1", 1, 1, "email:0:15,phone:20:35", 0), ("2", 0, 0, "", 0), ("2", 0, 0, "email:0:22", 1), ("None", 0, 0, "", 0),
    ]
