"""Set phrases against direct counts in plain Python."""

import random
import re
from collections import Counter

import pyarrow as pa

from trailmix.llm import phrases as ph


def counted(rows, longest=4):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    f[lang, *words[i : i + k]] += 1
    return f, n


def expected(rows, least, first):
    f, n = counted(rows)
    cands = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = {}
    for (lang, *w), a in cands.items():
        inside = lambda q: q[0] == lang and len(q) - 1 > len(w) and any(list(q[i : i + len(w)]) == w for i in range(1, len(q) - len(w) + 1))
        if any(inside(q) and 100 * b >= 80 * a for q, b in cands.items()):
            continue
        cuts = [(2_000_000 * a // (f[lang, *w[:k]] + f[lang, *w[k:]]), k, f[lang, *w[:k]], f[lang, *w[k:]]) for k in range(1, len(w))]
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), left, right))
    return [
        (lang, rank + 1, p.decode(), -a, left, right, n[lang], -s)
        for lang in sorted(out) for rank, (s, a, p, left, right) in enumerate(sorted(out[lang])[:first])
    ]


def made_texts(seed, n):
    r = random.Random(seed)
    words = ["New", "york", "city", "the", "THE", "of", "and", "é", "États", "unis", "a", "b-c", "x" * 20, "x" * 19 + "y"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ", "; "]
    rows = []
    for _ in range(n):
        text = "".join(r.choice(words[: r.choice([4, 14])]) + r.choice(gaps) for _ in range(r.randint(0, 30)))
        rows.append((r.choice(["en", "en", "fr", None, "und"]), text + r.choice(["", "new york city of", "the new york city"])))
    return [*rows, ("en", None), (None, ""), ("de", " ")]


def mined(spark, rows, **kw):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    return sorted(map(tuple, ph.collocations(docs, **kw).collect()))


def test_same_as_direct_counts(spark):
    rows = made_texts(1, 700)
    got = mined(spark, rows, least=12)
    assert got == expected(rows, 12, 2000) and len(got) > 100
    assert mined(spark, rows, least=12, first=7) == expected(rows, 12, 7)


def test_cut_stripes_and_full_tables_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(ph, "COMMON", 1 << 20)  # every beginning is common
    monkeypatch.setattr(ph, "FILTER", 8)  # most bits are set
    monkeypatch.setattr(ph, "HELD", 50)  # tasks pass stripes on all the time
    rows = made_texts(2, 300)
    assert mined(spark, rows, least=8) == expected(rows, 8, 2000)


def test_nothing_to_find(spark):
    assert mined(spark, []) == []
    assert mined(spark, [("en", None), (None, "one two three")]) == []


def test_merging_is_elementwise():
    t = pa.Table.from_pydict({
        "key": [5, 2, 5], "lang": ["a", "b", "a"], "start": [[1], [2], [1]], "next": [[9, 7], [7], [7, 7, 8]], "n": [[1, 2], [3], [4, 5, 6]],
    }, schema=ph._STRIPES)
    got = ph.merged(t).to_pylist()
    assert [(r["key"], r["start"], dict(zip(r["next"], r["n"], strict=True))) for r in got] == [(2, [2], {7: 3}), (5, [1], {7: 11, 8: 6, 9: 1})]


def test_counts_beyond_64_bit_products(spark, monkeypatch):
    big = 3 * 10**13  # times two million passes 64 bits
    words = spark.createDataFrame([(1, "en", "a", big), (2, "en", "b", big + 7), (9, "en", None, 10**15)], "id long, lang string, word string, n long")
    counts = spark.createDataFrame([("en", [1], big), ("en", [2], big + 7), ("en", [1, 2], big - 1)], "lang string, phrase array<long>, n long")
    monkeypatch.setattr(ph, "frequent_phrases", lambda *_: (words, counts))
    row = ph.collocations(None).first()
    assert tuple(row) == ("en", 1, "a b", big - 1, big, big + 7, 10**15, 2_000_000 * (big - 1) // (2 * big + 7))
