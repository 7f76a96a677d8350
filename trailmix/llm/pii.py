"""Personal data in texts, plain or disguised, with exact source positions.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
by fixed patterns. Disguised ones are found in a normalised copy of the text: a
transducer rewrites look-alike letters and digits, invisible characters, spelled
digits and "at"/"dot" disguises, and remembers which source characters each
rewritten piece came from. The same patterns then run over the copy, and what
they find is mapped back to the source.

Positions are code points, the end exclusive. Plain findings are never changed
by the second search; disguised ones equal to them or inside them are left out,
longer ones are listed beside them. Null and empty texts hold nothing. Every step is linear in the length of a text.
"""

from __future__ import annotations

import bisect
import itertools
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.llm.tables import table

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of everything the patterns match, kind by kind."""
    found = []
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            found.append((start, m.end(), 0))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), m.end(), 3))
    return found


#: Letters of other scripts that look like the Latin letter beside them.
LOOK_ALIKES = dict(
    zip(
        "АВЕКМНОРСТУХЅІЈаеорсухѕіјԁһԛԝӏ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧανορτυχι",
        "ABEKMHOPCTYXSIJaeopcyxsijdhqwl" "ABEZHIKMNOPTYXavoptuxi",
        strict=True,
    )
)
LOOK_ALIKES |= {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}  # full-width forms
LOOK_ALIKES |= {"\u3002": ".", "\u2024": ".", "\u2010": "-", "\u2011": "-", "\u2013": "-", "\ufe6b": "@", "\u00a0": " ", "\u202f": " "}
LOOK_ALIKES |= {c: str(unicodedata.decimal(c)) for c in map(chr, [*range(128, 0x10000), *range(0x1D7CE, 0x1D800)]) if c not in LOOK_ALIKES and unicodedata.decimal(c, None) is not None}
#: Characters that show nothing.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
REPEATS = {"double": 2, "triple": 3}

# The mathematical digits are the only ones beyond 16 bits; as a range they keep the search fast.
_ODD = re.compile("[" + re.escape("".join(c for c in LOOK_ALIKES if c < "\U00010000") + INVISIBLE) + "\U0001d7ce-\U0001d7ff]")
_FOLD = str.maketrans(LOOK_ALIKES | dict.fromkeys(INVISIBLE, ""))
_NUMBER = rf"(?:{'|'.join(DIGIT_WORDS)})"
# Cheap signs that a rewrite below can make an identifier: each must hold wherever one does.
_BESIDE_DIGITS = re.compile(rf"(?:[0-9]|\b{_NUMBER}\b)[ ().-]*+(?:(?:double|triple)\s++)?{_NUMBER}\b|\b{_NUMBER}\b[ ().-]*+[0-9]", re.I)
_AT_DOT_PLUS = re.compile(r"[\[({<]\s*+(?:at|dot|@|\.)\s*+[\])}>]|\sdot\s|\bplus\s", re.I)
_LETTER_IN_NUMBER = re.compile(r"[0-9][oli]+[0-9]", re.I)
_DISGUISES = re.compile(
    r"(?P<at>(?<!\s)\s*+[\[({<]\s*+(?:at|@)\s*+[\])}>]\s*+"
    r"|(?<!\s)\s++at\s++(?=[a-z0-9-]++\s*+[\[({<]?\s*+dot\b))"
    r"|(?P<dot>(?<!\s)\s*+[\[({<]\s*+(?:dot|\.)\s*+[\])}>]\s*+|(?<!\s)\s++dot\s++)"
    rf"|(?P<plus>\bplus\s++(?=[0-9]|{_NUMBER}\b))"
    rf"|\b(?:(?P<times>double|triple)\s++)?(?P<digit>{_NUMBER})\b"
    r"|(?P<letter>(?<=[0-9])[ol]++(?=[0-9])|(?<=[0-9])i++(?=[0-9]))",
    re.I,
)


class Rewritten:
    """A text with some pieces replaced, and the way back to the source."""

    def __init__(self, text: str, changes: list[tuple[int, int, str]]):
        parts, self.out, self.source = [], [0], [(0, 0)]
        done = size = 0
        for start, end, new in changes:
            parts += [text[done:start], new]
            size += start - done
            self.out += [size, size + len(new)]
            self.source += [(start, end), (end, end)]
            size += len(new)
            done = end
        self.text = "".join([*parts, text[done:]])

    def back(self, start: int, end: int) -> tuple[int, int]:
        """The source span of ``text[start:end]``, whole pieces included."""
        k = bisect.bisect_right(self.out, start) - 1
        low, high = self.source[k]
        first = low if high > low else low + start - self.out[k]
        k = bisect.bisect_left(self.out, end) - 1
        low, high = self.source[k]
        return first, high if high > low else low + end - self.out[k]


def _rewrite(m: re.Match) -> str:
    if m["at"]:
        return "@"
    if m["dot"]:
        return "."
    if m["plus"]:
        return "+"
    if m["letter"]:
        return "".join("0" if c in "oO" else "1" for c in m["letter"])
    return str(DIGIT_WORDS.index(m["digit"].lower())) * REPEATS.get((m["times"] or "").lower(), 1)


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Source spans found only in the normalised copy of the text."""
    odd = _ODD.search(text)
    first = Rewritten(text, [(m.start(), m.end(), m[0].translate(_FOLD)) for m in _ODD.finditer(text)] if odd else [])
    if not (odd or _AT_DOT_PLUS.search(first.text) or _BESIDE_DIGITS.search(first.text) or _LETTER_IN_NUMBER.search(first.text)):
        return []
    second = Rewritten(first.text, [(m.start(), m.end(), _rewrite(m)) for m in _DISGUISES.finditer(first.text)])
    return [(*first.back(*second.back(start, end)), kind) for start, end, kind in plain_spans(second.text)]


def find_identifiers(text: str | None) -> list[tuple[int, int, int, bool]]:
    """``(start, end, kind number, disguised)`` by start, then kind."""
    plain = plain_spans(text) if text else []
    added = disguised_spans(text) if text else []
    if added:
        taken = sorted((s, e) for s, e, _ in plain)
        tops = list(itertools.accumulate((e for _, e in taken), max))
        # Of the plain spans that start no later, the furthest end decides.
        inside = lambda s, e: (k := bisect.bisect_right(taken, s, key=lambda x: x[0])) and tops[k - 1] >= e
        added = [x for x in added if not inside(x[0], x[1])]
    return sorted([(*x, False) for x in plain] + [(*x, True) for x in added], key=lambda x: (x[0], x[2], x[1]))


def _mask(text: str | None) -> str | None:
    if not text:
        return text
    parts, done = [], 0
    for start, end, kind, _ in find_identifiers(text):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def with_identifiers(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``identifiers``: an array of ``kind, start, end, disguised``."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    @F.arrow_udf("array<struct<kind string, start long, end long, disguised boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = (find_identifiers(t.as_py()) for t in texts)
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, e, k, d in r] for r in rows], kind)

    return docs.withColumn("identifiers", find(F.col(text_col).cast("string")))


def masked(text: str):
    """The text column with each identifier replaced by its kind in angle brackets."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([_mask(t.as_py()) for t in texts], pa.string())

    return mask(F.col(text).cast("string"))


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents: counts of plain findings per kind, a digest
    of their spans, all spans, and how many of them were disguised."""
    found = with_identifiers(table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("identifiers")
    plain = F.filter(spans, lambda x: ~x["disguised"])
    listed = lambda a: F.array_join(F.transform(a, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        (F.size(spans) - F.size(plain)).cast("long").alias("n_disguised"),
    )
