"""Secrets in texts: known forms by fixed patterns, unknown ones by their randomness.

Keys and passwords are drawn at random, words are not. Every run of 16 or more
letters, digits and base-64 marks is tested in the smallest encoding that holds it, or
its pieces between marks where one of them is better evidence than the whole run:

- it must look random: the chi-squared test of equal symbol counts, the runs test about
  the middle of the alphabet and the serial correlation of neighbours all let it pass;
- it must not look like ordinary text: its chance under the pairs of neighbouring
  characters of the whole corpus is compared with its chance under random draws. This
  ratio is evidence that grows with the length, and by Markov's inequality it exceeds x
  for no more than one in x ordinary strings, however long they are. The e-value
  procedure of Benjamini and Hochberg's kind turns it into a limit that keeps false
  finds below ``FALSE_SHARE`` of all finds, over all strings tested.

Digits alone are numbers and never count as random. Positions are code points, the end
exclusive. Findings of the patterns always stay; random strings equal to one or inside
one are left out. Null and empty texts hold nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.llm.tables import BLOCKS, added_up, blocks_of, table

KINDS = ("assign", "access", "hex", "random")

#: The largest share of false finds among the random strings reported.
FALSE_SHARE = 0.01
#: The share of truly random strings that the three tests together may lose.
LOST_SHARE = 0.001
#: Shorter strings carry too little evidence.
SHORTEST = 16

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{SHORTEST},}}")
_PIECE = re.compile(rf"(?<![A-Za-z0-9])[A-Za-z0-9]{{{SHORTEST},}}")

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Alphabets of usual encodings in their own order, smallest first.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    _LOWER,
    _UPPER,
    _UPPER + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _UPPER + _LOWER,
    _UPPER + _LOWER + _DIGITS,
    _UPPER + _LOWER + _DIGITS + "+/",
    _UPPER + _LOWER + _DIGITS + "-_",
)
_SETS = [frozenset(a) for a in ENCODINGS]
_PLACES = [np.array([max(a.find(chr(b)), 0) for b in range(128)]) for a in ENCODINGS]

#: Symbols of the pair counts: every character of a run has its own, all others share 0.
_SYMBOLS = 1 + len(_UPPER + _LOWER + _DIGITS + "+/-_")
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[[ord(c) for c in _UPPER + _LOWER + _DIGITS + "+/-_"]] = np.arange(1, _SYMBOLS)


class Ordinary(NamedTuple):
    """What tells random strings from the ordinary text of a corpus."""

    #: Natural logarithm of the chance of each symbol after each other one.
    log_chance: np.ndarray
    #: The least evidence (decimal logarithm) of a find.
    least: float


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of everything the patterns match, kind by kind."""
    low = text.lower()
    found = []
    if any(w in low for w in _ASSIGN_WORDS):
        found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def looks_random(places: np.ndarray, size: int) -> bool:
    """Whether none of the three tests rejects that symbols, given by their places in an
    alphabet of ``size``, were drawn at random."""
    n = len(places)
    counts = np.bincount(places, minlength=size)
    chi = float(size / n * (counts @ counts) - n)
    free = size - 1
    # The cube root of a chi-squared value is nearly normal (Wilson and Hilferty).
    least = _two_sided(((max(chi, 0.0) / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    high = places >= size / 2
    above = int(high.sum())
    if above in (0, n):
        return False
    mean = 2 * above * (n - above) / n + 1
    runs = 1 + int((high[1:] != high[:-1]).sum())
    spread = math.sqrt((mean - 1) * (mean - 2) / (n - 1)) if mean > 2 else 1.0
    least = min(least, _two_sided(max(abs(runs - mean) - 0.5, 0) / spread))
    away = places - places.mean()
    serial = float(away[1:] @ away[:-1] / (away @ away))
    least = min(least, _two_sided((serial + 1 / n) * math.sqrt(n)))
    return least >= LOST_SHARE / 3


def evidence(s: str, log_chance: np.ndarray) -> float | None:
    """Decimal logarithm of how much likelier ``s`` is as a random string than as
    ordinary text; null for strings that fail a test, and for numbers."""
    if s.isdigit():
        return None
    letters = set(s)
    which = next((k for k, a in enumerate(_SETS) if letters <= a), None)
    if which is None:  # it mixes the marks of two encodings
        return None
    raw = np.frombuffer(s.encode(), np.uint8)
    size = len(ENCODINGS[which])
    if not looks_random(_PLACES[which][raw], size):
        return None
    symbols = _SYMBOL[raw]
    ordinary = log_chance[0, symbols[0]] + log_chance[symbols[:-1], symbols[1:]].sum()
    # One of so many encodings was picked to fit the string.
    return float(-len(s) * math.log(size) - math.log(len(ENCODINGS)) - ordinary) / math.log(10)


def tested_strings(text: str, log_chance: np.ndarray) -> Iterator[tuple[int, int, float | None]]:
    """``(start, end, evidence)`` of each string tested: a run, or its pieces between
    marks where one of them says more alone."""
    for m in _RUN.finditer(text):
        whole = evidence(m[0], log_chance)
        pieces = [(m.start() + p.start(), m.start() + p.end(), evidence(p[0], log_chance)) for p in _PIECE.finditer(m[0]) if len(p[0]) < len(m[0])]
        if any(x is not None and (whole is None or x > whole) for _, _, x in pieces):
            yield from pieces
        else:
            yield m.start(), m.end(), whole


def find_secrets(text: str | None, ordinary: Ordinary) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` by start, then kind."""
    if not text:
        return []
    known = pattern_spans(text)
    drawn = [(s, e, 3) for s, e, x in tested_strings(text, ordinary.log_chance) if x is not None and x >= ordinary.least]
    if drawn and known:
        ends, top, order = [], 0, sorted(known)
        for _, e, _ in order:
            top = max(top, e)
            ends.append(top)
        at = np.searchsorted([s for s, _, _ in order], [s for s, _, _ in drawn], "right")
        drawn = [x for x, k in zip(drawn, at.tolist(), strict=True) if not k or ends[k - 1] < x[1]]
    return sorted(known + drawn, key=lambda x: (x[0], x[2]))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SYMBOLS * _SYMBOLS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            raw = np.frombuffer(b" " + (text.as_py() or "").encode() + b" ", np.uint8)
            for at in range(0, len(raw) - 1, 1 << 20):
                symbols = _SYMBOL[raw[at : at + (1 << 20) + 1]]
                total += np.bincount(symbols[:-1] * _SYMBOLS + symbols[1:], minlength=len(total))
    yield blocks_of(total)


def learn_ordinary(docs: DataFrame, text_col: str = "text") -> Ordinary:
    """Pair counts over all texts, and the limit that keeps false finds rare in them.

    Only these counts and one histogram of evidence reach the driver; both have a fixed size.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counts = added_up(texts.mapInArrow(_pair_counts, BLOCKS), np.int64)
    pairs = (counts if len(counts) else np.zeros(_SYMBOLS * _SYMBOLS)).reshape(_SYMBOLS, _SYMBOLS) + 1.0
    log_chance = np.log(pairs / pairs.sum(axis=1, keepdims=True))

    def tenths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for t in batch.column(0) for _, _, x in tested_strings(t.as_py() or "", log_chance)]
            bins = [0 if x is None else min(max(math.floor(10 * x), 0), 10_000) for x in found]
            kinds, n = np.unique(np.array(bins, np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"bin": kinds, "n": n.astype(np.int64)})

    bins = texts.mapInArrow(tenths, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect()
    tested = sum(r["n"] for r in bins)
    least, found = math.inf, 0
    for b, n in sorted(((r["bin"], r["n"]) for r in bins), reverse=True):
        found += n
        needed = math.log10(tested / (FALSE_SHARE * found))
        if b / 10 >= needed > 0:
            least = needed
    return Ordinary(log_chance, least)


def with_secrets(docs: DataFrame, ordinary: Ordinary, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with a column ``name``: an array of ``kind, start, end``. A column of that
    name must not exist yet."""
    if name.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the documents already have a column {name}")
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in find_secrets(t.as_py(), ordinary)] for t in texts], span)

    return docs.select("*", find(F.col(text_col).cast("string")).alias(name))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts per known form, a digest of their spans, all
    spans, and how many were found by their randomness alone."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = with_secrets(docs, learn_ordinary(docs))
    spans = F.col("secrets")
    known = F.filter(spans, lambda x: x["kind"] != KINDS[3])
    listed = lambda a: F.array_join(F.transform(a, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(spans).alias("spans"), number(KINDS[3]))
