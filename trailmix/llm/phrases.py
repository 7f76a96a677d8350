"""Set phrases of a corpus: word sequences that occur together far more than apart.

Counts follow the stripes pattern. Each beginning of a phrase keys one associative
counter of the words that follow it (a stripe); stripes of the same beginning are merged
element by element, first within a task, then across tasks. A merged stripe says at once
how often each extension occurs, and how much of a shorter phrase its best extension takes up.

Phrases grow a word at a time. A phrase can only be frequent if both phrases that it
holds without its last or first word are, so the next round counts only those. Which ones
are frequent is looked up in a table of bits of fixed size: an entry too many costs time,
never a result. Beginnings with a large share of all words have their stripes cut into
parts by the following word, so no task holds a whole one.

Texts are cut into pieces at sentence marks and line breaks, and pieces into words at
spaces and tabs; A-Z count as a-z. Each language is counted apart, null as ``und``. Null
and empty texts hold no words. Rows may repeat and count each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmix.llm.tables import stored, table
from trailmix.llm.words import _STEP, SLICE_BYTES, _hash, mix

#: Bits of the table of frequent phrases, as a power of two (16 MB).
FILTER = 27
#: A beginning with more than one in so many words of the corpus has its stripe cut into ``PARTS``.
COMMON, PARTS = 1024, 64
#: Entries that a task merges before it passes its stripes on.
HELD = 1 << 19
#: Phrases of a language are ranked in so many groups before the best of each are ranked together.
GROUPS = 256

#: 1 between words, 2 between pieces.
_GAPS = np.zeros(256, np.uint8)
_GAPS[[9, 32]] = 1
_GAPS[[*range(10, 14), *b".,;:!?"]] = 2

_STRIPES = pa.schema([("key", pa.int64()), ("lang", pa.string()), ("start", pa.list_(pa.int64())), ("next", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])
#: Between tasks a stripe travels as the numbers of ``start``, ``next`` and ``n`` in a row.
_PACKED = "key long, lang string, stripe binary"


class Words(NamedTuple):
    """The words of some texts: their ids (one per language and spelling), the piece and
    the language each is in, and the bytes they stand in."""

    ids: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    langs: list[str]
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Words of ``lang, text`` rows, some texts at a time."""
    for batch in batches:
        held, size = [], 0
        rows = zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
        for k, (lang, text) in enumerate(rows):
            raw = (text.as_py() or "").encode()
            held.append(("und" if lang is None else lang, raw))
            size += len(raw)
            if size >= SLICE_BYTES or k == batch.num_rows - 1:
                yield _cut(held)
                held, size = [], 0


def _cut(texts: list[tuple[str, bytes]]) -> Words:
    # A line break after each text ends its last piece.
    data = np.frombuffer(b"".join(t + b"\n" for _, t in texts).lower() + bytes(8), np.uint8)
    gaps = _GAPS[data[:-8]]
    word = np.concatenate([[False], gaps == 0])
    start, end = np.flatnonzero(word[1:] & ~word[:-1]), np.flatnonzero(word[:-1] & ~word[1:])
    langs = list(dict.fromkeys(lang for lang, _ in texts))
    place = {lang: k for k, lang in enumerate(langs)}
    row = np.searchsorted(np.cumsum([len(t) + 1 for _, t in texts]), start, "right")
    lang = np.array([place[x] for x, _ in texts])[row]
    seeds = np.array([_seed(x) for x in langs], np.uint64)
    ids = mix(_hash(data, start, end - start) * _STEP + seeds[lang]) if len(start) else np.zeros(0, np.uint64)
    return Words(ids, np.cumsum(gaps == 2)[start], lang, langs, start, end, data)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, lang, word, n``; the row without a word counts all words of its language."""
    counts: dict[int, list] = {}

    def rows() -> pa.RecordBatch:
        lang, word, n = zip(*counts.values()) if counts else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(lang, pa.string()), pa.array(word, pa.string()), pa.array(n, pa.int64())], names=["id", "lang", "word", "n"])

    for w in words_of(batches):
        for k, n in enumerate(np.bincount(w.lang, minlength=len(w.langs)).tolist()):
            counts.setdefault(_seed(w.langs[k]) - 2**63, [w.langs[k], None, 0])[2] += n
        ids, at, n = np.unique(w.ids, return_index=True, return_counts=True)
        raw = w.data.tobytes()
        for i, s, e, lang, m in zip(ids.view(np.int64).tolist(), w.start[at].tolist(), w.end[at].tolist(), w.lang[at].tolist(), n.tolist(), strict=True):
            if i in counts:
                counts[i][2] += m
            else:
                counts[i] = [w.langs[lang], raw[s:e].decode(), m]
        if len(counts) > HELD:
            yield rows()
            counts.clear()
    yield rows()


def _phrase(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; for one word its id."""
    n = max(len(ids) - size + 1, 0)
    out = ids[:n]
    for k in range(1, size):
        out = mix(out * _STEP + ids[k : k + n])
    return out


def merged(stripes: pa.Table) -> pa.Table:
    """One stripe per key, in order of keys: counts of the same next word are added up."""
    keys, nexts, counts = (stripes.column(c).combine_chunks() for c in ("key", "next", "n"))
    own = np.repeat(keys.to_numpy(), np.diff(nexts.offsets.to_numpy()))
    follow, n = nexts.flatten().to_numpy(), counts.flatten().to_numpy()
    order = np.lexsort((follow, own))
    own, follow, n = own[order], follow[order], n[order]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (follow[1:] != follow[:-1])])[: len(own)])
    own, follow, n = own[new], follow[new], np.add.reduceat(n, new) if len(new) else n
    key, first = np.unique(keys.to_numpy(), return_index=True)
    offsets = pa.array(np.append(np.searchsorted(own, key), len(own)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (follow, n)]
    kept = stripes.select(["lang", "start"]).take(pa.array(first))
    return pa.Table.from_arrays([pa.array(key), *kept.columns, *lists], schema=_STRIPES)


def _packed(stripes: pa.Table) -> Iterator[pa.RecordBatch]:
    start, follow, n = (stripes.column(c).combine_chunks() for c in ("start", "next", "n"))
    size, many = np.diff(start.offsets.to_numpy()), np.diff(follow.offsets.to_numpy())
    ends = np.cumsum(size + 2 * many)
    out = np.empty(ends[-1] if len(ends) else 0, np.int64)
    at = ends - size - 2 * many
    for lengths, values in ((size, start), (many, follow), (many, n)):
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out[np.repeat(at, lengths) + within] = values.flatten().to_numpy()
        at = at + lengths
    offsets = np.concatenate([[0], 8 * ends]).astype(np.int32)
    stripe = pa.Array.from_buffers(pa.binary(), stripes.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    yield from pa.table({"key": stripes.column("key"), "lang": stripes.column("lang"), "stripe": stripe}).to_batches(4096)


def _unpacked(batch: pa.RecordBatch, size: int) -> pa.Table:
    """Stripes whose beginnings have ``size`` words."""
    raw = batch.column("stripe").to_pylist()
    numbers = np.frombuffer(b"".join(raw), np.int64)
    many = (np.array([len(r) for r in raw], np.int64) // 8 - size) // 2
    at = np.cumsum(size + 2 * many) - size - 2 * many
    lists = []
    for lengths in (np.full(len(raw), size), many, many):
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        lists.append(pa.ListArray.from_arrays(offsets, pa.array(numbers[np.repeat(at, lengths) + within])))
        at = at + lengths
    return pa.Table.from_arrays([batch.column("key"), batch.column("lang"), *lists], schema=_STRIPES)


def _entries(t: pa.Table) -> int:
    return sum(len(c.flatten()) for c in t.column("next").chunks)


def _stripes(size: int, bits, common):
    """Stripes of all phrases of ``size`` words whose shorter phrases are frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for w in words_of(batches):
            part = _phrase(w.ids, size - 1)
            frequent = (bits.value[(part & np.uint64((1 << FILTER) - 1)) >> np.uint64(6)] >> (part & np.uint64(63))) & np.uint64(1) == 1
            n = max(len(w.ids) - size + 1, 0)
            at = np.flatnonzero(frequent[:n] & frequent[1 : n + 1] & (w.piece[:n] == w.piece[size - 1 :][:n]))
            if not len(at):
                continue
            key, follow = part[at], w.ids[at + size - 1]
            cut = np.isin(key, common)
            key = np.where(cut, mix(key + follow % np.uint64(PARTS) + np.uint64(1)), key)
            order = np.argsort(key, kind="stable")
            at, key, follow = at[order], key[order], follow[order]
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            offsets = pa.array(np.append(first, len(key)), pa.int32())
            starts = np.stack([w.ids[at[first] + k] for k in range(size - 1)], axis=1).view(np.int64)
            held.append(merged(pa.Table.from_arrays([
                pa.array(key[first].view(np.int64)), pa.array(w.langs).take(pa.array(w.lang[at[first]])),
                pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * (size - 1), pa.int32()), pa.array(starts.ravel())),
                pa.ListArray.from_arrays(offsets, pa.array(follow.view(np.int64))), pa.ListArray.from_arrays(offsets, pa.array(np.ones(len(key), np.int64))),
            ], schema=_STRIPES)))
            entries += _entries(held[-1])
            if entries > HELD:
                held = [merged(pa.concat_tables(held))]
                entries = _entries(held[0])
                if entries > HELD // 2:
                    yield from _packed(held[0])
                    held, entries = [], 0
        if held:
            yield from _packed(merged(pa.concat_tables(held)))

    return run


def _frequent(least: int, size: int):
    """``lang, phrase, n`` of ``size`` words from stripes that arrive in order of their keys."""

    def found(t: pa.Table) -> pa.RecordBatch:
        nexts = t.column("next").combine_chunks()
        row = np.repeat(np.arange(t.num_rows), np.diff(nexts.offsets.to_numpy()))
        n = t.column("n").combine_chunks().flatten().to_numpy()
        some = np.flatnonzero(n >= least)
        starts = t.column("start").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)[row[some]] if t.num_rows else np.zeros((0, 1), np.int64)
        phrases = np.column_stack([starts, nexts.flatten().to_numpy()[some]])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * phrases.shape[1], pa.int32()), pa.array(phrases.ravel()))
        return pa.RecordBatch.from_arrays([t.column("lang").combine_chunks().take(pa.array(row[some])), lists, pa.array(n[some])], names=["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = _STRIPES.empty_table()
        for batch in batches:
            t = merged(pa.concat_tables([last, _unpacked(batch, size - 1)]))
            # The last key may go on in the next batch.
            last = t.slice(max(t.num_rows - 1, 0)).take(pa.array(range(min(t.num_rows, 1))))
            yield found(t.slice(0, max(t.num_rows - 1, 0)).combine_chunks())
        yield found(last)

    return run


def _bits(hashes: DataFrame) -> np.ndarray:
    """A table of bits with one set for each row of ``hash``."""
    low = F.col("hash").bitwiseAND(F.lit((1 << FILTER) - 1))
    cells = hashes.groupBy(F.shiftright(low, 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER - 6), np.uint64)
    out[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return out


def _hashed(phrases: DataFrame) -> DataFrame:
    """``hash`` (as ``_phrase`` gives it) and ``n`` of each phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("phrase").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
                out = ids[:, 0]
                for k in range(1, ids.shape[1]):
                    out = mix(out * _STEP + ids[:, k])
                yield pa.RecordBatch.from_pydict({"hash": out.view(np.int64), "n": batch.column("n")})

    return phrases.select("phrase", "n").mapInArrow(run, "hash long, n long")


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of ``docs`` (``lang, text``) that occur ``least`` times or more.

    Returns ``id, lang, word, n`` of the words, where the row without a word counts all
    words of its language, and ``lang, phrase, n`` of single words and phrases up to
    ``longest`` words, as arrays of word ids.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    words = texts.mapInArrow(_word_counts, "id long, lang string, word string, n long")
    words = words.groupBy("id").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))
    words = stored(words.filter((F.col("n") >= least) | F.col("word").isNull()), "words")
    total = words.filter("word is null").agg(F.sum("n")).first()[0] or 0
    found = [words.filter("word is not null").select("lang", F.array("id").alias("phrase"), "n")]
    for size in range(2, longest + 1):
        shorter = stored(_hashed(found[-1]), "hashes")
        common = [r["hash"] for r in shorter.filter(F.col("n") * COMMON > total).select("hash").collect()]
        bits = context.broadcast(_bits(shorter))
        stripes = texts.mapInArrow(_stripes(size, bits, np.array(common, np.int64).view(np.uint64)), _PACKED)
        found.append(stored(stripes.repartition("key").sortWithinPartitions("key").mapInArrow(_frequent(least, size), "lang string, phrase array<long>, n long"), f"phrases-{size}"))
        bits.destroy()
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return words, every


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, first: int = 2000, taken_percent: int = 80) -> DataFrame:
    """The ``first`` phrases of each language by how firmly their words belong together:
    ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they hold
    together least, ``n`` all words of the language; ``score`` is ``a`` in millionths of
    the parts' mean count, rounded down. Phrases that occur mostly inside one longer phrase
    (``taken_percent`` or more of the time) are left out.
    """
    words, counted = frequent_phrases(docs, least, longest)
    size = F.size("phrase")
    phrases = counted.filter(size > 1)
    exact = lambda c: F.col(c).cast("decimal(20,0)")

    # The longest extension's count is at most that of the extension by one word.
    inner = F.explode(F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1)))
    taken = phrases.filter(size > 2).select(inner.alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("taken"))
    free = phrases.join(taken, "phrase", "left").filter(F.col("taken").isNull() | (exact("taken") * 100 < exact("n") * taken_percent))

    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("phrase", F.lit(1), F.col("k")), "right": F.slice("phrase", F.col("k") + 1, size - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select(F.col("phrase").alias(side), F.col("n").alias(name)), side)
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Spelling only matters between equals, so it is looked up for the best alone.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    group = F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))
    some = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang", group).orderBy(F.desc("score"), F.desc("a")))).filter(F.col("rank") <= first)
    top = some.withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= first)
    spelt = top.select("*", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id")
    spelt = spelt.groupBy("lang", "phrase", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("parts"))
    spelt = spelt.withColumn("phrase", F.array_join(F.transform("parts", lambda x: x["word"]), " "))
    order = best.orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelt.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= first)
    totals = words.filter("word is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The set phrases of each language of the documents."""
    return collocations(table(spark, folder, "documents"))
