"""Removal of every byte that lies in a 200-byte string found twice in a corpus.

Repeated strings are found by a suffix order that is built column by column for many
strings at once:

1. Each stretch of ``LENGTH`` bytes has an anchor, the ``ANCHOR`` bytes of least
   hash in it, so two equal stretches have the same anchor at the same place. Anchors
   that occur once in the corpus need no further look.
2. The text around each other anchor, as far as a stretch that holds it can reach, is
   a string of the collection; equal strings enter once, with their number.
3. Strings with the same anchor are ordered by their endings. Each round inserts one
   symbol of every string before the part that is already in order, which gives the
   next column of the collection's Burrows-Wheeler transform, and updates the length
   of the prefix that neighbours share. Columns lie in a file that is read once from
   end to start, so memory holds one at a time. Neighbours that share ``LENGTH`` bytes
   are repeats.

An anchor may stand in a great many different strings, such as one line in a third of
all texts. Beyond ``GROUP`` strings their stretches are counted by hash, as an aggregate.

Matches never cross texts, and count within one text, overlapping or not. Null and
empty texts stay as they are. Repeated rows are copies of each other.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.llm.tables import Steps, table
from trailmix.llm.words import mix

#: Bytes of a string that counts as repeated, and of its anchor.
LENGTH, ANCHOR = 200, 48
#: How far a stretch reaches beyond its anchor, and the bytes around an anchor.
REACH = LENGTH - ANCHOR
AROUND = LENGTH + REACH
#: Strings ordered together, and the most that may share an anchor there.
TOGETHER, GROUP = 1 << 16, 1 << 20
#: Up to this many places in texts (some 50 MB) are sent to the tasks that read them; above it both sides are shuffled.
BROADCAST_PLACES = 500_000
#: Bytes of a long text that are hashed at a time.
PIECE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
#: Not a byte of any text in UTF-8.
OUTSIDE = 0xFF

_rng = np.random.default_rng(8)
_BYTES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + 4 * LENGTH + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Hashes:
    """Hashes of any stretches of a text of at most ``PIECE`` bytes and some more."""

    def __init__(self, text: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(_BYTES[text] * _UP[: len(text)], dtype=np.uint64))

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _DOWN[: len(self.sums)][start])


def anchors(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(place, anchor hash, hash of the bytes around it)`` of all anchors of a text."""
    stretches = max(len(text) - LENGTH + 1, 0)
    for first in range(0, stretches, PIECE):
        low = max(first - AROUND, 0)
        piece = text[low : first + PIECE + AROUND]
        n = len(piece)
        hashes = Hashes(piece)
        keys = hashes(slice(0, n - ANCHOR + 1), slice(ANCHOR, n + 1))
        # The place in the lowest bits: of equal hashes the first one counts.
        least, width = (keys & ~_PLACE) | np.arange(len(keys), dtype=np.uint64), 1
        while 2 * width <= REACH + 1:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = REACH + 1 - width
        if rest:
            least = np.minimum(least[:-rest], least[rest:])
        at = (least & _PLACE).astype(np.int64)
        at = at[np.append(True, at[1:] != at[:-1])]
        # The last piece has the anchors up to the end of the text.
        at = at[(at + low >= first) & ((at + low < first + PIECE) | (first + PIECE >= stretches))]
        start, end = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, n)
        yield at + low, keys[at], mix(hashes(start, end) + (at - start).astype(np.uint64) * np.uint64(AROUND) + (end - at).astype(np.uint64))


def repeated_starts(columns: Iterator[np.ndarray], group: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each string, the columns at which a stretch begins that another string
    of its group has at the same place. ``columns`` come last to first, ``group``
    ascends, and ``copies`` tells which strings stand for several."""
    found = np.zeros((REACH + 1, len(group)), bool)
    order, common, inside = np.arange(len(group)), np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
    for place, column in zip(range(AROUND - 1, -1, -1), columns, strict=True):
        symbols = column[order]  # of the Burrows-Wheeler transform
        keys = group * 256 + symbols
        by = np.argsort(keys, kind="stable")
        keys = keys[by]
        same = np.flatnonzero((keys[1:] == keys[:-1]) & (keys[1:] & 255 != OUTSIDE))
        new = np.zeros_like(common)
        if len(same):
            between = np.stack([by[same], by[same + 1]], 1).ravel() + 1
            new[same + 1] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
        order, common = order[by], new
        inside = np.where(column == OUTSIDE, 0, inside + 1)
        if place <= REACH:
            shared = common >= LENGTH
            shared[:-1] |= shared[1:]
            found[place, order] = shared
            found[place] |= copies & (inside >= LENGTH)
    return found.T


_COVERS = "key long, around long, first int, last int"
_STRINGS = "key long, around long, copies boolean, before int, string binary"


def _covers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches, as distances from the anchor, of strings that come by anchor."""

    def ordered(t: pa.Table) -> pa.RecordBatch:
        key, around = (t.column(c).to_numpy() for c in ("key", "around"))
        rows = zip(t.column("before").to_pylist(), t.column("string").to_pylist(), strict=True)
        lines = b"".join([(bytes([OUTSIDE]) * (REACH - before) + s).ljust(AROUND, bytes([OUTSIDE])) for before, s in rows])
        with tempfile.TemporaryFile() as file:
            np.frombuffer(lines, np.uint8).reshape(-1, AROUND).T[::-1].tofile(file)
            file.seek(0)
            group = np.cumsum(np.append(0, key[1:] != key[:-1]))
            columns = (np.fromfile(file, np.uint8, len(key)) for _ in range(AROUND))
            found = repeated_starts(columns, group, t.column("copies").to_numpy())
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        string, first = np.nonzero(edges == 1)
        _, after = np.nonzero(edges == -1)
        return pa.RecordBatch.from_arrays(
            [pa.array(key[string]), pa.array(around[string]), pa.array(first - REACH, pa.int32()), pa.array(after - 1 - REACH + LENGTH, pa.int32())],
            names=["key", "around", "first", "last"],
        )

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= TOGETHER:
            t = pa.Table.from_batches(waiting)
            key = t.column("key").to_numpy()
            whole = int(np.searchsorted(key, key[-1]))  # the last group may go on
            if whole:
                yield ordered(t.slice(0, whole))
            waiting = t.slice(whole).to_batches()
    if waiting and sum(b.num_rows for b in waiting):
        yield ordered(pa.Table.from_batches(waiting))


def _counted(strings: DataFrame) -> DataFrame:
    """The same as ``_covers`` by counting hashes of all stretches."""

    def stretches(batches):
        for batch in batches:
            for key, around, copies, before, s in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                s = np.frombuffer(s, np.uint8)
                n = max(len(s) - LENGTH + 1, 0)
                hashes = Hashes(s)(slice(0, n), slice(LENGTH, LENGTH + n)).view(np.int64)
                first = np.arange(n, dtype=np.int32) - before
                yield pa.RecordBatch.from_pydict({
                    "key": np.full(n, key), "around": np.full(n, around), "copies": np.full(n, copies), "first": first, "stretch": hashes,
                })

    each = strings.mapInArrow(stretches, "key long, around long, copies boolean, first int, stretch long")
    often = each.groupBy("key", "stretch", "first").agg((F.count(F.lit(1)) > 1).alias("more")).filter("more")
    found = each.join(often, ["key", "stretch", "first"], "left").filter("more or copies")
    return found.select("key", "around", "first", (F.col("first") + LENGTH).alias("last"))


def _beside(texts: DataFrame, rows: DataFrame, places: str, how: str) -> DataFrame:
    """``texts`` joined with ``rows`` about them, whose lists of ``places`` are few or shuffled."""
    few = (rows.agg(F.sum(F.size(places))).first()[0] or 0) <= BROADCAST_PLACES
    return texts.join(F.broadcast(rows) if few else rows, ["doc", "body"], how)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text`` and others) with ``removed``, the maximal runs of
    repeated bytes as ``start, end``, and ``kept``, the other bytes in order."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc, body = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.xxhash64(text)
    texts = docs.select(doc.alias("doc"), body.alias("body"), text.cast("binary").alias("bytes"))
    steps = Steps(docs.sparkSession)

    def mark(batches):
        for batch in batches:
            out = [[] for _ in range(5)]
            for d, b, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                for place, key, around in anchors(np.frombuffer(t.as_buffer(), np.uint8) if len(t.as_buffer()) else np.zeros(0, np.uint8)):
                    for column, values in zip(out, (np.full(len(place), d), np.full(len(place), b), place, key.view(np.int64), around.view(np.int64)), strict=True):
                        column.append(values)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["doc", "body", "place", "key", "around"])

    marks = steps.stored(texts.filter(F.length("bytes") >= LENGTH).mapInArrow(mark, "doc long, body long, place long, key long, around long"), "anchors")
    # Written first, so that the join can split an anchor that stands in very many texts.
    often = steps.stored(marks.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"), "shared-anchors")
    marks = steps.stored(marks.join(often, "key", "left_semi"), "repeated-anchors")
    steps.keep("repeated-anchors")
    strings = marks.groupBy("key", "around").agg((F.count(F.lit(1)) > 1).alias("copies"), F.min(F.struct("doc", "body", "place")).alias("one"))
    strings = steps.stored(strings.select("one.*", "key", "around", "copies"), "strings")

    def cut(batches):
        for batch in batches:
            rows = []
            for t, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for w in wanted:
                    start = max(w["place"] - REACH, 0)
                    rows.append((w["key"], w["around"], w["copies"], w["place"] - start, t[start : w["place"] + LENGTH]))
            kinds = pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["key", "around", "copies", "before", "string"])

    wanted = strings.groupBy("doc", "body").agg(F.collect_list(F.struct("place", "key", "around", "copies")).alias("wanted"))
    wide = strings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > GROUP).select("key")
    cuts = _beside(texts, wanted, "wanted", "inner").select("bytes", "wanted").mapInArrow(cut, _STRINGS)
    if wide.isEmpty():
        covers = cuts.repartition("key").sortWithinPartitions("key").mapInArrow(_covers, _COVERS)
    else:
        cuts = steps.stored(cuts, "cuts")
        covers = cuts.join(wide, "key", "left_anti").repartition("key").sortWithinPartitions("key").mapInArrow(_covers, _COVERS)
        covers = covers.union(_counted(cuts.join(wide, "key", "left_semi").select(*cuts.columns)))
    covers = steps.stored(covers, "covers")
    steps.keep("repeated-anchors", "covers")
    spans = marks.join(covers, ["key", "around"]).select("doc", "body", (F.col("place") + F.col("first")).alias("start"), (F.col("place") + F.col("last")).alias("end"))
    spans = steps.stored(spans.groupBy("doc", "body").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "spans")
    steps.keep("spans")

    @F.arrow_udf("removed array<struct<start long, end long>>, kept binary")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for t, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            runs: list[dict[str, int]] = []
            for s in own or ():
                if runs and s["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                else:
                    runs.append(s)
            removed.append(runs)
            ends = [0, *[r["end"] for r in runs]]
            kept.append(b"".join([t[a:b] for a, b in zip(ends, [*[r["start"] for r in runs], len(t)], strict=True)]))
        runs = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.StructArray.from_arrays([runs, pa.array(kept, pa.binary())], ["removed", "kept"])

    # A shuffled row holds its text once.
    rows = _beside(docs.select(F.struct("*").alias("row"), doc.alias("doc"), body.alias("body")), spans, "spans", "left")
    return rows.withColumn("result", remove(F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary"), "spans")).select(*[F.col("row")[c].alias(c) for c in docs.columns], "result.removed", "result.kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when strings that the corpus repeats are removed."""
    found = without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    n = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", n.alias("n_bytes"), (n - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
