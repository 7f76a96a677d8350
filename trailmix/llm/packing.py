"""Token sequences of one length, packed from documents with little padding.

Documents are cut into pieces of the full length and a shorter rest. The number
of rests of each length decides the packs: lengths are placed longest first, each
into the pack that is shortest so far and still has room. As this only needs the
histogram, a pattern stands for any number of equal packs, and the patterns fit
the driver whatever the size of the corpus. Pieces then find their places by their
rank among the pieces of their length.

Null and empty texts have only the end id. Rows may repeat or lack an id: each row's
pieces are packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmix.llm.tables import stored, table
from trailmix.llm.tokens import encoder, shared_description, vocabulary

LENGTH = 1024
#: Counts per part and length are sent to every executor up to this many rows,
#: and joined by shuffling above it.
BROADCAST_ROWS = 500_000
_PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64()),
])


def shortest_pack_first(counts: dict[int, int], most: int) -> list[tuple[int, tuple[int, ...]]]:
    """``(packs, lengths in each)``: ``counts`` lengths in packs of at most ``most``."""
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in range(most - 1, length - 1, -1):
            waiting, by_room[room] = by_room.get(room, []), []
            while waiting and left:
                packs, lengths = waiting.pop()
                fit = min(room // length, -(-left // packs))
                full = min(packs, left // fit)
                by_room.setdefault(room - fit * length, []).append((full, lengths + (length,) * fit))
                left -= full * fit
                if packs > full:
                    waiting.append((packs - full, lengths))
            by_room[room] += waiting
        fit = most // length
        for packs, times in ((left // fit, fit), (1, left % fit)):
            if packs and times:
                by_room.setdefault(most - times * length, []).append((packs, (length,) * times))
    return [p for patterns in by_room.values() for p in patterns]


class Places:
    """By length, the ranks at which each slot of a pattern begins, its first
    sequence and its offset there."""

    def __init__(self, patterns: list[tuple[int, tuple[int, ...]]]):
        slots: dict[int, list[tuple[int, int, int]]] = {}
        used: dict[int, int] = {}
        sequence = 0
        for packs, lengths in patterns:
            offset = 0
            for length in lengths:
                slots.setdefault(length, []).append((used.get(length, 0), sequence, offset))
                used[length] = used.get(length, 0) + packs
                offset += length
            sequence += packs
        self.slots = {k: np.array(v, np.int64).T for k, v in slots.items()}

    def __call__(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for own in np.unique(length).tolist():
            at = np.flatnonzero(length == own)
            ranks, sequences, offsets = self.slots[own]
            slot = np.searchsorted(ranks, rank[at], "right") - 1
            sequence[at], offset[at] = sequences[slot] + rank[at] - ranks[slot], offsets[slot]
        return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, most: int = LENGTH) -> DataFrame:
    """Pieces of at most ``most`` ids of all ``docs`` (``doc_id, text``), with
    their rank ``nth`` among those of their length in the same ``part``."""
    description = shared_description(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(description), TaskContext.get().partitionId(), [0] * (most + 1)
        for batch in batches:
            rows, size = [], 0
            for doc, ids in zip(batch.column(0).to_pylist(), encode(t.as_py() for t in batch.column(1)), strict=True):
                ids += end
                for at in range(0, len(ids), 4 * most):
                    piece = ids[at : at + 4 * most]
                    length = len(piece) // 4
                    rows.append((doc, at // 4, length, len(ids) // 4, piece, part, seen[length]))
                    seen[length] += 1
                size += len(ids)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECE, strict=True)], schema=_PIECE)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECE, strict=True)], schema=_PIECE)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(rows.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary, part int, nth long"), "pieces")


def pack(pieces: DataFrame, most: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` instead of ``part`` and ``nth``."""
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    lengths = by_part.groupBy("length").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).collect()
    counts = {r["length"]: r["n"] for r in lengths}
    places = pieces.sparkSession.sparkContext.broadcast(Places(shortest_pack_first(counts, most)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    if sum(r["parts"] for r in lengths) <= BROADCAST_ROWS:
        before = F.broadcast(before)

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = places.value(np.asarray(length), np.asarray(rank))
        return pa.StructArray.from_arrays([pa.array(c) for c in found], ["sequence_id", "offset"])

    placed = pieces.join(before, ["part", "length"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer or vocabulary())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
