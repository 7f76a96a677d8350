"""Hard negatives for contrastive training, by exact integer scores of all vectors.

An anchor's positives are the best-scoring other vectors of its own label; its hard
negatives for a positive are the best of another label that score no higher than the
positive, and not far below it. Components are scaled and rounded down to whole numbers,
so scores are exact and ties are real.

Scores come from lookups instead of products. Dimensions are taken eight at a time. For
each group, an anchor's table holds the sums of all 256 subsets of its eight components.
A candidate's components are cut into bit planes; eight bits of one plane are the place
of a subset in that table. Adding the subsets up, and doubling between one plane and the
next, gives the whole inner product.

Anchors and candidates meet in blocks: each block of anchors is compared with every slice
of the candidates, and only the best few of each anchor leave a pair of blocks. Positives
are looked for within groups of labels, negatives among all. A label of any size is cut
into as many slices as it needs.

Rows without an id or a label take no part, nor do vectors that are null or empty, that
hold null or non-finite components, or that are so long (2**31 after scaling) that a score
could pass 64 bits. Vectors of different lengths are never compared. Rows that repeat are
vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmix.llm.tables import stored

#: Anchors in a block.
ANCHORS = 4096
#: Candidates in a slice, and the most bytes they may take.
SLICE, SLICE_BYTES = 1 << 16, 1 << 25
#: Candidates scored at once, and the most bytes of the subset tables they are looked up in.
ROWS, TABLE_BYTES = 512, 1 << 22
#: Labels are dealt to so many groups when positives are looked for.
LABEL_GROUPS = 256

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_FOUND = "anchor long, anchor_id long, nth int, score long, id long"


def bit_planes(numbers: np.ndarray) -> bytes:
    """Two's complement bits of whole numbers, plane by plane from the sign down, eight
    dimensions a byte."""
    planes = int(max(numbers.max(), ~numbers.min())).bit_length() + 1
    return np.packbits((numbers >> np.arange(planes - 1, -1, -1)[:, None]) & 1, axis=1).tobytes()


def _numbers(planes: np.ndarray) -> np.ndarray:
    """The whole numbers behind ``planes`` (vector, plane, byte)."""
    bits = np.unpackbits(planes, axis=2).astype(np.int64)
    out = -bits[:, 0]
    for k in range(1, bits.shape[1]):
        out = 2 * out + bits[:, k]
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, byte, anchor]``: sums of every subset of each anchor's eight components."""
    groups = anchors.reshape(len(anchors), -1, 8)
    sums = np.einsum("bi,agi->gba", _BITS, groups)
    # Every partial sum of a lookup stays below this, for candidates of up to 16 bits.
    small = np.abs(anchors).sum(axis=1).max(initial=0) < 1 << 14
    return np.ascontiguousarray(sums, np.int32 if small else np.int64)


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``[candidate, anchor]``: inner products by shifted additions of looked-up sums."""
    if planes.shape[1] > 16:
        sums = sums.astype(np.int64, copy=False)
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    part = np.empty_like(total)
    for k in range(planes.shape[1]):
        total <<= 1
        for g, table in enumerate(sums):
            np.take(table, planes[:, k, g], axis=0, out=part, mode="clip")
            total += part
        if k == 0:
            np.negative(total, out=total)
    return total


def _whole(vectors: DataFrame, scale: float) -> DataFrame:
    """``row, id, label, anchor, size, planes`` of the vectors that take part."""
    schema = "row long, id long, label string, anchor boolean, size int, planes binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, sizes, planes = [], [], []
            for k, v in enumerate(batch.column("vector").to_pylist()):
                x = np.floor(scale * np.array(v, np.float64)) if v else np.zeros(0)
                if len(x) and np.isfinite(x).all() and np.sqrt(np.square(x / 2**31).sum()) < 1:
                    keep.append(k)
                    sizes.append(len(x))
                    planes.append(bit_planes(x.astype(np.int64)))
            kept = batch.select(["row", "id", "label", "anchor"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sizes, pa.int32()), pa.array(planes, pa.binary())], names=[*kept.schema.names, "size", "planes"])

    return vectors.filter("id is not null and label is not null").mapInArrow(pack, schema)


def _first(query: np.ndarray, score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` of each query: greatest score, then least id."""
    order = np.lexsort((ids, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    nth = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[nth < n]


def _compare(n: int, same_label: bool, percent: int):
    """The best ``n`` candidates of one slice for each anchor (and each of its positives)."""

    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if candidates.num_rows and anchors.num_rows:
            labels = pa.chunked_array([*anchors.column("label").chunks, *candidates.column("label").chunks]).combine_chunks()
            codes = labels.dictionary_encode().indices.to_numpy()
            own, other = codes[: anchors.num_rows], codes[anchors.num_rows :]
            size = -(-anchors.column("size")[0].as_py() // 8)
            raw = [p.as_py() for p in anchors.column("planes")]
            wide = np.stack([_numbers(np.frombuffer(p, np.uint8).reshape(1, -1, size))[0] for p in raw])
            tops = anchors.column("tops").to_pylist()
            step = max(1, TABLE_BYTES // (size * 256 * 4))
            rows = candidates.column("row").to_numpy(), candidates.column("id").to_numpy()
            packed = [p.as_py() for p in candidates.column("planes")]
            depth = np.array([len(p) // size for p in packed])
            chunks = []
            for d in np.unique(depth):
                at = np.flatnonzero(depth == d)
                chunks += [(c, np.frombuffer(b"".join(packed[k] for k in c), np.uint8).reshape(len(c), d, size)) for c in np.split(at, range(ROWS, len(at), ROWS))]
            for a in range(0, len(wide), step):
                block = slice(a, a + step)
                found = _search(wide[block], own[block], anchors.column("row").to_numpy()[block], tops[block], chunks, other, *rows, n, same_label, percent)
                out.append((a + found[0], *found[1:]))
        at, nth, score, ids = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 4
        return pa.table({
            "anchor": anchors.column("row").to_numpy()[at], "anchor_id": anchors.column("id").to_numpy()[at],
            "nth": nth.astype(np.int32), "score": score, "id": ids,
        })

    return run


def _search(wide, own, anchor_rows, tops, chunks, labels, rows, ids, n, same_label, percent):
    """``anchor, nth, score, id`` of the best candidates over all chunks."""
    sums = subset_sums(wide)
    width = max(map(len, tops))
    lowest = np.iinfo(np.int64).min
    high = np.full((width, len(wide)), lowest)  # where an anchor has fewer positives, nothing fits
    for k, t in enumerate(tops):
        high[: len(t), k] = t
    # ceil(percent / 100 * high) without products that pass 64 bits
    low = high // 100 * percent - (-(high % 100) * percent // 100) if not same_label else np.full_like(high, lowest)
    low[high == lowest] = np.iinfo(np.int64).max
    best = (np.zeros(0, np.int64),) * 3
    for at, planes in chunks:
        score = scores(sums, planes)
        fits = labels[at][:, None] == own
        if same_label:
            fits &= rows[at][:, None] != anchor_rows
        else:
            fits = ~fits
        new = [best]
        for k in range(width):
            c, a = np.nonzero(fits & (score <= high[k]) & (score >= low[k]))
            new.append((a * width + k, score[c, a].astype(np.int64), ids[at[c]]))
        if all(not len(x[0]) for x in new[1:]):
            continue
        query, value, found = (np.concatenate(x) for x in zip(*new))
        keep = _first(query, value, found, n)
        best = query[keep], value[keep], found[keep]
        # Later candidates must reach the last of a full list.
        full, size = np.unique(best[0], return_counts=True)
        last = np.cumsum(size) - 1
        full, last = full[size == n], last[size == n]
        low[full % width, full // width] = best[1][last]
    return best[0] // width, best[0] % width, best[1], best[2]


def _best(rows: DataFrame, anchors: DataFrame, part: list[str], n: int, same_label: bool, percent: int = 0) -> DataFrame:
    """The first ``n`` of each anchor (and positive) over all candidates of the same ``part``."""
    threads = rows.sparkSession.sparkContext.defaultParallelism
    # Small inputs are cut finer, down to 1024 candidates, so that every core has work.
    size = F.greatest(F.lit(1024), F.least(F.lit(SLICE), F.floor(SLICE_BYTES / F.max(F.length("planes"))), F.ceil(F.count(F.lit(1)) / (2 * threads))))
    slices = rows.groupBy(*part).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("slices"))
    blocks = anchors.groupBy(*part).agg(F.ceil(F.count(F.lit(1)) / ANCHORS).cast("int").alias("blocks"))
    cut = slices.join(blocks, part)
    deal = lambda k: F.pmod(F.xxhash64("row"), F.col(k)).cast("int")
    every = lambda k: F.explode(F.sequence(F.lit(0), F.col(k) - 1))
    left = rows.join(cut, part).select(*part, "row", "id", "label", "planes", deal("slices").alias("slice"), every("blocks").alias("block"))
    right = anchors.join(cut, part).select(*part, *[c for c in ("row", "id", "label", "planes", "tops", "size") if c not in part], deal("blocks").alias("block"), every("slices").alias("slice"))
    keys = [*part, "slice", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare(n, same_label, percent), _FOUND)
    order = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for
    ``vectors`` (``id, label, vector, anchor``; the last says which rows are anchors).

    A negative scores at least ``least_percent`` of its positive and at most as much, so
    positives that score below 0 have none. Greater scores come first, then lesser ids.
    """
    rows = stored(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("id").cast("long"), F.col("label").cast("string"),
        F.coalesce(F.col("anchor").cast("boolean"), F.lit(False)).alias("anchor"), F.col("vector").cast("array<double>"),
    ), "vectors")
    whole = stored(_whole(rows, scale).withColumn("labels", F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS))), "planes")
    anchors = stored(whole.filter("anchor"), "anchors")
    near = _best(whole, anchors.withColumn("tops", F.array(F.lit(2**63 - 1))), ["size", "labels"], positives, True)
    near = stored(near.select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    tops = near.groupBy(F.col("anchor").alias("row")).agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "positive_score"))), lambda x: x["positive_score"]).alias("tops"))
    far = _best(whole, anchors.join(tops, "row"), ["size"], negatives, False, least_percent)
    far = far.select("anchor", (F.col("nth") + 1).alias("of"), "anchor_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return far.join(near.withColumnRenamed("rank", "of"), ["anchor", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
