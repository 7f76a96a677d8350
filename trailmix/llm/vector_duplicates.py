"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to unit length, where cosine and distance say the same. Each
of ``TABLES`` hash tables projects them on ``PROJECTIONS`` random directions and
cuts every projection into cells ``CELL`` wide; vectors in the same cells and
with the same label are compared exactly, in double precision.

Equal vectors of one label are compared once, as one vector with a number of copies.
A bucket may hold any share of the others. Large buckets are cut into blocks, and
each pair of blocks is a unit of work; small buckets share one. Only sums per vector
leave it: the number of its links found there, and the least id it reaches. A pair
that meets in several tables counts in the first one only.

Vectors that are null, zero, or hold null or non-finite numbers link with
nothing, nor do vectors without a label, or of different lengths. Rows with the
same id are vectors of their own with links of their own, but share a component; a
row without an id links with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.llm.tables import stored, table
from trailmix.operators.graph import link_components

#: At cosine 0.93 these find 97 of 100 pairs, and closer ones nearly always.
TABLES, PROJECTIONS, CELL = 20, 8, 1.5
#: Vectors in a block of a large bucket, and about as many in small buckets that share a unit of work.
BLOCK, SHARED = 1024, 256


def _unit(vector: list | None) -> np.ndarray | None:
    v = np.array(vector if vector is not None else [], np.float64)
    top = np.abs(v).max() if len(v) else 0.0
    if not np.isfinite(top) or top == 0:
        return None
    v = v / top
    return v / np.sqrt(v @ v)


def _hashed(vectors: DataFrame) -> DataFrame:
    """``row, vec_id, label, unit, cells``: unit vectors as bytes and the bucket
    of each table; vectors that link with nothing are left out."""
    schema = "row long, vec_id long, label string, unit binary, cells array<long>"

    def hash_rows(batches):
        planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            row, ids, labels, raw = (batch.column(k).to_pylist() for k in range(4))
            found = [(r, i, c, u) for r, i, c, v in zip(row, ids, labels, raw, strict=True) if i is not None and c is not None and (u := _unit(v)) is not None]
            cells = []
            for *_, u in found:
                if len(u) not in planes:
                    rng = np.random.default_rng([5, len(u)])
                    planes[len(u)] = rng.normal(size=(TABLES * PROJECTIONS, len(u))), rng.uniform(0, CELL, TABLES * PROJECTIONS)
                a, b = planes[len(u)]
                cut = np.floor((a @ u + b) / CELL).astype(np.int64).reshape(TABLES, PROJECTIONS)
                mixed = np.full(TABLES, len(u), np.int64)
                for k in range(PROJECTIONS):
                    mixed = (mixed ^ cut[:, k]) * np.int64(0x5851F42D4C957F2D)
                    mixed ^= mixed >> 29
                cells.append(mixed)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.string()),
                 pa.array([f[3].tobytes() for f in found], pa.binary()), pa.array(cells, pa.list_(pa.int64()))],
                names=["row", "vec_id", "label", "unit", "cells"],
            )

    return vectors.mapInArrow(hash_rows, schema)


def _compare(least: float):
    """Counts links between the two sides of a unit of work, or within one side."""

    def run(t: pa.Table) -> pa.Table:
        n = t.num_rows
        units = np.frombuffer(b"".join(t.column("unit").to_pylist()), np.float64).reshape(n, -1)
        cells = t.column("cells").combine_chunks().flatten().to_numpy().reshape(n, TABLES)
        ids, row, side, copies = (t.column(c).to_numpy() for c in ("vec_id", "row", "side", "copies"))
        which, within = t.column("nth")[0].as_py(), t.column("left")[0].as_py() == t.column("right")[0].as_py()
        a = np.arange(n) if within else np.flatnonzero(side == 0)
        b = np.arange(n) if within else np.flatnonzero(side == 1)
        x, y = np.nonzero(units[a] @ units[b].T >= least)
        x, y = a[x], b[y]
        if within:
            x, y = x[x < y], y[x < y]
        met = (cells[x, which] == cells[y, which]) & ~(cells[x, :which] == cells[y, :which]).any(axis=1)
        x, y = x[met], y[met]
        links = (np.bincount(x, copies[y], n) + np.bincount(y, copies[x], n)).astype(np.int64)
        low, before = ids.copy(), None
        while before is None or (low != before).any():
            before = low.copy()
            np.minimum.at(low, x, before[y])
            np.minimum.at(low, y, before[x])
        some = links > 0
        return pa.table({"row": row[some], "vec_id": ids[some], "n_links": links[some], "partner": low[some]})

    return run


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``
    (``vec_id, embedding, label``); the component is the least id reachable over
    links, and the vector with that id is kept."""
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")), "vectors")
    hashed = stored(_hashed(rows).withColumn("same", F.md5("unit")), "hashed")
    classes = hashed.groupBy("label", "same").agg(
        F.min("row").alias("row"), F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"), F.first("cells").alias("cells")
    )
    classes = stored(classes, "distinct-vectors")
    keys = ["nth", "cell", "label"]
    entries = classes.select("row", "label", F.posexplode("cells").alias("nth", "cell"))
    sizes = entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    units = sizes.groupBy("nth", "label").agg(F.ceil(F.sum("members") / SHARED).alias("units"))
    large = F.col("members") > BLOCK
    sizes = sizes.join(units, ["nth", "label"]).select(
        *keys,
        F.when(large, F.col("cell")).otherwise(F.pmod(F.xxhash64("cell"), F.col("units"))).alias("unit_no"),
        F.when(large, F.ceil(F.col("members") / BLOCK)).otherwise(1).cast("int").alias("blocks"),
    )
    # Each vector goes to every pair of blocks that its own block is part of.
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    work = entries.join(sizes, keys).select("row", "nth", "label", "unit_no", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    work = work.select("row", "nth", "label", "unit_no", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    work = work.join(classes.select("row", "vec_id", "copies", "unit", "cells"), "row")
    found = work.groupBy("nth", "label", "unit_no", F.size("cells"), F.length("unit"), "left", "right").applyInArrow(_compare(least), "row long, vec_id long, n_links long, partner long")
    found = stored(found.groupBy("row", "vec_id").agg(F.sum("n_links").alias("n_links"), F.collect_set("partner").alias("partners")), "links")
    first = classes.select("label", "same", "copies", F.col("row").alias("first_row"), F.col("vec_id").alias("first_id"))
    members = hashed.select("row", "vec_id", "label", "same").join(first, ["label", "same"])
    equal = members.filter("vec_id != first_id").select("vec_id", F.col("first_id").alias("partner"))
    groups = link_components(found.select("vec_id", F.explode("partners").alias("partner")).union(equal), "vec_id", "partner").withColumnRenamed("node", "vec_id")
    linked = members.join(found.select(F.col("row").alias("first_row"), "n_links"), "first_row", "left")
    linked = linked.select("row", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("row", "vec_id").join(linked, "row", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels."""
    return similar_vectors(table(spark, folder, "embeddings"))
