"""Restart-safe sinks for ``foreachBatch``.

Every micro-batch is written to its own folder ``_batch=<id>`` with overwrite,
so a batch re-run after a stop replaces its own earlier attempt and no row is
written twice; the stream's checkpoint records which batches are done. What a
batch needs to know of the past it reads from the folders of earlier batches, so
state lies in tables of any size and not in the memory of executors.

Sums, counts and extremes are kept as changes: each batch writes what it adds to
the keys that it touches, and ``merged`` puts the changes of a key together. Results
that cannot be put together that way are written anew for every key that a batch
touches; ``latest`` keeps, per key, the row of the highest batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmix.session import work_path


def stream_dir(spark: SparkSession, name: str, folder: str) -> str:
    """Folder of one stream's checkpoint and output, distinct per input folder."""
    tag = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:10]
    return work_path(spark, "stream-tables", f"{name}-{tag}")


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/_batch=<id>``."""
    return lambda batch, batch_id: write_batch(batch, path, batch_id)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``batch_writer``, with the ``_batch`` number."""
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames(), F.col("_batch").cast("long"))


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows of one batch."""
    return spark.read.schema(schema).parquet(f"{path}/_batch={batch_id}")


def earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame | None:
    """The rows of all batches before ``batch_id``; None for the first one."""
    return read_batches(spark, path, schema).filter(F.col("_batch") < batch_id).drop("_batch") if batch_id else None


def not_in(rows: DataFrame, known: DataFrame | None, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` no row of ``known`` has; nulls equal each other."""
    if known is None:
        return rows
    old = known.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_old_{k}"))
    return rows.join(old, same, "left_anti")


def merged(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], *values: Column) -> DataFrame:
    """Current state of a table of changes: per key, the changes put together by ``values``."""
    return read_batches(spark, path, schema).groupBy(*keys).agg(*values)


def latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current state of a changelog: per key, the row from the highest batch."""
    rows = read_batches(spark, path, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
