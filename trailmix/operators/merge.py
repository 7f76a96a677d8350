"""Keyed upsert of a batch into a versioned Parquet table.

Without a transactional table format, "in place" means: every merge writes a
complete new version into its own folder ``v=<n>``; Spark's commit marker
(``_SUCCESS``) is written only when that version is complete, and the current
table is the highest version carrying the marker. A merge stopped part-way
leaves an unmarked folder that readers ignore and the next run replaces, so a
re-run after a stop leaves the same table. Old versions are kept (they can be
read back for auditing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[tuple[int, bool]]:
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        out = []
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                done = self._fs.exists(self._path(st.getPath(), "_SUCCESS"))
                out.append((int(name[2:]), done))
        return sorted(out)

    def current_version(self) -> int | None:
        done = [v for v, ok in self._versions() if ok]
        return done[-1] if done else None

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it as read back."""
        v = (self.current_version() or 0) + 1
        path = f"{self.root}/v={v}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def merge_latest(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` of target and batch together. A key present in the
    batch takes a batch version (the least one, so a repeated merge of the same
    batch changes nothing); other keys keep their target version."""
    cols = [c for c in batch.columns if c != key]
    both = batch.select(key, *cols, F.lit(0).alias("_src"))
    if target is not None:
        both = both.unionByName(target.select(key, *cols, F.lit(1).alias("_src")))
    best = both.groupBy(key).agg(F.min(F.struct("_src", *cols)).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in cols]).select(*batch.columns)


def upsert(table: VersionedTable, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``batch`` into ``table`` and return the new current version."""
    return table.commit(merge_latest(table.read(), batch, key))
