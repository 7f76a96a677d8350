"""Reading input tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.session import work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: How much of a table a task passes to Python at a time. Whole texts and sets of shingles make
#: large rows, and a batch is in memory several times over, on both sides.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


class Steps:
    """Tables between the steps of one job. Each stays until no later step reads it."""

    def __init__(self, spark: SparkSession):
        self.spark, self._paths = spark, {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written under a fresh path of the work folder and read back, so
        that later steps neither repeat its work nor depend on one executor."""
        self._paths[name] = path = work_path(self.spark, "llm", f"{name}-{uuid.uuid4().hex}")
        usual = self.spark.conf.get(BATCH_SETTING)
        self.spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(BATCH_SETTING, usual)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, *names: str) -> None:
        """Delete all other tables that this object has written."""
        for name in [n for n in self._paths if n not in names]:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back as a table that stays."""
    return Steps(df.sparkSession).stored(df, name)


#: The schema of an array of counts cut into blocks.
BLOCKS = "block long, counts binary"


def blocks_of(counts: np.ndarray) -> pa.RecordBatch:
    """A task's counts, cut so that different tasks can add up different parts."""
    return pa.RecordBatch.from_pydict({"block": np.arange(64), "counts": [b.tobytes() for b in np.array_split(counts.ravel(), 64)]})


def added_up(parts: DataFrame, dtype: type) -> np.ndarray:
    """The sum of equally long arrays that tasks returned by ``blocks_of``; its
    size is that of one array."""

    def add(pdf):
        return pdf.iloc[:1].assign(counts=[sum(np.frombuffer(b, dtype) for b in pdf["counts"]).tobytes()])

    some = parts.withColumn("some", F.spark_partition_id() % 64).groupBy("block", "some").applyInPandas(add, BLOCKS + ", some int")
    rows = some.groupBy("block").applyInPandas(add, BLOCKS + ", some int").collect()
    return np.concatenate([np.zeros(0, dtype), *[np.frombuffer(r["counts"], dtype) for r in sorted(rows, key=lambda r: r["block"])]])
