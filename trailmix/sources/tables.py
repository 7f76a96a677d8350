"""Reading the Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmix.sources.schemas import BY_TABLE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of that table.

    Declaring the schema lets Spark skip footer-based inference and keeps the
    types fixed even if a writer changed them; filters and column selections
    still reach the Parquet scan.

    ``spread``: an input that yields fewer scan tasks than the session's
    parallelism (a single small file, or one large row group) is spread evenly
    over that many partitions, so the CPU-heavy steps before the first shuffle
    use every core. Inputs with enough splits, as on a cluster, are left alone.
    """
    reader = spark.read
    schema = BY_TABLE.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


def read_stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files, with its declared schema."""
    reader = spark.readStream.schema(BY_TABLE[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(folder, name))
