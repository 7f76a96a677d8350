"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, group: str, value: str, cell: float) -> DataFrame:
    """``group`` and the median of its non-null ``value``: the mean of the middle two for
    even numbers.

    Values are counted in cells ``cell`` wide, and only the cells that hold the middle are
    put in order, so no task sorts a whole group.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(group, F.floor(F.col(value) / cell).alias("_cell"), value).agg(F.count(F.lit(1)).alias("_n"))
    cells = counts.groupBy(group, "_cell").agg(F.sum("_n").alias("_in_cell"))
    per_group = Window.partitionBy(group)
    cells = cells.select(
        group, "_cell", (F.sum("_in_cell").over(per_group.orderBy("_cell")) - F.col("_in_cell")).alias("_before"), "_in_cell", F.sum("_in_cell").over(per_group).alias("_all")
    )
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = cells.filter((F.col("_before") < high) & (F.col("_before") + F.col("_in_cell") >= low)).drop("_in_cell")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, "_cell").orderBy(value))
    ranked = counts.join(middle, [group, "_cell"]).withColumn("_upto", upto)
    holds = lambda rank: F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank), F.col(value)))
    return ranked.groupBy(group).agg(((holds(low) + holds(high)) / 2).alias(value))
