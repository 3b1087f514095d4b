"""Numbering rows within groups without sending a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import stash


def number_rows(df: DataFrame, group: list[str], into: str) -> DataFrame:
    """``df`` with numbers from 0 without gaps within each group of non-null columns.

    Rows are numbered within their group and stored part; the counts of the
    parts before it give a part's first number. No sort holds more rows than one part.
    """
    rows = stash(df.withColumns({"__row": F.monotonically_increasing_id(), "__part": F.spark_partition_id()}), "numbered")
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy(*group, "__part").agg(F.count("*").alias("__n"))
    first = first.select(*group, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    within = F.row_number().over(Window.partitionBy(*group, "__part").orderBy("__row")) - 1
    return rows.withColumn("__within", within).join(first, [*group, "__part"]).withColumn(into, F.col("__first") + F.col("__within")).drop(
        "__row", "__part", "__first", "__within")
