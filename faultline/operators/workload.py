"""Warehouse workload: what statements cost by pattern, and how many queries run at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.time import instant

# One piece of a statement: a comment, a quoted text, a word, or what lies between them.
STATEMENT_PIECE = (r"(?s)--[^\n]*|/\*.*?(?:\*/|\z)|'[^']*+(?:''[^']*+)*+(?:'|\z)|[\p{L}\p{Nd}_.]+"
                   r"|[^-/'\p{L}\p{Nd}_.]+|.")


def statement_pattern(text: Column) -> Column:
    """A statement without its comments and values, so that queries differing only in values are equal.

    The text is cut into pieces in one reading, so a quote mark in a comment or
    a comment sign in a quoted text has no effect.
    """
    def reduced(piece: Column) -> Column:
        return F.when(piece.startswith("--") | piece.startswith("/*"), " ").when(piece.rlike(r"\A['\p{Nd}]"), "?").otherwise(piece)

    joined = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(STATEMENT_PIECE), F.lit(0)), reduced), "")
    spaced = F.trim(F.regexp_replace(F.lower(joined), r"\s+", " "))
    return F.regexp_replace(spaced, r"\?(?: ?, ?\?)+", "?")


def pattern_costs(log: DataFrame, recent_from: dt.datetime) -> DataFrame:
    """Per statement pattern: how often it ran and failed, its total time, and its mean time before and from ``recent_from``."""
    seconds, recent = F.col("total_elapsed_time") / 1000, F.col("start_time") >= instant(recent_from)
    return log.groupBy(statement_pattern(F.col("query_text")).alias("pattern")).agg(
        F.count("*").alias("query_count"), F.count_if(F.col("execution_status") == "FAIL").alias("failed_count"),
        (F.sum("total_elapsed_time") / 1000).alias("total_seconds"),
        F.avg(F.when(recent, seconds)).alias("recent_mean_seconds"), F.avg(F.when(~recent, seconds)).alias("earlier_mean_seconds"))


def concurrency(log: DataFrame, limit: int = 8) -> DataFrame:
    """Per warehouse and hour: the queries active, the most at one instant, and the seconds with any and with more than ``limit``.

    Each query is cut at the hours that it spans. A running sum over the
    instants at which the number of active queries changes gives the rest, so
    no pair of queries is compared and a busy warehouse is spread over its hours.
    """
    hour = 3600 * 1_000_000
    start = F.unix_micros("start_time")
    active = log.where(F.col("warehouse_name").isNotNull() & (F.col("total_elapsed_time") > 0)).select(
        "warehouse_name", start.alias("start"), (start + F.col("total_elapsed_time") * 1000).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / hour), F.floor((F.col("end") - 1) / hour))
    parts = active.withColumn("hour", F.explode(hours)).select(
        "warehouse_name", "hour", F.greatest("start", F.col("hour") * hour).alias("start"), F.least("end", (F.col("hour") + 1) * hour).alias("end"))
    edges = parts.select("warehouse_name", "hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")))).alias("edge")).select("warehouse_name", "hour", "edge.*")
    # Changes at one instant are summed first: a query that ends as another starts does not overlap it.
    changes = edges.groupBy("warehouse_name", "hour", "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    in_order = Window.partitionBy("warehouse_name", "hour").orderBy("at")
    steps = changes.withColumns({"running": F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
                                 "lasting": F.coalesce(F.lead("at").over(in_order) - F.col("at"), F.lit(0))})

    def seconds(more_than: int) -> Column:
        return F.sum(F.when(F.col("running") > more_than, F.col("lasting")).otherwise(0)) / 1e6

    return steps.groupBy("warehouse_name", "hour").agg(
        F.sum("begun").alias("query_count"), F.max("running").alias("peak_queries"),
        seconds(0).alias("busy_seconds"), seconds(limit).alias("overload_seconds")).select(
        "warehouse_name", F.timestamp_micros(F.col("hour") * hour).alias("hour_start"), "query_count", "peak_queries", "busy_seconds", "overload_seconds")
