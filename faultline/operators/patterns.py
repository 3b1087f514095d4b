"""Queries that find the event patterns of the incident stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.time import hour_bucket, micros, seconds_between


def correlate_events(incidents: DataFrame, min_s: int = 5, max_s: int = 90, cause_type: str = "cpu_spike",
                     cause_prefix: str = "APP", effect_type: str = "api_latency",
                     effect_prefix: str = "API") -> DataFrame:
    """Pair each cause row on PREFIX-n with effect rows on the partner server min_s..max_s later.

    An interval join: both sides are keyed by (server, time bucket) with a
    bucket as wide as the window, each cause row probing the two buckets its
    window can touch. The equi-join spreads a busy server over its time
    buckets, and the exact range is checked after the join.
    """
    width = max_s
    ts_s = F.unix_seconds(F.col("incident_timestamp").cast("timestamp"))
    cause = incidents.where((F.col("event_type") == cause_type)
                            & F.col("server_id").startswith(f"{cause_prefix}-")).select(
        F.col("incident_id").alias("cpu_incident_id"), F.col("server_id").alias("cpu_server_id"),
        F.col("incident_timestamp").alias("cpu_timestamp"),
        F.concat(F.lit(effect_prefix), F.substring("server_id", len(cause_prefix) + 1, 1 << 30)).alias("_partner"),
        ts_s.alias("_t"))
    cause = cause.withColumn("_bucket", F.explode(F.array_distinct(F.array(
        F.floor((F.col("_t") + min_s) / width), F.floor((F.col("_t") + max_s) / width)))))
    effect = incidents.where(F.col("event_type") == effect_type).select(
        F.col("incident_id").alias("latency_incident_id"), F.col("server_id").alias("latency_server_id"),
        F.col("incident_timestamp").alias("latency_timestamp"), F.floor(ts_s / width).alias("_bucket"))
    j = cause.join(effect, (cause["_partner"] == effect["latency_server_id"]) & (cause["_bucket"] == effect["_bucket"]))
    lag = seconds_between(F.col("cpu_timestamp"), F.col("latency_timestamp"))
    return j.where(lag.between(min_s, max_s)).select(
        "cpu_incident_id", "latency_incident_id", "cpu_server_id", "latency_server_id", "cpu_timestamp",
        "latency_timestamp", lag.cast("bigint").alias("lag_seconds"))


def recurring_window_profile(incidents: DataFrame, minutes: int = 15) -> DataFrame:
    """Each type's share per time-of-day slot against its overall share (lift)."""
    ts = F.col("incident_timestamp")
    slot = ((F.hour(ts) * 60 + F.minute(ts)) / minutes).cast("int")
    counts = incidents.groupBy(slot.alias("slot"), "event_type").agg(F.count(F.lit(1)).alias("slot_count"))
    slot_total = F.sum("slot_count").over(Window.partitionBy("slot"))
    type_total = F.sum("slot_count").over(Window.partitionBy("event_type"))
    all_total = F.sum("slot_count").over(Window.partitionBy())
    out = counts.select("slot", "event_type", "slot_count", (F.col("slot_count") / slot_total).alias("slot_share"),
                        (type_total / all_total).alias("overall_share"))
    return out.withColumn("lift", F.col("slot_share") / F.col("overall_share"))


def _join_close(spans: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Join spans of one key that follow each other in less than ``gap``."""
    ordered = Window.partitionBy(*keys).orderBy("chain_start", "chain_end")
    close = seconds_between(F.lag("chain_end").over(ordered), F.col("chain_start")) < gap.total_seconds()
    starts = spans.withColumn("_starts", F.when(close, 0).otherwise(1))
    numbered = starts.withColumn("_chain", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_chain").agg(
        F.min("chain_start").alias("chain_start"), F.max("chain_end").alias("chain_end"),
        F.sum("incident_count").alias("incident_count")).drop("_chain")


def incident_chains(incidents: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Per server, runs of critical incidents with less than ``gap`` between neighbours.

    Chains form within each hour first. What is left per server is a few
    chains an hour, so a busy server's rows never meet in one task.
    """
    critical = incidents.where((F.upper("severity") == "CRITICAL") & F.col("server_id").isNotNull())
    at = F.col("incident_timestamp")
    single = critical.select("server_id", hour_bucket(at).alias("_hour"), at.alias("chain_start"), at.alias("chain_end"),
                             F.lit(1).cast("bigint").alias("incident_count"))
    chains = _join_close(_join_close(single, ["server_id", "_hour"], gap), ["server_id"], gap)
    return chains.select("server_id", "chain_start", "chain_end",
                         seconds_between(F.col("chain_start"), F.col("chain_end")).alias("duration_seconds"),
                         "incident_count")


def event_precursors(incidents: DataFrame, min_s: int = 5, max_s: int = 90) -> DataFrame:
    """How often each event type comes ``min_s`` to ``max_s`` seconds before or after each other type.

    Servers with the same number (APP-007, API-007) form a unit. A range
    frame collects the types around each incident, over one row per type
    and instant. Frames run within blocks of an hour; incidents near a
    block's edge are copied to its neighbour, so a busy unit is spread out.
    """
    second, block = 1_000_000, 3600 * 1_000_000
    unit = F.substring_index("server_id", "-", -1)
    rows = incidents.where(F.col("event_type").isNotNull() & F.col("server_id").contains("-")).groupBy(
        unit.alias("unit"), "event_type", micros(F.col("incident_timestamp")).alias("at")).agg(
        F.count(F.lit(1)).alias("n"))
    reach = [F.floor((F.col("at") + shift * second) / block) for shift in (-max_s, 0, max_s)]
    spread = rows.withColumn("block", F.explode(F.array_distinct(F.array(*reach))))
    near = Window.partitionBy("unit", "block").orderBy("at")
    types = F.collect_set("event_type")
    around = spread.withColumns({"before": types.over(near.rangeBetween(-max_s * second, -min_s * second)),
                                 "after": types.over(near.rangeBetween(min_s * second, max_s * second))})
    met = around.where(F.col("block") == reach[1]).select(
        F.col("event_type").alias("later_type"), "n", "before", "after",
        F.explode(F.array_union("before", "after")).alias("earlier_type"))

    def count(side: str):
        return F.sum(F.when(F.array_contains(side, F.col("earlier_type")), F.col("n")).otherwise(0))

    counts = met.groupBy("earlier_type", "later_type").agg(count("before").alias("preceded"),
                                                           count("after").alias("followed"))
    later = rows.groupBy(F.col("event_type").alias("later_type")).agg(F.sum("n").alias("later_count"))
    # A row per pair of event types, of which there are few.
    pairs = later.select(F.col("later_type").alias("earlier_type")).crossJoin(later)
    preceded, followed = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("preceded", "followed"))
    return pairs.join(counts, ["earlier_type", "later_type"], "left").select(
        "earlier_type", "later_type", "later_count", preceded.alias("preceded_count"), followed.alias("followed_count"),
        F.when(followed > 0, preceded / followed).alias("lead"))
