"""Reporting views over the incident fact, and the recent-window summaries.

Views that join the region dimension aggregate first and join the three
dimension rows afterwards (broadcast: the dimension has a fixed size).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.time import hour_bucket, ntz, whole_hours_between
from faultline.operators.models import COUNTER_COLUMNS, METRICS


def _active(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Fact rows whose region_key resolves to an active region, with name and zone."""
    dims = F.broadcast(regions.where("is_active").select(
        F.col("region_id").alias("region_key"), "region_name", "timezone"))
    return fact.where(F.col("region_key").isNotNull()).join(dims, "region_key", "inner")


def _exact_sev_counts() -> list[Column]:
    return [F.count_if(F.col("severity") == s).cast("bigint").alias(f"{s.lower()}_count")
            for s in ("INFO", "WARNING", "CRITICAL")]


def _metric_avgs(prefix: str = "avg_") -> list[Column]:
    return [F.avg(m).alias(f"{prefix}{m}") for m in METRICS]


def incidents_full_view(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Incident detail with hour of day, server name, region name and zone; active regions only."""
    return _active(fact, regions).select(
        "incident_id", F.col("timestamp").alias("incident_timestamp"), "event_date",
        F.hour("timestamp").alias("incident_hour"), "server_id", F.col("server_id").alias("server_name"),
        "region_key", "region_name", "timezone", "event_type", "severity", *METRICS, *COUNTER_COLUMNS,
        "metadata", "ingested_at")


def hourly_metrics_view(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Per hour, server and region: volume, metric means, severity counts, with attributes."""
    agg = (fact.where(F.col("region_key").isNotNull())
           .groupBy(hour_bucket(F.col("timestamp")).alias("hour_bucket"), "server_id", "region_key")
           .agg(F.count(F.lit(1)).alias("event_count"), *_metric_avgs(), *_exact_sev_counts()))
    dims = F.broadcast(regions.where("is_active").select(
        F.col("region_id").alias("region_key"), "region_name", "timezone"))
    return agg.join(dims, "region_key", "inner").select(
        "hour_bucket", "server_id", F.col("server_id").alias("server_name"), "region_key", "region_name",
        "timezone", "event_count", *[f"avg_{m}" for m in METRICS], "info_count", "warning_count",
        "critical_count")


def daily_incidents_view(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Per date, raw region, region name, type and severity: count, means, summed counters."""
    return (_active(fact, regions)
            .groupBy("event_date", "region", "region_name", "event_type", "severity")
            .agg(F.count(F.lit(1)).alias("incident_count"), *_metric_avgs(),
                 F.sum("cpu_spike_count").cast("bigint").alias("total_cpu_spikes"),
                 F.sum("memory_spike_count").cast("bigint").alias("total_memory_spikes"),
                 F.sum("api_latency_count").cast("bigint").alias("total_api_latency_events"),
                 F.sum("auth_failure_count").cast("bigint").alias("total_auth_failures")))


def hourly_incidents_view(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Per hour, raw region, region name, server, type and severity: count and means."""
    return (_active(fact, regions)
            .groupBy(hour_bucket(F.col("timestamp")).alias("hour_bucket"), "region", "region_name",
                     "server_id", F.col("server_id").alias("server_name"), "event_type", "severity")
            .agg(F.count(F.lit(1)).alias("incident_count"), *_metric_avgs()))


def server_health_view(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Scorecard per server of the server dimension, NULL server included.

    The dimension and the incident statistics are both aggregates of the
    same rows by server_id, so one aggregation yields both; the NULL
    server's row keeps its first/last seen times but, as NULL joins to
    nothing, zero counts and NULL statistics.
    """
    agg = fact.groupBy("server_id").agg(
        F.min("timestamp").alias("first_seen_at"), F.max("timestamp").alias("last_seen_at"),
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("severity") == s).cast("bigint").alias(f"_{s.lower()}")
          for s in ("CRITICAL", "WARNING", "INFO")],
        *_metric_avgs("_avg_"))
    known = F.col("server_id").isNotNull()

    def stat(c: str, zero: bool) -> Column:
        return F.when(known, F.col(c)).otherwise(F.lit(0) if zero else F.lit(None))

    return agg.select(
        "server_id", F.col("server_id").alias("server_name"), "first_seen_at", "last_seen_at",
        stat("_n", True).cast("bigint").alias("total_incidents"),
        stat("_critical", True).cast("bigint").alias("critical_incidents"),
        stat("_warning", True).cast("bigint").alias("warning_incidents"),
        stat("_info", True).cast("bigint").alias("info_incidents"),
        *[stat(f"_avg_{m}", False).cast("double").alias(f"avg_{m}") for m in METRICS],
        F.when(known, F.col("last_seen_at")).alias("last_incident_at"),
        whole_hours_between(F.col("last_seen_at"), ntz(as_of)).cast("bigint").alias("hours_since_last_seen"),
    )


def regional_summary(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Every active region: distinct servers, counts by severity, means, last incident.

    Aggregates the fact by region_key first; the dimension then joins three
    aggregated rows, so regions without incidents still appear with zeros.
    """
    agg = (fact.where(F.col("region_key").isNotNull()).groupBy("region_key")
           .agg(F.count_distinct("server_id").alias("active_servers"),
                F.count(F.lit(1)).alias("total_incidents"),
                *[F.count_if(F.col("severity") == s).cast("bigint").alias(f"{s.lower()}_incidents")
                  for s in ("CRITICAL", "WARNING", "INFO")],
                *_metric_avgs(), F.max("timestamp").alias("last_incident_at")))
    dims = regions.where("is_active").select("region_id", "region_name", "timezone")
    # At most one aggregated row per region key, so broadcasting it is bounded.
    agg = F.broadcast(agg)
    joined = dims.join(agg, dims["region_id"] == agg["region_key"], "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return joined.select(
        "region_id", "region_name", "timezone", zero("active_servers"), zero("total_incidents"),
        zero("critical_incidents"), zero("warning_incidents"), zero("info_incidents"),
        *[f"avg_{m}" for m in METRICS], "last_incident_at")


def since(raw: DataFrame, as_of: dt.datetime, delta: dt.timedelta) -> DataFrame:
    """Rows with timestamp at or after as_of - delta (no upper bound)."""
    return raw.where(F.col("timestamp") >= ntz(as_of - delta))


def severity_last_24h(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    return since(raw, as_of, dt.timedelta(hours=24)).groupBy("severity").agg(
        F.count(F.lit(1)).alias("incident_count"))


def avg_cpu_7d(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    return since(raw, as_of, dt.timedelta(days=7)).groupBy("server_id").agg(
        F.avg("cpu_percent").alias("avg_cpu_percent"))


def incident_summary_24h(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    return since(raw, as_of, dt.timedelta(hours=24)).groupBy("server_id").agg(
        F.count(F.lit(1)).alias("incident_count"), F.avg("api_latency_ms").alias("avg_api_latency_ms"))


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows under a total order, with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows); only those k rows are numbered in a single final partition.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_servers_30d(raw: DataFrame, as_of: dt.datetime, k: int = 10) -> DataFrame:
    counts = since(raw, as_of, dt.timedelta(days=30)).groupBy("server_id").agg(
        F.count(F.lit(1)).alias("incident_count"))
    top = ranked_top(counts, k, [F.col("incident_count").desc(), F.col("server_id").asc_nulls_last()])
    return top.select("rank", "server_id", "incident_count")


def incidents_since(enriched: DataFrame, servers: DataFrame, start: dt.date) -> DataFrame:
    """Incidents of named servers from a start date on, with their metrics and the server's name."""
    rows = enriched.where(F.col("event_date") >= F.lit(start))
    return rows.join(servers.select("server_id", "server_name"), "server_id").select(
        "event_date", "server_id", "server_name", "event_type", "severity", "cpu_percent", "memory_percent",
        "api_latency_ms")


def server_cpu_by_region(enriched: DataFrame, regions: DataFrame, start: dt.date) -> DataFrame:
    """Distinct (region_name, server's average CPU) pairs since a date."""
    rows = enriched.where((F.to_date("timestamp") >= F.lit(start)) & F.col("server_id").isNotNull())
    cpu = rows.groupBy("server_id").agg(F.avg("cpu_percent").alias("avg_cpu_percent"))
    pairs = rows.where(F.col("region_key").isNotNull()).select("server_id", "region_key").distinct()
    dims = F.broadcast(regions.select(F.col("region_id").alias("region_key"), "region_name"))
    return (pairs.join(dims, "region_key").join(cpu, "server_id")
            .select("region_name", "avg_cpu_percent").distinct())


def daily_server_sketches(raw: DataFrame) -> DataFrame:
    """A sketch per date of the servers that reported incidents: some kilobytes, however many rows the date has."""
    known = raw.where(F.col("server_id").isNotNull())
    return known.groupBy(F.to_date("timestamp").alias("event_date")).agg(F.hll_sketch_agg("server_id", F.lit(12)).alias("servers"))


def servers_since(sketches: DataFrame, start: dt.date) -> DataFrame:
    """An estimate of the distinct servers since a date, from the daily sketches alone; within some percent."""
    merged = sketches.where(F.col("event_date") >= F.lit(start)).agg(F.hll_union_agg("servers").alias("servers"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("servers"), F.lit(0)).alias("server_estimate"))


def hourly_type_server_slice(raw: DataFrame, types: Sequence[str], servers: Sequence[str],
                             as_of: dt.datetime) -> DataFrame:
    rows = since(raw, as_of, dt.timedelta(hours=24)).where(
        F.col("event_type").isin(*types) & F.col("server_id").isin(*servers))
    return rows.groupBy("event_type", "server_id", hour_bucket(F.col("timestamp")).alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("event_count"), F.avg("cpu_percent").alias("avg_cpu"))
