"""Incident models and reporting views as jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.time import ntz
from faultline.operators import forecast, models, patterns, views
from faultline.operators import incremental as inc
from faultline.operators.layout import describe_files, write_clustered
from faultline.operators.outages import assign_outages, summarize_outages
from faultline.operators.publication import Publication, fact_checks
from faultline.plans.star import Star, refresh_star_schema_tables
from faultline.session import work_dir
from faultline.sources.tables import RAW_COLUMNS

AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59)
SINCE_DATE = dt.date(2026, 6, 1)
CPU_SINCE_DATE = dt.date(2026, 6, 24)
FORECAST_FROM = dt.datetime(2026, 6, 24)
MART_CUT = dt.datetime(2026, 6, 20, 10, 30)
SLICE_TYPES = ("cpu_spike", "memory_full")
SLICE_SERVERS = ("APP-001", "APP-002")

FACT_COLUMNS = RAW_COLUMNS + ["region_key", "event_date"] + models.COUNTER_COLUMNS


def refresh_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all tables of the star schema to ``out_dir`` (a fresh folder if not given) and return the fact.

    The fact has every raw row with its region key, date and pooled counters.
    """
    star = Star.load(spark, data_dir)
    paths = refresh_star_schema_tables(spark, star.raw, out_dir or work_dir(spark, "star"))
    return spark.read.schema(star.fact.schema).parquet(paths["fct_incidents"]).select(*FACT_COLUMNS)


def dedup_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded row of each incident id, with date, hour of day and cleaned region."""
    return Star.load(spark, data_dir).stg_incidents


def server_hour_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """WARNING/CRITICAL counts per server and hour of day, by event type."""
    return Star.load(spark, data_dir).counters


def server_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server dimension: first and last event time per server."""
    return Star.load(spark, data_dir).servers.select("server_id", "first_seen_at", "last_seen_at",
                                                     "server_name")


def hourly_server_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-server volume, metric means and severity counts (the dashboard mart)."""
    return Star.load(spark, data_dir).mart


def incidents_daily_agg(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Deduplicated incidents per date, cleaned region and type with a mean severity score."""
    return models.incidents_daily_agg(Star.load(spark, data_dir).stg_incidents, ntz(as_of))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free calendar over the incident dates."""
    raw = Star.load(spark, data_dir).raw
    bounds = raw.agg(F.min(F.to_date("timestamp")).alias("start"), F.max(F.to_date("timestamp")).alias("end"))
    return models.dim_date(spark, bounds)


def incidents_full_view(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.load(spark, data_dir)
    return views.incidents_full_view(s.fact, s.regions)


def hourly_metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.load(spark, data_dir)
    return views.hourly_metrics_view(s.enriched, s.regions)


def daily_incidents_view(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.load(spark, data_dir)
    return views.daily_incidents_view(s.fact, s.regions)


def hourly_incidents_view(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.load(spark, data_dir)
    return views.hourly_incidents_view(s.enriched, s.regions)


def server_health_view(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return views.server_health_view(Star.load(spark, data_dir).stg_events, as_of)


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: each active region's servers, counts by severity, means and last incident."""
    s = Star.load(spark, data_dir)
    return views.regional_summary(s.enriched, s.regions)


def severity_last_24h(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return views.severity_last_24h(Star.load(spark, data_dir).raw, as_of)


def avg_cpu_7d(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return views.avg_cpu_7d(Star.load(spark, data_dir).raw, as_of)


def incident_summary_24h(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return views.incident_summary_24h(Star.load(spark, data_dir).raw, as_of)


def top_servers_30d(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return views.top_servers_30d(Star.load(spark, data_dir).raw, as_of, k=10)


def server_cpu_by_region(spark: SparkSession, data_dir: str, start: dt.date = CPU_SINCE_DATE) -> DataFrame:
    s = Star.load(spark, data_dir)
    return views.server_cpu_by_region(s.enriched, s.regions, start)


def approx_distinct_servers(spark: SparkSession, data_dir: str, start: dt.date = SINCE_DATE, out: str | None = None) -> DataFrame:
    """An estimate of the distinct servers since ``start``, from daily sketches stored in the new folder ``out``, beside the exact number."""
    out = out or f"{work_dir(spark, 'sketches')}/daily_servers"
    raw = Star.load(spark, data_dir).raw
    views.daily_server_sketches(raw).coalesce(1).write.parquet(out)
    exact = raw.where(F.to_date("timestamp") >= F.lit(start)).agg(F.count_distinct("server_id").alias("exact_servers"))
    return views.servers_since(spark.read.parquet(out), start).crossJoin(exact)


def hourly_type_server_slice(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                             event_types: Sequence[str] = SLICE_TYPES, servers: Sequence[str] = SLICE_SERVERS) -> DataFrame:
    return views.hourly_type_server_slice(Star.load(spark, data_dir).raw, event_types, servers, as_of)


def incidents_cleaned(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the cleaned staging table to the new folder ``out``, by date and within it by region and time."""
    out = out or f"{work_dir(spark, 'cleaned')}/incidents"
    rows = models.incidents_cleaned(Star.load(spark, data_dir).raw)
    dated = rows.withColumn("event_date", F.to_date("timestamp"))
    order = ["event_date", "region", "timestamp"]
    dated.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("event_date").parquet(out)
    return spark.read.schema(dated.schema).parquet(out).select(*rows.columns)


def incidents_since(spark: SparkSession, data_dir: str, since: dt.date = SINCE_DATE) -> DataFrame:
    s = Star.load(spark, data_dir)
    return views.incidents_since(s.enriched, s.servers, since)


def incident_chain(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Chains of critical incidents per server."""
    return patterns.incident_chains(Star.load(spark, data_dir).stg_incidents, gap)


def mine_event_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which event types tend to come shortly before which others on servers of the same number."""
    return patterns.event_precursors(Star.load(spark, data_dir).stg_incidents)


def forecast_incident_volume(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FORECAST_FROM) -> DataFrame:
    """A week's hourly incident counts per event type, forecast and actual."""
    return forecast.hourly_volume(Star.load(spark, data_dir).stg_incidents, cutoff)


def refresh_dashboard_mart(spark: SparkSession, data_dir: str, folder: str | None = None,
                           cut: dt.datetime = MART_CUT) -> DataFrame:
    """The hourly server mart in ``folder`` after a load of the rows before ``cut`` and one of the others."""
    folder = folder or work_dir(spark, "mart")
    raw, loaded = Star.load(spark, data_dir).raw, F.col("ingested_at")
    inc.refresh_mart(raw.where(loaded < ntz(cut)), folder)
    return inc.refresh_mart(raw.where(loaded >= ntz(cut)), folder)


def cluster_incident_fact(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the fact in the new folder ``out``, clustered for lookups by hour, server, severity or type; returns what each file covers."""
    out = out or f"{work_dir(spark, 'clustered')}/fct_incidents"
    write_clustered(Star.load(spark, data_dir).fact, out, {"event_type": 2, "severity": 3, "timestamp": 4, "server_id": 4}, files=96)
    return describe_files(spark.read.parquet(out), ["timestamp", "server_id", "severity", "event_type"])


def outage_groups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the critical incidents with their ``outage_id`` in the new folder ``out``; returns one row per outage."""
    out = out or f"{work_dir(spark, 'outages')}/incidents"
    assigned = assign_outages(Star.load(spark, data_dir).stg_incidents)
    assigned.write.parquet(out)
    return summarize_outages(spark.read.schema(assigned.schema).parquet(out))


def publish_checked_fact(spark: SparkSession, data_dir: str, folder: str | None = None, max_failed: float = 0.05,
                         further: Mapping[str, str] | None = None) -> DataFrame:
    """Publish the fact rows that pass every check in ``folder`` and return those in quarantine, with the checks that they fail.

    ``further`` names more checks, each with the SQL condition of a row that fails
    it. ``Publication(folder).read(spark)`` is the published table.
    """
    publication = Publication(folder or work_dir(spark, "published"))
    checks = fact_checks() | {name: F.expr(condition) for name, condition in (further or {}).items()}
    quarantine = publication.publish(Star.load(spark, data_dir).fact, checks, max_failed)
    return quarantine.select("incident_id", "timestamp", "server_id", "region", "severity", "cpu_percent", "ingested_at", "failed_checks")


__all__ = [
    "outage_groups",
    "publish_checked_fact",
    "refresh_star_schema",
    "dedup_incidents",
    "server_hour_counters",
    "server_registry",
    "hourly_server_metrics",
    "incidents_daily_agg",
    "date_dimension",
    "incidents_full_view",
    "hourly_metrics_view",
    "daily_incidents_view",
    "hourly_incidents_view",
    "server_health_view",
    "regional_summary",
    "severity_last_24h",
    "avg_cpu_7d",
    "incident_summary_24h",
    "top_servers_30d",
    "server_cpu_by_region",
    "approx_distinct_servers",
    "hourly_type_server_slice",
    "incidents_cleaned",
    "incidents_since",
    "incident_chain",
    "mine_event_precursors",
    "forecast_incident_volume",
    "refresh_dashboard_mart",
    "cluster_incident_fact",
]
