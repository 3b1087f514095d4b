"""Pipeline monitoring and data-quality jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import event_schema, workload
from faultline.operators import monitoring as mon
from faultline.operators import quality as q
from faultline.plans.star import Star
from faultline.session import stash, work_dir
from faultline.sources.tables import read_table

AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59)
PROBE_AS_OF = dt.datetime(2026, 6, 30, 12, 0, 0)
FRESHNESS_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)
ISSUES_AS_OF = dt.datetime(2026, 7, 3, 23, 59, 59)
RECENT_FROM = dt.datetime(2026, 6, 24)
CONSUMER_GROUP = "incident-consumer"
TOPIC = "raw_incidents"


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.consumer_lag(read_table(spark, data_dir, "incident_messages"),
                            read_table(spark, data_dir, "offset_commits"))


def ingest_window_stats(spark: SparkSession, data_dir: str, as_of: dt.datetime = PROBE_AS_OF) -> DataFrame:
    return mon.ingest_window(read_table(spark, data_dir, "landed_incidents"), as_of, minutes=5)


def ingest_health_probe(spark: SparkSession, data_dir: str, out: str | None = None,
                        as_of: dt.datetime = PROBE_AS_OF, group: str = CONSUMER_GROUP, topic: str = TOPIC) -> DataFrame:
    """Append one pipeline health row to the metrics table ``out`` and return that table."""
    out = out or f"{work_dir(spark, 'health')}/metrics"
    stats = mon.ingest_window(read_table(spark, data_dir, "landed_incidents"), as_of, minutes=5)
    row = mon.pipeline_health(stats, consumer_lag(spark, data_dir), as_of, group, topic)
    mon.append_pipeline_health(row, out)
    return spark.read.schema(row.schema).parquet(out)


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.load_stats(read_table(spark, data_dir, "load_runs"))


def slowest_queries(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return mon.slowest_queries(read_table(spark, data_dir, "query_history"), as_of, k=100)


def query_time_breakdown(spark: SparkSession, data_dir: str, out: str | None = None,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write where the slowest queries spent their time as CSV without a header to the new folder ``out``."""
    rows = stash(mon.query_time_breakdown(read_table(spark, data_dir, "query_history"), as_of, k=100), "query-times")
    rows.coalesce(1).write.csv(out or f"{work_dir(spark, 'query-times')}/report", header=False)
    return rows


def slow_query_log(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append new slow queries to the log at ``table`` (a fresh one if not given) and return it."""
    return mon.append_slow_queries(read_table(spark, data_dir, "query_history"),
                                   table or f"{work_dir(spark, 'slow-queries')}/log")


def daily_credit_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.daily_credit_quota(read_table(spark, data_dir, "warehouse_metering"), quota=100.0)


def source_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    return mon.source_freshness({"raw.incidents": read_table(spark, data_dir, "landed_incidents"),
                                 "raw.invalid_incidents": read_table(spark, data_dir, "rejected_incidents")},
                                as_of)


def run_quality_suite(spark: SparkSession, data_dir: str, out: str | None = None, as_of: dt.datetime = AS_OF,
                      custom: Mapping[str, str] | None = None) -> DataFrame:
    """Check the eight expectations on the incident fact, and any further ones.

    ``custom`` names them, each with the SQL condition of a row that fails it.

    The results and the overall one are saved as JSON in the folders
    ``checks`` and ``overall`` under ``out``.
    """
    out = out or work_dir(spark, "quality")
    results = stash(q.incident_suite(Star.load(spark, data_dir).fact, as_of, custom=custom), "quality")
    q.save_suite(results, f"{out}/checks")
    q.save_suite(q.suite_passed(results), f"{out}/overall")
    return results


REGIONS = ("Bangalore", "Singapore", "Tokyo")
SEVERITIES = ("INFO", "WARNING", "CRITICAL")
COUNTERS = ("cpu_spike_count", "memory_spike_count", "api_latency_count", "auth_failure_count")

#: What the landing tables and the models promise of their columns.
PROMISED = {
    "incidents": q.ColumnTests(
        not_null=["incident_id", "timestamp", "server_id", "region", "event_type", "severity", "ingested_at"],
        unique=["incident_id"], accepted={"region": REGIONS, "severity": SEVERITIES}),
    "invalid_incidents": q.ColumnTests(not_null=["incident_id", "ingested_at"], unique=["incident_id"]),
    "stg_events": q.ColumnTests(not_null=["incident_id", "timestamp", "server_id"], accepted={"severity": SEVERITIES}),
    "stg_incidents": q.ColumnTests(
        not_null=["incident_id", "incident_timestamp", "incident_date", "incident_hour", "server_id", "region", "region_clean",
                  "event_type", "severity", "ingested_at"],
        unique=["incident_id"], accepted={"severity": SEVERITIES, "region_clean": REGIONS},
        references={"region_clean": ("dim_regions", "region_name")}),
    "stg_incident_metrics": q.ColumnTests(not_null=["server_id", "incident_hour", *COUNTERS, "last_ingested_at"]),
    "fct_incidents": q.ColumnTests(
        not_null=["incident_id", "server_id", "region_key", "event_date", "severity", "event_type", *COUNTERS, "ingested_at"],
        unique=["incident_id"], accepted={"severity": SEVERITIES},
        references={"incident_id": ("stg_incidents", "incident_id"), "region_key": ("dim_regions", "region_id"),
                    "server_id": ("dim_servers", "server_id")}),
    "fct_metrics": q.ColumnTests(references={"server_id": ("dim_servers", "server_id")}),
    "dim_regions": q.ColumnTests(
        not_null=["region_id", "region_name", "timezone", "is_active", "dbt_valid_from"],
        unique=["region_id", "region_name"], accepted={"region_name": REGIONS}),
    "dim_servers": q.ColumnTests(not_null=["server_id"], unique=["server_id"]),
}


def model_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the landing tables and models keep what they promise: see ``PROMISED``."""
    s = Star.load(spark, data_dir)
    tables = {"incidents": s.raw, "invalid_incidents": read_table(spark, data_dir, "rejected_incidents"), "stg_events": s.stg_events,
              "stg_incidents": s.stg_incidents, "stg_incident_metrics": s.counters, "fct_incidents": s.fact, "fct_metrics": s.hourly,
              "dim_regions": s.regions, "dim_servers": s.servers}
    return q.run_column_tests(tables, PROMISED)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.load(spark, data_dir)
    return q.reconcile(s.raw, s.stg_incidents)


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.date_gaps(Star.load(spark, data_dir).raw, F.to_date("timestamp"))


def issue_breakdown(spark: SparkSession, data_dir: str, as_of: dt.datetime = ISSUES_AS_OF) -> DataFrame:
    return q.issue_breakdown(read_table(spark, data_dir, "landed_incidents"),
                             read_table(spark, data_dir, "rejected_incidents"), as_of)


def table_profile(spark: SparkSession, data_dir: str, as_of: dt.datetime = ISSUES_AS_OF) -> DataFrame:
    return q.table_profile(read_table(spark, data_dir, "landed_incidents"),
                           read_table(spark, data_dir, "rejected_incidents"),
                           read_table(spark, data_dir, "load_runs"), as_of)


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.latency_percentiles(read_table(spark, data_dir, "landed_incidents"))


def attribute_warehouse_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per day, warehouse and user, and what idle hours cost."""
    return mon.attribute_costs(read_table(spark, data_dir, "query_history"),
                               read_table(spark, data_dir, "warehouse_metering"))


def severity_classification_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.severity_disagreements(read_table(spark, data_dir, "landed_incidents"))


def query_pattern_costs(spark: SparkSession, data_dir: str, recent_from: dt.datetime = RECENT_FROM) -> DataFrame:
    """What queries cost in all, grouped by statements that differ only in their values."""
    return workload.pattern_costs(read_table(spark, data_dir, "query_history"), recent_from)


def warehouse_concurrency(spark: SparkSession, data_dir: str, limit: int = 8) -> DataFrame:
    """How many queries each warehouse served at once, by hour."""
    return workload.concurrency(read_table(spark, data_dir, "query_history"), limit)


def track_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of the topic's events by day, and which of them are new or gone."""
    return event_schema.schema_changes(read_table(spark, data_dir, "incident_messages"))


__all__ = [
    "query_pattern_costs", "warehouse_concurrency", "track_event_schema",
    "ingest_latency_percentiles", "attribute_warehouse_costs", "severity_classification_check",
    "consumer_lag", "ingest_window_stats", "ingest_health_probe", "load_stats", "slowest_queries",
    "query_time_breakdown", "slow_query_log", "daily_credit_quota", "source_freshness", "run_quality_suite",
    "model_column_tests", "reconcile_counts", "date_gaps", "issue_breakdown", "table_profile",
]
