"""Assistant tool queries, scoping, exports, incremental loads and pattern finders as jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.time import ntz
from faultline.operators import incremental as inc
from faultline.operators import lookups, models, patterns
from faultline.operators.star_store import StarStore
from faultline.plans.star import Star
from faultline.session import work_dir
from faultline.sources.tables import read_table

AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59)
TOOL_REGION = "Bangalore"
TOOL_EVENT_TYPE = "auth_failure"
TOOL_DATE_RANGE = "7 days"
HISTORY_SERVER = "API-017"
HISTORY_DAYS = 7
PRINCIPAL = "apac-duty@example.net"
RETENTION_AS_OF = dt.datetime(2026, 7, 10, 0, 0, 0)
RETENTION_DAYS = 30
LOAD_CUT = dt.datetime(2026, 6, 20, 10, 30, 0)
LOOKBACK_DAYS = 4
DEFAULT_ADHOC_SQL = (
    "SELECT region_key, event_type, count(*) AS incidents, "
    "count_if(upper(severity) = 'CRITICAL') AS critical_incidents "
    "FROM fct_incidents GROUP BY region_key, event_type"
)


def query_incidents(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, region: str = TOOL_REGION,
                    event_type: str = TOOL_EVENT_TYPE, date_range: str = TOOL_DATE_RANGE) -> DataFrame:
    return lookups.query_incidents(Star.load(spark, data_dir).enriched, region, event_type,
                                   date_range, as_of)


def incident_history(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                     server_id: str = HISTORY_SERVER, days: int = HISTORY_DAYS) -> DataFrame:
    return lookups.incident_history(Star.load(spark, data_dir).raw, server_id, days, as_of)


def latest_incidents(spark: SparkSession, data_dir: str, region: str = TOOL_REGION,
                     event_type: str = TOOL_EVENT_TYPE) -> DataFrame:
    return lookups.latest_incidents(Star.load(spark, data_dir).raw, region, event_type, k=100)


def star_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The star schema models under the names the ad-hoc tool exposes."""
    s = Star.load(spark, data_dir)
    return {"stg_events": s.stg_events, "stg_incidents": s.stg_incidents, "stg_incident_metrics": s.counters,
            "dim_regions": s.regions, "dim_servers": s.servers, "fct_incidents": s.fact,
            "fct_metrics": s.hourly, "mart_dashboard": s.mart}


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run a read-only SELECT/WITH over the star schema; other statements are refused."""
    return lookups.adhoc_sql(spark, sql, star_views(spark, data_dir))


def manager_region_filter(spark: SparkSession, data_dir: str, principal: str = PRINCIPAL) -> DataFrame:
    return lookups.filter_by_principal(Star.load(spark, data_dir).enriched,
                                       read_table(spark, data_dir, "region_managers"), principal)


def local_time_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.local_time(Star.load(spark, data_dir).raw)


def export_daily_json(spark: SparkSession, data_dir: str, out: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write the daily rollup as JSON Lines files to the new folder ``out`` and return the lines."""
    out = out or f"{work_dir(spark, 'daily-json')}/rows"
    lookups.write_json_rows(models.incidents_daily_agg(Star.load(spark, data_dir).stg_incidents, ntz(as_of)), out)
    return spark.read.text(out).withColumnRenamed("value", "json")


def retention_window(spark: SparkSession, data_dir: str, as_of: dt.datetime = RETENTION_AS_OF, days: int = RETENTION_DAYS,
                     folder: str | None = None) -> DataFrame:
    """The incidents laid out by date in the new folder ``folder``, without the dates older than ``days`` before ``as_of``."""
    kept = inc.write_retained(Star.load(spark, data_dir).enriched, folder or work_dir(spark, "retention"), as_of, days)
    return kept.select("incident_id", "timestamp", "ingested_at")


def lookback_refresh(spark: SparkSession, data_dir: str, loaded_until: dt.datetime = LOAD_CUT,
                     days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per date after a four-day lookback reload: rows and rows loaded after the cut."""
    enriched = Star.load(spark, data_dir).enriched
    fact = f"{work_dir(spark, 'lookback')}/fact"
    loaded = enriched.where((F.col("ingested_at") < ntz(loaded_until)) & F.col("event_date").isNotNull())
    inc.write_refreshed_partitions(loaded.repartitionByRange("event_date", "timestamp"), fact)
    refreshed = inc.lookback_refresh(enriched.repartitionByRange("event_date", "timestamp"), fact, days)
    return refreshed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("ingested_at") >= ntz(loaded_until)).alias("late_rows"))


def incremental_star_refresh(spark: SparkSession, data_dir: str, folder: str | None = None, first_until: dt.datetime = LOAD_CUT) -> DataFrame:
    """The incident fact of a stored star schema after two loads of the landing table.

    The first load takes the rows ingested before ``first_until``, the second
    what came after. The tables stay in ``folder``; where it holds some already,
    both loads only add what is new to them.
    """
    raw = Star.load(spark, data_dir).raw
    store = StarStore(spark, folder or work_dir(spark, "star"))
    store.load(raw.where(F.col("ingested_at") < ntz(first_until)))
    store.load(raw)
    return store.fact().drop(*models.METRICS, "metadata")


def correlate_cpu_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.correlate_events(Star.load(spark, data_dir).stg_incidents)


def recurring_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.recurring_window_profile(Star.load(spark, data_dir).stg_incidents)


__all__ = [
    "query_incidents", "incident_history", "latest_incidents", "adhoc_sql", "manager_region_filter",
    "local_time_incidents", "export_daily_json", "retention_window", "lookback_refresh",
    "incremental_star_refresh", "correlate_cpu_latency", "recurring_window_profile",
]
