"""Staging models, dimensions and facts of the incident star schema.

Lineage::

    raw ─┬─ stg_events (all rows) ─┬─ dim_servers
         │                         ├─ fct_metrics ─ mart_dashboard
         │                         └─ fct_incidents ← dim_regions, counters
         └─ stg_incidents (latest row per id) ─ server_hour_counters

All functions are lazy; a caller composes them into one plan or writes
the intermediate tables with ``faultline.plans.star``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.functions.regions import clean_region, region_key, strip_spaces
from faultline.functions.time import hour_bucket
from faultline.sources.tables import RAW_COLUMNS

COUNTER_TYPES = [
    ("cpu_spike_count", "cpu_spike"),
    ("memory_spike_count", "memory_full"),
    ("api_latency_count", "api_latency"),
    ("auth_failure_count", "auth_failure"),
]
COUNTER_COLUMNS = [name for name, _ in COUNTER_TYPES]
METRICS = ["cpu_percent", "memory_percent", "api_latency_ms"]


def stg_events(raw: DataFrame) -> DataFrame:
    """All raw rows, the 11 landing columns, no cleaning or dedup."""
    return raw.select(*RAW_COLUMNS)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """First row per key under ``order``.

    A ``row_number() == 1`` filter, which Spark plans with a partial
    WindowGroupLimit before the shuffle, so repeated keys are thinned
    map-side and only one candidate per key and task is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def stg_incidents(raw: DataFrame) -> DataFrame:
    """Latest loaded row per incident_id, with date, hour of day and a cleaned region."""
    latest = latest_per_key(raw.select(*RAW_COLUMNS), ["incident_id"], [F.col("ingested_at").desc()])
    return latest.select(
        "incident_id",
        F.col("timestamp").alias("incident_timestamp"),
        "server_id", "region", "event_type", "severity", *METRICS, "metadata", "ingested_at",
        F.to_date("timestamp").alias("incident_date"),
        F.hour("timestamp").alias("incident_hour"),
        clean_region(F.col("region")).alias("region_clean"),
    )


def incidents_cleaned(raw: DataFrame) -> DataFrame:
    """Every landed row with normalized values and its rank among the loads of its incident.

    Rank 1 is the latest load. Server ids are upper-cased and types
    lower-cased, both without outer spaces; blank metadata becomes ``{}``.
    """
    loads = Window.partitionBy("incident_id").orderBy(F.col("ingested_at").desc())
    metadata = strip_spaces(F.col("metadata"))
    cleaned = {
        "server_id": F.upper(strip_spaces(F.col("server_id"))),
        "region": clean_region(F.col("region")),
        "event_type": F.lower(strip_spaces(F.col("event_type"))),
        "severity": F.upper(strip_spaces(F.col("severity"))),
        "metadata": F.when(metadata != "", metadata).otherwise("{}"),
    }
    return raw.select(*RAW_COLUMNS, F.row_number().over(loads).alias("dedup_rank")).withColumns(cleaned)


def server_hour_counters(stg_inc: DataFrame) -> DataFrame:
    """WARNING/CRITICAL counts per server and hour of day (all dates pooled), by type."""
    return (
        stg_inc.where(F.col("severity").isin("WARNING", "CRITICAL"))
        .groupBy("server_id", "incident_hour")
        .agg(*[F.count_if(F.col("event_type") == t).cast("bigint").alias(n) for n, t in COUNTER_TYPES],
             F.max("ingested_at").alias("last_ingested_at"))
    )


def dim_servers(stg_ev: DataFrame) -> DataFrame:
    """First and last event time per server; the display name is the id."""
    return (
        stg_ev.groupBy("server_id")
        .agg(F.min("timestamp").alias("first_seen_at"), F.max("timestamp").alias("last_seen_at"))
        .withColumn("server_name", F.col("server_id"))
    )


def enrich(events: DataFrame) -> DataFrame:
    """Add region_key (trimmed, capitalized region looked up in the dimension) and event_date."""
    return events.withColumn("region_key", region_key(F.col("region"))).withColumn(
        "event_date", F.to_date("timestamp"))


def attach_counters(enriched: DataFrame, counters: DataFrame) -> DataFrame:
    """Left join the pooled server-hour counters on (server_id, hour of day); missing -> 0.

    The counter table has at most 24 rows per server, so AQE broadcasts it
    when its measured size is under the broadcast threshold and falls back
    to a shuffle join (with skew splitting of hot servers) beyond it.
    """
    c = counters.select(
        F.col("server_id").alias("_c_server"), F.col("incident_hour").alias("_c_hour"), *COUNTER_COLUMNS)
    joined = enriched.withColumn("_hour", F.hour("timestamp")).join(
        c, (F.col("server_id") == F.col("_c_server")) & (F.col("_hour") == F.col("_c_hour")), "left")
    out = [c_ for c_ in enriched.columns] + [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                             for n in COUNTER_COLUMNS]
    return joined.select(*out)


def fct_incidents(raw: DataFrame) -> DataFrame:
    """Incident fact: every raw row (repeats kept), region_key, event_date and four counters."""
    counters = server_hour_counters(stg_incidents(raw))
    return attach_counters(enrich(stg_events(raw)), counters)


def fct_metrics(stg_ev: DataFrame) -> DataFrame:
    """Per server and calendar hour: volume, metric means (NULLs ignored), severity counts."""
    return (
        stg_ev.groupBy("server_id", hour_bucket(F.col("timestamp")).alias("hour_bucket"))
        .agg(F.count(F.lit(1)).alias("event_count"),
             *[F.avg(m).alias(f"avg_{m}") for m in METRICS],
             F.count_if(F.col("severity") == "INFO").cast("bigint").alias("info_count"),
             F.count_if(F.col("severity") == "WARNING").cast("bigint").alias("warning_count"),
             F.count_if(F.col("severity") == "CRITICAL").cast("bigint").alias("critical_count"))
    )


def hourly_sums(events: DataFrame) -> DataFrame:
    """Per server and hour what ``fct_metrics`` is made of, as sums and counts that can be added to others."""
    return events.groupBy("server_id", hour_bucket(F.col("timestamp")).alias("hour_bucket")).agg(
        F.count("*").alias("event_count"),
        *[f(m).alias(f"{name}_{m}") for m in METRICS for name, f in (("sum", F.sum), ("count", F.count))],
        *[F.count_if(F.col("severity") == s).alias(f"{s.lower()}_count") for s in ("INFO", "WARNING", "CRITICAL")])


def add_hours(sums: DataFrame) -> DataFrame:
    """One row per server and hour from any number of their partial sums."""
    keys = ["server_id", "hour_bucket"]
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums.columns if c.startswith(("sum_", "count_")) or c.endswith("_count")])


def hourly_means(sums: DataFrame) -> DataFrame:
    """The hourly metrics, in the columns of ``fct_metrics``, from partial sums."""
    means = [F.try_divide(f"sum_{m}", f"count_{m}").alias(f"avg_{m}") for m in METRICS]
    return add_hours(sums).select("server_id", "hour_bucket", "event_count", *means, "info_count", "warning_count", "critical_count")


def mart_dashboard(metrics: DataFrame) -> DataFrame:
    """Hourly metrics with a display name for the dashboard."""
    return metrics.withColumn("server_name", F.col("server_id"))


SEVERITY_SCORE = {"INFO": 1, "WARNING": 2, "CRITICAL": 3}


def incidents_daily_agg(stg_inc: DataFrame, as_of: Column) -> DataFrame:
    """Per date, cleaned region and type: count, mean severity score (decimal), max CPU."""
    score = F.when(F.col("severity") == "INFO", 1).when(F.col("severity") == "WARNING", 2) \
        .when(F.col("severity") == "CRITICAL", 3)
    mean = F.sum(score).cast("decimal(20,0)") / F.count(score).cast("decimal(20,0)")
    return (
        stg_inc.groupBy(F.col("incident_date").alias("date"), F.col("region_clean").alias("region"), "event_type")
        .agg(F.count(F.lit(1)).alias("incident_count"),
             F.round(mean, 2).cast("decimal(10,2)").alias("avg_severity_score"),
             F.max("cpu_percent").alias("max_cpu_percent"))
        .withColumn("created_at", as_of)
    )


def dim_date(spark: SparkSession, bounds: DataFrame) -> DataFrame:
    """Gap-free calendar between the ``start`` and ``end`` dates of a one-row frame.

    The fiscal year runs July to June and is labelled by the calendar year
    in which it ends.
    """
    days = bounds.select(F.explode(F.sequence(F.col("start"), F.col("end"))).alias("date"))
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.weekofyear(d).alias("iso_week"),
        F.date_sub(d, F.weekday(d)).alias("week_start"),
        (F.year(d) + F.when(F.month(d) >= 7, 1).otherwise(0)).alias("fiscal_year"),
    )
