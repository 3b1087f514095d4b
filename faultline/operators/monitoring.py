"""Pipeline and workload monitoring: ingest windows, consumer lag, loads, query log, credits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.time import hour_bucket, instant, ntz, seconds_between, utc_date
from faultline.session import is_written

MONITORING_MARKERS = ("QUERY_HISTORY", "ACCOUNT_USAGE")


def ingest_window(raw: DataFrame, as_of: dt.datetime, minutes: int = 5) -> DataFrame:
    """Rows loaded at or after as_of - minutes (no upper bound) and their mean event-to-load seconds."""
    rows = raw.where(F.col("ingested_at") >= ntz(as_of - dt.timedelta(minutes=minutes)))
    return rows.agg(F.count(F.lit(1)).alias("row_count"),
                    F.avg(seconds_between(F.col("timestamp"), F.col("ingested_at"))).alias("avg_latency_seconds"))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and topic: partitions and the summed lag of end offsets over commits.

    End offsets come from one aggregation over the messages; the latest
    commit per partition (ties: the larger offset) from one over the commit
    history. Both are small, one row per partition.
    """
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset"))["committed_offset"].alias("_committed"))
    groups = commits.select("group_id", "topic").distinct()
    per_part = groups.join(ends, "topic", "left").join(latest, ["group_id", "topic", "partition"], "left")
    lag = F.col("_end") - F.coalesce(F.col("_committed"), F.lit(0))
    return per_part.groupBy("group_id", "topic").agg(
        F.count("partition").alias("partitions"), F.coalesce(F.sum(lag), F.lit(0)).cast("bigint").alias("consumer_lag"))


def pipeline_health(window_stats: DataFrame, lag: DataFrame, as_of: dt.datetime, group_id: str, topic: str,
                    lag_limit: int = 100_000) -> DataFrame:
    """One health row: recent count, lag of one group and topic (NULL if unknown), latency, alert flag."""
    g = lag.where((F.col("group_id") == group_id) & (F.col("topic") == topic)).agg(
        F.max("consumer_lag").alias("consumer_lag"))
    out = window_stats.crossJoin(g)
    return out.select(ntz(as_of).alias("validation_timestamp"), F.col("row_count").alias("count_5m"),
                      "consumer_lag", F.col("avg_latency_seconds").alias("average_latency_seconds"),
                      F.coalesce(F.col("consumer_lag") > lag_limit, F.lit(False)).alias("lag_exceeded"))


def append_pipeline_health(row: DataFrame, table_path: str) -> None:
    """Append a health row to the pipeline metrics table (created on first write)."""
    row.write.mode("append").parquet(table_path)


def load_stats(runs: DataFrame) -> DataFrame:
    dur = F.when(F.col("finished_at").isNotNull(),
                 (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6)
    return runs.groupBy("source_name", utc_date(F.col("started_at")).alias("load_date")).agg(
        F.count(F.lit(1)).alias("run_count"), F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.avg(dur).alias("avg_duration_seconds"))


def _not_monitoring(markers: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for mk in markers:
        cond = cond & ~F.col("query_text").contains(mk)
    return cond


def _last_day(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    return log.where(F.col("start_time") >= instant(as_of - dt.timedelta(hours=24)))


def slowest_queries(log: DataFrame, as_of: dt.datetime, k: int = 100) -> DataFrame:
    rows = _last_day(log, as_of).where(_not_monitoring(MONITORING_MARKERS))
    top = rows.orderBy(F.col("total_elapsed_time").desc(), F.col("query_id")).limit(k)
    return top.select("query_id", "query_text", (F.col("total_elapsed_time") / 1000.0).alias("elapsed_time_seconds"),
                      "rows_scanned", "rows_produced",
                      (F.col("queued_provisioning_time") / 1000.0).alias("queued_provisioning_time_seconds"),
                      "warehouse_name", "database_name", "schema_name")


TIME_PARTS = [("total_elapsed_time", "total_elapsed_seconds"), ("compilation_time", "compilation_seconds"),
              ("execution_time", "execution_seconds"), ("queued_provisioning_time", "queued_provisioning_seconds"),
              ("queued_repair_time", "queued_repair_seconds"), ("queued_overload_time", "queued_overload_seconds"),
              ("transaction_blocked_time", "transaction_blocked_seconds")]


def query_time_breakdown(log: DataFrame, as_of: dt.datetime, k: int = 100) -> DataFrame:
    rows = _last_day(log, as_of).where(F.col("execution_status") == "SUCCESS")
    top = rows.orderBy(F.col("total_elapsed_time").desc(), F.col("query_id")).limit(k)
    return top.select("query_id", "warehouse_name", "execution_status", "start_time",
                      *[(F.col(ms) / 1000.0).alias(sec) for ms, sec in TIME_PARTS])


def slow_queries(log: DataFrame, threshold_ms: int = 150_000) -> DataFrame:
    """Successful non-monitoring queries slower than the threshold, in the log's column layout."""
    rows = log.where((F.col("execution_status") == "SUCCESS") & (F.col("total_elapsed_time") > threshold_ms)
                     & _not_monitoring(("QUERY_HISTORY",)))
    return rows.select("query_id", "query_text", "user_name", "role_name", "warehouse_name", "database_name",
                       "schema_name", "start_time", "end_time",
                       F.col("total_elapsed_time").alias("total_elapsed_time_ms"), "rows_produced", "rows_scanned",
                       F.col("queued_provisioning_time").alias("queued_provisioning_time_ms"))


def append_slow_queries(log: DataFrame, table_path: str, threshold_ms: int = 150_000) -> DataFrame:
    """Append the slow queries that the table at ``table_path`` does not hold yet, and return the table.

    A scheduled run passes the part of the log since its last run; a rerun appends nothing.
    """
    spark, new = log.sparkSession, slow_queries(log, threshold_ms)
    if is_written(spark, table_path):
        logged = spark.read.schema(new.schema).parquet(table_path).select("query_id")
        new = new.join(logged, "query_id", "left_anti")
    new.write.mode("append").parquet(table_path)
    return spark.read.schema(new.schema).parquet(table_path)


def daily_credit_quota(metering: DataFrame, quota: float = 100.0) -> DataFrame:
    """Credits per warehouse and UTC day, and the end of the hour at which 80% / 100% were reached."""
    day = utc_date(F.col("start_time"))
    w = Window.partitionBy("warehouse_name", "_day").orderBy("start_time").rowsBetween(Window.unboundedPreceding, 0)
    rows = metering.withColumn("_day", day).withColumn("_run", F.sum("credits_used").over(w))

    def first_reach(level: float) -> Column:
        return F.min(F.when(F.col("_run") >= level, F.col("end_time")))

    return rows.groupBy("warehouse_name", F.col("_day").alias("usage_date")).agg(
        F.sum("credits_used").alias("credits"), first_reach(0.8 * quota).alias("reached_80_at"),
        first_reach(quota).alias("reached_100_at")).withColumn("quota_exceeded", F.col("credits") >= quota)


def source_freshness(sources: dict[str, DataFrame], as_of: dt.datetime, warn_minutes: int = 120) -> DataFrame:
    """Per source: latest load time, whole minutes since (floored), and warn/pass."""
    parts = [df.agg(F.max("ingested_at").alias("max_ingested_at")).select(F.lit(name).alias("source"), "*")
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.floor(seconds_between(F.col("max_ingested_at"), ntz(as_of)) / 60).cast("bigint")
    return out.select("source", "max_ingested_at", age.alias("age_minutes"),
                      F.when(F.col("max_ingested_at").isNull() | (age > warn_minutes), "warn").otherwise("pass")
                      .alias("status"))


def latency_percentiles(raw: DataFrame) -> DataFrame:
    """Per hour of load time: exact percentiles of the seconds from event to load.

    Equal latencies are counted first, so an hour's state is one entry per distinct latency.
    """
    latency = seconds_between(F.col("timestamp"), F.col("ingested_at"))
    counts = raw.groupBy(hour_bucket(F.col("ingested_at")).alias("load_hour"), latency.alias("_seconds")).agg(
        F.count(F.lit(1)).alias("_n"))
    hours = counts.groupBy("load_hour").agg(
        F.sum("_n").alias("row_count"), F.percentile("_seconds", [0.5, 0.95, 0.99], F.col("_n")).alias("_p"))
    return hours.select("load_hour", "row_count", *[F.col("_p")[i].alias(f"p{p}_seconds")
                                                    for i, p in enumerate((50, 95, 99))])


def _by_hour(spans: DataFrame) -> DataFrame:
    """Cut spans (``_from`` to ``_to``, in microseconds) at full hours."""
    hour = 3600 * 1_000_000
    cut = spans.withColumn("_hour", F.explode(F.sequence(F.floor(F.col("_from") / hour), F.floor((F.col("_to") - 1) / hour))))
    return cut.withColumns({"_from": F.greatest("_from", F.col("_hour") * hour),
                            "_to": F.least("_to", (F.col("_hour") + 1) * hour)})


def attribute_costs(log: DataFrame, metering: DataFrame) -> DataFrame:
    """Share each metered span's credits among its warehouse's users by the running time of their queries.

    Credits of spans without a query are idle. Queries and spans meet in an
    interval join by warehouse and hour, which spreads a busy warehouse out.
    """
    span = ["warehouse_name", "start_time", "end_time"]
    metered = metering.groupBy(*span).agg(F.sum("credits_used").alias("credits"))
    spans = _by_hour(metered.select(*span, "credits", F.unix_micros("start_time").alias("_from"),
                                    F.unix_micros("end_time").alias("_to")).where("_from < _to"))
    started = F.unix_micros("start_time")
    runs = _by_hour(log.where("total_elapsed_time > 0 and warehouse_name is not null").select(
        "query_id", "user_name", "warehouse_name", started.alias("_from"),
        (started + F.col("total_elapsed_time") * 1000).alias("_to")))
    runs = runs.withColumnsRenamed({"_from": "_run_from", "_to": "_run_to"})
    overlap = F.least("_to", "_run_to") - F.greatest("_from", "_run_from")
    used = spans.join(runs, ["warehouse_name", "_hour"]).withColumn("_used", overlap).where("_used > 0")
    busy = used.groupBy(*span).agg(F.sum("_used").alias("_busy"))
    who = [utc_date(F.col("start_time")).alias("usage_date"), F.col("warehouse_name"), F.col("user_name")]
    per_query = used.join(busy, span).groupBy(*who, "query_id").agg(
        F.sum(F.col("credits") * F.col("_used") / F.col("_busy")).alias("credits"))
    charged = per_query.groupBy("usage_date", "warehouse_name", "user_name", F.lit(False).alias("idle")).agg(
        F.sum("credits").alias("credits"), F.count(F.lit(1)).alias("query_count"))
    idle = metered.join(busy, span, "left_anti").groupBy(
        who[0], "warehouse_name", F.lit(None).cast("string").alias("user_name"), F.lit(True).alias("idle")).agg(
        F.sum("credits").alias("credits"), F.lit(0).cast("bigint").alias("query_count"))
    return charged.unionByName(idle)
