"""Incremental maintenance of the star schema without a full rebuild.

Each operator takes the current target and the new source rows and
returns the new target. "Exact" maintenance recomputes only the keys the
new rows touch, so the result equals a full refresh over all rows; the
joins that find touched keys are semi/anti joins on the model keys.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators import models
from faultline.functions.time import hour_bucket, ntz
from faultline.session import has_files, is_written, stash


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__k_{k}"]) for k in keys])
    return left.join(r, cond, "left_anti")


def _null_safe_semi(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__k_{k}"]) for k in keys])
    return left.join(r, cond, "left_semi")


def merge_upsert(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Delta rows replace target rows with the same key; other delta rows are inserted."""
    return _null_safe_anti(target, delta, keys).unionByName(delta.select(*target.columns))


def new_stg_events(target: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw rows whose (incident_id, timestamp) is not yet staged (a null-safe anti join)."""
    return _null_safe_anti(models.stg_events(raw), target, ["incident_id", "timestamp"])


def inc_stg_events(target: DataFrame, raw: DataFrame) -> DataFrame:
    """Append rows with a new (incident_id, timestamp); the first load wins."""
    return target.unionByName(new_stg_events(target, raw))


def inc_fct_incidents(target_fact: DataFrame, new_events: DataFrame, counters: DataFrame) -> DataFrame:
    """Enrich and append new staging rows; older fact rows keep the counters they were loaded with."""
    fresh = models.attach_counters(models.enrich(new_events), counters)
    return target_fact.unionByName(fresh.select(*target_fact.columns))


def inc_incident_metrics(target: DataFrame, stg_incidents_all: DataFrame, high_water: dt.datetime | None,
                         mode: str = "exact", staged_before: DataFrame | None = None) -> DataFrame:
    """Refresh server-hour counters touched by rows loaded at or after the high-water mark.

    exact: recompute the touched (server, hour) keys over all staged
    incidents and upsert them. ``staged_before``, the incidents as they were
    before the load, adds the hours that reloaded incidents have left; with
    it the result equals a full refresh. literal: count only
    the new rows (strictly after the mark) and let them replace stored keys.
    """
    if mode == "literal":
        mark = ntz(high_water or dt.datetime(1900, 1, 1))
        delta = models.server_hour_counters(stg_incidents_all.where(F.col("ingested_at") > mark))
        return merge_upsert(target, delta, ["server_id", "incident_hour"])
    if high_water is None:
        return models.server_hour_counters(stg_incidents_all)
    loaded = stg_incidents_all.where(F.col("ingested_at") >= ntz(high_water))
    touched = loaded.select("server_id", "incident_hour")
    if staged_before is not None:
        replaced = staged_before.join(loaded.select("incident_id"), "incident_id", "left_semi")
        touched = touched.union(replaced.select("server_id", "incident_hour"))
    touched = touched.distinct()
    recomputed = models.server_hour_counters(_null_safe_semi(stg_incidents_all, touched,
                                                             ["server_id", "incident_hour"]))
    stale = _null_safe_semi(target, touched, ["server_id", "incident_hour"])
    return _null_safe_anti(target, stale, ["server_id", "incident_hour"]).unionByName(
        recomputed.select(*target.columns))


def inc_dim_servers(target: DataFrame, new_events: DataFrame) -> DataFrame:
    """Merge new events into the server dimension: first_seen_at never moves later."""
    delta = models.dim_servers(new_events).select(*target.columns)
    both = target.unionByName(delta)
    return both.groupBy("server_id").agg(F.min("first_seen_at").alias("first_seen_at"),
                                         F.max("last_seen_at").alias("last_seen_at")).withColumn(
        "server_name", F.col("server_id")).select(*target.columns)


def inc_fct_metrics(target: DataFrame, stg_events_all: DataFrame, new_events: DataFrame,
                    mode: str = "exact") -> DataFrame:
    """Hourly metrics: exact recomputes buckets touched by new rows; literal adds absent buckets only."""
    keys = ["server_id", "hour_bucket"]
    touched = new_events.select("server_id", hour_bucket(F.col("timestamp")).alias("hour_bucket")).distinct()
    if mode == "literal":
        fresh = models.fct_metrics(new_events)
        return target.unionByName(_null_safe_anti(fresh, target, keys).select(*target.columns))
    rows = stg_events_all.withColumn("_hb", hour_bucket(F.col("timestamp")))
    t = touched.select(F.col("server_id").alias("__s"), F.col("hour_bucket").alias("__h"))
    affected = rows.join(t, rows["server_id"].eqNullSafe(t["__s"]) & (rows["_hb"] == t["__h"]), "left_semi")
    recomputed = models.fct_metrics(affected.drop("_hb"))
    return _null_safe_anti(target, touched, keys).unionByName(recomputed.select(*target.columns))


def lookback_refresh(source: DataFrame, table_path: str, days: int = 4) -> DataFrame:
    """Reload the dates from the stored fact's latest one minus ``days``, and return the fact.

    The fact is laid out by date: its latest date is found without reading
    any column, and only the folders of reloaded dates are rewritten. A date that
    the source no longer has is left without rows.
    """
    spark = source.sparkSession
    stored = spark.read.schema(source.schema).parquet(table_path)
    last = stored.agg(F.max("event_date")).first()[0]
    if last is not None:
        reloaded = F.col("event_date") >= F.lit(last - dt.timedelta(days=days))
        gone = stored.where(reloaded).select("event_date").distinct().exceptAll(source.where(reloaded).select("event_date").distinct())
        for (date,) in gone.collect():  # at most the days of the window
            spark.createDataFrame([], source.drop("event_date").schema).write.mode("overwrite").parquet(f"{table_path}/event_date={date}")
        write_refreshed_partitions(source.where(reloaded), table_path)
    return spark.read.schema(source.schema).parquet(table_path)


def write_refreshed_partitions(df: DataFrame, table_path: str, partition_col: str = "event_date") -> None:
    """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table_path))


def refresh_mart(raw: DataFrame, folder: str) -> DataFrame:
    """Load ``raw`` into the hourly server mart kept in ``folder`` and return the mart.

    The first load counts every row; later ones count rows whose
    (incident_id, timestamp) is new. Both the mart and the events behind it
    are laid out by date, and a load reads and rewrites only the dates of its
    new rows. The events are stored last, so a load that broke off can be
    run again.
    """
    spark, keys = raw.sparkSession, ["incident_id", "timestamp"]
    events_path, mart_path = f"{folder}/events", f"{folder}/mart"
    rows = models.stg_events(raw).withColumn("event_date", F.to_date("timestamp"))
    staged = None
    if is_written(spark, events_path):
        # The key holds the event time, so only the dates of the rows at hand can have it.
        known = [row[0] for row in rows.select("event_date").distinct().collect()]
        staged = spark.read.schema(rows.schema).parquet(events_path).where(F.col("event_date").isin([d for d in known if d]) | F.col("event_date").isNull())
    fresh = stash(rows if staged is None else _null_safe_anti(rows, staged, keys), "fresh-events")
    dates = fresh.select("event_date").distinct()
    events = fresh if staged is None else fresh.unionByName(staged.join(dates, "event_date", "left_semi"))
    changed = models.mart_dashboard(models.fct_metrics(events)).withColumn("event_date", F.to_date("hour_bucket"))
    if staged is not None:
        stored = spark.read.schema(changed.schema).parquet(mart_path).join(dates, "event_date", "left_semi")
        hours = ["server_id", "hour_bucket"]
        touched = fresh.select("server_id", hour_bucket(F.col("timestamp")).alias("hour_bucket"))
        changed = _null_safe_anti(stored, touched, hours).unionByName(_null_safe_semi(changed, touched, hours))
    changed = stash(changed, "changed-hours")
    write_refreshed_partitions(changed.repartitionByRange("event_date", "server_id", "hour_bucket"), mart_path)
    fresh.repartitionByRange("event_date", "timestamp").write.mode("append").partitionBy("event_date").parquet(events_path)
    return spark.read.schema(changed.schema).parquet(mart_path).drop("event_date")


def write_retained(df: DataFrame, folder: str, as_of: dt.datetime, days: int = 30, date_col: str = "event_date") -> DataFrame:
    """Write a dated table to the new folder ``folder``, drop its dates before date(as_of) - days, and return it.

    The table is in Spark's catalog with one partition per date, so dropping one
    removes its folder and reads no rows. Rows without a date are not written.
    """
    spark, name = df.sparkSession, f"retained_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    df.where(F.col(date_col).isNotNull()).repartitionByRange(date_col, F.rand(7)).write.partitionBy(date_col).saveAsTable(f"{name}.dated")
    first = (as_of.date() - dt.timedelta(days=days)).isoformat()
    dates = [row.partition.split("=")[1] for row in spark.sql(f"SHOW PARTITIONS {name}.dated").collect()]
    if old := [f"PARTITION ({date_col} = DATE'{date}')" for date in dates if date < first]:
        spark.sql(f"ALTER TABLE {name}.dated DROP {', '.join(old)}")
    return spark.table(f"{name}.dated")


def append_missing(rows: DataFrame, path: str) -> None:
    """Add the rows whose ``incident_id`` the table at ``path`` lacks; what it holds stays as it is.

    A row keeps its event time, so only stored rows between the earliest and
    the latest one are compared.
    """
    spark = rows.sparkSession
    if has_files(spark, path):
        first, last = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
        near = F.col("timestamp").isNull() | (F.col("timestamp").between(ntz(first), ntz(last)) if first else F.lit(False))
        rows = rows.join(spark.read.parquet(path).where(near).select("incident_id"), "incident_id", "left_anti").select(rows.columns)
    rows.write.mode("append").parquet(path)
