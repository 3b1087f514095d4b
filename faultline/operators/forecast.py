"""Forecasts of incident volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.time import micros, ntz


def hourly_volume(incidents: DataFrame, cutoff: dt.datetime, days: int = 7, history_days: int = 28) -> DataFrame:
    """Forecast and actual counts per event type for each hour of the ``days`` from ``cutoff`` on.

    The forecast is the type's mean count at that hour of day over up to
    ``history_days`` before the cutoff. Incidents have daily patterns, and a
    mean over many days carries less chance than any one past day.
    """
    hour = F.floor((micros(F.col("incident_timestamp")) - micros(ntz(cutoff))) / (3600 * 1_000_000))
    counts = incidents.where(F.col("event_type").isNotNull()).groupBy("event_type", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    past = counts.where("hour < 0")
    recent = past.where(F.col("hour") >= -24 * history_days)
    covered = recent.agg(F.ceil(-F.min("hour") / 24).alias("covered"))
    means = recent.groupBy("event_type", F.pmod("hour", F.lit(24)).alias("slot")).agg(F.sum("n").alias("total"))
    grid = past.select("event_type").distinct().withColumn(
        "hour", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(24 * days - 1).cast("bigint"))))
    out = grid.withColumn("slot", F.pmod("hour", F.lit(24))).join(means, ["event_type", "slot"], "left").join(
        counts, ["event_type", "hour"], "left").crossJoin(F.broadcast(covered))
    forecast = F.coalesce(F.col("total") / F.col("covered"), F.lit(0.0))
    return out.select("event_type", (ntz(cutoff) + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("hour_bucket"),
                      forecast.alias("forecast"), F.coalesce("n", F.lit(0)).cast("bigint").alias("actual"))
