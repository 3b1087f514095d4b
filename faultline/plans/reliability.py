"""Incident measures as jobs: mix, resources, periods, reliability, health, rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.regions import region_name_of
from faultline.operators import measures as m
from faultline.plans.star import Star

AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59)
GROWTH_START = dt.date(2026, 6, 1)
GROWTH_END = dt.date(2026, 6, 30)
REGION = ["region_key"]


def incident_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: counts by severity, share of all incidents, severity and failure rates."""
    return m.incident_mix(Star.load(spark, data_dir).enriched, REGION)


def resource_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: average CPU, memory and API latency."""
    return m.resource_averages(Star.load(spark, data_dir).raw, ["event_type"])


def hourly_resource_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: unweighted means of hourly means, and total hourly volume."""
    return m.hourly_averages(Star.load(spark, data_dir).hourly, ["server_id"])


def period_rolling_counts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per region: latest day, week, month, rolling 7/30 days, today and last 24 hours."""
    return m.period_counts(Star.load(spark, data_dir).enriched, REGION, as_of)


def incident_growth(spark: SparkSession, data_dir: str, start: dt.date = GROWTH_START,
                    end: dt.date = GROWTH_END) -> DataFrame:
    """Per date of the month: growth against the same date thirty days earlier."""
    return m.incident_growth(Star.load(spark, data_dir).enriched, start, end)


def mttr_availability(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per region: MTTR and availability over the rolling 30 days and over 720 h per server."""
    star = Star.load(spark, data_dir)
    rel = m.mttr(star.enriched, REGION, star.summary)
    per = m.period_counts(star.summary, REGION, as_of).select(*REGION, "rolling_30_days")
    servers = star.summary.groupBy(*REGION).agg(F.count_distinct("server_id").alias("_servers"))
    out = m.join_on(m.join_on(rel, per, REGION, "left"), servers, REGION, "left")
    t30 = F.col("rolling_30_days") * 24
    t720 = F.col("_servers") * 720
    return out.select(*REGION, "critical_incidents", "resolved_incidents", "mttr_hours",
                      m.availability(F.col("mttr_hours"), F.col("critical_incidents"), t30).alias("availability"),
                      m.availability(F.col("mttr_hours"), F.col("critical_incidents"), t720)
                      .alias("availability_720h"))


def sla_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: share of critical incidents within service limits."""
    return m.sla(Star.load(spark, data_dir).enriched, REGION)


def server_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: uptime share from hourly critical counts over its observed hours."""
    return m.server_uptime(Star.load(spark, data_dir).hourly)


def health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: health score, region health score and health index."""
    return m.health(Star.load(spark, data_dir).enriched, REGION)


def top_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: the region, server and event type with most incidents."""
    fact = Star.load(spark, data_dir).enriched.withColumn("region_name", region_name_of(F.col("region_key")))
    return m.top_members(fact, ["event_date"], {"top_region": "region_name", "top_server": "server_id",
                                                "top_event_type": "event_type"})


def peak_hour_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: busiest hour of day and weekday of the busiest date."""
    return m.peak_hour_day(Star.load(spark, data_dir).enriched, REGION)


def trend_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: slope of daily counts over the seven latest dates, literal and over dates."""
    return m.trend_7d(Star.load(spark, data_dir).enriched, REGION)


def anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: z-score of the latest hour's count against that hour's daily baseline."""
    return m.anomaly_by_date(Star.load(spark, data_dir).raw)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: distinct servers, regions and event types, and the server dimension's size."""
    s = Star.load(spark, data_dir)
    return m.distinct_counts(s.enriched, ["event_date"], s.servers)


__all__ = [
    "incident_mix", "resource_averages", "hourly_resource_averages", "period_rolling_counts",
    "incident_growth", "mttr_availability", "sla_rate", "server_uptime", "health_scores", "top_members",
    "peak_hour_day", "trend_7d", "anomaly_score", "distinct_counts",
]
