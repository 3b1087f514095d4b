"""Dashboard datasets as jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import dashboards as d
from faultline.operators import measures as m
from faultline.operators import views
from faultline.plans.star import Star

AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59)
KPI_FROM = dt.date(2026, 6, 15)
KPI_TO = dt.date(2026, 6, 30)
KPI_REGIONS = (1, 3)
KPI_TYPES = ("cpu_spike", "api_latency", "db_error")


def kpi_summary(spark: SparkSession, data_dir: str, date_from: dt.date = KPI_FROM, date_to: dt.date = KPI_TO,
                region_keys: Sequence[int] = KPI_REGIONS, event_types: Sequence[str] = KPI_TYPES) -> DataFrame:
    """Headline figures under the date, region and event type slicers."""
    s = Star.load(spark, data_dir)
    return d.kpi_summary(s.enriched, s.summary, date_from, date_to, region_keys, event_types)


def incident_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.incident_trend(Star.load(spark, data_dir).raw)


def type_severity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.type_severity_matrix(Star.load(spark, data_dir).raw)


def region_type_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.region_type_heatmap(Star.load(spark, data_dir).enriched)


def date_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.date_hierarchy(Star.load(spark, data_dir).raw)


def resource_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.resource_trend(Star.load(spark, data_dir).enriched)


def server_grid(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    s = Star.load(spark, data_dir)
    return d.server_grid(views.server_health_view(s.stg_events, as_of), m.server_uptime(s.hourly))


def reliability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.load(spark, data_dir)
    return d.reliability_trend(s.enriched, s.summary)


def status_bands(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    s = Star.load(spark, data_dir)
    known = s.stg_events.where("server_id IS NOT NULL")
    return d.status_bands(m.health(known, ["server_id"]), m.server_uptime(s.hourly),
                          views.server_health_view(known, as_of))


def region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.load(spark, data_dir)
    return d.region_comparison(views.regional_summary(s.enriched, s.regions))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.top_contributors(Star.load(spark, data_dir).enriched, k=50)


def top_health_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.top_health_servers(Star.load(spark, data_dir).raw, k=10)


def anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.anomaly_timeline(Star.load(spark, data_dir).raw)


def predicted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.predicted_risk(Star.load(spark, data_dir).summary)


def root_cause_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """One narrative sentence per event date."""
    return d.root_cause_narrative(Star.load(spark, data_dir).enriched, ["event_date"])


def metadata_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.metadata_explorer(Star.load(spark, data_dir).raw)


def recent_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.recent_per_server(Star.load(spark, data_dir).stg_incidents, k=10)


__all__ = [
    "kpi_summary", "incident_trend", "type_severity_matrix", "region_type_heatmap", "date_hierarchy",
    "resource_trend", "server_grid", "reliability_trend", "status_bands", "region_comparison",
    "top_contributors", "top_health_servers", "anomaly_timeline", "predicted_risk", "root_cause_narrative",
    "metadata_explorer", "recent_per_server",
]
