"""Datasets behind the dashboard visuals (rendering is out of scope)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.variants import allow_repeated_keys
from faultline.functions.regions import region_name_of
from faultline.functions.scores import count_sev, health_aggs, health_index, health_score, ratio, summed_health_aggs
from faultline.functions.time import hour_bucket
from faultline.operators import measures as m
from faultline.operators.models import METRICS
from faultline.operators.views import ranked_top


def kpi_summary(fact: DataFrame, summary: DataFrame, date_from: dt.date, date_to: dt.date, region_keys: Sequence[int],
                event_types: Sequence[str]) -> DataFrame:
    """Headline figures under date, region and type slicers, from the fact and its hourly summary.

    Availability's total hours are the rolling 30 days ending at the
    sliced rows' latest date, which the date slicer does not narrow.
    """
    scope = F.col("region_key").isin(*region_keys) & F.col("event_type").isin(*event_types)
    dates = F.col("event_date").between(F.lit(date_from), F.lit(date_to))
    scoped = summary.where(scope)
    s = scoped.where(dates)
    head = s.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("total_incidents"), F.max("event_date").alias("_D"), *summed_health_aggs())
    head = head.select("total_incidents", "_D", health_score().alias("health_score"))
    rel = m.mttr(fact.where(scope & dates), [], s).select("critical_incidents", "mttr_hours")
    last = F.broadcast(head.select(F.col("_D").alias("_last")))
    t = (m.daily_counts(scoped, []).crossJoin(last)
         .where((F.col("event_date") >= F.date_sub(F.col("_last"), 29)) & (F.col("event_date") <= F.col("_last")))
         .agg(F.sum("n").alias("_rows30")))
    out = head.crossJoin(rel).crossJoin(t)
    total_hours = F.coalesce(F.col("_rows30"), F.lit(0)) * 24
    return out.select("total_incidents", "critical_incidents", "health_score", "mttr_hours",
                      m.availability(F.col("mttr_hours"), F.col("critical_incidents"), total_hours)
                      .alias("availability"))


def incident_trend(raw: DataFrame) -> DataFrame:
    """Daily and hourly counts by severity in one result (grain column), one pass over the rows."""
    grains = F.array(
        F.struct(F.lit("day").alias("grain"), F.to_date("timestamp").cast("timestamp_ntz").alias("period_start")),
        F.struct(F.lit("hour").alias("grain"), hour_bucket(F.col("timestamp")).alias("period_start")))
    rows = raw.select(F.explode(grains).alias("_g"), "severity").select("_g.grain", "_g.period_start", "severity")
    return rows.groupBy("grain", "period_start", "severity").agg(F.count(F.lit(1)).alias("incident_count"))


def type_severity_matrix(raw: DataFrame) -> DataFrame:
    agg = raw.groupBy("event_type").agg(
        count_sev("INFO").cast("bigint").alias("info_count"),
        count_sev("WARNING").cast("bigint").alias("warning_count"),
        count_sev("CRITICAL").cast("bigint").alias("critical_count"),
        F.count(F.lit(1)).alias("total_count"),
        *[F.avg(c).alias(f"avg_{c}") for c in METRICS])
    other = F.col("total_count") - F.col("info_count") - F.col("warning_count") - F.col("critical_count")
    return agg.select("event_type", "info_count", "warning_count", "critical_count",
                      other.cast("bigint").alias("other_count"), "total_count", *[f"avg_{c}" for c in METRICS])


def region_type_heatmap(fact: DataFrame) -> DataFrame:
    """Region x type cells plus per-region, per-type and grand totals (a CUBE)."""
    rows = fact.where(F.col("region_key").isin(1, 2, 3)).withColumn(
        "region_name", region_name_of(F.col("region_key")))
    cube = rows.cube("region_name", "event_type").agg(
        F.grouping("region_name").alias("_gr"), F.grouping("event_type").alias("_gt"),
        F.count(F.lit(1)).alias("total_incidents"), count_sev("CRITICAL").cast("bigint").alias("critical_incidents"),
        *health_aggs())
    return cube.select("region_name", "event_type", (F.col("_gr") == 1).alias("is_region_total"),
                       (F.col("_gt") == 1).alias("is_type_total"), "total_incidents", "critical_incidents",
                       health_score().alias("health_score"))


def date_hierarchy(raw: DataFrame) -> DataFrame:
    """Counts rolled up year > quarter > month > day, plus the grand total (a ROLLUP)."""
    d = F.to_date("timestamp")
    rows = raw.select(F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                      d.alias("day"), "severity")
    r = rows.rollup("year", "quarter", "month", "day").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("total_incidents"),
        count_sev("CRITICAL").cast("bigint").alias("critical_incidents"))
    level = (F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month")
             .when(F.col("_gid") == 3, "quarter").when(F.col("_gid") == 7, "year").otherwise("all"))
    return r.select(level.alias("level"), "year", "quarter", "month", "day", "total_incidents",
                    "critical_incidents")


def resource_trend(fact: DataFrame) -> DataFrame:
    """Hourly volume and event-weighted metric means per active region."""
    rows = fact.where(F.col("region_key").isin(1, 2, 3))
    return rows.groupBy(hour_bucket(F.col("timestamp")).alias("hour_bucket"),
                        region_name_of(F.col("region_key")).alias("region_name")).agg(
        F.count(F.lit(1)).alias("event_count"), *[F.avg(c).alias(f"avg_{c}") for c in METRICS])


def server_grid(health_view: DataFrame, uptime: DataFrame) -> DataFrame:
    """Server scorecard joined with uptime (NULL server matches NULL: both group it)."""
    g = m.join_on(health_view, uptime.select("server_id", "uptime_pct"), ["server_id"], "left")
    return g.select("server_id", "uptime_pct", "total_incidents", "critical_incidents", "warning_incidents",
                    "info_incidents", *[f"avg_{c}" for c in METRICS], "last_seen_at")


def reliability_trend(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Per date: MTTR within the date, SLA, and availability over the 30 days ending there."""
    by = ["event_date"]
    rel = m.mttr(fact, by, summary)
    sl = m.sla(summary, by).select("event_date", "sla_pct")
    daily = m.daily_counts(summary, [])
    w = Window.orderBy(F.unix_date("event_date")).rangeBetween(-29, 0)
    rows30 = daily.select("event_date", F.sum("n").over(w).alias("_rows30"))
    out = rel.join(sl, "event_date").join(rows30, "event_date")
    return out.select("event_date", "critical_incidents", "mttr_hours", "sla_pct",
                      m.availability(F.col("mttr_hours"), F.col("critical_incidents"), F.col("_rows30") * 24)
                      .alias("availability"))


def _band(value: Column, cuts: list[tuple[str, Column]], last: str) -> Column:
    expr = None
    for label, cond in cuts:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(value.isNull(), F.lit(None)).otherwise(expr.otherwise(last))


def status_bands(health: DataFrame, uptime: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Label health, uptime, critical count and resource means with the dashboard's bands."""
    rows = (health.select("server_id", "health_score")
            .join(uptime.select("server_id", "uptime_pct"), "server_id", "left")
            .join(scorecard.select("server_id", "critical_incidents", *[f"avg_{c}" for c in METRICS]),
                  "server_id", "left"))
    h, u, c = F.col("health_score"), F.col("uptime_pct"), F.col("critical_incidents")
    cpu, mem, lat = F.col("avg_cpu_percent"), F.col("avg_memory_percent"), F.col("avg_api_latency_ms")

    def pct_band(v: Column) -> Column:
        return _band(v, [("low", v < 50), ("moderate", v < 75), ("high", v < 90)], "critical")

    return rows.select(
        "server_id",
        _band(h, [("good", h >= 90), ("warn", h >= 70)], "bad").alias("health_band"),
        _band(u, [("good", u >= 0.999), ("warn", u >= 0.995)], "bad").alias("uptime_band"),
        _band(c, [("good", c == 0), ("warn", c <= 2)], "bad").alias("critical_band"),
        pct_band(cpu).alias("cpu_band"), pct_band(mem).alias("memory_band"),
        _band(lat, [("low", lat < 200), ("moderate", lat < 500), ("high", lat < 1000)], "critical")
        .alias("latency_band"))


def region_comparison(summary: DataFrame) -> DataFrame:
    """Each region beside the plain mean over all regions (a handful of rows)."""
    crit = ratio(F.col("critical_incidents"), F.col("total_incidents"))
    rows = summary.select("region_id", "region_name", "total_incidents", crit.alias("critical_pct"),
                          "active_servers")
    means = rows.agg(F.avg("total_incidents").alias("avg_total_incidents"),
                     F.avg("critical_pct").alias("avg_critical_pct"),
                     F.avg("active_servers").alias("avg_active_servers"))
    out = rows.crossJoin(F.broadcast(means))
    return out.withColumn("total_vs_avg", F.col("total_incidents") - F.col("avg_total_incidents"))


def top_contributors(fact: DataFrame, k: int = 50) -> DataFrame:
    rows = fact.where(F.col("region_key").isin(1, 2, 3) & F.col("server_id").isNotNull()).withColumn(
        "region_name", region_name_of(F.col("region_key")))
    agg = rows.groupBy("region_name", "server_id", "event_type").agg(
        F.count(F.lit(1)).alias("incident_count"), count_sev("CRITICAL").cast("bigint").alias("critical_incidents"),
        *health_aggs())
    agg = agg.select("region_name", "server_id", "event_type", "incident_count", "critical_incidents",
                     health_score().alias("health_score"))
    order = [F.col("incident_count").desc(), F.col("region_name").asc_nulls_last(),
             F.col("server_id").asc_nulls_last(), F.col("event_type").asc_nulls_last()]
    return ranked_top(agg, k, order).select("rank", "region_name", "server_id", "event_type", "incident_count",
                                            "critical_incidents", "health_score")


def top_health_servers(fact: DataFrame, k: int = 10) -> DataFrame:
    agg = fact.where(F.col("server_id").isNotNull()).groupBy("server_id").agg(*health_aggs())
    agg = agg.select("server_id", health_index().alias("health_index"))
    order = [F.round("health_index", 9).desc(), F.col("server_id").asc()]
    return ranked_top(agg, k, order).select("rank", "server_id", "health_index")


def anomaly_timeline(raw: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per hour bucket: total, critical and whether it deviates from its hour-of-day baseline."""
    buckets = raw.groupBy(hour_bucket(F.col("timestamp")).alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("total_incidents"), count_sev("CRITICAL").cast("bigint").alias("critical_incidents"))
    base = buckets.groupBy(F.hour("hour_bucket").alias("hour")).agg(
        F.avg("total_incidents").alias("baseline_mean"), F.stddev_pop("total_incidents").alias("baseline_std"))
    out = buckets.withColumn("hour", F.hour("hour_bucket")).join(F.broadcast(base), "hour")
    z = m.z_score(F.col("total_incidents"))
    return out.select("hour_bucket", "total_incidents", "critical_incidents", z.alias("z"),
                      F.when(F.abs(z) > threshold, 1).otherwise(0).alias("anomaly"))


def group_anomaly(fact: DataFrame, by: list[str], baseline: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per group: the hour of its latest event, its rows in that hour of day, and the anomaly flag."""
    latest = fact.groupBy(*by).agg(F.hour(F.max("timestamp")).alias("hour"))
    per_hour = fact.groupBy(*by, F.hour("timestamp").alias("hour")).agg(m.rows_in(fact).alias("_cur"))
    cur = m.join_on(latest, per_hour, [*by, "hour"], "left").join(F.broadcast(baseline), "hour", "left")
    z = m.z_score(F.col("_cur"))
    return cur.select(*by, F.when(F.abs(z) > threshold, 1).otherwise(0).alias("anomaly"))


def predicted_risk(summary: DataFrame) -> DataFrame:
    """(server, region) pairs with health below 70 or an anomaly in their latest hour, from the hourly summary."""
    rows = summary.where(F.col("server_id").isNotNull() & F.col("region_key").isin(1, 2, 3)).withColumn(
        "region_name", region_name_of(F.col("region_key")))
    by = ["server_id", "region_name"]
    hs = rows.groupBy(*by).agg(*summed_health_aggs()).select(*by, health_score().alias("health_score"))
    an = group_anomaly(rows, by, m.hour_baseline(summary))
    tr = m.trend_7d(rows, by).select(*by, "trend_literal")
    hours = summary.select("server_id", F.col("timestamp").alias("hour_bucket"), F.col("upper_case_critical_count").alias("critical_count"))
    out = hs.join(an, by).join(tr, by).join(m.server_uptime(hours).select("server_id", "uptime_pct"), "server_id", "left")
    return out.where((F.col("health_score") < 70) | (F.col("anomaly") == 1)).select(
        *by, "health_score", "anomaly", "uptime_pct", "trend_literal")


def root_cause_narrative(fact: DataFrame, by: list[str]) -> DataFrame:
    """One sentence per slice naming the top server, region and type, with health and anomaly."""
    named = fact.withColumn("region_name", region_name_of(F.col("region_key")))
    tops = m.top_members(named, by, {"top_server": "server_id", "top_region": "region_name",
                                     "top_event_type": "event_type"})
    hs = named.groupBy(*by).agg(F.count(F.lit(1)).alias("incidents"), *health_aggs()).select(
        *by, "incidents", health_score().alias("health_score"))
    an = group_anomaly(named, by, m.hour_baseline(fact))
    out = m.join_on(m.join_on(tops, hs, by), an, by)
    text = F.format_string(
        "%s incidents; most came from server %s in region %s, mainly %s events; health score %.1f%s.",
        F.col("incidents"), F.coalesce(F.col("top_server"), F.lit("unknown")),
        F.coalesce(F.col("top_region"), F.lit("unknown")), F.coalesce(F.col("top_event_type"), F.lit("unknown")),
        F.col("health_score"),
        F.when(F.col("anomaly") == 1, F.lit("; the latest hour is anomalous")).otherwise(F.lit("")))
    return out.select(*by, "top_server", "top_region", "top_event_type", "health_score", "anomaly",
                      text.alias("narrative"))


def metadata_explorer(raw: DataFrame, keys: tuple[str, ...] = ("error_code", "stack_trace", "request_id")) -> DataFrame:
    """CRITICAL rows with top-level metadata keys read as text (NULL when absent or not an object)."""
    allow_repeated_keys(raw)
    rows = raw.where(F.upper(F.col("severity")) == "CRITICAL")
    parsed = F.try_parse_json(F.col("metadata"))
    is_obj = F.schema_of_variant(parsed).startswith("OBJECT")
    cols = [F.when(is_obj, F.try_variant_get(parsed, f"$.{k}", "string")).alias(k) for k in keys]
    return rows.select("incident_id", "timestamp", "server_id", "event_type", *cols)


def recent_per_server(stg_inc: DataFrame, k: int = 10) -> DataFrame:
    """The k latest incidents of each server (a per-key top-k, limited map-side)."""
    w = Window.partitionBy("server_id").orderBy(F.col("incident_timestamp").desc(), F.col("incident_id").asc())
    rows = stg_inc.where(F.col("server_id").isNotNull()).withColumn("position", F.row_number().over(w).cast("int"))
    return rows.where(F.col("position") <= k).select("server_id", "position", "incident_id", "incident_timestamp",
                                                    "event_type", "severity")
