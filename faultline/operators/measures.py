"""Incident measures evaluated under any grouping.

Each measure takes the incident fact (or hourly metrics) and a list of
grouping columns ``by`` (possibly empty) and returns one row per group.
Slicers are filters applied by the caller. Ratios return their stated
default on an empty divisor instead of failing under ANSI mode.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.scores import count_sev, health_aggs, health_index, health_score, ratio, \
    region_health_score
from faultline.functions.time import hour_bucket
from faultline.operators.models import METRICS


def _eq_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    conds = [left[c].eqNullSafe(right[c]) for c in cols]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` where NULL matches NULL (groups may have a NULL key)."""
    if not cols:
        return left.crossJoin(F.broadcast(right)) if how == "inner" else left.join(right, how=how)
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def within_limits(cpu_max: float = 90, mem_max: float = 90, latency_max: float = 500) -> Column:
    """Whether a row's metrics are within the service limits; missing ones are."""
    limits = {"cpu_percent": cpu_max, "memory_percent": mem_max, "api_latency_ms": latency_max}
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(c), F.lit(0.0)) <= most for c, most in limits.items()])


def hourly_summary(fact: DataFrame) -> DataFrame:
    """The fact summed per region, server, event type and hour, for jobs that need several measures of it.

    Counts, sums and extremes can be summed further, so measures under any
    grouping by these columns or the date need no other look at the fact.
    ``timestamp`` is the start of the hour. Measures that count rows take the
    summary in place of the fact.
    """
    critical = F.coalesce(F.upper("severity") == "CRITICAL", F.lit(False))
    hour = hour_bucket(F.col("timestamp"))
    return fact.groupBy("region_key", "server_id", "event_type", "event_date", hour.alias("timestamp")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[count_sev(level).alias(f"{level.lower()}_count") for level in ("CRITICAL", "WARNING", "INFO")],
        F.count_if(F.col("severity") == "CRITICAL").alias("upper_case_critical_count"),
        F.count_if(critical & within_limits()).alias("compliant_count"),
        F.max(F.when(~critical, F.col("timestamp"))).alias("last_calm_at"),
        *[f(m).alias(f"{name}_{m}") for m in METRICS for name, f in (("sum", F.sum), ("count", F.count))])


def rows_in(df: DataFrame) -> Column:
    """How many rows of the fact there are in a group, of the fact itself or of its hourly summary."""
    return F.sum("row_count") if "row_count" in df.columns else F.count(F.lit(1))


def with_grand_total(agg: DataFrame, source: DataFrame, name: str = "grand_total") -> DataFrame:
    """Attach the row count of ``source`` (one row, broadcast) to every group."""
    total = source.agg(F.count(F.lit(1)).alias(name))
    return agg.crossJoin(F.broadcast(total))


def incident_mix(fact: DataFrame, by: list[str]) -> DataFrame:
    """Counts by severity (case-insensitive), share of all rows, severity rates, failure rate."""
    agg = fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_incidents"),
        count_sev("CRITICAL").cast("bigint").alias("critical_incidents"),
        count_sev("WARNING").cast("bigint").alias("warning_incidents"),
        count_sev("INFO").cast("bigint").alias("info_incidents"))
    agg = with_grand_total(agg, fact, "_all")
    t = F.col("total_incidents")
    return agg.select(
        *by, "total_incidents", "critical_incidents", "warning_incidents", "info_incidents",
        ratio(t, F.col("_all")).alias("incident_share"),
        ratio(F.col("critical_incidents"), t).alias("critical_pct"),
        ratio(F.col("warning_incidents"), t).alias("warning_pct"),
        ratio(F.col("info_incidents"), t).alias("info_pct"),
        ratio(F.col("critical_incidents") + F.col("warning_incidents"), t).alias("failure_rate"))


def resource_averages(df: DataFrame, by: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(F.avg("cpu_percent").alias("avg_cpu"), F.avg("memory_percent").alias("avg_memory"),
                               F.avg("api_latency_ms").alias("avg_api_latency"))


def hourly_averages(hourly: DataFrame, by: list[str]) -> DataFrame:
    """Unweighted means of hourly means (each hour weighs the same) and the summed volume."""
    return hourly.groupBy(*by).agg(
        F.avg("avg_cpu_percent").alias("hourly_avg_cpu"),
        F.avg("avg_memory_percent").alias("hourly_avg_memory"),
        F.avg("avg_api_latency_ms").alias("hourly_avg_api_latency"),
        F.sum("event_count").cast("bigint").alias("hourly_event_count"))


def daily_counts(fact: DataFrame, by: list[str]) -> DataFrame:
    """Pre-aggregation used by the period measures: rows per group and event_date."""
    return fact.groupBy(*by, "event_date").agg(rows_in(fact).alias("n"))


def period_counts(fact: DataFrame, by: list[str], as_of: dt.datetime) -> DataFrame:
    """Latest-day, week, month, rolling 7/30-day, today and last-24h counts per group.

    D is the group's latest event_date. Works on daily counts, so the
    window that finds D spans one row per group and date.
    """
    daily = daily_counts(fact, by)
    d = F.col("event_date")
    latest = F.max(d).over(Window.partitionBy(*by)) if by else F.max(d).over(Window.partitionBy())
    daily = daily.withColumn("_D", latest)
    D = F.col("_D")
    today = F.lit(as_of.date())

    def within(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return daily.groupBy(*by).agg(
        F.max(D).alias("latest_date"),
        within(d == D).alias("daily_incidents"),
        within(F.date_trunc("week", d) == F.date_trunc("week", D)).alias("weekly_incidents"),
        within(F.trunc(d, "month") == F.trunc(D, "month")).alias("monthly_incidents"),
        within((d >= F.date_sub(D, 6)) & (d <= D)).alias("rolling_7_days"),
        within((d >= F.date_sub(D, 29)) & (d <= D)).alias("rolling_30_days"),
        within(d == today).alias("incidents_today"),
        within(d >= F.date_sub(today, 1)).alias("last_24_hours"))


def incident_growth(fact: DataFrame, start: dt.date, end: dt.date, shift_days: int = 30) -> DataFrame:
    """Per date of [start, end]: count, count shift_days earlier, and growth (NULL without a base)."""
    spark = fact.sparkSession
    daily = fact.groupBy("event_date").agg(F.count(F.lit(1)).alias("n"))
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("event_date"))
    cur = daily.select("event_date", F.col("n").alias("current_count"))
    prev = daily.select(F.date_add("event_date", shift_days).alias("event_date"), F.col("n").alias("previous_count"))
    out = cal.join(cur, "event_date", "left").join(prev, "event_date", "left")
    c = F.coalesce(F.col("current_count"), F.lit(0)).cast("bigint")
    p = F.coalesce(F.col("previous_count"), F.lit(0)).cast("bigint")
    return out.select("event_date", c.alias("current_count"), p.alias("previous_count"),
                      ratio(c - p, p, default=None).alias("growth_pct"))


def hours_to_resolve(fact: DataFrame, by: list[str], summary: DataFrame | None = None) -> DataFrame:
    """Each CRITICAL row that is resolved, with the whole hours until then.

    The resolution is the earliest strictly later non-CRITICAL row (NULL
    severity counts as non-critical) of the same server in the same group.
    As only whole hours count, a row before its hour's last non-critical
    time takes 0 hours, and any other lasts until the server's next hour
    with a non-critical row. So only the summaries of hours are sorted, and
    a server with many rows is spread over its hours. Hours are taken from
    the fact's hourly ``summary`` if there is one.
    """
    keys = [*by, "server_id"]
    rows = fact.where(F.col("server_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        *keys, "timestamp", hour_bucket(F.col("timestamp")).alias("_hour"),
        F.coalesce(F.upper("severity") == "CRITICAL", F.lit(False)).alias("_critical"))
    if summary is None:
        hours = rows.groupBy(*keys, "_hour").agg(F.max(F.when(~F.col("_critical"), F.col("timestamp"))).alias("_last"))
    else:
        known = summary.where(F.col("server_id").isNotNull() & F.col("timestamp").isNotNull())
        hours = known.groupBy(*keys, F.col("timestamp").alias("_hour")).agg(F.max("last_calm_at").alias("_last"))
    later = Window.partitionBy(*keys).orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_next", F.min(F.when(F.col("_last").isNotNull(), F.col("_hour"))).over(later))
    critical = join_on(rows.where("_critical"), hours, [*keys, "_hour"], "left")
    taken = F.when(F.col("timestamp") < F.col("_last"), 0).otherwise(F.timestamp_diff("HOUR", F.col("_hour"), F.col("_next")))
    return critical.select(*keys, "timestamp", taken.alias("hours")).where("hours is not null")


def mttr(fact: DataFrame, by: list[str], summary: DataFrame | None = None) -> DataFrame:
    """critical_incidents, resolved_incidents and mean whole hours to resolve per group.

    With the fact's hourly ``summary``, only its critical rows are read.
    """
    resolved = hours_to_resolve(fact, by, summary).groupBy(*by).agg(F.count(F.lit(1)).alias("resolved_incidents"),
                                                           F.avg(F.col("hours").cast("double")).alias("mttr_hours"))
    counted = count_sev("CRITICAL") if summary is None else F.coalesce(F.sum("critical_count"), F.lit(0))
    crit = (fact if summary is None else summary).groupBy(*by).agg(counted.cast("bigint").alias("critical_incidents"))
    out = join_on(crit, resolved, by, "left") if by else crit.crossJoin(resolved)
    return out.select(*by, "critical_incidents",
                      F.coalesce(F.col("resolved_incidents"), F.lit(0)).cast("bigint").alias("resolved_incidents"),
                      "mttr_hours")


def availability(mttr_col: Column, critical: Column, total_hours: Column) -> Column:
    """(T - MTTR x critical) / T, 1 when T is 0."""
    num = total_hours - F.coalesce(mttr_col, F.lit(0.0)) * critical
    return F.when(total_hours == 0, F.lit(1.0)).otherwise(num / total_hours.cast("double"))


def sla(fact: DataFrame, by: list[str]) -> DataFrame:
    """Share of CRITICAL rows within limits (NULL metrics pass); 1 without critical rows."""
    if "row_count" in fact.columns:
        critical, compliant = F.sum("critical_count"), F.sum("compliant_count")
    else:
        critical, compliant = count_sev("CRITICAL"), F.count_if((F.upper("severity") == "CRITICAL") & within_limits())
    agg = fact.groupBy(*by).agg(critical.cast("bigint").alias("critical_incidents"), compliant.cast("bigint").alias("compliant_incidents"))
    return agg.withColumn("sla_pct", ratio(F.col("compliant_incidents"), F.col("critical_incidents"), default=1.0))


def server_uptime(hourly: DataFrame) -> DataFrame:
    """(H - summed critical counts) / H over the hours from first to last bucket; 1 when H is 0."""
    agg = hourly.groupBy("server_id").agg(F.min("hour_bucket").alias("_f"), F.max("hour_bucket").alias("_l"),
                                          F.sum("critical_count").cast("bigint").alias("critical_hours_sum"))
    h = F.timestamp_diff("HOUR", F.col("_f"), F.col("_l")).cast("bigint")
    return agg.select("server_id", h.alias("observed_hours"), "critical_hours_sum",
                      F.when(h == 0, F.lit(1.0)).otherwise((h - F.col("critical_hours_sum")) / h.cast("double"))
                      .alias("uptime_pct"))


def health(fact: DataFrame, by: list[str]) -> DataFrame:
    """Clamped health score, region health score and unclamped health index per group."""
    agg = fact.groupBy(*by).agg(*health_aggs())
    return agg.select(*by, health_score().alias("health_score"), region_health_score().alias("region_health_score"),
                      health_index().alias("health_index"))


def top_members(fact: DataFrame, by: list[str], members: dict[str, str]) -> DataFrame:
    """For each group, the member of each dimension with most rows; ties to the greatest name.

    ``members`` maps output column -> member column. All dimensions are
    counted in one aggregation over (group, dimension, member) rows.
    """
    entries = [F.struct(F.lit("__group__").alias("dim"), F.lit(None).cast("string").alias("m"))]
    entries += [F.struct(F.lit(out).alias("dim"), F.col(src).cast("string").alias("m"))
                for out, src in members.items()]
    exploded = fact.select(*by, F.explode(F.array(*entries)).alias("_e")).select(*by, "_e.dim", "_e.m")
    counts = exploded.groupBy(*by, "dim", "m").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*by).agg(*[
        F.max(F.when((F.col("dim") == out) & F.col("m").isNotNull(), F.struct("n", "m")))["m"].alias(out)
        for out in members])


def peak_hour_day(fact: DataFrame, by: list[str]) -> DataFrame:
    """Busiest hour of day (ties to the latest) and weekday of the busiest date (ties to greatest name)."""
    hours = fact.groupBy(*by, F.hour("timestamp").alias("h")).agg(F.count(F.lit(1)).alias("n"))
    peak_h = hours.groupBy(*by).agg(F.max(F.struct("n", "h"))["h"].alias("peak_hour"))
    days = fact.groupBy(*by, "event_date").agg(F.count(F.lit(1)).alias("n"))
    peak_d = days.groupBy(*by).agg(
        F.max(F.struct("n", F.date_format("event_date", "EEEE").alias("d")))["d"].alias("peak_day"))
    return join_on(peak_h, peak_d, by, "inner") if by else peak_h.crossJoin(peak_d)


def _slope(x: Column, y: Column, n: Column) -> Column:
    sx, sy, sxy, sxx = F.sum(x), F.sum(y), F.sum(x * y), F.sum(x * x)
    den = n * sxx - sx * sx
    return F.when(den == 0, F.lit(0.0)).otherwise((n * sxy - sx * sy) / den)


def trend_7d(fact: DataFrame, by: list[str], days: int = 7) -> DataFrame:
    """Least-squares slope of daily counts over the latest ``days`` dates with data.

    trend_literal regresses the counts on their own dense rank (never
    negative); trend_by_date regresses them on the date.
    """
    daily = daily_counts(fact, by)
    w = Window.partitionBy(*by).orderBy(F.col("event_date").desc())
    recent = daily.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= days)
    recent = recent.withColumn("_x", F.dense_rank().over(Window.partitionBy(*by).orderBy("n")).cast("double"))
    recent = recent.withColumn("_dx", (F.unix_date("event_date") - F.min(F.unix_date("event_date")).over(
        Window.partitionBy(*by))).cast("double"))
    y = F.col("n").cast("double")
    n = F.count(F.lit(1)).cast("double")
    return recent.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("days_used"),
        _slope(F.col("_x"), y, n).alias("trend_literal"),
        _slope(F.col("_dx"), y, n).alias("trend_by_date"))


def hour_baseline(fact: DataFrame) -> DataFrame:
    """Per hour of day: mean and population deviation of per-date counts (dates with rows in it).

    At most 24 rows, so joins against it are broadcast.
    """
    dh = fact.groupBy(F.to_date("timestamp").alias("_d"), F.hour("timestamp").alias("hour")).agg(
        rows_in(fact).alias("_c"))
    return dh.groupBy("hour").agg(F.avg("_c").alias("baseline_mean"), F.stddev_pop("_c").alias("baseline_std"))


def z_score(value: Column) -> Column:
    return F.when(F.col("baseline_std") == 0, F.lit(0.0)).otherwise(
        (value - F.col("baseline_mean")) / F.col("baseline_std"))


def anomaly_by_date(fact: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per event date: the count in the hour of its latest event against that hour's baseline."""
    base = fact.select(F.to_date("timestamp").alias("event_date"), "timestamp")
    dh = base.groupBy("event_date", F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("current_count"))
    latest = base.groupBy("event_date").agg(F.hour(F.max("timestamp")).alias("hour"))
    cur = latest.join(dh, ["event_date", "hour"], "left")
    out = cur.join(F.broadcast(hour_baseline(fact)), "hour", "left")
    z = z_score(F.col("current_count"))
    return out.select("event_date", "hour", F.col("current_count").cast("bigint"), "baseline_mean", "baseline_std",
                      z.alias("z"), F.when(F.abs(z) > threshold, 1).otherwise(0).alias("anomaly"))


def distinct_counts(fact: DataFrame, by: list[str], servers: DataFrame) -> DataFrame:
    """Distinct servers, region keys and event types per group (NULL counts as one more value)."""
    def with_null(c: str) -> Column:
        return (F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).cast("bigint")

    agg = fact.groupBy(*by).agg(with_null("server_id").alias("distinct_servers"),
                                with_null("region_key").alias("distinct_regions"),
                                with_null("event_type").alias("distinct_event_types"))
    total = servers.agg(F.count(F.lit(1)).alias("total_servers"))
    return agg.crossJoin(F.broadcast(total))
