"""Data-quality checks. Each check yields (name, failed_count); a suite adds success and time.

Row-level checks of one table are fused into a single aggregation; checks
over dates or keys pre-aggregate before counting, so a suite reads each
table once or twice whatever the number of checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.scores import ratio
from faultline.functions.time import ntz, utc_date

ALLOWED_SEVERITIES = ("INFO", "WARNING", "CRITICAL")


def _unpivot(one_row: DataFrame, names: list[str]) -> DataFrame:
    """One-row frame of counts -> (name, failed_count) rows."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("failed_count"))
        for n in names])).alias("_c")).select("_c.*")


def percentile_at_most(value: Column, p: float, bound: float) -> Column:
    """Whether the interpolated percentile of ``value`` is at most ``bound``; true without values.

    Exact in constant memory: which side it falls on follows from how many
    values reach the bound and, between two ranks, from their two neighbours.
    """
    within, n = value <= bound, F.count(value)
    low, position = F.count_if(within), p * (F.count(value) - 1)
    below, above = F.max(F.when(within, value)), F.min(F.when(~within, value))
    between = below + (position - F.floor(position)) * (above - below) <= bound
    return F.when((n == 0) | (position <= low - 1), True).when(F.floor(position) >= low, False).otherwise(between)


def incident_suite(fact: DataFrame, as_of: dt.datetime, min_daily_rows: int = 1_000_000,
                   cpu_range: tuple[float, float] = (0, 100), latency_p99_range: tuple[float, float] = (0, 5000),
                   null_columns: tuple[str, ...] = ("cpu_percent", "memory_percent", "api_latency_ms",
                                                    "cpu_spike_count", "memory_spike_count", "api_latency_count",
                                                    "auth_failure_count"),
                   custom: Mapping[str, str] | None = None) -> DataFrame:
    """The eight expectations on the incident fact, one row per check.

    ``custom`` adds checks by name, each the SQL condition of a row that fails
    it; they are counted in the same scan.
    """
    custom = custom or {}
    today = F.lit(as_of.date())
    floor_date = F.lit((as_of - dt.timedelta(hours=48)).date())
    latency, (p99_low, p99_high) = F.col("api_latency_ms"), latency_p99_range
    p99_fits = percentile_at_most(latency, 0.99, p99_high) & percentile_at_most(-latency, 0.01, -p99_low)
    rows = fact.agg(
        F.count_if(F.col("incident_id").isNull()).alias("_null_ids"),
        F.count_if((F.col("event_date") < floor_date) | (F.col("event_date") > today))
        .alias("timestamp_last_48_hours_only"),
        F.count_if(F.col("severity").isNull() | ~F.col("severity").isin(*ALLOWED_SEVERITIES))
        .alias("severity_allowed_values"),
        F.count_if(F.col("region_key").isNull() | ~F.col("region_key").isin(1, 2, 3)).alias("region_allowed_values"),
        F.count_if(F.col("cpu_percent").isNotNull() & ~F.col("cpu_percent").between(*cpu_range))
        .alias("cpu_values_between_0_and_100"),
        F.when(p99_fits, 0).otherwise(1)
        .alias("api_latency_99th_percentile_0_to_5000ms"),
        F.count_if(reduce(lambda a, b: a & b, [F.col(c).isNull() for c in null_columns]))
        .alias("no_rows_with_all_metrics_null"),
        *[F.count_if(F.expr(condition)).alias(name) for name, condition in custom.items()])
    daily = fact.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") <= min_daily_rows).alias("daily_row_count_gt_1m"))
    keys = fact.groupBy("incident_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("_dup_keys"))
    one = rows.crossJoin(daily).crossJoin(keys).withColumn(
        "incident_id_no_duplicates_no_nulls", F.col("_null_ids") + F.col("_dup_keys"))
    names = ["daily_row_count_gt_1m", "incident_id_no_duplicates_no_nulls", "timestamp_last_48_hours_only",
             "severity_allowed_values", "region_allowed_values", "cpu_values_between_0_and_100",
             "api_latency_99th_percentile_0_to_5000ms", "no_rows_with_all_metrics_null", *custom]
    return finish_suite(_unpivot(one, names), as_of)


def finish_suite(checks: DataFrame, as_of: dt.datetime) -> DataFrame:
    return checks.select("name", "failed_count", (F.col("failed_count") == 0).alias("success"),
                         ntz(as_of).alias("evaluated_at"))


def suite_passed(results: DataFrame) -> DataFrame:
    """One row: whether every check of the suite passed."""
    return results.agg(F.coalesce(F.bool_and("success"), F.lit(True)).alias("passed"))


def save_suite(results: DataFrame, path: str) -> None:
    """Save check results as JSON (one object per check)."""
    results.coalesce(1).write.mode("overwrite").json(path)


@dataclass(frozen=True)
class ColumnTests:
    """What the columns of a table promise."""
    not_null: Sequence[str] = ()
    #: Columns without a repeated value.
    unique: Sequence[str] = ()
    #: Column -> the values that it may have.
    accepted: Mapping[str, Sequence] = field(default_factory=dict)
    #: Column -> (table, column) that holds all its values.
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)


def run_column_tests(tables: dict[str, DataFrame], promised: dict[str, ColumnTests]) -> DataFrame:
    """A row per promise with the number of its failures: null rows, repeated values, values not accepted, or rows without a parent.

    All columns of a table are tested for nulls and accepted values in one scan.
    Unique columns and references each need one more, of their own column. Nulls only
    fail ``not_null``.
    """
    parts = []

    def add(model: str, named: dict[tuple[str, str], Column], rows: DataFrame) -> None:
        if named:
            one = rows.agg(*[count.cast("bigint").alias(f"_{i}") for i, count in enumerate(named.values())])
            cells = [F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                              F.coalesce(F.col(f"_{i}"), F.lit(0).cast("bigint")).alias("failed_count")) for i, (column, test) in enumerate(named)]
            parts.append(one.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*"))

    for model, its in promised.items():
        table = tables[model]
        counts = {(c, "not_null"): F.count_if(F.col(c).isNull()) for c in its.not_null}
        counts |= {(c, "accepted_values"): F.count_distinct(F.when(~F.col(c).isin(*values), F.col(c))) for c, values in its.accepted.items()}
        add(model, counts, table)
        for column in its.unique:
            repeated = table.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
            add(model, {(column, "unique"): F.count_if(F.col("n") > 1)}, repeated)
        for column, (parent, key) in its.references.items():
            keys = tables[parent].select(F.col(key).alias(column)).distinct()
            add(model, {(column, "relationships"): F.count("*")}, table.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti"))
    return reduce(DataFrame.unionByName, parts).withColumn("success", F.col("failed_count") == 0)


def reconcile(source: DataFrame, target: DataFrame, row_tol: float = 0.005, sum_tol: float = 0.001) -> DataFrame:
    """Row count, CPU sum and distinct servers on both sides, with relative difference and pass flag."""
    def side(df: DataFrame, p: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("double").alias(f"{p}_row_count"),
                      F.coalesce(F.sum("cpu_percent"), F.lit(0.0)).alias(f"{p}_sum_cpu_percent"),
                      F.count_distinct("server_id").cast("double").alias(f"{p}_distinct_servers"))

    both = side(source, "s").crossJoin(side(target, "t"))
    metrics = [("row_count", row_tol), ("sum_cpu_percent", sum_tol), ("distinct_servers", 0.0)]
    rows = both.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"s_{m}").alias("source_value"), F.col(f"t_{m}").alias("target_value"),
                 F.lit(tol).alias("_tol")) for m, tol in metrics])).alias("_m"),
        F.col("t_row_count").alias("_target_rows")).select("_m.*", "_target_rows")
    s, t = F.col("source_value"), F.col("target_value")
    diff = (F.when((s == 0) & (t == 0), F.lit(0.0)).when(s == 0, F.lit(1.0)).otherwise(F.abs(t - s) / F.abs(s)))
    return rows.select("metric", "source_value", "target_value", diff.alias("relative_diff"),
                       ((diff <= F.col("_tol")) & (F.col("_target_rows") > 0)).alias("passed"))


def date_gaps(df: DataFrame, column: Column) -> DataFrame:
    """Dates strictly between the first and last date of ``column`` with no row."""
    dates = df.select(column.alias("d")).where(F.col("d").isNotNull()).distinct()
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    cal = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    gaps = cal.join(dates, "d", "left_anti")
    return gaps.crossJoin(F.broadcast(bounds)).where((F.col("d") > F.col("lo")) & (F.col("d") < F.col("hi"))) \
        .select(F.col("d").alias("missing_date"))


def validation_issues(rejected: DataFrame) -> DataFrame:
    """Each stored validation error as an issue dated by its load date: (issue_date, category)."""
    errors = F.from_json(F.get_json_object("metadata", "$.validation_errors"), "array<string>")
    rows = rejected.select(F.to_date("ingested_at").alias("issue_date"), F.explode(errors).alias("_e"))
    cat = F.when(F.col("_e").startswith("missing required fields"), "Missing").otherwise("Invalid")
    return rows.select("issue_date", cat.alias("category"))


def duplicate_issue_counts(raw: DataFrame) -> DataFrame:
    """Duplicate issues per load date: for an id with n rows, every row but one of its earliest.

    Aggregates per (id, load date) and then per id, so no row-level sort is
    needed; an id's earliest load date gives up one row.
    """
    per = raw.groupBy("incident_id", F.to_date("ingested_at").alias("issue_date")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("_first"))
    first = per.groupBy("incident_id").agg(F.min(F.struct("_first", "issue_date"))["issue_date"].alias("_keep_date"))
    j = per.join(first, "incident_id")
    dup = F.col("n") - F.when(F.col("issue_date").eqNullSafe(F.col("_keep_date")), 1).otherwise(0)
    return j.groupBy("issue_date").agg(F.sum(dup).cast("bigint").alias("issue_count")).where("issue_count > 0")


def issue_breakdown(raw: DataFrame, rejected: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    start = F.lit(as_of.date() - dt.timedelta(days=days))
    inv = validation_issues(rejected).groupBy("issue_date", "category").agg(F.count(F.lit(1)).alias("issue_count"))
    dup = duplicate_issue_counts(raw).select("issue_date", F.lit("Duplicate").alias("category"), "issue_count")
    return inv.unionByName(dup).where(F.col("issue_date") >= start)


def table_profile(raw: DataFrame, rejected: DataFrame, loads: DataFrame, as_of: dt.datetime,
                  names: tuple[str, str] = ("raw.incidents", "raw.invalid_incidents")) -> DataFrame:
    raw_side = raw.agg(F.count(F.lit(1)).alias("row_count"),
                       (F.count_distinct("incident_id") + F.max(F.when(F.col("incident_id").isNull(), 1).otherwise(0)))
                       .alias("_ids")).select(F.lit(names[0]).alias("table_name"), "row_count",
                                              (F.col("row_count") - F.coalesce(F.col("_ids"), F.lit(0)))
                                              .cast("bigint").alias("issue_count"))
    bad_side = rejected.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(names[1]).alias("table_name"), "row_count", F.col("row_count").alias("issue_count"))
    last = (loads.where(F.col("status") == "success").groupBy(F.col("target_table").alias("table_name"))
            .agg(F.max(utc_date(F.col("finished_at"))).alias("_last")))
    out = raw_side.unionByName(bad_side).join(F.broadcast(last), "table_name", "left")
    rate = ratio(F.col("issue_count"), F.col("row_count"))
    return out.select("table_name", "row_count", "issue_count", rate.alias("issue_rate"), (rate > 0.05).alias("flagged"),
                      F.datediff(F.lit(as_of.date()), F.col("_last")).alias("days_since_load"))


# From which value on the event producer calls an event WARNING and CRITICAL, by the metric of its type.
SEVERITY_THRESHOLDS = {
    "cpu_spike": ("cpu_percent", 80, 95),
    "memory_full": ("memory_percent", 85, 95),
    "api_latency": ("api_latency_ms", 800, 2500),
}


def severity_disagreements(raw: DataFrame) -> DataFrame:
    """Landed rows whose severity is not the one that their metric calls for.

    Rows without the metric of their type cannot be judged and are left out.
    """
    value = expected = F.lit(None)
    for kind, (metric, warning, critical) in SEVERITY_THRESHOLDS.items():
        is_kind = F.col("event_type") == kind
        level = F.when(F.col(metric) >= critical, "CRITICAL").when(F.col(metric) >= warning, "WARNING").otherwise("INFO")
        value, expected = F.when(is_kind, F.col(metric)).otherwise(value), F.when(is_kind, level).otherwise(expected)
    judged = raw.withColumns({"metric_value": value, "expected_severity": expected})
    judged = judged.where(F.col("metric_value").isNotNull() & ~F.isnan("metric_value"))
    return judged.where(~F.upper("severity").eqNullSafe(F.col("expected_severity"))).select(
        "incident_id", "timestamp", "server_id", "event_type", "metric_value", "severity", "expected_severity",
        "ingested_at")
