"""Ratio and score expressions used by measures and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEVERITIES = ("INFO", "WARNING", "CRITICAL")


def ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when den is 0 or NULL (a DIVIDE with alternate result)."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    if default is None:
        return F.when(den != 0, q)
    return F.when((den.isNotNull()) & (den != 0), q).otherwise(F.lit(default).cast("double"))


def sev_upper(col: str = "severity") -> Column:
    return F.upper(F.col(col))


def count_sev(level: str, col: str = "severity", ignore_case: bool = True) -> Column:
    """Rows with the given severity (case-insensitive by default)."""
    s = F.upper(F.col(col)) if ignore_case else F.col(col)
    return F.count_if(s == F.lit(level))


def summed_health_aggs(prefix: str = "_h") -> list[Column]:
    """The same figures as ``health_aggs``, from the rows of an hourly summary."""
    totals = {"n": "row_count", "c": "critical_count", "w": "warning_count", "i": "info_count"}
    means = {"cpu": "cpu_percent", "mem": "memory_percent", "lat": "api_latency_ms"}
    return [*[F.sum(column).alias(f"{prefix}_{name}") for name, column in totals.items()],
            *[F.try_divide(F.sum(f"sum_{m}"), F.sum(f"count_{m}")).alias(f"{prefix}_{name}") for name, m in means.items()]]


def health_aggs(prefix: str = "_h") -> list[Column]:
    """Aggregates needed by every health figure: count, severity counts, metric means."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}_n"),
        count_sev("CRITICAL").alias(f"{prefix}_c"),
        count_sev("WARNING").alias(f"{prefix}_w"),
        count_sev("INFO").alias(f"{prefix}_i"),
        F.avg("cpu_percent").alias(f"{prefix}_cpu"),
        F.avg("memory_percent").alias(f"{prefix}_mem"),
        F.avg("api_latency_ms").alias(f"{prefix}_lat"),
    ]


def _shares(prefix: str):
    n = F.col(f"{prefix}_n")
    c = ratio(F.col(f"{prefix}_c"), n)
    w = ratio(F.col(f"{prefix}_w"), n)
    i = ratio(F.col(f"{prefix}_i"), n)
    cpu = F.coalesce(F.col(f"{prefix}_cpu"), F.lit(0.0))
    mem = F.coalesce(F.col(f"{prefix}_mem"), F.lit(0.0))
    lat = F.coalesce(F.col(f"{prefix}_lat"), F.lit(0.0))
    return c, w, i, cpu, mem, lat


def clamp(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def health_score(prefix: str = "_h") -> Column:
    """0.6*S + 0.4*I clamped to 0..100 (severity mix and resource pressure)."""
    c, w, i, cpu, mem, lat = _shares(prefix)
    s = 100 - 50 * c - 30 * w - 10 * i
    ii = 100 - 0.15 * cpu - 0.15 * mem - 20 * F.least(lat / 1000.0, F.lit(1.0))
    return clamp(0.6 * s + 0.4 * ii, 0.0, 100.0)


def region_health_score(prefix: str = "_h") -> Column:
    c, w, _, cpu, mem, lat = _shares(prefix)
    s = 100 - 50 * c - 30 * w
    ii = 100 - 0.2 * cpu - 0.2 * mem - 10 * F.least(lat / 1000.0, F.lit(1.0))
    return clamp(0.6 * s + 0.4 * ii, 0.0, 100.0)


def health_index(prefix: str = "_h") -> Column:
    """Unclamped 0..1-ish index: 0.5(1-crit) + 0.2(1-cpu/100) + 0.2(1-mem/100) + 0.1(1-lat/1000)."""
    c, _, _, cpu, mem, lat = _shares(prefix)
    return 0.5 * (1 - c) + 0.2 * (1 - cpu / 100.0) + 0.2 * (1 - mem / 100.0) + 0.1 * (1 - lat / 1000.0)


def drop_prefixed(df, prefix: str = "_h"):
    return df.drop(*[c for c in df.columns if c.startswith(prefix + "_")])
