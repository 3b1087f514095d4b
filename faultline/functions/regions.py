"""Region cleaning, keys and the region dimension.

The region dimension is a fixed three-row lookup; region names on events
are free text that may differ in case or carry outer spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The region dimension: (region_id, region_name, timezone), all active,
# valid from 2026-01-01 with no end.
REGION_ROWS = [
    (1, "Bangalore", "Asia/Kolkata"),
    (2, "Singapore", "Asia/Singapore"),
    (3, "Tokyo", "Asia/Tokyo"),
]
REGION_VALID_FROM = "2026-01-01 00:00:00"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (not tabs or NBSP)."""
    return F.btrim(col, F.lit(" "))


def capitalize_first(col: Column) -> Column:
    """Upper-case the first character, lower-case the rest."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def title_case(col: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    All other letters are lower-cased. Runs as a higher-order function on
    the JVM, one pass over the characters.
    """
    chars = F.split(col, "")
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(F.transform(
        chars,
        lambda c, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(c)
        ).otherwise(F.lower(c)),
    ), ""))


def clean_region(col: Column) -> Column:
    """Cleaned region name used by the staging model: trimmed, title case."""
    return title_case(strip_spaces(col))


def region_key(col: Column) -> Column:
    """1, 2, 3 for Bangalore, Singapore, Tokyo after trimming and capitalizing; else NULL."""
    cleaned = capitalize_first(strip_spaces(col))
    expr = F.lit(None).cast("bigint")
    for rid, name, _ in reversed(REGION_ROWS):
        expr = F.when(cleaned == F.lit(name), F.lit(rid).cast("bigint")).otherwise(expr)
    return expr


def region_name_of(key: Column) -> Column:
    expr = F.lit(None).cast("string")
    for rid, name, _ in reversed(REGION_ROWS):
        expr = F.when(key == rid, F.lit(name)).otherwise(expr)
    return expr


def timezone_of(key: Column) -> Column:
    expr = F.lit(None).cast("string")
    for rid, _, tz in reversed(REGION_ROWS):
        expr = F.when(key == rid, F.lit(tz)).otherwise(expr)
    return expr


def dim_regions(spark: SparkSession) -> DataFrame:
    """The three-row region dimension (no history is tracked)."""
    rows = ", ".join(f"({rid}L, '{name}', '{tz}')" for rid, name, tz in REGION_ROWS)
    return spark.sql(
        f"SELECT col1 AS region_id, col2 AS region_name, col3 AS timezone, true AS is_active, "
        f"timestamp_ntz'{REGION_VALID_FROM}' AS dbt_valid_from, "
        f"cast(NULL AS timestamp_ntz) AS dbt_valid_to FROM VALUES {rows}"
    )
