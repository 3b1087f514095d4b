"""Storing a table so that lookups by any of several columns skip most files.

Each column's values are parted into ranges that hold about equally many rows.
The combinations of ranges are visited in an order in which each differs from
the one before in a single range, next to the last (as a plough turns at the
end of a field). Files are cut from the rows in that order at equal sizes, so a
busy value is spread over several files, and a file that spans two combinations
still covers few values of every column.

Nulls sort before all values. An empty table gives files without rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import discard, stash


def equal_cuts(df: DataFrame, column: str, ranges: int) -> list:
    """Values that part the non-null rows into at most ``ranges`` ranges of similar size; each cut ends a range.

    Rows are counted per value first, so only one row per value is sorted.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    upto, total = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    # A value belongs to the range that the middle of its rows falls in.
    middle = (F.coalesce(F.sum("n").over(upto), F.lit(0)) + F.col("n") / 2) / F.sum("n").over(total)
    nth = F.least(F.floor(middle * ranges), F.lit(ranges - 1))
    ends = counts.select("value", nth.alias("range")).groupBy("range").agg(F.max("value").alias("cut"))
    return sorted(row.cut for row in ends.collect())[:-1]


def _range_of(column: str, cuts: list) -> Column:
    """The number of cuts below a value."""
    return reduce(lambda a, b: a + b, [F.coalesce((F.col(column) > F.lit(cut)).cast("int"), F.lit(0)) for cut in cuts], F.lit(0))


def write_clustered(df: DataFrame, path: str, ranges: dict[str, int], files: int = 64) -> None:
    """Write ``df`` to ``files`` files at the new folder ``path``, clustered by the columns of ``ranges``.

    ``ranges`` says into how many ranges each column is parted; the last column
    varies fastest. With their product near the number of files, a lookup of one
    value reads about one file in as many as its column has ranges. The rows are
    stored once before, as counting, sampling and writing each read them.
    """
    columns, df = df.columns, stash(df, "unclustered")
    keys: list[Column] = []
    turns = F.lit(0)
    for column, count in ranges.items():
        cuts = equal_cuts(df, column, count)
        place = _range_of(column, cuts)
        # Every other time a column is passed in the opposite direction.
        place = F.when(turns % 2 == 0, place).otherwise(len(cuts) - place)
        keys.append(place)
        turns = turns + place
    names = [f"__key_{i}" for i in range(len(keys))]
    last = list(ranges)[-1]
    rows = df.withColumns(dict(zip(names, keys, strict=True)) | {"__spread": F.xxhash64(*columns)})
    rows = rows.repartitionByRange(files, *names, "__spread").sortWithinPartitions(*names, last)
    rows.select(columns).write.parquet(path)
    discard(df)


def describe_files(table: DataFrame, columns: list[str]) -> DataFrame:
    """A row per file of a table read from files: its rows and the least and greatest value of each column."""
    return table.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count("*").alias("row_count"), *[f(c).alias(f"{c}_{name}") for c in columns for name, f in (("min", F.min), ("max", F.max))])
