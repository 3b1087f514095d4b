"""How tables are laid out on disk: clustered files, dropped dates, daily sketches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline.operators import models, views
from faultline.operators.layout import describe_files, equal_cuts, write_clustered
from faultline.plans import incidents, tools
from faultline.sources.tables import read_landed
from tests.test_star_store import same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_lookups_skip_most_files(spark, data_root, tmp_path, folder):
    raw = read_landed(spark, f"{data_root}/{folder}")
    files = incidents.cluster_incident_fact(spark, f"{data_root}/{folder}", f"{tmp_path}/fact").collect()
    same_rows(spark.read.parquet(f"{tmp_path}/fact"), models.fct_incidents(raw))
    sizes = [f.row_count for f in files]
    assert (len(files), sum(sizes)) == (96, raw.count())
    assert max(sizes) <= 1.5 * sum(sizes) / len(sizes)
    for column, most in (("server_id", 0.4), ("severity", 0.7), ("event_type", 0.7), ("timestamp", 0.4)):
        value = F.date_trunc("hour", column).cast("timestamp_ntz") if column == "timestamp" else F.col(column)
        rows = raw.where(F.col(column).isNotNull()).groupBy(value.alias("value")).count().collect()
        ranges = [(f[f"{column}_min"], f[f"{column}_max"]) for f in files if f[f"{column}_min"] is not None]
        hour = dt.timedelta(hours=1) - dt.timedelta(microseconds=1) if column == "timestamp" else None
        read = sum(r["count"] * sum(low <= (r.value + hour if hour else r.value) and r.value <= high for low, high in ranges) for r in rows)
        assert read / sum(r["count"] for r in rows) / len(files) <= most, column


def test_cuts_part_rows_not_values(spark):
    rows = spark.createDataFrame([("b",)] * 90 + [(c,) for c in "acdefg"] + [(None,)] * 50, "x string")
    assert equal_cuts(rows, "x", 2) == ["b"]
    assert equal_cuts(rows.where("x is null"), "x", 4) == []


def test_an_empty_table_is_written(spark, tmp_path):
    write_clustered(spark.createDataFrame([], "a int, b string"), f"{tmp_path}/none", {"a": 2, "b": 2}, files=4)
    table = spark.read.schema("a int, b string").parquet(f"{tmp_path}/none")
    assert describe_files(table, ["a", "b"]).collect() == []


def test_old_dates_are_dropped_with_their_folders(spark, sf_dir, tmp_path):
    as_of = dt.datetime(2026, 6, 30, 8)
    kept = tools.retention_window(spark, sf_dir, as_of, days=3, folder=str(tmp_path))
    assert sorted(p.name for p in tmp_path.glob("dated/event_date=*")) == [f"event_date=2026-06-{day}" for day in (27, 28, 29, 30)]
    same_rows(kept, read_landed(spark, sf_dir).where("timestamp >= timestamp_ntz'2026-06-27'").select("incident_id", "timestamp", "ingested_at"))


def test_estimates_come_from_daily_sketches(spark, sf_dir, tmp_path):
    for start in (dt.date(2026, 6, 1), dt.date(2026, 6, 29)):
        row = incidents.approx_distinct_servers(spark, sf_dir, start, f"{tmp_path}/{start}").first()
        assert abs(row.server_estimate - row.exact_servers) <= 0.1 * row.exact_servers
    sketches = spark.read.parquet(f"{tmp_path}/2026-06-01")
    assert sketches.count() == 30
    assert views.servers_since(sketches, dt.date(2027, 1, 1)).first().server_estimate == 0
