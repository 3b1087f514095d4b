"""Tables that streams keep: closed hours with late rows aside, and one row per server."""

import datetime as dt
import random

from pyspark.sql import functions as F

from faultline.operators import models
from faultline.sources.tables import RAW_SCHEMA
from faultline.streaming import hours, registry
from faultline.streaming.continuous import landed_stream
from tests.test_star_store import same_rows

DAY = dt.datetime(2026, 6, 1)


def land(spark, folder, *events):
    """One more made-up file of events: (server, hour, minute)."""
    rows = [("x", DAY + dt.timedelta(hours=h, minutes=m), server, "Tokyo", "cpu_spike", "CRITICAL", float(m), None, None, "{}", DAY) for server, h, m in events]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_hours_are_written_once_and_late_rows_wait_for_the_repair(spark, tmp_path):
    landed, tables = f"{tmp_path}/landed", hours.HourTables(f"{tmp_path}/hours")
    run = lambda: hours.start_hours(landed_stream(spark, landed), tables).awaitTermination()
    counts = lambda **open_too: sorted((r.hour_bucket.hour, r.server_id, r.event_count, r.avg_cpu_percent) for r in hours.read_hours(spark, tables, **open_too).collect())
    land(spark, landed, ("A", 1, 10), ("A", 1, 20), (None, 2, 0), ("A", 5, 0))
    run()
    assert counts() == [(1, "A", 2, 15.0), (2, None, 1, 0.0)]
    assert counts(with_open=True) == [(1, "A", 2, 15.0), (2, None, 1, 0.0), (5, "A", 1, 0.0)]
    # Hour 1 is closed, hours 3 and 5 are not.
    land(spark, landed, ("A", 1, 30), ("B", 3, 30), ("A", 5, 10), ("A", 9, 0))
    run()
    closed = [(1, "A", 2, 15.0), (2, None, 1, 0.0), (3, "B", 1, 30.0), (5, "A", 2, 5.0)]
    assert counts() == closed
    assert [r.timestamp.minute for r in tables.read(spark, tables.late).collect()] == [30]
    assert [hours.repair_hours(spark, tables) for _ in range(2)] == [1, 0]
    assert counts() == [(1, "A", 3, 20.0), *closed[1:]]
    same_rows(hours.read_hours(spark, tables, with_open=True), models.fct_metrics(spark.read.parquet(landed)))


def test_a_batch_of_hours_can_be_run_again(spark, tmp_path):
    landed, tables = f"{tmp_path}/landed", hours.HourTables(f"{tmp_path}/hours")
    for n in (1, 4, 8):
        land(spark, landed, ("A", n, 0), ("B", n, 5))
        hours.start_hours(landed_stream(spark, landed), tables).awaitTermination()
    before = hours.read_hours(spark, tables, with_open=True).collect()
    last = spark.read.parquet(landed).where(F.hour("timestamp") == 8)
    hours.close_hours(last, 2, tables, dt.timedelta(hours=2))
    assert sorted(hours.read_hours(spark, tables, with_open=True).collect(), key=repr) == sorted(before, key=repr)


def test_registry_holds_one_row_per_server(spark, tmp_path):
    landed, root, rng = f"{tmp_path}/landed", f"{tmp_path}/registry", random.Random(1)
    for _ in range(5):
        land(spark, landed, *[(rng.choice(["A", "B", "C", "a", None, *"DEFGHIJ"]), rng.randint(0, 23), 0) for _ in range(5)])
    for files in (None, 1):
        registry.start_registry(landed_stream(spark, landed, max_files=files), f"{root}-{files}", buckets=4).awaitTermination()
        same_rows(registry.read_registry(spark, f"{root}-{files}"), models.dim_servers(spark.read.parquet(landed)))
    # Replaced folders go after the next batch: of each bucket, at most the current one and the one before are left.
    folders = [p.name for p in tmp_path.glob("registry-1/buckets/*/bucket=*")]
    assert all(folders.count(name) <= 2 for name in folders)
    land(spark, landed, ("NEW", 3, 0))
    registry.start_registry(landed_stream(spark, landed), f"{root}-1", buckets=4).awaitTermination()
    same_rows(registry.read_registry(spark, f"{root}-1"), models.dim_servers(spark.read.parquet(landed)))
