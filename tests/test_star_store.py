"""The stored star schema: loads in any number equal one full refresh."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from faultline.operators import models
from faultline.operators.star_store import StarStore
from faultline.sources.tables import RAW_SCHEMA, read_landed
from tests.compare import _close, spark_rows

START = dt.datetime(2026, 6, 1)


def same_rows(found, expected):
    (_, got), (_, want) = spark_rows(found.select(*expected.columns)), spark_rows(expected)
    assert len(got) == len(want)
    assert [pair for pair in zip(got, want, strict=True) if not _close(*pair)] == []


def landed_rows(seed=4, count=400):
    """Made-up loads: late rows, copies, and reloads that change an incident's severity, type or server."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        when = START + dt.timedelta(minutes=rng.randint(0, 5 * 1440))
        loaded = when + dt.timedelta(minutes=rng.choice([1, 2, 5, 3000]))
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            server, kind = rng.choice(["APP-1", "API-2", None, "DB-3"]), rng.choice(["cpu_spike", "memory_full", "db_error"])
            rows.append((f"id-{i}", when, server, "Tokyo", kind, rng.choice(["INFO", "WARNING", "CRITICAL", None]), 50.0 if kind == "cpu_spike" else None, None, None, "{}", loaded))
            if rng.random() < 0.1:
                rows.append(rows[-1])
            loaded += dt.timedelta(minutes=rng.randint(1, 4000))
    return rows


def test_loads_equal_a_full_refresh(spark, tmp_path):
    raw = spark.createDataFrame(landed_rows(), RAW_SCHEMA).repartition(4).persist()
    store = StarStore(spark, str(tmp_path))
    for day in (3, 6, 30):
        until = raw.where(F.col("ingested_at") < F.lit(START + dt.timedelta(days=day)))
        store.load(until)
        # The first load of an event counts, so compare what does not depend on which one that was.
        expected = models.stg_incidents(until)
        same_rows(store.counters().drop("incident_count", "last_ingested_at"), models.server_hour_counters(expected).drop("last_ingested_at"))
        same_rows(store.servers(), models.dim_servers(until))
        same_rows(store.incidents(), expected)
        same_rows(store.hourly(), models.fct_metrics(store.fact()))
        events = lambda df: df.select("incident_id", "timestamp").distinct()
        assert events(store.fact()).exceptAll(events(until)).isEmpty()
        assert events(store.fact()).count() == events(until).count()
    assert store.loads().count() == 3


def test_real_loads_equal_a_full_refresh(spark, sf_dir, tmp_path):
    raw = read_landed(spark, sf_dir)
    store = StarStore(spark, str(tmp_path))
    first = raw.where("ingested_at < timestamp_ntz'2026-06-20 10:30:00'")
    store.load(first)
    same_rows(store.fact(), models.fct_incidents(first))
    store.load(raw)
    same_rows(store.counters().drop("incident_count"), models.server_hour_counters(models.stg_incidents(raw)))
    same_rows(store.servers(), models.dim_servers(raw))


def test_a_repeated_load_changes_nothing(spark, tmp_path):
    raw = spark.createDataFrame(landed_rows(), RAW_SCHEMA)
    store = StarStore(spark, str(tmp_path))
    assert store.load(raw)["new_events"] > 0
    files = sorted(p for p in tmp_path.rglob("*") if p.is_file())
    assert store.load(raw, overlap=dt.timedelta(days=365)) == {"new_events": 0, "changed_incidents": 0}
    assert sorted(p for p in tmp_path.rglob("*") if p.is_file()) == files


def test_a_load_reads_only_its_own_dates(spark, tmp_path):
    raw = spark.createDataFrame(landed_rows(), RAW_SCHEMA)
    store = StarStore(spark, str(tmp_path))
    store.load(raw)
    # Unreadable files on the other dates would fail a load that opens them.
    for path in tmp_path.glob("*/event_date=2026-06-0[1-3]/*/*.parquet"):
        path.write_bytes(b"unreadable")
    when = dt.datetime(2026, 6, 5, 12)
    late = [("new", when, "APP-1", "Tokyo", "cpu_spike", "CRITICAL", 99.0, None, None, "{}", dt.datetime(2026, 7, 1))]
    assert store.load(spark.createDataFrame(late, RAW_SCHEMA)) == {"new_events": 1, "changed_incidents": 1}


def test_a_load_that_broke_off_is_run_again(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame(landed_rows(), RAW_SCHEMA)
    first, store = raw.where("ingested_at < timestamp_ntz'2026-06-04'"), StarStore(spark, str(tmp_path))
    store.load(first)
    before = store.fact().count()
    write = StarStore._write

    def break_off(self, *args):
        write(self, *args)
        raise OSError("made-up failure before the load is marked as finished")

    monkeypatch.setattr(StarStore, "_write", break_off)
    with pytest.raises(OSError, match="made-up"):
        store.load(raw)
    assert store.fact().count() == before
    monkeypatch.setattr(StarStore, "_write", write)
    store.load(raw)
    same_rows(store.counters().drop("incident_count", "last_ingested_at"), models.server_hour_counters(models.stg_incidents(raw)).drop("last_ingested_at"))
    assert store.fact().select("incident_id").distinct().count() == 400


def test_no_rows(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    assert store.load(spark.createDataFrame([], RAW_SCHEMA)) == {"new_events": 0, "changed_incidents": 0}
    assert store.loads().count() == 0
