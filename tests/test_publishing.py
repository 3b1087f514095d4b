"""Published events, the index audit, the cleaned table, forecasts and percentile checks."""

import datetime as dt
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from faultline.operators import forecast, models
from faultline.operators import incremental as inc
from faultline.operators import publishing as pub
from faultline.operators import retrieval as rag
from faultline.operators.quality import percentile_at_most
from faultline.plans import incidents, publishing
from faultline.plans.star import Star
from faultline.sources.tables import MESSAGE_SCHEMA, RAW_SCHEMA, read_table

NOW = dt.datetime(2026, 6, 3, 10, 0)


def messages(spark, bodies):
    """Topic rows made up for the test, a second apart."""
    return spark.createDataFrame([("t", 0, i, NOW + dt.timedelta(seconds=i), 0, None, body.encode())
                                  for i, body in enumerate(bodies)], MESSAGE_SCHEMA)


def event(**more):
    return json.dumps({"timestamp": "2026-06-03T09:59:00Z", "server_id": "DB-9", "event_type": "db_error",
                       "severity": "INFO", "region": "Tokyo", "metadata": {"user_id": "kept"}, **more})


def incident(number, at, loaded, **more):
    return Row(**{f.name: None for f in RAW_SCHEMA} | {"incident_id": str(number), "timestamp": at, "ingested_at": loaded} | more)


def test_same_bytes_are_one_event(spark):
    rows = pub.collapse_resent(messages(spark, [event(), event(n=1), event(), "broken", "broken"])).orderBy("source_offset").collect()
    assert [(r.source_offset, r.copies) for r in rows] == [(0, 2), (1, 1)]
    assert (rows[0].last_sent_at - rows[0].first_sent_at).seconds == 2


@pytest.mark.parametrize("publish", [pub.collapse_resent, lambda m: pub.mask_events(m, b"one")])
def test_messages_are_parsed_once(spark, publish):
    """A filter on valid events must not repeat the parsing for each rule."""
    plan = publish(messages(spark, [event()]))._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.lower().count("parsejson") + plan.lower().count("parse_json") <= 4


def test_landing_events_again_adds_nothing(spark, sf_dir, tmp_path):
    out = str(tmp_path / "events")
    events = publishing.collapse_resent_events(spark, sf_dir, out)
    landed = spark.read.parquet(out).count()
    publishing.collapse_resent_events(spark, sf_dir, out)
    assert landed == events.count() == spark.read.parquet(out).count() > 0


def test_masked_events_keep_all_but_the_named_keys(spark):
    bodies = [event(user_id="ann", source_ip="10.0.0.1", n=None), event(user_id="Ann"), event(user_id="ann"), event(user_id=None)]
    rows = pub.mask_events(messages(spark, bodies), b"one").orderBy("source_offset").collect()
    for row, body in zip(rows, bodies, strict=True):
        assert json.loads(row.event) == {k: v for k, v in json.loads(body).items() if k not in pub.MASKED_KEYS}
    users = [r.user_token for r in rows]
    assert users[0] == users[2] != users[1] and users[3] is None
    assert [r.source_token is None for r in rows] == [False, True, True, True]
    assert pub.mask_events(messages(spark, bodies[:1]), b"two").first().user_token != users[0]


def test_messages_of_one_file_are_masked_on_all_cores(spark):
    masked = pub.mask_events(messages(spark, [event(n=i) for i in range(200)]).coalesce(1), b"one")
    assert masked.select(F.spark_partition_id()).distinct().count() > 1


def test_secret_is_not_in_the_plan(spark):
    plan = pub.mask_events(messages(spark, [event()]), b"made-up-secret")._jdf.queryExecution().toString()
    assert "made-up-secret" not in plan


def test_audit_finds_stale_records(spark):
    raw = spark.createDataFrame([incident(1, NOW, NOW), incident(2, NOW, NOW), incident(2, NOW, NOW + dt.timedelta(1), severity="INFO")], RAW_SCHEMA)
    texts = models.enrich(raw).where("severity is null").select(F.col("incident_id").alias("record_id"), rag.summary_text().alias("text"))
    index = texts.union(spark.createDataFrame([("3", "gone")], "record_id string, text string")).withColumn("vector", F.array(F.lit(1.0)))
    audited = {r.record_id: r for r in rag.audit_index(index, raw).collect()}
    assert {k: r.status for k, r in audited.items()} == {"1": "current", "2": "outdated", "3": "orphan"}
    assert audited["3"].current_text is None and audited["3"].has_vector


def test_cleaned_table_ranks_every_row(spark, odd_dir):
    rows = incidents.incidents_cleaned(spark, odd_dir)
    raw = read_table(spark, odd_dir, "landed_incidents")
    assert rows.count() == raw.count()
    assert rows.where("dedup_rank = 1").count() == raw.select("incident_id").distinct().count()
    assert rows.where("severity != upper(trim(severity)) or metadata is null").isEmpty()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, data_root, size):
    seen = Star.load(spark, f"{data_root}/{size}").stg_incidents
    cutoff = dt.datetime(2026, 6, 24)
    week = forecast.hourly_volume(seen, cutoff).toPandas()
    before = forecast.hourly_volume(seen, cutoff - dt.timedelta(days=7)).toPandas()
    before["hour_bucket"] += dt.timedelta(days=7)
    both = week.merge(before, on=["event_type", "hour_bucket"], suffixes=("", "_before"))
    assert len(both) == len(week) == 168 * week.event_type.nunique()
    assert ((both.forecast - both.actual) ** 2).mean() <= ((both.actual_before - both.actual) ** 2).mean()


def test_mart_loads_twice_without_change(spark, odd_dir, tmp_path):
    once = incidents.refresh_dashboard_mart(spark, odd_dir, str(tmp_path)).toPandas()
    again = inc.refresh_mart(read_table(spark, odd_dir, "landed_incidents"), str(tmp_path)).toPandas()
    order = ["server_id", "hour_bucket"]
    assert once.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))


def test_reloaded_incident_leaves_its_old_hour(spark):
    first = spark.createDataFrame([incident(1, NOW, NOW, server_id="DB-1", severity="CRITICAL", event_type="cpu_spike")], RAW_SCHEMA)
    later = NOW + dt.timedelta(hours=2)
    moved = spark.createDataFrame([incident(1, later, later, server_id="DB-1", severity="CRITICAL", event_type="cpu_spike")], RAW_SCHEMA)
    before, after = models.stg_incidents(first), models.stg_incidents(first.union(moved))
    counters = inc.inc_incident_metrics(models.server_hour_counters(before), after, later, staged_before=before)
    assert [r.incident_hour for r in counters.collect()] == [12]


@pytest.mark.parametrize("values", [[], [5000.0], [5001.0], [1.0, 9000.0], [1.0] * 99 + [9000.0], [1.0] * 200 + [9000.0], [-1.0] * 3 + [7.0]])
def test_percentile_bound_equals_the_percentile(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    for p, bound in ((0.99, 5000), (0.5, 0), (0.01, 0)):
        exact, fits = frame.agg(F.percentile("x", p), percentile_at_most(F.col("x"), p, bound)).first()
        assert fits == (exact is None or exact <= bound)
