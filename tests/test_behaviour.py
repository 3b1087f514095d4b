"""Hand-made cases, invariants and brute-force checks for queries without reference SQL."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import dashboards, lookups, measures, retrieval
from faultline.operators import incremental as inc
from faultline.operators import models
from faultline.plans import assistant, incidents, operations, streams, tools
from faultline.sources.tables import MESSAGE_SCHEMA, RAW_SCHEMA, read_table
from faultline.streaming import continuous, hours, ingest, sinks
from faultline.session import work_dir
from tests.test_star_store import same_rows


def _messages(spark, values):
    rows = [("raw_incidents", 0, i, dt.datetime(2026, 7, 2, 12, 0), 0, None,
             None if v is None else v.encode("utf-8") if isinstance(v, str) else v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# A made-up event that keeps every rule; the cases below break one each.
VALID = {"region": "Tokyo", "severity": "INFO", "metadata": {"database": "orders"}, "event_type": "db_error",
         "server_id": "DB-204", "timestamp": "2026-06-28 03:04:05.25"}


def _with(**changes):
    return json.dumps({**VALID, **changes})


# Made-up messages with the errors that the rules give them.
MESSAGES = [
    (json.dumps(VALID), []),
    (_with(server_id=None), []),
    (_with(timestamp="2026-06-28"), []),
    (_with(timestamp="2026-06-28T01:00:00-23:59"), []),
    (_with(timestamp="2026-06-28T01:00:00+25:00"), ["invalid timestamp: 2026-06-28T01:00:00+25:00"]),
    (_with(timestamp="2026-06-28T01:00:00+19:00"), []),
    (_with(timestamp="2026-06-28\n"), ["invalid timestamp: 2026-06-28\n"]),
    (_with(timestamp="2026-06-31"), ["invalid timestamp: 2026-06-31"]),
    (_with(severity="info"), ["invalid severity: info"]),
    (_with(region="To\u2028kyo", metadata=[]), ["invalid region: To\u2028kyo", "metadata must be an object"]),
    (json.dumps(VALID)[:-1] + ', "severity": "WARNING"}', []),
    ('{"region": "Tokyo", "severity": "INFO"}',
     ["missing required fields: {'event_type', 'metadata', 'server_id', 'timestamp'}"]),
    ("plain\u2028text", ["not a JSON object"]), ("17", ["not a JSON object"]), ("", ["not a JSON object"]),
    (None, ["not a JSON object"]), (b"{\xc3}", ["not a JSON object"]),
]


def test_stream_survives_any_message(spark):
    """Every message ends up in one of the two tables, and stored dead letters are valid JSON."""
    root = work_dir(spark, "test-odd-messages")
    _messages(spark, [m for m, _ in MESSAGES]).write.parquet(f"{root}/topic")
    tables = ingest.IngestTables(f"{root}/landed", f"{root}/dead", f"{root}/log", f"{root}/ckpt")
    ingest.start_ingest(spark, ingest.message_stream(spark, f"{root}/topic"), tables).awaitTermination()
    dead = ingest.read_dead_letters(spark, tables).collect()
    assert len(dead) == sum(bool(errors) for _, errors in MESSAGES)
    assert ingest.read_landed(spark, tables).count() == len(MESSAGES) - len(dead)
    assert all(json.loads(r.metadata)["validation_errors"] == r.errors for r in dead)


def test_late_files_count_in_throughput(spark):
    root = work_dir(spark, "test-throughput")
    for i, hour in enumerate([10, 14, 2]):
        row = dict(incident_id=str(i), timestamp=dt.datetime(2026, 6, 1, hour), ingested_at=dt.datetime(2026, 6, 1, hour, 1))
        _raw(spark, [row]).coalesce(1).write.mode("append").parquet(f"{root}/landed")
    stream = continuous.landed_stream(spark, f"{root}/landed", max_files=1)
    continuous.start_upserting(continuous.throughput_stream(stream), f"{root}/out", f"{root}/ckpt").awaitTermination()
    rows = sinks.read_latest(spark, f"{root}/out", ["window_start"]).collect()
    assert sorted((r.window_start.hour, r.row_count, r.avg_latency_seconds) for r in rows) == [(2, 1, 60.0), (10, 1, 60.0), (14, 1, 60.0)]


def test_hours_do_not_follow_the_session_zone(spark):
    root = work_dir(spark, "test-zone")
    _raw(spark, [dict(incident_id="a", server_id="S", timestamp=dt.datetime(2026, 6, 1, 10, 10))]).write.parquet(f"{root}/landed")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        tables = hours.HourTables(f"{root}/hours")
        hours.start_hours(continuous.landed_stream(spark, f"{root}/landed"), tables).awaitTermination()
        rows = hours.read_hours(spark, tables, with_open=True).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.hour_bucket for r in rows] == [dt.datetime(2026, 6, 1, 10)]


def test_replay_parts_the_dead_letters(spark, sf_dir):
    out = work_dir(spark, "test-replay")
    for _ in range(2):  # a second run gives the same tables
        verdicts = streams.replay_dead_letters(spark, sf_dir, out)
        valid = verdicts.where("is_valid").count()
        assert 0 < valid == spark.read.parquet(f"{out}/raw_incidents").count()
        assert spark.read.parquet(f"{out}/raw_invalid_incidents").count() == verdicts.count() - valid


def test_replay_adds_to_filled_tables(spark, sf_dir):
    out = work_dir(spark, "test-replay-filled")
    landed = read_table(spark, sf_dir, "landed_incidents").limit(500)
    landed.write.parquet(f"{out}/raw_incidents")
    for _ in range(2):
        valid = streams.replay_dead_letters(spark, sf_dir, out).where("is_valid").select("incident_id")
        stored = spark.read.parquet(f"{out}/raw_incidents")
        assert stored.join(valid, "incident_id", "left_anti").exceptAll(landed).isEmpty()
        assert stored.count() == 500 + valid.count()


def test_metadata_with_a_repeated_key(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    rows = _raw(spark, [dict(incident_id="a", severity="critical", metadata='{"error_code": "1", "error_code": "2"}')])
    assert dashboards.metadata_explorer(rows).first().error_code == "2"


def test_index_refresh_keeps_a_readable_snapshot(spark, sf_dir):
    folder = work_dir(spark, "test-index")
    first = {r.record_id for r in assistant.refresh_retrieval_index(spark, sf_dir, folder).collect()}
    again = {r.record_id for r in assistant.refresh_retrieval_index(spark, sf_dir, folder).collect()}
    assert first and first == again


def test_reports_are_written(spark, sf_dir):
    out = work_dir(spark, "test-reports")
    results = operations.run_quality_suite(spark, sf_dir, f"{out}/quality")
    assert spark.read.json(f"{out}/quality/checks").count() == results.count() == 8
    assert spark.read.json(f"{out}/quality/overall").first().passed == (results.where("not success").count() == 0)
    times = operations.query_time_breakdown(spark, sf_dir, f"{out}/times")
    assert spark.read.csv(f"{out}/times").count() == times.count()
    assert [operations.ingest_health_probe(spark, sf_dir, f"{out}/health").count() for _ in range(2)] == [1, 2]


def test_digest_counts_each_scope(spark):
    """Made-up questions and incidents."""
    raw = _raw(spark, [dict(incident_id=str(i), timestamp=dt.datetime(2026, 6, 1, i), server_id=s, region=r, event_type=e, severity=v) for i, (s, r, e, v) in enumerate(
        [("A", "Tokyo", "db_error", "CRITICAL"), ("B", "Tokyo", "cpu_spike", "WARNING"), ("", "Singapore", "db_error", "INFO"), (None, "Tokyo", "db_error", "critical")])])
    questions = spark.createDataFrame([(1, "q", "Tokyo", "db_error"), (2, "q", "Tokyo", None), (3, "q", None, "db_error"), (4, None, None, None),
                                       (5, "q", "Tokyo", "db_error"), (6, "q", "Mars", None)], "question_id long, question string, region string, event_type string")
    found = {r.question_id: (r.incident_count, r.critical_count, r.warning_count, r.affected_systems) for r in retrieval.digest(questions, raw).collect()}
    assert found == {1: (2, 1, 0, ["A"]), 2: (3, 1, 1, ["A", "B"]), 3: (3, 1, 0, ["A"]), 4: (4, 1, 1, ["A", "B"]), 5: (2, 1, 0, ["A"]), 6: (0, 0, 0, [])}


def test_ingest_stream_splits_input_and_restart_adds_nothing(spark, sf_dir):
    root = work_dir(spark, "test-ingest")
    tables = ingest.IngestTables(f"{root}/landed", f"{root}/dead", f"{root}/log", f"{root}/ckpt")
    src = f"{sf_dir}/incident_messages.parquet"
    src_glob = src[:-1] + "[" + src[-1] + "]"
    ingest.start_ingest(spark, ingest.message_stream(spark, src_glob), tables).awaitTermination()
    total = spark.read.parquet(src).count()
    landed = ingest.read_landed(spark, tables).count()
    dead = ingest.read_dead_letters(spark, tables).count()
    assert landed + dead == total
    ingest.start_ingest(spark, ingest.message_stream(spark, src_glob), tables).awaitTermination()
    assert ingest.read_landed(spark, tables).count() == landed
    totals = ingest.run_totals(spark, tables).collect()[0]
    assert (totals.total_messages, totals.valid_count, totals.invalid_count) == (total, landed, dead)


def test_adhoc_sql_runs_queries_over_its_tables_only(spark, sf_dir):
    tables = {"t": spark.range(3).withColumn("name", F.lit("x"))}
    for sql, n in [("select id from t where name <> '-- drop table; call update' /* a note */", 3), ("with a as (select * from t) select * from a join T using (id);", 3),
                   ("select (select max(id) from t) as m", 1), ("select id from t union all select id from t order by 1", 6)]:
        assert lookups.adhoc_sql(spark, sql, tables).count() == n, sql
    for sql in ["", "drop view t", "select 1; select 2", "insert into t select * from t", "with a as (select 1) insert into t select * from a", "set x=1", "explain select 1",
                f"select * from parquet.`{sf_dir}/questions.parquet`", "select * from other", "select * from t where id in (select id from other)",
                "with a as (select * from other) select * from a", "select transform(id) using 'cat' as (x) from t",
                "with a as (select * from other), other as (select 1) select * from a", "with other as (select * from other) select * from other",
                "select reflect('java.lang.System', 'getProperty', 'user.name')", "select id from t where id = (select max(java_method('java.lang.Math', 'abs', -1)) from t)",
                "select upper(try_reflect('java.lang.System', 'getProperty', name)) from t", "select not_a_function(id) from t"]:
        with pytest.raises(lookups.RefusedQuery, match="read-only"):
            lookups.adhoc_sql(spark, sql, tables)
    rows = tools.adhoc_sql(spark, sf_dir, "WITH f AS (SELECT * FROM fct_incidents) SELECT count(*) AS n FROM f")
    assert rows.collect()[0].n == read_table(spark, sf_dir, "landed_incidents").count()


def _raw(spark, rows):
    full = [dict(incident_id=None, timestamp=None, server_id=None, region=None, event_type=None, severity=None,
                 cpu_percent=None, memory_percent=None, api_latency_ms=None, metadata="{}", ingested_at=None) | r
            for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in full], RAW_SCHEMA)


def test_mttr_resolution_is_strictly_later(spark):
    t = dt.datetime(2026, 6, 1, 10, 59)
    raw = _raw(spark, [dict(incident_id="a", timestamp=t, server_id="S", severity="CRITICAL"),
                       dict(incident_id="b", timestamp=t, server_id="S", severity="INFO"),
                       dict(incident_id="c", timestamp=t + dt.timedelta(minutes=2), server_id="S", severity="INFO")])
    out = measures.mttr(models.enrich(raw), []).collect()[0]
    assert (out.critical_incidents, out.resolved_incidents, out.mttr_hours) == (1, 1, 1.0)


def test_health_and_trend_cases(spark):
    raw = _raw(spark, [dict(incident_id="a", timestamp=dt.datetime(2026, 6, 1), severity="CRITICAL",
                            cpu_percent=96.0)])
    h = measures.health(models.enrich(raw), []).collect()[0]
    assert math.isclose(h.health_score, 64.24)
    rows = []
    for day, n in [(1, 30), (2, 20), (3, 10)]:
        rows += [dict(incident_id=f"{day}-{i}", timestamp=dt.datetime(2026, 6, day, 1)) for i in range(n)]
    tr = measures.trend_7d(models.enrich(_raw(spark, rows)), []).collect()[0]
    assert math.isclose(tr.trend_literal, 10.0) and math.isclose(tr.trend_by_date, -10.0)


def test_exact_incremental_counters_equal_full_refresh(spark, sf_dir):
    raw = read_table(spark, sf_dir, "landed_incidents")
    cut = dt.datetime(2026, 6, 20, 10, 30)
    first = raw.where(F.col("ingested_at") < F.lit(cut).cast("timestamp_ntz"))
    counters_a = models.server_hour_counters(models.stg_incidents(first))
    exact = inc.inc_incident_metrics(counters_a, models.stg_incidents(raw), cut, mode="exact")
    full = models.server_hour_counters(models.stg_incidents(raw))
    cols = ["server_id", "incident_hour", *models.COUNTER_COLUMNS]
    def rows(df):
        return sorted((tuple("" if v is None else v for v in r) for r in df.select(*cols).collect()))

    assert rows(exact) == rows(full)


def test_vector_topk_matches_brute_force(spark, sf_dir):
    got = assistant.vector_topk(spark, sf_dir).collect()
    idx = [r for r in read_table(spark, sf_dir, "index_snapshot").collect() if r.vector is not None]
    qs = [r for r in read_table(spark, sf_dir, "questions").collect() if r.vector is not None]
    m = np.array([r.vector for r in idx], dtype=np.float64)
    m = m / np.linalg.norm(m, axis=1, keepdims=True)
    want = {}
    for q in qs:
        v = np.array(q.vector, dtype=np.float64)
        s = m @ (v / np.linalg.norm(v))
        order = sorted(range(len(idx)), key=lambda j: (-round(s[j], 6), idx[j].record_id))[:5]
        want[q.question_id] = [idx[j].record_id for j in order]
    have = {}
    for r in sorted(got, key=lambda r: (r.question_id, r.rank)):
        have.setdefault(r.question_id, []).append(r.record_id)
    assert have == want


def test_keyword_scores_match_brute_force(spark, sf_dir):
    got = assistant.keyword_topk(spark, sf_dir).collect()
    texts = [r.text.lower() for r in read_table(spark, sf_dir, "index_snapshot").collect()]
    questions = {r.question_id: r.question for r in read_table(spark, sf_dir, "questions").collect()}
    by_q = {}
    for r in got:
        by_q.setdefault(r.question_id, []).append(r)
    for qid, q in questions.items():
        terms = {t for t in q.lower().split() if len(t) > 3}
        scores = sorted((sum(t in x for t in terms) for x in texts), reverse=True)[:5]
        mine = sorted((r.score for r in by_q.get(qid, [])), reverse=True)
        assert mine == scores, qid


def test_json_export_round_trips(spark, sf_dir):
    rows = [json.loads(r.json) for r in tools.export_daily_json(spark, sf_dir).collect()]
    agg = models.incidents_daily_agg(models.stg_incidents(read_table(spark, sf_dir, "landed_incidents")),
                                     F.lit(dt.datetime(2026, 6, 30, 23, 59, 59)).cast("timestamp_ntz"))
    assert len(rows) == agg.count()
    assert set(rows[0]) == set(agg.columns)
    assert all(r["created_at"] == "2026-06-30T23:59:59" for r in rows)


def test_query_incidents_respects_limit_and_order(spark, sf_dir):
    out = tools.query_incidents(spark, sf_dir).collect()
    dates = [r.event_date for r in out]
    assert len(out) <= 500 and dates == sorted(dates, reverse=True)
    assert lookups.parse_day_count("7 days") == 7 and lookups.parse_day_count("seven days") is None


def test_retrieve_falls_back_with_warning(spark, sf_dir):
    out = assistant.retrieve_similar(spark, sf_dir).collect()
    no_vec = {r.question_id for r in read_table(spark, sf_dir, "questions").collect() if r.vector is None}
    for r in out:
        assert (r.method == "keyword") == (r.question_id in no_vec)
        assert (r.warning is not None) == (r.question_id in no_vec)


def test_summary_format(spark):
    raw = _raw(spark, [dict(incident_id="x", timestamp=dt.datetime(2026, 6, 30, 1), server_id="APP-1", region="",
                            event_type="cpu_spike", severity="WARNING", cpu_percent=95.0,
                            memory_percent=12345678.0, api_latency_ms=0.0005, ingested_at=dt.datetime(2026, 6, 30, 1, 0, 5))])
    s = retrieval.incident_summaries(models.enrich(raw), F.lit(dt.datetime(2026, 6, 29)).cast("timestamp_ntz"))
    assert s.collect()[0].summary == ("Incident x on server APP-1 in region None with event_type cpu_spike and "
                                      "severity WARNING. Metrics: cpu=95.0, memory=12345678.0, api_latency_ms=0.0005.")
    midnight = F.lit(dt.datetime(2026, 6, 30, 1, 0, 5)).cast("timestamp_ntz")
    assert retrieval.incident_summaries(models.enrich(raw), midnight).count() == 0


def test_questions_without_terms_get_the_first_stored_records(spark, tmp_path):
    index = str(tmp_path / "index")
    for name in ("b", "a", "c"):
        rows = [(f"{name}{i}", "disk full") for i in range(3)]
        spark.createDataFrame(rows, "record_id string, text string").coalesce(1).write.parquet(f"{index}/part={name}")
    questions = spark.createDataFrame([(1, "why?"), (2, "disk or none")], "question_id long, question string")
    got = retrieval.keyword_topk(spark.read.parquet(index), questions, k=4).orderBy("question_id", "rank").collect()
    assert [(r.question_id, r.record_id) for r in got] == [(q, r) for q in (1, 2) for r in ("a0", "a1", "a2", "b0")]
    assert [r.score for r in got] == [0] * 4 + [1] * 4


def test_slow_queries_are_logged_once(spark, sf_dir, tmp_path):
    table = str(tmp_path / "slow")
    first = operations.slow_query_log(spark, sf_dir, table).count()
    assert first > 0 and operations.slow_query_log(spark, sf_dir, table).count() == first


def test_full_refresh_writes_every_table(spark, sf_dir, tmp_path):
    rows = [incidents.refresh_star_schema(spark, sf_dir, str(tmp_path)).count() for _ in range(2)]
    assert rows == [read_table(spark, sf_dir, "landed_incidents").count()] * 2
    for table in ("stg_events", "stg_incidents", "stg_incident_metrics", "dim_regions", "dim_servers", "fct_metrics", "mart_dashboard"):
        assert spark.read.parquet(str(tmp_path / table)).count() > 0, table


def test_lookback_keeps_older_dates_as_loaded(spark, tmp_path):
    def fact(*rows):
        return spark.createDataFrame(rows, "incident_id string, event_date date")

    old, edge, last = dt.date(2026, 6, 1), dt.date(2026, 6, 6), dt.date(2026, 6, 10)
    table = str(tmp_path / "fact")
    inc.write_refreshed_partitions(fact(("a", old), ("b", edge), ("c", last)), table)
    source = fact(("a", old), ("late", old), ("b", edge), ("d", edge), ("c", last), ("e", dt.date(2026, 6, 11)))
    got = inc.lookback_refresh(source, table, days=4)
    assert sorted(r.incident_id for r in got.collect()) == ["a", "b", "c", "d", "e"]
    # Dates that the source has lost are emptied inside the window and kept before it.
    got = inc.lookback_refresh(fact(("e", dt.date(2026, 6, 11))), table, days=4)
    assert sorted(r.incident_id for r in got.collect()) == ["a", "b", "d", "e"]


def test_resolution_times_in_whole_hours(spark):
    start = dt.datetime(2026, 6, 1, 10, 0)
    # Minutes after ten: critical rows at 5 and 40 with a calm one at 20, then calm again three hours later.
    rows = [("CRITICAL", 5), (None, 20), ("critical", 40), ("CRITICAL", 100), ("INFO", 190), ("CRITICAL", 200)]
    raw = _raw(spark, [dict(incident_id=str(m), timestamp=start + dt.timedelta(minutes=m), server_id="S", severity=s) for s, m in rows])
    got = measures.hours_to_resolve(models.enrich(raw), []).orderBy("timestamp").collect()
    assert [r.hours for r in got] == [0, 3, 2]


def test_staged_events_stay_unique_over_batches_and_restarts(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / name) for name in ("landed", "staged", "checkpoint"))
    day = dt.datetime(2026, 6, 1, 23, 0)

    def land_and_run(*events):
        rows = [dict(incident_id=i, timestamp=t, ingested_at=day + dt.timedelta(days=3)) for i, t in events]
        _raw(spark, rows).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            continuous.start_dedup(spark, continuous.landed_stream(spark, source, max_files=1), target, checkpoint).awaitTermination()
        return sorted(r.incident_id for r in spark.read.parquet(target).collect())

    next_day = day + dt.timedelta(hours=2)
    assert land_and_run(("a", day), ("a", day), ("b", next_day), ("n", None)) == ["a", "b", "n"]
    assert land_and_run(("a", day), ("a", next_day), ("c", next_day), ("n", None)) == ["a", "a", "b", "c", "n"]


def test_measures_of_the_hourly_summary_equal_those_of_the_fact(spark, odd_dir):
    fact = models.enrich(models.stg_events(read_table(spark, odd_dir, "landed_incidents")))
    summary = measures.hourly_summary(fact)
    for by in ([], ["event_date"], ["region_key", "event_type"]):
        for measure in (measures.daily_counts, measures.sla):
            same_rows(measure(summary, by), measure(fact, by))
        same_rows(measures.mttr(fact, by, summary), measures.mttr(fact, by))
    same_rows(measures.hour_baseline(summary), measures.hour_baseline(fact))
