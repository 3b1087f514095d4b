"""Streaming jobs run to completion over the tables of a folder (``availableNow``).

Each job reads its source as a stream, writes its sink tables under a
fresh folder below the session's checkpoint root, waits for the stream to
drain and returns the sink's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from faultline.operators import validation as val
from faultline.operators.incremental import append_missing
from faultline.session import work_dir
from faultline.sources.tables import RAW_SCHEMA, stream_path, table_path
from faultline.streaming import continuous as cont
from faultline.streaming import alerts, hours, ingest, registry
from faultline.streaming.sinks import read_latest


def _ingest_run(spark: SparkSession, data_dir: str) -> ingest.IngestTables:
    root = work_dir(spark, "ingest")
    tables = ingest.IngestTables(landed=f"{root}/raw_incidents", dead_letter=f"{root}/raw_invalid_incidents",
                                 batch_log=f"{root}/ingest_batches", checkpoint=f"{root}/_checkpoint")
    q = ingest.start_ingest(spark, ingest.message_stream(spark, stream_path(data_dir, "incident_messages")), tables)
    q.awaitTermination()
    return tables


def ingest_incident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows after ingesting the whole topic as a stream."""
    return ingest.read_landed(spark, _ingest_run(spark, data_dir))


def route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-lettered messages of the same ingest, with ordered errors and payload."""
    dl = ingest.read_dead_letters(spark, _ingest_run(spark, data_dir))
    return dl.select("source_partition", "source_offset", "errors", "payload", "timestamp", "server_id", "region",
                     "event_type", "severity")


def ingest_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.run_totals(spark, _ingest_run(spark, data_dir))


def replay_dead_letters(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Repair stored dead letters, validate them again and part them.

    Rows that now pass are added to ``raw_incidents`` under ``out``, the others,
    as they are, to ``raw_invalid_incidents``. Both tables keep what they hold,
    and a replay that is run again adds nothing. Returns each row's verdict.
    """
    out = out or work_dir(spark, "replay")
    rejected = spark.read.parquet(table_path(data_dir, "rejected_incidents"))
    replayed = val.replay(rejected)
    landed = val.replayed_rows(replayed)
    append_missing(landed, f"{out}/raw_incidents")
    append_missing(rejected.join(landed.select("incident_id"), "incident_id", "left_anti").select(rejected.columns), f"{out}/raw_invalid_incidents")
    return replayed.select("incident_id", "is_valid", "errors", "region", "severity")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-dedup")
    q = cont.start_dedup(spark, cont.landed_stream(spark, stream_path(data_dir, "landed_incidents")),
                         f"{root}/stg_events", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema(RAW_SCHEMA).parquet(f"{root}/stg_events").select(*RAW_SCHEMA.names)


def stream_enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-enrich")
    q = cont.start_enrich(cont.landed_stream(spark, stream_path(data_dir, "landed_incidents")), f"{root}/fct",
                          f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/fct")


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics per server once the stream has drained: closed hours, and those still open as far as they are."""
    tables = hours.HourTables(work_dir(spark, "stream-hourly"))
    hours.start_hours(cont.landed_stream(spark, stream_path(data_dir, "landed_incidents")), tables).awaitTermination()
    return hours.read_hours(spark, tables, with_open=True)


def stream_server_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event time of every server once the stream has drained."""
    root = work_dir(spark, "stream-registry")
    registry.start_registry(cont.landed_stream(spark, stream_path(data_dir, "landed_incidents")), root).awaitTermination()
    return registry.read_registry(spark, root)


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-throughput")
    rates = cont.throughput_stream(cont.landed_stream(spark, stream_path(data_dir, "landed_incidents")))
    cont.start_upserting(rates, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    out = read_latest(spark, f"{root}/table", ["window_start"])
    return out.select("window_start", "window_end", "row_count", "avg_latency_seconds")


def stream_incident_alerts(spark: SparkSession, data_dir: str, rule: alerts.AlertRule = alerts.AlertRule()) -> DataFrame:
    """The alerts once the stream has drained, with those that the latest incidents call for."""
    root = work_dir(spark, "stream-alerts")
    alerts.start_alerts(cont.landed_stream(spark, stream_path(data_dir, "landed_incidents")), root, rule).awaitTermination()
    return alerts.read_alerts(spark, root, rule, with_open=True)


__all__ = [
    "stream_incident_alerts",
    "ingest_incident_stream", "route_dead_letters", "ingest_run_totals", "replay_dead_letters",
    "stream_dedup_events", "stream_enrich_incidents", "stream_hourly_metrics", "stream_server_registry",
    "stream_throughput",
]
