"""Alerts from a stream of landed incidents: one when a server's critical incidents pile up, then quiet for a while.

An incident counts if its first load shows it as critical and came soon after it
happened. The stream comes in order of load, so once rows loaded at some time
have been seen, no incident older than that by the allowance is still to come.
A batch decides on the instants before that mark, appends their alerts, and
leaves the later incidents to the next one.

Spark keeps the first load of each incident as the stream's state. Each batch
writes folders of its own and reads only those before it, so one that is run
again after a failure neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.functions.time import micros
from faultline.streaming.sinks import ensure_table, write_batch

SCHEMAS = {"alerts": "server_id string, at long, incident_count long",
           "loads": "incident_id string, server_id string, at long, loaded long",
           "waiting": "incident_id string, server_id string, at long",
           "marks": "decided_until long"}


@dataclass(frozen=True)
class AlertRule:
    """``enough`` incidents within ``window`` raise an alert, unless the last one is less than ``quiet`` ago."""
    enough: int = 3
    window: dt.timedelta = dt.timedelta(minutes=10)
    quiet: dt.timedelta = dt.timedelta(minutes=30)
    #: How long after it happened an incident may be loaded to count.
    allowance: dt.timedelta = dt.timedelta(minutes=10)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def first_loads(stream: DataFrame) -> DataFrame:
    """Each incident as first loaded, and the latest load of it so far."""
    first = F.min(F.struct("ingested_at", "timestamp", "server_id", "severity"))
    return stream.groupBy("incident_id").agg(first.alias("first"), F.max("ingested_at").alias("latest"))


def mark_counted(loads: DataFrame, rule: AlertRule) -> DataFrame:
    """A row per incident; ``at`` is when it happened, or null if it does not count."""
    at, loaded = micros(F.col("first.timestamp")), micros(F.col("first.ingested_at"))
    counts = (F.upper("first.severity") == "CRITICAL") & F.col("first.server_id").isNotNull() & (loaded - at).between(0, _micros(rule.allowance))
    return loads.select("incident_id", "first.server_id", F.when(counts, at).alias("at"), micros(F.col("latest")).alias("loaded"))


def raise_alerts(counted: DataFrame, raised: DataFrame, since: int | None, rule: AlertRule) -> DataFrame:
    """The alerts from ``since`` on, given the counted incidents and the alerts ``raised`` before.

    Incidents are counted within blocks of time, so a busy server is spread out. What
    reaches the alert count is then read in order, holding one alert per server at a time.
    """
    window = _micros(rule.window)
    block = 6 * window
    own, later = F.floor(F.col("at") / block), F.floor((F.col("at") + window) / block)
    blocks = counted.withColumn("block", F.explode(F.array_distinct(F.array(own, later))))
    up_to = Window.partitionBy("server_id", "block").orderBy("at").rangeBetween(1 - window, 0)
    full = blocks.withColumn("incident_count", F.count("*").over(up_to)).where((F.col("block") == own) & (F.col("incident_count") >= rule.enough))
    full = full if since is None else full.where(F.col("at") >= since)
    steps = full.select("server_id", "at", "incident_count").distinct().withColumn("old", F.lit(False)).union(
        raised.select("server_id", "at", "incident_count", F.lit(True)))
    quiet = _micros(rule.quiet)

    def spaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        server = last = None
        for batch in batches:
            kept = []
            for this, at, old in zip(*(batch.column(c).to_pylist() for c in ("server_id", "at", "old")), strict=True):
                if this != server:
                    server, last = this, None
                alert = old or last is None or at - last >= quiet
                last = at if alert else last
                kept.append(alert and not old)
            yield batch.filter(pa.array(kept, pa.bool_())).select(["server_id", "at", "incident_count"])

    return steps.repartition("server_id").sortWithinPartitions("server_id", "at").mapInArrow(spaced, SCHEMAS["alerts"])


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS[table]}, batch_id long").parquet(f"{root}/{table}")


def _decide(loads: DataFrame, batch_id: int, root: str, rule: AlertRule) -> None:
    spark, window = loads.sparkSession, _micros(rule.window)
    before = F.col("batch_id") < batch_id
    mark = _read(spark, root, "marks").where(before).agg(F.max("decided_until")).first()[0]
    # Written first, so that the stream's state is worked out once.
    write_batch(mark_counted(loads, rule), f"{root}/loads", batch_id)
    loads = _read(spark, root, "loads").where(F.col("batch_id") == batch_id)
    latest = loads.agg(F.max("loaded")).first()[0]
    until = max([t for t in (mark, latest and latest - _micros(rule.allowance)) if t is not None], default=None)
    if until is not None:
        new = loads.where(F.col("at").isNotNull()).select("incident_id", "server_id", "at")
        # The state hands over an incident again when it is loaded again: what is decided stays so.
        new = new if mark is None else new.where(F.col("at") >= mark)
        waiting = _read(spark, root, "waiting").where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        counted = new.union(waiting).dropDuplicates(["incident_id"]).persist()
        raised = _read(spark, root, "alerts").where(before & (F.col("at") > (until if mark is None else mark) - _micros(rule.quiet))).drop("batch_id")
        write_batch(raise_alerts(counted.where(F.col("at") < until), raised, mark, rule), f"{root}/alerts", batch_id)
        write_batch(counted.where(F.col("at") > until - window), f"{root}/waiting", batch_id)
        counted.unpersist()
    write_batch(spark.createDataFrame([(until,)], SCHEMAS["marks"]), f"{root}/marks", batch_id)


def start_alerts(stream: DataFrame, root: str, rule: AlertRule = AlertRule(), available_now: bool = True):
    """Start the job over the landed incidents in ``stream``; its tables and checkpoint are kept under ``root``."""
    for table, schema in SCHEMAS.items():
        ensure_table(stream.sparkSession, f"{root}/{table}", schema)
    writer = first_loads(stream).writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.foreachBatch(lambda batch, batch_id: _decide(batch, batch_id, root, rule))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_alerts(spark: SparkSession, root: str, rule: AlertRule = AlertRule(), with_open: bool = False) -> DataFrame:
    """All alerts raised; ``with_open`` adds those that the latest incidents call for if nothing earlier comes in."""
    alerts = _read(spark, root, "alerts").drop("batch_id")
    if with_open:
        last, until = _read(spark, root, "marks").agg(F.max("batch_id"), F.max("decided_until")).first()
        waiting = _read(spark, root, "waiting").where(F.col("batch_id") == last).drop("batch_id")
        if until is not None:
            alerts = alerts.union(raise_alerts(waiting, alerts.where(F.col("at") > until - _micros(rule.quiet)), until, rule))
    at = F.timestamp_add("MICROSECOND", F.col("at"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return alerts.select("server_id", at.alias("alert_at"), "incident_count")
