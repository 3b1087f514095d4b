"""Continuous versions of the staging and mart models over the landed incident stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.time import seconds_between
from faultline.operators import models
from faultline.operators.incremental import _null_safe_anti
from faultline.sources.tables import RAW_SCHEMA
from faultline.streaming.sinks import with_retries, write_batch


def landed_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    w = query_writer.option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")).start()


def start_dedup(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Continuous staging of events: the first landed row per (incident_id, timestamp) is appended.

    Each batch keeps its earliest row per key and drops keys already staged.
    The table is laid out by event date and batch: as the key holds the event
    time, only the keys of the batch's own dates are read, and a replayed
    batch overwrites its own folders.
    """
    schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.LongType())])
    keys, layout = ["incident_id", "timestamp"], ["event_date", "batch_id"]
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*layout).parquet(target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = models.latest_per_key(batch, keys, [F.col("ingested_at").asc()]).withColumn("event_date", F.to_date("timestamp")).persist()
        dates = [row.event_date for row in first.where("event_date is not null").select("event_date").distinct().collect()]
        staged = spark.read.schema(schema).parquet(target).where(F.col("batch_id") != batch_id)
        staged = staged.where(F.col("event_date").isin(dates) | F.col("event_date").isNull()).select(*keys)
        fresh = _null_safe_anti(first, staged, keys).withColumn("batch_id", F.lit(batch_id).cast("long"))
        with_retries(lambda: fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*layout).parquet(target))
        first.unpersist()

    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def start_enrich(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Stateless enrichment on arrival (region key and event date), appended to a Parquet sink."""
    return _run(models.enrich(stream).writeStream.format("parquet").option("path", target).outputMode("append"),
                checkpoint, available_now)


def throughput_stream(stream: DataFrame) -> DataFrame:
    """Rows and mean ingest latency per 5 minutes of load time.

    There is no watermark, so files that arrive late still count; the state is one row per window.
    """
    agg = stream.where("ingested_at is not null").groupBy(F.window("ingested_at", "5 minutes").alias("_w")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(seconds_between(F.col("timestamp"), F.col("ingested_at"))).alias("avg_latency_seconds"))
    return agg.select(F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), "row_count", "avg_latency_seconds")


def start_upserting(aggregate: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Run a keyed aggregate in update mode; each batch's changed keys go to its own batch folder.

    ``sinks.read_latest`` then gives the current value of every key: the
    upsert into the dimension or mart table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return _run(aggregate.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now)
