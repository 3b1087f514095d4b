"""Ingest the incident topic: validate each micro-batch, land valid rows, dead-letter the rest.

The stream reads topic messages (Kafka, or a folder of topic-shaped rows),
and ``foreachBatch`` writes both tables for each batch before Spark
commits the batch's offsets to the checkpoint, so a restart resumes
after the last committed batch and a replayed batch overwrites its own
output. Each batch also appends its counts to a batch log.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators import validation as val
from faultline.sources.tables import MESSAGE_SCHEMA
from faultline.streaming.sinks import RETRY_WAITS, ensure_table, write_batch

BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("total", T.LongType()), T.StructField("valid", T.LongType()), T.StructField("invalid", T.LongType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("rows_per_second", T.DoubleType()),
])


@dataclass(frozen=True)
class IngestTables:
    landed: str
    dead_letter: str
    batch_log: str
    checkpoint: str


def landed_schema(spark: SparkSession) -> T.StructType:
    return val.land_valid(val.validate(spark.createDataFrame([], MESSAGE_SCHEMA))).schema


def dead_letter_schema(spark: SparkSession) -> T.StructType:
    return val.dead_letter_rows(val.validate(spark.createDataFrame([], MESSAGE_SCHEMA))).schema


def process_batch(batch: DataFrame, batch_id: int, tables: IngestTables, waits=RETRY_WAITS) -> None:
    """Validate one micro-batch and write its valid rows, dead letters and counts."""
    started = time.monotonic()
    validated = val.route(val.validate(batch)).persist()
    try:
        write_batch(val.landed_rows(validated), tables.landed, batch_id, waits)
        write_batch(val.dead_letters(validated), tables.dead_letter, batch_id, waits)
        counts = validated.agg(F.count(F.lit(1)).alias("total"), F.count_if("is_valid").alias("valid"))
        elapsed = max(time.monotonic() - started, 1e-9)
        log = counts.select("total", "valid", (F.col("total") - F.col("valid")).alias("invalid"),
                            F.lit(elapsed).alias("seconds"), (F.col("total") / F.lit(elapsed)).alias("rows_per_second"))
        write_batch(log, tables.batch_log, batch_id, waits)
    finally:
        validated.unpersist()


def message_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Topic messages as a stream: a Kafka subscription or a folder/file of topic-shaped rows."""
    reader = spark.readStream
    if fmt == "kafka":
        return reader.format("kafka").options(**(options or {})).option("startingOffsets", "earliest").load()
    return reader.schema(MESSAGE_SCHEMA).options(**(options or {})).format(fmt).load(source)


def start_ingest(spark: SparkSession, messages: DataFrame, tables: IngestTables, available_now: bool = True,
                 trigger_seconds: int = 2):
    """Start the ingest query (creating the tables when absent) and return it."""
    ensure_table(spark, tables.landed, landed_schema(spark))
    ensure_table(spark, tables.dead_letter, dead_letter_schema(spark))
    ensure_table(spark, tables.batch_log, BATCH_LOG_SCHEMA)
    writer = messages.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, tables)).option(
        "checkpointLocation", tables.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_landed(spark: SparkSession, tables: IngestTables) -> DataFrame:
    return spark.read.parquet(tables.landed).drop("batch_id")


def read_dead_letters(spark: SparkSession, tables: IngestTables) -> DataFrame:
    return spark.read.parquet(tables.dead_letter).drop("batch_id")


def run_totals(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Totals over a whole run from the batch log (each batch counted once)."""
    log = spark.read.parquet(tables.batch_log)
    return log.agg(F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_messages"),
                   F.coalesce(F.sum("valid"), F.lit(0)).cast("bigint").alias("valid_count"),
                   F.coalesce(F.sum("invalid"), F.lit(0)).cast("bigint").alias("invalid_count"))
