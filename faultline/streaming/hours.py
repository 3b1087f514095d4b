"""Hourly server metrics from a stream: an hour is written once, when no more of its rows are expected.

An hour is closed when an event has been seen that is later than its end by the
lateness allowance. A batch adds its rows to the sums of the open hours and
appends those that it closes to the hourly table. Rows of hours that earlier
batches have closed go to a table of their own; ``repair_hours`` adds them later,
as further sums of their hours.

Each batch writes its own folders and reads only those of batches before it, so
one that is run again after a failure replaces what it had written. An event
dated far ahead closes all hours before it; what comes after is then late, not
lost. Rows without a timestamp stay open, under a null hour.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.time import hour_bucket, ntz
from faultline.operators import models
from faultline.sources.tables import RAW_SCHEMA
from faultline.streaming.sinks import ensure_table, write_batch

MARK = T.StructType([T.StructField("closed_until", T.TimestampNTZType())])


@dataclass(frozen=True)
class HourTables:
    """The tables of the job under ``root``."""
    root: str

    @property
    def closed(self) -> str:
        return f"{self.root}/closed_hours"

    @property
    def open(self) -> str:
        return f"{self.root}/open_hours"

    @property
    def late(self) -> str:
        return f"{self.root}/late_rows"

    @property
    def repaired(self) -> str:
        return f"{self.root}/repaired_hours"

    @property
    def marks(self) -> str:
        return f"{self.root}/marks"

    def schemas(self, spark: SparkSession) -> dict[str, T.StructType]:
        sums = models.hourly_sums(spark.createDataFrame([], RAW_SCHEMA)).schema
        return {self.closed: sums, self.open: sums, self.repaired: sums, self.late: RAW_SCHEMA, self.marks: MARK}

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = self.schemas(spark)[table]
        return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(table)


def close_hours(batch: DataFrame, batch_id: int, tables: HourTables, lateness: dt.timedelta) -> None:
    """Add a batch to the open hours, write those that are over and set late rows aside."""
    spark = batch.sparkSession
    until = tables.read(spark, tables.marks).where(F.col("batch_id") < batch_id).agg(F.max("closed_until")).first()[0]
    rows = batch.select(*RAW_SCHEMA.names).persist()
    try:
        over = hour_bucket(F.col("timestamp")) + F.make_dt_interval(hours=F.lit(1))
        late = F.coalesce(over <= ntz(until), F.lit(False)) if until else F.lit(False)
        write_batch(rows.where(late), tables.late, batch_id)
        latest = rows.agg(F.max("timestamp")).first()[0]
        until = max([t for t in (until, latest and latest - lateness) if t], default=None)
        waiting = tables.read(spark, tables.open).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        hours = models.add_hours(models.hourly_sums(rows.where(~late)).unionByName(waiting)).persist()
        is_over = F.coalesce(F.col("hour_bucket") + F.make_dt_interval(hours=F.lit(1)) <= ntz(until), F.lit(False)) if until else F.lit(False)
        write_batch(hours.where(is_over), tables.closed, batch_id)
        write_batch(hours.where(~is_over), tables.open, batch_id)
        hours.unpersist()
        write_batch(spark.createDataFrame([(until,)], MARK), tables.marks, batch_id)
    finally:
        rows.unpersist()


def start_hours(stream: DataFrame, tables: HourTables, lateness: dt.timedelta = dt.timedelta(hours=2), available_now: bool = True):
    """Start the job over the landed incidents in ``stream``; its checkpoint is kept beside the tables."""
    for table, schema in tables.schemas(stream.sparkSession).items():
        ensure_table(stream.sparkSession, table, schema)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: close_hours(batch, batch_id, tables, lateness))
    writer = writer.option("checkpointLocation", f"{tables.root}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def repair_hours(spark: SparkSession, tables: HourTables) -> int:
    """Add the late rows since the last repair to their hours; returns how many there were."""
    done = tables.read(spark, tables.repaired).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    late = tables.read(spark, tables.late).where(F.col("batch_id") > done)
    found, last = late.agg(F.count("*"), F.max("batch_id")).first()
    if found:
        write_batch(models.hourly_sums(late.where(F.col("batch_id") <= last)), tables.repaired, last)
    return found


def read_hours(spark: SparkSession, tables: HourTables, with_open: bool = False) -> DataFrame:
    """The metrics of all closed hours, repairs included; ``with_open`` adds the hours still open, as far as they are."""
    sums = tables.read(spark, tables.closed).unionByName(tables.read(spark, tables.repaired))
    if with_open:
        last = tables.read(spark, tables.marks).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        sums = sums.unionByName(tables.read(spark, tables.open).where(F.col("batch_id") == last))
    return models.hourly_means(sums)
