"""The server dimension kept current by a stream, one row per server.

Servers are dealt to buckets by a hash of their id. A batch merges its servers
into the buckets that they fall in and writes only those, to folders of its own.
A small table names the current folder of each bucket, so readers open one
folder per bucket and find each server once. A batch that is run again after a
failure replaces its folders; first seen never moves later and last seen never earlier.

Folders that the running query has written are deleted once two batches have
replaced them, which leaves readers the time of a batch to finish. Those of
earlier runs stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators import models
from faultline.operators.star_store import merge_servers
from faultline.session import remove_folder
from faultline.sources.tables import RAW_SCHEMA
from faultline.streaming.sinks import batch_path, ensure_table, with_retries, write_batch

CURRENT = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("written_by", T.LongType())])


def _bucket_path(root: str, bucket: int, batch_id: int) -> str:
    return f"{batch_path(f'{root}/buckets', batch_id)}/bucket={bucket}"


def _current(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int]:
    """The batch that wrote each bucket last, as of the last finished batch."""
    rows = spark.read.schema(T.StructType([*CURRENT.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{root}/current")
    rows = rows.where(F.col("batch_id") < before) if before is not None else rows
    last = rows.agg(F.max("batch_id")).first()[0]
    return {r.bucket: r.written_by for r in rows.where(F.col("batch_id") == last).collect()} if last is not None else {}


def _read_buckets(spark: SparkSession, root: str, current: dict[int, int]) -> DataFrame:
    schema = models.dim_servers(spark.createDataFrame([], RAW_SCHEMA)).schema
    paths = [_bucket_path(root, bucket, batch_id) for bucket, batch_id in sorted(current.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def start_registry(stream: DataFrame, root: str, buckets: int = 16, available_now: bool = True):
    """Start the job over the landed incidents in ``stream``; tables and checkpoint are kept under ``root``.

    ``buckets`` must not change while the table is in use.
    """
    ensure_table(stream.sparkSession, f"{root}/current", CURRENT)
    written: set[tuple[int, int]] = set()
    replaced: list[tuple[int, int]] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, current = batch.sparkSession, _current(batch.sparkSession, root, before=batch_id)
        bucket = F.pmod(F.xxhash64("server_id"), F.lit(buckets))
        seen = models.dim_servers(batch).persist()
        touched = {row[0] for row in seen.select(bucket).distinct().collect()}
        stored = _read_buckets(spark, root, {k: v for k, v in current.items() if k in touched})
        servers = merge_servers(stored.unionByName(seen)).withColumn("bucket", bucket)
        with_retries(lambda: servers.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "static")
                     .partitionBy("bucket").parquet(batch_path(f"{root}/buckets", batch_id)))
        seen.unpersist()
        write_batch(spark.createDataFrame(sorted((current | dict.fromkeys(touched, batch_id)).items()), CURRENT).coalesce(1), f"{root}/current", batch_id)
        for old in replaced:
            remove_folder(spark, _bucket_path(root, *old))
        replaced[:] = [(k, current[k]) for k in touched if (k, current.get(k)) in written]
        written.difference_update(replaced)
        written.update((k, batch_id) for k in touched)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """The server dimension as of the last finished batch."""
    return _read_buckets(spark, root, _current(spark, root))
