"""Idempotent micro-batch sinks.

Each micro-batch writes its own ``batch_id=N`` folder with overwrite, so a
batch replayed after a failure (between the data write and the offset
commit) replaces its earlier output instead of duplicating it. Keyed
aggregates written in update mode are read back as the latest version of
each key.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RETRY_WAITS = (5.0, 10.0)


def with_retries(action: Callable[[], None], waits: Sequence[float] = RETRY_WAITS,
                 sleep: Callable[[float], None] = time.sleep) -> None:
    """Run ``action``; on failure retry after each wait in turn (3 attempts by default)."""
    for attempt in range(len(waits) + 1):
        try:
            action()
            return
        except Exception:
            if attempt == len(waits):
                raise
            sleep(waits[attempt])


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, waits: Sequence[float] = RETRY_WAITS) -> None:
    """Overwrite this batch's folder of ``table`` (idempotent per batch), with retries."""
    with_retries(lambda: df.write.mode("overwrite").parquet(batch_path(table, batch_id)), waits)


def ensure_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty table (an empty batch folder) when none exists, so readers always find one."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(batch_path(table, -1))


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a batch-partitioned table (with its batch_id column)."""
    return spark.read.parquet(table)


def read_latest(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The latest written version of each key (update-mode aggregates), without batch_id."""
    df = read_batches(spark, table)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")
