"""Reading the landing, log and lookup tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a root
folder. Reads are lazy, so Catalyst prunes columns and pushes filters
into the scan of whatever a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_COLUMNS = [
    "incident_id", "timestamp", "server_id", "region", "event_type", "severity",
    "cpu_percent", "memory_percent", "api_latency_ms", "metadata", "ingested_at",
]

RAW_SCHEMA = T.StructType([
    T.StructField("incident_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("cpu_percent", T.DoubleType()),
    T.StructField("memory_percent", T.DoubleType()),
    T.StructField("api_latency_ms", T.DoubleType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A glob naming exactly table ``name``, usable by the file stream source.

    The stream source accepts folders or globs; this form works whether the
    table is a folder of part files or a single Parquet file.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The raw incident landing table (valid events)."""
    return read_table(spark, root, "landed_incidents")
