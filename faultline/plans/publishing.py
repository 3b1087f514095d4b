"""Jobs that publish the topic's events as tables for other readers."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import publishing as pub
from faultline.session import is_written, stash, work_dir
from faultline.sources.tables import read_table


def collapse_resent_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land each event once in the table ``out``, which keeps those it has; returns the topic's events."""
    out = out or f"{work_dir(spark, 'events')}/table"
    events = stash(pub.collapse_resent(read_table(spark, data_dir, "incident_messages")), "events")
    new = events.drop("copies", "first_sent_at", "last_sent_at")
    if is_written(spark, out):
        new = new.join(spark.read.schema(new.schema).parquet(out).select("digest"), "digest", "left_anti")
    new.write.mode("append").parquet(out)
    return events.drop("digest")


def publish_masked_events(spark: SparkSession, data_dir: str, out: str | None = None,
                          secret: bytes | None = None) -> DataFrame:
    """Write the topic's events to the new folder ``out``, with tokens for user ids and source addresses.

    Runs with the same ``secret`` give the same tokens. Without one, a
    random secret is used once and forgotten.
    """
    out = out or f"{work_dir(spark, 'masked')}/events"
    masked = pub.mask_events(read_table(spark, data_dir, "incident_messages"), secret or secrets.token_bytes(32))
    masked.write.parquet(out)
    return spark.read.schema(masked.schema).parquet(out)


__all__ = ["collapse_resent_events", "publish_masked_events"]
