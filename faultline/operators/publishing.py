"""Topic events for other readers: each event once, and copies without personal data."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators import validation as val

#: Keys of an event that name a person or a machine, and the columns of their tokens.
MASKED_KEYS = {"user_id": "user_token", "source_ip": "source_token"}


def collapse_resent(messages: DataFrame) -> DataFrame:
    """Valid events, each once however often its message was sent, with its first message and number of copies.

    Messages with the same bytes are one event. They are brought together
    by a digest before they are parsed, with a partial count in each task.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "topic"))
    events = messages.groupBy(F.sha2("value", 256).alias("digest")).agg(
        first.alias("first"), F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("last_sent_at"),
        F.any_value("value").alias("value"))
    events = events.select("digest", "copies", F.col("first.timestamp").alias("first_sent_at"), "last_sent_at", "value",
                           "first.topic", "first.partition", "first.offset")
    return val.validate(events).where("is_valid").select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "copies", "first_sent_at",
        "last_sent_at", *val.event_columns()[:5], "digest")


def _token(key: str, secret: bytes):
    """A keyed digest. The secret travels inside the function, so no plan or log shows it."""
    def tokens(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else hmac.new(secret, f"{key}:{v}".encode(), hashlib.sha256).hexdigest()
                         for v in values.to_pylist()], pa.string())
    return F.arrow_udf(tokens, "string")


def mask_events(messages: DataFrame, secret: bytes) -> DataFrame:
    """Valid events without the ``MASKED_KEYS``, which tokens stand for.

    Equal values of a key have equal tokens under the same secret. Messages are
    small when compressed but slow to parse, so they are dealt to all cores
    first, however few parts their files have.
    """
    dealt = messages.repartition(2 * messages.sparkSession.sparkContext.defaultParallelism, "partition", "offset")
    fields = F.col("_v").cast("map<string,variant>")
    valid = val.validate(dealt).where("is_valid").select("partition", "offset", fields.alias("fields"))

    def original(key: str) -> Column:
        value = F.to_json(F.map_filter("fields", lambda k, _: k == key))
        return F.when(F.map_contains_key("fields", key), F.nullif(value, F.lit(f'{{"{key}":null}}')))

    event = F.to_json(F.map_filter("fields", lambda k, _: ~k.isin(*MASKED_KEYS)))
    return valid.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                        event.alias("event"), *[_token(k, secret)(original(k)).alias(c) for k, c in MASKED_KEYS.items()])
