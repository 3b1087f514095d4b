"""Outages: critical incidents that spread from server to server, gathered into one group each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.time import micros
from faultline.functions.variants import allow_repeated_keys
from faultline.operators.components import connected_components
from faultline.session import stash


def _chains(keyed: DataFrame, gap: int) -> DataFrame:
    """Each incident with the ``chain`` of its key: those that follow each other by at most ``gap`` microseconds within an hour.

    A chain is named by its lowest incident id. So a busy key is spread over
    its hours, and no pairs are formed.
    """
    block = ["key", "hour"]
    in_order = Window.partitionBy(*block).orderBy("at", "incident_id")
    before = F.lag("at").over(in_order)
    begins = F.when(before.isNull() | (F.col("at") - before > gap), F.col("at"))
    chained = keyed.withColumn("hour", F.floor(F.col("at") / (3600 * 1_000_000))).withColumn("begins", begins)
    chained = chained.withColumn("begins", F.last("begins", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.withColumn("chain", F.min("incident_id").over(Window.partitionBy(*block, "begins")))


def _ties(chained: DataFrame, gap: int) -> DataFrame:
    """Edges (``a``, ``b``) between chains that share an incident, or that go on in the key's next hour with incidents."""
    shared = chained.groupBy("incident_id").agg(F.min("chain").alias("a"), F.max("chain").alias("b")).where("a != b")
    ends = chained.groupBy("key", "hour").agg(F.min(F.struct("at", "chain")).alias("first"), F.max(F.struct("at", "chain")).alias("last"))
    ends = ends.withColumn("previous", F.lag("last").over(Window.partitionBy("key").orderBy("hour")))
    across = ends.where(F.col("first.at") - F.col("previous.at") <= gap)
    return shared.select("a", "b").union(across.select("first.chain", "previous.chain"))


def assign_outages(incidents: DataFrame, gap: dt.timedelta = dt.timedelta(seconds=90)) -> DataFrame:
    """The critical incidents, each with its ``outage_id``: the lowest incident id among those it is connected with.

    Two are linked if they lie at most ``gap`` apart and concern the same unit
    (what follows the last ``-`` of the server id) or the same database, named
    in the metadata. ``incidents`` has one row per incident id. Only chains of
    incidents are searched for connections, as there are far fewer of them.
    """
    allow_repeated_keys(incidents)
    critical = stash(incidents.where(F.upper("severity") == "CRITICAL"), "critical")
    database = F.try_variant_get(F.try_parse_json("metadata"), "$.database", "variant")
    text = F.when(F.schema_of_variant(database) == "STRING", F.try_variant_get(database, "$", "string"))
    unit = F.when(F.col("server_id").contains("-"), F.substring_index("server_id", "-", -1))
    keys = F.array(F.struct(F.lit("unit").alias("of"), unit.alias("name")), F.struct(F.lit("database").alias("of"), text.alias("name")))
    keyed = critical.select("incident_id", micros(F.col("incident_timestamp")).alias("at"), F.explode(keys).alias("key")).where("key.name is not null")
    gap_micros = gap // dt.timedelta(microseconds=1)
    chained = stash(_chains(keyed, gap_micros), "chains")
    groups = connected_components(_ties(chained, gap_micros)).select(F.col("node").alias("chain"), "root")
    # All chains of an incident are connected, so any of them leads to its outage.
    of_incident = chained.groupBy("incident_id").agg(F.min("chain").alias("chain")).join(groups, "chain", "left").select(
        "incident_id", F.coalesce("root", "chain").alias("outage_id"))
    return critical.join(of_incident, "incident_id", "left").withColumn("outage_id", F.coalesce("outage_id", "incident_id"))


def summarize_outages(assigned: DataFrame) -> DataFrame:
    """One row per outage: when it began and ended, and what it touched."""
    return assigned.groupBy("outage_id").agg(
        F.min("incident_timestamp").alias("started_at"), F.max("incident_timestamp").alias("ended_at"), F.count("*").alias("incident_count"),
        F.count_distinct("server_id").alias("server_count"), F.array_sort(F.collect_set("event_type")).alias("event_types"))
