"""A stored star schema that loads keep current without counting again what is there.

Tables under ``folder``:

- ``fct_incidents``: every staged event with its region key, date and the
  counters as they were when it was loaded. The first load of an
  (incident_id, timestamp) counts; replays in later loads add no row.
- ``stg_incidents``: each incident as its loads described it.
- ``fct_metrics``: sums and counts per server and hour, one row per load that
  reached the hour. Readers add them up, so a late row costs one small row.
- ``stg_incident_metrics`` and ``dim_servers``: rows per server, not per event.
  Each load writes them anew: what a replaced incident had counted is
  subtracted, and what took its place is added.
- ``loads``: a row per finished load, written last.

The large tables are laid out by event date and load, and a load reads only the
dates that its rows fall on. An incident keeps its event time over all its
loads, so what a load may repeat or replace lies on those dates. Readers see
finished loads only. One that broke off is run again under the same number and
replaces its folders. Two loads into one folder must not run at the same time.

Rows without a timestamp have a folder of their own. Null server ids are a
server like any other in the metrics and the dimension, and get no counters.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.time import ntz
from faultline.operators import models
from faultline.operators.incremental import _null_safe_anti
from faultline.session import discard, is_written, stash
from faultline.sources.tables import RAW_SCHEMA

EVENT_KEY = ["incident_id", "timestamp"]
SERVER_HOUR = ["server_id", "incident_hour"]
LOADS = "load_id long, loaded_until timestamp_ntz, new_events long, changed_incidents long"


def signed_counts(incidents: DataFrame, sign: int) -> DataFrame:
    """What the incidents add to (1) or take from (-1) the counters of their server and hour of day."""
    counted = incidents.where(F.col("severity").isin("WARNING", "CRITICAL"))
    return counted.groupBy(*SERVER_HOUR).agg(
        *[(sign * F.count_if(F.col("event_type") == kind)).alias(name) for name, kind in models.COUNTER_TYPES],
        (sign * F.count("*")).alias("incident_count"), F.max("ingested_at").alias("last_ingested_at"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Signed counts summed per server and hour of day, without those that nothing is left of.

    ``last_ingested_at`` is the latest load that counted there; it never moves back.
    """
    numbers = [*models.COUNTER_COLUMNS, "incident_count"]
    return counts.groupBy(*SERVER_HOUR).agg(*[F.sum(n).alias(n) for n in numbers], F.max("last_ingested_at").alias("last_ingested_at")).where(
        "incident_count > 0")


def merge_servers(servers: DataFrame) -> DataFrame:
    """One row per server: first seen never moves later, last seen never earlier."""
    return servers.groupBy("server_id").agg(F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at")).withColumn(
        "server_name", F.col("server_id"))


def _dated_tables(events: DataFrame, incidents: DataFrame, counters: DataFrame, load_id: int) -> dict[str, tuple[DataFrame, list[str]]]:
    """What a load adds to the tables laid out by date, and what each is sorted by within a date."""
    tables = {
        "fct_incidents": (models.attach_counters(models.enrich(events), counters), ["server_id", "timestamp"]),
        "stg_incidents": (incidents.withColumn("event_date", F.col("incident_date")), ["incident_id"]),
        "fct_metrics": (models.hourly_sums(events).withColumn("event_date", F.to_date("hour_bucket")), ["server_id", "hour_bucket"]),
    }
    return {name: (table.withColumn("load_id", F.lit(load_id).cast("long")), order) for name, (table, order) in tables.items()}


class StarStore:
    """The star schema kept in ``folder``; see the module's description."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def loads(self) -> DataFrame:
        """Finished loads, with the number of events and incidents that each one brought."""
        if not is_written(self.spark, f"{self.folder}/loads"):
            return self.spark.createDataFrame([], LOADS)
        return self.spark.read.schema(LOADS).parquet(f"{self.folder}/loads")

    def _last(self) -> tuple[int, dt.datetime | None]:
        return tuple(self.loads().agg(F.coalesce(F.max("load_id"), F.lit(0)), F.max("loaded_until")).first())

    def _read(self, name: str) -> DataFrame:
        """The rows of finished loads of a table laid out by date and load."""
        return self.spark.read.schema(self._schemas[name]).parquet(f"{self.folder}/{name}").where(F.col("load_id") <= self._last()[0])

    @cached_property
    def _schemas(self) -> dict[str, T.StructType]:
        """With these, no file has to be opened to learn its columns."""
        rows = self.spark.createDataFrame([], RAW_SCHEMA)
        incidents = models.stg_incidents(rows)
        return {name: table.schema for name, (table, _) in _dated_tables(rows, incidents, signed_counts(incidents, 1), 0).items()}

    def fact(self) -> DataFrame:
        """The incident fact, in the columns of ``models.fct_incidents``."""
        return self._read("fct_incidents").select(*models.RAW_COLUMNS, "region_key", "event_date", *models.COUNTER_COLUMNS)

    def incidents(self) -> DataFrame:
        """The latest load of each incident."""
        return models.latest_per_key(self._read("stg_incidents"), ["incident_id"], [F.col("ingested_at").desc()]).drop("event_date", "load_id")

    def hourly(self) -> DataFrame:
        """The hourly metrics per server."""
        return models.hourly_means(self._read("fct_metrics"))

    def counters(self) -> DataFrame:
        """Counts of WARNING and CRITICAL incidents per server and hour of day."""
        return self.spark.read.parquet(f"{self.folder}/stg_incident_metrics/load_id={self._last()[0]}")

    def servers(self) -> DataFrame:
        """The server dimension."""
        return self.spark.read.parquet(f"{self.folder}/dim_servers/load_id={self._last()[0]}")

    def load(self, raw: DataFrame, overlap: dt.timedelta = dt.timedelta(days=1)) -> dict[str, int]:
        """Bring the tables up to date with the landing table ``raw``; a load without news writes nothing.

        Of ``raw``, rows are read that were loaded since the last load less
        ``overlap``, which is for rows that became visible out of order.
        Returns the numbers of new events and changed incidents.
        """
        last, until = self._last()
        rows = models.stg_events(raw) if until is None else models.stg_events(raw).where(F.col("ingested_at") >= ntz(until - overlap))
        rows = stash(rows.withColumn("event_date", F.to_date("timestamp")), "landed")
        newest = models.stg_incidents(rows)
        if last:
            dates = [row[0] for row in rows.select("event_date").distinct().collect()]
            on_dates = F.col("event_date").isin([d for d in dates if d]) | F.col("event_date").isNull()
            events = stash(_null_safe_anti(rows, self._read("fct_incidents").where(on_dates), EVENT_KEY), "new-events")
            earlier = self._read("stg_incidents").where(on_dates).join(newest.select("incident_id"), "incident_id", "left_semi")
            earlier = stash(models.latest_per_key(earlier, ["incident_id"], [F.col("ingested_at").desc()]), "earlier-loads")
            known = earlier.select("incident_id", F.col("ingested_at").alias("__before"))
            changed = newest.join(known, "incident_id", "left").where("__before is null or ingested_at > __before").drop("__before")
            changed = stash(changed, "changed-incidents")
            replaced = earlier.join(changed.select("incident_id"), "incident_id", "left_semi")
            counts = self.counters().unionByName(signed_counts(changed, 1)).unionByName(signed_counts(replaced, -1))
            servers = self.servers().unionByName(models.dim_servers(rows))
        else:
            events, changed = rows, stash(newest, "changed-incidents")
            earlier = changed.limit(0)
            counts, servers = signed_counts(changed, 1), models.dim_servers(rows)
        news = {"new_events": events.count(), "changed_incidents": changed.count()}
        if any(news.values()):
            self._write(last + 1, events, changed, add_counts(counts), merge_servers(servers))
            until = rows.agg(F.max("ingested_at")).first()[0]
            done = self.spark.createDataFrame([(last + 1, until, *news.values())], LOADS)
            done.coalesce(1).write.mode("append").parquet(f"{self.folder}/loads")
        discard(rows, events, earlier, changed)
        return news

    def _write(self, load_id: int, events: DataFrame, changed: DataFrame, counters: DataFrame, servers: DataFrame) -> None:
        for name, table in (("stg_incident_metrics", counters), ("dim_servers", servers)):
            table.write.mode("overwrite").parquet(f"{self.folder}/{name}/load_id={load_id}")
        counters = self.spark.read.parquet(f"{self.folder}/stg_incident_metrics/load_id={load_id}")
        for name, (table, order) in _dated_tables(events, changed, counters, load_id).items():
            # A range of dates and servers to each task: a busy server or day is spread over several files.
            (table.repartitionByRange("event_date", *order).sortWithinPartitions("event_date", *order)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date", "load_id").parquet(f"{self.folder}/{name}"))
