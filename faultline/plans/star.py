"""The incident star schema built from the raw landing table.

``Star`` wires the models once per job so that several outputs of the
same job share their inputs. ``refresh_star_schema_tables`` writes every
model (the full-refresh job); the query functions return DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from faultline.functions.regions import dim_regions
from faultline.operators import models
from faultline.operators.measures import hourly_summary
from faultline.session import stash
from faultline.sources.tables import read_landed


@dataclass
class Star:
    spark: SparkSession
    raw: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Star":
        return cls(spark, read_landed(spark, data_dir))

    @cached_property
    def stg_events(self) -> DataFrame:
        return models.stg_events(self.raw)

    @cached_property
    def stg_incidents(self) -> DataFrame:
        return models.stg_incidents(self.raw)

    @cached_property
    def counters(self) -> DataFrame:
        return models.server_hour_counters(self.stg_incidents)

    @cached_property
    def regions(self) -> DataFrame:
        return dim_regions(self.spark)

    @cached_property
    def servers(self) -> DataFrame:
        return models.dim_servers(self.stg_events)

    @cached_property
    def enriched(self) -> DataFrame:
        """Raw rows with region_key and event_date (the fact without counters)."""
        return models.enrich(self.stg_events)

    @cached_property
    def fact(self) -> DataFrame:
        return models.attach_counters(self.enriched, self.counters)

    @cached_property
    def hourly(self) -> DataFrame:
        return models.fct_metrics(self.stg_events)

    @cached_property
    def summary(self) -> DataFrame:
        """The fact summed per region, server, type and hour: stored, so that all measures of a job share one scan."""
        return stash(hourly_summary(self.enriched), "hourly-summary")

    @cached_property
    def mart(self) -> DataFrame:
        return models.mart_dashboard(self.hourly)


def refresh_star_schema_tables(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Full refresh: write staging, counters, dimensions, fact and hourly tables under out_dir.

    The fact is laid out by event_date (one folder per date) and range
    partitioned on (event_date, server_id, timestamp): tasks stay balanced
    even when one server or one day dominates, files hold sorted runs of
    one server, and date predicates prune whole folders.
    Each table is written once and later tables read the written ones,
    which also cuts the lineage of the job.
    """
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in (
        "stg_events", "stg_incidents", "stg_incident_metrics", "dim_regions", "dim_servers",
        "fct_incidents", "fct_metrics", "mart_dashboard")}
    models.stg_events(raw).write.mode("overwrite").parquet(paths["stg_events"])
    stg_ev = spark.read.parquet(paths["stg_events"])
    models.stg_incidents(stg_ev).write.mode("overwrite").parquet(paths["stg_incidents"])
    stg_inc = spark.read.parquet(paths["stg_incidents"])
    models.server_hour_counters(stg_inc).write.mode("overwrite").parquet(paths["stg_incident_metrics"])
    dim_regions(spark).write.mode("overwrite").parquet(paths["dim_regions"])
    models.dim_servers(stg_ev).write.mode("overwrite").parquet(paths["dim_servers"])
    counters = spark.read.parquet(paths["stg_incident_metrics"])
    fact = models.attach_counters(models.enrich(stg_ev), counters)
    (fact.repartitionByRange("event_date", "server_id", "timestamp")
     .sortWithinPartitions("event_date", "server_id", "timestamp")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("event_date").parquet(paths["fct_incidents"]))
    hourly = models.fct_metrics(stg_ev)
    hourly.write.mode("overwrite").parquet(paths["fct_metrics"])
    models.mart_dashboard(spark.read.parquet(paths["fct_metrics"])).write.mode("overwrite").parquet(
        paths["mart_dashboard"])
    return paths
