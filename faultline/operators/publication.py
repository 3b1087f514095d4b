"""Publishing a table after a check of every row: good rows go to readers, bad ones into quarantine with their reasons."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.session import has_files


def fact_checks() -> dict[str, Column]:
    """The checks of the incident fact, in order: each the condition of a row that fails it."""
    loads = Window.partitionBy("incident_id").orderBy(F.col("ingested_at").desc())
    return {
        "incident_id_no_duplicates_no_nulls": F.col("incident_id").isNull() | (F.row_number().over(loads) > 1),
        "severity_allowed_values": F.col("severity").isNull() | ~F.col("severity").isin("INFO", "WARNING", "CRITICAL"),
        "region_allowed_values": F.col("region_key").isNull() | ~F.col("region_key").isin(1, 2, 3),
        "cpu_values_between_0_and_100": ~F.col("cpu_percent").between(0, 100),
    }


def check_rows(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """``rows`` with ``failed_checks``, the names of the checks that each fails; a condition that is null counts as passed."""
    failed = rows.withColumns({f"_failed_{i}": F.when(condition, name) for i, (name, condition) in enumerate(checks.items())})
    names = [F.col(f"_failed_{i}") for i in range(len(checks))]
    return failed.withColumn("failed_checks", F.array_compact(F.array(*names))).drop(*[f"_failed_{i}" for i in range(len(checks))])


@dataclass(frozen=True)
class Publication:
    """Versions of a checked table under ``folder``, of which readers see the latest that was released.

    A version is written whole, to a folder of its own. A row in ``releases``,
    written last, makes it visible, so readers see the old table or the new one.
    Two loads into one folder must not run at the same time.
    """
    folder: str

    def releases(self, spark: SparkSession) -> DataFrame:
        """A row per release: its version and the schema that it was written with."""
        return spark.read.schema("version long, schema string").json(f"{self.folder}/releases")

    def publish(self, rows: DataFrame, checks: Mapping[str, Column], max_failed: float = 0.05) -> DataFrame:
        """Write and release the rows that pass; returns the quarantine of this version.

        If more than the share ``max_failed`` of the rows fail, the quarantine is
        written, and readers keep the table that they have.
        """
        spark = rows.sparkSession
        version = self._next_version(spark)
        checked = check_rows(rows, checks).withColumn("passed", F.size("failed_checks") == 0)
        written = f"{self.folder}/versions/version={version}"
        checked.write.partitionBy("passed").parquet(written)
        stored = spark.read.schema(checked.schema).parquet(written)
        total, failed = stored.agg(F.count("*"), F.count_if(~F.col("passed"))).first()
        if failed <= max_failed * total:
            release = spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(checked.schema.json()).alias("schema"))
            release.coalesce(1).write.mode("append").json(f"{self.folder}/releases")
        return stored.where(~F.col("passed")).drop("passed")

    def _next_version(self, spark: SparkSession) -> int:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/versions")
        system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        taken = [int(f.getPath().getName().split("=")[1]) for f in system.listStatus(path)] if system.exists(path) else []
        return max(taken, default=0) + 1

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The published table, or None before the first release."""
        if not has_files(spark, f"{self.folder}/releases"):
            return None
        version, schema = self.releases(spark).orderBy(F.desc("version")).first()
        stored = spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(f"{self.folder}/versions/version={version}")
        return stored.where("passed").drop("passed", "failed_checks")
