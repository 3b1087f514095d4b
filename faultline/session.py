"""Session construction and shared locations.

Every operator in this package works with any SparkSession; the settings
here are the ones the library is tuned for (UTC session zone, adaptive
execution with skew handling, no web UI). ``work_dir`` hands out fresh
folders for jobs that must write (streams, incremental refreshes) under the
cluster's shared ``spark.checkpoint.dir``. Only a session that runs in one
process may leave that unset; it then gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

TUNED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Where ``stash`` has put the tables of this run.
_stashed: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "faultline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's tuned settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(TUNED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint dir). A session with executors on other machines must name
    one, as they do not see this machine's disk.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="faultline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished write has left a table at ``path``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path`` that holds anything."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(folder) and len(system.listStatus(folder)) > 0


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root, created through Spark's file system layer."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jvm_path)
    return path


def stash(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back.

    For results that several later steps read: they are computed once, and a
    lost executor does not cause a recomputation. The shuffle files behind
    them are freed as soon as the table is written.
    """
    spark = df.sparkSession
    folder = work_dir(spark, name)
    path = f"{folder}/table"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _stashed[table] = folder
    return table


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job has written itself in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stash`` returned, once all that is made from them has been written.

    Other DataFrames are left alone.
    """
    for table in tables:
        if folder := _stashed.pop(table, None):
            remove_folder(table.sparkSession, folder)
