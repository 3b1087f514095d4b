"""Incident assistant jobs: summaries, index refresh, embeddings, retrieval, digests and answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.time import ntz
from faultline.operators import grounding, models, question_scope
from faultline.operators import retrieval as rag
from faultline.plans.star import Star
from faultline.session import work_dir
from faultline.sources.tables import read_table

AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59)
TOP_K = 5
DIGEST_ROWS = 100


def _since(as_of: dt.datetime):
    return ntz(dt.datetime.combine(as_of.date() - dt.timedelta(days=1), dt.time()))


def incident_summaries(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One sentence per fact row loaded since the start of the day before as_of."""
    fact = Star.load(spark, data_dir).enriched
    return rag.incident_summaries(fact, _since(as_of)).select("incident_id", "ingested_at", "summary")


def _new_records(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    summaries = rag.incident_summaries(Star.load(spark, data_dir).fact, _since(as_of))
    latest = models.latest_per_key(summaries, ["incident_id"], [F.col("ingested_at").desc()])
    return rag.embed(rag.index_records(latest))


def refresh_retrieval_index(spark: SparkSession, data_dir: str, snapshots: str | None = None) -> DataFrame:
    """Upsert recent incident records into the index and store it as the newest snapshot.

    ``snapshots`` is the folder of stored snapshots; its newest one is
    refreshed. Without it, the table's records go to a fresh folder.
    """
    stored = read_table(spark, data_dir, "index_snapshot").select("record_id", "text", "fields", "vector")
    snapshots = snapshots or work_dir(spark, "index")
    index = read_snapshot(spark, snapshots, stored.schema)
    write_snapshot(rag.upsert_records(stored if index is None else index, _new_records(spark, data_dir)), snapshots)
    return read_snapshot(spark, snapshots, stored.schema)


def embed_incident_texts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recent incident summaries with their embedding vectors."""
    s = rag.incident_summaries(Star.load(spark, data_dir).enriched, _since(as_of))
    return rag.embed(s.select("incident_id", "summary"), text_col="summary")


def vector_topk(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return rag.vector_topk(read_table(spark, data_dir, "index_snapshot"), read_table(spark, data_dir, "questions"),
                           k)


def keyword_topk(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return rag.keyword_topk(read_table(spark, data_dir, "index_snapshot"), read_table(spark, data_dir, "questions"),
                            k)


def retrieve_similar(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return rag.retrieve(read_table(spark, data_dir, "index_snapshot"), read_table(spark, data_dir, "questions"), k)


def _digests(spark: SparkSession, data_dir: str, rows: int = DIGEST_ROWS) -> DataFrame:
    questions = read_table(spark, data_dir, "questions")
    return rag.digest(questions, read_table(spark, data_dir, "landed_incidents"), rows)


def incident_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _digests(spark, data_dir)


def build_prompt_context(spark: SparkSession, data_dir: str, k: int = TOP_K, rows: int = DIGEST_ROWS) -> DataFrame:
    questions = read_table(spark, data_dir, "questions")
    index = read_table(spark, data_dir, "index_snapshot")
    current = rag.current_incidents(read_table(spark, data_dir, "landed_incidents"), questions, rows)
    similar = rag.retrieve(index, questions, k)
    return rag.prompt_context(questions, current, similar, index)


def answer_incident_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rag.structure_answers(read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "model_replies"),
                                 _digests(spark, data_dir))


def runbook_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rag.runbook_lookup(read_table(spark, data_dir, "landed_incidents"), read_table(spark, data_dir, "runbooks"))


def audit_retrieval_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which index records no longer describe their incident."""
    return rag.audit_index(read_table(spark, data_dir, "index_snapshot"), read_table(spark, data_dir, "landed_incidents"))


def _snapshots(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete snapshots in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/snapshot=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or ())


def write_snapshot(index: DataFrame, folder: str) -> None:
    """Store ``index``, even an empty one, as the newest snapshot; older ones stay readable."""
    number = max(_snapshots(index.sparkSession, folder), default=0) + 1
    index.write.mode("overwrite").parquet(f"{folder}/snapshot={number}")


def read_snapshot(spark: SparkSession, folder: str, schema) -> DataFrame | None:
    """The newest snapshot, or None when none has been written."""
    numbers = _snapshots(spark, folder)
    return spark.read.schema(schema).parquet(f"{folder}/snapshot={numbers[-1]}") if numbers else None


def infer_question_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event type that each question is about, for narrowing the search where none was given."""
    return question_scope.infer_scope(read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "index_snapshot"))


def audit_answer_grounding(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """The servers that answers name, and whether incidents of the ``days`` before the question back them."""
    return grounding.audit_servers(read_table(spark, data_dir, "model_replies"), read_table(spark, data_dir, "questions"),
                                   read_table(spark, data_dir, "landed_incidents"), days)


__all__ = [
    "infer_question_scope", "audit_answer_grounding",
    "incident_summaries", "refresh_retrieval_index", "embed_incident_texts", "vector_topk", "keyword_topk",
    "retrieve_similar", "incident_digest", "build_prompt_context", "answer_incident_questions", "runbook_lookup",
    "audit_retrieval_index",
]
