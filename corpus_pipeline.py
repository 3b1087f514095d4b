"""From raw documents to training sequences: five stages, each written and read again.

Run it with ``run(spark, data_dir)``; intermediate tables go to the shared
folder in ``spark.checkpoint.dir``. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.decontaminate import find_overlaps
from faultline.llm.lines import drop_repeated_lines
from faultline.llm.near_duplicates import keep_one_of_each
from faultline.llm.packing import pack_documents
from faultline.llm.quality import judge_quality
from faultline.llm.queries import tokenizer_file
from faultline.session import stash
from faultline.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like text in a known language."""
    return judge_quality(docs, into="__quality").where("__quality.kept").drop("__quality")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that ten or more of them share; ``n_chars`` follows the text.

    A document that has lost all its lines, or all but blank ones, goes.
    """
    kept = drop_repeated_lines(docs, min_docs=10, into="__lines")
    kept = kept.where((F.col("__lines.n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("__lines")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, size=5, percent=75)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no ten-word run of a benchmark item."""
    items = read_table(spark, data_dir, "benchmark")
    return find_overlaps(docs, items, into="__overlap").where("__overlap.n_hit = 0").drop("__overlap")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, with their places in sequences of 4096."""
    return pack_documents(docs, tokenizer_file(), capacity=4096)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
