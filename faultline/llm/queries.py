"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

The results are digests (counts, hashes, places) that can be compared
between runs; the operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.compressed_quality import learn_quality, score_quality
from faultline.llm.decontaminate import find_overlaps
from faultline.llm.lines import drop_repeated_lines
from faultline.llm.near_duplicates import link_near_duplicates
from faultline.llm.packing import pack_documents
from faultline.llm.periodic import collapse_runs
from faultline.llm.quality import judge_quality
from faultline.llm.secrets import BASE, PATTERNS, describe_spans, scan_secrets
from faultline.llm.sharding import assign_shards, grow, layout
from faultline.llm.substrings import remove_repeated_strings
from faultline.llm.urls import DEFAULT_PATTERNS, filter_urls, host_rule
from faultline.llm.vector_codes import compress_vectors
from faultline.llm.warc import read_archives, write_archives
from faultline.session import stash, work_dir
from faultline.sources.tables import read_table

SHARDS = 8
URL_RULES = (
    host_rule("org/", "allow"),
    host_rule("example.org/es/", "block"),
    host_rule("example.org/en/1", "block"),
    host_rule("com/fr/", "allow"),
    host_rule("com/de/", "block"),
    *DEFAULT_PATTERNS,
)


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed for, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten-word runs of benchmark items, and of which items."""
    found = find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), into="overlap")
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), (F.col("overlap.n_hit") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that ten or more documents share."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"), min_docs=10, into="lines")
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the bytes inside 50-byte strings of earlier documents."""
    kept = remove_repeated_strings(read_table(spark, data_dir, "documents"), length=50, into="repeats")
    return kept.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "repeats.n_removed",
        F.size("repeats.spans").cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES, into="verdict").select("page_id", "verdict.*")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in each document, by kind and place."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(PATTERNS) if name in BASE]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return found.select("doc_id", *counts, F.sha2(describe_spans(base), 256).alias("base_sha256"), describe_spans(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that each document is linked with by three quarters of their five-word shingles."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"), size=5, percent=75).select("doc_id", "n_shingles", "component_id")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document among eight shards, and its shard once a ninth is added."""
    tree = layout(SHARDS)
    rows = assign_shards(read_table(spark, data_dir, "documents"), tree, grow(tree, SHARDS))
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    pages = read_table(spark, data_dir, "pages")
    path = f"{work_dir(spark, 'warc')}/archives"
    write_archives(pages, path, min_revisit=1000)
    kind = pages.schema["page_id"].dataType
    records = read_archives(spark, path, with_payload=False)
    return records.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of each document and whether it is kept."""
    return judge_quality(read_table(spark, data_dir, "documents"), into="verdict").select("doc_id", "verdict.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    rows = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), capacity=4096, end_id=1, keep_ids=False)
    return rows.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def describe_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in each document, the most repetitive one, and the text without the repetitions."""
    runs = F.col("periodic.runs")
    # Length / period is exact enough in a double to tell any two runs apart.
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("early"), (-r["period"]).alias("short"), r.alias("run")))
    most = F.array_max(ranked)["run"]
    text = F.array_join(F.transform(runs, lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return collapse_runs(docs, min_length=24, into="periodic").select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), most["start"].alias("start"), most["length"].alias("length"),
        most["period"].alias("period"), F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each vector, its error and that of all vectors with its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"), parts=8, entries=16, rounds=6)
    components = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    rows = stash(coded.select("vec_id", "label", "compressed.*"), "vector-codes")
    by_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(components), 256).alias("codebooks_sha256"))
