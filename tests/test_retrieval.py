"""Embedding and search of incident texts."""

import numpy as np
from pyspark.sql import functions as F

from faultline.operators import retrieval as rag


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_texts_are_split_once_for_their_vector(spark):
    texts = ["disk full disk FULL db-9", "a", "...", "", None, "é_1 é_1 b " * 500]
    df = rag.embed(spark.createDataFrame(list(enumerate(texts)), "n int, text string"))
    assert optimized(df).count("split(") == 1
    hashed = {t: b for t, b in spark.createDataFrame([(t,) for t in ("disk", "full", "db", "9", "a", "é_1", "b")], "t string").select(
        "t", F.pmod(F.xxhash64("t"), F.lit(32))).collect()}
    terms = [["disk", "full", "disk", "full", "db", "9"], ["a"], [], [], [], ["é_1", "é_1", "b"] * 500]
    for row, found in zip(df.orderBy("n").collect(), terms, strict=True):
        counts = np.bincount([hashed[t] for t in found], minlength=32)
        assert row.vector is None if not found else np.allclose(row.vector, counts / np.linalg.norm(counts), atol=1e-7)


def test_nearest_records_are_those_of_all_pairs():
    rng = np.random.default_rng(7)
    records = rng.normal(size=(1000, 32))
    records[100:400] = records[50]
    records[500:] = records[:500] + 1e-8
    records[7] = np.nan
    questions = np.vstack([rng.normal(size=(150, 32)), records[50:52], -records[50:51], np.zeros((1, 32))])
    records, questions = (m / np.where((n := np.linalg.norm(m, axis=1, keepdims=True)) == 0, 1, n) for m in (records, questions))
    for size, k in ((1000, 5), (33, 5), (3, 5), (1000, 40)):
        asked, near, scores = rag._nearest(k)(questions, records[:size])
        exact = np.round(questions @ records[:size].T, 6)
        want = np.argsort(-exact, axis=1, kind="stable")[:, :k]
        assert np.array_equal(asked, np.repeat(np.arange(len(questions)), want.shape[1]))
        assert np.array_equal(near.reshape(want.shape), want)
        assert np.allclose(scores, np.take_along_axis(exact, want, 1).ravel(), atol=1e-6, equal_nan=True)


def test_frequent_and_rare_terms_count_alike(spark, tmp_path):
    path = str(tmp_path / "index")
    texts = [f"disk full{' replica' if i % 40 == 3 else ''}{' latency' if i % 2 else ''}" for i in range(100)]
    spark.createDataFrame([(f"r{i:03d}", t) for i, t in enumerate(texts)], "record_id string, text string").coalesce(1).write.parquet(path)
    questions = spark.createDataFrame([(1, "replica latency disk"), (2, "latency"), (3, "replica")], "question_id long, question string")
    found = rag.keyword_topk(spark.read.parquet(path), questions, k=4).orderBy("question_id", "rank").collect()
    assert [(r.record_id, r.score) for r in found] == [
        ("r003", 3), ("r043", 3), ("r083", 3), ("r001", 2), ("r001", 1), ("r003", 1), ("r005", 1), ("r007", 1), ("r003", 1), ("r043", 1), ("r083", 1), ("r000", 0)]


def test_questions_of_many_terms_are_counted_in_full(spark, tmp_path):
    path, terms = str(tmp_path / "index"), [f"term{i:03d}" for i in range(300)]
    texts = [("all", " ".join(terms)), ("most", " ".join(terms[:256])), ("few", " ".join(terms[:40]))]
    spark.createDataFrame(texts, "record_id string, text string").coalesce(1).write.parquet(path)
    questions = spark.createDataFrame([(1, " ".join(terms)), (2, " ".join(terms[:255]))], "question_id long, question string")
    found = rag.keyword_topk(spark.read.parquet(path), questions, k=2).orderBy("question_id", "rank").collect()
    assert [(r.record_id, r.score) for r in found] == [("all", 300), ("most", 256), ("all", 255), ("most", 255)]
