"""The compression classifier: held-out accuracy and texts that it has little to learn from."""

import random

from faultline.llm.compressed_quality import LearningRules, learn_quality, score_quality
from faultline.llm.queries import quality_scores


def make_labelled(count, seed=2):
    """Made-up prose, and made-up junk: shouting, symbols after words, and one word over and over."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(count):
        text = " ".join(rng.choices(words, k=rng.randint(20, 200)))
        good = rng.random() < 0.8
        if not good:
            text = [text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), (rng.choice(words) + " ") * 100][i % 3]
        rows.append((i, text, int(good)))
    return rows


def tables(spark, rows):
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, label string")
    return docs, spark.createDataFrame([(i, float(good)) for i, _, good in rows], "doc_id long, quality double")


def test_held_out_documents_are_told_apart(spark):
    rows = make_labelled(1500)
    docs, labels = tables(spark, rows)
    model = learn_quality(docs, labels.where("doc_id < 1000"))
    scores = {r.doc_id: r.score for r in score_quality(docs.where("doc_id >= 1000"), model).collect()}
    right = [(scores[i] >= 0.5) == bool(good) for i, _, good in rows[1000:]]
    assert sum(right) / len(right) > 0.97
    # Calibrated: scores average to the share of good documents.
    assert abs(sum(scores.values()) / len(scores) - sum(good for _, _, good in rows[1000:]) / 500) < 0.03


def test_learning_is_bounded_and_the_same_in_any_order(spark):
    rows = make_labelled(600)
    docs, labels = tables(spark, rows)
    rules = LearningRules(max_labelled=300)
    first = learn_quality(docs.repartition(3), labels.repartition(2), rules=rules)
    assert first == learn_quality(docs.repartition(9), labels, rules=rules)
    assert len(first.dictionaries) == 2
    assert first != learn_quality(docs, labels)


def test_texts_without_words_and_missing_classes(spark):
    rows = make_labelled(400)
    docs, labels = tables(spark, rows)
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (2, "é", "x"), (3, "x" * 300_000, "x")], docs.schema)
    model = learn_quality(docs, labels.union(spark.createDataFrame([(None, 1.0), (5, None), (10**9, 0.0)], labels.schema)))
    scores = {r.doc_id: r.score for r in score_quality(odd, model, into="label").withColumnRenamed("label", "score").collect()}
    assert scores[None] == scores[1] == model.share_good
    assert all(0 <= s <= 1 for s in scores.values())
    only_good = learn_quality(docs, labels.where("quality = 1"))
    assert {r.score for r in score_quality(odd, only_good).collect()} == {1.0}
    unknown = learn_quality(docs.limit(0), labels.limit(0))
    assert {r.score for r in score_quality(odd, unknown).collect()} == {0.5}


def test_scores_do_not_use_labels_of_held_out_documents(spark, tmp_path):
    docs, labels = tables(spark, make_labelled(500))
    for name, turned in (("as-is", "quality"), ("turned", "if(crc32(cast(doc_id as string)) % 5 = 0, 1 - quality, quality)")):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.selectExpr("doc_id", f"{turned} as quality").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    first, second = (sorted(quality_scores(spark, f"{tmp_path}/{name}").collect()) for name in ("as-is", "turned"))
    assert first == second
    assert all(r.predicted == (r.score >= 0.3) for r in first)
    assert 50 < sum(r.held_out for r in first) < 150
