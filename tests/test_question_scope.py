"""The event type inferred for questions: how often it is right, and what it must not depend on."""

from pyspark.sql import functions as F

from faultline.operators.question_scope import infer_scope
from faultline.sources.tables import read_table


def tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return read_table(spark, folder, "questions"), read_table(spark, folder, "index_snapshot")


def test_most_labelled_questions_are_recognized(spark, data_root):
    questions, index = tables(spark, data_root)
    found = infer_scope(questions, index).join(questions.where("event_type is not null").select("question_id", "event_type"), "question_id")
    right, count = found.agg(F.count_if(F.col("predicted_type") == F.col("event_type")), F.count("*")).first()
    assert count >= 100 and right >= 0.9 * count


def test_a_questions_own_label_has_no_influence(spark, data_root):
    questions, index = tables(spark, data_root)
    before = {r.question_id: r.predicted_type for r in infer_scope(questions, index).collect()}
    changed = questions.where("event_type is not null").agg(F.min("question_id")).first()[0]
    relabelled = questions.withColumn("event_type", F.when(F.col("question_id") == changed, "memory_full").otherwise(F.col("event_type")))
    after = {r.question_id: r for r in infer_scope(relabelled, index).collect()}
    assert after[changed].predicted_type == before[changed]
    assert after[changed].scope_type == "memory_full"


def test_questions_without_words_or_vector_get_a_type(spark, data_root):
    questions, index = tables(spark, data_root)
    bare = questions.limit(3).withColumns({"question": F.lit(" "), "vector": F.lit(None).cast("array<float>"), "event_type": F.lit(None).cast("string")})
    assert all(r.predicted_type for r in infer_scope(bare, index).collect())
    assert [r.predicted_type for r in infer_scope(bare, index.where("false")).collect()] == [None] * 3
