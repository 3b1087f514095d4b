"""Which event type a question is about, learned from the index and from questions that name one.

Two signs are added up. The question's words are weighed by how often they stand
in labelled questions of each type. Its vector is compared with the mean vector
of each type's index records. A question is judged by the labels of other groups
of questions only, so its own label has no influence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 5
VECTOR_WEIGHT = 10.0
SCALE = 1 << 20


def _cosine(one: Column, other: Column) -> Column:
    """The cosine of two vectors; 0 where it is not defined."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda x, y: x + F.coalesce(y, F.lit(0.0)))

    product = total(F.zip_with(one, other, lambda x, y: x.cast("double") * y))
    lengths = F.sqrt(total(F.transform(one, lambda x: x.cast("double") * x)) * total(F.transform(other, lambda x: x * x)))
    return F.coalesce(F.nanvl(F.try_divide(product, lengths), F.lit(0.0)), F.lit(0.0))


def mean_vectors(index: DataFrame) -> DataFrame:
    """(``type``, ``centre``) of the index records. Sums are whole numbers, so that their order has no effect."""
    parts = index.select(F.col("fields")["event_type"].alias("type"), F.posexplode("vector").alias("place", "x")).where(F.abs("x") < 1e6)
    means = parts.groupBy("type", "place").agg((F.sum(F.floor(F.col("x") * SCALE)) / F.count("*") / SCALE).alias("mean"))
    return means.groupBy("type").agg(F.array_sort(F.collect_list(F.struct("place", "mean"))).alias("places")).select(
        "type", F.col("places.mean").alias("centre"))


def infer_scope(questions: DataFrame, index: DataFrame) -> DataFrame:
    """``question_id``, the ``predicted_type`` and the ``scope_type``: the type given, or else the predicted one.

    Of equally likely types, the first by name is taken. Without types in the index, nothing is predicted.
    """
    types = index.select(F.col("fields")["event_type"].alias("type")).where("type is not null").distinct()
    asked = questions.select("question_id", "event_type", "vector", F.pmod(F.crc32(F.col("question_id").cast("string")), F.lit(GROUPS)).cast("int").alias("group"),
                             F.array_distinct(F.regexp_extract_all(F.lower("question"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))).alias("words"))
    # Counts that leave out a group, one per group.
    others = F.array(*[F.count_if(F.col("group") != g) for g in range(GROUPS)])
    labelled = asked.where("event_type is not null").withColumnRenamed("event_type", "type")
    sizes = labelled.groupBy("type").agg(others.alias("size"))
    words = labelled.select("type", "group", F.explode("words").alias("word")).groupBy("type", "word").agg(others.alias("with_word"))
    met = asked.select("question_id", "group", F.explode("words").alias("word")).join(words, "word").groupBy("question_id", "type").agg(
        F.sum(F.log(F.get("with_word", F.col("group")) * 2.0 + 1)).alias("met"))
    known = types.join(sizes, "type", "left").join(mean_vectors(index), "type", "left")
    # One row holds all event types, of which there are few.
    known = known.agg(F.collect_list(F.struct("type", "size", "centre")).alias("types"))
    pairs = asked.crossJoin(known).select("question_id", "group", "vector", "words", F.explode("types").alias("known")).select("*", "known.*")
    size = F.coalesce(F.get("size", F.col("group")), F.lit(0)) + 1.0
    score = F.log(size) - F.coalesce(F.size("words"), F.lit(0)) * F.log(2 * size) + F.coalesce("met", F.lit(0.0)) + VECTOR_WEIGHT * _cosine(F.col("vector"), F.col("centre"))
    best = pairs.join(met, ["question_id", "type"], "left").groupBy("question_id").agg(F.min(F.struct((-F.round(score, 6)).alias("cost"), "type"))["type"].alias("predicted_type"))
    return questions.select("question_id", "event_type").join(best, "question_id", "left").select(
        "question_id", "predicted_type", F.coalesce("event_type", "predicted_type").alias("scope_type"))
