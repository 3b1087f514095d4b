"""Checks of the assistant's answers against the incidents that they speak of."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.regions import clean_region
from faultline.functions.time import micros, utc_wall
from faultline.session import stash

SERVER_NAME = r"(?:APP|DB|AUTH|API)-[0-9]+"
#: What incidents are counted by; a NULL type or region stands for all.
SCOPE = ["server_id", "about_type", "about_region"]
DAY = 24 * 3600 * 1_000_000


def count_recent(lookups: DataFrame, raw: DataFrame, days: int) -> DataFrame:
    """How many incidents each of the ``lookups`` (``question_id``, ``asked`` and ``SCOPE``) finds in the ``days`` up to ``asked``.

    Each incident counts from its time on until ``days`` later, or until its
    next row takes over. So a running sum of these changes answers all lookups,
    and none goes through the incidents again. It starts anew each day from the
    sum of the days before, so that a busy server is spread out.
    """
    scopes = stash(lookups.select(*SCOPE).distinct(), "scopes")
    incidents = raw.select("server_id", micros(F.col("timestamp")).alias("at"), "incident_id", "event_type", clean_region(F.col("region")).alias("region_clean"))
    fits = ((F.col("about_type").isNull() | (F.col("about_type") == F.col("event_type")))
            & (F.col("about_region").isNull() | (F.col("about_region") == F.col("region_clean"))))
    counted = incidents.where("at is not null").join(scopes, "server_id").where(fits).select(*SCOPE, "incident_id", "at")
    next_row = F.lead("at").over(Window.partitionBy("incident_id", *SCOPE).orderBy("at"))
    counted = counted.withColumn("until", F.least(F.col("at") + days * DAY + 1, next_row))
    changes = counted.select(*SCOPE, F.explode(F.array(F.struct("at", F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.groupBy(*SCOPE, F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    asked = lookups.select(*SCOPE, micros(F.col("asked")).alias("at"), F.lit(0).cast("bigint").alias("change"), "question_id")
    day = F.floor(F.col("at") / DAY).alias("day")
    events = stash(changes.withColumn("question_id", F.lit(None).cast(lookups.schema["question_id"].dataType)).unionByName(asked).select("*", day), "changes")
    so_far = F.sum("change").over(Window.partitionBy(*SCOPE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    opening = events.groupBy(*SCOPE, "day").agg(F.sum("change").alias("change")).withColumn("change", F.coalesce(so_far, F.lit(0)))
    opening = opening.withColumn("at", F.col("day") * DAY)
    found = F.sum("change").over(Window.partitionBy(*SCOPE, "day").orderBy("at"))
    counts = events.unionByName(opening, allowMissingColumns=True).withColumn("found", found).where("question_id is not null")
    return counts.groupBy("question_id", "server_id").agg(F.max("found").alias("found"))


def audit_servers(replies: DataFrame, questions: DataFrame, raw: DataFrame, days: int = 7) -> DataFrame:
    """A row per reply and server that it names, with the incidents that back it.

    An incident counts if it is of that server, lies in the ``days`` up to the
    question and fits the question's event type and region, where it has them.
    Without any, the server is ``unrelated``, or ``unknown`` if it never had an
    incident.
    """
    asked = questions.select("question_id", utc_wall(F.col("asked_at")).alias("asked"), F.col("event_type").alias("about_type"), F.col("region").alias("about_region"))
    named = replies.select("question_id", "replied_at", "model", F.explode(F.regexp_extract_all("reply", F.lit(SERVER_NAME), F.lit(0))).alias("server_id"))
    named = named.distinct().join(asked.select("question_id"), "question_id", "left_semi")
    lookups = named.select("question_id", "server_id").distinct().join(asked, "question_id")
    backed = count_recent(lookups, raw, days)
    known = raw.select("server_id").distinct().withColumn("known", F.lit(True))
    count = F.coalesce("found", F.lit(0).cast("bigint"))
    verdict = F.when(count > 0, "supported").when(F.col("known"), "unrelated").otherwise("unknown")
    return named.join(backed, ["question_id", "server_id"], "left").join(known, "server_id", "left").select(
        "question_id", "replied_at", "model", "server_id", count.alias("incident_count"), verdict.alias("verdict"))
