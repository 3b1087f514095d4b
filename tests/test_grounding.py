"""The count of incidents that back an answer, on incidents made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from faultline.operators import grounding

NOW = dt.datetime(2026, 6, 3, 10, 59)


def test_recent_incidents_are_counted_once_each(spark):
    rng = random.Random(4)
    minutes = [0, 1, 1439, 1440, 1441, 2 * 1440, 3 * 1440, 5 * 1440]
    raw = [(f"i{rng.randrange(30)}", NOW + dt.timedelta(minutes=rng.choice(minutes)), "DB-1", rng.choice(["a", "b", None]), rng.choice(["Tokyo", " tokyo", None])) for _ in range(200)]
    asked = [(n, "DB-1", NOW + dt.timedelta(minutes=rng.choice(minutes) + rng.choice([0, 1440, 2880])), rng.choice(["a", "c", None]), rng.choice(["Tokyo", None])) for n in range(60)]
    lookups = spark.createDataFrame(asked, "question_id long, server_id string, asked timestamp_ntz, about_type string, about_region string")
    incidents = spark.createDataFrame(raw, "incident_id string, timestamp timestamp_ntz, server_id string, event_type string, region string")
    found = {r.question_id: r.found for r in grounding.count_recent(lookups, incidents, days=2).where(F.col("server_id") == "DB-1").collect()}
    for question, _, at, kind, region in asked:
        backing = {i for i, t, _, k, r in raw if at - dt.timedelta(days=2) <= t <= at and kind in (None, k) and (region is None or r is not None)}
        assert found[question] == len(backing)
