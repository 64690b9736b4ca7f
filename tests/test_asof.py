"""The as-of join against a plain loop, on rows made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from loadscope.operators.asof import as_of

START = dt.datetime(2026, 3, 2, 10)


def test_matches_a_loop(spark):
    rng = random.Random(4)
    moment = lambda: START + dt.timedelta(minutes=20 * rng.randrange(30))  # many ties, many full hours
    history = [(i, rng.choice(["a", "a", "b", None]), moment(), rng.choice([None, f"v{i}"])) for i in range(60)]
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, moment(), moment()])) for i in range(300)]
    left = spark.createDataFrame(rows, "id int, k string, at timestamp_ntz")
    right = spark.createDataFrame(history, "id int, k string, since timestamp_ntz, value string")
    found = as_of(left, right, ["k"], "at", "since", "id", "held").select("id", F.col("held.id").alias("h")).collect()
    expected = {}
    for i, key, at in rows:
        earlier = [(since, h) for h, k, since, _ in history if key is not None and k == key and at is not None and since <= at]
        expected[i] = max(earlier)[1] if earlier else None
    assert len(found) == len(rows) and {r["id"]: r["h"] for r in found} == expected


def test_one_busy_key_is_joined_by_hour(spark):
    rows = spark.range(5000).select("id", F.lit("k").alias("k"), F.expr(
        "timestamp_ntz'2026-03-02 00:00:00' + make_dt_interval(0, 0, 0, id * 60)").alias("at"))
    history = rows.where("id % 700 = 5").select("id", "k", F.col("at").alias("since"))
    got = as_of(rows, history, ["k"], "at", "since", "id", "held")
    assert got.where("id >= 5 and held.id <> id - (id - 5) % 700").isEmpty() and got.where("held is null").count() == 5


def test_empty_sides(spark):
    schema = "id int, k string, at timestamp_ntz"
    one, none = spark.createDataFrame([(1, "a", START)], schema), spark.createDataFrame([], schema)
    assert as_of(one, none, ["k"], "at", "at", "id", "held").collect()[0]["held"] is None
    assert as_of(none, one, ["k"], "at", "at", "id", "held").count() == 0
