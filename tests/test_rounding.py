"""Exact rounding at boundary ratios and wall-clock hours in any session zone."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from loadscope.functions.clock import hour_start
from loadscope.functions.rounding import percent_count, rate, scaled_term


def test_rates_with_large_divisors(spark):
    rng = random.Random(4)
    rows = [(495049, 1000099), (2495, 1000), (0, 7), (5, 0)]
    for _ in range(200):
        b = rng.randrange(1_000_000, 10**12)
        rows.append((int(Fraction(rng.randrange(500) * 100 + 49, 100) * b + Fraction(b, 200)) + rng.randint(-1, 1), b))
    got = spark.createDataFrame(rows, "a long, b long").select(rate(F.col("a"), F.col("b")).alias("r")).collect()
    exact = [((200 * a + b) // (2 * b) + 50) // 100 if b else None for a, b in rows]
    assert [None if r["r"] is None else int(r["r"]) for r in got] == exact


def test_scaled_terms_round_half_up(spark):
    rows = spark.createDataFrame([(1, 0, 2000001), (1, 0, 2000000), (3, 3, 3), (2, 0, 3)], "x long, lo long, hi long")
    got = [str(r[0]) for r in rows.select(scaled_term(F.col("x"), F.col("lo"), F.col("hi"))).collect()]
    assert [float(g) for g in got] == [0, 0.000001, 0, 0.666667]


def test_fractional_percents(spark):
    assert spark.range(1).select(percent_count(F.lit(100), 12.5), percent_count(F.lit(16), 12.5)).first()[:] == (13, 2)


def test_hours_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hour = hour_start(F.expr("timestamp_ntz'2026-03-08 02:30:15.250001'"))
        assert str(spark.range(1).select(hour.cast("string")).first()[0]) == "2026-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
