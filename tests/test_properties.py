"""Property checks: exact rounding, delta replay and the top cut."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadscope.functions.rounding import percent_count, rate, scaled_term
from loadscope.operators import usage as U

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _round_twice(a: int, b: int) -> int:
    two = (Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return int(two.quantize(Decimal("1"), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**9)), min_size=1, max_size=30))
def test_rate_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.r for r in df.select(rate(F.col("a"), F.col("b")).alias("r")).collect()]
    assert [int(g) for g in got] == [_round_twice(a, b) for a, b in pairs]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=30))
def test_scaled_term_in_unit_interval(spark, triples):
    rows = [(min(t), sorted(t)[1], max(t)) for t in triples]
    df = spark.createDataFrame(rows, "lo long, x long, hi long")
    for r in df.select(scaled_term(F.col("x"), F.col("lo"), F.col("hi")).alias("t"), "lo", "x", "hi").collect():
        assert Decimal(0) <= r.t <= Decimal(1)
        if r.hi > r.lo:
            exact = (Decimal(r.x - r.lo) / Decimal(r.hi - r.lo)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            assert r.t == exact


@SETTINGS
@given(st.integers(0, 5000), st.integers(1, 100))
def test_percent_count_is_ceiling(spark, n, pct):
    got = spark.range(1).select(percent_count(F.lit(n), pct).alias("k")).collect()[0].k
    assert got == -(-n * pct // 100)


@SETTINGS
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=40))
def test_deltas_are_positive_and_reach_the_maximum(spark, totals):
    base = dt.datetime(2026, 3, 2)
    rows = [("s", "d", "t", base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i), v)
            for i, v in enumerate(totals)]
    df = spark.createDataFrame(rows, "server_name string, database_name string, table_name string, "
                                     "poll_ts timestamp_ntz, last_action_time timestamp_ntz, total long")
    deltas = [r.delta for r in U.counter_deltas(df, "read").collect()]
    assert all(d > 0 for d in deltas)
    assert sum(deltas) == max(totals)
