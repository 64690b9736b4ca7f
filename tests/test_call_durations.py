"""Exact quantiles of procedures with very many distinct durations."""

import pytest
from pyspark.sql import functions as F

from loadscope.operators.traces import RPC_COMPLETED, call_durations


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_a_million_distinct_durations(spark, reuse):
    n = 400_000  # per procedure; one of them has no database name
    events = spark.range(3 * n).select(
        F.col("id").alias("event_id"), F.lit(RPC_COMPLETED).alias("event_class"),
        F.when(F.col("id") % 3 > 0, "db").alias("database_name"), F.concat(F.lit("p"), F.col("id") % 3).alias("object_name"),
        (F.floor(F.col("id") / 3) * 7919 % n + 1).alias("duration"))  # each duration from 1 to n once
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {tuple(r) for r in call_durations(events).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == {(db, f"p{i}", n, n // 2, n * 95 // 100, n) for i, db in enumerate([None, "db", "db"])}
