"""Mixing sources: targets against a plain loop, and copies against rates, on rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from loadscope.llm import mixing

MEASURED = "doc_id long, source string, size long, draw double"


def shared_by_weight(sizes, weights, most):
    """Targets by dealing out what is left over again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    held, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in held]
        left = total - sum(held.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return held | share
        held |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "é": 40, "Z": 5, None: 300, "": 7}, {"a": 0, "b": 9}, {"a": 6}, {None: 0},
    {f"s{i}": (i * 37) % 101 for i in range(40)}])
def test_targets_match_repeated_sharing(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(frame).collect()}
    assert got == pytest.approx(shared_by_weight(sizes, mixing.WEIGHTS, mixing.MAX_REPEATS))


def test_copies_follow_the_rate_and_reruns_agree(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("word " * 3).alias("text"), F.when(
        F.col("id") % 3 > 0, F.concat(F.lit("s"), (F.col("id") % 3).cast("string"))).alias("source"), F.lit("x").alias("copies"))
    sized = docs.withColumn("size", mixing.word_count(F.col("text"))).withColumn("draw", mixing.draw("doc_id", "text"))
    mixed = mixing.mix(sized)
    assert mixed.columns == ["doc_id", "text", "source", "size", "draw", "source_size", "target", "copies"]
    per = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                      F.min("copies").alias("low"), F.max("copies").alias("high")).collect()
    assert len(per) == 3
    for row in per:
        assert row["taken"] == pytest.approx(row["target"], rel=0.05) and row["high"] - row["low"] <= 1
    again = mixing.mix(sized.repartition(3)).select("doc_id", "copies")
    assert mixed.select("doc_id", "copies").exceptAll(again).isEmpty()
    assert mixing.emit(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_odd_rows(spark):
    rows = [(1, "a", 5, 0.1), (1, "a", 5, 0.1), (None, None, 0, 0.9), (2, None, 4, 0.2)]
    got = mixing.mix(spark.createDataFrame(rows, MEASURED)).collect()
    assert len(got) == 4 and len({r["copies"] for r in got if r["source"] == "a"}) == 1
    assert all(0 <= r["copies"] <= mixing.MAX_REPEATS for r in got)
    assert mixing.mix(spark.createDataFrame([], MEASURED)).count() == 0
    counted = spark.createDataFrame([(None,), ("",), (" \t\n",), ("one word two",), ("x" * 100000,)], "text string")
    assert [r[0] for r in counted.select(mixing.word_count(F.col("text"))).collect()] == [0, 0, 0, 2, 1]
