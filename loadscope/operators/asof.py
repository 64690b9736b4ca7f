"""As-of join: each row meets the latest earlier row of a history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.clock import hour_start


def as_of(rows: DataFrame, history: DataFrame, keys: list[str], at: str, since: str, tie: str, name: str) -> DataFrame:
    """Add ``name``: the history row with equal ``keys`` and the latest ``since`` at or before ``at``, else null.

    Among history rows of the same time the greatest ``tie`` wins.  Rows with a null
    key or time match nothing.

    The rows themselves are only joined, by key and clock hour: a key that holds a
    large share of them is spread over its hours, and a crowded hour can be split
    further.  What is sorted per key is its history and one mark for each hour in which
    it has rows; the mark carries the match that is in force as the hour begins.
    """
    found = history.groupBy(*keys, since).agg(F.max_by(F.struct(*history.columns), tie).alias("_match"))
    hours = rows.where(F.col(at).isNotNull()).select(*keys, hour_start(at).alias("_from")).distinct()
    empty = F.lit(None).cast(found.schema["_match"].dataType)
    marks = hours.withColumn("_match", empty).unionByName(found.withColumnRenamed(since, "_from"))
    # At the same time a history row comes before the mark, which then carries it on.
    line = Window.partitionBy(*keys).orderBy("_from", F.col("_match").isNull())
    later = line.rowsBetween(1, Window.unboundedFollowing)
    starts = F.when(F.col("_match").isNotNull(), F.col("_from"))
    spans = marks.select(
        *[F.col(k).alias(f"_{k}") for k in keys], "_from", hour_start("_from").alias("_hour"),
        F.first(starts, ignorenulls=True).over(later).alias("_until"),
        F.last("_match", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)).alias(name),
        F.lead("_from").over(line).alias("_next")).where(F.col(name).isNotNull())
    # A history row followed by a mark of the same moment is left to the mark.
    spans = spans.where(F.col("_next").isNull() | (F.col("_next") > F.col("_from"))).drop("_next")
    inside = [F.col(k) == F.col(f"_{k}") for k in keys] + [
        hour_start(at) == F.col("_hour"), F.col(at) >= F.col("_from"),
        F.col("_until").isNull() | (F.col(at) < F.col("_until"))]
    return rows.join(spans, inside, "left").select(*[F.col(c) for c in rows.columns if c != name], name)
