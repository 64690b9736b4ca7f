"""Running totals over a global order, without putting all rows in one task.

Rows are range-partitioned by the order, stored once with their partition
number, and summed inside each partition; the partitions' own totals (one row
per partition and key) give each partition its starting value.  A key that holds
most rows is spread over many partitions like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.session import settle


def running_total(df: DataFrame, order: list[str], value: str, name: str, keys: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one, per ``keys``, by ``order``.

    Rows equal in ``keys`` and ``order`` are numbered in no particular order.  Null
    values count as 0; null keys form a group of their own.
    """
    keys = keys or []
    part, before, base = "_part", "_before", "_base"
    ranged = df.repartitionByRange(*[F.col(c) for c in [*keys, *order]]).withColumn(part, F.spark_partition_id())
    stored = settle(ranged, "ordered")
    amount = F.coalesce(F.col(value), F.lit(0)).cast("long")
    inside = Window.partitionBy(part, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy(part, *keys).agg(F.sum(amount).alias("_total"))
    starts = totals.select(F.col(part).alias("_p"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(base))
    match = F.col(part) == F.col("_p")
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    summed = stored.withColumn(before, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return summed.join(starts, match).select(*df.columns, (F.col(before) + F.col(base)).alias(name))
