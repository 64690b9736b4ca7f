"""Stage 2: rates, min-max scores and the top cut per database.

Rates are exact ratios rounded as the stored DECIMAL(18,0) rounds; each score
term is min-max scaled within the database at six decimals, and the top share
of each database becomes stage 2.  The per-database bounds are one row per
database, joined back on the database name.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.rounding import percent_count, rate, scaled_term

PROC_KEY = ["database_name", "schema_name", "procedure_name"]


def procedure_rates(totals: DataFrame) -> DataFrame:
    """Reads, CPU and elapsed time per call, and calls per minute, as DECIMAL(18,0)."""
    calls = F.col("execution_count")
    return totals.select(
        *PROC_KEY,
        rate(F.col("total_physical_reads"), calls).alias("reads_per_call"),
        rate(F.col("total_worker_time"), calls).alias("cpu_per_call"),
        rate(F.col("total_elapsed_time"), calls).alias("elapsed_per_call"),
        rate(calls, F.col("minutes")).alias("calls_per_minute"))


def with_wait(rates: DataFrame) -> DataFrame:
    """Adds ``wait = elapsed_per_call x calls_per_minute`` (after rounding)."""
    return rates.withColumn(
        "wait", (F.col("elapsed_per_call").cast("decimal(38,0)") * F.col("calls_per_minute").cast("decimal(38,0)"))
        .cast("decimal(38,0)"))


def metric_bounds(rates: DataFrame) -> DataFrame:
    """Per database: procedure count and min/max of CPU rate, read rate and wait."""
    w = with_wait(rates)
    d = "decimal(38,0)"
    return w.groupBy("database_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("cpu_per_call").cast(d).alias("min_cpu"), F.max("cpu_per_call").cast(d).alias("max_cpu"),
        F.min("reads_per_call").cast(d).alias("min_reads"), F.max("reads_per_call").cast(d).alias("max_reads"),
        F.min("wait").cast(d).alias("min_wait"), F.max("wait").cast(d).alias("max_wait"))


def _weighted(term, weight) -> F.Column:
    w = Decimal(str(weight))
    if w == 1:
        return term
    return F.round(term * F.lit(w), 6).cast("decimal(10,6)")


def _with_bounds(rates: DataFrame) -> DataFrame:
    """Rates with their database's bounds and procedure count as window aggregates.

    The window is partitioned by database, the same partitioning the top cut
    ranks in, so bounds and ranking share one shuffle.
    """
    w = Window.partitionBy("database_name")
    waited = with_wait(rates)
    return waited.select(
        "*", F.count(F.lit(1)).over(w).alias("n"),
        F.min("cpu_per_call").over(w).alias("min_cpu"), F.max("cpu_per_call").over(w).alias("max_cpu"),
        F.min("reads_per_call").over(w).alias("min_reads"), F.max("reads_per_call").over(w).alias("max_reads"),
        F.min("wait").over(w).alias("min_wait"), F.max("wait").over(w).alias("max_wait"))


def objective_scores(rates: DataFrame, cpu=1, reads=1, wait=1) -> DataFrame:
    """Per procedure: min-max scaled CPU, read and wait terms (6 places) and their weighted sum.

    A term is 0 when its database's max equals its min.  Weights are decimals;
    each weighted term is rounded half-up to six places before the sum.
    """
    joined = _with_bounds(rates)
    cpu_t = scaled_term(F.col("cpu_per_call"), F.col("min_cpu"), F.col("max_cpu"))
    reads_t = scaled_term(F.col("reads_per_call"), F.col("min_reads"), F.col("max_reads"))
    wait_t = scaled_term(F.col("wait"), F.col("min_wait"), F.col("max_wait"))
    scored = joined.select(*PROC_KEY, "n", cpu_t.alias("cpu_term"), reads_t.alias("reads_term"),
                           wait_t.alias("wait_term"))
    total = (_weighted(F.col("cpu_term"), cpu) + _weighted(F.col("reads_term"), reads)
             + _weighted(F.col("wait_term"), wait))
    return scored.withColumn("objective_value", total.cast("decimal(10,6)"))


def top_percent(scores: DataFrame, percent: int = 10) -> DataFrame:
    """Per database, the ``ceil(n * percent / 100)`` highest scores.

    Ties at the cut go to the lower schema, then procedure name.  The window
    runs per database over one row per scored procedure.
    """
    w = Window.partitionBy("database_name").orderBy(F.desc("objective_value"), "schema_name", "procedure_name")
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= percent_count(F.col("n"), percent)))


def rank_procedures(rates: DataFrame, cpu=1, reads=1, wait=1, percent: int = 10) -> DataFrame:
    """Stage-2 candidates: the top share of each database by objective value."""
    top = top_percent(objective_scores(rates, cpu, reads, wait), percent)
    return top.select(*PROC_KEY, F.lit(2).cast("int").alias("stage"), "objective_value",
                      F.col("objective_value").cast("int").alias("objective_weight"), "rank")
