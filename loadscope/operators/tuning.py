"""What procedures cost before and after a change, and what they wait for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.operators.procedures import PROC_KEY

METRICS = {"cpu": "worker_time", "reads": "physical_reads", "elapsed": "elapsed_time"}


def tuning_effect(activity: DataFrame, tuned_at: str) -> DataFrame:
    """Cost per call of every procedure before and after a moment, against the trend of its database.

    One row per metric and procedure with calls on both sides.  The trend is the exact
    median of the changes of all the database's procedures; ``net_change`` is a
    procedure's change relative to it, so that below 1 means cheaper than the trend.
    """
    before = F.col("poll_ts") <= F.lit(tuned_at).cast("timestamp_ntz")
    sums = [F.sum(F.when(side, F.col(c))).alias(f"{c}_{name}") for c in ["executions", *METRICS.values()]
            for name, side in (("before", before), ("after", ~before))]
    sides = activity.groupBy(*PROC_KEY).agg(*sums).where("executions_before > 0 and executions_after > 0")
    cost = lambda c, side: F.col(f"{c}_{side}").cast("double") / F.col(f"executions_{side}")
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), cost(c, "before").alias("cost_before"),
                                 cost(c, "after").alias("cost_after")) for m, c in METRICS.items()])
    costs = sides.select(*PROC_KEY, "executions_before", "executions_after", F.inline(metrics)).withColumn(
        "change", F.when(F.col("cost_before") != 0, F.col("cost_after") / F.col("cost_before")))
    trend = costs.groupBy("database_name", "metric").agg(F.median("change").alias("database_change"))
    return costs.join(trend, ["database_name", "metric"]).select(
        *PROC_KEY, "metric", "executions_before", "executions_after", "cost_before", "cost_after", "change", "database_change",
        F.when(F.col("database_change") != 0, F.col("change") / F.col("database_change")).alias("net_change"))


def writers_of_used_tables(chosen: DataFrame, procedures: DataFrame, dependencies: DataFrame, tables: DataFrame) -> DataFrame:
    """Pairs of a chosen procedure and another of its database that writes to a table it uses, with the tables' number."""
    ids = tables.select(F.col("object_id").alias("table_id"))
    uses = dependencies.select("object_id", F.col("referenced_major_id").alias("table_id"), "is_updated").join(ids, "table_id")
    named = procedures.select("object_id", *PROC_KEY)
    used = named.join(chosen.select(*PROC_KEY), PROC_KEY, "left_semi").join(uses, "object_id").select(*PROC_KEY, "table_id").distinct()
    writers = named.join(uses.where("is_updated"), "object_id").select(
        "database_name", F.col("schema_name").alias("writer_schema"), F.col("procedure_name").alias("writer_name"), "table_id").distinct()
    other = (F.col("schema_name") != F.col("writer_schema")) | (F.col("procedure_name") != F.col("writer_name"))
    return (used.join(writers, ["database_name", "table_id"]).where(other)
            .groupBy(*PROC_KEY, "writer_schema", "writer_name").agg(F.count(F.lit(1)).alias("shared_tables")))


def blocking_suspects(pairs: DataFrame, activity: DataFrame) -> DataFrame:
    """How long each procedure waits per call at polls at which a writer to its tables runs too, and at its others.

    The writers' polls are looked up by writer and poll, so a busy database is spread
    over its procedures and polls.  Pairs that never run at the same poll are left out.
    """
    poll = ["server_name", "poll_ts"]
    active = activity.where("executions > 0")
    waits = active.select(*PROC_KEY, *poll, "executions", F.greatest(F.col("elapsed_time") - F.col("worker_time"), F.lit(0)).alias("wait"))
    waiters = waits.join(pairs.select(*PROC_KEY).distinct(), PROC_KEY, "left_semi")
    writing = active.select("database_name", F.col("schema_name").alias("writer_schema"),
                            F.col("procedure_name").alias("writer_name"), *poll)
    together = (waiters.join(pairs, PROC_KEY).join(writing, ["database_name", "writer_schema", "writer_name", *poll])
                .groupBy(*PROC_KEY, "writer_schema", "writer_name", "shared_tables")
                .agg(F.count(F.lit(1)).alias("shared_polls"), F.sum("wait").alias("wait"), F.sum("executions").alias("calls")))
    whole = waiters.groupBy(*PROC_KEY).agg(F.sum("wait").alias("all_wait"), F.sum("executions").alias("all_calls"))
    per_call = lambda wait, calls: F.when(calls > 0, wait.cast("double") / calls)
    return together.join(whole, PROC_KEY).select(
        *PROC_KEY, "writer_schema", "writer_name", "shared_tables", "shared_polls",
        per_call(F.col("wait"), F.col("calls")).alias("wait_per_call"),
        per_call(F.col("all_wait") - F.col("wait"), F.col("all_calls") - F.col("calls")).alias("other_wait_per_call"))
