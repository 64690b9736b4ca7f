"""Reports that put the findings of several jobs side by side for a decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.functions.names import norm
from loadscope.operators import procedures as P
from loadscope.operators import tuning
from loadscope.operators.catalog import procedures as catalog_procedures
from loadscope.operators.catalog import user_tables
from loadscope.plans import procedure_jobs, source_jobs, usage_jobs
from loadscope.session import settle
from loadscope.sources.procedure_sources import flag_dml
from loadscope.sources.tables import Tables


def finalist_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage-2 procedure, the evidence for choosing finalists.

    Its objective value and calls, whether all its source files only read (null without
    a file), how many tables it uses, and how often those are written: in all and per
    call.  A table counts in full for every procedure that uses it.
    """
    t = Tables(spark, tables_dir)
    key = P.PROC_KEY
    ranked = settle(procedure_jobs.rank_procedures(spark, tables_dir).select(*key, "objective_value"), "ranked")
    calls = (procedure_jobs.procedure_interval_activity(spark, tables_dir).join(ranked.select(*key), key, "left_semi")
             .groupBy(*key).agg(F.sum("executions").cast("long").alias("executions")))
    files = (source_jobs.procedure_files(t, ("P",)).join(flag_dml(t.procedure_sources).select("path", "has_dml"), "path")
             .groupBy(*key).agg((~F.bool_or("has_dml")).alias("read_only")))
    uses = settle(procedure_jobs.tables_used(t, ranked).select(*key, norm("table_name").alias("table_name")).distinct(),
                  "tables-used")
    written = (usage_jobs.dependent_writes(t, uses).groupBy("database_name", "table_name")
               .agg(F.sum("delta").alias("delta")))
    tables = (uses.join(written, ["database_name", "table_name"], "left").groupBy(*key)
              .agg(F.count(F.lit(1)).alias("tables"), F.sum("delta").alias("table_writes")))
    found = ranked.join(calls, key, "left").join(files, key, "left").join(tables, key, "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return found.select(*key, "objective_value", "read_only", zero("executions").alias("executions"),
                        zero("tables").alias("tables"), zero("table_writes").alias("table_writes"),
                        F.when(zero("executions") > 0, zero("table_writes").cast("double") / F.col("executions"))
                        .alias("writes_per_call"))


def tuning_effect(spark: SparkSession, tables_dir: str, tuned_at: str = "2026-03-05 00:00:00") -> DataFrame:
    """What a procedure costs per call before and after a tuning date, set against the change of its whole database."""
    return tuning.tuning_effect(procedure_jobs.procedure_interval_activity(spark, tables_dir), tuned_at)


def blocking_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stage-2 procedure, the procedures that write to its tables while it runs, and how much longer it waits then."""
    t = Tables(spark, tables_dir)
    procedures = catalog_procedures(t.catalog_objects, t.catalog_schemas)
    pairs = settle(tuning.writers_of_used_tables(procedure_jobs.rank_procedures(spark, tables_dir), procedures,
                                                 t.object_dependencies, user_tables(t.catalog_objects)), "writers")
    # Waiters, writers and totals all come from the same series, so it is worked out once.
    active = settle(procedure_jobs.procedure_interval_activity(spark, tables_dir).where("executions > 0")
                    .select(*P.PROC_KEY, "server_name", "poll_ts", "executions", "elapsed_time", "worker_time"), "active-polls")
    return tuning.blocking_suspects(pairs, active)
