"""Continuous procedure_stats upserts and the per-poll procedure load series."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.operators import procedures as P
from loadscope.plans.procedure_jobs import upsert_procedure_stats
from loadscope.sources import lists as L
from loadscope.sources.stored import read_history
from loadscope.sources.tables import read_table
from loadscope.streaming.common import StreamPaths, run_available, source
from loadscope.streaming.state import SlicedTable, slice_of


def fold_procedure_batch(batch: DataFrame, previous: DataFrame | None, catalog_objects: DataFrame,
                         catalog_schemas: DataFrame, candidates: DataFrame | None,
                         peak_hours: tuple[int, int] = P.PEAK_HOURS) -> DataFrame:
    """The stored procedure_stats after folding one batch of snapshot rows.

    Polls at or before an epoch's stored poll are ignored; newer polls
    replace counters; the peak flag is sticky.
    """
    resolved = P.resolve_procedures(batch, catalog_objects, catalog_schemas)
    rollup = P.procedure_rollup(resolved, peak_hours)
    if candidates is not None:
        rollup = P.restrict_to_candidates(rollup, candidates)
    if previous is not None:
        seen = previous.select(*P.EPOCH_KEY, F.col("poll_ts").alias("_stored_poll"))
        rollup = (rollup.join(seen, P.EPOCH_KEY, "left")
                  .filter(F.col("_stored_poll").isNull() | (F.col("poll_ts") > F.col("_stored_poll")))
                  .drop("_stored_poll"))
    return upsert_procedure_stats(previous, P.stored_stats(P.replay_procedure_stats(rollup)))


EPOCHS = ("database_name string, schema_name string, procedure_name string, cache_creation_date timestamp_ntz, "
          "ran_on_peak boolean, total_physical_reads decimal(18,0), total_worker_time decimal(18,0), "
          "total_elapsed_time decimal(18,0), execution_count decimal(18,0), last_execution_date timestamp_ntz, "
          "poll_ts timestamp_ntz")


def _slices(batch: DataFrame, *columns: str) -> list[int]:
    """The slices of state that a batch touches."""
    return batch.agg(F.collect_set(slice_of(*columns))).first()[0]


def _stats_writer(spark: SparkSession, tables_dir: str, table: SlicedTable, paths: StreamPaths, source_path: str | None,
                  max_files_per_trigger: int | None, peak_hours: tuple[int, int]):
    """Upsert each batch into the epochs of the databases that it holds."""
    objects = read_table(spark, tables_dir, "catalog_objects")
    schemas = read_table(spark, tables_dir, "catalog_schemas")
    candidates = L.candidates_from_list(read_table(spark, tables_dir, "name_lists"), "stage1")

    def fold(batch: DataFrame, batch_id: int) -> None:
        slices = _slices(batch, "database_name")
        merged = fold_procedure_batch(batch, table.read(batch_id, slices), objects, schemas, candidates, peak_hours)
        table.write(merged.withColumn("slice", slice_of("database_name")), batch_id, slices)

    snapshots = source(spark, tables_dir, "procedure_snapshots", source_path, max_files_per_trigger)
    return snapshots.writeStream.foreachBatch(fold).option("checkpointLocation", paths.checkpoint)


def stream_procedure_stats(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                           source_path: str | None = None, max_files_per_trigger: int | None = None,
                           peak_hours: tuple[int, int] = P.PEAK_HOURS) -> DataFrame:
    """Keep procedure_stats current from a snapshot stream; takes in what is available and returns the stored table.

    A batch rewrites the epochs of the databases that it holds, under its batch id, so a
    retried batch changes nothing and a restart resumes after the last committed batch.
    """
    paths = paths or StreamPaths.fresh(spark, "stream_procedure_stats")
    table = SlicedTable(spark, paths.output, EPOCHS)
    run_available(_stats_writer(spark, tables_dir, table, paths, source_path, max_files_per_trigger, peak_hours))
    return table.read()


def start_procedure_stats(spark: SparkSession, tables_dir: str, paths: StreamPaths, source_path: str,
                          processing_time: str = "30 seconds", peak_hours: tuple[int, int] = P.PEAK_HOURS):
    """Keep procedure_stats current at a fixed interval until stopped; returns the running query."""
    table = SlicedTable(spark, paths.output, EPOCHS)
    writer = _stats_writer(spark, tables_dir, table, paths, source_path, None, peak_hours)
    return writer.trigger(processingTime=processing_time).start()


PLAN_STATE = "server_name string, database_name string, plan_id long, last_poll timestamp_ntz, " + ", ".join(
    f"{c} long" for c in P.COUNTERS)


def fold_activity_batch(batch: DataFrame, plans: DataFrame, catalog_objects: DataFrame,
                        catalog_schemas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(activity rows, new plan state) after folding one batch of snapshot rows.

    The state holds each plan's counters at its last folded poll.  It is put
    in front of the batch's rows as the plan's previous reading, the batch
    rows are differenced per plan in poll order (the batch job's window), and
    rows at or before a plan's last folded poll are ignored.
    """
    key = ["server_name", "database_name", "plan_id"]
    resolved = P.resolve_procedures(batch, catalog_objects, catalog_schemas)
    fresh = (resolved.join(plans.select(*key, "last_poll"), key, "left")
             .filter(F.col("last_poll").isNull() | (F.col("poll_ts") > F.col("last_poll")))
             .select("server_name", "database_name", "schema_name", "procedure_name", "plan_id", "poll_ts",
                     *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in P.COUNTERS], F.lit(False).alias("is_state")))
    # State rows only serve as the previous reading and are dropped before the roll-up.
    seen = (plans.join(fresh.select(*key).distinct(), key, "left_semi")
            .select("server_name", "database_name", F.lit(None).cast("string").alias("schema_name"),
                    F.lit(None).cast("string").alias("procedure_name"), "plan_id",
                    F.col("last_poll").alias("poll_ts"), *P.COUNTERS, F.lit(True).alias("is_state")))
    plan = Window.partitionBy(*key).orderBy("poll_ts")
    first = F.lag("poll_ts").over(plan).isNull()
    deltas = [F.when(first, F.col(c)).otherwise(F.greatest(F.col(c) - F.lag(c).over(plan), F.lit(0))).alias(c)
              for c in P.COUNTERS]
    per_plan = (fresh.unionByName(seen)
                .select("server_name", "database_name", "schema_name", "procedure_name", "poll_ts", "is_state",
                        first.alias("is_new"), *deltas)
                .filter(~F.col("is_state")))
    activity = (per_plan.groupBy("server_name", "database_name", "schema_name", "procedure_name", "poll_ts")
                .agg(F.sum(F.col("is_new").cast("long")).alias("new_plans"),
                     F.sum("execution_count").cast("long").alias("executions"),
                     F.sum("total_physical_reads").cast("long").alias("physical_reads"),
                     F.sum("total_worker_time").cast("long").alias("worker_time"),
                     F.sum("total_elapsed_time").cast("long").alias("elapsed_time")))
    latest = (fresh.groupBy(*key).agg(F.max("poll_ts").alias("last_poll"),
                                      *[F.max_by(c, "poll_ts").alias(c) for c in P.COUNTERS]))
    new_plans = plans.join(latest.select(*key), key, "left_anti").unionByName(latest)
    return activity, new_plans


def _activity_writer(spark: SparkSession, tables_dir: str, paths: StreamPaths, source_path: str | None,
                     max_files_per_trigger: int | None):
    """Store each batch's activity rows in a folder of its own, and the readings of the plans on the servers it holds."""
    plans = SlicedTable(spark, os.path.join(paths.output, "plan_state"), PLAN_STATE)
    objects = read_table(spark, tables_dir, "catalog_objects")
    schemas = read_table(spark, tables_dir, "catalog_schemas")

    def fold(batch: DataFrame, batch_id: int) -> None:
        slices = _slices(batch, "server_name", "database_name")
        activity, latest = fold_activity_batch(batch, plans.read(batch_id, slices), objects, schemas)
        activity.write.mode("overwrite").parquet(os.path.join(paths.output, "activity", f"batch={batch_id:012d}"))
        plans.write(latest.withColumn("slice", slice_of("server_name", "database_name")), batch_id, slices)

    snapshots = source(spark, tables_dir, "procedure_snapshots", source_path, max_files_per_trigger)
    return snapshots.writeStream.foreachBatch(fold).option("checkpointLocation", paths.checkpoint)


ACTIVITY = ("server_name string, database_name string, schema_name string, procedure_name string, poll_ts timestamp_ntz, "
            "new_plans long, executions long, physical_reads long, worker_time long, elapsed_time long")


def stored_activity(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The load series that a running or stopped stream has stored so far; no rows before its first batch."""
    # A poll cut over several batches left one partial row in each.
    key = ["server_name", "database_name", "schema_name", "procedure_name", "poll_ts"]
    sums = ["new_plans", "executions", "physical_reads", "worker_time", "elapsed_time"]
    stored = read_history(spark, os.path.join(paths.output, "activity"), ACTIVITY)
    return stored.groupBy(*key).agg(*[F.sum(c).alias(c) for c in sums])


def stream_procedure_activity(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                              source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Produce the per-poll procedure load series from a snapshot stream; takes in what is available, returns all rows.

    A retried batch rewrites only its own output, and a restart resumes after the last
    committed batch.
    """
    paths = paths or StreamPaths.fresh(spark, "stream_procedure_activity")
    run_available(_activity_writer(spark, tables_dir, paths, source_path, max_files_per_trigger))
    return stored_activity(spark, paths)


def start_procedure_activity(spark: SparkSession, tables_dir: str, paths: StreamPaths, source_path: str,
                             processing_time: str = "30 seconds"):
    """Keep the load series current at a fixed interval until stopped; returns the running query."""
    return _activity_writer(spark, tables_dir, paths, source_path, None).trigger(processingTime=processing_time).start()
