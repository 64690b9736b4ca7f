"""Jobs over procedure counter snapshots: epochs, stage 2 and load series."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.functions.names import norm
from loadscope.operators import procedures as P
from loadscope.operators import scoring as S
from loadscope.operators.catalog import procedures as catalog_procedures
from loadscope.operators.catalog import unexecuted_procedures as _unexecuted
from loadscope.operators.catalog import user_tables
from loadscope.session import settle
from loadscope.sources import lists as L
from loadscope.sources import procedure_sources as PS
from loadscope.sources import stored
from loadscope.sources.tables import Tables


def _resolved(t: Tables) -> DataFrame:
    return P.resolve_procedures(t.procedure_snapshots, t.catalog_objects, t.catalog_schemas)


def _activity(t: Tables) -> DataFrame:
    return P.interval_activity(_resolved(t), P.tasks_for(t.procedure_snapshots))


def _rollup(t: Tables, peak_hours: tuple[int, int] = P.PEAK_HOURS) -> DataFrame:
    return P.procedure_rollup(_resolved(t), peak_hours)


def _candidate_rollup(t: Tables, candidates: DataFrame, peak_hours: tuple[int, int] = P.PEAK_HOURS) -> DataFrame:
    snapshots = P.candidate_snapshots(t.procedure_snapshots, t.catalog_objects, t.catalog_schemas, candidates)
    resolved = P.resolve_procedures(snapshots, t.catalog_objects, t.catalog_schemas)
    return P.restrict_to_candidates(P.procedure_rollup(resolved, peak_hours), candidates)


def _stage1(t: Tables) -> DataFrame:
    return L.candidates_from_list(t.name_lists, "stage1")


def _replayed(t: Tables, candidates: bool = False, peak_hours: tuple[int, int] = P.PEAK_HOURS) -> DataFrame:
    rollup = _candidate_rollup(t, _stage1(t), peak_hours) if candidates else _rollup(t, peak_hours)
    return P.replay_procedure_stats(rollup)


def _rates(t: Tables, candidates: bool = False, peak_hours: tuple[int, int] = P.PEAK_HOURS) -> DataFrame:
    return _epoch_rates(_replayed(t, candidates, peak_hours))


def _epoch_rates(epochs: DataFrame) -> DataFrame:
    return S.procedure_rates(P.procedure_totals(P.eligible_epochs(epochs)))


def resolve_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows named with database, schema and procedure."""
    return _resolved(Tables(spark, tables_dir))


def procedure_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and procedure: latest cache and execution times, summed counters, peak flag."""
    return _rollup(Tables(spark, tables_dir))


def replay_procedure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The epoch table left by upserting every poll's roll-up in poll order."""
    return _replayed(Tables(spark, tables_dir))


def upsert_procedure_stats(stats: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch's epochs into the stored procedure_stats.

    New epochs are inserted; a known epoch takes the batch's counters when the
    batch's poll is newer than the stored one; the peak flag never resets.
    ``batch`` must already be one row per epoch (a replay of its polls).
    """
    if stats is None:
        return batch
    key = P.EPOCH_KEY
    s = stats.alias("s")
    b = batch.alias("b")
    joined = s.join(b, key, "full_outer")
    newer = F.col("s.poll_ts").isNull() | (F.col("b.poll_ts").isNotNull() & (F.col("b.poll_ts") > F.col("s.poll_ts")))
    cols = []
    for c in P.COUNTERS + ["last_execution_date", "poll_ts"]:
        cols.append(F.when(newer, F.col("b." + c)).otherwise(F.col("s." + c)).alias(c))
    peak = (F.coalesce(F.col("s.ran_on_peak"), F.lit(False)) | F.coalesce(F.col("b.ran_on_peak"), F.lit(False)))
    return joined.select(*key, peak.alias("ran_on_peak"), *cols).select(stats.columns)


def _store_procedure_stats(spark: SparkSession, store: str, result: DataFrame, name: str = "procedure_stats") -> None:
    table_dir = os.path.join(store, name)
    current = stored.latest_version(spark, table_dir)
    previous = None if current is None else spark.read.parquet(stored.version_path(table_dir, current))
    merged = upsert_procedure_stats(previous, result)
    stored.write_version(merged, table_dir, 0 if current is None else current + 1)


def collect_procedure_stats(spark: SparkSession, tables_dir: str, store: str | None = None,
                            peak_hours: tuple[int, int] = P.PEAK_HOURS) -> DataFrame:
    """Cache-epoch counters of the stage-1 candidates, with the sticky peak flag.

    ``peak_hours`` are the first and last hour of peak load.  With ``store``, the epochs
    are upserted into ``<store>/procedure_stats``.
    """
    t = Tables(spark, tables_dir)
    result = P.stored_stats(_replayed(t, candidates=True, peak_hours=peak_hours))
    if store:
        _store_procedure_stats(spark, store, result)
    return result


def all_procedure_stats(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Cache-epoch counters of every procedure, peak flag always true (memory-pressure collection).

    With ``store``, the epochs are upserted into ``<store>/procedure_stats``, the
    same table the stage-1 collection keeps.
    """
    t = Tables(spark, tables_dir)
    result = P.stored_stats(_replayed(t), always_peak=True)
    if store:
        _store_procedure_stats(spark, store, result)
    return result


def new_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epochs of each server's last poll not yet stored from its earlier polls."""
    return P.new_epochs(_rollup(Tables(spark, tables_dir)))


def eligible_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epochs that can be scored."""
    return P.eligible_epochs(_replayed(Tables(spark, tables_dir)))


def peak_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every epoch of procedures that ran at peak at least once."""
    return P.peak_epochs(_replayed(Tables(spark, tables_dir)), scope="procedure")


def procedure_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters and minutes per procedure over its eligible epochs."""
    return P.procedure_totals(P.eligible_epochs(_replayed(Tables(spark, tables_dir))))


def procedure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates per scored procedure."""
    return _rates(Tables(spark, tables_dir))


def metric_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database bounds of the rates."""
    return S.metric_bounds(_rates(Tables(spark, tables_dir)))


def objective_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled terms and objective value per scored procedure."""
    return S.objective_scores(_rates(Tables(spark, tables_dir))).drop("n")


def tables_used(t: Tables, ranked: DataFrame) -> DataFrame:
    """Distinct tables that the given procedures reference directly."""
    procs = catalog_procedures(t.catalog_objects, t.catalog_schemas, ("P", "PC"))
    chosen = ranked.select(*S.PROC_KEY).join(procs, S.PROC_KEY, "inner")
    deps = t.object_dependencies.select("object_id", F.col("referenced_major_id").alias("ref_id")).distinct()
    tables = user_tables(t.catalog_objects).select(F.col("object_id").alias("ref_id"), "table_name_cat")
    return (chosen.join(deps, "object_id").join(tables, "ref_id")
            .select(*S.PROC_KEY, F.col("table_name_cat").alias("table_name"))
            .distinct()
            .withColumn("total_writes", F.lit(0).cast("long")))


def _ranked(t: Tables, cpu=1, reads=1, wait=1, percent=10, peak_hours: tuple[int, int] = P.PEAK_HOURS) -> DataFrame:
    return S.rank_procedures(_rates(t, True, peak_hours), cpu, reads, wait, percent)


def rank_procedures(spark: SparkSession, tables_dir: str, store: str | None = None,
                    peak_hours: tuple[int, int] = P.PEAK_HOURS) -> DataFrame:
    """Stage 2: the top tenth of each database's stage-1 procedures by objective value.

    Only epochs that ran between the first and last hour of ``peak_hours`` count.  With ``store``, stage 2 of ``<store>/candidates`` and the whole of
    ``<store>/dependent_tables`` are replaced.
    """
    t = Tables(spark, tables_dir)
    ranked = _ranked(t, peak_hours=peak_hours)
    result = ranked.select(*S.PROC_KEY, "stage", "objective_value", "objective_weight")
    if store:
        stored.store_stage(spark, store, result, 2)
        stored.replace_table(spark, store, "dependent_tables", tables_used(t, ranked))
    return result


def select_from_sources(spark: SparkSession, tables_dir: str, store: str | None = None,
                        peak_hours: tuple[int, int] = P.PEAK_HOURS) -> DataFrame:
    """The whole selection in one run, from the procedures' source files to the costly ones and their tables.

    Files that only read and are no reports give stage 1, in place of the kept lists.
    Their counters are collected and ranked as usual.  Returned per stage-2 procedure:
    its objective value and how many tables it uses.

    With ``store``, the run also writes the screened names as a text list, replaces stages
    1 and 2 of the candidates (rows with a broken key are set aside), upserts
    ``procedure_stats`` and replaces ``dependent_tables``.
    """
    t = Tables(spark, tables_dir)
    screened = PS.non_dml_procedures(t.procedure_sources)
    lines = screened.select(F.lit("stage1").alias("list_name"), F.split_part("path", F.lit("/"), F.lit(2)).alias("database_name"),
                            F.col("path").alias("line_no"), F.col("base_name").alias("line"))
    stage1 = L.candidates_from_list(lines, "stage1")
    epochs = settle(P.replay_procedure_stats(_candidate_rollup(t, stage1, peak_hours)), "source-epochs")
    ranked = settle(S.rank_procedures(_epoch_rates(epochs), 1, 1, 1, 10), "source-ranking")
    tables = tables_used(t, ranked)
    if store:
        stored.write_text_list(screened, "base_name", os.path.join(store, "read_only_procedures"))
        stored.store_stage(spark, store, stage1, 1)
        _store_procedure_stats(spark, store, P.stored_stats(epochs))
        stored.store_stage(spark, store, ranked.select(*S.PROC_KEY, "stage", "objective_value", "objective_weight"), 2)
        stored.replace_table(spark, store, "dependent_tables", tables)
    counted = tables.select(*S.PROC_KEY, norm("table_name").alias("table_name")).distinct().groupBy(*S.PROC_KEY).agg(
        F.count(F.lit(1)).alias("tables"))
    return ranked.select(*S.PROC_KEY, "objective_value").join(counted, S.PROC_KEY, "left").fillna(0, ["tables"])


PEAK_WINDOWS = {"day": (7, 18), "night": (0, 6), "all": (0, 23)}


def peak_window_comparison(spark: SparkSession, tables_dir: str,
                           windows: dict[str, tuple[int, int]] = PEAK_WINDOWS) -> DataFrame:
    """Which procedures make the stage-2 cut under each choice of peak hours, and with what objective value.

    One row per procedure in any of the cuts, with a column ``<window>_value`` for each,
    null where the procedure misses it.  The epochs are collected once for all windows.
    """
    t = Tables(spark, tables_dir)
    rollup = _candidate_rollup(t, _stage1(t))
    epochs = settle(P.replay_peak_windows(rollup, windows), "peak-windows")
    cuts = [S.rank_procedures(_epoch_rates(epochs.withColumn("ran_on_peak", F.col("ran_on_peak")[name])), 1, 1, 1, 10)
            .select(*S.PROC_KEY, F.lit(name).alias("window"), "objective_value") for name in windows]
    values = [F.max(F.when(F.col("window") == name, F.col("objective_value"))).alias(f"{name}_value") for name in windows]
    return reduce(DataFrame.unionByName, cuts).groupBy(*S.PROC_KEY).agg(*values)


def rank_procedures_weighted(spark: SparkSession, tables_dir: str, cpu="2", reads="1", wait="0.5",
                             percent: int = 25) -> DataFrame:
    """The stage-2 cut with decimal weights and a chosen share (default CPU 2, reads 1, wait 0.5, top 25%)."""
    ranked = _ranked(Tables(spark, tables_dir), cpu, reads, wait, percent)
    return ranked.select(*S.PROC_KEY, "objective_value", "rank")


def dependent_tables(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Distinct tables each stage-2 procedure references directly (total_writes 0)."""
    t = Tables(spark, tables_dir)
    result = tables_used(t, _ranked(t))
    if store:
        stored.replace_table(spark, store, "dependent_tables", result)
    return result


def procedure_interval_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per procedure and poll, the work done since the previous poll."""
    return _activity(Tables(spark, tables_dir))


def procedure_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval activity per procedure and clock hour."""
    return P.hourly_load(_activity(Tables(spark, tables_dir)))


def fleet_top_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, the five procedures with the most CPU over the week."""
    return P.top_procedures_by_cpu(_activity(Tables(spark, tables_dir)), 5)


def plan_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per procedure: plans, cache epochs, most plans at once, first and last poll."""
    t = Tables(spark, tables_dir)
    resolved = _resolved(t)
    return P.plan_churn(resolved, P.procedure_rollup(resolved))


def unexecuted_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog procedures that never appear in a snapshot."""
    t = Tables(spark, tables_dir)
    return _unexecuted(t.procedure_snapshots, t.catalog_objects, t.catalog_schemas)


def load_candidates(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stage-1 candidates from each database's stage1 list; with ``store``, stage 1 is replaced."""
    t = Tables(spark, tables_dir)
    rows = L.candidates_from_list(t.name_lists, "stage1")
    if store:
        stored.store_stage(spark, store, rows, 1)
    return rows


def load_finalists(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stage-3 finalists from each database's finalists list; with ``store``, stage 3 is replaced."""
    t = Tables(spark, tables_dir)
    rows = L.candidates_from_list(t.name_lists, "finalists")
    if store:
        stored.store_stage(spark, store, rows, 3)
    return rows


def parse_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema and procedure of every non-blank procedure list line."""
    return L.parse_candidates(Tables(spark, tables_dir).name_lists)


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or incomplete candidate keys in the procedure lists."""
    return L.key_violations(Tables(spark, tables_dir).name_lists)


def unknown_list_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List lines naming no table or procedure of their database."""
    t = Tables(spark, tables_dir)
    return L.unknown_list_names(t.name_lists, t.catalog_objects, t.catalog_schemas)


def table_cpu_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, the week's CPU of the procedures that use it directly (each counted in full per table)."""
    from loadscope.operators.dependencies import dependency_edges

    t = Tables(spark, tables_dir)
    cpu = (_activity(t).groupBy(*P.PROC_KEY)
           .agg(F.sum("worker_time").cast("long").alias("cpu")))
    procs = catalog_procedures(t.catalog_objects, t.catalog_schemas, ("P", "PC")).select("object_id", *P.PROC_KEY)
    active = cpu.join(procs, P.PROC_KEY).select("object_id", "cpu")
    uses = (dependency_edges(t.object_dependencies, t.catalog_objects)
            .filter((F.col("object_type") == "P") & (F.col("referenced_type") == "U"))
            .select("object_id", "database_name", "referenced_id", "referenced_name"))
    return (uses.join(active, "object_id")
            .groupBy("database_name", F.col("referenced_id").alias("object_id"), F.col("referenced_name").alias("table_name"))
            .agg(F.count_distinct("object_id").alias("procedures"), F.sum("cpu").cast("long").alias("worker_time")))


def procedure_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedures whose newest cache epoch uses at least twice the CPU per call of their earlier epochs.

    A new plan that costs much more than the ones before it is the usual sign
    of a plan regression worth reviewing before tuning anything else.
    """
    return P.cpu_regressions(_replayed(Tables(spark, tables_dir)), 2.0)


def wait_by_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database and wall-clock hour, how much procedure time was spent waiting rather than on CPU.

    From the interval activity: elapsed time, worker (CPU) time, their
    difference as wait (not below 0) and the waiting share of elapsed time.
    """
    from loadscope.functions.clock import hour_start

    activity = _activity(Tables(spark, tables_dir))
    per_hour = (activity.groupBy("database_name", hour_start("poll_ts").alias("hour"))
                .agg(F.sum("elapsed_time").cast("long").alias("elapsed_time"),
                     F.sum("worker_time").cast("long").alias("worker_time")))
    wait = F.greatest(F.col("elapsed_time") - F.col("worker_time"), F.lit(0)).cast("long")
    return per_hour.select("database_name", "hour", "elapsed_time", "worker_time", wait.alias("wait_time"),
                           F.when(F.col("elapsed_time") > 0,
                                  wait.cast("double") / F.col("elapsed_time").cast("double")).alias("wait_share"))
