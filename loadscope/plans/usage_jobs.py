"""Jobs over index usage snapshots: read and write deltas, table reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.functions.names import norm
from loadscope.operators import table_reports as R
from loadscope.operators import usage as U
from loadscope.plans import procedure_jobs
from loadscope.sources import lists as L
from loadscope.sources import stored
from loadscope.sources.tables import Tables


def _resolved_usage(t: Tables) -> DataFrame:
    """Usage rows of known indexes, copies included."""
    return U.resolve_indexes(t.index_usage_snapshots, t.catalog_partitions, t.catalog_objects)


def _polls(t: Tables) -> DataFrame:
    return U.server_polls(t.index_usage_snapshots)


def _active(t: Tables, table_set: DataFrame | None = None) -> DataFrame:
    table_set = L.tracked_tables(t.name_lists) if table_set is None else table_set
    # Only the rows of the tables asked for are shuffled.
    rows = U.distinct_usage(U.restrict_to_tables(_resolved_usage(t), table_set))
    return U.mark_activity(rows, _polls(t))


def _dependent_table_set(t: Tables) -> DataFrame:
    deps = procedure_jobs.tables_used(t, procedure_jobs._ranked(t))
    return deps.select("database_name", norm("table_name").alias("table_norm")).distinct()


def _read_deltas(t: Tables) -> DataFrame:
    return U.counter_deltas(U.read_totals(_active(t)), "read")


def _write_deltas(t: Tables) -> DataFrame:
    return U.counter_deltas(U.write_totals(_active(t)), "write")


def dependent_writes(t: Tables, tables: DataFrame, gate: str = "update") -> DataFrame:
    """Write deltas of the tables in ``tables(database_name, table_name)``."""
    active = _active(t, tables.select("database_name", norm("table_name").alias("table_norm")))
    return U.counter_deltas(U.write_totals(active, require_updates=True, gate=gate), "dependent_write")


def _dependent_deltas(t: Tables, gate: str = "update") -> DataFrame:
    return dependent_writes(t, _dependent_table_set(t).withColumnRenamed("table_norm", "table_name"), gate)


def _append(spark: SparkSession, store: str | None, rows: DataFrame) -> None:
    if store:
        stored.append_history(spark, U.with_history_id(rows), os.path.join(store, "usage_history"))


def active_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked tables' index rows per poll, marked by recent seek and update."""
    return _active(Tables(spark, tables_dir)).select(
        "server_name", "database_name", "table_name", "object_id", "index_id", "poll_ts",
        "seek_active", "update_active")


def read_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and tracked table, reads of its recently sought indexes."""
    return U.read_totals(_active(Tables(spark, tables_dir)))


def write_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and tracked table, updates of its recently updated indexes."""
    return U.write_totals(_active(Tables(spark, tables_dir)))


def capture_read_metrics(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Read deltas per tracked table and poll; with ``store``, appended to the usage history."""
    rows = _read_deltas(Tables(spark, tables_dir))
    _append(spark, store, rows)
    return rows


def capture_write_metrics(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write deltas per tracked table and poll; with ``store``, appended to the usage history."""
    rows = _write_deltas(Tables(spark, tables_dir))
    _append(spark, store, rows)
    return rows


def track_dependent_writes(spark: SparkSession, tables_dir: str, store: str | None = None,
                           gate: str = "update") -> DataFrame:
    """Write deltas for the tables stage-2 procedures use directly.

    ``gate="seek"`` counts the updates of indexes sought, not updated, since the previous poll.
    """
    rows = _dependent_deltas(Tables(spark, tables_dir), gate)
    _append(spark, store, rows)
    return rows


def track_contended_writes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write deltas of the stage-2 procedures' tables, counting only indexes that are also being sought.

    Computed poll by poll against the rows stored so far, as a live tracker does; with
    ``store``, appended to the usage history.
    """
    t = Tables(spark, tables_dir)
    totals = U.write_totals(_active(t, _dependent_table_set(t)), require_updates=True, gate="seek")
    rows = U.deltas_per_poll(totals, _polls(t)).withColumn("action", F.lit("contended_write")).select(*U.HISTORY_COLUMNS)
    _append(spark, store, rows)
    return rows


def read_deltas_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read deltas computed poll by poll with an as-of lookup, as a live poller stores them."""
    t = Tables(spark, tables_dir)
    return U.deltas_per_poll(U.read_totals(_active(t)), _polls(t))


def usage_history_ids(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """All three trackers' history rows with a stable id from the natural key."""
    t = Tables(spark, tables_dir)
    rows = U.with_history_id(_read_deltas(t).unionByName(_write_deltas(t)).unionByName(_dependent_deltas(t)))
    if store:
        stored.append_history(spark, rows, os.path.join(store, "usage_history"))
    return rows


def _mix(t: Tables) -> DataFrame:
    both = _read_deltas(t).unionByName(_write_deltas(t))
    return (both.groupBy("database_name", "table_name")
            .agg(F.sum(F.when(F.col("action") == "read", F.col("delta")).otherwise(0)).cast("long").alias("reads"),
                 F.sum(F.when(F.col("action") == "write", F.col("delta")).otherwise(0)).cast("long").alias("writes"))
            .withColumn("write_share", F.col("writes").cast("double") / (F.col("reads") + F.col("writes")).cast("double")))


def table_read_write_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked table, the week's read and write deltas and the share of writes."""
    return _mix(Tables(spark, tables_dir))


def _row_counts(t: Tables) -> DataFrame:
    return R.row_count_report(t.catalog_partitions, t.catalog_objects, t.catalog_schemas, L.tracked_tables(t.name_lists))


def row_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked tables by size, smallest first."""
    return _row_counts(Tables(spark, tables_dir))


def tracked_table_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked table name: size beside its week of read and write deltas."""
    t = Tables(spark, tables_dir)
    tracked = L.tracked_tables(t.name_lists)
    existing = (t.catalog_objects.filter(F.trim("type") == "U")
                .select("database_name", norm("name").alias("table_name")).distinct())
    names = tracked.select("database_name", F.col("table_norm").alias("table_name")).join(
        existing, ["database_name", "table_name"], "inner")
    sizes = (_row_counts(t).groupBy("database_name", norm("table_name").alias("table_name"))
             .agg(F.sum("total_rows").cast("long").alias("total_rows")))
    mix = _mix(t).select("database_name", "table_name", "reads", "writes")
    out = names.join(sizes, ["database_name", "table_name"], "left").join(mix, ["database_name", "table_name"], "left")
    total_rows = F.coalesce("total_rows", F.lit(0)).cast("long")
    reads = F.coalesce("reads", F.lit(0)).cast("long")
    writes = F.coalesce("writes", F.lit(0)).cast("long")
    return out.select("database_name", "table_name", total_rows.alias("total_rows"), reads.alias("reads"),
                      writes.alias("writes"),
                      F.when(total_rows == 0, F.lit(None).cast("double"))
                      .otherwise((reads + writes).cast("double") / total_rows.cast("double")).alias("ops_per_row"))


def table_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user table's size and index count."""
    t = Tables(spark, tables_dir)
    return R.table_sizes(t.catalog_partitions, t.catalog_objects, t.catalog_schemas)


def unused_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexes maintained by writes but never read during the week."""
    return R.unused_indexes(_resolved_usage(Tables(spark, tables_dir)))


def index_fragmentation_hints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, the indexes written more than ten times as often as they are read, ranked for review."""
    t = Tables(spark, tables_dir)
    rises = R.index_rises(t.index_usage_snapshots, U.server_polls(t.index_usage_snapshots))
    return R.write_heavy_indexes(rises, t.catalog_indexes, t.catalog_objects)


def server_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls at which a server's index usage counters were reset."""
    return R.server_restarts(Tables(spark, tables_dir).index_usage_snapshots)


def catalog_gaps(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Per feed and database, referenced ids the catalog does not hold; with ``report_path``, written there."""
    t = Tables(spark, tables_dir)
    report = R.catalog_gaps(t.procedure_snapshots, t.index_usage_snapshots, t.object_dependencies, t.catalog_objects)
    if report_path:
        report.write.mode("overwrite").parquet(report_path)
    return report
