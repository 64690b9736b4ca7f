"""Continuous read and write deltas from index usage snapshots, open to late polls.

Polls count in the order of their time, not of their arrival.  A poll that comes late,
or in pieces, can change what counts as recent at the next poll, and a table's deltas
run from its largest earlier total; so everything from there on is worked out anew with
the batch operators, for the servers concerned.

To start there and not at the beginning, the stream keeps openings: each server's last
poll and each table's largest total before a period of a few hours.  One is stored for
the newest period, so polls that come in order only ever reread that one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.operators import usage as U
from loadscope.sources import lists as L
from loadscope.sources.tables import read_table
from loadscope.streaming.common import StreamPaths, run_available, source
from loadscope.streaming.state import PeriodLog, SlicedTable, period_of

HOURS = 4  # an opening is kept for every so many hours
TABLE = "server_name string, database_name string, table_name string"
USAGE = (f"{TABLE}, object_id long, index_id int, poll_ts timestamp_ntz, user_seeks long, user_scans long, "
         "user_lookups long, user_updates long, last_user_seek timestamp_ntz, last_user_update timestamp_ntz")
HISTORY = f"id long, {TABLE}, action string, poll_ts timestamp_ntz, last_action_time timestamp_ntz, total long, delta long"
# A row without a table holds its server's last poll.
OPENING = f"{TABLE}, action string, last_poll timestamp_ntz, peak long"
KEY = ["database_name", "table_name", "action"]


def period(ts: str) -> Column:
    return period_of(ts, HOURS)


def usage_totals(rows: DataFrame, opening: DataFrame) -> DataFrame:
    """Read and write totals per poll and table, as the batch jobs compute them, from an opening on."""
    order = Window.partitionBy("server_name").orderBy("poll_ts")
    earlier = opening.where("table_name is null").select("server_name", F.col("last_poll").alias("poll_ts"))
    polls = rows.select("server_name", "poll_ts").unionByName(earlier).distinct().withColumn(
        "prev_poll", F.lag("poll_ts").over(order))
    active = U.mark_activity(rows.where("table_name is not null"), polls)
    return (U.read_totals(active).withColumn("action", F.lit("read"))
            .unionByName(U.write_totals(active).withColumn("action", F.lit("write"))))


def usage_deltas(totals: DataFrame, opening: DataFrame) -> DataFrame:
    """Each total less the largest earlier one of its table, where that is positive."""
    earlier = Window.partitionBy(*KEY).orderBy("poll_ts").rowsBetween(Window.unboundedPreceding, -1)
    peaks = opening.where("table_name is not null").groupBy(*KEY).agg(F.max("peak").alias("peak"))
    prior = F.greatest(F.coalesce(F.max("total").over(earlier), F.lit(0)), F.coalesce("peak", F.lit(0)))
    deltas = totals.join(peaks, KEY, "left").withColumn("delta", (F.col("total") - prior).cast("long")).where("delta > 0")
    return U.with_history_id(deltas)


def openings_at(periods: list[int], rows: DataFrame, totals: DataFrame, opening: DataFrame) -> DataFrame:
    """The opening of each of the given periods: ``opening`` and what happened since, up to its start."""
    each = F.explode(F.array(*[F.lit(p) for p in periods]))
    nothing = lambda kind: F.lit(None).cast(kind)
    polls = rows.select("server_name", nothing("string").alias("database_name"), nothing("string").alias("table_name"),
                        nothing("string").alias("action"), F.col("poll_ts").alias("last_poll"), nothing("long").alias("peak"),
                        period("poll_ts").alias("period")).distinct()
    peaks = totals.select("server_name", *KEY, nothing("timestamp_ntz").alias("last_poll"), F.col("total").alias("peak"),
                          period("poll_ts").alias("period"))
    before = opening.withColumn("period", F.lit(-1 << 31)).unionByName(polls).unionByName(peaks)
    return before.withColumn("slice", each).where("period < slice").groupBy("slice", "server_name", *KEY).agg(
        F.max("last_poll").alias("last_poll"), F.max("peak").alias("peak"))


class _UsageHistory:
    """The stored tables of one stream, and how a batch changes them."""

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str):
        self.partitions = read_table(spark, tables_dir, "catalog_partitions")
        self.objects = read_table(spark, tables_dir, "catalog_objects")
        self.tracked = L.tracked_tables(read_table(spark, tables_dir, "name_lists"))
        self.rows = PeriodLog(spark, os.path.join(folder, "usage_rows"), USAGE, hours=HOURS)
        self.openings = SlicedTable(spark, os.path.join(folder, "openings"), OPENING)
        self.history = SlicedTable(spark, os.path.join(folder, "usage_history"), HISTORY)

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch of usage rows and correct the history from its earliest poll on."""
        polls = batch.select("server_name", "poll_ts").distinct().persist()
        first, last = polls.agg(F.min(period("poll_ts")), F.max(period("poll_ts"))).first()
        if first is None:
            return
        tracked = U.restrict_to_tables(U.resolve_indexes(batch, self.partitions, self.objects), self.tracked)
        columns = [c.split()[0] for c in USAGE.split(", ")]
        self.rows.append(tracked.select(*columns).unionByName(polls, allowMissingColumns=True), batch_id)

        known = self.openings.slices(batch_id)
        start = max([p for p in known if p <= first], default=None)
        newest = max([last, *known])
        opening = self.openings.read(batch_id, [] if start is None else [start])
        rows = self.rows.read(batch_id + 1, start).drop("batch")
        # A new period needs an opening for every server; otherwise only those in the batch change.
        servers = None if newest not in known else polls.select("server_name").distinct()
        if servers is not None:
            rows, opening = (f.join(servers, "server_name", "left_semi") for f in (rows, opening))
        rows = rows.dropDuplicates([*U.USAGE_KEY, "table_name"]).persist()
        totals = usage_totals(rows, opening).persist()

        periods = {r[0] for r in totals.select(period("poll_ts")).distinct().collect()}
        periods |= {p for p in self.history.slices(batch_id) if start is None or p >= start}
        deltas = usage_deltas(totals, opening).withColumn("slice", period("poll_ts"))
        _replace(self.history, deltas, periods, servers, batch_id)
        changed = {p for p in known if p > first} | {newest} - set(known)
        if changed:
            _replace(self.openings, openings_at(sorted(changed), rows, totals, opening), changed, servers, batch_id)
        for frame in (totals, rows, polls):
            frame.unpersist()


def _replace(table: SlicedTable, rows: DataFrame, slices: set[int], servers: DataFrame | None, batch_id: int) -> None:
    """Put ``rows`` in the place of what the given slices hold of the given servers (of all without any)."""
    if servers is not None:
        kept = table.read(batch_id, sorted(slices), number=True).join(servers, "server_name", "left_anti")
        rows = rows.select(*kept.columns).unionByName(kept)
    table.write(rows, batch_id, sorted(slices))


def _usage_writer(spark: SparkSession, history: _UsageHistory, tables_dir: str, paths: StreamPaths,
                  source_path: str | None, max_files_per_trigger: int | None):
    usage = source(spark, tables_dir, "index_usage_snapshots", source_path, max_files_per_trigger)
    return usage.writeStream.foreachBatch(history.fold).option("checkpointLocation", paths.checkpoint)


def start_table_usage(spark: SparkSession, tables_dir: str, paths: StreamPaths, source_path: str,
                      processing_time: str = "5 seconds"):
    """Start the usage stream on a fixed cadence and return the running query."""
    history = _UsageHistory(spark, tables_dir, paths.output)
    return _usage_writer(spark, history, tables_dir, paths, source_path, None).trigger(processingTime=processing_time).start()


def stored_usage(spark: SparkSession, tables_dir: str, paths: StreamPaths) -> DataFrame:
    """The history that a running or stopped stream has stored so far, with an id per row."""
    return _UsageHistory(spark, tables_dir, paths.output).history.read()


def stream_table_usage(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                       source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the usage history current from a usage snapshot stream; returns the history rows.

    Takes in what is available.  However the rows were split into batches and in
    whatever order they came, the history equals that of the batch jobs over all of them.
    """
    paths = paths or StreamPaths.fresh(spark, "stream_table_usage")
    history = _UsageHistory(spark, tables_dir, paths.output)
    run_available(_usage_writer(spark, history, tables_dir, paths, source_path, max_files_per_trigger))
    return history.history.read().select(*U.HISTORY_COLUMNS)
