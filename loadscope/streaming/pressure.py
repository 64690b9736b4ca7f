"""Continuous search for what causes memory pressure.

Performance counters and procedure snapshots arrive as two streams, late polls
included.  Both are kept as series, so that a late poll only corrects what it touches:
the work of its own and the next interval of its plans, and the falls of page life
expectancy (PLE) whose intervals begin, end or lie there.  Corrections of procedure
work are stored as further rows that add up to the right sum.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.operators import memory as M
from loadscope.operators import procedures as P
from loadscope.sources.tables import read_table
from loadscope.streaming.common import StreamPaths, run_available, source
from loadscope.streaming.state import PeriodLog, Series, SlicedTable, period_of, slice_of

WORK = {"executions": "execution_count", "physical_reads": "total_physical_reads"}
NAMES = "database_name string, schema_name string, procedure_name string"
CAUSES = (f"server_name string, poll_ts timestamp_ntz, ple long, {NAMES}, executions long, physical_reads long, "
          "read_share double, rank int")


def work_changes(readings: DataFrame) -> DataFrame:
    """How new plan readings change the work per procedure and poll.

    ``readings`` holds new ones beside the stored ones around them.  A new reading adds
    the work since the one before it; the stored one after it loses that work.
    """
    before = Window.partitionBy("server_name", "database_name", "plan_id").orderBy("poll_ts").rowsBetween(
        Window.unboundedPreceding, -1)

    def since(column: str, previous) -> F.Column:
        return F.when(previous.isNull(), F.col(column)).otherwise(F.greatest(F.col(column) - previous, F.lit(0)))

    changes = []
    for name, column in WORK.items():
        now = since(column, F.last(column).over(before))
        then = since(column, F.last(F.when(F.col("stored"), F.col(column)), ignorenulls=True).over(before))
        changes.append((now - F.when(F.col("stored"), then).otherwise(0)).alias(name))
    changed = readings.select("server_name", "poll_ts", *M.PROCEDURE, *changes).where("executions <> 0 or physical_reads <> 0")
    return changed.groupBy("server_name", "poll_ts", *M.PROCEDURE).agg(*[F.sum(c).alias(c) for c in WORK])


def changed_samples(samples: DataFrame) -> DataFrame:
    """New PLE samples and the stored ones right after them, with their previous sample."""
    order = Window.partitionBy("server_name").orderBy("poll_ts")
    follows_new = F.coalesce(~F.lag("stored").over(order), F.lit(False))
    return M.with_previous_sample(samples.withColumn("changed", ~F.col("stored") | follows_new)).where("changed")


class _Watch:
    """The stored tables of one stream, and how a batch changes them."""

    def __init__(self, spark: SparkSession, folder: str, catalog_objects: DataFrame, catalog_schemas: DataFrame):
        at = lambda name: os.path.join(folder, name)
        self.objects, self.schemas = catalog_objects, catalog_schemas
        self.samples = Series(spark, at("samples"), ["server_name"], "server_name string, poll_ts timestamp_ntz, ple long")
        self.plans = Series(spark, at("plans"), ["server_name", "database_name", "plan_id"],
                            "server_name string, database_name string, plan_id long, poll_ts timestamp_ntz, "
                            "schema_name string, procedure_name string, execution_count long, total_physical_reads long")
        self.work = PeriodLog(spark, at("work"), f"server_name string, poll_ts timestamp_ntz, {NAMES}, executions long, "
                                              "physical_reads long")
        # Every fall names the batch whose rows in ``causes`` are its current ones.
        self.falls = SlicedTable(spark, at("falls"), "server_name string, poll_ts timestamp_ntz, ple long, "
                                                     "since timestamp_ntz, current long")
        self.causes = PeriodLog(spark, at("causes"), CAUSES)

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch of both feeds; ``feed`` tells their rows apart."""
        batch = batch.persist()
        samples = M.ple_samples(batch.where("feed = 'counters'"))
        named = P.resolve_procedures(batch.where("feed = 'procedures'"), self.objects, self.schemas)
        plans = named.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in WORK.values()})
        work = work_changes(self.plans.extend(plans, batch_id)).persist()
        self.work.append(work, batch_id)
        changed = changed_samples(self.samples.extend(samples, batch_id)).persist()
        self._correct(changed, work.select("server_name", F.col("poll_ts").alias("worked")).distinct(), batch_id)
        for frame in (changed, work, batch):
            frame.unpersist()

    def _correct(self, changed: DataFrame, worked: DataFrame, batch_id: int) -> None:
        """Settle anew the falls at changed samples, and those in which work changed."""
        number = slice_of("server_name")
        servers = changed.select("server_name").unionByName(worked.select("server_name"))
        slices = servers.agg(F.collect_set(number)).first()[0]
        stored = self.falls.read(batch_id, slices)
        kept = stored.join(changed.select("server_name", "poll_ts"), ["server_name", "poll_ts"], "left_anti")
        falls = kept.unionByName(changed.where(M.is_sharp_fall()).select(
            "server_name", "poll_ts", "ple", "since", F.lit(None).cast("long").alias("current"))).alias("f")
        inside = ((F.col("f.server_name") == F.col("w.server_name")) & (F.col("worked") > F.col("since"))
                  & (F.col("worked") <= F.col("poll_ts")))
        touched = falls.join(worked.alias("w"), inside, "left_semi").unionByName(
            falls.where("current is null")).dropDuplicates(["server_name", "poll_ts"]).drop("current").persist()
        first, last = touched.agg(F.min(period_of("since")), F.max(period_of("poll_ts"))).first()
        if first is not None:
            self.causes.append(M.pressure_causes(touched, self.work.read(batch_id + 1, first, last)), batch_id)
        settled = falls.join(touched.select("server_name", "poll_ts"), ["server_name", "poll_ts"], "left_anti").unionByName(
            touched.withColumn("current", F.lit(batch_id).cast("long")))
        self.falls.write(settled.withColumn("slice", number), batch_id, slices)
        touched.unpersist()

    def result(self) -> DataFrame:
        """The current causes of every fall."""
        current = self.falls.read().select("server_name", "poll_ts", F.col("current").alias("batch"))
        return self.causes.read().join(current, ["server_name", "poll_ts", "batch"], "left_semi").drop("batch")


def _watch(spark: SparkSession, tables_dir: str, paths: StreamPaths) -> _Watch:
    return _Watch(spark, paths.output, read_table(spark, tables_dir, "catalog_objects"),
                  read_table(spark, tables_dir, "catalog_schemas"))


def _writer(spark: SparkSession, tables_dir: str, watch: _Watch, paths: StreamPaths, counters_path: str | None,
            snapshots_path: str | None, max_files_per_trigger: int | None):
    counters = source(spark, tables_dir, "perf_counters", counters_path, max_files_per_trigger)
    snapshots = source(spark, tables_dir, "procedure_snapshots", snapshots_path, max_files_per_trigger)
    both = counters.withColumn("feed", F.lit("counters")).unionByName(
        snapshots.withColumn("feed", F.lit("procedures")), allowMissingColumns=True)
    return both.writeStream.foreachBatch(watch.fold).option("checkpointLocation", paths.checkpoint)


def watch_memory_pressure(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                          counters_path: str | None = None, snapshots_path: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """For each sharp fall of a server's PLE, the procedures that read from disk in that interval.

    Takes in what both feeds hold and returns the stored result.  Whatever the order of
    the polls and their split into batches, it equals the batch job over all of them.
    The feeds are the folders given, or the tables folder's own exports.
    """
    paths = paths or StreamPaths.fresh(spark, "watch_memory_pressure")
    watch = _watch(spark, tables_dir, paths)
    run_available(_writer(spark, tables_dir, watch, paths, counters_path, snapshots_path, max_files_per_trigger))
    return watch.result()


def start_memory_pressure(spark: SparkSession, tables_dir: str, paths: StreamPaths, counters_path: str,
                          snapshots_path: str, processing_time: str = "30 seconds"):
    """Keep watching at a fixed interval until stopped; returns the running query."""
    writer = _writer(spark, tables_dir, _watch(spark, tables_dir, paths), paths, counters_path, snapshots_path, None)
    return writer.trigger(processingTime=processing_time).start()


def stored_causes(spark: SparkSession, tables_dir: str, paths: StreamPaths) -> DataFrame:
    """What a running or stopped watch has stored so far."""
    return _watch(spark, tables_dir, paths).result()
