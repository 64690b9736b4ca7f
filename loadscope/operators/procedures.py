"""Procedure counter snapshots: naming, roll-ups, cache epochs and load series.

A procedure snapshot row is one cached plan at one poll, with counters that
accumulate from the plan's ``cached_time``.  A cache epoch is one procedure's
counters since a given cache time; the procedure_stats table keeps the latest
counters per epoch, and whether the procedure ever ran at peak hours in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.clock import hour_start
from loadscope.functions.names import norm
from loadscope.operators.catalog import schemas

COUNTERS = ["total_physical_reads", "total_worker_time", "total_elapsed_time", "execution_count"]
SNAPSHOT_KEY = ["database_name", "object_id", "plan_id", "poll_ts", "server_name"]
EPOCH_KEY = ["database_name", "schema_name", "procedure_name", "cache_creation_date"]
PROC_KEY = ["database_name", "schema_name", "procedure_name"]
PEAK_HOURS = (7, 18)  # first and last hour, both counted
TASK_ROWS = 200_000  # snapshot rows that one task groups; each takes up to 1 KB there


def tasks_for(procedure_snapshots: DataFrame) -> int:
    """Tasks to deal the snapshot rows to, so that a task's memory stays the same however many there are.

    Partitions merged by their compressed size would hold millions of rows, since
    counters of successive polls compress well.
    """
    return max(procedure_snapshots.sparkSession.sparkContext.defaultParallelism, -(-procedure_snapshots.count() // TASK_ROWS))


def resolve_procedures(procedure_snapshots: DataFrame, catalog_objects: DataFrame,
                       catalog_schemas: DataFrame) -> DataFrame:
    """Name each distinct snapshot row of a T-SQL procedure (type P).

    Copies of a row count once; rows whose (object_id, database_name) is not in
    the catalog, and CLR procedures, drop.  Counters pass unchanged.
    """
    # One shuffle by (server, database, poll) serves both the copy removal here and the
    # per-poll roll-up after it: both group on keys that contain these three columns.
    # The contains test is a looser form of the exact one that the scan can evaluate itself.
    rows = (procedure_snapshots.filter(F.col("type").contains("P") & (F.trim("type") == "P"))
            .repartition(tasks_for(procedure_snapshots), "server_name", "database_name", "poll_ts")
            .dropDuplicates(SNAPSHOT_KEY))
    # Objects and schemas are joined one after the other: each is small by its own size, while
    # the size of their join is only guessed, and a wrong guess shuffles all snapshot rows again.
    objects = catalog_objects.select("object_id", "database_name", "schema_id", F.col("name").alias("procedure_name"))
    return (rows.join(objects, ["object_id", "database_name"], "inner")
            .join(schemas(catalog_schemas), ["database_name", "schema_id"], "left")
            .select("poll_ts", "server_name", "database_name", "schema_name", "procedure_name",
                    "plan_id", "cached_time", "last_execution_time", *COUNTERS))


def peak_flag(ts, peak_hours: tuple[int, int] = PEAK_HOURS):
    """True when the hour of ``ts`` lies in ``peak_hours``; false for a null time."""
    return F.coalesce(F.hour(ts).between(*peak_hours), F.lit(False))


def procedure_rollup(resolved: DataFrame, peak_hours: tuple[int, int] = PEAK_HOURS) -> DataFrame:
    """Per poll and procedure, across its plans: latest times, summed counters, peak flag.

    Resolved rows are one per plan and poll, so counting rows counts distinct plans.
    """
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in COUNTERS]
    return (resolved.groupBy("server_name", "database_name", "poll_ts", "schema_name", "procedure_name")
            .agg(F.max("cached_time").alias("cache_creation_date"),
                 F.max("last_execution_time").alias("last_execution_date"),
                 F.count(F.lit(1)).alias("plans"), *sums)
            .withColumn("peak", peak_flag(F.col("last_execution_date"), peak_hours))
            .select("server_name", "database_name", "poll_ts", "schema_name", "procedure_name",
                    "cache_creation_date", "last_execution_date", "plans", "peak", *COUNTERS))


def replay_procedure_stats(rollup: DataFrame) -> DataFrame:
    """The epoch table that upserting every poll's roll-up in poll order leaves.

    Counters and last execution come from the epoch's latest poll; the peak
    flag is sticky (true if any poll had it).  Late polls change nothing
    because the latest poll is chosen by ``poll_ts``, not arrival.
    """
    return _latest_counters(rollup, F.bool_or("peak").alias("ran_on_peak"))


def _latest_counters(rollup: DataFrame, peak: Column) -> DataFrame:
    # One max_by per column keeps every aggregation buffer fixed-width, so the
    # aggregate stays a hash aggregate with a map-side partial step.
    latest = [F.max_by(c, "poll_ts").alias(c) for c in ["last_execution_date", *COUNTERS]]
    found = rollup.groupBy(*EPOCH_KEY).agg(peak.alias("ran_on_peak"), F.max("poll_ts").alias("poll_ts"), *latest)
    return found.select(*EPOCH_KEY, "ran_on_peak", "last_execution_date", "poll_ts", *COUNTERS)


def replay_peak_windows(rollup: DataFrame, windows: dict[str, tuple[int, int]]) -> DataFrame:
    """As ``replay_procedure_stats``, but ``ran_on_peak`` is a struct with one flag per window of peak hours."""
    flags = [F.bool_or(peak_flag(F.col("last_execution_date"), hours)).alias(name) for name, hours in windows.items()]
    return _latest_counters(rollup, F.struct(*flags))


def stored_stats(replayed: DataFrame, always_peak: bool = False) -> DataFrame:
    """The stored procedure_stats shape: DECIMAL(18,0) counters, poll time kept."""
    peak = F.lit(True) if always_peak else F.col("ran_on_peak")
    return replayed.select(*PROC_KEY, "cache_creation_date", peak.alias("ran_on_peak"),
                           *[F.col(c).cast("decimal(18,0)").alias(c) for c in COUNTERS],
                           "last_execution_date", "poll_ts")


def _candidate_names(candidates: DataFrame) -> DataFrame:
    return candidates.select(F.col("database_name").alias("c_db"), norm("schema_name").alias("c_schema"),
                             norm("procedure_name").alias("c_proc")).distinct()


def restrict_to_candidates(frame: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows whose (database, schema, procedure) is a candidate, names compared normalized."""
    keys = _candidate_names(candidates)
    cond = ((frame["database_name"] == keys["c_db"]) & (norm(frame["schema_name"]) == keys["c_schema"])
            & (norm(frame["procedure_name"]) == keys["c_proc"]))
    return frame.join(keys, cond, "left_semi")


def candidate_snapshots(procedure_snapshots: DataFrame, catalog_objects: DataFrame, catalog_schemas: DataFrame,
                        candidates: DataFrame) -> DataFrame:
    """Snapshot rows of the candidates, picked by object id so that the others are never shuffled."""
    keys, names = _candidate_names(candidates), schemas(catalog_schemas)
    listed = keys.join(names, (keys["c_db"] == names["database_name"]) & (keys["c_schema"] == norm(names["schema_name"]))).select(
        "c_db", "schema_id", "c_proc")
    # Semi joins keep the size estimate of the catalog, so Spark broadcasts it whenever it is small.
    chosen = catalog_objects.join(listed, (catalog_objects["database_name"] == listed["c_db"])
                                  & (catalog_objects["schema_id"] == listed["schema_id"])
                                  & (norm(catalog_objects["name"]) == listed["c_proc"]), "left_semi")
    return procedure_snapshots.join(chosen.select("object_id", "database_name"), ["object_id", "database_name"], "left_semi")


def epoch_minutes(start, end):
    """Whole minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:00 is 1)."""
    minute = lambda ts: F.timestamp_diff("DAY", F.lit("1970-01-01").cast("timestamp_ntz"), ts.cast("date").cast(
        "timestamp_ntz")) * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minute(end) - minute(start)


def eligible_epochs(replayed: DataFrame) -> DataFrame:
    """Epochs that ran at peak, with every counter positive and at least one minute boundary."""
    minutes = epoch_minutes(F.col("cache_creation_date"), F.col("last_execution_date"))
    positive = F.lit(True)
    for c in COUNTERS:
        positive = positive & (F.col(c) > 0)
    return (replayed.withColumn("minutes", minutes.cast("long"))
            .filter(F.col("ran_on_peak") & positive & (F.col("minutes") > 0))
            .select(*EPOCH_KEY, "minutes", *[F.col(c).cast("long").alias(c) for c in COUNTERS]))


def peak_epochs(replayed: DataFrame, scope: str = "procedure") -> DataFrame:
    """Epochs kept by the peak test.

    ``scope='epoch'`` keeps epochs that ran at peak; ``scope='procedure'`` keeps
    every epoch of a procedure that ran at peak at least once.
    """
    if scope == "epoch":
        kept = replayed.filter("ran_on_peak")
    else:
        ever = F.bool_or("ran_on_peak").over(Window.partitionBy(*PROC_KEY))
        kept = replayed.dropna(subset=PROC_KEY).withColumn("_ever", ever).filter("_ever")
    return kept.select(*EPOCH_KEY, "ran_on_peak", F.lit(scope).alias("scope"))


def procedure_totals(eligible: DataFrame) -> DataFrame:
    """Per procedure: epochs, minutes and the four counters summed over eligible epochs."""
    return (eligible.groupBy(*PROC_KEY)
            .agg(F.count(F.lit(1)).alias("epochs"), F.sum("minutes").cast("long").alias("minutes"),
                 *[F.sum(c).cast("long").alias(c) for c in COUNTERS]))


def interval_activity(resolved: DataFrame, tasks: int) -> DataFrame:
    """Per procedure and poll, the work done since the previous poll.

    Each plan's counters are differenced against its own previous poll
    (floored at 0; a plan's first poll gives the counter itself) and summed
    over the procedure's plans.  The window runs per plan, whose size is its
    number of polls, so no key can gather a large share of the rows.  Both steps
    deal the rows to ``tasks`` tasks (see ``tasks_for``).
    """
    plan = Window.partitionBy("server_name", "database_name", "plan_id").orderBy("poll_ts")
    filled = resolved.select("server_name", "database_name", "schema_name", "procedure_name", "plan_id", "poll_ts",
                             *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COUNTERS]).repartition(
        tasks, "server_name", "database_name", "plan_id")
    first = F.lag("poll_ts").over(plan).isNull()
    deltas = [F.when(first, F.col(c)).otherwise(F.greatest(F.col(c) - F.lag(c).over(plan), F.lit(0))).alias(c)
              for c in COUNTERS]
    per_plan = filled.select("server_name", "database_name", "schema_name", "procedure_name", "poll_ts",
                             first.alias("is_new"), *deltas)
    return (per_plan.repartition(tasks, "server_name", "database_name", "poll_ts").groupBy("server_name", "database_name", "schema_name", "procedure_name", "poll_ts")
            .agg(F.sum(F.col("is_new").cast("long")).alias("new_plans"),
                 F.sum("execution_count").cast("long").alias("executions"),
                 F.sum("total_physical_reads").cast("long").alias("physical_reads"),
                 F.sum("total_worker_time").cast("long").alias("worker_time"),
                 F.sum("total_elapsed_time").cast("long").alias("elapsed_time")))


def hourly_load(activity: DataFrame) -> DataFrame:
    """Interval activity summed per procedure and wall-clock hour."""
    return (activity.withColumn("hour", hour_start("poll_ts"))
            .groupBy(*PROC_KEY, "hour")
            .agg(F.count(F.lit(1)).alias("polls"),
                 *[F.sum(c).cast("long").alias(c) for c in
                   ["executions", "physical_reads", "worker_time", "elapsed_time"]]))


def top_procedures_by_cpu(activity: DataFrame, top: int = 5) -> DataFrame:
    """Per server, the ``top`` procedures by CPU over the whole activity series.

    Ranking runs after the per-procedure aggregation, so each server's window
    holds one row per procedure, not per poll.
    """
    cpu = (activity.groupBy("server_name", *PROC_KEY)
           .agg(F.sum("worker_time").cast("long").alias("worker_time")))
    w = Window.partitionBy("server_name").orderBy(F.desc("worker_time"), *PROC_KEY)
    return (cpu.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("server_name", F.col("rank").cast("int"), *PROC_KEY, "worker_time"))


def plan_churn(resolved: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per procedure: distinct plans, cache epochs, most plans at one poll, first and last poll."""
    plans = resolved.groupBy(*PROC_KEY).agg(F.count_distinct("plan_id").alias("plans"))
    epochs = (rollup.groupBy(*PROC_KEY)
              .agg(F.count_distinct("cache_creation_date").alias("epochs"),
                   F.max("plans").cast("long").alias("max_plans_at_once"),
                   F.min("poll_ts").alias("first_seen"), F.max("poll_ts").alias("last_seen")))
    return plans.join(epochs, PROC_KEY, "inner").select(
        *PROC_KEY, "plans", "epochs", "max_plans_at_once", "first_seen", "last_seen")


def new_epochs(rollup: DataFrame) -> DataFrame:
    """Epochs of each server's last poll that the epochs of its earlier polls do not hold."""
    seen = rollup.groupBy("server_name", *EPOCH_KEY).agg(F.min("poll_ts").alias("first"), F.max("poll_ts").alias("last"))
    last_poll = F.max("last").over(Window.partitionBy("server_name"))
    epochs = seen.withColumn("last_poll", last_poll).groupBy(*EPOCH_KEY).agg(
        F.bool_or(F.col("last") == F.col("last_poll")).alias("current"),
        F.bool_or(F.col("first") < F.col("last_poll")).alias("stored"))
    # A stored epoch is found by its full key, which a missing name never matches.
    nameless = F.col("schema_name").isNull() | F.col("procedure_name").isNull()
    return epochs.filter(F.col("current") & (~F.col("stored") | nameless)).select(*EPOCH_KEY)


def cpu_regressions(replayed: DataFrame, factor: float = 2.0) -> DataFrame:
    """Procedures whose latest cache epoch costs ``factor`` times more CPU per call than their earlier epochs.

    One aggregation per procedure: the latest epoch's counters (by cache time)
    and the sums over all epochs, from which the earlier epochs' pooled CPU per
    call follows.  Epochs without executions are left out.
    """
    epochs = replayed.filter(F.col("execution_count") > 0)
    per_proc = epochs.groupBy(*PROC_KEY).agg(
        F.count(F.lit(1)).alias("epochs"),
        F.max("cache_creation_date").alias("latest_epoch"),
        F.max_by("total_worker_time", "cache_creation_date").alias("latest_worker"),
        F.max_by("execution_count", "cache_creation_date").alias("latest_calls"),
        F.sum("total_worker_time").alias("all_worker"), F.sum("execution_count").alias("all_calls"))
    latest = F.col("latest_worker").cast("double") / F.col("latest_calls").cast("double")
    earlier = ((F.col("all_worker") - F.col("latest_worker")).cast("double")
               / (F.col("all_calls") - F.col("latest_calls")).cast("double"))
    return (per_proc.filter(F.col("epochs") > 1)
            .select(*PROC_KEY, "latest_epoch", latest.alias("latest_cpu_per_call"),
                    earlier.alias("earlier_cpu_per_call"))
            .filter((F.col("earlier_cpu_per_call") > 0)
                    & (F.col("latest_cpu_per_call") >= F.col("earlier_cpu_per_call") * factor))
            .withColumn("ratio", F.col("latest_cpu_per_call") / F.col("earlier_cpu_per_call")))
