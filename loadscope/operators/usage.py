"""Index usage snapshots: tracked-table read and write activity.

Index usage counters are cumulative since the server's last restart.  Per
poll, a table's total sums the counters of its recently used indexes (an index
counts when its last seek, or last update, falls at or after the server's
previous poll).  The stored delta is the increase over the largest earlier
total of the table, so after a restart nothing is stored until the old maximum
is passed.  Totals 100, 130, 130, 20, 90, 150 store 100, 30 and 20.

Tables are matched by database and normalized name, across schemas.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadscope.functions.names import norm
from loadscope.operators.catalog import user_tables

USAGE_KEY = ["database_name", "object_id", "index_id", "poll_ts", "server_name"]
INDEX_KEY = ["database_name", "object_id", "index_id"]
TOTALS_KEY = ["server_name", "database_name", "table_name", "poll_ts"]
HISTORY_COLUMNS = ["server_name", "database_name", "table_name", "action", "poll_ts",
                   "last_action_time", "total", "delta"]
HISTORY_SCHEMA = T.StructType([
    T.StructField("server_name", T.StringType()), T.StructField("database_name", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("poll_ts", T.TimestampNTZType()), T.StructField("last_action_time", T.TimestampNTZType()),
    T.StructField("total", T.LongType()), T.StructField("delta", T.LongType())])


def distinct_usage(usage: DataFrame) -> DataFrame:
    """Usage rows with copies removed (copies are equal on the usage key)."""
    # Partitioned by (server, database, poll): the per-poll table totals group on keys
    # containing these columns, so no second shuffle is needed before them.
    return usage.repartition("server_name", "database_name", "poll_ts").dropDuplicates(USAGE_KEY)


def server_polls(usage: DataFrame) -> DataFrame:
    """Each server's polls with the previous poll time (null at its first poll).

    The window runs per server over distinct poll times only.
    """
    polls = usage.select("server_name", "poll_ts").distinct()
    w = Window.partitionBy("server_name").orderBy("poll_ts")
    return polls.withColumn("prev_poll", F.lag("poll_ts").over(w))


def resolve_indexes(usage: DataFrame, catalog_partitions: DataFrame, catalog_objects: DataFrame) -> DataFrame:
    """Usage rows of indexes that have a partition entry and belong to a user table.

    Adds ``table_name`` (normalized) and ``table_name_cat`` (catalog spelling).
    A partitioned index has several partition rows; the semi join counts it once.
    """
    parts = catalog_partitions.select("object_id", "index_id")
    tables = user_tables(catalog_objects).select("object_id", "table_norm", "table_name_cat")
    return (usage.join(parts, ["object_id", "index_id"], "left_semi")
            .join(tables, "object_id", "inner")
            .withColumnRenamed("table_norm", "table_name"))


def restrict_to_tables(resolved: DataFrame, table_set: DataFrame) -> DataFrame:
    """Rows whose (database_name, table_name) is in a set of normalized table names."""
    keys = table_set.select("database_name", F.col("table_norm").alias("table_name")).distinct()
    return resolved.join(keys, ["database_name", "table_name"], "left_semi")


def _since(ts, prev):
    """True when ``ts`` is at or after ``prev``; at a first poll (no prev) any time counts."""
    return F.coalesce(F.when(prev.isNull(), ts.isNotNull()).otherwise(ts >= prev), F.lit(False))


def mark_activity(rows: DataFrame, polls: DataFrame, look_back: str | None = None) -> DataFrame:
    """Adds the server's previous poll and whether a seek or an update happened since it.

    With ``look_back`` (an interval such as ``"5 seconds"``) the cutoff is the
    poll time minus that interval instead of the previous poll, as a poller
    with a fixed look-back window computes it.
    """
    if look_back is not None:
        polls = polls.withColumn("prev_poll", F.col("poll_ts") - F.expr(f"INTERVAL {look_back}"))
    return (rows.join(polls, ["server_name", "poll_ts"], "inner")
            .withColumn("seek_active", _since(F.col("last_user_seek"), F.col("prev_poll")))
            .withColumn("update_active", _since(F.col("last_user_update"), F.col("prev_poll"))))


def read_totals(active: DataFrame) -> DataFrame:
    """Per poll and table: reads (seeks + scans + lookups) of recently sought indexes."""
    reads = (F.coalesce(F.col("user_seeks"), F.lit(0)) + F.coalesce(F.col("user_scans"), F.lit(0))
             + F.coalesce(F.col("user_lookups"), F.lit(0)))
    return (active.filter("seek_active").groupBy(*TOTALS_KEY)
            .agg(F.max("last_user_seek").alias("last_action_time"), F.sum(reads).cast("long").alias("total")))


def write_totals(active: DataFrame, require_updates: bool = False, gate: str = "update") -> DataFrame:
    """Per poll and table: updates of recently updated indexes.

    ``require_updates`` also drops index rows with no updates at all, as the
    dependent-table tracker does.  ``gate`` names the access that must be recent for
    an index to count: ``update`` or ``seek``.
    """
    rows = active.filter({"update": "update_active", "seek": "seek_active"}[gate])
    if require_updates:
        rows = rows.filter(F.col("user_updates") > 0)
    return (rows.groupBy(*TOTALS_KEY)
            .agg(F.max("last_user_update").alias("last_action_time"),
                 F.sum(F.coalesce(F.col("user_updates"), F.lit(0))).cast("long").alias("total")))


def counter_deltas(totals: DataFrame, action: str) -> DataFrame:
    """Replay of the poller's stored deltas: total minus the running maximum of earlier totals.

    Runs per (database, table) over one row per poll, so the window is bounded
    by the number of polls, not by rows.
    """
    w = (Window.partitionBy("database_name", "table_name").orderBy("poll_ts")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.coalesce(F.max("total").over(w), F.lit(0))
    return (totals.withColumn("delta", (F.col("total") - prior).cast("long"))
            .filter(F.col("delta") > 0)
            .select("server_name", "database_name", "table_name", F.lit(action).alias("action"),
                    "poll_ts", "last_action_time", "total", "delta"))


def with_history_id(history: DataFrame) -> DataFrame:
    """Adds a 64-bit id that depends only on the natural key (server, database, table, action, poll)."""
    key_id = F.xxhash64("server_name", "database_name", "table_name", "action", "poll_ts")
    return history.select(key_id.alias("id"), *HISTORY_COLUMNS)


_READINGS = "array<struct<time:timestamp_ntz,total:bigint>>"
_STORED = "array<struct<poll_ts:timestamp_ntz,last_action_time:timestamp_ntz,total:bigint,delta:bigint>>"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _store_poll(state: Column, poll: Column) -> Column:
    """One poll's step: its increase over the prior reading, stored if positive.

    A server's cutoffs only move forward.  So of the stored readings older than one,
    only the latest (``prior``) can matter again; the few others wait in ``newer``.
    """
    older = F.filter(state["newer"], lambda r: r["time"] < poll["prev_poll"])
    newer = F.filter(state["newer"], lambda r: F.coalesce(r["time"] >= poll["prev_poll"], F.lit(True)))
    reading = F.struct(poll["last_action_time"].alias("time"), poll["total"].alias("total"))

    def step(prior: Column) -> Column:
        delta = poll["total"] - F.coalesce(prior["total"], F.lit(0))
        row = F.struct(poll["poll_ts"], poll["last_action_time"], poll["total"], delta.alias("delta"))
        kept = lambda one, kind: F.when(delta > 0, F.array(one)).otherwise(F.array()).cast(kind)
        timed = F.filter(kept(reading, _READINGS), lambda r: r["time"].isNotNull())
        return F.struct(prior.alias("prior"), F.concat(newer, timed).alias("newer"),
                        F.concat(state["stored"], kept(row, _STORED)).alias("stored"))

    # Structs compare by time, then by total; a missing time is the smallest.
    return _named(F.array_max(F.concat(F.array(state["prior"]), older)), step)


def deltas_per_poll(totals: DataFrame, polls: DataFrame) -> DataFrame:
    """Deltas computed poll by poll with an as-of lookup against the rows stored so far.

    The prior reading of a server's table is its stored row with the greatest action
    time strictly before the server's previous poll (ties: the greatest total); a row
    without a time never is.  The increase over it, or the whole total without one, is
    stored if positive.  As action times can go backwards, the prior reading is not
    always the largest earlier one.

    Each table's polls are folded in order, day by day, so what is copied while rows are
    added never exceeds a day's rows.
    """
    table = ["server_name", "database_name", "table_name"]
    poll = F.struct("poll_ts", "prev_poll", "last_action_time", F.col("total").cast("long").alias("total"))
    days = (totals.join(polls, ["server_name", "poll_ts"]).groupBy(*table, F.to_date("poll_ts").alias("day"))
            .agg(F.sort_array(F.collect_list(poll)).alias("polls")))
    per_table = days.groupBy(*table).agg(F.sort_array(F.collect_list(F.struct("day", "polls"))).alias("days"))
    nothing = F.struct(F.lit(None).cast("struct<time:timestamp_ntz,total:bigint>").alias("prior"),
                       F.array().cast(_READINGS).alias("newer"), F.array().cast(_STORED).alias("stored"))
    start = F.struct(nothing.alias("state"), F.array().cast(f"array<{_STORED}>").alias("days"))

    def fold_day(done: Column, day: Column) -> Column:
        opening = F.struct(done["state"]["prior"], done["state"]["newer"], F.array().cast(_STORED).alias("stored"))
        return _named(F.aggregate(day["polls"], opening, _store_poll), lambda state: F.struct(
            state.alias("state"), F.concat(done["days"], F.array(state["stored"])).alias("days")))

    stored = F.aggregate("days", start, fold_day, lambda done: F.flatten(done["days"]))
    return per_table.select(*table, F.inline(stored))


def prior_readings(history: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """As-of lookup: each table's stored reading with the latest action time strictly before its cutoff.

    ``history`` holds stored rows (database_name, table_name, last_action_time,
    total); ``cutoffs`` holds (database_name, table_name, cutoff).  Among rows
    tied on the latest time the largest total wins.  One row per table that
    has such a reading.
    """
    older = (history.join(cutoffs, ["database_name", "table_name"])
             .filter(F.col("last_action_time") < F.col("cutoff")))
    latest = older.groupBy("database_name", "table_name").agg(F.max("last_action_time").alias("prior_time"))
    return (older.join(latest, ["database_name", "table_name"])
            .filter(F.col("last_action_time") == F.col("prior_time"))
            .groupBy("database_name", "table_name").agg(F.max("total").alias("prior_total")))


def poll_deltas(totals: DataFrame, prior: DataFrame, action: str) -> DataFrame:
    """One poll's rows to store: total minus the prior reading (0 if none), kept when positive."""
    return (totals.join(prior, ["database_name", "table_name"], "left")
            .withColumn("delta", (F.col("total") - F.coalesce("prior_total", F.lit(0))).cast("long"))
            .filter(F.col("delta") > 0)
            .select("server_name", "database_name", "table_name", F.lit(action).alias("action"), "poll_ts",
                    "last_action_time", "total", "delta")
            .distinct())


def poll_step(history: DataFrame, poll_totals: DataFrame, prev_poll, action: str) -> DataFrame:
    """The live poller's step for one poll: rows to append to the stored history.

    ``prev_poll`` is the server's previous poll time (the look-back cutoff), or
    None at the first poll, when every stored reading is older.
    """
    cutoff = F.lit(prev_poll).cast("timestamp_ntz") if prev_poll is not None else F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    cutoffs = poll_totals.select("database_name", "table_name").distinct().withColumn("cutoff", cutoff)
    return poll_deltas(poll_totals, prior_readings(history, cutoffs), action)
