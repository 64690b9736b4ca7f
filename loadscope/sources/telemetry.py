"""Validated reads of the snapshot feeds.

Each feed is read with its declared schema.  Rows that break the feed's rules
(a required column null, a negative counter, an activity time after the poll)
are marked invalid and can be written to a quarantine with their reason;
copies of an identical row are marked as duplicates after the first, in file
order.  Values are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.session import settle
from loadscope.sources.tables import SCHEMAS, table_path

REQUIRED = {
    "procedure_snapshots": ["poll_ts", "server_name", "database_name", "object_id", "plan_id", "type", "cached_time"],
    "index_usage_snapshots": ["poll_ts", "server_name", "database_name", "object_id", "index_id",
                              "user_seeks", "user_scans", "user_lookups", "user_updates"],
    "perf_counters": ["poll_ts", "server_name", "object_name", "counter_name", "instance_name", "cntr_value", "cntr_type"],
}
COUNTER_COLUMNS = {
    "procedure_snapshots": ["execution_count", "total_physical_reads", "total_worker_time", "total_elapsed_time"],
    "index_usage_snapshots": ["user_seeks", "user_scans", "user_lookups", "user_updates"],
    "perf_counters": ["cntr_value"],
}
TIME_COLUMNS = {
    "procedure_snapshots": ["last_execution_time", "cached_time"],
    "index_usage_snapshots": ["last_user_seek", "last_user_scan", "last_user_lookup", "last_user_update"],
    "perf_counters": [],
}
FEEDS = list(REQUIRED)


def with_file_order(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed with ``row_number`` counting from 1 in file order.

    The position is the file's name order and the row's index inside its
    file; per-file row counts give each file's offset, so no task sees more
    than its own split.
    """
    raw = (spark.read.schema(SCHEMAS[feed]).parquet(path)
           .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx")))
    counts = raw.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (raw.join(offsets.select("_file", "_offset"), "_file")
            .withColumn("row_number", (F.col("_offset") + F.col("_idx") + 1).cast("long"))
            .drop("_file", "_idx", "_offset"))


def reasons(feed: str) -> F.Column:
    """Array of the rules a row breaks (empty when valid)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED[feed]]
    checks += [F.when(F.col(c) < 0, F.lit(f"negative {c}")) for c in COUNTER_COLUMNS[feed]]
    checks += [F.when(F.col(c) > F.col("poll_ts"), F.lit(f"{c} after poll_ts")) for c in TIME_COLUMNS[feed]]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate(rows: DataFrame, feed: str) -> DataFrame:
    """Adds ``reasons``, ``valid`` and ``duplicate`` to rows that carry ``row_number``.

    Copies are found by grouping on every column.  Only the few rows that have any are
    stored with their first position and joined back, so the feed itself stays where it is.
    """
    cols = [f.name for f in SCHEMAS[feed].fields]
    checked = rows.withColumn("reasons", reasons(feed)).withColumn("valid", F.size("reasons") == 0)
    copied = rows.groupBy(*cols).agg(F.min("row_number").alias("_first"), F.count(F.lit(1)).alias("_copies"))
    first = settle(copied.where("_copies > 1"), "copied-rows")
    cond = [checked[c].eqNullSafe(first[c]) for c in cols]
    return (checked.join(first, cond, "left")
            .select(*[checked[c] for c in cols], checked["row_number"], "reasons", "valid",
                    F.coalesce(checked["row_number"] != first["_first"], F.lit(False)).alias("duplicate")))


def read_telemetry(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validation report of the three snapshot feeds: (feed, row_number, valid, duplicate).

    With ``quarantine``, bad rows are appended to ``<quarantine>/<feed>`` with
    their reasons.  Good rows pass on unchanged through :func:`good_rows`.
    """
    out = None
    for feed in FEEDS:
        checked = validate(with_file_order(spark, table_path(tables_dir, feed), feed), feed)
        if quarantine:
            checked.filter(~F.col("valid")).write.mode("append").parquet(f"{quarantine}/{feed}")
        part = checked.select(F.lit(feed).alias("feed"), "row_number", "valid", "duplicate")
        out = part if out is None else out.unionByName(part)
    return out


def good_rows(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The feed's valid rows, values unchanged."""
    rows = spark.read.schema(SCHEMAS[feed]).parquet(table_path(tables_dir, feed))
    return rows.filter(F.size(reasons(feed)) == 0)
