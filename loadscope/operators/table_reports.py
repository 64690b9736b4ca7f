"""Table size reports and index-usage health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.names import obj_type
from loadscope.operators.catalog import schemas, user_tables
from loadscope.operators.running import running_total
from loadscope.operators.usage import INDEX_KEY, distinct_usage


def _base_partitions(catalog_partitions: DataFrame) -> DataFrame:
    """Partitions of each heap or clustered index (index 0 or 1)."""
    return catalog_partitions.dropDuplicates(["partition_id"]).filter(F.col("index_id").isin(0, 1))


def table_sizes(catalog_partitions: DataFrame, catalog_objects: DataFrame, catalog_schemas: DataFrame) -> DataFrame:
    """Every user table: rows and partitions of its heap or clustered index, and its nonclustered index count."""
    base = (_base_partitions(catalog_partitions).groupBy("object_id")
            .agg(F.sum("rows").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("partitions")))
    nonclustered = (catalog_partitions.filter(F.col("index_id") > 1).groupBy("object_id")
                    .agg(F.count_distinct("index_id").alias("indexes")))
    tables = (catalog_objects.filter(obj_type("type") == "U")
              .join(schemas(catalog_schemas), ["database_name", "schema_id"], "left"))
    return (tables.join(base, "object_id", "left").join(nonclustered, "object_id", "left")
            .select("database_name", "schema_name", F.col("name").alias("table_name"), "object_id",
                    F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
                    F.coalesce("partitions", F.lit(0)).cast("long").alias("partitions"),
                    F.coalesce("indexes", F.lit(0)).cast("long").alias("indexes")))


def row_count_report(catalog_partitions: DataFrame, catalog_objects: DataFrame, catalog_schemas: DataFrame,
                     tracked: DataFrame) -> DataFrame:
    """Tracked tables by size: rows of the heap or clustered index, smallest first.

    A name listed twice counts once (semi join).  Ranks run over the whole report, whose
    order is split over tasks.
    """
    keys = tracked.select("database_name", F.col("table_norm"))
    tables = (user_tables(catalog_objects).withColumnRenamed("table_database", "database_name")
              .join(keys, ["database_name", "table_norm"], "left_semi")
              .join(schemas(catalog_schemas), ["database_name", "schema_id"], "left"))
    sizes = _base_partitions(catalog_partitions).groupBy("object_id").agg(F.sum("rows").cast("long").alias("total_rows"))
    report = (tables.join(sizes, "object_id", "inner")
              .select("database_name", "schema_name", F.col("table_name_cat").alias("table_name"), "total_rows"))
    before = running_total(report.withColumn("one", F.lit(1)), ["total_rows", "schema_name", "table_name", "database_name"],
                           "one", "before")
    return before.select(*report.columns, (F.col("before") + 1).alias("rank"))


def unused_indexes(resolved_usage: DataFrame) -> DataFrame:
    """Indexes written during the week but never read at any poll (heaps included)."""
    reads = F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")
    return (resolved_usage.groupBy(*INDEX_KEY, "table_name_cat")
            .agg(F.max(reads).alias("max_reads"), F.max("user_updates").alias("max_updates"))
            .filter((F.col("max_reads") == 0) & (F.col("max_updates") > 0))
            .select("database_name", "object_id", F.col("table_name_cat").alias("table_name"),
                    "index_id", F.col("max_updates").cast("long")))


COUNTERS = ["user_seeks", "user_scans", "user_lookups", "user_updates"]


def index_rises(usage: DataFrame, polls: DataFrame) -> DataFrame:
    """Per server and index, how much each usage counter rose over all polls.

    A counter rises by its value less that at the server's previous poll.  Where the
    index had no row at that poll, or any of its counters is lower now, the server
    restarted in between: then all of them rise by their whole value.  The window runs
    per index, over its polls.
    """
    rows = distinct_usage(usage).join(polls, ["server_name", "poll_ts"])
    index = Window.partitionBy("server_name", *INDEX_KEY).orderBy("poll_ts")
    held = F.coalesce(F.lag("poll_ts").over(index) == F.col("prev_poll"), F.lit(False))
    for c in COUNTERS:
        held = held & (F.col(c) >= F.lag(c).over(index))
    rises = [(F.col(c) - F.when(held, F.lag(c).over(index)).otherwise(0)).alias(c) for c in COUNTERS]
    return rows.select("server_name", *INDEX_KEY, *rises).groupBy("server_name", *INDEX_KEY).agg(
        *[F.sum(c).alias(c) for c in COUNTERS])


def write_heavy_indexes(rises: DataFrame, catalog_indexes: DataFrame, catalog_objects: DataFrame, factor: int = 10) -> DataFrame:
    """Indexes and heaps of user tables with more than ``factor`` times as many writes as reads.

    Within a table the index with the largest surplus of writes comes first.
    """
    reads = F.sum(F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")).cast("long")
    totals = rises.groupBy(*INDEX_KEY).agg(reads.alias("reads"), F.sum("user_updates").cast("long").alias("writes"))
    indexes = catalog_indexes.dropDuplicates(["object_id", "index_id"]).select(
        "object_id", "index_id", F.col("name").alias("index_name"), F.col("type_desc").alias("index_type"), "used_pages")
    tables = user_tables(catalog_objects).select("object_id", F.col("table_database").alias("database_name"),
                                                 F.col("table_name_cat").alias("table_name"))
    heavy = totals.where(F.col("writes") > factor * F.col("reads"))
    table = Window.partitionBy("object_id").orderBy((F.col("reads") - F.col("writes")), "index_id")
    return (heavy.join(tables, ["object_id", "database_name"]).join(indexes, ["object_id", "index_id"])
            .select("database_name", "object_id", "table_name", "index_id", "index_name", "index_type", "used_pages",
                    "reads", "writes", F.row_number().over(table).alias("rank")))


def server_restarts(usage: DataFrame) -> DataFrame:
    """Polls at which indexes present at the server's previous poll vanished or fell.

    Each row is matched with the same index at the server's next poll by an
    equi-join on (server, next poll, index), so the work is linear in rows.
    """
    rows = distinct_usage(usage)
    polls = rows.select("server_name", "poll_ts").distinct()
    w = Window.partitionBy("server_name").orderBy("poll_ts")
    next_poll = polls.withColumn("next_poll", F.lead("poll_ts").over(w)).filter(F.col("next_poll").isNotNull())
    before = (rows.join(next_poll, ["server_name", "poll_ts"], "inner")
              .select("server_name", F.col("next_poll").alias("poll_ts"), *INDEX_KEY[:1], "object_id", "index_id",
                      *[F.col(c).alias("p_" + c) for c in ["user_seeks", "user_scans", "user_lookups", "user_updates"]]))
    now = rows.select("server_name", "poll_ts", "database_name", "object_id", "index_id",
                      "user_seeks", "user_scans", "user_lookups", "user_updates")
    paired = before.join(now, ["server_name", "poll_ts", "database_name", "object_id", "index_id"], "left")
    fell = F.lit(False)
    for c in ["user_seeks", "user_scans", "user_lookups", "user_updates"]:
        fell = fell | F.coalesce(F.col(c) < F.col("p_" + c), F.lit(False))
    reset = F.col("user_seeks").isNull() | fell
    return (paired.groupBy("server_name", "poll_ts")
            .agg(F.sum(reset.cast("long")).alias("reset_indexes"), F.count(F.lit(1)).alias("indexes_before"))
            .filter(F.col("reset_indexes") > 0))


def catalog_gaps(procedure_snapshots: DataFrame, usage: DataFrame, object_dependencies: DataFrame,
                 catalog_objects: DataFrame) -> DataFrame:
    """Per feed and database, ids the feed refers to that the catalog does not hold in that database."""
    known = catalog_objects.select("object_id", "database_name")
    deps = (object_dependencies.join(known, "object_id", "inner")
            .select(F.col("referenced_major_id").alias("object_id"), "database_name"))
    feeds = [("procedure_snapshots", procedure_snapshots.select("object_id", "database_name")),
             ("index_usage_snapshots", usage.select("object_id", "database_name")),
             ("object_dependencies", deps)]
    out = None
    for feed, ids in feeds:
        missing = (ids.join(known, ["object_id", "database_name"], "left_anti")
                   .groupBy("database_name")
                   .agg(F.count_distinct("object_id").alias("missing_ids"), F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(feed).alias("feed"), "database_name", "missing_ids", "rows"))
        out = missing if out is None else out.unionByName(missing)
    return out
