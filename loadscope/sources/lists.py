"""Operator-kept text lists: tracked tables, stage-1 candidates and finalists.

``name_lists`` holds one row per list line (``list_name``, ``database_name``,
``line_no``, ``line``).  Procedure lists name ``proc``, ``schema.proc`` or
``db.schema.proc``; only the first two dot parts are used, so a three-part
name gives schema ``db`` and procedure ``schema``, as the loader always did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.names import last_dot_part, norm

STAGE_OF_LIST = {"stage1": 1, "finalists": 3}
DEFAULT_SCHEMA = "dbo"


def read_list_file(spark, path: str, database_name: str, list_name: str) -> DataFrame:
    """A plain text list (one name per line) as ``name_lists`` rows."""
    lines = spark.read.text(path).withColumn("line_no", F.monotonically_increasing_id())
    # Line numbers follow file order; a single small list file is one partition.
    from pyspark.sql import Window
    w = Window.orderBy("line_no")
    return lines.select(
        F.lit(list_name).alias("list_name"), F.lit(database_name).alias("database_name"),
        F.row_number().over(w).cast("int").alias("line_no"), F.col("value").alias("line"))


def list_lines(name_lists: DataFrame, *list_names: str) -> DataFrame:
    """Distinct rows of the named lists (copies of a line count once)."""
    # Rows equal on (list_name, database_name, line_no) are copies; a whole-row distinct removes them.
    return name_lists.filter(F.col("list_name").isin(*list_names)).distinct()


def parse_candidates(name_lists: DataFrame) -> DataFrame:
    """Split each non-blank procedure list line into schema and procedure.

    Lines are trimmed; a line with a dot gives the first two dot parts, a line
    without one gets the ``dbo`` schema.  Brackets are kept.  One row per line.
    """
    lines = list_lines(name_lists, *STAGE_OF_LIST).withColumn("t", F.trim("line")).filter(F.col("t") != "")
    dotted = F.col("t").contains(".")
    return lines.select(
        "list_name", "database_name", "line_no",
        F.when(dotted, F.split_part("t", F.lit("."), F.lit(1))).otherwise(F.lit(DEFAULT_SCHEMA)).alias("schema_name"),
        F.when(dotted, F.split_part("t", F.lit("."), F.lit(2))).otherwise(F.col("t")).alias("procedure_name"))


def stage_keys(name_lists: DataFrame) -> DataFrame:
    """Candidate keys with their stage, one row per list line."""
    stage = F.when(F.col("list_name") == "stage1", 1).otherwise(3)
    return parse_candidates(name_lists).withColumn("stage", stage.cast("int"))


def candidates_from_list(name_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct candidate rows of one stage list, ``objective_weight`` null."""
    stage = STAGE_OF_LIST[list_name]
    return (parse_candidates(name_lists).filter(F.col("list_name") == list_name)
            .select("database_name", "schema_name", "procedure_name")
            .distinct()
            .select("database_name", "schema_name", "procedure_name",
                    F.lit(stage).cast("int").alias("stage"),
                    F.lit(None).cast("int").alias("objective_weight")))


def key_violations(name_lists: DataFrame) -> DataFrame:
    """Keys parsed from the procedure lists that repeat or have a null or empty part.

    One row per repeated key (kind ``repeat``, count of its lines) and per key
    with a missing part (kind ``null``).  No row means the stages can be written.
    """
    keys = stage_keys(name_lists)
    key_cols = ["database_name", "schema_name", "procedure_name", "stage"]
    missing = F.lit(False)
    for c in ["database_name", "schema_name", "procedure_name"]:
        missing = missing | F.col(c).isNull() | (F.col(c) == "")
    counted = keys.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("n"), F.max(missing.cast("int")).alias("has_missing"))
    repeats = counted.filter(F.col("n") > 1).select(*key_cols, F.lit("repeat").alias("kind"), F.col("n").alias("count"))
    nulls = counted.filter(F.col("has_missing") == 1).select(*key_cols, F.lit("null").alias("kind"), F.col("n").alias("count"))
    return repeats.unionByName(nulls)


def finalist_names(name_lists: DataFrame) -> DataFrame:
    """Finalists per database: the part of each line after its last dot, trimmed, distinct."""
    return (list_lines(name_lists, "finalists")
            .select("database_name", last_dot_part("line").alias("procedure_name"))
            .filter(F.col("procedure_name") != "")
            .distinct())


def tracked_tables(name_lists: DataFrame) -> DataFrame:
    """Distinct normalized names of each database's tracked tables (blank lines skipped)."""
    return (list_lines(name_lists, "tracked_tables")
            .select("database_name", norm("line").alias("table_norm"))
            .filter(F.col("table_norm") != "")
            .distinct())


def unknown_list_names(name_lists: DataFrame, catalog_objects: DataFrame, catalog_schemas: DataFrame) -> DataFrame:
    """List lines that name no object of the expected kind in their database.

    Tracked-table lines must name a user table; procedure list lines, split as
    :func:`parse_candidates` splits them, must name a procedure (P or PC) with
    that schema.  Names are compared normalized; blank lines are skipped.
    """
    from loadscope.operators.catalog import procedures, user_tables

    lines = list_lines(name_lists, "tracked_tables", *STAGE_OF_LIST).filter(F.trim("line") != "")
    tables = user_tables(catalog_objects).select(F.col("table_database").alias("database_name"), "table_norm").distinct()
    bad_tables = (lines.filter(F.col("list_name") == "tracked_tables").withColumn("table_norm", norm("line"))
                  .join(tables, ["database_name", "table_norm"], "left_anti")
                  .select("list_name", "database_name", "line_no", "line"))
    procs = (procedures(catalog_objects, catalog_schemas, ("P", "PC"))
             .select("database_name", norm("schema_name").alias("s"), norm("procedure_name").alias("p")).distinct())
    parsed = (parse_candidates(name_lists).select("list_name", "database_name", "line_no",
                                                  norm("schema_name").alias("s"), norm("procedure_name").alias("p")))
    bad_procs = (parsed.join(procs, ["database_name", "s", "p"], "left_anti")
                 .join(lines.select("list_name", "database_name", "line_no", "line"),
                       ["list_name", "database_name", "line_no"])
                 .select("list_name", "database_name", "line_no", "line"))
    return bad_tables.unionByName(bad_procs)
