"""Jobs over procedure sources and feed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.functions.names import norm
from loadscope.operators.catalog import PROCEDURE_TYPES, procedures, user_tables
from loadscope.sources import procedure_sources as PS
from loadscope.sources import stored
from loadscope.sources import telemetry
from loadscope.sources.tables import Tables


def read_procedure_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per source file with its name parts and line count."""
    return PS.source_files(Tables(spark, tables_dir).procedure_sources).drop("text")


def flag_dml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: data-changing line found, and report-procedure exclusion."""
    return PS.flag_dml(Tables(spark, tables_dir).procedure_sources)


def non_dml_procedures(spark: SparkSession, tables_dir: str, list_path: str | None = None) -> DataFrame:
    """Read-only, non-report procedure files; with ``list_path``, their base names replace that text list."""
    result = PS.non_dml_procedures(Tables(spark, tables_dir).procedure_sources)
    if list_path:
        stored.write_text_list(result, "base_name", list_path)
    return result


def procedure_files(t: Tables, types: tuple[str, ...] = PROCEDURE_TYPES) -> DataFrame:
    """Source files with the catalog procedure that each belongs to, by the database folder and file name."""
    files = PS.source_files(t.procedure_sources).select(
        "path", F.split_part("path", F.lit("/"), F.lit(2)).alias("database_name"),
        norm("schema_name").alias("s_norm"), norm("procedure_name").alias("p_norm"))
    procs = procedures(t.catalog_objects, t.catalog_schemas, types).select(
        "object_id", "database_name", "schema_name", "procedure_name",
        norm("schema_name").alias("s_norm"), norm("procedure_name").alias("p_norm"))
    return files.join(procs, ["database_name", "s_norm", "p_norm"], "inner")


def source_dependency_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedures whose source screen and dependency export disagree about writing data."""
    t = Tables(spark, tables_dir)
    matched = procedure_files(t)
    flags = PS.flag_dml(t.procedure_sources).select("path", "has_dml")
    updated = (t.object_dependencies.filter(F.col("is_updated")).select("object_id").distinct()
               .withColumn("has_updated_dependency", F.lit(True)))
    joined = (matched.join(flags, "path").join(updated, "object_id", "left")
              .withColumn("has_updated_dependency", F.coalesce("has_updated_dependency", F.lit(False))))
    return (joined.filter(F.col("has_dml") != F.col("has_updated_dependency"))
            .select("path", "database_name", "schema_name", "procedure_name", "has_dml", "has_updated_dependency"))


def undeclared_table_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables that a procedure's source uses but the dependency export doesn't list for it."""
    t = Tables(spark, tables_dir)
    tables = user_tables(t.catalog_objects).select(F.col("table_database").alias("database_name"),
                                                   F.col("table_norm").alias("table_name"), F.col("object_id").alias("table_id"))
    uses = (procedure_files(t, ("P",)).join(PS.named_tables(t.procedure_sources), "path")
            .join(tables.select("database_name", "table_name").distinct(), ["database_name", "table_name"], "left_semi")
            .groupBy("object_id", "database_name", "schema_name", "procedure_name", "table_name").agg(F.sum("uses").alias("uses")))
    declared = t.object_dependencies.select("object_id", F.col("referenced_major_id").alias("table_id")).join(
        tables, "table_id").select("object_id", "database_name", "table_name")
    return uses.join(declared, ["object_id", "database_name", "table_name"], "left_anti").select(
        "object_id", "database_name", "schema_name", "procedure_name", "table_name", "uses")


def screen_files(files: DataFrame, list_path: str | None = None) -> DataFrame:
    """Screen source files given as bytes, ``files(path, content)``, for data-changing statements.

    Each file is decoded as its byte order mark says.  With ``list_path``, the base names
    of the files that neither change data nor are report procedures replace that text list.
    """
    texts = files.select("path", PS.encoding_of(F.col("content")).alias("encoding"), PS.decoded(F.col("content")).alias("text"))
    flags = PS.flag_dml(texts, "encoding")
    if list_path:
        stored.write_text_list(PS.non_dml_procedures(texts), "base_name", list_path)
    return flags


def read_telemetry(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validation report of the snapshot feeds; with ``quarantine``, bad rows are set aside."""
    return telemetry.read_telemetry(spark, tables_dir, quarantine)
