"""Catalog lookups: named objects, tables and procedures.

Catalog exports grow with the square root of the telemetry, so joins against
them are written as plain equi-joins and left to adaptive execution, which
broadcasts a side only once its measured size is under the broadcast threshold
and otherwise keeps a shuffled join (splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.names import norm, obj_type

PROCEDURE_TYPES = ("P", "PC")


def schemas(catalog_schemas: DataFrame) -> DataFrame:
    """Distinct (database_name, schema_id, schema_name)."""
    # Rows equal on (database_name, schema_id) are copies, so a whole-row distinct removes them.
    return (catalog_schemas.select("database_name", "schema_id", F.col("name").alias("schema_name"))
            .distinct())


def named_objects(catalog_objects: DataFrame, catalog_schemas: DataFrame) -> DataFrame:
    """Catalog objects with trimmed type and schema name."""
    return (catalog_objects
            .select("object_id", "database_name", "schema_id", "name", obj_type("type").alias("type"))
            .join(schemas(catalog_schemas), ["database_name", "schema_id"], "left"))


def user_tables(catalog_objects: DataFrame) -> DataFrame:
    """Objects of type U with their normalized name."""
    return (catalog_objects.filter(obj_type("type") == "U")
            .select("object_id", F.col("database_name").alias("table_database"),
                    F.col("name").alias("table_name_cat"), norm("name").alias("table_norm"),
                    "schema_id"))


def procedures(catalog_objects: DataFrame, catalog_schemas: DataFrame, types=("P",)) -> DataFrame:
    """Procedures with schema and name, one row per catalog object."""
    return (named_objects(catalog_objects, catalog_schemas)
            .filter(F.col("type").isin(*types))
            .select("object_id", "database_name", "schema_name",
                    F.col("name").alias("procedure_name"), "type"))


def unexecuted_procedures(procedure_snapshots: DataFrame, catalog_objects: DataFrame,
                          catalog_schemas: DataFrame) -> DataFrame:
    """Catalog procedures (P or PC) that no procedure snapshot mentions."""
    seen = procedure_snapshots.select("object_id", "database_name")
    return (procedures(catalog_objects, catalog_schemas, PROCEDURE_TYPES)
            .join(seen, ["object_id", "database_name"], "left_anti")
            .select("database_name", "schema_name", "procedure_name", "object_id"))
