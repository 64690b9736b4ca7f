"""Jobs over converted trace documents and saved execution plans."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadscope.operators import documents as D
from loadscope.sources import lists as L
from loadscope.sources import stored
from loadscope.sources.tables import Tables


def _all_documents(t: Tables) -> DataFrame:
    return (t.trace_documents.select(F.lit("trace").alias("kind"), "path", "content")
            .unionByName(t.plan_documents.select(F.lit("plan").alias("kind"), "path", "content")))


def read_xml_documents(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parse check of every trace and plan document; with ``quarantine``, malformed ones are set aside."""
    t = Tables(spark, tables_dir)
    checks = D.check_documents(_all_documents(t))
    if quarantine:
        bad = checks.filter(~F.col("well_formed")).select("kind", "path")
        _all_documents(t).join(bad, ["kind", "path"], "left_semi").write.mode("append").parquet(quarantine)
    return checks


def trace_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request command in the converted trace documents."""
    return D.trace_commands(Tables(spark, tables_dir).trace_documents)


def _names(t: Tables) -> DataFrame:
    return L.finalist_names(t.name_lists).select("procedure_name").distinct()


def match_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(command, finalist name) pairs where the command names the finalist."""
    t = Tables(spark, tables_dir)
    return D.match_requests(D.trace_commands(t.trace_documents), _names(t)).drop("command_text")


def catalog_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per finalist name: matching commands and distinct requests."""
    t = Tables(spark, tables_dir)
    names = _names(t)
    return D.request_counts(D.match_requests(D.trace_commands(t.trace_documents), names), names)


def _sketch_new_documents(spark: SparkSession, t: Tables, names: DataFrame, table_dir: str) -> DataFrame:
    """Add the documents that a stored sketch table has not counted yet, and return its sketches.

    A version of the table holds one sketch per name and the paths of the documents
    in them, so both change together.
    """
    schema = T.StructType.fromDDL(f"{D.SKETCHES}, path string")
    held = stored.read_latest(spark, table_dir, schema)
    held = spark.createDataFrame([], schema) if held is None else held
    counted = held.where("path is not null")
    new = t.trace_documents.join(counted.select("path"), "path", "left_anti")
    sketches = held.where("path is null").drop("path").unionByName(
        D.request_sketches(D.match_requests(D.trace_commands(new), names)))
    paths = counted.unionByName(new.select("path"), allowMissingColumns=True)
    version = stored.latest_version(spark, table_dir)
    stored.write_version(D.merge_sketches(sketches).unionByName(paths, allowMissingColumns=True), table_dir,
                         0 if version is None else version + 1)
    return stored.read_latest(spark, table_dir, schema).where("path is null")


def approx_unique_requests(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """As catalog_requests, with the distinct requests estimated to well within 5%.

    With ``store``, the sketches behind the estimates are kept in ``<store>/request_sketches``
    and only documents that are new there are read.  A name listed later is counted from
    then on.
    """
    t = Tables(spark, tables_dir)
    names = _names(t)
    if store:
        sketches = _sketch_new_documents(spark, t, names, os.path.join(store, "request_sketches"))
    else:
        sketches = D.request_sketches(D.match_requests(D.trace_commands(t.trace_documents), names))
    return D.approximate_counts(sketches, names)


def plan_leaf_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves of each saved plan ranked by cost."""
    return D.plan_leaf_costs(Tables(spark, tables_dir).plan_documents)
