"""Explicit schemas of the telemetry exports and a typed reader.

Every export is read with its declared schema, never inferred, so a column that
changes type in a new export fails loudly instead of drifting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "procedure_snapshots": _schema(
        ("poll_ts", _TS), ("server_name", _S), ("database_name", _S), ("object_id", _L),
        ("plan_id", _L), ("type", _S), ("cached_time", _TS), ("last_execution_time", _TS),
        ("execution_count", _L), ("total_physical_reads", _L), ("total_worker_time", _L),
        ("total_elapsed_time", _L)),
    "index_usage_snapshots": _schema(
        ("poll_ts", _TS), ("server_name", _S), ("database_name", _S), ("object_id", _L),
        ("index_id", _I), ("user_seeks", _L), ("user_scans", _L), ("user_lookups", _L),
        ("user_updates", _L), ("last_user_seek", _TS), ("last_user_scan", _TS),
        ("last_user_lookup", _TS), ("last_user_update", _TS)),
    "perf_counters": _schema(
        ("poll_ts", _TS), ("server_name", _S), ("object_name", _S), ("counter_name", _S),
        ("instance_name", _S), ("cntr_value", _L), ("cntr_type", _I)),
    "catalog_objects": _schema(
        ("object_id", _L), ("database_name", _S), ("schema_id", _I), ("name", _S),
        ("type", _S), ("create_date", _TS)),
    "catalog_schemas": _schema(("database_name", _S), ("schema_id", _I), ("name", _S)),
    "catalog_partitions": _schema(
        ("partition_id", _L), ("object_id", _L), ("index_id", _I), ("partition_number", _I),
        ("rows", _L)),
    "object_dependencies": _schema(
        ("object_id", _L), ("referenced_major_id", _L), ("referenced_minor_id", _I),
        ("is_selected", _B), ("is_updated", _B)),
    "procedure_sources": _schema(("path", _S), ("text", _S)),
    "trace_events": _schema(
        ("event_id", _L), ("event_time", _TS), ("event_class", _I), ("server_name", _S),
        ("database_name", _S), ("object_name", _S), ("text_data", _S), ("spid", _I),
        ("duration", _L), ("cpu", _L), ("reads", _L)),
    "trace_documents": _schema(("path", _S), ("content", _S)),
    "plan_documents": _schema(("path", _S), ("content", _S)),
    "catalog_indexes": _schema(
        ("object_id", _L), ("index_id", _I), ("name", _S), ("type_desc", _S), ("is_unique", _B),
        ("used_pages", _L)),
    "trace_sessions": _schema(
        ("session_id", _L), ("server_name", _S), ("spid", _I), ("login_name", _S), ("login_time", _TS),
        ("logout_time", _TS)),
    "name_lists": _schema(("list_name", _S), ("database_name", _S), ("line_no", _I), ("line", _S)),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one export below a tables folder (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one export with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of one export in ``folder``, which may be a pattern, as a stream of new files."""
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


class Tables:
    """Lazy, cached access to the exports of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]
