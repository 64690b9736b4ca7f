"""Streams take in a table whether it is one file or a folder of part files, and an empty one gives no rows."""

import os
from datetime import datetime, timedelta

from loadscope.plans import procedure_jobs
from loadscope.sources.tables import SCHEMAS
from loadscope.streaming.procedures import stream_procedure_activity

START = datetime(2026, 3, 2, 9)


def _snapshot(poll: int, calls: int) -> tuple:
    at = START + timedelta(minutes=poll)
    return at, "s1", "sales", 1, 7, "P ", START, at, calls, calls, calls * 10, calls * 20


def _tables(spark, folder: str, snapshots: list[tuple], parts: int) -> str:
    rows = {"procedure_snapshots": snapshots, "catalog_schemas": [("sales", 1, "dbo")],
            "catalog_objects": [(1, "sales", 1, "usp_Order", "P ", START)]}
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).repartition(parts).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stream_reads_a_folder_of_part_files(spark, scratch):
    tables = _tables(spark, scratch, [_snapshot(i, i * i + 1) for i in range(6)], 3)
    found = stream_procedure_activity(spark, tables)
    expected = procedure_jobs.procedure_interval_activity(spark, tables)
    assert found.count() == 6
    assert sorted(found.collect()) == sorted(expected.select(found.columns).collect())


def test_stream_without_rows_gives_an_empty_series(spark, scratch):
    tables = _tables(spark, os.path.join(scratch, "other"), [], 1)
    os.makedirs(os.path.join(scratch, "feed"))
    assert stream_procedure_activity(spark, tables, source_path=os.path.join(scratch, "feed")).count() == 0
