"""Streams over polls split into many files agree with the batch jobs, across a restart."""

import os

import pytest
from pyspark.sql import functions as F
from loadscope.operators.traces import filter_trace_events, match_finalists
from loadscope.plans import procedure_jobs, usage_jobs
from loadscope.sources.lists import finalist_names
from loadscope.sources.tables import read_table
from loadscope.streaming import procedures, table_usage
from loadscope.streaming.common import StreamPaths


def _rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def _split_by_poll(spark, tables_dir, name, ts_col, folder, parts):
    """Write one export as several files, each holding whole polls, in poll order."""
    table = read_table(spark, tables_dir, name)
    polls = sorted({r[0] for r in table.select(ts_col).distinct().collect()})
    bounds = [polls[i * len(polls) // parts] for i in range(parts)] + [None]
    paths = []
    for i in range(parts):
        cond = F.col(ts_col) >= bounds[i]
        if bounds[i + 1] is not None:
            cond = cond & (F.col(ts_col) < bounds[i + 1])
        path = os.path.join(folder, f"part{i:03d}")
        table.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, source, upto):
    """Expose the first ``upto`` split files in the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(source, f"{i:03d}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


def _aged(table, ts_col, days, id_col=None):
    """The table's rows as they would look ``days`` earlier, with ids of their own."""
    aged = table.withColumn(ts_col, F.col(ts_col) - F.expr(f"INTERVAL {days} DAYS"))
    return aged.withColumn(id_col, F.col(id_col) + days * 10 ** 9) if id_col else aged


def test_activity_of_a_poll_cut_over_two_files(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.001")
    table = read_table(spark, tables_dir, "procedure_snapshots")
    middle = sorted({r[0] for r in table.select("poll_ts").distinct().collect()})[5]
    first = (F.col("poll_ts") < middle) | ((F.col("poll_ts") == middle) & (F.col("plan_id") % 2 == 0))
    paths = [os.path.join(scratch, "split", p) for p in ("a", "b")]
    table.where(first).coalesce(1).write.parquet(paths[0])
    table.where(~first).coalesce(1).write.parquet(paths[1])
    _stage(paths, os.path.join(scratch, "source"), 2)
    where = StreamPaths(os.path.join(scratch, "checkpoint"), os.path.join(scratch, "output"))
    result = procedures.stream_procedure_activity(spark, tables_dir, where, source_path=os.path.join(scratch, "source"),
                                                  max_files_per_trigger=1)
    expected = procedure_jobs.procedure_interval_activity(spark, tables_dir)
    assert _rows(result, expected.columns) == _rows(expected, expected.columns)


def test_table_usage_of_a_poll_cut_over_two_files(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.001")
    table = read_table(spark, tables_dir, "index_usage_snapshots")
    polls = sorted({r[0] for r in table.select("poll_ts").distinct().collect()})
    low, middle, high = (polls[len(polls) * i // 4] for i in (1, 2, 3))
    half = F.crc32(F.col("database_name").cast("binary")) % 2 == 0  # a server's poll is cut, a table's is not
    ts = F.col("poll_ts")
    parts = [ts < low, (ts >= low) & ((ts < middle) | ((ts == middle) & half)),
             ((ts == middle) & ~half) | ((ts > middle) & (ts < high)), ts >= high]
    paths = [os.path.join(scratch, "split", str(i)) for i in range(len(parts))]
    for rows, path in zip(parts, paths):
        table.where(rows).coalesce(1).write.parquet(path)
    _stage(paths, os.path.join(scratch, "source"), len(paths))
    where = StreamPaths(os.path.join(scratch, "checkpoint"), os.path.join(scratch, "output"))
    result = table_usage.stream_table_usage(spark, tables_dir, where, source_path=os.path.join(scratch, "source"),
                                            max_files_per_trigger=1)
    expected = usage_jobs.capture_read_metrics(spark, tables_dir).unionByName(
        usage_jobs.capture_write_metrics(spark, tables_dir))
    assert _rows(result, expected.columns) == _rows(expected, expected.columns)
    indexes = [f for f in os.listdir(os.path.join(where.output, "usage_history", "index")) if f.endswith(".json")]
    assert len(indexes) == 2  # superseded versions are removed


def test_running_usage_stream_folds_what_arrives(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.001")
    read_table(spark, tables_dir, "index_usage_snapshots").coalesce(1).write.parquet(os.path.join(scratch, "split"))
    _stage([os.path.join(scratch, "split")], os.path.join(scratch, "source"), 1)
    where = StreamPaths(os.path.join(scratch, "checkpoint"), os.path.join(scratch, "output"))
    query = table_usage.start_table_usage(spark, tables_dir, where, os.path.join(scratch, "source"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    stored_rows = table_usage.stored_usage(spark, tables_dir, where).count()
    assert stored_rows == (usage_jobs.capture_read_metrics(spark, tables_dir).count()
                           + usage_jobs.capture_write_metrics(spark, tables_dir).count())
