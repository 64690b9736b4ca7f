"""Stored tables: stage replacement, upserts, history appends and text lists."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from loadscope.plans import procedure_jobs, source_jobs, usage_jobs
from loadscope.sources import stored


def test_replace_stage_keeps_other_stages(spark):
    cands = spark.createDataFrame([("d", "dbo", "a", 1, None), ("d", "dbo", "b", 2, 1), ("d", "dbo", "c", 3, None)],
                                  stored.CANDIDATES_SCHEMA)
    rows = spark.createDataFrame([("d", "dbo", "z", 2, 0)], stored.CANDIDATES_SCHEMA)
    out = sorted((r.procedure_name, r.stage) for r in stored.replace_stage(cands, rows, 2).collect())
    assert out == [("a", 1), ("c", 3), ("z", 2)]
    empty = spark.createDataFrame([], stored.CANDIDATES_SCHEMA)
    assert sorted(r.stage for r in stored.replace_stage(cands, empty, 2).collect()) == [1, 3]


def test_stage_runs_and_reruns_change_nothing(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    procedure_jobs.load_candidates(spark, d, scratch)
    procedure_jobs.load_finalists(spark, d, scratch)
    procedure_jobs.rank_procedures(spark, d, scratch)
    first = stored.read_latest(spark, os.path.join(scratch, "candidates"))
    a = sorted(map(tuple, first.collect()))
    deps_a = sorted(map(tuple, stored.read_latest(spark, os.path.join(scratch, "dependent_tables")).collect()))
    procedure_jobs.rank_procedures(spark, d, scratch)
    b = sorted(map(tuple, stored.read_latest(spark, os.path.join(scratch, "candidates")).collect()))
    deps_b = sorted(map(tuple, stored.read_latest(spark, os.path.join(scratch, "dependent_tables")).collect()))
    assert a == b and deps_a == deps_b
    assert {r[3] for r in a} == {1, 2, 3}


def test_procedure_stats_upsert_is_idempotent(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    procedure_jobs.collect_procedure_stats(spark, d, scratch)
    once = sorted(map(tuple, stored.read_latest(spark, os.path.join(scratch, "procedure_stats")).collect()), key=repr)
    procedure_jobs.collect_procedure_stats(spark, d, scratch)
    twice = sorted(map(tuple, stored.read_latest(spark, os.path.join(scratch, "procedure_stats")).collect()), key=repr)
    assert once == twice == sorted(map(tuple, procedure_jobs.collect_procedure_stats(spark, d).collect()), key=repr)


def test_upsert_overwrites_counters_and_keeps_peak(spark):
    cols = "database_name string, schema_name string, procedure_name string, cache_creation_date timestamp_ntz, " \
           "ran_on_peak boolean, total_physical_reads decimal(18,0), total_worker_time decimal(18,0), " \
           "total_elapsed_time decimal(18,0), execution_count decimal(18,0), last_execution_date timestamp_ntz, " \
           "poll_ts timestamp_ntz"
    t = dt.datetime(2026, 3, 2)
    D = Decimal
    old = spark.createDataFrame([("d", "dbo", "p", t, True, D(1), D(1), D(1), D(10), t, t),
                                 ("d", "dbo", "q", t, False, D(1), D(1), D(1), D(5), t, t)], cols)
    new = spark.createDataFrame([("d", "dbo", "p", t, False, D(2), D(2), D(2), D(20), t, t + dt.timedelta(hours=1)),
                                 ("d", "dbo", "r", t, False, D(3), D(3), D(3), D(30), t, t)], cols)
    out = {r.procedure_name: (r.ran_on_peak, int(r.execution_count))
           for r in procedure_jobs.upsert_procedure_stats(old, new).collect()}
    assert out == {"p": (True, 20), "q": (False, 5), "r": (False, 30)}


def test_history_append_retry_has_no_repeated_ids(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "usage_history")
    rows = usage_jobs.usage_history_ids(spark, d)
    stored.append_history(spark, rows, path)
    stored.append_history(spark, rows, path)
    back = spark.read.parquet(path)
    assert back.count() == rows.count() == back.select("id").distinct().count()


def test_usage_ids_are_stable_and_distinct(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    a = usage_jobs.usage_history_ids(spark, d)
    assert a.select("id").distinct().count() == a.count()
    ids_a = sorted(r.id for r in a.collect())
    ids_b = sorted(r.id for r in usage_jobs.usage_history_ids(spark, d).collect())
    assert ids_a == ids_b


def test_text_list_replaces_previous(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "read_only.txt")
    source_jobs.non_dml_procedures(spark, d, path)
    source_jobs.non_dml_procedures(spark, d, path)
    names = [r.value for r in spark.read.text(path).collect()]
    assert sorted(names) == sorted(r.base_name for r in source_jobs.non_dml_procedures(spark, d).collect())


def test_quarantine_of_bad_rows(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    q = os.path.join(scratch, "quarantine")
    report = source_jobs.read_telemetry(spark, d, q)
    bad = report.filter(~F.col("valid")).count()
    written = sum(spark.read.parquet(os.path.join(q, f)).count() for f in os.listdir(q)) if os.path.isdir(q) else 0
    assert bad == written


def test_text_list_reads_back_as_list_lines(spark, scratch):
    from loadscope.sources import lists

    path = os.path.join(scratch, "stage1.txt")
    with open(path, "w") as f:
        f.write("usp_a\nsales.usp_b\n\nusp_a\n")
    lines = lists.read_list_file(spark, path, "d", "stage1")
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [
        (1, "usp_a"), (2, "sales.usp_b"), (3, ""), (4, "usp_a")]
    rows = sorted((r.schema_name, r.procedure_name) for r in lists.candidates_from_list(lines, "stage1").collect())
    assert rows == [("dbo", "usp_a"), ("sales", "usp_b")]
