"""Small hand-built cases for the semantic rules of each operator."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadscope.functions import dml
from loadscope.operators import procedures as P
from loadscope.operators import scoring as S
from loadscope.operators import usage as U
from loadscope.sources import lists as L
from loadscope.sources.procedure_sources import read_source_folder

TS = dt.datetime


def _totals(spark, rows):
    schema = "database_name string, schema_name string, procedure_name string, epochs long, minutes long, " \
             "total_physical_reads long, total_worker_time long, total_elapsed_time long, execution_count long"
    return spark.createDataFrame(rows, schema)


def test_scores_of_three_procedures(spark):
    totals = _totals(spark, [("d", "dbo", "a", 1, 10, 1000, 10000, 50000, 100),
                             ("d", "dbo", "b", 1, 100, 499, 60000, 200000, 200),
                             ("d", "dbo", "c", 1, 100, 300, 2000, 90000, 10)])
    rates = {r.procedure_name: (r.reads_per_call, r.cpu_per_call, r.elapsed_per_call, r.calls_per_minute)
             for r in S.procedure_rates(totals).collect()}
    assert rates == {"a": (10, 100, 500, 10), "b": (3, 300, 1000, 2), "c": (30, 200, 9000, 0)}
    scores = {r.procedure_name: r.objective_value for r in S.objective_scores(S.procedure_rates(totals)).collect()}
    assert scores == {"a": Decimal("1.259259"), "b": Decimal("1.400000"), "c": Decimal("1.500000")}
    top = S.rank_procedures(S.procedure_rates(totals)).collect()
    assert [(r.procedure_name, r.objective_weight) for r in top] == [("c", 1)]


def test_single_procedure_scores_zero_and_eleven_give_two(spark):
    one = _totals(spark, [("d", "dbo", "a", 1, 10, 1000, 10000, 50000, 100)])
    assert S.objective_scores(S.procedure_rates(one)).collect()[0].objective_value == Decimal("0")
    eleven = _totals(spark, [("d", "dbo", f"p{i:02d}", 1, 10, 100 * (i + 1), 1000 * (i + 1), 5000, 100)
                             for i in range(11)])
    assert S.rank_procedures(S.procedure_rates(eleven)).count() == 2


def test_rate_rounds_twice_half_up(spark):
    # 2.495 -> 2.50 -> 3 and 2.494 -> 2.49 -> 2; 0.494 -> 0.
    totals = _totals(spark, [("d", "dbo", "x", 1, 1000, 2495, 2494, 494, 1000)])
    r = S.procedure_rates(totals).collect()[0]
    assert (r.reads_per_call, r.cpu_per_call, r.elapsed_per_call, r.calls_per_minute) == (3, 2, 0, 1)


def test_dml_screen_cases(spark):
    texts = ["delete [t]", "select LastUpdate from t", "-- merge later",
             "update #t set", "INSERT t VALUES (1)", "UPDATE\nt set", "UPDATE\r\n  t SET a = 1", ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    flags = [r.f for r in df.select(dml.has_dml(F.col("text")).alias("f")).collect()]
    assert flags == [True, True, True, False, False, False, False, False]


def test_line_count(spark):
    texts = ["", "a", "a\n", "a\r\nb", "a\rb\r", "a\n\nb"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.n for r in df.select(dml.line_count(F.col("text")).alias("n")).collect()] == [0, 1, 1, 2, 2, 3]


def test_candidate_parsing(spark):
    lines = spark.createDataFrame(
        [("stage1", "db", 1, "p"), ("stage1", "db", 2, "s.p"), ("stage1", "db", 3, "db.dbo.p"),
         ("stage1", "db", 4, "   "), ("stage1", "db", 5, " p "), ("stage1", "db", 5, " p ")],
        "list_name string, database_name string, line_no int, line string")
    rows = {(r.schema_name, r.procedure_name) for r in L.candidates_from_list(lines, "stage1").collect()}
    assert rows == {("dbo", "p"), ("s", "p"), ("db", "dbo")}
    repeats = L.key_violations(lines).collect()
    assert [(r.schema_name, r.procedure_name, r.kind, r["count"]) for r in repeats] == [("dbo", "p", "repeat", 2)]


def _rollup_input(spark, rows):
    schema = ("poll_ts timestamp_ntz, server_name string, database_name string, schema_name string, "
              "procedure_name string, plan_id long, cached_time timestamp_ntz, last_execution_time timestamp_ntz, "
              "total_physical_reads long, total_worker_time long, total_elapsed_time long, execution_count long")
    return spark.createDataFrame(rows, schema)


def test_peak_hours_are_inclusive(spark):
    day = TS(2026, 3, 2)
    rows = [(day + dt.timedelta(days=i + 1), "s", "d", "dbo", f"p{i}", 1, day, day.replace(hour=h, minute=m),
             1, 1, 1, 1) for i, (h, m) in enumerate([(6, 59), (7, 0), (18, 59), (19, 0)])]
    flags = {r.procedure_name: r.peak for r in P.procedure_rollup(_rollup_input(spark, rows)).collect()}
    assert [flags[f"p{i}"] for i in range(4)] == [False, True, True, False]


def test_sticky_peak_and_latest_counters(spark):
    c = TS(2026, 3, 2, 8)
    rows = [(TS(2026, 3, 2, 18, 30), "s", "d", "dbo", "p", 1, c, TS(2026, 3, 2, 18), 1, 1, 1, 10),
            (TS(2026, 3, 2, 20, 30), "s", "d", "dbo", "p", 1, c, TS(2026, 3, 2, 20), 1, 1, 1, 15)]
    out = P.replay_procedure_stats(P.procedure_rollup(_rollup_input(spark, rows))).collect()
    assert len(out) == 1 and out[0].execution_count == 15 and out[0].ran_on_peak


def test_two_plans_roll_up_to_one_epoch(spark):
    rows = []
    for poll in (TS(2026, 3, 2, 10), TS(2026, 3, 2, 11)):
        rows.append((poll, "s", "d", "dbo", "p", 1, TS(2026, 3, 2, 8), TS(2026, 3, 2, 9), 1, 1, 1, 5))
        rows.append((poll, "s", "d", "dbo", "p", 2, TS(2026, 3, 2, 9), TS(2026, 3, 2, 9, 30), 1, 1, 1, 7))
    out = P.replay_procedure_stats(P.procedure_rollup(_rollup_input(spark, rows))).collect()
    assert [(r.cache_creation_date, r.execution_count) for r in out] == [(TS(2026, 3, 2, 9), 12)]


def test_peak_scope(spark):
    schema = ("database_name string, schema_name string, procedure_name string, cache_creation_date timestamp_ntz, "
              "ran_on_peak boolean")
    stats = spark.createDataFrame([("d", "dbo", "p", TS(2026, 3, 2, 1), True),
                                   ("d", "dbo", "p", TS(2026, 3, 3, 1), False)], schema)
    assert P.peak_epochs(stats, "epoch").count() == 1
    assert P.peak_epochs(stats, "procedure").count() == 2


def test_minutes_are_boundaries_crossed(spark):
    df = spark.createDataFrame([(TS(2026, 3, 2, 10, 0, 59), TS(2026, 3, 2, 10, 1, 0)),
                                (TS(2026, 3, 2, 10, 0, 0), TS(2026, 3, 2, 10, 0, 59))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r.m for r in df.select(P.epoch_minutes(F.col("a"), F.col("b")).alias("m")).collect()] == [1, 0]


def _usage_totals(spark, totals):
    rows = [("s", "d", "t", TS(2026, 3, 2) + dt.timedelta(days=i), TS(2026, 3, 2) + dt.timedelta(days=i), v)
            for i, v in enumerate(totals)]
    return spark.createDataFrame(rows, "server_name string, database_name string, table_name string, "
                                       "poll_ts timestamp_ntz, last_action_time timestamp_ntz, total long")


def test_deltas_from_running_maximum(spark):
    out = U.counter_deltas(_usage_totals(spark, [100, 130, 130, 20, 90, 150]), "read").orderBy("poll_ts").collect()
    assert [(r.total, r.delta) for r in out] == [(100, 100), (130, 30), (150, 20)]


def test_recency_gate_per_index(spark):
    prev = TS(2026, 3, 2, 10)
    schema = ("server_name string, database_name string, table_name string, poll_ts timestamp_ntz, "
              "user_seeks long, user_scans long, user_lookups long, user_updates long, "
              "last_user_seek timestamp_ntz, last_user_update timestamp_ntz")
    rows = spark.createDataFrame([("s", "d", "t", TS(2026, 3, 2, 11), 10, 0, 0, 0, TS(2026, 3, 2, 10, 30), None),
                                  ("s", "d", "t", TS(2026, 3, 2, 11), 90, 0, 0, 5, TS(2026, 3, 1), TS(2026, 3, 2, 10, 5))],
                                 schema)
    polls = spark.createDataFrame([("s", TS(2026, 3, 2, 11), prev)], "server_name string, poll_ts timestamp_ntz, prev_poll timestamp_ntz")
    active = U.mark_activity(rows, polls)
    assert U.read_totals(active).collect()[0].total == 10
    assert U.write_totals(active).collect()[0].total == 5


def test_as_of_lookup_uses_prior_before_previous_poll(spark):
    # Look-back of 5 s: the poll at 10 s sees (9 s, 100); the poll at 12 s sees (11 s, 130) and its previous
    # poll is 7 s, so the stored row at 9 s is not before the cutoff and 130 is emitted whole.
    totals = spark.createDataFrame(
        [("s", "d", "t", TS(2026, 3, 2, 0, 0, 10), TS(2026, 3, 2, 0, 0, 9), 100),
         ("s", "d", "t", TS(2026, 3, 2, 0, 0, 12), TS(2026, 3, 2, 0, 0, 11), 130)],
        "server_name string, database_name string, table_name string, poll_ts timestamp_ntz, "
        "last_action_time timestamp_ntz, total long")
    polls = spark.createDataFrame([("s", TS(2026, 3, 2, 0, 0, 10), TS(2026, 3, 2, 0, 0, 5)),
                                   ("s", TS(2026, 3, 2, 0, 0, 12), TS(2026, 3, 2, 0, 0, 7))],
                                  "server_name string, poll_ts timestamp_ntz, prev_poll timestamp_ntz")
    out = U.deltas_per_poll(totals, polls).orderBy("poll_ts").collect()
    assert [r.delta for r in out] == [100, 130]


def test_poll_step_equals_per_poll_replay(spark):
    # Totals of one table over five polls, with a drop after the second.
    polls = [TS(2026, 3, 2, 0, 0, s) for s in (10, 20, 30, 40, 50)]
    totals = [100, 130, 20, 90, 150]
    history = spark.createDataFrame([], "database_name string, table_name string, last_action_time timestamp_ntz, total long")
    stored = []
    prev = None
    for poll, total in zip(polls, totals):
        now = spark.createDataFrame([("s", "d", "t", poll, poll - dt.timedelta(seconds=1), total)],
                                    "server_name string, database_name string, table_name string, "
                                    "poll_ts timestamp_ntz, last_action_time timestamp_ntz, total long")
        new = U.poll_step(history, now, prev, "read").collect()
        stored += [(r.total, r.delta) for r in new]
        if new:
            history = history.unionByName(spark.createDataFrame(
                [(r.database_name, r.table_name, r.last_action_time, r.total) for r in new], history.schema))
        prev = poll
    assert stored == [(100, 100), (130, 30), (150, 20)]


def test_document_folder_decodes_byte_order_marks(spark, scratch):
    import os

    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    text = "<R><Q><CMD>exec usp_1</CMD></Q></R>"
    with open(os.path.join(folder, "a.rml"), "wb") as f:
        f.write(b"\xff\xfe" + text.encode("utf-16-le"))
    with open(os.path.join(folder, "b.rml"), "wb") as f:
        f.write(b"\xef\xbb\xbf" + text.encode("utf-8"))
    from loadscope.sources.procedure_sources import read_document_folder

    contents = sorted(r.content for r in read_document_folder(spark, folder).collect())
    assert contents == [text, text]


def test_report_files_are_excluded_by_name(spark):
    from loadscope.sources.procedure_sources import exclude_by_name

    files = spark.createDataFrame([("src/d/Stored Procedures/dbo.USP_RPT_x.sql", ""),
                                   ("src/d/Stored Procedures/dbo.usp_x.sql", "")], "path string, text string")
    assert [r.path for r in exclude_by_name(files).collect()] == ["src/d/Stored Procedures/dbo.usp_x.sql"]


def test_fixed_look_back_gate(spark):
    schema = ("server_name string, database_name string, table_name string, poll_ts timestamp_ntz, "
              "user_seeks long, user_scans long, user_lookups long, user_updates long, "
              "last_user_seek timestamp_ntz, last_user_update timestamp_ntz")
    rows = spark.createDataFrame([("s", "d", "t", TS(2026, 3, 2, 0, 0, 12), 5, 0, 0, 0, TS(2026, 3, 2, 0, 0, 8), None),
                                  ("s", "d", "t", TS(2026, 3, 2, 0, 0, 12), 7, 0, 0, 0, TS(2026, 3, 2, 0, 0, 6), None)],
                                 schema)
    polls = spark.createDataFrame([("s", TS(2026, 3, 2, 0, 0, 12), None)],
                                  "server_name string, poll_ts timestamp_ntz, prev_poll timestamp_ntz")
    active = U.mark_activity(rows, polls, look_back="5 seconds")
    assert U.read_totals(active).collect()[0].total == 5


def test_cpu_regression_of_the_newest_epoch(spark):
    schema = ("database_name string, schema_name string, procedure_name string, cache_creation_date timestamp_ntz, "
              "total_worker_time long, execution_count long")
    epochs = spark.createDataFrame([
        ("d", "dbo", "p", TS(2026, 3, 2), 1000, 10), ("d", "dbo", "p", TS(2026, 3, 3), 3000, 10),
        ("d", "dbo", "p", TS(2026, 3, 4), 5000, 10),          # newest: 500 per call against 200 before
        ("d", "dbo", "q", TS(2026, 3, 2), 1000, 10), ("d", "dbo", "q", TS(2026, 3, 3), 1500, 10),
        ("d", "dbo", "r", TS(2026, 3, 2), 9000, 10)],         # one epoch only
        schema)
    rows = P.cpu_regressions(epochs).collect()
    assert [(r.procedure_name, r.latest_cpu_per_call, r.earlier_cpu_per_call, r.ratio) for r in rows] == [
        ("p", 500.0, 200.0, 2.5)]


def test_row_counts_of_a_table_tracked_twice(spark):
    from loadscope.operators.table_reports import row_count_report

    objects = spark.createDataFrame([(1, "d", 1, "t", "U ", TS(2026, 1, 1))],
                                    "object_id long, database_name string, schema_id int, name string, type string, "
                                    "create_date timestamp_ntz")
    schemas = spark.createDataFrame([("d", 1, "dbo")], "database_name string, schema_id int, name string")
    parts = spark.createDataFrame([(10, 1, 1, 1, 10), (11, 1, 1, 2, 5), (12, 1, 2, 1, 15)],
                                  "partition_id long, object_id long, index_id int, partition_number int, rows long")
    tracked = spark.createDataFrame([("d", "t"), ("d", "t")], "database_name string, table_norm string")
    rows = row_count_report(parts, objects, schemas, tracked).collect()
    assert [(r.table_name, r.total_rows, r.rank) for r in rows] == [("t", 15, 1)]


def test_dependent_write_gate_needs_updates(spark):
    schema = ("server_name string, database_name string, table_name string, poll_ts timestamp_ntz, "
              "user_seeks long, user_scans long, user_lookups long, user_updates long, "
              "last_user_seek timestamp_ntz, last_user_update timestamp_ntz")
    poll = TS(2026, 3, 2, 11)
    rows = spark.createDataFrame([("s", "d", "t", poll, 0, 0, 0, 4, TS(2026, 3, 1), TS(2026, 3, 2, 10, 30)),
                                  ("s", "d", "t", poll, 0, 0, 0, 0, None, TS(2026, 3, 2, 10, 40))], schema)
    polls = spark.createDataFrame([("s", poll, TS(2026, 3, 2, 10))],
                                  "server_name string, poll_ts timestamp_ntz, prev_poll timestamp_ntz")
    active = U.mark_activity(rows, polls)
    # A recent update with an old seek is written; the index without updates adds nothing.
    out = U.write_totals(active, require_updates=True).collect()
    assert [(r.total, r.last_action_time) for r in out] == [(4, TS(2026, 3, 2, 10, 30))]
    assert U.read_totals(active).count() == 0
    assert U.write_totals(active, require_updates=True, gate="seek").count() == 0


def test_source_folder_honours_byte_order_marks(spark, scratch):
    text = "SELECT 'né'\r\nFROM t"
    for name, data in {"le": b"\xff\xfe" + text.encode("utf-16-le"), "be": b"\xfe\xff" + text.encode("utf-16-be"),
                       "mark": text.encode("utf-8-sig"), "plain": text.encode(), "empty": b""}.items():
        with open(os.path.join(scratch, f"dbo.{name}.sql"), "wb") as file:
            file.write(data)
    got = {r.path.split(".")[-2]: r.text for r in read_source_folder(spark, scratch).collect()}
    assert got == {"le": text, "be": text, "mark": text, "plain": text, "empty": ""}


def test_empty_key_part_is_reported(spark):
    lines = spark.createDataFrame([("finalists", "db", 1, "sales."), ("finalists", "db", 2, "usp_x")],
                                  "list_name string, database_name string, line_no int, line string")
    rows = [(r.schema_name, r.procedure_name, r.stage, r.kind, r["count"]) for r in L.key_violations(lines).collect()]
    assert rows == [("sales", "", 3, "null", 1)]
