"""Steps over procedure snapshots hold a bounded number of rows per task, however well the rows compress."""

from datetime import datetime

from pyspark.sql import functions as F

from loadscope.operators import procedures as P
from loadscope.sources.tables import SCHEMAS, read_table, table_path

START = datetime(2026, 3, 2)


def _snapshots(spark, folder: str, polls: int, plans: int):
    at = F.lit(START) + F.make_dt_interval(mins=F.col("id") % polls)
    plan = F.floor(F.col("id") / polls)
    values = {"poll_ts": at, "server_name": F.lit("s1"), "database_name": F.lit("sales"), "object_id": plan % 5, "plan_id": plan,
              "type": F.lit("P "), "cached_time": F.lit(START), "last_execution_time": at}
    columns = [values.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in SCHEMAS["procedure_snapshots"].fields]
    spark.range(polls * plans).select(*columns).write.parquet(table_path(folder, "procedure_snapshots"))
    return read_table(spark, folder, "procedure_snapshots")


def _catalog(spark, folder: str):
    rows = {"catalog_objects": [(i, "sales", 1, f"usp_{i}", "P ", START) for i in range(5)], "catalog_schemas": [("sales", 1, "dbo")]}
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return [read_table(spark, folder, name) for name in rows]


def test_no_task_holds_most_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(P, "TASK_ROWS", 2_000)
    snapshots = _snapshots(spark, scratch, 2_000, 40)
    resolved = P.resolve_procedures(snapshots, *_catalog(spark, scratch))
    activity = P.interval_activity(resolved, P.tasks_for(snapshots))
    for frame, rows in ((resolved, 80_000), (activity, 10_000)):
        sizes = [r["count"] for r in frame.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == rows and max(sizes) < rows / 10


def test_new_epochs_are_those_of_the_last_poll_alone(spark):
    row = "server_name string, database_name string, schema_name string, procedure_name string, cache_creation_date int, poll_ts int"
    rollup = spark.createDataFrame([("a", "d", "dbo", "old", 1, 1), ("a", "d", "dbo", "old", 1, 2), ("a", "d", "dbo", "new", 2, 2),
                                    ("a", "d", None, "nameless", 1, 1), ("a", "d", None, "nameless", 1, 2),
                                    ("b", "d", "dbo", "gone", 1, 1), ("b", "d", "dbo", "again", 1, 3), ("b", "d", "dbo", "again", 2, 3),
                                    ("b", "d", "dbo", "new", 2, 1)], row)
    assert {(r[2], r[3]) for r in P.new_epochs(rollup).collect()} == {("nameless", 1), ("again", 1), ("again", 2)}


def test_only_rows_of_candidates_are_kept(spark, scratch):
    snapshots, (objects, schemas) = _snapshots(spark, scratch, 10, 20), _catalog(spark, scratch)
    names = "database_name string, schema_name string, procedure_name string"
    listed = spark.createDataFrame([("sales", "DBO", "USP_3"), ("sales", "dbo", "usp_3"), ("sales", "rpt", "usp_1"), ("hr", "dbo", "usp_2")], names)
    kept = P.candidate_snapshots(snapshots, objects, schemas, listed)
    assert {(r["object_id"], r["count"]) for r in kept.groupBy("object_id").count().collect()} == {(3, 40)}
    rollup = lambda rows: P.restrict_to_candidates(P.procedure_rollup(P.resolve_procedures(rows, objects, schemas)), listed)
    assert sorted(rollup(kept).collect()) == sorted(rollup(snapshots).collect())
