"""Appending to a stored history: empty starts, retries and ids that collide."""

import os

from loadscope.sources.stored import append_history

SCHEMA = "id long, name string, poll_ts timestamp_ntz, delta long"


def test_append_after_an_empty_start(spark, scratch):
    path = os.path.join(scratch, "history")
    rows = spark.sql("SELECT * FROM VALUES (7L, 'a', timestamp_ntz'2026-03-02 10:00:00', 5L), "
                     "(7L, 'b', timestamp_ntz'2026-03-02 10:00:00', 6L), (8L, NULL, timestamp_ntz'2026-03-03 10:00:00', 1L) "
                     "AS t(id, name, poll_ts, delta)")
    append_history(spark, spark.createDataFrame([], SCHEMA), path)
    append_history(spark, rows, path)
    append_history(spark, rows, path)
    assert spark.read.parquet(path).count() == 3
