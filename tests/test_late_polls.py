"""Streams that correct stored rows give the batch result for any split and order of their files, also after a restart."""

import os
import random

import pytest
from pyspark.sql import functions as F

from loadscope.plans import usage_jobs
from loadscope.sources.tables import read_table
from loadscope.streaming import table_usage
from loadscope.streaming.common import StreamPaths


def _scattered(spark, tables_dir, name, folder, parts, seed):
    """The export's rows dealt to files at random: polls are torn apart and arrive in any order; one file comes twice."""
    table = read_table(spark, tables_dir, name)
    number = F.pmod(F.xxhash64("poll_ts", "server_name", F.lit(seed)), F.lit(parts)) if seed % 2 else \
        F.pmod(F.xxhash64(*table.columns, F.lit(seed)), F.lit(parts))
    table.withColumn("part", number).repartition("part").write.partitionBy("part").parquet(folder)
    files = [os.path.join(folder, d, f) for d in sorted(os.listdir(folder)) if d.startswith("part=")
             for f in os.listdir(os.path.join(folder, d)) if f.endswith(".parquet")]
    random.Random(seed).shuffle(files)
    return [*files, files[0]]


def _offer(files, source, first, last):
    os.makedirs(source, exist_ok=True)
    for i in range(first, min(last, len(files))):
        target = os.path.join(source, f"{i:03d}.parquet")
        os.link(files[i], target)
        os.utime(target, (i, i))  # one file a batch, in this order


@pytest.mark.parametrize("seed", [1, 2])
def test_table_usage(spark, data_root, scratch, seed):
    tables_dir = os.path.join(data_root, "sf0.001")
    files = _scattered(spark, tables_dir, "index_usage_snapshots", os.path.join(scratch, "u"), 3, seed)
    paths, source = StreamPaths(os.path.join(scratch, "checkpoint"), os.path.join(scratch, "output")), os.path.join(scratch, "source")
    for first, last in [(0, 2), (2, 9)]:
        _offer(files, source, first, last)
        found = table_usage.stream_table_usage(spark, tables_dir, paths, source, 1)
    expected = usage_jobs.capture_read_metrics(spark, tables_dir).unionByName(usage_jobs.capture_write_metrics(spark, tables_dir))
    rows = lambda frame: sorted(map(tuple, frame.select(*expected.columns).collect()), key=repr)
    assert rows(found) == rows(expected)
