"""Continuous PLE samples from the performance counter feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.operators.memory import ple_samples
from loadscope.sources import stored
from loadscope.streaming.common import StreamPaths, run_available, source

SAMPLE = "server_name string, poll_ts timestamp_ntz, ple long"


def _ple_writer(spark: SparkSession, tables_dir: str | None, paths: StreamPaths, source_path: str | None,
                max_files_per_trigger: int | None):
    """Append each batch's samples that the sink does not hold yet; polls may arrive at any age and in any order."""
    def append(batch: DataFrame, batch_id: int) -> None:
        stored.append_history(batch.sparkSession, ple_samples(batch), paths.output, key=["server_name", "poll_ts"])

    counters = source(spark, tables_dir, "perf_counters", source_path, max_files_per_trigger)
    return counters.writeStream.foreachBatch(append).option("checkpointLocation", paths.checkpoint)


def stream_ple(spark: SparkSession, tables_dir: str | None, paths: StreamPaths | None = None,
               source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append PLE samples to a parquet sink partitioned by date, draining what is available; returns the sink's rows."""
    paths = paths or StreamPaths.fresh(spark, "stream_ple")
    run_available(_ple_writer(spark, tables_dir, paths, source_path, max_files_per_trigger))
    return stored.read_history(spark, paths.output, SAMPLE)


def start_ple(spark: SparkSession, paths: StreamPaths, source_path: str, processing_time: str = "500 milliseconds"):
    """Start the PLE stream on a fixed cadence (the poller's 500 ms by default) and return the running query."""
    return _ple_writer(spark, None, paths, source_path, None).trigger(processingTime=processing_time).start()
