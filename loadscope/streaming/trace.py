"""Continuous finalist trace: filter trace rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.operators import traces as TR
from loadscope.sources import lists as L
from loadscope.sources import stored
from loadscope.sources.tables import read_table
from loadscope.streaming.common import StreamPaths, run_available, source

EVENT = ("event_id long, event_time timestamp_ntz, event_class int, server_name string, database_name string, "
         "object_name string, text_data string")


def _trace_writer(spark: SparkSession, tables_dir: str, paths: StreamPaths, source_path: str | None,
                  max_files_per_trigger: int | None, max_records_per_file: int):
    finalists = L.finalist_names(read_table(spark, tables_dir, "name_lists"))

    def append(batch: DataFrame, batch_id: int) -> None:
        matched = TR.finalist_events(batch, finalists)
        stored.append_history(batch.sparkSession, matched, paths.output, "event_time", ["event_id"], max_records_per_file)

    events = source(spark, tables_dir, "trace_events", source_path, max_files_per_trigger)
    return events.writeStream.foreachBatch(append).option("checkpointLocation", paths.checkpoint)


def start_trace(spark: SparkSession, tables_dir: str, paths: StreamPaths, source_path: str,
                processing_time: str = "5 seconds", max_records_per_file: int = 1000000):
    """Start the trace stream on a fixed cadence and return the running query."""
    writer = _trace_writer(spark, tables_dir, paths, source_path, None, max_records_per_file)
    return writer.trigger(processingTime=processing_time).start()


def stream_trace(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                 source_path: str | None = None, max_files_per_trigger: int | None = None,
                 max_records_per_file: int = 1000000) -> DataFrame:
    """Append the finalists' events to size-bounded parquet files, each event once; returns the written rows.

    Events may arrive at any age.  Copies share ``event_id`` and ``event_time``, so a
    batch is compared with what the sink holds of the same days.
    """
    paths = paths or StreamPaths.fresh(spark, "stream_trace")
    run_available(_trace_writer(spark, tables_dir, paths, source_path, max_files_per_trigger, max_records_per_file))
    return stored.read_history(spark, paths.output, EVENT)
