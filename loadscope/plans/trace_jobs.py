"""Jobs over the server trace events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.operators import traces as TR
from loadscope.sources import lists as L
from loadscope.sources.tables import Tables


def filter_trace_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched trace events of every database, tracer calls removed, RPC text blanked."""
    return TR.filter_trace_events(Tables(spark, tables_dir).trace_events)


def capture_trace(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                  max_records_per_file: int = 1000000) -> DataFrame:
    """Trace of the finalists' calls in each database that has a finalist list.

    With ``out_path``, the events are written as size-bounded files
    (``maxRecordsPerFile`` stands in for the trace's file rollover).
    """
    t = Tables(spark, tables_dir)
    result = TR.finalist_events(t.trace_events, L.finalist_names(t.name_lists))
    if out_path:
        result.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).parquet(out_path)
    return result


def trace_call_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed remote calls per database, procedure and hour, with summed cost."""
    return TR.call_volume(Tables(spark, tables_dir).trace_events)


def procedure_call_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 95th percentile and maximum duration per called procedure."""
    return TR.call_durations(Tables(spark, tables_dir).trace_events)


def repeated_requests_by_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login and called procedure, how many completed remote calls repeat an earlier request of the login."""
    t = Tables(spark, tables_dir)
    return TR.repeated_requests(TR.session_calls(t.trace_events, t.trace_sessions))


def replay_workload(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The traced calls of every session in order, as a schedule for replaying the load.

    With ``out_path``, it is written as files per server, in order of time.
    """
    t = Tables(spark, tables_dir)
    schedule = TR.replay_schedule(t.trace_events, t.trace_sessions, L.finalist_names(t.name_lists))
    if out_path:
        ordered = schedule.repartitionByRange("server_name", "offset_us", "event_id").sortWithinPartitions(
            "server_name", "offset_us", "event_id")
        ordered.write.mode("overwrite").partitionBy("server_name").parquet(out_path)
    return schedule
