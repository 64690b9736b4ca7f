"""Shared stream plumbing: sources, sink locations and the run helper."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadscope.session import run_folder
from loadscope.sources.tables import read_stream, table_path


@dataclass
class StreamPaths:
    """Where a stream keeps its checkpoint and writes its output."""
    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamPaths":
        root = run_folder(spark, label)
        return cls(os.path.join(root, "checkpoint"), os.path.join(root, "output"))


def source(spark: SparkSession, tables_dir: str | None, name: str, path: str | None = None,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """The export ``name`` as a stream: the files of folder ``path``, or its file or part files in the tables folder."""
    # The braces make the path a pattern: only a pattern may name a single file as well as a folder.
    return read_stream(spark, path or table_path(tables_dir, f"{{{name}}}"), name, max_files_per_trigger)


def run_available(writer, timeout_s: int | None = None):
    """Start a configured ``DataStreamWriter`` with ``availableNow``, wait for it and return its progress reports."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query.recentProgress
