"""Trace and plan documents: checks, request commands and plan leaves.

Each document is one row; ``mapInPandas`` hands Arrow batches of rows to the
parsing helpers in :mod:`loadscope.functions.xmldoc`, so parsing runs in
parallel across tasks and nothing passes through the driver.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadscope.functions import xmldoc
from loadscope.operators.names_in_text import names_in_text
from loadscope.session import ship_package

TRACE_EXTENSIONS = r"(?i)\.(rml|bece)$"

CHECK_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("well_formed", T.BooleanType()), T.StructField("root_name", T.StringType()),
    T.StructField("namespace", T.StringType())])

COMMAND_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("ordinal", T.IntegerType()),
    T.StructField("command_text", T.StringType()), T.StructField("parent_text", T.StringType())])

LEAF_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("node_id", T.IntegerType()),
    T.StructField("physical_op", T.StringType()), T.StructField("cost_text", T.StringType()),
    T.StructField("rank", T.IntegerType())])


TASK_CHARACTERS = 16 << 20


def _dealt(documents: DataFrame) -> DataFrame:
    """Documents dealt to tasks by their total length.

    Python gets thousands of rows at once, whatever their size, so a task must not hold
    more text than its memory bears.  A document is never split.
    """
    characters = documents.agg(F.sum(F.length("content").cast("long"))).first()[0] or 0
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, -(-characters // TASK_CHARACTERS))
    return documents.repartition(tasks, "path")


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = [(k, p, *xmldoc.document_check(c)) for k, p, c in zip(b["kind"], b["path"], b["content"])]
        yield pd.DataFrame(rows, columns=[f.name for f in CHECK_SCHEMA.fields])


def check_documents(documents: DataFrame) -> DataFrame:
    """(kind, path, well_formed, root_name, namespace) per document row."""
    ship_package(documents.sparkSession)
    return _dealt(documents.select("kind", "path", "content")).mapInPandas(_check, CHECK_SCHEMA)


def _pieces(rows: Iterator[tuple], columns: list[str], characters: int = 8 << 20) -> Iterator[pd.DataFrame]:
    """Rows as data frames that are sent off once their texts add up."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size >= characters:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _commands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = ((p, *cmd) for p, c in zip(b["path"], b["content"]) for cmd in xmldoc.commands(c))
        yield from _pieces(rows, COMMAND_SCHEMA.names)


def trace_commands(trace_documents: DataFrame) -> DataFrame:
    """Every CMD element of the .rml and .bece documents, with its text and its parent's text."""
    docs = trace_documents.filter(F.col("path").rlike(TRACE_EXTENSIONS)).select("path", "content")
    ship_package(trace_documents.sparkSession)
    return _dealt(docs).mapInPandas(_commands, COMMAND_SCHEMA)


def match_requests(commands: DataFrame, names: DataFrame) -> DataFrame:
    """(command, name) pairs where the command text contains the name (case-sensitive)."""
    found = names_in_text(commands, names, "command_text", "procedure_name", "_found")
    return found.select("path", "ordinal", F.explode("_found").alias("procedure_name"), "parent_text", "command_text")


def _for_every_name(names: DataFrame, counted: DataFrame, unique: str, zero) -> DataFrame:
    """One row per name; names without a match report 0 and 0."""
    return (names.select("procedure_name").distinct().join(counted, "procedure_name", "left")
            .select("procedure_name", F.coalesce("total_requests", F.lit(0)).cast("long").alias("total_requests"),
                    F.coalesce(unique, zero).alias(unique)))


def request_counts(matches: DataFrame, names: DataFrame) -> DataFrame:
    """Per name: matching commands, and distinct parent texts compared case-insensitively."""
    counted = matches.groupBy("procedure_name").agg(F.count(F.lit(1)).alias("total_requests"),
                                                   F.count_distinct(F.lower("parent_text")).alias("unique_requests"))
    return _for_every_name(names, counted, "unique_requests", F.lit(0).cast("long"))


SKETCH_SIZE = 15  # 2^15 registers of 1 byte: a standard error of 0.5%, so 5% is ten times that
SKETCHES = "procedure_name string, total_requests long, requests binary"


def request_sketches(matches: DataFrame) -> DataFrame:
    """Per name: matching commands, and a sketch of their distinct parent texts that can be merged with others."""
    return matches.groupBy("procedure_name").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.hll_sketch_agg(F.lower("parent_text"), SKETCH_SIZE).alias("requests"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One row per name from sketches of any number of document sets, as if all had been read at once."""
    return sketches.groupBy("procedure_name").agg(F.sum("total_requests").alias("total_requests"),
                                                  F.hll_union_agg("requests").alias("requests"))


def approximate_counts(sketches: DataFrame, names: DataFrame) -> DataFrame:
    """As ``request_counts``, with the distinct requests estimated from one sketch per name."""
    counted = sketches.select("procedure_name", "total_requests",
                              F.hll_sketch_estimate("requests").cast("double").alias("approx_unique"))
    return _for_every_name(names, counted, "approx_unique", F.lit(0.0))


def _leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = [(p, *leaf) for p, c in zip(b["path"], b["content"]) for leaf in xmldoc.plan_leaves(c)]
        yield pd.DataFrame(rows, columns=[f.name for f in LEAF_SCHEMA.fields])


def plan_leaf_costs(plan_documents: DataFrame) -> DataFrame:
    """Leaf operators of each saved plan ranked by estimated subtree cost, cheapest first.

    The rank is computed with the leaves while the document is parsed, so no
    window shuffle is needed.  Costs become exact DECIMAL(28,12).
    """
    ship_package(plan_documents.sparkSession)
    leaves = _dealt(plan_documents.select("path", "content")).mapInPandas(_leaves, LEAF_SCHEMA)
    return leaves.select("path", "node_id", "physical_op",
                         F.expr("try_cast(cost_text as decimal(28,12))").alias("cost"), "rank")
