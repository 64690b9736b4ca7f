"""Table schemas, readers and small text helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One text table of a tables folder; a column stored as another integer width keeps its values."""
    found = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    wanted = T.StructType.fromDDL(SCHEMAS[name])
    return found.select(*[found[f.name].cast(f.dataType).alias(f.name) for f in wanted])


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, as UTF-8.

    ``bytes.lower`` and ``bytes.split`` touch ASCII only, so letters of other
    scripts and wide spaces stay part of their words.  Null has no words.
    """
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def map_rows(df: DataFrame, function: Callable[[Iterable[dict]], Iterator[dict]], schema: str,
             rows_per_batch: int = 2000) -> DataFrame:
    """Run a generator over the rows of each partition, in Arrow batches.

    ``function`` gets an iterator of dicts and yields dicts with the columns of
    ``schema``; output is sent every ``rows_per_batch`` rows, or sooner when long
    values pile up, so memory does not grow with the partition.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    return df.mapInArrow(_Batches(function, arrow, rows_per_batch), schema)


def row_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches as dicts, a few hundred at a time."""
    for batch in batches:
        names = batch.schema.names
        for start in range(0, batch.num_rows, 256):
            for values in zip(*[column.to_pylist() for column in batch.slice(start, 256).columns]):
                yield dict(zip(names, values))


class _Batches:
    BYTES = 16 << 20

    def __init__(self, function: Callable, schema: pa.Schema, rows: int):
        self.function, self.schema, self.rows = function, schema, rows

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        for row in self.function(row_dicts(batches)):
            held.append(row)
            size += sum(len(v) for v in row.values() if isinstance(v, (str, bytes, list)))
            if len(held) >= self.rows or size >= self.BYTES:
                yield pa.RecordBatch.from_pylist(held, schema=self.schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=self.schema)
