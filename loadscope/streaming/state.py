"""State of streams whose stored results stay open to late rows.

``SlicedTable`` keeps a table in slices, of which a batch rewrites only those that it
changes.  ``PeriodLog`` keeps rows for good, by time.  ``Series`` keeps readings per key in
time order on top of both: new readings come back together with the stored ones
before and after them, at the same cost however much is stored.

A batch only ever reads what earlier batches wrote, and overwrites what an earlier
attempt at the same batch left behind.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICES = 64


def slice_of(*columns: str, slices: int = SLICES) -> Column:
    """The slice that rows with these values belong to."""
    return F.pmod(F.xxhash64(*columns), F.lit(slices)).cast("int")


class _Files:
    """The file system that holds a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._fs = self.path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def names(self, folder: str) -> list[str]:
        root = self.path(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(root)] if self._fs.exists(root) else []

    def read(self, name: str) -> str:
        stream = self._fs.open(self.path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        stream = self._fs.create(self.path(name), True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def delete(self, name: str) -> None:
        self._fs.delete(self.path(name), True)


class SlicedTable:
    """A table in slices; each batch stores new versions of the slices it names and keeps the rest.

    An index per batch says which batch wrote each slice last.  Versions that this
    object wrote itself are removed once two later indexes do without them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema
        self._files = _Files(spark, folder)
        self._written: list[tuple[int, dict[str, int]]] = []

    def _index_before(self, batch_id: int | None) -> dict[str, int]:
        """Slice -> batch that wrote it, as of the last batch before ``batch_id`` (or of all)."""
        found = [int(n.split(".")[0]) for n in self._files.names(os.path.join(self.folder, "index"))
                 if n.endswith(".json") and n[0].isdigit()]
        found = [b for b in found if batch_id is None or b < batch_id]
        return json.loads(self._files.read(self._index_path(max(found)))) if found else {}

    def _index_path(self, batch_id: int) -> str:
        return os.path.join(self.folder, "index", f"{batch_id:012d}.json")

    def _slice_path(self, batch_id: int, number: str | int) -> str:
        return os.path.join(self.folder, f"batch={batch_id}", f"slice={number}")

    def slices(self, batch_id: int | None = None) -> list[int]:
        """The slices stored before ``batch_id`` (or by now), in order."""
        return sorted(int(s) for s in self._index_before(batch_id))

    def read(self, batch_id: int | None = None, slices: list[int] | None = None, number: bool = False) -> DataFrame:
        """Rows as stored before ``batch_id`` (or by the last batch), of all slices or those given.

        With ``number``, a column ``slice`` says where each row lies.
        """
        schema = f"{self.schema}, slice int" if number else self.schema
        index = self._index_before(batch_id)
        wanted = index if slices is None else [str(s) for s in slices if str(s) in index]
        paths = [self._slice_path(index[s], s) for s in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.folder).parquet(*paths)
        return rows.select(*[f.name for f in T.StructType.fromDDL(schema)])

    def write(self, rows: DataFrame, batch_id: int, slices: list[int]) -> None:
        """Replace the given slices by ``rows``, which name theirs in a column ``slice``."""
        if slices:
            rows.hint("rebalance", "slice").write.mode("overwrite").partitionBy("slice").parquet(
                os.path.join(self.folder, f"batch={batch_id}"))
        held = set(self._files.names(os.path.join(self.folder, f"batch={batch_id}"))) if slices else set()
        index = {s: b for s, b in self._index_before(batch_id).items() if int(s) not in slices}
        index |= {str(s): batch_id for s in slices if f"slice={s}" in held}
        self._files.write(self._index_path(batch_id), json.dumps(index))
        self._written = [(b, i) for b, i in self._written if b != batch_id] + [(batch_id, index)]
        while len(self._written) > 2:
            old, slices_then = self._written.pop(0)
            self._files.delete(self._index_path(old))
            own = {b for b, _ in self._written} | {old}
            for s, b in slices_then.items():
                if b in own and all(later.get(s) != b for _, later in self._written):
                    self._files.delete(self._slice_path(b, s))


def period_of(ts: str, hours: int = 24) -> Column:
    """Number of the span of so many hours, counted from 1970, that a zone-less timestamp lies in."""
    passed = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))
    return F.floor(passed / hours).cast("int")


class PeriodLog:
    """Rows kept for good in folders per span of time and batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, ts: str = "poll_ts", hours: int = 24):
        self.spark, self.folder, self.schema, self.ts, self.hours = spark, folder, schema, ts, hours
        self._files = _Files(spark, folder)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        placed = rows.withColumn("period", period_of(self.ts, self.hours)).withColumn("batch", F.lit(batch_id).cast("long"))
        placed.hint("rebalance", "period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "period", "batch").parquet(self.folder)

    def read(self, before: int | None = None, first: int | None = None, last: int | None = None) -> DataFrame:
        """Rows of batches before ``before``, with their ``batch``; only periods from ``first`` to ``last`` are opened."""
        periods = [n for n in self._files.names(self.folder) if n.startswith("period=")]
        numbers = {int(n.split("=")[1]): n for n in periods}
        inside = [n for i, n in numbers.items() if (first is None or i >= first) and (last is None or i <= last)]
        schema = f"{self.schema}, batch long"
        if not inside:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.folder).parquet(
            *[os.path.join(self.folder, n) for n in inside])
        names = [f.name for f in T.StructType.fromDDL(schema)]
        return (rows if before is None else rows.where(F.col("batch") < before)).select(*names)


class Series:
    """Readings per key in time order, open to late ones.

    ``schema`` names the key columns first, then ``poll_ts``, then what a reading holds.
    """

    def __init__(self, spark: SparkSession, folder: str, key: list[str], schema: str):
        self.key, self.point = key, [*key, "poll_ts"]
        self.columns = [f.name for f in T.StructType.fromDDL(schema)]
        self.latest = SlicedTable(spark, os.path.join(folder, "latest"), f"{schema}, first_poll timestamp_ntz")
        self.log = PeriodLog(spark, os.path.join(folder, "readings"), schema)

    def _beside(self, late: DataFrame, batch_id: int) -> DataFrame:
        """Stored readings of the keys with late rows, reaching past the nearest on both sides of each."""
        first, last = late.agg(F.min(period_of("poll_ts")), F.max(period_of("poll_ts"))).first()
        keys = late.select(*self.key).distinct()
        near = self.log.read(batch_id, first - 1, last + 1).select(*self.columns).join(keys, self.key, "left_semi")
        span = near.groupBy(*self.key).agg(F.min("poll_ts").alias("_from"), F.max("poll_ts").alias("_to"))
        # A neighbour that exists but lies beyond the days around it: look through all days.
        open_before = (F.col("first_poll") < F.col("poll_ts")) & F.coalesce(F.col("_from") >= F.col("poll_ts"), F.lit(True))
        open_after = (F.col("last_poll") > F.col("poll_ts")) & F.coalesce(F.col("_to") <= F.col("poll_ts"), F.lit(True))
        if late.join(span, self.key, "left").where(open_before | open_after).isEmpty():
            return near
        return self.log.read(batch_id).select(*self.columns).join(keys, self.key, "left_semi")

    def extend(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Store new readings; returns them with the stored ones beside them, told apart by ``stored``.

        In the result every new reading directly follows and precedes the same readings
        of its key as in the whole series.  Readings held already are left out.
        """
        readings = readings.select(*self.columns).dropDuplicates(self.point).persist()
        number = slice_of(*self.key[:1])
        slices, first, last = readings.agg(F.collect_set(number), F.min(period_of("poll_ts")),
                                           F.max(period_of("poll_ts"))).first()
        latest = self.latest.read(batch_id, slices)
        known = latest.select(*self.key, "first_poll", F.col("poll_ts").alias("last_poll"))
        late = readings.select(*self.point).join(known, self.key).where("poll_ts <= last_poll").persist()
        beside = latest.select(*self.columns).join(readings.select(*self.key).distinct(), self.key, "left_semi")
        fresh = readings
        if not late.isEmpty():
            beside = beside.unionByName(self._beside(late, batch_id)).dropDuplicates(self.point)
            fresh = readings.join(beside.select(*self.point), self.point, "left_anti")
        self.log.append(fresh, batch_id)
        rest = [c for c in self.columns if c not in self.point]
        newest = latest.unionByName(fresh.withColumn("first_poll", F.col("poll_ts"))).groupBy(*self.key).agg(
            F.max("poll_ts").alias("_last"), F.min("first_poll").alias("first_poll"),
            F.max_by(F.struct(*rest), "poll_ts").alias("_rest"))
        self.latest.write(newest.select(*self.key, F.col("_last").alias("poll_ts"), "_rest.*", "first_poll",
                                        number.alias("slice")), batch_id, slices)
        readings.unpersist()
        late.unpersist()
        added = self.log.read(None, first, last).where(F.col("batch") == batch_id).select(*self.columns)
        return beside.withColumn("stored", F.lit(True)).unionByName(added.withColumn("stored", F.lit(False)))
