"""Stored tables: versioned tables, stage replacement, history appends, lists.

No transactional table format is assumed.  A table that is rewritten as a
whole (candidates, procedure_stats, dependent_tables) is written as a new
version folder named by a caller-chosen version id, so a retried write of the
same version overwrites only its own files and never a folder being read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CANDIDATES_SCHEMA = T.StructType([
    T.StructField("database_name", T.StringType()), T.StructField("schema_name", T.StringType()),
    T.StructField("procedure_name", T.StringType()), T.StructField("stage", T.IntegerType()),
    T.StructField("objective_weight", T.IntegerType())])


def version_path(table_dir: str, version: int) -> str:
    return os.path.join(table_dir, f"version={int(version):012d}")


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as version ``version`` of a table; rewriting the same version is harmless."""
    path = version_path(table_dir, version)
    df.write.mode("overwrite").parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Highest complete version of a table folder, or None when it has none."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            v = int(name.split("=", 1)[1])
            best = v if best is None or v > best else best
    return best


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    v = latest_version(spark, table_dir)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(table_dir, v))


def replace_stage(candidates: DataFrame | None, rows: DataFrame, stage: int) -> DataFrame:
    """Candidates with every row of ``stage`` replaced by ``rows``; other stages stay.

    An empty ``rows`` clears the stage.
    """
    new_rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in CANDIDATES_SCHEMA.fields]) \
        .filter(F.col("stage") == stage)
    if candidates is None:
        return new_rows
    kept = candidates.select(*[F.col(f.name).cast(f.dataType) for f in CANDIDATES_SCHEMA.fields]) \
        .filter(F.col("stage") != stage)
    return kept.unionByName(new_rows)


def check_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that repeat or have a null or empty part, with their count and kind."""
    missing = F.lit(False)
    for c in key:
        missing = missing | F.col(c).isNull() | (F.col(c).cast("string") == "")
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("count"), F.max(missing.cast("int")).alias("m"))
    return (counted.filter(F.col("count") > 1).select(*key, F.lit("repeat").alias("kind"), "count")
            .unionByName(counted.filter(F.col("m") == 1).select(*key, F.lit("null").alias("kind"), "count")))


CANDIDATE_KEY = ["database_name", "schema_name", "procedure_name", "stage"]


def store_stage(spark: SparkSession, store: str, rows: DataFrame, stage: int) -> str:
    """Replace one stage of the stored candidates table as a new version.

    The key is checked first: rows whose key repeats or has an empty part are
    not written but set aside in ``<store>/candidates_rejected`` with their kind.
    """
    table_dir = os.path.join(store, "candidates")
    current = latest_version(spark, table_dir)
    version = 0 if current is None else current + 1
    rows = rows.filter(F.col("stage") == stage).persist()
    bad = check_key(rows, CANDIDATE_KEY)
    if bad.limit(1).count() > 0:
        bad.withColumn("version", F.lit(version)).write.mode("append").parquet(
            os.path.join(store, "candidates_rejected"))
        rows = _without(rows, bad, list(CANDIDATE_KEY))
    previous = None if current is None else spark.read.schema(CANDIDATES_SCHEMA).parquet(version_path(table_dir, current))
    merged = replace_stage(previous, rows, stage)
    path = write_version(merged, table_dir, version)
    rows.unpersist()
    return path


def replace_table(spark: SparkSession, store: str, name: str, rows: DataFrame) -> str:
    """Replace a whole stored table (for example dependent_tables) with a new version."""
    table_dir = os.path.join(store, name)
    current = latest_version(spark, table_dir)
    return write_version(rows, table_dir, 0 if current is None else current + 1)


def _without(rows: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` that equal none of ``others`` in ``columns``; nulls are equal to each other."""
    right = others.select(*[F.col(c).alias(f"_other_{i}") for i, c in enumerate(columns)])
    same = [F.col(c).eqNullSafe(F.col(f"_other_{i}")) for i, c in enumerate(columns)]
    return rows.join(right, same, "left_anti")


def append_history(spark: SparkSession, rows: DataFrame, path: str, ts_col: str = "poll_ts",
                   key: list[str] | None = None, max_records_per_file: int = 0) -> None:
    """Append rows to a history partitioned by date, skipping rows it already holds.

    Rows are compared by ``key``, or whole without one: never by hashed ids alone, so
    two keys that share an id are both kept.  Only the days that the new rows touch
    are read back, however old, so a retried append costs one pruned scan and leaves
    no repeated rows.
    """
    dated = rows.withColumn("poll_date", F.to_date(ts_col)).persist()
    new = dated
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    if root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root):
        days = [r["poll_date"] for r in dated.select("poll_date").distinct().collect()]
        touched = F.col("poll_date").isin([d for d in days if d is not None])
        if None in days:
            touched = touched | F.col("poll_date").isNull()
        new = _without(dated, spark.read.schema(dated.schema).parquet(path).where(touched), key or dated.columns)
    new.write.mode("append").option("maxRecordsPerFile", max_records_per_file).partitionBy("poll_date").parquet(path)
    dated.unpersist()


def read_history(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a history, or none where nothing was appended yet."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    if not root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_text_list(names: DataFrame, column: str, path: str) -> None:
    """Replace a text list with one value per line."""
    names.select(F.col(column).alias("value")).coalesce(1).write.mode("overwrite").text(path)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append rejected rows (with their reason) to a quarantine folder."""
    rows.write.mode("append").parquet(path)
