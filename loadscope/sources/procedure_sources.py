"""Procedure source files: one row per file with its name parts.

The export holds ``path`` and ``text``.  Files laid out as folders on disk can
be read with :func:`read_source_folder` into the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.functions import dml


def decoded(content: Column) -> Column:
    """File bytes as text: UTF-16 where a byte order mark says so, else UTF-8; the mark is dropped."""
    head = F.hex(F.substring(content, 1, 2))
    utf8_bom = F.hex(F.substring(content, 1, 3)) == "EFBBBF"
    after = lambda mark: F.substring(content, F.lit(mark + 1), F.length(content))
    return F.when(head == "FFFE", F.decode(after(2), "UTF-16LE")) \
        .when(head == "FEFF", F.decode(after(2), "UTF-16BE")) \
        .when(utf8_bom, F.decode(after(3), "UTF-8")) \
        .otherwise(F.decode(content, "UTF-8"))


def encoding_of(content: Column) -> Column:
    """The encoding that a file's byte order mark names; UTF-8 without one."""
    head = F.hex(F.substring(content, 1, 2))
    return F.when(head == "FFFE", "utf-16le").when(head == "FEFF", "utf-16be").otherwise("utf-8")


def _empty_files(spark: SparkSession, folder: str, glob: str) -> list[tuple[str, str]]:
    """Files without content, which Spark's file readers leave out, as (path, "")."""
    jvm = spark.sparkContext._jvm
    wanted = jvm.org.apache.hadoop.fs.Path(folder, glob)
    found = wanted.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(wanted) or []
    return [(status.getPath().toString(), "") for status in found
            if status.getLen() == 0 and status.isFile() and status.getPath().getName()[0] not in "._"]


def read_source_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every file directly in ``folder`` (not recursive, any extension) as (path, text)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder))
    texts = files.select(F.col("path"), decoded(F.col("content")).alias("text"))
    empty = _empty_files(spark, folder, glob)
    return texts.unionByName(spark.createDataFrame(empty, "path string, text string")) if empty else texts


def source_files(sources: DataFrame) -> DataFrame:
    """Name parts of each file: file name, base name, extension, schema and procedure."""
    fname = dml.file_name(F.col("path"))
    base = dml.base_name(fname)
    dotted = base.contains(".")
    return sources.select(
        "path", fname.alias("file_name"), base.alias("base_name"), dml.extension(fname).alias("extension"),
        F.when(dotted, F.regexp_extract(base, r"^([^.]*)\.", 1)).alias("schema_name"),
        F.when(dotted, F.regexp_extract(base, r"^[^.]*\.(.*)$", 1)).otherwise(base).alias("procedure_name"),
        dml.line_count(F.coalesce(F.col("text"), F.lit(""))).alias("line_count"),
        "text")


def flag_dml(sources: DataFrame, *also: str) -> DataFrame:
    """Per file: whether a line looks data-changing, and whether it is a report procedure.

    Columns named in ``also`` are kept.
    """
    fname = dml.file_name(F.col("path"))
    return sources.select("path", *also, dml.has_dml(F.col("text")).alias("has_dml"),
                          fname.rlike(dml.REPORT_NAME_PATTERN).alias("excluded"))


# A keyword as a whole word, and behind it the name it applies to: parts in brackets or of identifier characters,
# joined by dots.  The name is only looked at, so that a keyword in its place counts too ("DELETE FROM t").
_LETTER = r"[\p{L}\p{Nd}_@#$]"
_PART = rf"(?:\[[^\[\]]*\]|{_LETTER}+)"
TABLE_USE = rf"(?i)(?<!{_LETTER})(?:FROM|JOIN|INTO|INSERT|UPDATE|DELETE|MERGE)(?=\s+({_PART}(?:\.{_PART})*))"


def named_tables(sources: DataFrame) -> DataFrame:
    """(path, table_name, uses): how often each file names something where a statement expects a table.

    Names are reduced to their last part, lower-cased.  Comments and strings count as text.
    """
    names = sources.select("path", F.explode(F.regexp_extract_all("text", F.lit(TABLE_USE), F.lit(1))).alias("name"))
    last = F.regexp_replace(F.regexp_extract("name", f"({_PART})$", 1), r"^\[|\]$", "")
    return names.groupBy("path", F.lower(F.rtrim(last)).alias("table_name")).agg(F.count(F.lit(1)).alias("uses"))


def exclude_by_name(sources: DataFrame, pattern: str = "usp_rpt") -> DataFrame:
    """Drop files whose file name contains ``pattern`` (unanchored, any case)."""
    return sources.filter(~dml.file_name(F.col("path")).rlike("(?i)" + pattern))


def non_dml_procedures(sources: DataFrame) -> DataFrame:
    """Base names of read-only, non-report source files."""
    fname = dml.file_name(F.col("path"))
    return (sources.filter(~dml.has_dml(F.col("text")) & ~fname.rlike(dml.REPORT_NAME_PATTERN))
            .select("path", dml.base_name(fname).alias("base_name")))


def read_document_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Trace or plan files of a folder as (path, content), decoded by their byte order mark.

    Files starting with a UTF-16 mark are decoded as UTF-16 (the saved-plan
    default); others as UTF-8, with a UTF-8 mark dropped.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", decoded(F.col("content")).alias("content"))
