"""Prepare a corpus for training: from raw documents to packed token sequences.

``run(spark, tables_dir)`` reads ``documents`` (with ``labels`` and ``benchmark`` from
the same folder) and applies the stages in order.  Each stage's result is written to
the session's shared folder and read again, so a lost executor costs at most one
stage.  All stages but the last return the columns of their input.

Rows are told apart by id and text.  Repeated rows, null ids and null texts pass
through every stage; only near-duplicate removal merges rows that are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm import decontamination, jobs, packing, personal_data, simhash, toxicity
from loadscope.llm.texts import read_texts
from loadscope.llm.tokens import tokenizer_path
from loadscope.session import settle

KEY, REPEATS = "_row_key", "_repeats"
BROADCAST_ROWS = 1_000_000  # keys of about 60 bytes


def _keyed(docs: DataFrame) -> DataFrame:
    """Add what tells a row apart: its id, and a digest of its text for rows that share one or have none."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.withColumn(KEY, F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                                         digest.alias("digest")))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with a toxicity score at or above the threshold."""
    score = toxicity.scorer(spark, jobs.train_toxicity(spark, tables_dir))
    return docs.where(score(F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group within 3 bits of SimHash over 3-word shingles.

    Texts are shuffled once and only those of repeated rows are sorted.
    """
    groups = simhash.near_duplicates(_keyed(docs), KEY, shingle=3, radius=3)
    first = groups.where(F.col(KEY) == F.col("component_id")).groupBy(KEY).agg(F.count("*").alias(REPEATS))
    kept = _keyed(docs).join(settle(first, "kept").hint("shuffle_hash"), KEY)
    repeated = kept.where(F.col(REPEATS) > 1).dropDuplicates([KEY])
    return kept.where(F.col(REPEATS) == 1).unionByName(repeated).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents of whose words a twentieth or more lies in benchmark passages."""
    found = decontamination.find_benchmark_text(_keyed(docs), read_texts(spark, tables_dir, "benchmark"), KEY)
    rejected = found.where(decontamination.contaminated(decontamination.hit_words(), F.col("n_words"))).select(KEY)
    rejected = settle(rejected, "contaminated")
    # A short list goes to the texts; a long one meets them in a shuffle.
    way = "broadcast" if rejected.count() <= BROADCAST_ROWS else "shuffle_hash"
    return _keyed(docs).join(rejected.hint(way), KEY, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and update their lengths."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")  # whole rows as ids: nothing to join afterwards
    found = personal_data.find_personal_data(rows, "row")
    clean = found.withColumn("clean", personal_data.redact(F.col("row.text"), F.col("spans")))
    length = F.when(F.size("spans") > 0, F.length("clean").cast("long")).otherwise(F.col("row.n_chars"))
    changed = {"text": F.col("clean"), "n_chars": length}
    return clean.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut all texts into pieces of 1,024-token training sequences, with the pieces' token ids."""
    return packing.pack(docs, tokenizer_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; returns the packed pieces."""
    docs = read_texts(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), name)
    return docs
