"""The training-data operators applied to a tables folder: what each run returns per document, page or conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm import (decontamination, filter_audit, html_text, katz, mixing, packing, personal_data, simhash,
                           toxicity, wavelet)
from loadscope.llm.texts import read_texts
from loadscope.llm.tokens import tokenizer_path
from loadscope.session import run_folder, settle

BROADCAST_LABELS = 2_000_000  # 12 bytes each


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return simhash.near_duplicates(read_texts(spark, tables_dir, "documents"), shingle=3, radius=3)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in 1,024-token training sequences, with a checksum of its ids."""
    pieces = packing.pack(read_texts(spark, tables_dir, "documents"), tokenizer_path(), window=1024)
    return pieces.select("id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset").withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in 13-word benchmark passages, which items they are, and whether it is contaminated."""
    found = decontamination.find_benchmark_text(read_texts(spark, tables_dir, "documents"),
                                                read_texts(spark, tables_dir, "benchmark"))
    hit = decontamination.hit_words()
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        decontamination.contaminated(hit, F.col("n_words")).alias("contaminated"))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as wavelet-matrix token shards and report what the files hold per document."""
    folder = run_folder(spark, "token-shards")
    wavelet.write_shards(read_texts(spark, tables_dir, "documents"), folder, tokenizer_path())
    stored = wavelet.read_documents(spark, folder)
    return stored.select(F.col("id").alias("doc_id"), "start", F.floor(F.length("tokens") / 4).alias("n_tokens"),
                         F.crc32("tokens").alias("ids_crc32"))


def _remainder(divisor: int):
    """CRC-32 of a document's id, written out in digits, modulo ``divisor``: a fixed way to hold documents out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def train_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.Classifier:
    """Fit the toxicity classifier to the labelled documents outside the held-out quarter."""
    labels = read_texts(spark, tables_dir, "labels").select("doc_id", "toxic")
    labels = labels.where(_remainder(4) != 2)
    if labels.count() <= BROADCAST_LABELS:  # so that texts stay where they are; a shuffle join takes any number
        labels = F.broadcast(labels)
    return toxicity.train(read_texts(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the quarter of documents whose labels were never learned from."""
    scored = toxicity.score(read_texts(spark, tables_dir, "documents"), train_toxicity(spark, tables_dir))
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: rule matches per kind, and all spans with those the trees added."""
    found = personal_data.find_personal_data(read_texts(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.written("base"), 256).alias("base_sha256"),
                        personal_data.written("spans").alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    found = html_text.extract_text(read_texts(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a Katz bigram model that never saw the held-out seventh."""
    docs = read_texts(spark, tables_dir, "documents").select("doc_id", "text")
    scored = katz.score_texts(docs, _remainder(7) != 2)
    return scored.withColumn("held_out", _remainder(7) == 2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, beside its source's size and target."""
    docs = read_texts(spark, tables_dir, "documents")
    sized = settle(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                               mixing.draw("doc_id", "text").alias("draw")), "sizes")
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, at each place of each order of the filters."""
    labels = read_texts(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    failures = filter_audit.quality_failures(read_texts(spark, tables_dir, "documents"))
    rows = failures.join(labels, "doc_id", "left").withColumn("part", F.coalesce("source", F.lit("")))
    return filter_audit.audit(rows, "part", filter_audit.QUALITY_FILTERS, ["good", "toxic"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        F.col("good_removed").alias("good_lost"), F.col("toxic_removed").alias("toxic_lost"), "shapley")
