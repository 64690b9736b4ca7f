"""Estimated request counts against exact ones, on requests made up for the test, and documents added later."""

import os
import shutil

from pyspark.sql import functions as F

from loadscope.operators import documents as D
from loadscope.plans import document_jobs


def test_every_name_is_within_five_percent(spark):
    sizes = [1, 2, 3, 10, 50, 200, 1000, 4000, 20000, 150000] * 4
    names = spark.createDataFrame([(f"p{i}", n) for i, n in enumerate(sizes)], "procedure_name string, n int")
    matches = names.select("procedure_name", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i")).select(
        "procedure_name", F.concat_ws("-", "procedure_name", "i").alias("parent_text"))
    first, second = matches.where("hash(parent_text) % 3 = 0"), matches.where("hash(parent_text) % 4 <> 1")
    merged = D.merge_sketches(D.request_sketches(first).unionByName(D.request_sketches(second)))
    exact = first.union(second).groupBy("procedure_name").agg(F.count_distinct("parent_text").alias("exact"), F.count("*").alias("k"))
    rows = D.approximate_counts(merged, names).join(exact, "procedure_name", "left").collect()
    assert len(rows) == len(sizes)
    for row in rows:
        assert abs(row["approx_unique"] - (row["exact"] or 0)) <= 0.05 * (row["exact"] or 0)
        assert row["total_requests"] == (row["k"] or 0)


def test_only_new_documents_are_read(spark, data_root, scratch):
    whole, first = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "first")
    os.makedirs(first)
    shutil.copyfile(os.path.join(whole, "name_lists.parquet"), os.path.join(first, "name_lists.parquet"))
    documents = spark.read.parquet(os.path.join(whole, "trace_documents.parquet"))
    documents.where("hash(path) % 2 = 0").write.parquet(os.path.join(first, "trace_documents.parquet"))
    store = os.path.join(scratch, "store")
    rows = lambda frame: sorted(map(tuple, frame.collect()))
    assert rows(document_jobs.approx_unique_requests(spark, first, store)) == rows(document_jobs.approx_unique_requests(spark, first))
    for _ in range(2):  # nothing is new the second time
        assert rows(document_jobs.approx_unique_requests(spark, whole, store)) == rows(document_jobs.approx_unique_requests(spark, whole))
    exact = {r["procedure_name"]: (r["total_requests"], float(r["unique_requests"]))
             for r in document_jobs.catalog_requests(spark, whole).collect()}
    assert {r[0]: (r[1], r[2]) for r in rows(document_jobs.approx_unique_requests(spark, whole))} == exact
