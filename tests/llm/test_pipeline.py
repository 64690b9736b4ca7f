"""Stages of the corpus pipeline on small tables made up for the tests, with nulls, repeats and extra columns."""

import os
import random

import pytest

import corpus_pipeline
from loadscope.llm.texts import SCHEMAS

COLUMNS = SCHEMAS["documents"] + ", id int, row string, score string"  # extra columns named like inner ones


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def rows(spark, *pairs):
    found = [(i, text, None, "s", len(text or ""), 1, "r", None) for i, text in pairs]
    return spark.createDataFrame(found, COLUMNS)


@pytest.fixture()
def tables(spark, scratch):
    """Labelled insults (made up for the test) and one benchmark passage."""
    texts = [(i, f"{words(i, 12)} {'dimwit' if i % 3 == 0 else ''}") for i in range(240)]
    rows(spark, *texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i, _ in texts], SCHEMAS["labels"]).write.parquet(
        os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, words(900, 20)), (2, None)], SCHEMAS["benchmark"]).write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    return scratch


def result(stage, spark, docs, tables):
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns and stage(spark, docs.limit(0), tables).count() == 0
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=repr)


def test_toxic_documents_go(spark, tables):
    clean = [(1, words(500, 12)), (None, words(501, 12)), (2, None), (3, ""), (3, "")]
    docs = rows(spark, *clean, (4, f"{words(502, 12)} dimwit"), (None, f"{words(503, 12)} dimwit"))
    assert result(corpus_pipeline.drop_toxic, spark, docs, tables) == sorted(clean, key=repr)


def test_one_document_of_each_group_stays(spark, tables):
    same = words(600, 60)
    docs = rows(spark, (5, same), (4, same.upper()), (None, same), (7, None), (8, ""), (9, words(601, 60)), (9, words(601, 60)),
                (9, words(602, 60)))
    assert result(corpus_pipeline.drop_near_duplicates, spark, docs, tables) == sorted(
        [(4, same.upper()), (7, None), (9, words(601, 60)), (9, words(602, 60))], key=repr)


@pytest.mark.parametrize("broadcast_rows", [corpus_pipeline.BROADCAST_ROWS, 0])
def test_benchmark_passages_go(spark, tables, monkeypatch, broadcast_rows):
    monkeypatch.setattr(corpus_pipeline, "BROADCAST_ROWS", broadcast_rows)
    clean = [(1, words(700, 30)), (1, words(700, 30)), (2, None), (None, "")]
    docs = rows(spark, *clean, (1, f"{words(701, 30)} {words(900, 20)}"), (None, words(900, 20)))
    assert result(corpus_pipeline.drop_benchmark_text, spark, docs, tables) == sorted(clean, key=repr)


def test_personal_data_is_named_not_shown(spark, tables):
    # an address made up for the test
    docs = rows(spark, (1, "mail ann@a.example now"), (1, "mail ann@a.example now"), (None, None), (2, ""))
    found = corpus_pipeline.redact_personal_data(spark, docs, tables).collect()
    assert sorted(((r["doc_id"], r["text"], r["n_chars"], r["row"]) for r in found), key=repr) == sorted(
        [(1, "mail [EMAIL] now", 16, "r")] * 2 + [(None, None, 0, "r"), (2, "", 0, "r")], key=repr)
    assert corpus_pipeline.redact_personal_data(spark, docs.limit(0), tables).count() == 0
