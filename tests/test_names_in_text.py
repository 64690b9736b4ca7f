"""Name search against a plain containment test, on texts made up for the test."""

import random

import pytest

from loadscope.operators.names_in_text import names_in_text


@pytest.mark.parametrize("block_characters", [40, 2_000_000])
def test_finds_what_a_containment_test_finds(spark, block_characters):
    rng = random.Random(9)
    word = lambda n: "".join(rng.choices("abé ", k=rng.randint(0, n)))
    names = [(rng.choice(["x", "y", None]), rng.choice([word(4), word(3), None])) for _ in range(80)] + [("x", "")]
    texts = [(i, rng.choice(["x", "y", "z", None]), rng.choice([word(60), word(10), None])) for i in range(200)]
    texts.append((200, "x", "ab" * 200000))
    left, right = spark.createDataFrame(texts, "id int, k string, text string"), spark.createDataFrame(names, "k string, name string")
    for key in ("k", None):
        got = names_in_text(left, right, "text", "name", "found", key, block_characters).select("id", "found").collect()
        expected = {i: {n for listed, n in names if n is not None and text is not None and n in text
                        and (key is None or listed is not None and listed == k)} for i, k, text in texts}
        assert len(got) == len(texts) and all(len(r["found"]) == len(set(r["found"])) for r in got)
        assert {r["id"]: set(r["found"]) for r in got} == expected


def test_no_names(spark):
    texts = spark.createDataFrame([("some text",)], "text string")
    got = names_in_text(texts, spark.createDataFrame([], "name string"), "text", "name", "found").collect()
    assert got[0]["found"] == []
