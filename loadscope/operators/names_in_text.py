"""Which names of a list occur in texts, found in one pass over each text.

All names form one automaton (Aho-Corasick), so the time depends on the length of the
texts and the matches in them, not on the number of names.  A list too long for one
automaton is cut into blocks of bounded size, each with an automaton of its own; all
of them see a text while it is in memory.
"""

from __future__ import annotations

import uuid
from functools import lru_cache, reduce

import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.session import ship_package

BLOCK_CHARACTERS = 2_000_000  # an automaton takes up to about 100 bytes per character


class _Block:
    """Names and the keys under which each is listed, shared with the tasks."""

    def __init__(self, names: Broadcast):
        self.token, self.names = uuid.uuid4().hex, names

    def __hash__(self) -> int:
        return hash(self.token)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Block) and other.token == self.token


@lru_cache(maxsize=8)
def _automaton(block: _Block):
    import ahocorasick

    found = ahocorasick.Automaton()
    for name, keys in block.names.value.items():
        if name:
            found.add_word(name, (name, keys))
    found.make_automaton()
    return found


def _matches(block: _Block, text: str | None, key: str | None) -> list[str]:
    if text is None or key is None:
        return []
    automaton = _automaton(block)
    found = {name for _, (name, keys) in automaton.iter(text) if key in keys} if len(automaton) else set()
    if key in block.names.value.get("", ()):
        found.add("")
    return sorted(found)


def _search(block: _Block):
    def search(texts: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series([_matches(block, text, key) for text, key in zip(texts, keys)], dtype=object)

    return F.pandas_udf(search, "array<string>")


def names_in_text(texts: DataFrame, names: DataFrame, text: str, name: str, found: str, key: str | None = None,
                  block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Add ``found``: the names of ``names`` that the column ``text`` contains, each once.

    With ``key``, only names listed under the row's own value of that column (of both
    frames) count.  Upper and lower case differ.  An empty name occurs in every text; a null
    text or key matches nothing.
    """
    spark = texts.sparkSession
    ship_package(spark)
    group = F.col(key).cast("string") if key else F.lit("")
    listed = names.select(F.col(name).alias("name"), group.alias("key")).where("name is not null and key is not null").groupBy(
        "name").agg(F.collect_set("key").alias("keys"))
    characters = listed.agg(F.sum(F.length("name") + 1)).first()[0] or 0
    blocks = -(-characters // block_characters) or 1
    number = F.pmod(F.xxhash64("name"), F.lit(blocks))
    parts = []
    for i in range(blocks):
        rows = listed.where(number == i).toLocalIterator()
        block = _Block(spark.sparkContext.broadcast({r["name"]: frozenset(r["keys"]) for r in rows}))
        parts.append(_search(block)(F.col(text), group))
    return texts.withColumn(found, reduce(lambda a, b: F.concat(a, b), parts))
