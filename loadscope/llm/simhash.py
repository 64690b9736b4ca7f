"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it set.  To find all fingerprints within ``r`` differing
bits, each bit position gets a non-zero vector of ``r + 1`` bits; table ``v``
keeps the positions whose vector has an odd product with ``v``.  Any ``r``
differing positions leave some ``v`` orthogonal to all of their vectors, so every
pair within the radius agrees in that table: no pair is missed, unlike with
random bit samples.

Equal fingerprints are joined first, so a text copied a million times is one row
afterwards.  A table's bucket is compared inside one task and returns one link
per member, not its pairs.  Buckets above ``BUCKET`` members take another exact
way: a pair within 3 bits shares a value that is one step from one of them and
at most two from the other, so values that some member reaches in one step tie
together all members that reach them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.components import connected_components
from loadscope.llm.texts import ascii_words, map_rows
from loadscope.session import settle

BITS = 64
SEED = 42
BUCKET = 16_384  # fingerprints compared directly: at most about a second of one task


def fingerprint(words: list[bytes], shingle: int) -> int:
    """SimHash of the words as a signed 64-bit number; 0 without words.

    Shingles are ``shingle`` words joined by a space, repeats included; fewer words
    make one shingle.  Hashes are XXH64 with seed 42, added up in blocks.
    """
    from xxhash import xxh64_intdigest

    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, 1 << 15):
        part = words[start:min(start + (1 << 15), count) + shingle - 1]
        parts = zip(*[part[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
        hashes = np.array([xxh64_intdigest(b" ".join(p), SEED) for p in parts], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def masks(radius: int) -> list[int]:
    """One mask per table, as signed numbers: ``2 ** (radius + 1) - 1`` of them."""
    size = (1 << (radius + 1)) - 1
    vectors = [i % size + 1 for i in range(BITS)]
    return [int(np.array([sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2)],
                         dtype=np.uint64).view(np.int64)[0]) for v in range(1, size + 1)]


class _Fingerprints:
    def __init__(self, shingle: int):
        self.shingle = shingle

    def __call__(self, rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            yield {"id": row["id"], "bits": fingerprint(ascii_words(row["text"]), self.shingle)}


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """(id, bits) of every row; a null text has no words and fingerprint 0."""
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_rows(rows, _Fingerprints(shingle), f"id {kind}, bits long", 5000)


class _Links:
    """Links inside buckets: each member to the first of the members it reaches within the radius."""

    def __init__(self, radius: int):
        self.radius = radius

    def __call__(self, rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            left = np.array(row["members"], dtype=np.int64)
            while len(left) > 1:
                root, reached, left = left[0], [left[0]], left[1:]
                while reached and len(left):
                    near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= self.radius
                    new = left[near].tolist()
                    reached += new
                    left = left[~near]
                    for member in new:
                        yield {"a": int(root), "b": member}


def _signed(positions: tuple[int, ...]) -> int:
    return int(np.array([sum(1 << p for p in positions)], dtype=np.uint64).view(np.int64)[0])


def _crowded_links(members: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprints of over-full buckets, through shared values near them."""
    near = (radius - 1) // 2 if radius > 2 else radius // 2
    far = radius - near
    steps = [(k, _signed(c)) for k in range(far + 1) for c in combinations(range(BITS), k)]
    flips: Column = F.array(*[F.lit(s) for _, s in steps])
    reach = members.select("bits", F.posexplode(flips).alias("i", "flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("value"),
        (F.col("i") < sum(1 for k, _ in steps if k <= near)).alias("close"))
    hubs = reach.groupBy("value").agg(F.min(F.when(F.col("close"), F.col("bits"))).alias("a"),
                                      F.count("*").alias("n")).where("a is not null and n > 1")
    return reach.join(hubs, "value").where("a <> bits").select("a", F.col("bits").alias("b"))


def link_fingerprints(found: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """(a, b) links that connect all distinct ``bits`` within ``radius`` differing bits, directly or in steps."""
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.lit(m).alias("mask")) for i, m in enumerate(masks(radius))])
    keys = found.select("bits", F.explode(tables).alias("x")).select(
        F.col("x.t").alias("t"), F.col("bits").bitwiseAND(F.col("x.mask")).alias("kept"), "bits")
    sizes = keys.groupBy("t", "kept").agg(F.count("*").alias("n")).where("n > 1")
    shared = settle(keys.join(sizes, ["t", "kept"]), "buckets")
    groups = shared.where(F.col("n") <= bucket).groupBy("t", "kept").agg(F.collect_list("bits").alias("members"))
    links = map_rows(groups.select("members"), _Links(radius), "a long, b long", 20_000)
    crowded = shared.where(F.col("n") > bucket).select("bits").distinct()
    if not crowded.isEmpty():
        links = links.unionByName(_crowded_links(crowded, radius))
    return links


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over links of
    at most ``radius`` differing bits, the row's own included.  Ids may be of any
    ordered type.  Rows with a null id are compared too; they never name a group
    that has an id.  Texts without words share fingerprint 0 and are linked like
    others.  An empty table gives no rows; other columns are not read.
    """
    found = settle(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    distinct = settle(found.groupBy("bits").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct.select("bits"), radius))
    grouped = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("bits", "component_id")
    return found.join(named, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
