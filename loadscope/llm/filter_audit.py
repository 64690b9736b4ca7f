"""Audit how filters overlap: what each one removes at every place of every order.

Rows are reduced to the set of filters that they fail, and counted per part and set.
For a set and an order, the step that removes a row is the smallest position among
the failed filters: a min-plus product of the matrix of sets (0 where failed, infinite
elsewhere) with the matrix of positions (the inverse of each order).  All other
figures follow from these steps and the weighted counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.texts import map_rows
from loadscope.session import settle

#: Short texts, repetitive words, many capitals, markup characters, exact copies.
QUALITY_FILTERS = "ABCDE"
MARKUP, CAPITALS = b"#$%&*|", bytes(range(65, 91))


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(orders, failed, steps) for every order and every set of failed filters.

    ``orders[p]`` lists the filters in the order applied, ``failed[m, f]`` says whether
    set ``m`` holds filter ``f`` (bit ``f`` of ``m``), and ``steps[m, p]`` is the step, from
    1, at which a row failing ``m`` goes; one more than the number of filters if it stays.
    """
    orders = np.array(list(permutations(range(filters))), dtype=np.int64)
    positions = np.argsort(orders, axis=1) + 1
    failed = (np.arange(1 << filters)[:, None] >> np.arange(filters)) & 1 == 1
    steps = np.full((len(failed), len(orders)), filters + 1)
    for f in range(filters):
        steps = np.minimum(steps, np.where(failed[:, f, None], positions[None, :, f], filters + 1))
    return orders, failed, steps


class _Report:
    """The report rows of one part at a time, from its counts per set of failed filters."""

    def __init__(self, letters: str, extra: list[str]):
        self.letters, self.extra = letters, extra

    def __call__(self, parts: Iterable[dict]) -> Iterator[dict]:
        n = len(self.letters)
        orders, failed, steps = removal_steps(n)
        names = ["".join(self.letters[f] for f in order) for order in orders]
        only = failed & (failed.sum(axis=1) == 1)[:, None]
        for part in parts:
            counts = np.zeros((1 + len(self.extra), len(failed)), dtype=np.int64)
            for entry in part["counts"]:
                counts[:, entry["failed"]] += [entry["rows"], *[entry[e] or 0 for e in self.extra]]
            rows = counts[0]
            # removed[w, p, s]: weight w of the rows that go at step s of order p.
            removed = np.zeros((len(counts), len(orders), n + 2), dtype=np.int64)
            for m in np.flatnonzero(counts.any(axis=0)):
                removed[:, np.arange(len(orders)), steps[m]] += counts[:, m, None]
            by_filter = np.take_along_axis(removed[0][:, 1:n + 1], np.argsort(orders, axis=1), axis=1).sum(axis=0)
            fails, unique = rows @ failed, rows @ only
            kept = rows.sum() - removed[0].cumsum(axis=1)
            for p, name in enumerate(names):
                for s, f in enumerate(orders[p], start=1):
                    gone = removed[:, p, s].tolist()
                    yield {"part": part["part"], "filter_order": name, "step": s, "kept": int(kept[p, s]),
                           "removed": gone[0], "redundant": int(fails[f]) - gone[0], "unique_fails": int(unique[f]),
                           "shapley": int(by_filter[f]), **{f"{e}_removed": g for e, g in zip(self.extra, gone[1:])}}


def audit(rows: DataFrame, part: str, letters: str, extra: list[str]) -> DataFrame:
    """What every filter does at every step of every order, per value of the column ``part``.

    ``rows`` has an integer ``failed`` whose bit i says that a row fails the filter named
    by ``letters[i]`` (at most 7 filters: the orders grow with the factorial).  Per part,
    order and step: ``kept`` rows after it, rows ``removed`` by it, ``redundant`` ones that
    fail its filter but went earlier, ``unique_fails`` that fail no other filter, and
    ``shapley``, the rows that the filter removes summed over all orders.  For each
    column in ``extra``, ``<name>_removed`` sums its values over the removed rows; nulls
    count 0.  A null part is a part of its own; without rows there is no part.
    """
    if not 0 < len(letters) <= 7:
        raise ValueError("an audit takes one to seven filters")
    counted = rows.groupBy(F.col(part).alias("part"), "failed").agg(
        F.count("*").alias("rows"), *[F.sum(F.col(e).cast("long")).alias(e) for e in extra])
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "rows", *extra)).alias("counts"))
    longs = ["kept", "removed", "redundant", "unique_fails", "shapley", *[f"{e}_removed" for e in extra]]
    return map_rows(parts, _Report(letters, extra), "part string, filter_order string, step int, "
                    + ", ".join(f"{c} long" for c in longs))


def _judge(rows: Iterable[dict]) -> Iterator[dict]:
    """Filters A to D (bits 0 to 3) for each text, and the digest that finds its copies."""
    for row in rows:
        text = row["text"] or ""
        data = text.encode("utf-8", "surrogatepass")
        words = data.split()
        failed = (len(words) < 50) + 2 * (100 * len(set(words)) < 65 * len(words))
        failed += 4 * (100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * len(text))
        failed += 8 * (len(data.translate(None, MARKUP)) < len(data))
        yield {"doc_id": row["doc_id"], "source": row["source"], "failed": failed, "digest": sha256(data).digest()}


def quality_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, source, failed) for ``docs(doc_id, source, text)``: which of the ``QUALITY_FILTERS`` each text fails.

    A: under 50 words.  B: distinct words under 65% of the words.  C: capitals A-Z over
    5% of the characters.  D: a markup character.  E: the same text as a document with
    a smaller id.  A null text is empty.  A document without an id neither is a copy nor
    has any; rows that share an id and a text are not copies of each other.
    """
    judged = settle(map_rows(docs.select("doc_id", "source", "text"), _judge,
                             "doc_id long, source string, failed int, digest binary"), "failures")
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Keyed by id as well as digest, thousands of copies of one text spread over all tasks.
    firsts = first.select(F.col("digest").alias("_digest"), F.col("doc_id").alias("_first"))
    own = (F.col("digest") == F.col("_digest")) & (F.col("doc_id") == F.col("_first"))
    copy = F.col("_first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(firsts, own, "left").select("doc_id", "source",
                                                   (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))
