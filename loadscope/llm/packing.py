"""Pack documents into fixed training windows by non-negative least squares.

Each document fills whole windows first.  What is left is shorter than a window;
the histogram of these lengths (one count per length) decides everything else:
combinations of two to four lengths that fill a window exactly are enumerated,
non-negative least squares finds how often to repeat each so that together they
use up the histogram, and the rounded counts become windows.  Documents that no
combination takes are laid end to end and cut at window borders, so only the very
last window can be short.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.texts import map_rows
from loadscope.llm.tokens import token_ids
from loadscope.session import settle

WINDOW = 1024
BROADCAST_BYTES = 64 << 20


def combinations_filling(window: int, step: int = 64) -> list[tuple[int, ...]]:
    """Sorted lengths that add up to a window: all pairs, repeats of one length, and triples on a coarse grid."""
    found = {(a, window - a) for a in range(1, window // 2 + 1)}
    for times in (2, 3):
        found |= {tuple(sorted((*[a] * times, window - times * a))) for a in range(1, (window - 1) // times + 1)}
    found |= {tuple(sorted((a, b, window - a - b))) for a in range(step, window, step) for b in range(a, window - a, step)}
    return sorted(found)


def repeat_counts(histogram: np.ndarray, patterns: list[tuple[int, ...]], sweeps: int = 60) -> list[int]:
    """How often to use each pattern: the least-squares fit to the histogram, by coordinate descent, rounded down.

    Counts are lowered where the fit would use more documents of a length than exist.
    """
    uses = [np.unique(p, return_counts=True) for p in patterns]
    counts = np.zeros(len(patterns))
    rest = histogram.astype(float).copy()
    for _ in range(sweeps):
        moved = 0.0
        for i, (lengths, times) in enumerate(uses):
            new = max(0.0, counts[i] + float(rest[lengths] @ times) / float(times @ times))
            if new != counts[i]:
                rest[lengths] -= times * (new - counts[i])
                moved = max(moved, abs(new - counts[i]))
                counts[i] = new
        if moved < 0.5:
            break
    left = histogram.astype(np.int64).copy()
    whole = []
    for i in range(len(patterns)):
        lengths, times = uses[i]
        n = int(min(int(counts[i] + 1e-6), (left[lengths] // times).min()))
        left[lengths] -= times * n
        whole.append(n)
    return whole


class Plan:
    """Where the k-th remainder of each length goes; its size depends on the window only."""

    def __init__(self, histogram: np.ndarray, window: int):
        self.window = window
        patterns = combinations_filling(window)
        self.starts: dict[int, list[int]] = {}
        self.slots: dict[int, list[tuple[int, int]]] = {}
        used = np.zeros(window, dtype=np.int64)
        sequence = 0
        for pattern, n in zip(patterns, repeat_counts(histogram, patterns)):
            offset = 0
            for length in pattern if n else ():
                self.starts.setdefault(length, []).append(int(used[length]))
                self.slots.setdefault(length, []).append((sequence, offset))
                used[length] += n
                offset += length
            sequence += n
        self.used = used.tolist()
        tokens = (histogram - used) * np.arange(window)
        self.stream = np.concatenate([[0], np.cumsum(tokens)[:-1]]).tolist()  # tokens of shorter leftovers
        self.first_cut = sequence
        self.sequences = sequence + int(-(-tokens.sum() // window))

    def place(self, length: int, k: int) -> list[tuple[int, int, int]]:
        """(sequence, offset, length) of the pieces of the ``k``-th remainder of a length."""
        if k < self.used[length]:
            slot = bisect_right(self.starts[length], k) - 1
            sequence, offset = self.slots[length][slot]
            return [(sequence + k - self.starts[length][slot], offset, length)]
        at = self.stream[length] + length * (k - self.used[length])
        head = min(length, self.window - at % self.window)
        pieces = [(self.first_cut + at // self.window, at % self.window, head)]
        return pieces + [(pieces[0][0] + 1, 0, length - head)] if head < length else pieces


class _Encode:
    """Token ids of each document, and how many of its partition's windows and equal remainders came before it."""

    def __init__(self, tokenizer: str, end_id: int, window: int):
        self.tokenizer, self.end, self.window = tokenizer, end_id, window

    def __call__(self, rows: Iterable[dict]) -> Iterator[dict]:
        encode = token_ids(self.tokenizer).encode
        seen = [0] * self.window
        windows = 0
        for row in rows:
            ids = np.frombuffer(encode(row["text"]) + np.array([self.end], dtype="<u4").tobytes(), dtype="<u4")
            width = 2 if int(ids.max()) < 1 << 16 else 4  # bytes an id: most vocabularies fit into two
            full, left = divmod(len(ids), self.window)
            yield {"part": row["part"], "id": row["id"], "n": len(ids), "left_over": left, "k": seen[left],
                   "windows": windows, "width": width, "tokens": ids.astype(f"<u{width}").tobytes()}
            seen[left] += 1
            windows += full


class _Pieces:
    def __init__(self, plan: Plan):
        self.plan = plan

    def __call__(self, rows: Iterable[dict]) -> Iterator[dict]:
        window = self.plan.window
        for row in rows:
            ids = np.frombuffer(row["tokens"], dtype=f"<u{row['width']}").astype("<u4").tobytes()
            n = row["n"]
            places = [(self.plan.sequences + row["windows"] + i, 0, window) for i in range(n // window)]
            if n % window:
                places += self.plan.place(n % window, row["k"])
            start = 0
            for sequence, offset, length in places:
                yield {"id": row["id"], "start": start, "length": length, "doc_tokens": n, "sequence_id": sequence,
                       "offset": offset, "tokens": ids[4 * start:4 * (start + length)]}
                start += length


def _part_starts(encoded: DataFrame, window: int) -> DataFrame:
    """Per partition: the windows, and the remainders of each length, in all earlier partitions."""
    counts = encoded.groupBy("part", "left_over").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("left_over").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per length and partition, so that a length missing from a partition still has its start.
    grid = encoded.select("part").distinct().select("part", F.explode(F.sequence(F.lit(0), F.lit(window - 1)))
                                                    .alias("left_over"))
    before = grid.join(counts, ["part", "left_over"], "left").select(
        "part", "left_over", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    remainders = before.groupBy("part").agg(F.transform(F.array_sort(F.collect_list(F.struct("left_over", "before"))),
                                                        lambda x: x["before"]).alias("before"))
    full = encoded.groupBy("part").agg(F.sum(F.floor(F.col("n") / window)).alias("full"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return remainders.join(full.select("part", F.coalesce(F.sum("full").over(order), F.lit(0)).alias("base")), "part")


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW,
         end_id: int = 0) -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, sequence_id, offset and its ``tokens`` (32-bit ids).

    Each document is its token ids and ``end_id``; a null or empty text is the end id
    alone.  Every id lies in exactly one piece, and pieces of a sequence follow each
    other without gaps.  Repeated rows and rows with null ids are packed like others.

    Texts are encoded once and stored with their place inside their partition; only
    counts per partition and length are shuffled.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.spark_partition_id().alias("part"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"))
    encoded = settle(map_rows(rows, _Encode(tokenizer, end_id, window),
                              f"part int, id {kind}, n long, left_over int, k long, windows long, width int, "
                              "tokens binary"), "encoded")
    starts = settle(_part_starts(encoded, window), "part-starts")
    histogram = np.zeros(window, dtype=np.int64)
    for row in encoded.where("left_over > 0").groupBy("left_over").count().collect():  # at most one row per length
        histogram[row["left_over"]] = row["count"]
    if starts.count() * window * 8 <= BROADCAST_BYTES:  # else a shuffle join, which any number of partitions allows
        starts = F.broadcast(starts)
    placed = encoded.join(starts, "part").select(
        "id", "n", "width", "tokens", (F.col("k") + F.get("before", F.col("left_over"))).alias("k"),
        (F.col("windows") + F.col("base")).alias("windows"))
    return map_rows(placed, _Pieces(Plan(histogram, window)),
                    f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")
