"""Token shards as wavelet matrices: one compressed file per shard answers access, count and position queries.

A wavelet matrix keeps one bit-plane per bit of the token ids, highest first.
After each plane the tokens are split stably into those with a 0 and those with a
1, so reading one token, counting a token up to a position, or finding its k-th
occurrence takes one rank or select per plane and never scans the shard.

Shards are rows of a Parquet table with one row per file, written by Spark: a
task that is repeated on another machine leaves no partial shard behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.llm.texts import map_rows
from loadscope.llm.tokens import token_ids

SHARD_TOKENS = 1 << 21
_SHARD = ("part int, shard int, doc_ids array<{id}>, ends array<long>, n_tokens long, bits int, zeros array<long>, "
          "planes binary")


class WaveletMatrix:
    """Rank and select over a sequence of small integers held as bit-planes."""

    BLOCK = 512  # bits per entry of the rank directory, which is rebuilt on opening

    def __init__(self, length: int, zeros: list[int], planes: bytes):
        self.length, self.zeros = length, zeros
        self.packed = np.frombuffer(planes, dtype=np.uint8).reshape(len(zeros), -1)
        ones = np.bitwise_count(self.packed.view("<u8")).reshape(len(zeros), -1, self.BLOCK // 64).sum(axis=2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((len(zeros), 1), np.int64), ones.cumsum(axis=1)], axis=1)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Bit-planes of ``ids``; an empty sequence has one empty plane."""
        width = max(1, int(ids.max()).bit_length() if len(ids) else 1)
        kind = np.uint16 if width <= 16 else np.uint32
        values = ids.astype(kind)
        size = -(-len(values) // cls.BLOCK) * cls.BLOCK // 8
        planes, zeros = bytearray(), []
        for level in reversed(range(width)):
            ones = (values & kind(1 << level)) != 0
            packed = np.packbits(ones, bitorder="little").tobytes()
            planes += packed + bytes(size - len(packed))
            # Taking by position avoids the branch per token of a mask.
            left = values.take(np.flatnonzero(~ones), mode="clip")
            zeros.append(len(left))
            values = np.concatenate([left, values.take(np.flatnonzero(ones), mode="clip")])
        return cls(len(ids), zeros, bytes(planes))

    def planes(self) -> bytes:
        return self.packed.tobytes()

    def _ones(self, plane: int, position: int) -> int:
        """Set bits of a plane before ``position``."""
        block = position // self.BLOCK
        start = block * self.BLOCK // 8
        tail = self.packed[plane, start:(position + 7) // 8].copy()
        if position % 8:
            tail[-1] &= (1 << position % 8) - 1
        return int(self.before[plane, block] + np.bitwise_count(tail).sum())

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) ``bit`` in a plane."""
        counts = self.before[plane] if bit else np.arange(self.before.shape[1]) * self.BLOCK - self.before[plane]
        block = int(np.searchsorted(counts, k, side="right")) - 1
        start = block * self.BLOCK
        bits = np.unpackbits(self.packed[plane, start // 8:(start + self.BLOCK) // 8], bitorder="little")
        return start + int(np.nonzero(bits == bit)[0][k - int(counts[block])])

    def access(self, position: int) -> int:
        """The token at ``position``."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit = self.packed[plane, position // 8] >> position % 8 & 1
            ones = self._ones(plane, position)
            position = zeros + ones if bit else position - ones
            value = value << 1 | int(bit)
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (default: in the whole shard)."""
        start, end = 0, self.length if end is None else end
        if token >> len(self.zeros):
            return 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            bit = token >> len(self.zeros) - 1 - plane & 1
            start, end = (zeros + a, zeros + b) if bit else (start - a, end - b)
        return end - start

    def find(self, token: int, k: int) -> int | None:
        """Position of the ``k``-th occurrence (from 0) of ``token``, or None."""
        if k < 0 or k >= self.count(token):
            return None
        position = 0
        width = len(self.zeros)
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, position)
            position = zeros + ones if token >> width - 1 - plane & 1 else position - ones
        position += k
        for plane in reversed(range(width)):
            bit = token >> width - 1 - plane & 1
            position = self._select(plane, bit, position - self.zeros[plane] if bit else position)
        return position

    def decode(self) -> np.ndarray:
        """All tokens in order: the stable splits are undone from the lowest plane up."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        values = np.zeros(self.length, dtype=kind)
        for plane in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.packed[plane], bitorder="little")[:self.length].view(bool)
            bit = kind(1 << len(self.zeros) - 1 - plane)
            merged = np.empty_like(values)
            merged[~ones] = values[:self.zeros[plane]]
            merged[ones] = values[self.zeros[plane]:] | bit
            values = merged
        return values


class _Shards:
    """Encode sorted documents and cut them into shards between documents."""

    def __init__(self, tokenizer: str, end_id: int, size: int):
        self.tokenizer, self.end, self.size = tokenizer, np.array([end_id], dtype="<u4").tobytes(), size

    def __call__(self, rows: Iterable[dict]) -> Iterator[dict]:
        encode = token_ids(self.tokenizer).encode
        held: list[bytes] = []
        docs: list = []
        ends: list[int] = []
        total = shard = part = 0
        for row in rows:
            part = row["part"]
            ids = encode(row["text"]) + self.end
            if docs and total + len(ids) // 4 > self.size:
                yield self._row(part, shard, docs, ends, held)
                held, docs, ends, total, shard = [], [], [], 0, shard + 1
            held.append(ids)
            docs.append(row["id"])
            total += len(ids) // 4
            ends.append(total)
        if docs:
            yield self._row(part, shard, docs, ends, held)

    @staticmethod
    def _row(part: int, shard: int, docs: list, ends: list[int], held: list[bytes]) -> dict:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(held), dtype="<u4"))
        return {"part": part, "shard": shard, "doc_ids": docs, "ends": ends, "n_tokens": ends[-1],
                "bits": len(matrix.zeros), "zeros": matrix.zeros, "planes": matrix.planes()}


def write_shards(docs: DataFrame, folder: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                 end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write all texts as token shards, in ascending id order, one compressed file each.

    Every document is its ids followed by ``end_id``; null and empty texts are the end
    id alone.  A document is never split, so one longer than ``shard_tokens`` is a
    shard of its own.  Rows with null ids come first; repeated ids keep all their
    rows, in no particular order.  ``folder`` must not exist yet.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    ordered = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id")
               .select(F.spark_partition_id().alias("part"), "id", "text"))
    shards = map_rows(ordered, _Shards(tokenizer, end_id, shard_tokens), _SHARD.format(id=kind), 1)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder, with ``first_token``: the number of tokens in all earlier shards."""
    shards = spark.read.parquet(folder)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("before"))
    places = firsts.join(starts, "part").select("part", "shard", (F.col("base") + F.col("before")).alias("first_token"))
    # One small row per shard is sent to the shards, whose bytes then stay where they are.
    return shards.join(F.broadcast(places), ["part", "shard"])


def open_shard(row: dict) -> WaveletMatrix:
    """The wavelet matrix of one row of the shard table."""
    return WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"])


def _document_tokens(rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        ids = open_shard(row).decode().astype("<u4")
        start = 0
        for doc, end in zip(row["doc_ids"], row["ends"]):
            yield {"id": doc, "start": row["first_token"] + start, "tokens": ids[start:end].tobytes()}
            start = end


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, tokens) of every document: its ids as little-endian 32-bit integers, end id included."""
    shards = read_shards(spark, folder)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return map_rows(shards, _document_tokens, f"id {kind}, start long, tokens binary")


def checksum(ids: bytes) -> int:
    """Unsigned CRC-32 of packed ids."""
    return zlib.crc32(ids)
