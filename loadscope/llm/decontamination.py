"""Find benchmark passages in documents by their word n-grams.

Words are runs of ASCII letters, digits and all other non-ASCII characters, A-Z
lower-cased.  A benchmark item's windows are its runs of 13 consecutive words, or
all its words where it has fewer.  The windows form a hash set that every task
gets; each document is scanned once.  Only stretches made of benchmark words can
hold a window, so most positions cost one lookup.  Window texts are compared in
full, so a hash collision never marks a clean document.

The set is sent in blocks of at most ``BLOCK_WORDS`` benchmark words, whatever the
benchmark's size: a larger benchmark means more passes, not a larger broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.texts import map_rows
from loadscope.operators.running import running_total
from loadscope.session import settle

WINDOW = 13
BLOCK_WORDS = 1_000_000
_WORD = re.compile("[^\x00-/:-`{-\x7f]+")
_UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def words_of(text: str | None) -> list[str]:
    """Normalised words of a text; null has none."""
    return _WORD.findall((text or "").translate(_UPPER))


class WindowSet:
    """Windows of some benchmark items, with the items that hold each."""

    def __init__(self, items: Iterable[tuple[object, str | None]], size: int):
        self.items: dict[str, set] = {}
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - size + 1) if words else 0):
                self.items.setdefault(" ".join(words[i:i + size]), set()).add(item)
        self.vocabulary = {w for window in self.items for w in window.split(" ")}
        self.lengths = sorted({window.count(" ") + 1 for window in self.items})

    def hits(self, words: list[str]) -> tuple[list[tuple[int, int]], set]:
        """Merged (start, end) word spans covered by windows, and the items they come from."""
        known = self.vocabulary
        spans: list[tuple[int, int]] = []
        items: set = set()
        start = 0
        total = len(words)
        while start < total:
            if words[start] not in known:
                start += 1
                continue
            end = start + 1
            while end < total and words[end] in known:
                end += 1
            for i in range(start, end):
                for n in self.lengths:
                    if i + n > end:
                        break
                    found = self.items.get(" ".join(words[i:i + n]))
                    if found:
                        items |= found
                        if spans and i <= spans[-1][1]:
                            spans[-1] = (spans[-1][0], max(spans[-1][1], i + n))
                        else:
                            spans.append((i, i + n))
            start = end + 1
        return spans, items


class _Scan:
    def __init__(self, windows):
        self.windows = windows

    def __call__(self, rows: Iterable[dict]) -> Iterator[dict]:
        windows = self.windows.value
        for row in rows:
            words = words_of(row["text"])
            spans, items = windows.hits(words)
            yield {"id": row["id"], "n_words": len(words), "spans": [list(s) for s in spans],
                   "items": sorted(items, key=str)}


def _merge(spans: Column) -> Column:
    """Union of sorted (start, end) spans that may overlap."""
    last = F.element_at
    joined = F.aggregate(F.array_sort(spans), F.array().cast("array<array<int>>"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.get(last(done, -1), F.lit(1)) >= F.get(s, F.lit(0))),
        F.concat(F.slice(done, 1, F.size(done) - 1),
                 F.array(F.array(F.get(last(done, -1), F.lit(0)),
                                 F.greatest(F.get(last(done, -1), F.lit(1)), F.get(s, F.lit(1)))))))
        .otherwise(F.concat(done, F.array(s))))
    return joined


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        item_column: str = "item_id", item_text: str = "text", window: int = WINDOW,
                        block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: id, n_words, ``spans`` of hit words [start, end) and the ``items`` found in it.

    Null and empty texts have no words and no hits.  Items without words have no
    window; items with a null id count as one item each time they occur.  Rows that
    repeat an id or have none are scanned and returned like others.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema[item_column].dataType.simpleString()
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text"))
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    characters = items.agg(F.sum(size)).first()[0] or 0
    bound = block_words * 6
    blocks = [items]
    if characters > bound:
        placed = running_total(items.withColumn("size", size), ["item"], "size", "before")
        number = F.floor(F.col("before") / bound)
        blocks = [placed.where(number == i) for i in range(int(characters // bound) + 1)]
        # The scans' results are put together by row, so each row gets a number that stays the same for all of them.
        rows = settle(rows.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text"), "numbered")
        id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_words long, spans array<array<int>>, items array<{item_type}>"
    scans = []
    for block in blocks:
        windows = spark.sparkContext.broadcast(WindowSet(((r["item"], r["text"]) for r in block.toLocalIterator()), window))
        scans.append(map_rows(rows, _Scan(windows), schema, 5000))
    if len(scans) == 1:
        return scans[0].withColumnRenamed("id", id_column)
    union = scans[0]
    for scan in scans[1:]:
        union = union.unionByName(scan)
    merged = union.groupBy("id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                                     F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return merged.select(F.col("id.id").alias(id_column), "n_words", _merge(F.col("spans")).alias("spans"), "items")


def hit_words(spans: str = "spans") -> Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + F.get(s, F.lit(1)) - F.get(s, F.lit(0)))


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether at least a twentieth of a document's words, and at least one, lie in benchmark windows."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def _cut(text: str | None, spans: list[list[int]]) -> str | None:
    if not spans or not text:
        return text
    # Lower-casing A-Z keeps every character's place, so words can be located in the text itself.
    places = [m.span() for m in _WORD.finditer(text.translate(_UPPER))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def cut_spans(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans`` and what lies between them."""
    return F.udf(_cut, "string", useArrow=False)(text, spans)
