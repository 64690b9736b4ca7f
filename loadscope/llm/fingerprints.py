"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraph digests.

A text is the set of digests of its paragraphs, long ones cut into pieces.  Each
digest goes to one cell in each of three parts of a small table; a cell keeps how many
it holds and their XOR.  Subtracting two tables leaves the digests that only one text
has.  A cell left with a single digest gives it away; removing it from its other cells
frees further ones, until all differing digests are known.  Where cells stay mixed,
because the texts differ too much for the table, both go to a larger one.

Cells are rows, so that building, subtracting and peeling are grouped sums over all
documents at once.  The rows of a comparison are brought together first and never move
again, and no row leaves the JVM.

Null and empty texts have no digests and are alike.  Rows with a null key are left out;
keys must be unique.  Further columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.session import settle

PIECE = 160   # characters of a piece, at most
SLOTS = 16    # cells in each part of a fingerprint
PARTS = 3
PASSES = 9    # each looks for lone digests in one part, in turn
_TAG = 0xFFFF
_FOUND = -1   # the slot that counts recovered digests


def _tagged(hashed: Column) -> Column:
    """A digest whose last 16 bits check the others, so that a lone digest is told from a mix of several."""
    high = hashed.bitwiseAND(F.lit(~_TAG))
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(_TAG)))


def digests(text: Column) -> Column:
    """Distinct digests of a text's paragraph pieces; null and empty texts have none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\n]{{1,{PIECE}}}(?=\s|$)|[^\n]{{1,{PIECE}}}"),
                                  F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: _tagged(F.xxhash64(p))))


def _slot(key: Column, part: int, attempt: int) -> Column:
    """Cell of a digest within one part; each attempt deals digests anew."""
    return (F.pmod(F.xxhash64(key, F.lit(part), F.lit(attempt)), F.col("width")) + part * F.col("width")).cast("int")


def _summed(cells: DataFrame, keys: list[str]) -> DataFrame:
    """One row per cell."""
    return cells.groupBy(*keys, "slot").agg(F.max("width").alias("width"), F.sum("n").alias("n"), F.bit_xor("key").alias("key"))


def _filled(cells: DataFrame) -> DataFrame:
    return cells.where((F.col("n") != 0) | (F.col("key") != 0))


def _tables(rows: DataFrame, keys: list[str], attempt: int) -> DataFrame:
    """Cells (slot, n, key) of each table, from rows (keys, width, n, key) with one digest each."""
    slots = F.array(*[_slot(F.col("key"), part, attempt) for part in range(PARTS)])
    return _summed(rows.select(*keys, "width", "n", "key", F.explode(slots).alias("slot")), keys)


def sketch(texts: DataFrame, key: str, found: str) -> DataFrame:
    """(key, fingerprint): the table of each row's digests as text, cell by cell; equal texts give equal fingerprints."""
    rows = texts.where(F.col(key).isNotNull()).select(key, found).repartition(key)
    rows = rows.select(F.col(key).alias("id"), F.lit(SLOTS).alias("width"), F.explode_outer(found).alias("key"))
    cells = _tables(rows.withColumn("n", F.when(F.col("key").isNull(), 0).otherwise(1)), ["id"], 0)
    filled = F.collect_list(F.when(F.col("n") > 0, F.struct("slot", "n", "key")))  # leaves out nulls
    return cells.groupBy("id").agg(F.array_sort(filled).cast("string").alias("fingerprint")).withColumnRenamed("id", key)


def _peel_part(cells: DataFrame, keys: list[str], part: int, attempt: int) -> DataFrame:
    """Take every digest that is alone in a cell of one part out of all its cells, and count it."""
    key, n = F.col("key"), F.col("n")
    alone = (F.abs(n) == 1) & (_tagged(key) == key) & (F.col("slot") == _slot(key, part, attempt))
    row = lambda slot, count, value: F.struct(slot.alias("slot"), count.cast("long").alias("n"), value.alias("key"))
    removed = [row(_slot(key, other, attempt), -n, key) for other in range(PARTS) if other != part]
    counted = row(F.lit(_FOUND), F.lit(1), F.lit(0).cast("long"))
    moved = F.when(alone, F.array(*removed, counted)).otherwise(F.array(row(F.col("slot"), n, key)))
    return _filled(_summed(cells.select(*keys, "width", F.inline(moved)), keys))


def _recover(pairs: DataFrame, keys: list[str], attempt: int) -> DataFrame:
    """(keys, differing): recovered digests of each pair whose tables differ, or null where cells stay mixed."""
    total = F.size("a") + F.size("b")
    # A fingerprint's own size at first; then two cells for each digest, and twice as many each time.
    width = F.lit(SLOTS) if attempt == 0 else F.greatest(F.lit(SLOTS), F.ceil(total * F.lit(2 ** attempt / PARTS))).cast("int")
    rows = pairs.repartition(*keys).select(*keys, width.alias("width"), F.size("a").alias("first"),
                                           F.posexplode(F.concat("a", "b")).alias("at", "key"))
    # Adding the second text's digests with a minus subtracts its table.
    cells = _filled(_tables(rows.withColumn("n", F.when(F.col("at") < F.col("first"), 1).otherwise(-1)), keys, attempt))
    cells = reduce(lambda left, i: _peel_part(left, keys, i % PARTS, attempt), range(PASSES), cells)
    return cells.groupBy(*keys).agg(F.when(F.max("slot") == _FOUND, F.sum("n")).alias("differing"))


def likeness(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, likeness): shared part of the digests ``a`` and ``b`` of each row, 0 to 1; two texts without any are alike."""
    pairs = pairs.where(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])).select(*keys, "a", "b")
    known, left, attempt = [], pairs, 0
    while True:
        found = settle(_recover(left, keys, attempt), "peeled")
        known.append(found.where("differing IS NOT NULL"))
        mixed = found.where("differing IS NULL").select(*keys)
        if mixed.isEmpty():
            break
        left, attempt = pairs.join(mixed, keys, "left_semi"), attempt + 1
    total, d = F.col("total"), F.coalesce("differing", F.lit(0))
    sizes = pairs.select(*keys, (F.size("a") + F.size("b")).alias("total"))
    return sizes.join(reduce(DataFrame.unionByName, known), keys, "left").select(
        *keys, F.when(total == 0, 1.0).otherwise((total - d) / (total + d)).cast("double").alias("likeness"))
