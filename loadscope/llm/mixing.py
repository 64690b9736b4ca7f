"""Mix the documents of several sources towards chosen shares of the total.

Every source gets a target size from its weight.  The target divided by the source's
own size is its repetition rate: each document is taken floor(rate) times, and once
more with a probability equal to the rest.  That last draw is a hash of the document,
so a rerun, a retried task and another partitioning all take the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.operators.running import running_total
from loadscope.session import settle

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 11


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def draw(*columns: str, seed: int = SEED) -> Column:
    """A number from 0 up to 1 that depends on the seed and the values of the columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, rate) from ``sizes(source, source_size)``, one row per source.

    Weights are dealt to the sources in code point order, null last, and repeat.  The
    targets share the sum of all sizes by weight; none exceeds ``max_repeats`` times
    its source's size, and what the others then have to take over is shared by weight
    again.  A source without words has target and rate 0.

    The final shares are min(max_repeats * size, level * weight) for one common level.
    With the sources in order of size / weight, the level that would follow if
    exactly those before a source were held back is greatest at the right place.
    """
    numbered = running_total(sizes.select("source", "source_size", F.col("source").isNull().alias("unnamed"),
                                          F.lit(1).alias("one")), ["unnamed", "source"], "one", "number")
    choice = F.array(*[F.lit(int(w)) for w in weights])
    weighted = numbered.select("source", "source_size", F.element_at(
        choice, (F.col("number") % len(weights) + 1).cast("int")).alias("weight"))
    weighted = settle(weighted.withColumn("need", F.col("source_size") / F.col("weight")), "weights")
    before = running_total(weighted, ["need", "source"], "source_size", "size_before")
    before = running_total(before, ["need", "source"], "weight", "weight_before")
    total, weight = weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    levels = (F.lit(total) - max_repeats * F.col("size_before")) / (F.lit(weight) - F.col("weight_before"))
    level = before.agg(F.max(levels.cast("double"))).first()[0]
    target = F.least((max_repeats * F.col("source_size")).cast("double"), F.lit(level) * F.col("weight"))
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(max_repeats)), target / F.col("source_size")))
    return weighted.select("source", "source_size", target.alias("target"), F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs(source, size, draw, ...)`` with source_size, target and copies: how often each is taken.

    ``size`` is what the shares are counted in, ``draw`` a number from 0 up to 1 per
    row.  Rows that are equal in both meet the same decision.  Further columns pass
    through; any named like the three new ones are replaced.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = settle(source_targets(sizes, weights, max_repeats), "targets").select(
        F.struct("source").alias("_mixed_source"), F.struct("source_size", "target", "rate").alias("_mixed"))
    whole = F.floor("_mixed.rate")
    copies = whole + (F.col("draw") < F.col("_mixed.rate") - whole).cast("long")
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    return docs.join(targets, F.struct(docs["source"]).eqNullSafe(F.col("_mixed_source"))).select(
        *kept, F.col("_mixed.source_size").alias("source_size"), F.col("_mixed.target").alias("target"),
        copies.alias("copies"))


def emit(mixed: DataFrame) -> DataFrame:
    """Each row as often as ``copies`` says, numbered from 1 in ``copy``."""
    taken = mixed.where("copies > 0")
    return taken.select(*[c for c in taken.columns if c != "copy"],
                        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
