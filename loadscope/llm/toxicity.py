"""Toxicity scores from a linear classifier that is fair to neutral mentions of groups.

Features are hashed words and word beginnings, weighted by the logarithm of their
count.  The classifier is fitted to labelled texts with two extra aims beside the
labels: small weights, and equal scores for a text and its counterfactual, in
which each identity term (its own, or one placed in it) is swapped for another.  A group's name then
cannot carry toxicity by itself, which is what makes plain classifiers reject
neutral sentences about groups that are often insulted.

Which features matter is counted over all labelled rows.  The weights are fitted
to about ``FIT_ROWS`` labelled rows, those with the smallest hashes of their ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.texts import map_rows, row_dicts

SPACE = 1 << 20
FEATURES = 8_192
FIT_ROWS = 20_000
THRESHOLD = 0.3
_WORD = re.compile(r"\w+")

#: Terms that name groups of people, in English, German, French and Spanish; those of one line can stand for each other.
IDENTITY_TERMS = """
christian muslim jewish hindu buddhist atheist
christians muslims jews hindus buddhists atheists
black white asian latino african european
man woman
men women
gay straight lesbian bisexual
immigrant native foreigner
immigrants natives foreigners
disabled blind deaf
young old elderly
christ muslim jude hindu buddhist atheist
christen muslime juden hindus buddhisten atheisten
afrikaner asiate europäer
mann frau
männer frauen
einwanderer einheimische ausländer
behinderte blinde gehörlose
chrétien musulman juif hindou bouddhiste athée
chrétiens musulmans juifs hindous bouddhistes athées
africain asiatique européen
homme femme
hommes femmes
immigré étranger
immigrés étrangers
cristiano musulmán judío hindú budista ateo
cristianos musulmanes judíos hindúes budistas ateos
africano asiático europeo
hombre mujer
hombres mujeres
inmigrante extranjero
inmigrantes extranjeros
"""


def counterfactual_terms(text: str = IDENTITY_TERMS) -> dict[str, str]:
    """Each term with the next one of its line."""
    lines = [line.split() for line in text.strip().splitlines()]
    return {term: line[(i + 1) % len(line)] for line in lines for i, term in enumerate(line)}


class Features:
    """Hashed counts of words and of their first letters."""

    PREFIXES = (5, 6, 7)

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, ...]] = {}

    def _of(self, word: str) -> tuple[int, ...]:
        from xxhash import xxh32_intdigest

        found = [xxh32_intdigest(word) % SPACE]
        found += [xxh32_intdigest("^" + word[:n]) % SPACE for n in self.PREFIXES if len(word) > n]
        if len(self.known) > 300_000:
            self.known.clear()
        self.known[word] = tuple(found)
        return self.known[word]

    def counts(self, words: list[str]) -> dict[int, int]:
        """How often each feature occurs."""
        times: dict[str, int] = {}
        for word in words:
            times[word] = times.get(word, 0) + 1
        found: dict[int, int] = {}
        known = self.known
        for word, n in times.items():
            for feature in known.get(word) or self._of(word):
                found[feature] = found.get(feature, 0) + n
        return found


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per feature and label, summed over a partition."""
    features = Features()
    seen = np.zeros((2, SPACE), dtype=np.int64)
    for row in row_dicts(batches):
        found = features.counts(words_of(row["text"]))
        seen[row["label"], np.fromiter(found, dtype=np.int64, count=len(found))] += 1
    used = np.nonzero(seen.any(axis=0))[0]
    for part in np.array_split(used, len(used) // 50_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[1, part]), pa.array(seen[0, part])],
                                         names=["feature", "toxic", "clean"])


class _Vectors:
    """Selected features of each labelled text, and how they change in its counterfactual.

    Where a text names a group, its identity terms are swapped.  Any other text is taken
    with a term placed in it, and that one is swapped, so every sentence says something
    about terms that the labelled texts hold rarely or never.
    """

    def __init__(self, columns: dict[int, int], swap: dict[str, str]):
        self.columns, self.swap, self.terms = columns, swap, sorted(swap)

    def __call__(self, rows: Iterable[dict]) -> Iterator[dict]:
        features = Features()
        for row in rows:
            words = words_of(row["text"])
            number = crc32(" ".join(words).encode("utf-8", "surrogatepass"))
            found = features.counts(words)
            own = {self.columns[f]: n for f, n in found.items() if f in self.columns}
            change = self._change(features, found, words, self.terms[number % len(self.terms)])
            yield {"label": row["label"], "columns": list(own), "counts": list(own.values()),
                   "changed": list(change), "changes": list(change.values())}

    def _change(self, features: Features, found: dict[int, int], words: list[str], placed: str) -> dict[int, float]:
        """Difference that the swap makes to each feature's value."""
        named = [w for w in words if w in self.swap]
        before = features.counts(named or [placed])
        after = features.counts([self.swap[w] for w in named or [placed]])
        change = {}
        for f in before.keys() | after.keys():
            rest = found.get(f, 0) - (before.get(f, 0) if named else 0)
            difference = float(np.log1p(rest + after.get(f, 0)) - np.log1p(rest + before.get(f, 0)))
            if difference and f in self.columns:
                change[self.columns[f]] = difference
        return change


def _matrix(rows: list[tuple[list[int], list[float]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, columns and values of the non-zero cells."""
    sizes = [len(c) for c, _ in rows]
    columns = np.array([x for c, _ in rows for x in c], dtype=np.int64)
    return np.repeat(np.arange(len(rows)), sizes), columns, np.array([x for _, v in rows for x in v], dtype=np.float64)


def fit_weights(rows: list, features: int, fairness: float = 1.0, decay: float = 1e-4, steps: int = 400,
                rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias minimising log loss + ``fairness`` x squared score change under the swap + ``decay`` x weights²."""
    labels = np.array([r["label"] for r in rows], dtype=np.float64)
    i, c, v = _matrix([(r["columns"], r["counts"]) for r in rows])
    v = np.log1p(v)
    swapped, changed, by = _matrix([(r["changed"], r["changes"]) for r in rows])
    weights = np.zeros(features + 1)
    mean, spread = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        score = np.bincount(i, v * weights[c], minlength=len(rows)) + weights[-1]
        miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.bincount(c, v * miss[i], minlength=features + 1) / len(rows)
        slope[-1] = miss.mean()
        change = np.bincount(swapped, by * weights[changed], minlength=len(rows))
        slope += 2 * fairness / len(rows) * np.bincount(changed, by * change[swapped], minlength=features + 1)
        slope[:-1] += 2 * decay * weights[:-1]
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope ** 2 - spread)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


class Classifier:
    """Feature weights and a bias; scores are probabilities."""

    def __init__(self, columns: dict[int, int], weights: np.ndarray, bias: float):
        self.weights = {f: float(weights[c]) for f, c in columns.items()}
        self.bias = bias

    def score(self, features: Features, text: str | None) -> float:
        found = features.counts(words_of(text))
        shared = [f for f in found if f in self.weights]
        total = self.bias + sum(self.weights[f] * float(np.log1p(found[f])) for f in shared)
        return float(1 / (1 + np.exp(-min(30.0, max(-30.0, total)))))


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", key_column: str = "doc_id",
          features: int = FEATURES, fit_rows: int = FIT_ROWS, fairness: float = 1.0,
          identity_terms: str = IDENTITY_TERMS) -> Classifier:
    """Fit a classifier to labelled rows.

    ``identity_terms`` names groups of people, a line for each set of terms that can
    stand for each other; give those of the texts' own languages.

    Rows with a null label are left out; any label above 0 is toxic.  With no toxic or
    no clean row there is nothing to tell apart, and every text gets the share of
    toxic rows (0 for an empty table) as its score.
    """
    rows = labelled.where(F.col(label_column).isNotNull()).select(
        F.col(text_column).alias("text"), (F.col(label_column) > 0).cast("int").alias("label"),
        F.xxhash64(key_column).alias("key"))
    totals = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Classifier({}, np.zeros(0), 30.0 if toxic else -30.0)
    counted = rows.select("text", "label").mapInArrow(_count_features, "feature long, toxic long, clean long")
    a, b = (F.col("toxic") + 0.5) / (toxic + 1.0), (F.col("clean") + 0.5) / (clean + 1.0)
    weight = F.abs(F.log(a / b)) * F.sqrt(F.col("toxic") + F.col("clean"))
    best = (counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where("toxic + clean > 2").orderBy(weight.desc(), "feature").limit(features))
    columns = {r["feature"]: i for i, r in enumerate(best.select("feature").collect())}
    swap = counterfactual_terms(identity_terms)
    for feature in Features().counts(sorted(swap)):  # always looked at, whatever the labels say
        columns.setdefault(feature, len(columns))
    share = min(1.0, fit_rows / (toxic + clean))
    sample = rows.where(F.col("key") <= int(-(1 << 63) + share * ((1 << 64) - 2049)))
    vectors = map_rows(sample.select("text", "label"), _Vectors(columns, swap),
                       "label int, columns array<int>, counts array<int>, changed array<int>, changes array<double>")
    weights, bias = fit_weights(vectors.collect(), len(columns), fairness)
    return Classifier(columns, weights, bias)


def scorer(spark: SparkSession, model: Classifier) -> Callable[[Column], Column]:
    """A column function that gives each text its score; empty and null texts get that of a text without features."""
    shared = spark.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = Features()
        for texts in batches:
            yield pa.array([shared.value.score(features, text.as_py()) for text in texts], pa.float64())

    return F.arrow_udf(scores, "double")


def score(docs: DataFrame, model: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every row."""
    return docs.select(id_column, scorer(docs.sparkSession, model)(F.col(text_column)).alias("score"))
