"""Word bigram model with Katz backoff, trained and evaluated on Spark.

Counts are discounted by Good-Turing; what a history's discounts leave over goes to
the words never seen after it, by their own probability, with a weight that makes
each history's distribution sum to one exactly.  Every word of the training texts has
its own bigrams, as history and as prediction.  A word that training never saw gets an
even part of the Good-Turing mass of unseen words, over Chao's estimate of how many
there are.

The ``VOCABULARY`` most frequent words are numbered, and what belongs to one of them is
sent to all tasks; all other words are known by a hash.  Scores do not depend on where
that line is drawn.

The bigrams of all texts, to learn from and to score, are shuffled once, packed.  All
bigrams that predict a hashed word meet in one task, which so knows that word's count
too.  There each text gets the part of its score that needs no history; what histories
add follows from their sums over all tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadscope.llm.texts import ascii_words, row_dicts
from loadscope.session import settle

VOCABULARY = 1 << 18
HIGHEST = 5  # counts up to this one are discounted
END = b""    # closes every text, and is the history of its first word
TASK_TOKENS = 4_000_000  # tokens whose bigrams one task counts; each takes up to 100 bytes there

_CLASSES = [f"c{r}" for r in range(1, HIGHEST + 2)]  # bigrams, or their uses in a text, by the bigram's count
_FOUND = ["doc", "h", *_CLASSES, "many", "mass", "seen", "unseen", "known", "copies"]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and ends to learn, summed over a partition in bounded pieces; tokens of other texts under null."""
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                           names=["word", "c"])
        counts.clear()
        return found

    for row in row_dicts(batches):
        words = ascii_words(row["text"])
        if row["learned"]:
            counts.update(words)
            counts[END] += 1
        else:
            counts[None] += len(words) + 1
        if len(counts) > 400_000:
            yield flush()
    yield flush()


def _hashed(word: bytes) -> int:
    """A word's hash with the sign bit set."""
    return (xxh64_intdigest(word, 42) | 1 << 63) - (1 << 64)


class _Symbols:
    """Texts as symbols: a frequent word's number from 1, or another word's hash below 0."""

    def __init__(self, words):
        self.words = words

    def of(self, text: str | None) -> np.ndarray:
        known = self.words.value
        words = [*ascii_words(text), END]
        return np.fromiter((known.get(w) or _hashed(w) for w in words), dtype=np.int64, count=len(words))


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * width, codec="zstd"), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).view(kind).reshape(n)


class _Bigrams(_Symbols):
    """Packed bigrams of many texts, one row per task that counts them.

    ``docs`` are the texts' keys (0: only to learn from) and ``learned`` says which to
    learn from; ``h``, ``w``, ``doc`` and ``n`` are history, word, place in ``docs`` and
    number of times.
    """

    TOKENS = 1_000_000
    SCHEMA = "task int, n_docs int, n_pairs int, docs binary, learned binary, h binary, w binary, doc binary, n binary"

    def __init__(self, words, tasks: int):
        super().__init__(words)
        self.tasks = tasks

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict = {}
        texts, held = [], 0
        for row in row_dicts(batches):
            w = self.of(row["text"])
            texts.append((places.setdefault((row["key"], row["learned"]), len(places)), w))
            held += len(w)
            if held > self.TOKENS:
                yield from self._dealt(places, texts)
                places, texts, held = {}, [], 0
        if texts:
            yield from self._dealt(places, texts)

    def _dealt(self, places: dict, texts: list[tuple]) -> Iterator[pa.RecordBatch]:
        lengths = [len(w) for _, w in texts]
        w = np.concatenate([w for _, w in texts])
        h = np.roll(w, 1)  # the end of the text before stands for the start of each text
        doc = np.repeat(np.array([place for place, _ in texts], dtype=np.int32), lengths)
        # A hashed word's bigrams meet by that word, so that their task knows its count.
        spread = np.where(w < 0, w, np.where(h < 0, h, h * VOCABULARY + w)).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        task = ((spread >> np.uint64(33)) % np.uint64(self.tasks)).astype(np.int32)
        order = np.lexsort((doc, w, h, task))
        task, h, w, doc = task[order], h[order], w[order], doc[order]
        first = np.nonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (w[1:] != w[:-1]) | (h[1:] != h[:-1])]))[0]
        n = np.diff(np.append(first, len(doc))).astype(np.int32)
        task, h, w, doc = task[first], h[first], w[first], doc[first]
        keys = np.array([key for key, _ in places], dtype=np.int64)
        learned = np.array([flag for _, flag in places], dtype=np.uint8)
        starts = np.nonzero(np.concatenate([[True], task[1:] != task[:-1]]))[0]
        for a, b in zip(starts, np.append(starts[1:], len(task))):
            used = np.zeros(len(keys), dtype=bool)
            used[doc[a:b]] = True
            place = (np.cumsum(used) - 1).astype(np.int32)[doc[a:b]]
            packed = [_pack(x) for x in (keys[used], learned[used], np.diff(h[a:b], prepend=0), w[a:b], place, n[a:b])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(task[a])], pa.int32()), pa.array([int(used.sum())], pa.int32()), pa.array([int(b - a)], pa.int32()),
                 *[pa.array([x], pa.binary()) for x in packed]],
                names=["task", "n_docs", "n_pairs", "docs", "learned", "h", "w", "doc", "n"])


def _sums(group: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    return np.bincount(group, values, minlength=size)


class _Counted:
    """Counts the bigrams dealt to one task, and what they say of histories and texts.

    Returns three kinds of rows.  Without ``doc``: a history's bigrams by count (``c1`` and
    on), the summed counts above ``HIGHEST`` (``many``) and the summed counts of the words
    after it (``mass``).  Without ``h``: a text's share of ``score`` that needs no history,
    its seen bigrams by count, and its words' ``base`` and ``known``.  With both: how often
    the text has a seen or unseen bigram of that history; for a numbered history only the
    unseen ones.
    """

    SCHEMA = ", ".join(f"{c} long" for c in _FOUND) + ", score double, base double"

    def __init__(self, counts, end: int, each: float, unseen: float):
        self.counts, self.end, self.each, self.unseen = counts, end, each, unseen

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                h = np.cumsum(_unpack(r["h"], r["n_pairs"], np.int64))
                parts.append((_unpack(r["docs"], r["n_docs"], np.int64), _unpack(r["learned"], r["n_docs"], np.uint8), h,
                              _unpack(r["w"], r["n_pairs"], np.int64), _unpack(r["doc"], r["n_pairs"], np.int32) + np.int32(held),
                              _unpack(r["n"], r["n_pairs"], np.int32)))
                held += r["n_docs"]
        if not parts:
            return
        keys, learned, h, w, doc, n = (np.concatenate(column) for column in zip(*parts))
        del parts
        order = np.lexsort((w, h))
        h, w, doc, n = h[order], w[order], doc[order], n[order]
        new = np.concatenate([[True], (w[1:] != w[:-1]) | (h[1:] != h[:-1])])
        pair = np.cumsum(new) - 1
        h, w = h[new], w[new]
        c = _sums(pair, len(h), n * learned[doc]).astype(np.int64)
        times = np.where(w > 0, self.counts.value[np.maximum(w, 0)], 0)
        rare = np.nonzero(w < 0)[0]
        if len(rare):
            _, group = np.unique(w[rare], return_inverse=True)
            times[rare] = np.bincount(group, c[rare])[group]
        yield from self._histories(h, c, times)

        scored = keys[doc] != 0
        pair, doc, n = pair[scored], doc[scored], n[scored]
        if len(pair):
            keys, doc = np.unique(keys[doc], return_inverse=True)
            yield from self._texts(keys, doc, pair, n, w, c, times)
            yield from self._links(keys, doc, n, h[pair], c[pair] > 0)

    def _histories(self, h, c, times) -> Iterator[pa.RecordBatch]:
        h, c, times = h[c > 0], c[c > 0], times[c > 0]
        if len(h):
            new = np.concatenate([[True], h[1:] != h[:-1]])
            group, size = np.cumsum(new) - 1, int(new.sum())
            yield from self._rows(size, h=h[new], many=_sums(group, size, np.where(c > HIGHEST, c, 0)), mass=_sums(group, size, times),
                                  **{name: _sums(group, size, c == r) for r, name in enumerate(_CLASSES, 1)})

    def _texts(self, keys, doc, pair, n, w, c, times) -> Iterator[pa.RecordBatch]:
        size = len(keys)
        alone = np.where(times > 0, np.log10(np.maximum(times, 1) * self.each), self.unseen)
        score = np.where(c > 0, np.log10(np.maximum(c, 1)), alone)
        yield from self._rows(size, doc=keys, score=_sums(doc, size, n * score[pair]), base=_sums(doc, size, n * np.log10(times + 1)[pair]),
                              known=_sums(doc, size, n * (times > 0)[pair]), copies=_sums(doc, size, n * (w == self.end)[pair]),
                              **{name: _sums(doc, size, n * (c == r)[pair]) for r, name in enumerate(_CLASSES[:-1], 1)})

    def _links(self, keys, doc, n, h, seen) -> Iterator[pa.RecordBatch]:
        kept = (h < 0) | ~seen
        doc, n, h, seen = doc[kept], n[kept], h[kept], seen[kept]
        if len(h):
            order = np.lexsort((h, doc))
            doc, n, h, seen = doc[order], n[order], h[order], seen[order]
            new = np.concatenate([[True], (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])])
            group, size = np.cumsum(new) - 1, int(new.sum())
            yield from self._rows(size, doc=keys[doc[new]], h=h[new], seen=_sums(group, size, n * seen), unseen=_sums(group, size, n * ~seen))

    def _rows(self, size: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        whole = [pa.array(columns[c].astype(np.int64)) if c in columns else pa.nulls(size, pa.int64()) for c in _FOUND]
        real = [pa.array(columns[c]) if c in columns else pa.nulls(size, pa.float64()) for c in ("score", "base")]
        found = pa.RecordBatch.from_arrays([*whole, *real], names=[*_FOUND, "score", "base"])
        for start in range(0, size, 50_000):
            yield found.slice(start, 50_000)


class _Followed(_Symbols):
    """Tokens of whole texts, and what their numbered histories add where every bigram was seen."""

    def __init__(self, words, scale, rows: pa.Schema):
        super().__init__(words)
        self.scale, self.schema = scale, rows

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = self.scale.value
        for batch in batches:
            n, score = [], []
            for row in row_dicts([batch.select(["text"])]):
                # Each word, and the end, is once a prediction and once a history.
                symbols = self.of(row["text"])
                n.append(len(symbols))
                score.append(float(scale[symbols[symbols > 0]].sum()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(n, pa.int64()), pa.array(score, pa.float64())],
                                             schema=self.schema)


def discounts(counts: dict[int, int]) -> list[float]:
    """Katz's Good-Turing factor of each count from 0 to ``HIGHEST``; (r - 0.5) / r where the counts give none."""
    n = lambda r: counts.get(r, 0)
    factors = [1.0]
    common = (HIGHEST + 1) * n(HIGHEST + 1) / n(1) if n(1) else 1.0
    for r in range(1, HIGHEST + 1):
        turing = (r + 1) * n(r + 1) / (r * n(r)) if n(r) else 0.0
        factor = (turing - common) / (1 - common) if common < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return factors


def score_texts(docs: DataFrame, training: DataFrame | Column, id_column: str = "doc_id", text_column: str = "text",
                vocabulary: int = VOCABULARY) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``training``; log10 probabilities.

    ``training`` is a table of texts, or a condition that picks them among ``docs``, whose
    texts are then read and shuffled only once for both.  Returns the id, n_tokens (words
    and one end), n_known (tokens seen in training), train_tokens, base_score (add-one word
    frequencies) and score (this model).  Null and empty texts are an end alone.  Ids may
    repeat or be null.  Without training texts every probability is 1.  ``vocabulary`` is
    the number of words whose values are sent to all tasks; it does not change the scores.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.xxhash64(text).bitwiseOR(F.lit(1))  # copies of a text share its key; 0 is for texts that are not scored
    rows = docs.select(F.col(id_column).alias("id"), key.alias("key"), text.alias("text"))
    if isinstance(training, Column):
        texts = docs.select(key.alias("key"), text.alias("text"), F.coalesce(training, F.lit(False)).alias("learned"))
    else:
        texts = rows.select("key", "text", F.lit(False).alias("learned")).unionByName(
            training.select(F.lit(0).cast("long").alias("key"), text.alias("text"), F.lit(True).alias("learned")))

    # Words seen once are only counted.
    words = settle(texts.select("text", "learned").mapInArrow(_word_counts, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))
                   .select("c", F.col("word").isNotNull().alias("learned"), F.when(F.col("c") > 1, F.col("word")).alias("word")), "words")
    learned = F.col("learned")
    total = words.agg(F.coalesce(F.sum(F.when(learned, F.col("c"))), F.lit(0)).alias("n"), F.count_if(learned).alias("v"),
                      F.count_if(learned & (F.col("c") == 1)).alias("once"), F.count_if(learned & (F.col("c") == 2)).alias("twice"),
                      F.coalesce(F.sum("c"), F.lit(0)).alias("all")).first()
    tokens, types = total["n"], total["v"]
    if not tokens:
        ends = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))) + 1
        zero = F.lit(0.0)
        return rows.select(F.col("id").alias(id_column), ends.cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                           F.lit(0).cast("long").alias("train_tokens"), zero.alias("base_score"), zero.alias("score"))
    top = words.where(learned & F.col("word").isNotNull()).orderBy(F.col("c").desc(), "word").limit(vocabulary).select("word", "c").toArrow()
    numbers = {word: i for i, word in enumerate(top["word"].to_pylist(), 1)}
    symbols = spark.sparkContext.broadcast(numbers)
    counts = spark.sparkContext.broadcast(np.concatenate([[0], top["c"].to_numpy()]).astype(np.int64))

    missing = max(1, total["once"]) / (tokens + 1)            # mass of words that training never saw
    unseen_types = max(1.0, total["once"] ** 2 / (2 * max(1, total["twice"])))
    each = (1 - missing) / tokens                             # a word's own probability, per time it was seen
    tasks = max(spark.sparkContext.defaultParallelism, -(-total["all"] // TASK_TOKENS))
    counted = _Counted(counts, numbers.get(END) or _hashed(END), each, math.log10(missing / unseen_types))
    found = settle(texts.mapInArrow(_Bigrams(symbols, tasks), _Bigrams.SCHEMA).repartitionById(tasks, F.col("task"))
                   .mapInArrow(counted, _Counted.SCHEMA), "bigrams")

    by_history = found.where("doc is null")
    often = by_history.agg(*[F.sum(c).alias(c) for c in _CLASSES]).first()
    factors = discounts({r: often[c] for r, c in enumerate(_CLASSES, 1)})
    sums = by_history.groupBy("h").agg(*[F.sum(c).alias(c) for c in (*_CLASSES, "many", "mass")])
    weigh = lambda weights: sum((F.col(c) * F.lit(r * weights[r]) for r, c in enumerate(_CLASSES[:-1], 1)), F.col("many"))
    # Always leave something to back off to; words that training never saw follow no history.
    whole, share = F.col("all"), F.col("kept") / F.col("all")
    used = F.least(share, whole / (whole + 1))
    histories = sums.select("h", "mass", weigh([1] * len(factors)).alias("all"), weigh(factors).alias("kept")).select(
        "h", F.log10(used / share / whole).alias("scale"),
        F.log10((1 - used) / F.greatest(1 - F.col("mass") * F.lit(each), F.lit(missing))).alias("backoff"))
    common = histories.where("h > 0").toArrow()
    scale = np.zeros(len(numbers) + 1)
    scale[common["h"].to_numpy()] = common["scale"].to_numpy()

    links = found.where("doc is not null and h is not null").select("doc", "h", "seen", "unseen")
    after_common = links.where("h > 0").join(F.broadcast(spark.createDataFrame(common)), "h").select(
        "doc", (F.col("unseen") * (F.col("backoff") - F.col("scale"))).alias("score"))
    after_rare = links.where("h < 0").join(histories.where("h < 0"), "h").select(
        "doc", (F.col("seen") * F.col("scale") + F.col("unseen") * F.col("backoff")).alias("score"))
    discounted = sum((F.col(c) * F.lit(math.log10(factors[r])) for r, c in enumerate(_CLASSES[:-1], 1)), F.col("score"))
    parts = found.where("h is null").select("doc", discounted.alias("score"), "base", "known", "copies").unionByName(
        after_common.unionByName(after_rare), allowMissingColumns=True)
    added = parts.groupBy(F.col("doc").alias("key")).agg(*[F.sum(c).alias(f"all_{c}") for c in ("score", "base", "known", "copies")])

    schema = rows.select("id", "key", F.lit(0).cast("long").alias("n_tokens"), F.lit(0.0).alias("followed")).schema
    plain = rows.mapInArrow(_Followed(symbols, spark.sparkContext.broadcast(scale), to_arrow_schema(schema)), schema)
    one = lambda c: F.col(f"all_{c}") / F.col("all_copies")
    return plain.join(added, "key").select(
        F.col("id").alias(id_column), "n_tokens", F.round(one("known")).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (one("base") - F.col("n_tokens") * F.lit(math.log10(tokens + types + 1))).alias("base_score"),
        (F.col("followed") + one("score")).alias("score"))
