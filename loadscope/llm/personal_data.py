"""Find and redact personal data with rules and boosted trees, in DataFrame expressions only.

Four rules find e-mail addresses, IP addresses, payment cards and phone numbers
exactly.  Wider generators propose further spans: addresses written with "(at)"
and "[dot]" or with letters of other scripts, phone numbers without a plus sign, and
cards, phone numbers and IP addresses inside a match that failed because it ran into
the number beside it.  Gradient-boosted trees learn from all documents what accepted and rejected
matches look like (length, grouping, neighbouring characters, words just before)
and decide about the proposals.

A number without a plus sign or an "@" between blanks is mostly no personal data, and
no rule labels such forms.  So every accepted match also stands in for its looser forms:
good where a word like "call" or "mail" announces it, bad where none does.

Texts are read in pieces that no match crosses, so time grows with the length of a text.

Features have few values, so the training table is a count per combination of
values: it covers every document and stays small however many there are.  The trees
become one column expression, and scoring is an ordinary projection.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.session import settle

KINDS = ("email", "ip", "card", "phone")
_SPAN = "array<struct<start:int,value:string>>"
_PLAIN = "array<struct<kind:int,start:int,end:int>>"

# The rules.  Possessive repeats and the look-behind keep matching linear in long runs of letters or digits
# without changing what matches: a later start in the same run fails where the first one did.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",  # shorter numbers are no cards
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Wider forms, tried where the rules may have missed something.
PROPOSALS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[\p{L}\p{N}-]++"
             r"(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[\p{L}\p{N}-]++)++",
    "phone": r"(?<![0-9+.-])(?<![0-9]\x20)(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?!\x20?[0-9]|[.-])",
}
# Numbers inside a longer run of numbers, each from one group's start to another's end.  Cards are one group or are
# grouped as printed on them; a phone number has a pattern per count of digits, so that all ends are tried.
_FOURS = r"[3-6][0-9]{3}([\x20-])[0-9]{4}\2[0-9]{4}\2"
INSIDE = {
    "card": [rf"(?<![0-9])(?=({form})(?![0-9]))" for form in (
        "[0-9]{13,19}+", _FOURS + "[0-9]{1,4}", _FOURS + r"[0-9]{4}\2[0-9]{3}", r"3[0-9]{3}([\x20-])[0-9]{6}\2[0-9]{4,5}")],
    "phone": [rf"(?=(\+[0-9](?:[\x20().-]*+[0-9]){{{n - 1}}})(?![0-9]))" for n in range(9, 16)],
    "ip": [r"(?<![0-9])(?=([0-9]++(?:\.[0-9]++){3}))"],
}
_DOTTED = r"(?<![0-9])[0-9]++(?:\.[0-9]++){4,}+"  # more groups than an IP address has
# A cheap test that a text can hold a match at all.
_HINTS = {"email": r"@|\((?:at)\)|\[at\]", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": "[0-9]"}
# Words that announce personal data, in the languages of the corpora this was written for.
_CUES = {kind: rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})[^\n]{{0,12}}$" for kind, words in {
    "email": "e-?mail|mail|correo|courriel|contact|kontakt|contacto|address|adresse",
    "ip": "ip|host|server|servidor|serveur|address|adresse",
    "card": "card|karte|kreditkarte|tarjeta|carte|visa|mastercard",
    "phone": "tel|telephone|telefon|teléfono|téléphone|phone|fon|fax|mobile|mobil|call|calls?|whatsapp|sms",
}.items()}
# A piece ends at a line's end if one is near, else behind a character that is in no pattern or between two words.
_PIECE = (r"(?s).{1,2000}(?:.{0,2000}?\n|.*?(?:[^\p{L}\p{M}\p{N}._%+@()\[\]\x20-]|[^@)\]]\x20(?=\p{L})|\z))")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pieces(text: Column) -> Column:
    """(start, value) of consecutive pieces of a text; no match of any pattern crosses their borders."""
    def step(done: Column, piece: Column) -> Column:
        return F.struct((done["at"] + F.length(piece)).alias("at"),
                        F.concat(done["found"], F.array(F.struct(done["at"].alias("start"), piece.alias("value")))).alias("found"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), first, step, lambda done: done["found"])


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Start (code points, from 0) and value of each match, leftmost first, without overlaps."""
    empty = F.array().cast(_SPAN)
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        span = F.struct(start.alias("start"), part["value"].alias("value"))
        return F.struct((start + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
                        F.when(part["value"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(span)))
                        .alias("found"))

    first = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    return F.when(text.rlike(hint), F.aggregate(parts, first, step, lambda done: done["found"])).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check used by payment cards."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3)
                        & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _inside(kind: str, runs: Column) -> Column:
    """Valid numbers of a kind inside longer matches; they may overlap."""
    def search(run: Column, pattern: str) -> Column:
        # The patterns match before a number, without width; the added blank keeps a match at the start from being lost.
        value = F.concat(F.lit(" "), run["value"])
        parts = F.arrays_zip(F.regexp_extract_all(value, F.lit(pattern), F.lit(1)).alias("value"),
                             F.split(value, pattern, -1).alias("gap"))

        def step(done: Column, part: Column) -> Column:
            at = done["at"] + F.length(part["gap"])
            return F.struct(at.alias("at"), F.when(F.coalesce(_valid(kind, part["value"]), F.lit(False)), F.concat(
                done["found"], F.array(F.struct(at.alias("start"), part["value"].alias("value"))))).otherwise(done["found"])
                .alias("found"))

        first = F.struct((run["start"] - 1).alias("at"), F.array().cast(_SPAN).alias("found"))
        return F.aggregate(parts, first, step, lambda done: done["found"])

    return F.flatten(F.transform(runs, lambda run: F.concat(*[search(run, pattern) for pattern in INSIDE[kind]])))


def _near(text: Column, position: Column) -> Column:
    """0 for white space or the text's end, 1 for a sign, 2 for a letter or digit."""
    at = F.when(position >= 0, F.substring(text, position + 1, F.lit(1))).otherwise("")
    return F.when(at.rlike(r"[\p{L}\p{N}]"), 2).when(at.rlike(r"\S"), 1).otherwise(0)


def _form(kind: str, value: Column) -> Column:
    """0 for a match written as the rules ask, 1 for a looser form, 2 for an address with both signs spelled out."""
    if kind == "phone":
        return F.when(value.startswith("+"), 0).otherwise(1)
    if kind == "email":
        return (F.when(value.rlike(r"[(\[]at[)\]]") & value.rlike(r"[(\[]dot[)\]]"), 2)
                .when(value.rlike(r"[(\[\x20]"), 1).otherwise(0))
    return F.lit(0)


FEATURES = ("kind", "digits", "groups", "before", "after", "cue", "form")


def _described(text: Column, offset: Column, kind: str, span: Column, label: Column) -> Column:
    value, start = span["value"], span["start"]
    end = start + F.length(value)
    lead = F.substring(text, F.greatest(start - 24, F.lit(0)) + 1, F.least(start, F.lit(24)))
    groups = F.size(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)))
    return F.struct(
        (offset + start).alias("start"), (offset + end).alias("end"), F.lit(KINDS.index(kind)).alias("kind"),
        F.least(F.floor(F.length(_digits(value)) / 3), F.lit(7)).cast("int").alias("digits"),
        F.least(groups, F.lit(5)).alias("groups"), _near(text, start - 1).alias("before"),
        _near(text, end).alias("after"), lead.rlike(_CUES[kind]).cast("int").alias("cue"),
        _form(kind, value).alias("form"), label.alias("label"))


def _proposed(piece: Column) -> Column:
    """Every span found in a piece: rule matches with label 1 (valid) or 0, wider proposals with a null label."""
    text, offset = piece["value"], piece["start"]

    def described(kind: str, found: Column, checked: bool) -> Column:
        return F.transform(found, lambda s: _described(
            text, offset, kind, s, (_valid(kind, s["value"]) if checked else F.lit(None)).cast("int")))

    def with_inside(kind: str) -> Column:
        def both(found: Column) -> Column:
            runs = _matches(text, _DOTTED, _HINTS[kind]) if kind == "ip" else F.filter(found, lambda s: ~_valid(kind, s["value"]))
            return F.concat(described(kind, found, True), described(kind, _inside(kind, runs), False))

        return _let(_matches(text, RULES[kind], _HINTS[kind]), both)

    parts = [described("email", _matches(text, RULES["email"], _HINTS["email"]), True), *map(with_inside, INSIDE)]
    parts += [described(kind, _matches(text, pattern, _HINTS[kind]), False) for kind, pattern in PROPOSALS.items()]
    return F.concat(*parts)


def candidates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, pieces): for each piece of a text, the described spans of all rules and proposals."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.transform(_pieces(text), _proposed).alias("pieces"))


class Trees:
    """Gradient-boosted regression trees of depth two on counted feature combinations."""

    def __init__(self, rounds: int = 30, rate: float = 0.3):
        self.rounds, self.rate = rounds, rate
        self.base = 0.0
        self.trees: list[tuple] = []

    @staticmethod
    def _split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray) -> tuple[int, int] | None:
        """The (feature, value) whose test ``feature <= value`` gains most on the chosen rows."""
        best, chosen = 1e-6, None
        total = slope[rows].sum() ** 2 / (curve[rows].sum() + 1)
        for feature in range(x.shape[1]):
            for value in np.unique(x[rows, feature])[:-1]:
                left = rows & (x[:, feature] <= value)
                right = rows & ~left
                gain = sum(slope[s].sum() ** 2 / (curve[s].sum() + 1) for s in (left, right)) - total
                if gain > best:
                    best, chosen = gain, (feature, int(value))
        return chosen

    def fit(self, x: np.ndarray, positive: np.ndarray, count: np.ndarray) -> Trees:
        share = (positive.sum() + 0.5) / (count.sum() + 1)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(x), self.base)
        everything = np.ones(len(x), dtype=bool)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            slope, curve = positive - count * p, count * p * (1 - p)
            leaf = lambda rows: float(np.clip(self.rate * slope[rows].sum() / (curve[rows].sum() + 1), -2, 2))
            top = self._split(x, slope, curve, everything)
            if top is None:
                break
            tree = [top]
            for rows in (x[:, top[0]] <= top[1], x[:, top[0]] > top[1]):
                test = self._split(x, slope, curve, rows)
                sides = [rows & (x[:, test[0]] <= test[1]), rows & (x[:, test[0]] > test[1])] if test else [rows]
                values = [leaf(s) for s in sides]
                for side, value in zip(sides, values):
                    score[side] += value
                tree.append((test, values))
            self.trees.append(tuple(tree))
        return self

    def expression(self, span: Column) -> Column:
        """The trees' log-odds for a described span."""
        test = lambda t: span[FEATURES[t[0]]] <= t[1]
        side = lambda s: F.when(test(s[0]), s[1][0]).otherwise(s[1][1]) if s[0] else F.lit(s[1][0])
        return reduce(lambda a, b: a + b, (F.when(test(t[0]), side(t[1])).otherwise(side(t[2])) for t in self.trees),
                      F.lit(self.base))


def _with_looser_forms(x: np.ndarray, positive: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add what the accepted addresses and phone numbers would be in looser forms: good if announced, else bad."""
    kind, cue, form = (FEATURES.index(f) for f in ("kind", "cue", "form"))
    rows = (positive > 0) & np.isin(x[:, kind], [KINDS.index("email"), KINDS.index("phone")])
    made = [(x, positive, count)]
    for announced in (0, 1):
        loose = x[rows].copy()
        loose[:, form], loose[:, cue] = 1, announced
        made.append((loose, positive[rows] * announced, positive[rows]))
    rows &= x[:, kind] == KINDS.index("email")
    spelled = x[rows].copy()
    spelled[:, form] = 2
    made.append((spelled, positive[rows], positive[rows]))
    return tuple(np.concatenate(column) for column in zip(*made))


def train(found: DataFrame, precision: float = 0.95) -> list[tuple[Trees, float]]:
    """Per kind, its trees and the log-odds from which proposals count as personal data.

    At that threshold at least ``precision`` of the kind's labelled matches are valid, and a
    match at the threshold itself is valid with that probability.  A proposed card has
    passed its check digit already and need only be likelier a card than not.  A kind
    without valid matches proposes nothing: its threshold is infinite.
    """
    span = found.select(F.explode(F.flatten("pieces")).alias("s")).where("s.label is not null")
    table = span.groupBy(*[F.col(f"s.{f}").alias(f) for f in FEATURES]).agg(
        F.sum("s.label").alias("positive"), F.count("*").alias("count")).orderBy(*FEATURES).collect()
    models = []
    for kind, name in enumerate(KINDS):
        rows = [r for r in table if r["kind"] == kind]
        if not any(r["positive"] for r in rows):
            models.append((Trees(), float("inf")))
            continue
        x, positive, count = _with_looser_forms(np.array([[r[f] for f in FEATURES] for r in rows]),
                                                np.array([r["positive"] for r in rows], dtype=float),
                                                np.array([r["count"] for r in rows], dtype=float))
        trees = Trees().fit(x, positive, count)
        scores = np.full(len(x), trees.base)
        for top, *sides in trees.trees:
            for side, (test, values) in zip((x[:, top[0]] <= top[1], x[:, top[0]] > top[1]), sides):
                scores += np.where(side, np.where(x[:, test[0]] <= test[1], *values) if test else values[0], 0)
        order = np.argsort(-scores, kind="stable")
        exact = np.nonzero(positive[order].cumsum() / count[order].cumsum() >= precision)[0]
        lowest = float(scores[order][exact[-1]]) - 1e-9 if len(exact) else float("inf")
        models.append((trees, 0.0 if name == "card" else max(lowest, float(np.log(precision / (1 - precision))))))
    return models


def _checked(odds: Column, kind: Column) -> Column:
    """Log-odds of a proposal after its check digit.

    The trees give the share of such matches that pass the Luhn check, and one in ten
    numbers passes by chance.  A proposed card has passed, so by Bayes' rule its odds of
    being one are 9 times the trees' odds, less 1.
    """
    return F.when(kind != KINDS.index("card"), odds).otherwise(F.log(F.greatest(9 * F.exp(odds) - 1, F.lit(1e-9))))


def _apart(spans: Column) -> Column:
    """Of (odds, start, end, kind) spans that overlap, the likeliest; of equals the first, then the longest."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        (-s["odds"]).alias("odds"), s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        taken = F.exists(done, lambda d: (d["start"] < -s["end"]) & (s["start"] < d["end"]))
        return F.when(taken, done).otherwise(F.concat(done, F.array(
            F.struct(s["kind"].alias("kind"), s["start"].alias("start"), (-s["end"]).alias("end")))))

    return F.aggregate(ordered, F.array().cast(_PLAIN), step)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       precision: float = 0.95) -> DataFrame:
    """Per row: its id, ``base`` (spans of the rules) and ``spans`` (those and accepted proposals).

    Spans are (kind, start, end): the kind's number in ``KINDS``, code points from 0,
    end exclusive, ordered by kind and start.  A proposal that overlaps a rule's span
    is left out, and of proposals that overlap the likeliest stays.  Null and empty texts have no spans; repeated rows are kept.
    """
    found = settle(candidates(docs, id_column, text_column), "candidates")
    models = train(found, precision)
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    def by_kind(span: Column, value) -> Column:
        """``value`` of the model of the span's kind."""
        return reduce(lambda done, i: F.when(span["kind"] == i, value(*models[i])).otherwise(done), range(len(KINDS)), F.lit(None))

    def judged(piece: Column, base: Column) -> Column:
        free = lambda s: s["label"].isNull() & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        odds = F.transform(F.filter(piece, free), lambda s: F.struct(
            _checked(by_kind(s, lambda trees, _: trees.expression(s)), s["kind"]).alias("odds"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.struct(base.alias("base"), _apart(F.filter(odds, lambda s: s["odds"] >= by_kind(s, lambda _, threshold: F.lit(threshold)))).alias("more"))

    rows = found.select("id", F.transform("pieces", lambda piece: _let(
        F.transform(F.filter(piece, lambda s: s["label"] == 1), plain), lambda base: judged(piece, base))).alias("judged"))
    base, more = F.flatten("judged.base"), F.flatten("judged.more")
    return rows.select(F.col("id").alias(id_column), F.array_sort(base).alias("base"), F.array_sort(F.concat(base, more)).alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first is named."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        name = F.when(s["start"] >= done["at"], F.get(names, s["kind"])).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], gap, name).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(ordered, first, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.greatest(F.length(text) - done["at"], F.lit(0)))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
