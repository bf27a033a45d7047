"""Find and redact e-mail addresses, IP addresses, card numbers and phone numbers.

Four strict patterns find the base spans. Loose patterns then propose more, such as phone numbers
without a country code, and secrets that are given a name, such as tokens and passwords. Boosted trees judge
groups of digits by their format and by the words before them. They learn from the corpus itself: the strict
patterns tell which groups are phone or card numbers and which are addresses; what no strict
pattern knows isn't learnt from. Groups above a threshold that was precise on held-out
groups are added. Everything a document needs is computed within its row, by Spark functions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.boosting import Forest, fit

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and the looks behind keep long runs of letters or digits linear.
_MAILBOX = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_MAILBOX})|\G){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}

LOOSE = r"(?<![0-9A-Za-z.])\(?[0-9](?:[\x20().-]{0,3}[0-9]){6,18}+(?![0-9A-Za-z])"
#: Years, dates and ranges of years are no candidates.
DATE = r"^(?:1[0-9]|20)[0-9]{2}[\x20.-]+[0-9]{1,4}(?:[\x20.-]+[0-9]{1,2})?$|^[0-9]{1,2}[\x20.-]+[0-9]{1,2}[\x20.-]+[0-9]{4}$"
SECRET_NAME = "(?i)token|secret|passw|api[_-]?key"
SECRET = r"(?i)(?:token|secret|password|passwd|api[_-]?key)[\"']?[\x20]?[:=][\x20]?[\"']?[A-Za-z0-9_+/=-]{16,}+"
CUES = r"(?i)\b(tel|phone|call|fax|mobile|card|visa|contact)[^\n]{0,12}$"
CONTEXT = 24
N_FEATURES = 5

PRECISION = 0.99
#: Parts of the known groups, each judged by what the others teach.
FOLDS = 5


def _spans(text: Column, pattern: str, hint: str) -> Column:
    """Array of (start, end, value) of the leftmost matches that don't overlap, in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    parts = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, F.lit(hint)), F.aggregate(parts, first, add)["spans"]).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    turned = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(turned, place, 1).cast("int") * (2 - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    count = F.length(_digits(value))
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return F.regexp_like(value, F.lit(rf"^{part}(?:\.{part}){{3}}$"))
    if kind == "card":
        return F.when(count.between(16, 19), _luhn(_digits(value))).otherwise(False)
    return count.between(8, 15) if kind == "phone" else F.lit(True)


def _cued(text: Column, span: Column) -> Column:
    """Whether a word such as tel or card stands just before the span."""
    from_ = F.greatest(span["start"] - CONTEXT, F.lit(0))
    return F.regexp_like(F.substring(text, from_ + 1, span["start"] - from_), F.lit(CUES))


def _features(text: Column, span: Column) -> list[Column]:
    """Lengths of the last three groups of digits, dots, and whether a cue word stands before.

    Brackets, spaces and dashes aren't told apart, as people write the same number with any of them."""
    groups = F.reverse(F.regexp_extract_all(span["value"], F.lit("[0-9]+"), F.lit(0)))
    length = [F.length(F.coalesce(F.get(groups, k), F.lit(""))) for k in range(3)]
    dots = F.length(span["value"]) - F.length(F.translate(span["value"], ".", ""))
    return [x.cast("double") for x in (*length, dots, _cued(text, span))]


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (other["end"] > span["start"]))


def _base(documents: DataFrame) -> DataFrame:
    """``documents`` with one array of base spans per kind and the loose candidates."""
    text = F.col("text")
    found = documents
    for kind in KINDS:
        spans = _spans(F.coalesce(text, F.lit("")), PATTERNS[kind], _HINTS[kind])
        found = found.withColumn(f"_{kind}", F.filter(spans, partial(_valid, kind)))
    loose = F.filter(_spans(F.coalesce(text, F.lit("")), LOOSE, LOOSE), lambda span: ~F.regexp_like(span["value"], F.lit(DATE)) & (
        F.regexp_like(span["value"], F.lit("[^0-9]")) | _cued(text, span)))
    return found.withColumn("_loose", loose)


def fit_judge(documents: DataFrame) -> tuple[Forest, float]:
    """Trees that tell phone and card numbers from other groups of digits, and their threshold.

    They learn from every group of the corpus that is known. Spark counts the groups by features and kind; as the features
    are small whole numbers, the counts stay few however many groups there are. The threshold is the lowest one with a
    precision of ``PRECISION`` over all these groups, each judged by trees that learnt from the other ``FOLDS`` - 1 parts of them;
    without one nothing is added.
    """
    text, known, other = F.col("text"), F.concat("_phone", "_card"), F.concat("_ip", "_email")
    rows = (_base(documents.select("text").where(F.regexp_like("text", F.lit(LOOSE))))
            .select(F.explode(F.transform("_loose", lambda span: F.struct(
                F.array(*_features(text, span)).alias("x"),
                F.when(_overlaps(span, known), 1).when(_overlaps(span, other), 0).alias("y"),
                F.pmod(F.xxhash64(span["value"], span["start"]), F.lit(FOLDS)).alias("fold")))).alias("row"))
            .select("row.*").where("y is not null").groupBy("x", "y", "fold").count().orderBy("x", "y", "fold").collect())
    x, y = np.array([row.x for row in rows]).reshape(-1, N_FEATURES), np.array([row.y for row in rows], float)
    fold, times = np.array([row.fold for row in rows], int), np.array([row["count"] for row in rows], np.int64)
    learn = partial(fit, trees=12, depth=3, rate=0.5)
    chance = np.zeros(len(rows))
    for part in np.unique(fold):
        held = fold == part
        chance[held] = learn(x[~held], y[~held], times=times[~held]).probability(x[held])
    order = np.argsort(-chance, kind="stable")
    score, right, total = chance[order], np.cumsum((times * y)[order]), np.cumsum(times[order])
    last = np.append(score[1:] != score[:-1], True)[:len(score)]
    good = np.flatnonzero(last & (right >= PRECISION * total))
    return learn(x, y, times=times), max(0.5, float(score[good[-1]]) - 1e-9) if len(good) else 2.0


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base_spans`` and ``spans``: arrays of (rank, start, end, kind).

    ``rank`` is the kind's place in ``KINDS``, with secrets last; both arrays are in order of rank and start, and ``end``
    is exclusive. A null text counts as empty and has no spans; rows and other columns stay as they are.
    """
    forest, threshold = fit_judge(documents)
    text = F.col("text")

    def named(kind: Column, spans: Column) -> Column:
        rank = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
        return F.transform(spans, lambda span: F.struct(
            rank.alias("rank"), span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind")))

    base = F.concat(*(named(F.lit(kind), F.col(f"_{kind}")) for kind in KINDS))
    judged = F.transform("_loose", lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.length(_digits(span["value"])).alias("digits"),
        F.array(*_features(text, span)).alias("x")))
    chosen = F.filter("_judged", lambda span: ~_overlaps(span, F.col("base_spans")) & (
        forest.probability_column([span["x"][k] for k in range(N_FEATURES)]) >= threshold))
    added = F.transform(chosen, lambda span: F.struct(
        F.when(span["digits"] > 15, 3).otherwise(4).alias("rank"), span["start"].alias("start"), span["end"].alias("end"),
        F.when(span["digits"] > 15, "card").otherwise("phone").alias("kind")))
    secrets = F.transform(_spans(F.coalesce(text, F.lit("")), SECRET, SECRET_NAME), lambda span: F.struct(
        F.lit(5).alias("rank"), span["start"].alias("start"), span["end"].alias("end"), F.lit("secret").alias("kind")))
    return (_base(documents).withColumn("base_spans", base).withColumn("_judged", judged)
            .withColumn("spans", F.array_sort(F.concat("base_spans", added, secrets)))
            .drop("_loose", "_judged", *(f"_{kind}" for kind in KINDS)))


def listed(spans: str) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind, as in [EMAIL].

    Of spans that overlap, the first one's kind is named and all their text goes. Null texts stay null.
    """
    text = F.col("text")
    ordered = F.array_sort(F.transform("spans", lambda span: F.struct(span["start"], span["end"], span["kind"])))

    def cut(state: Column, span: Column) -> Column:
        start, end, kind = span["start"], span["end"], span["kind"]
        fresh = F.concat(state["text"], F.substring(text, state["at"] + 1, start - state["at"]), F.lit("["), F.upper(kind), F.lit("]"))
        return F.struct(F.greatest(state["at"], end).alias("at"),
                        F.when(start >= state["at"], fresh).otherwise(state["text"]).alias("text"))

    def finish(state: Column) -> Column:
        return F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    # Only the text goes through the search, so columns of any name come out as they were.
    found = find_personal_data(documents.select("text", F.struct("*").alias("row")))
    clean = F.when(F.size("spans") > 0, F.aggregate(ordered, first, cut, finish)).otherwise(text)
    return found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")
