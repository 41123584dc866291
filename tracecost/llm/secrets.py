"""Secrets in text: known forms, and strings too random to be language.

Everything is a column expression over one document, so no row is ever shuffled.
Beside three known forms (assignments to password-like names, access key ids
and long hexadecimal strings), long runs of key characters go through a battery
of tests. The encoding inferred from its characters (hexadecimal, base 32 or
base 64) gives each run an alphabet, over which a secret is uniform and
independent: its coincidences of characters (chi-squared), its runs above and
below the middle of the alphabet and its serial correlation must all agree with
that. Conversely, the chance that ordinary language is as even decides, over
all runs of similar length, which are reported: the Benjamini-Hochberg rule
keeps the share of false reports below FALSE_SHARE for every length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RUN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "[SECRET]"

#: Alphabets of the encodings, and how many characters of ordinary text each covers.
ENCODINGS = {
    "^([0-9a-f]+|[0-9A-F]+)$": ("0123456789abcdef", 0.3),
    "^[A-Z2-7]+$": ("abcdefghijklmnopqrstuvwxyz234567", 0.1),
    "": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 1.0),
}
#: Chance that two characters of ordinary text are equal.
TEXT_COINCIDENCE = 0.07
#: Standard deviations from a random string beyond which a test rejects it.
REJECTED = 3.3
FALSE_SHARE = 0.01
#: Steps of log10 of a chance told apart, and the largest.
STEPS, MOST = 4, 60

Span = "struct<start:int,end:int,kind:int,value:string>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost non-overlapping matches with their places in code points, in one pass over the text between them."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{Span}>").alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(steps, none, place, lambda done: done["spans"])).otherwise(none["spans"])


def _known(text: Column) -> Column:
    """Spans of the three known forms."""
    assigned = F.filter(_matches(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_replace(s["value"], r"""^[^:=]*[:=]\x20*["']?""", "")) >= 6)
    return F.concat(assigned, _matches(text, ACCESS, "access"), _matches(text, HEX, "hex"))


def _by_encoding(value: Column, choose) -> Column:
    """A choice by the first encoding whose characters make up the whole value."""
    chosen = None
    for pattern, (alphabet, share) in reversed(ENCODINGS.items()):
        chosen = F.lit(choose(alphabet, share)) if chosen is None else F.when(value.rlike(pattern), F.lit(choose(alphabet, share))).otherwise(chosen)
    return chosen


def _length(value: Column) -> Column:
    """Length as a double: products of it must not overflow for long strings."""
    return F.length(value).cast("double")


def _coincidences(value: Column) -> Column:
    """Pairs of equal characters."""
    n = lambda c: _length(value) - F.length(F.replace(value, c, F.lit("")))
    return F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), lambda sum_, c: sum_ + n(c) * (n(c) - 1) / 2)


def _looks_random(value: Column) -> Column:
    """Whether chi-squared, runs and serial correlation all agree with independent, uniform characters."""
    alphabet, k = _by_encoding(value, lambda a, _: a), _by_encoding(value, lambda a, _: float(len(a)))
    plain = F.when(k < 64, F.lower(value)).otherwise(F.translate(value, "-_", "+/"))
    codes = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c) - (k + 1) / 2)
    n = _length(value)
    pairs = n * (n - 1) / 2
    uneven = (_coincidences(plain) - pairs / k) / F.sqrt(pairs / k)
    neighbours = F.zip_with(F.slice(codes, 1, F.length(value) - 1), F.slice(codes, 2, F.length(value) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.size(F.filter(neighbours, lambda x: (x["a"] > 0) != (x["b"] > 0)))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.aggregate(neighbours, F.lit(0.0), lambda sum_, x: sum_ + x["a"] * x["b"]) / ((k * k - 1) / 12 * F.sqrt(n - 1))
    return (uneven < REJECTED) & (F.abs(runs) < REJECTED) & (F.abs(serial) < REJECTED)


def _text_chance(value: Column) -> Column:
    """Minus log10 of the chance that ordinary text has only these characters and repeats them so seldom, in steps."""
    n = _length(value)
    expected = n * (n - 1) / 2 * TEXT_COINCIDENCE
    z = F.greatest((expected - _coincidences(value) - 0.5) / F.sqrt(expected), F.lit(0.0))
    tail = math.log10(2) + (0.717 * z + 0.416 * z * z) / math.log(10)  # the usual exponential bound of a normal tail
    return F.least(F.floor(STEPS * (tail - n * _by_encoding(value, lambda _, share: math.log10(share)))), F.lit(MOST * STEPS)).cast("int")


def _candidates(text: Column) -> Column:
    """Long runs that look random, with their length class and the chance that they are language."""
    spans = F.filter(_matches(text, RUN, "random"), lambda s: _looks_random(s["value"]))
    return F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], F.floor(F.log2(F.length(s["value"]))).cast("int").alias("length_class"), _text_chance(s["value"]).alias("chance")))


def discovery_thresholds(docs: DataFrame) -> dict[int, int]:
    """For each length class the least step of `_text_chance` that counts as a discovery.

    Benjamini-Hochberg over all long runs of the table: chances are binned, so
    what reaches the driver is bounded by classes times steps.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"({RUN})"), F.lit(1))).alias("value"))
    bins = runs.groupBy(F.floor(F.log2(F.length("value"))).cast("int").alias("length_class"), _text_chance(F.col("value")).alias("chance")).count()
    classes: dict[int, dict[int, int]] = {}
    for row in bins.collect():
        classes.setdefault(row["length_class"], {})[row["chance"]] = row["count"]
    thresholds = {}
    for length_class, counts in classes.items():
        total, rank = sum(counts.values()), 0
        for chance in sorted(counts, reverse=True):
            rank += counts[chance]
            if 10 ** (-chance / STEPS) <= FALSE_SHARE * rank / total:
                thresholds[length_class] = chance
    return thresholds


def _located(docs: DataFrame) -> DataFrame:
    """Each row as a struct `row`, its text (NULL read as empty) and its spans."""
    thresholds = discovery_thresholds(docs)
    least = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair)) if thresholds else F.lit(None).cast("map<int,int>")
    found = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = found.select("row", "text", _known(F.col("text")).alias("known"), _candidates(F.col("text")).alias("others"))
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    discovered = F.filter(
        "others", lambda o: (o["chance"] >= least[o["length_class"]]) & ~F.exists("known", lambda k: (k["start"] < o["end"]) & (o["start"] < k["end"]))
    )
    spans = F.array_sort(F.concat(F.transform("known", place), F.transform(discovered, place)), _by_start_and_kind)
    return found.select("row", "text", spans.alias("spans"))


def _by_start_and_kind(a: Column, b: Column) -> Column:
    order = lambda s: s["start"].cast("long") * len(KINDS) + s["kind"]
    return F.signum(order(a) - order(b)).cast("int")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Places of secrets in every document.

    Returns doc_id and spans: an array of (start, end, kind) in code points, end
    exclusive, ordered by start and then kind (0 assignment, 1 access key id, 2
    hexadecimal, 3 random string). Random strings that overlap a known form are
    left out. NULL text has no spans. Rows are handled alone; repeated rows
    repeat in the result, and NULL ids are allowed.
    """
    return _located(docs.select("doc_id", "text")).select("row.doc_id", "spans")


def remove_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with every secret in `text` replaced by a placeholder."""
    cleaned = F.when(F.col("row.text").isNotNull(), redact(F.col("text"), F.col("spans")))
    return _located(docs).select(*((cleaned if name == "text" else F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """The text with every span, or run of overlapping spans, replaced; spans are ordered by start."""

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        more = F.when(span["start"] >= done["at"], F.concat(gap, F.lit(placeholder))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], more).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
