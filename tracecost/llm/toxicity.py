"""Toxicity scores from weak supervision.

Many voters each say only "this looks toxic" or nothing: groups of general
insults, word beginnings (alone, or shared by several words of a text) that the
labelled documents prove to be telling, in whatever language, and patterns of
writing. A generative model with a hidden toxic or clean state estimates how
often each voter speaks in either state, and which voters merely repeat each
other; documents with a label pin the state down, all others are explained by
it. A linear classifier is then trained on the model's posterior labels and
scores every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecost.llm.license_scan import SEPARATORS
from tracecost.llm.text import fold_ascii, held_out

#: General insults, one voter for each group.
INSULTS = {
    "stupidity": "idiot idiots idiotic moron morons moronic imbecile stupid dumb dumbass clown",
    "contempt": "loser losers pathetic worthless trash scum vermin filth",
    "disgust": "disgusting revolting repulsive bastard bitch asshole",
}
PATTERNS = (r"(?i)\byou('re| are)? (an? )?(such an? )?(idiot|moron|loser|clown|fool)", r"\b[A-Z]{4,} [A-Z]{4,}[^a-z]{0,40}!!")
#: Lengths of the word beginnings that can become voters.
STEMS = (4, 6)
#: Follows a beginning that stands for two or more words of a text; no word holds this character.
REPEATED = "+"
#: A term becomes a voter if LEARNED_LEAST labelled toxic documents hold it, if it is LEARNED_RATIO times as
#: frequent there as in clean ones, and if chance alone does that in less than one of e**SURPRISE terms.
LEARNED_LEAST, LEARNED_RATIO, SURPRISE = 8, 20, 18.4
#: Labelled documents of each class, by least hash of their id, whose texts the voters are learned from.
LEARNED_FROM = 25_000
#: Words from which on a text can be a copy of another, and masks that each turn the same hashes into another order.
COPIED_WORDS = 20
ORDERS = tuple(int(mask) for mask in np.random.default_rng(11).integers(0, 1 << 62, 6))
#: Rounds of either estimation, and the share of toxic documents assumed at first.
ROUNDS, PRIOR = 8, 0.05


def _with_terms(texts: DataFrame) -> DataFrame:
    """Adds `terms`: the distinct words of a text, their beginnings, and, marked with REPEATED,
    beginnings that several different words share, as the forms and compounds of one insult do."""
    rows = texts.withColumn("words", F.array_distinct(F.split(fold_ascii(F.coalesce("text", F.lit(""))), SEPARATORS)))

    def beginning(length: int) -> Column:
        return F.sort_array(F.transform("words", lambda word: F.substring(word, 1, length)))

    beginnings = {f"beginnings_{n}": beginning(n) for n in STEMS}

    def shared(name: str) -> Column:
        following = F.slice(name, 2, F.greatest(F.size(name), F.lit(1)))
        return F.array_compact(F.zip_with(name, following, lambda a, b: F.when(a == b, F.concat(a, F.lit(REPEATED)))))

    terms = F.array_distinct(F.concat("words", *beginnings, *map(shared, beginnings)))
    return rows.withColumns(beginnings).withColumn("terms", terms).drop("words", *beginnings)


def _repeating(labelled: DataFrame) -> DataFrame:
    """doc_id of documents that largely repeat another one of the (bounded) labelled documents.

    Texts whose sequences of four words are mostly the same agree in the least hash of
    them, under several orders of the hashes; the smallest doc_id stays. Texts of fewer
    than COPIED_WORDS words are left alone: different people do write the same few words.
    """
    words = F.filter(F.split(fold_ascii(F.coalesce("text", F.lit(""))), SEPARATORS), lambda word: word != "")
    hashed = labelled.select("doc_id", words.alias("words")).filter(F.size("words") >= COPIED_WORDS).withColumn(
        "hashes", F.transform(F.sequence(F.lit(1), F.size("words") - 3), lambda at: F.xxhash64(F.slice("words", at, 4)))
    )
    least = [F.struct(F.lit(i).alias("order"), F.array_min(F.transform("hashes", lambda h, mask=mask: h.bitwiseXOR(F.lit(mask)))).alias("least")) for i, mask in enumerate(ORDERS)]
    marked = hashed.select("doc_id", F.inline(F.array(*least)))
    first = F.min("doc_id").over(Window.partitionBy("order", "least"))
    return marked.withColumn("first", first).filter("doc_id != first").select("doc_id").distinct()


def telling_terms(labelled: DataFrame) -> list[str]:
    """Words and beginnings that mark toxic documents among labelled ones (columns doc_id, text and toxic).

    Copies count once: the words of one document that was copied often tell nothing.

    How rare a term is among toxic documents does not matter, so an insult of a
    language with few documents is found as well. What reaches the driver is bounded
    by the labelled documents: every term is in LEARNED_LEAST of them or more. Of
    terms that begin alike the shortest is taken.
    """
    others = labelled.join(_repeating(labelled), "doc_id", "left_anti")
    worded = _with_terms(others).select("terms", "toxic").checkpoint()  # or the terms would be worked out again for every filter on them
    totals = {r["toxic"]: r["n"] for r in worded.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    counted = worded.select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(F.sum("toxic").alias("toxic_n"), F.count("*").alias("n"))
    counted = counted.filter((F.col("toxic_n") >= LEARNED_LEAST) & (F.length("term") >= min(STEMS)))
    share, expected = F.col("toxic_n") / F.col("n"), toxic / (toxic + clean)
    # n times the divergence of both shares bounds the chance of such a term (Chernoff)
    surprise = F.col("n") * (share * F.log(share / expected) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - expected))).otherwise(0.0))
    ratio = (F.col("toxic_n") / toxic) / ((F.col("n") - F.col("toxic_n") + 0.5) / clean)
    found = {r["term"] for r in counted.filter((ratio >= LEARNED_RATIO) & (surprise >= SURPRISE)).select("term").collect()}
    return sorted(term for term in found if not any(term[:end] in found for end in range(1, len(term))))


def votes(docs: DataFrame, learned: list[str]) -> DataFrame:
    """doc_id and votes, the numbers of the voters that speak: insult groups, learned terms and patterns, from 1."""
    groups = [group.split() for group in INSULTS.values()] + [[term] for term in learned]
    voters: dict[str, list[int]] = {}
    for number, group in enumerate(groups, 1):
        for term in group:
            voters.setdefault(term, []).append(number)
    known = F.array(*(F.lit(term) for term in voters))
    of_term = F.create_map(*(x for term, numbers in voters.items() for x in (F.lit(term), F.array(*(F.lit(n) for n in numbers)))))
    patterns = F.array(*(F.when(F.col("text").rlike(pattern), F.lit(number)) for number, pattern in enumerate(PATTERNS, len(groups) + 1)))
    spoken = F.flatten(F.transform(F.array_intersect("terms", known), lambda term: of_term[term]))
    return _with_terms(docs).select("doc_id", F.array_sort(F.array_distinct(F.concat(spoken, F.array_compact(patterns)))).alias("votes"))


class Spoken:
    """Vote patterns of a batch: who speaks in which of them, their label (-1 if unknown) and number of documents."""

    def __init__(self, batch: pa.RecordBatch):
        votes_ = batch.column("votes")
        sizes = np.diff(votes_.offsets.to_numpy()) + 1
        self.rows = np.repeat(np.arange(len(sizes)), sizes)
        self.voters = np.zeros(len(self.rows), np.int64)  # voter 0 always speaks, first
        first = np.cumsum(sizes) - sizes
        self.voters[np.delete(np.arange(len(self.rows)), first)] = votes_.flatten().to_numpy()
        self.sizes, self.first = sizes, first
        self.toxic, self.n = batch.column("toxic").to_numpy(), batch.column("n").to_numpy()

    def odds(self, weights: np.ndarray) -> np.ndarray:
        """The summed weights of all who speak."""
        return np.bincount(self.rows, weights[self.voters], len(self.n))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every two voters that speak in one pattern, either way round and each with itself, and that pattern."""
        times = self.sizes[self.rows]
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        rows = np.repeat(self.rows, times)
        return np.repeat(self.voters, times), self.voters[self.first[rows] + place], rows


def _sums(patterns: DataFrame, voters: int, weigh: Callable[[Spoken], list[np.ndarray]]) -> np.ndarray:
    """Weighted sums over all patterns in which two voters both speak, one matrix for each weight.

    Voter 0 always speaks. Only voters that do speak together are counted and sent, so
    many voters that seldom meet cost little.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, sums = np.zeros(0, np.int64), np.zeros((2, 0))
        for batch in batches:
            spoken = Spoken(batch)
            left, right, rows = spoken.pairs()
            more = np.array([w[rows] for w in weigh(spoken)])
            places, at = np.unique(np.concatenate([places, left * (voters + 1) + right]), return_inverse=True)
            sums = np.array([np.bincount(at, both, len(places)) for both in np.hstack([sums, more])])
        yield pa.RecordBatch.from_pydict({"place": pa.array(places), "a": pa.array(sums[0]), "b": pa.array(sums[1])})

    out = np.zeros((2, (voters + 1) ** 2))
    for row in patterns.mapInArrow(add, "place long, a double, b double").groupBy("place").agg(F.sum("a"), F.sum("b")).collect():
        out[:, row[0]] = row[1:]
    return out.reshape(2, voters + 1, voters + 1)


@dataclass
class LabelModel:
    """How often each voter speaks about toxic and clean documents, and its weight among voters that repeat it."""

    prior: float
    toxic: np.ndarray
    clean: np.ndarray
    weight: np.ndarray

    def posterior(self, spoken: Spoken) -> np.ndarray:
        """Chance that each document is toxic; its label where there is one."""
        said = self.weight * np.log(self.toxic / self.clean)
        silent = self.weight * np.log((1 - self.toxic) / (1 - self.clean))
        odds = spoken.odds(np.r_[np.log(self.prior / (1 - self.prior)) + silent.sum(), said - silent])
        return np.where(spoken.toxic >= 0, spoken.toxic, 1 / (1 + np.exp(-odds)))


def fit_label_model(patterns: DataFrame, voters: int) -> LabelModel:
    """Expectation maximisation; each round is one pass over the vote patterns.

    A voter's weight is one over the summed positive correlations that it has
    with all voters within the states, so voters that repeat each other share
    one vote.
    """
    model = LabelModel(PRIOR, np.full(voters, 0.3), np.full(voters, 0.01), np.ones(voters))
    for _ in range(ROUNDS):

        def states(spoken: Spoken, model: LabelModel = model) -> list[np.ndarray]:
            chance = model.posterior(spoken)
            return [chance * spoken.n, (1 - chance) * spoken.n]

        sums = _sums(patterns, voters, states)
        means, together = [], np.eye(voters)
        for both, before in zip(sums, (0.1, 0.001)):
            total = both[0, 0]
            mean = np.clip((both[0, 1:] + 0.5 * before) / (total + 0.5), 1e-6, 1 - 1e-6)
            spread = np.sqrt(mean * (1 - mean))
            together = np.maximum(together, (both[1:, 1:] / max(total, 1) - np.outer(mean, mean)) / np.outer(spread, spread))
            means.append(mean)
        share = sums[0, 0, 0] / max(sums[:, 0, 0].sum(), 1)
        model = LabelModel(float(np.clip(share, 1e-4, 0.5)), *means, 1 / np.clip(together, 0, 1).sum(axis=1))
    return model


def fit_classifier(patterns: DataFrame, voters: int, model: LabelModel) -> np.ndarray:
    """Logistic regression on the posterior labels by Newton's method: an intercept and a coefficient for each voter."""
    weights = np.zeros(voters + 1)
    for _ in range(ROUNDS):

        def slopes(spoken: Spoken, weights: np.ndarray = weights) -> list[np.ndarray]:
            chance = 1 / (1 + np.exp(-spoken.odds(weights)))
            return [spoken.n * (model.posterior(spoken) - chance), spoken.n * chance * (1 - chance)]

        slope, curve = _sums(patterns, voters, slopes)
        penalty = np.r_[1e-3, np.full(voters, 1.0)]
        weights = weights + np.clip(np.linalg.solve(curve + np.diag(penalty), slope[0] - penalty * weights), -4, 4)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A toxicity score for every document, from its text alone.

    `labels` has doc_id and toxic (0, 1 or NULL); labels of held-out ids are
    never read. Returns doc_id, held_out and score (0 to 1, higher is likelier
    toxic). NULL and empty texts get the score of a text that no voter speaks
    about. An id with several labels counts as toxic if any of them says so. The
    telling terms come from a bounded sample of labelled documents; the label
    model and the classifier use the votes of all documents.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    samples = [known.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_FROM) for value in (0, 1)]
    sample = F.broadcast(samples[0].union(samples[1]))  # at most 2 * LEARNED_FROM ids, so that no text is shuffled
    # written first: a filter on the terms must not be taken to the texts of all documents
    learned = telling_terms(docs.select("doc_id", "text").join(sample, "doc_id").checkpoint())
    voters = len(INSULTS) + len(learned) + len(PATTERNS)
    voted = votes(docs.select("doc_id", "text"), learned).checkpoint()
    patterns = voted.join(known, "doc_id", "left").groupBy("votes", F.coalesce("toxic", F.lit(-1)).cast("int").alias("toxic")).agg(F.count("*").alias("n")).checkpoint()
    weights = fit_classifier(patterns, voters, fit_label_model(patterns, voters))
    each = F.array(*(F.lit(w) for w in weights[1:].tolist()))
    odds = F.aggregate("votes", F.lit(float(weights[0])), lambda total, voter: total + F.get(each, voter - 1))
    return voted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), (1 / (1 + F.exp(-odds))).alias("score"))
