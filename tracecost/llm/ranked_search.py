"""Ranked search: the documents that match each item of a query table best.

Terms are partitioned among owners, rare terms first. Items travel in bundles:
for every shard of documents a bundle carries its accumulators, the sparse scores
of the documents found so far, from owner to owner. Each owner adds what its own
terms are worth, in whole numbers, and drops documents that can no longer be among
the shard's best, whatever the terms still to come. The last owner leaves the best
of each shard, from which the final ranking is taken.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tracecost.llm.text import chunks, id_and_text

#: Owners that the terms are partitioned among, and the share of all postings up to the end of each.
OWNERS = (0.02, 0.1, 0.3, 1.0)
#: Documents or postings that complete a shard, and items in a bundle.
SHARD, POSTINGS, BUNDLE = 8192, 4_000_000, 256
#: Text of the items searched for in one pass over the documents; more are searched in several.
ITEM_BYTES = 32_000_000
#: A-Z in lower case; ASCII characters that belong to no term become white space.
FOLDED = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
ACCUMULATORS = "shard long, bundle long, ids array<long>, sizes binary, items binary, places binary, scores binary"


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(FOLDED).split()


def count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Shards of documents: their ids, their sizes in terms, and postings of the known terms.

    A posting is a term, the document's place in the shard and how often the term
    occurs there; postings are ordered by term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = shared.value, TaskContext.get().partitionId() << 32
        ids, sizes, postings = [], [], []

        def shard() -> pa.RecordBatch:
            columns = np.array(postings, np.int32).reshape(-1, 3)
            columns = columns[np.argsort(columns[:, 0], kind="stable")].T
            packed = [pa.array([x.tobytes()], pa.binary()) for x in (np.array(sizes, np.int64), *columns)]
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([ids], pa.list_(pa.int64())), *packed], ["shard", "ids", "sizes", "terms", "places", "times"])

        for batch in chunks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                terms = terms_of(text)
                postings += [(known[term], len(ids), times) for term, times in Counter(terms).items() if term in known]
                ids.append(doc_id)
                sizes.append(len(terms))
                if len(ids) >= SHARD or len(postings) >= POSTINGS:
                    yield shard()
                    number, ids, sizes, postings = number + 1, [], [], []
        if ids:
            yield shard()

    rows = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(count, "shard long, ids array<long>, sizes binary, terms binary, places binary, times binary")


def totals(shards: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each known term."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms + 2, np.int64)
        for batch in batches:
            for sizes, found in zip(batch.column("sizes").to_pylist(), batch.column("terms").to_pylist()):
                sizes = np.frombuffer(sizes, np.int64)
                total[:2] += np.count_nonzero(sizes), sizes.sum()
                total[2:] += np.bincount(np.frombuffer(found, np.int32), minlength=terms)
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(terms + 2)), "total": pa.array(total)})

    summed = np.zeros(terms + 2, np.int64)
    for place, total in shards.select("sizes", "terms").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        summed[place] = total
    return int(summed[0]), int(summed[1]), summed[2:]


@dataclass
class Plan:
    """What the owners know: weights of terms, who owns them, and which items of each bundle ask for them."""

    documents: int
    length: int
    weight: np.ndarray
    owner: np.ndarray
    asked: list[dict[int, tuple[np.ndarray, np.ndarray]]]  # by bundle and term: items and how often they name it
    ahead: list[np.ndarray]  # by bundle: weight that each item (row) has yet to add after each owner (column)

    @classmethod
    def of(cls, items: list[Counter], documents: int, length: int, holding: np.ndarray) -> Plan:
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        order = np.argsort(holding, kind="stable")
        owner = np.empty(len(holding), int)
        owner[order] = np.searchsorted(OWNERS[:-1], np.cumsum(holding[order]) / max(holding.sum(), 1))
        asked, ahead = [], []
        for start in range(0, len(items), BUNDLE):
            by_term, bundle = defaultdict(list), items[start : start + BUNDLE]
            left = np.zeros((len(bundle), len(OWNERS)), np.int64)
            for item, terms in enumerate(bundle):
                for term, times in terms.items():
                    by_term[term].append((item, times))
                    left[item, : owner[term]] += weight[term] * times
            asked.append({term: tuple(np.array(pairs).T) for term, pairs in by_term.items()})
            ahead.append(left)
        return cls(documents, length, weight, owner, asked, ahead)


def _best(scores: np.ndarray, reach: np.ndarray, k: int) -> np.ndarray:
    """Which documents (columns) may still be among the k best of their item (row)."""
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else 0
    return (scores > 0) & (reach >= least)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest scores for each item.

    `docs` has doc_id and text, `items` has item_id and text. Terms are runs of
    letters, digits and characters outside ASCII, with A-Z in lower case. A term
    that few documents hold weighs more; its repeats in a document count ever less,
    and less in long documents. Returns item_id, rank (from 1), doc_id and score (a
    long); only scores above 0 count, and ties go to the smaller doc_id, NULL last.
    NULL texts have no terms. Documents that repeat an id are ranked each on its
    own. Rows of `items` with one id are one item: equal texts count once, different
    ones together. Items without a match give no rows.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", "text").dropna(subset=["text"]).distinct()
    ids, size = asked.agg(F.count_distinct(F.struct("item_id")), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    if size > ITEM_BYTES and ids > 1:
        parts = -(-size // ITEM_BYTES) + 1
        half = F.pmod(F.xxhash64(F.lit(parts), "item_id"), F.lit(2))
        return rank_documents(docs, asked.filter(half == 0), k).union(rank_documents(docs, asked.filter(half == 1), k))

    named: dict[object, Counter] = defaultdict(Counter)
    for item_id, text in asked.collect():
        named[item_id].update(terms_of(text))
    known = {term: i for i, term in enumerate(sorted(set().union(*named.values())))}
    counts = [Counter({known[term]: times for term, times in terms.items()}) for terms in named.values()]
    shards = count_terms(docs, known).checkpoint()
    plan = spark.sparkContext.broadcast(Plan.of(counts, *totals(shards, len(known))))

    def owned(number: int) -> DataFrame:
        """Postings of one owner's terms, for every bundle."""

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, *postings in zip(*(batch.column(c).to_pylist() for c in ("shard", "terms", "places", "times"))):
                    postings = np.array([np.frombuffer(x, np.int32) for x in postings])
                    postings = postings[:, plan.value.owner[postings[0]] == number]
                    yield pa.RecordBatch.from_pydict({"shard": pa.array([shard]), "postings": pa.array([postings.tobytes()], pa.binary())})

        return shards.select("shard", "terms", "places", "times").mapInArrow(pick, "shard long, postings binary").withColumn("bundle", bundles)

    def stage(number: int):
        last = number == len(OWNERS) - 1

        def add(carried: pa.Table, owned_: pa.Table) -> pa.Table:
            row, known = carried.drop_columns("ids").to_pylist()[0], plan.value
            bundle, sizes = row["bundle"], np.frombuffer(row["sizes"], np.int64)
            terms, places, times = np.frombuffer(owned_.column("postings")[0].as_py(), np.int32).reshape(3, -1)
            damping = 25 + 75 * sizes * known.documents // max(known.length, 1)
            scores = np.zeros((len(known.ahead[bundle]), len(sizes)), np.int64)
            scores[np.frombuffer(row["items"], np.int32), np.frombuffer(row["places"], np.int32)] = np.frombuffer(row["scores"], np.int64)
            worth = 10**9 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 8 * damping[places]) * known.weight[terms]
            starts = np.flatnonzero(np.diff(terms, prepend=-1))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(terms)]):
                if asking := known.asked[bundle].get(int(terms[start])):
                    scores[asking[0][:, None], places[start:end]] += asking[1][:, None] * worth[start:end]
            # A term is worth most in a document that consists of nothing else.
            most = 10**9 * sizes // np.maximum(1000 * sizes + 8 * damping, 1) + 1
            reach = scores if last else scores + known.ahead[bundle][:, number, None] * most
            at, where = np.nonzero(_best(scores, reach, k))
            kept = {"items": at.astype(np.int32), "places": where.astype(np.int32), "scores": scores[at, where]}
            for name, values in kept.items():
                carried = carried.set_column(carried.schema.get_field_index(name), name, pa.array([values.tobytes()], pa.binary()))
            return carried

        return add

    bundles = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(-(-len(named) // BUNDLE), 1) - 1).cast("long")))
    if not named:
        shards = shards.limit(0)
    nothing = F.lit(b"")
    carried = shards.select("shard", bundles.alias("bundle"), "ids", "sizes", nothing.alias("items"), nothing.alias("places"), nothing.alias("scores"))
    for number in range(len(OWNERS)):
        carried = carried.groupBy("shard", "bundle").cogroup(owned(number).groupBy("shard", "bundle")).applyInArrow(stage(number), ACCUMULATORS)

    item_ids, id_type = list(named), items.schema["item_id"].dataType
    schema = pa.schema([("item_id", to_arrow_type(id_type)), ("doc_id", pa.int64()), ("score", pa.int64())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best of each item in a shard."""
        for batch in batches:
            for row, ids in zip(batch.drop_columns("ids").to_pylist(), batch.column("ids")):
                at, places = (np.frombuffer(row[name], np.int32) for name in ("items", "places"))
                scores, found = np.frombuffer(row["scores"], np.int64), ids.values.take(pa.array(places))
                order = np.lexsort((found.fill_null(2**63 - 1).to_numpy(), -scores, at))
                order = order[np.arange(len(order)) - np.searchsorted(at[order], at[order]) < k]
                asked_by = pa.array([item_ids[row["bundle"] * BUNDLE + i] for i in at[order].tolist()], schema.types[0])
                yield pa.RecordBatch.from_arrays([asked_by, found.take(pa.array(order)), pa.array(scores[order])], schema=schema)

    best = carried.mapInArrow(finish, f"item_id {id_type.simpleString()}, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return best.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
