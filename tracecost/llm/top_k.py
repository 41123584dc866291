"""Exact search for the vectors with the largest inner products.

Candidates are dealt into blocks of bounded size, and each block is indexed as
an M-tree: nodes of pages, and pages of vectors, each with a routing vector, the
radius that covers all below it, and its distance to the routing vector of its
parent. Inner product is turned into distance by one more coordinate that gives
all candidates the same length, so the nearest candidates are those with the
largest product. A query keeps nodes and pages in a heap by their least possible
distance and stops when none can hold a better candidate. Inside a node or page
it computes only those distances that the stored ones do not rule out.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a tree, in a page on average, pages in a node, and queries sent to a tree together.
TREE, PAGE, NODE, QUERIES = 16_384, 256, 8, 4096
#: Tasks that share the trees for one block of queries, at least, and trees for each of them in large tables:
#: a task returns only the best of all its trees.
GROUPS, TOGETHER = 16, 8
#: Relative slack for rounding in distances; products themselves are exact.
SLACK = 1e-6


def quantised(embedding: Column, steps: int = 64) -> Column:
    """floor(steps * x) of every component as a double; NULL if the vector has a NULL or non-finite component."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def _nearest(points: np.ndarray, routing: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest routing vector of each point, and its distance; all have the same squared length."""
    away = np.sqrt(np.maximum(2 * length - 2 * points @ routing.T, 0))
    near = away.argmin(axis=1)
    return near, away[np.arange(len(points)), near]


class Tree:
    """An M-tree of nodes, pages and vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = (vectors * vectors).sum(axis=1)
        self.longest = float(norms.max())
        lifted = np.hstack([vectors, np.sqrt(self.longest - norms)[:, None]])
        routing = lifted[np.argsort(ids, kind="stable")[::PAGE]]
        page, parent = _nearest(lifted, routing, self.longest)
        node, above = _nearest(routing, routing[::NODE], self.longest)
        self.top = routing[::NODE]
        # pages lie in the order of their node, vectors in the order of their page and then of their distance
        order = np.lexsort((above, node))
        self.routing, self.above, self.node_bounds = routing[order], above[order], np.searchsorted(node[order], np.arange(len(self.top) + 1))
        page = np.argsort(order)[page]
        order = np.lexsort((parent, page))
        self.ids, self.vectors, self.parent = ids[order], vectors[order], parent[order]
        self.bounds = np.searchsorted(page[order], np.arange(len(routing) + 1))
        self.radius = np.array([self.parent[a:b].max(initial=0) for a, b in zip(self.bounds, self.bounds[1:])])
        self.node_radius = np.array([(self.above[a:b] + self.radius[a:b]).max(initial=0) for a, b in zip(self.node_bounds, self.node_bounds[1:])])
        self.repeated = len(np.unique(ids)) < len(ids)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, best: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Improve the k best (scores, ids) of every query, highest score and then smallest id first."""
        lengths = (queries * queries).sum(axis=1) + self.longest
        to_top = np.sqrt(np.maximum(lengths[:, None] - 2 * queries @ self.top[:, :-1].T, 0))
        least = np.maximum(to_top - self.node_radius, 0)
        slack = SLACK * (1 + np.sqrt(lengths))
        for i, query in enumerate(queries):
            best[i] = self._search_one(ids[i], query, lengths[i], slack[i], to_top[i], least[i], k, best[i])

    def _search_one(self, own_id, query, length, slack, to_top, least, k, best):
        scores, found = best
        reach = max(length - 2 * scores[-1], 0.0) ** 0.5 + slack if len(scores) == k else np.inf
        heap = [(bound, -1 - node, 0.0) for node, bound in enumerate(least.tolist())]  # pages from 0, nodes below
        heapq.heapify(heap)
        while heap and heap[0][0] <= reach:
            _, place, away = heapq.heappop(heap)
            if place < 0:
                a, b = self.node_bounds[-1 - place], self.node_bounds[-place]
                near = a + np.flatnonzero(np.abs(self.above[a:b] - to_top[-1 - place]) - self.radius[a:b] <= reach)
                distances = np.sqrt(np.maximum(length - 2 * (self.routing[near, :-1] @ query), 0))
                for page, distance in zip(near.tolist(), distances.tolist()):
                    heapq.heappush(heap, (max(distance - self.radius[page], 0.0), page, distance))
                continue
            a, b = self.bounds[place], self.bounds[place + 1]
            first, last = a + np.searchsorted(self.parent[a:b], away - reach), a + np.searchsorted(self.parent[a:b], away + reach, "right")
            products, near = self.vectors[first:last] @ query, self.ids[first:last]
            better = near != own_id
            if len(scores) == k:
                better &= products >= scores[-1]
            if better.any():
                scores, found = np.concatenate([scores, products[better]]), np.concatenate([found, near[better]])
                kept = np.lexsort((found, -scores))
                if self.repeated:  # only the best vector of an id takes a place
                    kept = kept[np.sort(np.unique(found[kept], return_index=True)[1])]
                scores, found = scores[kept[:k]], found[kept[:k]]
                if len(scores) == k:
                    reach = max(length - 2 * scores[-1], 0.0) ** 0.5 + slack
        return scores, found


def _block(batch: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table; shorter vectors count as zero in the missing components."""
    out = np.zeros((len(batch), width))
    for row, vector in zip(out, batch.column("vector").to_pylist()):
        row[: len(vector)] = vector
    return batch.column("vec_id").to_numpy(), out


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner products for each query.

    Both tables have vec_id (long) and vector (array of whole numbers as
    doubles, not NULL). Returns query_id, rank (from 1), vec_id and score; ties
    go to the smaller vec_id; with fewer than k candidates, all are returned.
    Rows with the query's own id are no candidates for it, and rows without an
    id take no part. An id that is repeated, among the queries or the vectors, is
    one query or one candidate: of its vectors the one with the largest product
    counts. Queries meet the trees block by block, in tasks of bounded
    size.
    """
    vectors, queries = vectors.select("vec_id", "vector").dropna(), queries.select("vec_id", "vector").dropna().distinct()
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    asked, wide = queries.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width, trees, blocks = max(width, wide, 1), -(-n // TREE) or 1, -(-asked // QUERIES) or 1
    groups = max(min(GROUPS, trees), -(-trees // TOGETHER))

    def build(rows: pa.Table) -> pa.Table:
        tree = Tree(*_block(rows, width))
        return pa.table({"tree": pa.array([rows.column("tree")[0].as_py()], pa.int64()), "packed_tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def pack(rows: pa.Table) -> pa.Table:
        return pa.table({"block": pa.array([rows.column("block")[0].as_py()], pa.int64()), "packed_queries": pa.array([pickle.dumps(_block(rows, width))], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked_, best = None, None, []

        def results() -> pa.RecordBatch:
            counts = [len(scores) for scores, _ in best]
            found = [np.concatenate([x[i] for x in best]) if best else np.zeros(0) for i in (0, 1)]
            return pa.RecordBatch.from_pydict({"query_id": pa.array(np.repeat(ids, counts)), "vec_id": pa.array(found[1].astype(np.int64)), "score": pa.array(found[0].astype(np.int64))})

        for batch in batches:
            for queries_, tree in zip(batch.column("packed_queries"), batch.column("packed_tree")):
                if queries_.is_valid:  # they come before their trees
                    if ids is not None:
                        yield results()
                    ids, asked_ = pickle.loads(queries_.as_py())
                    best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
                else:
                    pickle.loads(tree.as_py()).search(ids, asked_, k, best)
        if ids is not None:
            yield results()

    indexed = vectors.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees))).groupBy("tree").applyInArrow(build, "tree long, packed_tree binary")
    packed = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block").applyInArrow(pack, "block long, packed_queries binary")
    # Each block of queries meets each group of trees in a task of its own, the queries first.
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked_of = packed.withColumn("part", every(groups)).withColumn("packed_tree", F.lit(None).cast("binary"))
    searched = indexed.select((F.col("tree") % groups).alias("part"), "packed_tree", F.lit(None).cast("binary").alias("packed_queries")).withColumn("block", every(blocks))
    tasks = asked_of.unionByName(searched).repartition(blocks * groups, "block", "part")
    found = tasks.sortWithinPartitions("block", "part", F.col("packed_queries").isNull()).mapInArrow(search, "query_id long, vec_id long, score long")
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
