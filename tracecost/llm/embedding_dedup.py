"""Near duplicates among embeddings: all pairs of one label whose cosine reaches a threshold.

Vectors are turned onto their principal axes, so that most of a product of two
of them is known after its first few components. What the rest can add is at
most the product of the lengths that are left, so a pair is given up as soon as
it can't reach the threshold any more. Distinct vectors are dealt into tiles,
and every two tiles of a label that may hold a pair are compared in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecost.llm.components import connected_components

#: Components of all vectors in a tile, about, and rows of one tile compared at once with all of the other.
TILE_SIZE, ROWS = 1 << 19, 256
#: Components added before each look at what a pair can still reach.
STEPS = (8, 8, 16, 32)
#: Slack for rounding; the cosine that decides is computed in full.
SLACK = 1e-9
#: Groups that copies of one vector are spread over on the way back; at most 64, one bit each.
SALTS = 32


def comparable(embedding: Column) -> Column:
    """Whether a vector has a direction: not NULL, not zero, and without NULL or non-finite components."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _units(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of length one, in doubles; shorter ones count as zero in the missing components."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, initial=0, keepdims=True)  # first, so that no square overflows or vanishes
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes (columns) of `embedding`, those that carry most of all vectors first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _units(batch.column("embedding"), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(width)), "total": pa.array(list(total))})

    sums = vectors.select("embedding").mapInArrow(add, "place long, total array<double>").select("place", F.posexplode("total").alias("column", "total"))
    moments = np.zeros((width, width))
    for place, column, total in sums.groupBy("place", "column").agg(F.sum("total")).collect():
        moments[place, column] = total
    return np.linalg.eigh(moments)[1][:, ::-1]


class Compared:
    """The links between two tiles: how many each vector has, and enough of them to connect all that are linked."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self.ids, self.copies = ids, copies
        self.links, self.part = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        for one, other in ((left, right), (right, left)):
            self.links += np.bincount(one, self.copies[other], len(self.ids)).astype(np.int64)
        pairs = np.stack([self.part[left], self.part[right]], axis=1)
        while len(pairs := np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)):
            least = np.arange(len(self.ids))
            np.minimum.at(least, pairs[:, 1], pairs[:, 0])
            self.part, pairs = least[self.part], least[pairs]

    def batch(self) -> pa.RecordBatch:
        at = np.flatnonzero(self.links)
        return pa.RecordBatch.from_pydict({"vec_id": pa.array(self.ids[at]), "linked": pa.array(self.ids[self.part[at]]), "links": pa.array(self.links[at])})


def near_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of unit vectors, given on their principal axes, whose cosine may reach the threshold."""
    width, start = left.shape[1], 0
    known, rows, columns = np.zeros((len(left), len(right))), None, None
    for step in (*STEPS, width):
        end = min(start + step, width)
        a, b = left[:, start:end], right[:, start:end]
        rest = [np.sqrt(np.maximum((side[:, end:] ** 2).sum(axis=1), 0)) for side in (left, right)]
        if rows is None:  # most pairs are still open: whole products of the tiles
            known += a @ b.T
            open_ = known + np.outer(*rest) >= threshold - SLACK
            if end == width or open_.sum() * 16 < open_.size:
                rows, columns = np.nonzero(open_)
                known = known[rows, columns]
        elif end > start:
            known = known + np.einsum("ij,ij->i", a[rows], b[columns])
            open_ = known + rest[0][rows] * rest[1][columns] >= threshold - SLACK
            rows, columns, known = rows[open_], columns[open_], known[open_]
        start = end
    return rows, columns


def near_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links between distinct vectors (vec_id, label, embedding, copies), from every two tiles of a label.

    A row (vec_id, linked, links) tells how many vectors of the two tiles a vector
    is linked to, copies included, and one that it is connected with. All rows
    together connect whatever is linked, without listing every pair.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    axes, tile_rows = principal_axes(vectors, width), max(TILE_SIZE // width, 1)
    large = vectors.groupBy("label").count().filter(F.col("count") > tile_rows).select("label", F.ceil(F.col("count") / tile_rows).alias("tiles"))
    # `large` has at most one row for each full tile. A tile meets every tile of its label, itself included.
    tile, other = F.pmod(F.xxhash64("vec_id"), "tiles"), F.col("other")
    tasks = (
        vectors.join(F.broadcast(large), "label", "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select("label", F.least(tile, other).alias("first"), F.greatest(tile, other).alias("second"), tile.alias("tile"), "vec_id", "copies", "embedding")
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("tile")
        tiles, whole = rows.column("tile").to_numpy(), _units(rows.column("embedding"), width)
        turned, compared = whole @ axes, Compared(rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy())
        alone = rows.column("first")[0] == rows.column("second")[0]
        end = len(whole) if alone else int(np.searchsorted(tiles, rows.column("second")[0].as_py()))
        for start in range(0, end, ROWS):
            after = start if alone else end
            a, b = near_pairs(turned[start : min(start + ROWS, end)], turned[after:], threshold)
            a, b = a + start, b + after
            near = (a < b) & (np.einsum("ij,ij->i", whole[a], whole[b]) >= threshold)
            compared.add(a[near], b[near])
        return pa.Table.from_batches([compared.batch()])

    return tasks.groupBy("label", "first", "second").applyInArrow(compare, "vec_id long, linked long, links long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Groups of vectors connected by a cosine of at least `threshold` within one label.

    `vectors` has vec_id, embedding (array of numbers) and label. Returns a row for
    each: vec_id, n_links (vectors it is linked with directly), component_id (the
    smallest vec_id reachable over links, itself included) and kept (whether it is
    that one). Vectors without an id, a label or a direction (NULL, zero, or with
    NULL or non-finite components) link with nothing. Rows that repeat an id count
    each as a vector; if their vectors differ, they share links and group.

    Copies of a vector meet as one row that carries their number, and get the
    result back by hash and salt, so no task holds all of them.
    """
    takes_part = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & comparable(F.col("embedding"))
    key = [F.when(takes_part, F.xxhash64(F.lit(seed), "label", "embedding")).alias(f"key_{seed}") for seed in (1, 2)]
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", *key, salt.alias("salt"))
    distinct = rows.filter("key_1 IS NOT NULL").groupBy("key_1", "key_2", "label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")
    ).checkpoint()
    links = near_links(distinct.select("vec_id", "label", "embedding", "copies"), threshold).checkpoint()
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("linked").alias("b"))).withColumnRenamed("node", "vec_id")
    used = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit("salts", s) == 1)
    found = distinct.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "key_1", "key_2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"), F.explode(used).alias("salt")
    )
    return rows.drop("label", "embedding").join(found, ["key_1", "key_2", "salt"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
