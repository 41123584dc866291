"""Near duplicates by SimHash, found with vantage-point partitions.

Pairs of fingerprints within a few bits of each other are searched without
comparing all of them. A vantage point splits fingerprints by their Hamming
distance to it; by the triangle inequality a search of radius r needs both
sides only where that distance lies within r of the split. Over all 64 bits
nearly every fingerprint lies that close to any split, so nothing could be
pruned. Each tree therefore measures distance on a choice of bit blocks only:
of `radius` + 2 equal blocks, two at least are free of differences in any pair
within the radius. In the tree of those two blocks the pair's distance, and so
the search radius, is 0: each fingerprint belongs to exactly one leaf of every
tree, and every pair shares a leaf of some tree. Whole fingerprints are then
compared inside the leaves.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecost.llm.components import connected_components
from tracecost.llm.text import chunks, id_and_text

#: Vantage points on the way to a leaf: random pairs share one of these leaves about once in 300,000.
DEPTH = 24
SEED = 20240607
#: Leaves up to this size are compared together; larger ones alone, in blocks; yet larger ones in parts.
SMALL_LEAF, COMPARED, SPLIT_LEAF = 8, 512, 4096


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of one text; 0 if it has no words."""
    words = text.encode().lower().split()  # bytes: only A-Z fold, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in zip(first, last)]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (a signed long of 64 bits) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(values.view(np.int64))})

    rows = id_and_text(docs)
    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def trees(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits each tree looks at, and the vantage points all trees share, one for each level."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [sum(1 << b for b in range(a, z)) for a, z in itertools.pairwise(edges.tolist())]
    masks = np.array([a | b for a, b in itertools.combinations(blocks, 2)], np.uint64)
    return masks, np.random.default_rng(SEED).integers(0, 1 << 64, DEPTH, np.uint64)


def leaves(values: np.ndarray, radius: int) -> np.ndarray:
    """The leaf of every fingerprint (row) in every tree (column): the side taken at each vantage point."""
    masks, points = trees(radius)
    out = np.zeros((len(values), len(masks)), np.int64)
    for column, mask in enumerate(masks):
        half = int(np.bitwise_count(mask)) / 2
        for point in points:
            out[:, column] = out[:, column] * 2 + (np.bitwise_count((values ^ point) & mask) > half)
        out[:, column] += column << DEPTH
    return out


def links_within(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Places of fingerprints linked within one large leaf.

    All pairs are compared, block by block, but a link is kept only if it joins
    two parts that were not joined before: fewer links than fingerprints.
    """
    part, found = np.arange(len(values)), []
    for start in range(0, len(values), COMPARED):
        near = np.bitwise_count(values[start : start + COMPARED, None] ^ values[None, start:]) <= radius
        for row, others in enumerate(near):
            others = start + np.flatnonzero(others)
            parts, first = np.unique(part[others], return_index=True)
            if len(parts) > 1:
                found += [(start + row, other) for other in others[first].tolist() if part[other] != part[start + row]]
                part[np.isin(part, parts)] = parts[0]
    return found


def leaf_links(leaf: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked rows, for rows sorted by leaf."""
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    starts = np.flatnonzero(np.diff(leaf, prepend=leaf[:1] - 1))
    sizes = np.diff(starts, append=len(leaf))
    small = np.repeat(sizes <= SMALL_LEAF, sizes)
    for step in range(1, SMALL_LEAF):  # small leaves are compared together, row with row `step` further on
        near = (leaf[step:] == leaf[:-step]) & small[step:] & (np.bitwise_count(values[step:] ^ values[:-step]) <= radius)
        at = np.flatnonzero(near)
        left.append(at)
        right.append(at + step)
    for start, size in zip(starts[sizes > SMALL_LEAF].tolist(), sizes[sizes > SMALL_LEAF].tolist()):
        pairs = np.array(links_within(values[start : start + size], radius), int).reshape(-1, 2)
        left.append(start + pairs[:, 0])
        right.append(start + pairs[:, 1])
    return np.concatenate(left), np.concatenate(right)


def near_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links a, b that connect all documents whose fingerprints differ in at most `radius` bits.

    `distinct` has one row for each fingerprint: fingerprint and the doc_id that
    stands for it. Of the pairs in a leaf those are returned that connect it.
    Leaves with more than SPLIT_LEAF fingerprints are cut into parts, and every
    two parts of a leaf are compared in a task of their own.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = leaves(batch.column("fingerprint").to_numpy().view(np.uint64), radius)
            rows = pa.array(np.repeat(np.arange(len(found)), found.shape[1]))
            yield pa.RecordBatch.from_pydict({"leaf": pa.array(found.ravel()), "fingerprint": batch.column("fingerprint").take(rows), "doc_id": batch.column("doc_id").take(rows)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last leaf read so far may go on in the next batch
        for batch in itertools.chain(batches, [None]):
            rows = None if batch is None else [batch.column(c).to_numpy() for c in ("task", "fingerprint", "doc_id")]
            rows = held if rows is None else rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            if rows is None:
                return
            whole = len(rows[0]) if batch is None else int(np.searchsorted(rows[0], rows[0][-1]))
            held = [x[whole:] for x in rows]
            a, b = leaf_links(rows[0][:whole], rows[1][:whole].view(np.uint64), radius)
            yield pa.RecordBatch.from_pydict({"a": pa.array(rows[2][a]), "b": pa.array(rows[2][b])})

    placed = distinct.select("fingerprint", "doc_id").mapInArrow(place, "leaf long, fingerprint long, doc_id long")
    large = placed.groupBy("leaf").count().filter(F.col("count") > SPLIT_LEAF).select("leaf", F.ceil(F.col("count") / SPLIT_LEAF).alias("parts"))
    part, other = F.pmod(F.xxhash64("fingerprint"), "parts"), F.col("other")
    tasks = (
        placed.join(large, "leaf", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(F.when(F.col("parts") == 1, F.col("leaf")).otherwise(F.xxhash64("leaf", F.least(part, other), F.greatest(part, other))).alias("task"), "fingerprint", "doc_id")
    )
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Groups of documents connected by SimHash fingerprints at most `radius` bits apart.

    Returns one row per document: doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id reachable over links, itself included.
    Words are separated by ASCII white space, with A-Z in lower case; texts
    shorter than a shingle are one shingle. NULL, empty and blank texts share
    the fingerprint zero. A row without an id keeps its fingerprint and joins
    the group of its equals, but links no others.
    """
    marked = fingerprints(docs, shingle).withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(near_links(distinct.dropna(), radius))
    reached = distinct.join(groups, distinct.doc_id == groups.node, "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return marked.join(reached, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
