"""Shards of equal size that keep similar documents together, by k-d tree.

Documents are points in a space of metadata: source, language and length. The
tree cuts the bytes of the table in two along the dimension in which a part is
widest, at the weighted median (or the share that fits an odd number of shards),
until every part is one shard. Documents with equal texts share their metadata,
and ties along a dimension are ordered by content and then by id; where all
metadata of a part are equal, that order alone decides. Copies therefore stay in one shard unless they outweigh WHOLE; larger
groups, and a source that holds a third of the table, are cut like any other
part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that a document takes beside its text.
OVERHEAD = 16
#: Parts that a range of keys is cut into for one pass, as bits; passes go on until a part is small enough.
BIN_BITS = 10
#: Bits of a key: the coordinate, then the content, then the id.
FIELD_BITS = 20
KEY_BITS = 3 * FIELD_BITS
#: How exactly a cut meets its share, and how large a group of copies may be to stay whole, in parts of a shard's bytes.
TOLERANCE, WHOLE = 0.001, 0.05
#: Rows of a shard numbered together, on average.
NUMBERED = 5000

#: Groups that copies of one text are spread over to learn their shared metadata; at most 64, one bit each.
SALTS = 32

DIMENSIONS = ("source", "lang", "length")


@dataclass
class Node:
    """A part of the space and the shards first..last-1 that it will become."""

    first: int
    last: int
    dimension: str | None = None
    cut: int = 0
    low: "Node | None" = None
    high: "Node | None" = None


def _top_bits(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - FIELD_BITS)


def points(docs: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32 and one sortable key for each dimension."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", "lang", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    used = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit("salts", s) == 1)
    shared = rows.groupBy("text_hash").agg(F.min("source").alias("source"), F.min("lang").alias("lang"), F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
    shared = shared.select("text_hash", "source", "lang", F.explode(used).alias("salt"))
    content = _top_bits(F.col("text_hash"))
    coordinates = {
        "source": _top_bits(F.xxhash64("source")),
        "lang": _top_bits(F.xxhash64("lang")),
        "length": F.floor(F.log2("size") * (1 << FIELD_BITS) / 64),
    }
    tie = F.shiftleft(content, FIELD_BITS) + _top_bits(F.xxhash64("doc_id"))
    keys = [(F.shiftleft(c.cast("long"), 2 * FIELD_BITS) + tie).alias(f"key_{d}") for d, c in coordinates.items()]
    return rows.drop("source", "lang").join(shared, ["text_hash", "salt"]).select("doc_id", "size", "text_crc32", *keys)


def _leaf(node: Node) -> Column:
    """The first shard of the leaf that a row falls into."""
    if node.low is None:
        return F.lit(node.first)
    return F.when(F.col(f"key_{node.dimension}") < node.cut, _leaf(node.low)).otherwise(_leaf(node.high))


def _of(nodes: list[Node], value) -> Column:
    """A value for the node that a row is in, told by its first shard."""
    return F.create_map(*(F.lit(x) for node in nodes for x in (node.first, value(node))))[F.col("node")]


def fit(rows: DataFrame, shards: int) -> Node:
    """The tree for a table of `points`. Only sums for each node and bin reach the driver."""
    root, open_ = Node(0, shards), []
    open_ = [root] if shards > 1 else []
    while open_:
        placed = rows.withColumn("node", _leaf(root)).filter(F.col("node").isin([n.first for n in open_]))
        ranges = [f(f"key_{d}").alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("min", F.min), ("max", F.max))]
        extents = {r["node"]: r for r in placed.groupBy("node").agg(F.sum("size").alias("size"), *ranges).collect()}
        state = {}
        for node in open_:
            extent = extents.get(node.first)
            width = lambda d: (extent[f"max_{d}"] >> 2 * FIELD_BITS) - (extent[f"min_{d}"] >> 2 * FIELD_BITS)
            node.dimension = max(DIMENSIONS, key=width) if extent else DIMENSIONS[0]
            middle, size = (node.first + node.last) // 2, extent["size"] if extent else 0
            wanted = size * (middle - node.first) / (node.last - node.first)
            # start of the range searched, its bits, bytes still wanted from it, bytes of a shard
            state[node.first] = [0, KEY_BITS, wanted, size / (node.last - node.first)]
        searched = [n for n in open_ if n.first in extents]
        while searched:
            key = F.coalesce(*(F.when(F.col("node").isin([n.first for n in searched if n.dimension == d]), F.col(f"key_{d}")) for d in DIMENSIONS))
            start = _of(searched, lambda n: state[n.first][0])
            bits = min(BIN_BITS, state[searched[0].first][1])
            left = state[searched[0].first][1] - bits
            bins = placed.withColumn("bin", F.shiftright(key - start, left)).filter((F.col("bin") >= 0) & (F.col("bin") < 1 << bits))
            counts: dict[int, list] = {}
            for r in bins.groupBy("node", "bin").agg(F.sum("size").alias("size")).collect():
                counts.setdefault(r["node"], []).append((r["bin"], r["size"]))
            going_on = []
            for node in searched:
                place = state[node.first]
                at, size = 0, 0
                for at, size in sorted(counts.get(node.first, [])):
                    if size >= place[2]:
                        break
                    place[2] -= size
                place[0] += at << left
                place[1] = left
                if left and size > (TOLERANCE if left > FIELD_BITS else WHOLE) * place[3]:
                    going_on.append(node)
                else:
                    node.cut = place[0] + ((1 << left) if place[2] > size / 2 else 0)
            searched = going_on
        below = []
        for node in open_:
            middle = (node.first + node.last) // 2
            node.low, node.high = Node(node.first, middle), Node(middle, node.last)
            below += [n for n in (node.low, node.high) if n.last - n.first > 1]
        open_ = below
    return root


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every document's shard and its place there.

    Returns doc_id, size (UTF-8 bytes of the text and 16 more), text_crc32,
    shard (0 to shards - 1, near equal in bytes) and slot (from 0 without gaps in
    each shard). NULL text is empty; NULL metadata is a value like any other.
    Rows equal in id and text share a shard. With few documents some shards can
    be empty.
    """
    rows = points(docs).checkpoint()
    placed = rows.withColumn("shard", _leaf(fit(rows, shards)))
    buckets = rows.count() // (shards * NUMBERED) + 1
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")
    return placed.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")
    )
