"""The k-d tree's cuts against sums over all rows, and how equal the shards are. The documents are made up."""

import random

import pytest

from tracecost.llm.kd_shards import DIMENSIONS, FIELD_BITS, TOLERANCE, fit, points, shard_documents

SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    """Twelve thousand texts of very different lengths; one source holds a third of them, and one text 3 % of the rows."""
    draw = random.Random(4)
    rows = [(i, f"{i} " + "word " * int(draw.paretovariate(1.2) * 5 % 400), draw.choice(["hot", "hot", "a", "b", "c", None]), draw.choice(["en", "de", None])) for i in range(11_600)]
    rows += [(20_000 + i, "the same text many times", f"s{i % 9}", None) for i in range(400)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_shards_are_nearly_equal_and_keep_copies_together(spark, docs):
    rows = shard_documents(docs, 10).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(10)]
    assert len(rows) == 12_000 and max(sizes) <= 1.03 * min(sizes)
    assert len({r.shard for r in rows if r.doc_id >= 20_000}) == 1


def test_cuts_are_weighted_medians_of_the_widest_dimension(docs):
    table = points(docs)
    rows = [r.asDict() for r in table.collect()]

    def check(node, part):
        if node.last - node.first == 1:
            return
        coordinate = lambda r, d: r[f"key_{d}"] >> 2 * FIELD_BITS
        widths = {d: max(coordinate(r, d) for r in part) - min(coordinate(r, d) for r in part) for d in DIMENSIONS}
        assert widths[node.dimension] == max(widths.values())
        key = f"key_{node.dimension}"
        low, total = [r for r in part if r[key] < node.cut], sum(r["size"] for r in part)
        wanted = total * ((node.first + node.last) // 2 - node.first) / (node.last - node.first)
        nearest = min((r["size"] for r in part), default=0)
        shard = total / (node.last - node.first)
        assert abs(sum(r["size"] for r in low) - wanted) <= max(r["size"] for r in part) + nearest + 0.05 * shard + TOLERANCE * total
        check(node.low, low)
        check(node.high, [r for r in part if r[key] >= node.cut])

    check(fit(table, 7), rows)


def test_equal_metadata_are_cut_by_content(spark):
    rows = spark.createDataFrame([(i, f"text {i:04d}", "s", "en") for i in range(2000)], SCHEMA)
    counts = [r["count"] for r in shard_documents(rows, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) <= 60
