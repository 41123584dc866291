"""Ranked search against a plain scoring of every document, on texts made for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from tracecost.llm import ranked_search
from tracecost.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, items, k):
    fold = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(doc_id, Counter(fold(text))) for doc_id, text in docs]
    n, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    found = {}
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in fold(text) if t in c)
            scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            found[item_id, rank] = (doc_id, -score)
    return found


@pytest.mark.parametrize("shard, bundle, item_bytes", [(8192, 256, 32_000_000), (16, 3, 32_000_000), (50, 256, 300)])
def test_same_ranking_as_plain_scoring(spark, monkeypatch, shard, bundle, item_bytes):
    draw = random.Random(3)
    words = [f"w{i}" if i % 3 else f"É{i}" for i in range(120)]
    text = lambda n: draw.choice([" ", ". ", "\n"]).join(draw.choices(words, [1 / (i + 1) for i in range(120)], k=n))
    docs = [(i, text(draw.choice([1, 5, 40, 200]))) for i in range(300)]
    docs += [(1000 + i, "Copy of W1 and É3, é3!") for i in range(40)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "w7 " * 50_000)]
    items = [(i, text(12).upper()) for i in range(9)] + [(20, "copy é3 copy"), (21, None), (22, "unheard"), (23, "")]
    for name, value in {"SHARD": shard, "BUNDLE": bundle, "ITEM_BYTES": item_bytes}.items():
        monkeypatch.setattr(ranked_search, name, value)
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found.collect()} == plain(docs, items, 10)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "red fox", 1), (4, "red fox", 1), (4, "red fox", 1), (5, "hen", 1)], "doc_id long, text string, score int")
    items = spark.createDataFrame([("a", "fox"), ("a", "fox"), ("b", "fox"), ("b", "hen"), (None, "hen")], "item_id string, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(docs, items).collect()]
    assert sorted(found, key=str) == [("a", 1, 4), ("a", 2, 4), ("a", 3, None), ("b", 1, 5), ("b", 2, 4), ("b", 3, 4), ("b", 4, None), (None, 1, 5)]
    assert rank_documents(docs.limit(0), items).collect() == [] == rank_documents(docs, items.limit(0)).collect()
