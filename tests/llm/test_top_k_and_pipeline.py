"""Vector search against brute force, components against union by hand, and the pipeline as a whole."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tracecost.llm import simhash, top_k
from tracecost.llm.components import connected_components


def brute(vectors, asked, k):
    rows = []
    for i, q in asked:
        best = sorted((-int(np.dot(q, v)), j) for j, v in vectors if j != i)[:k]
        rows += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    return rows


def test_top_products_over_many_small_trees(spark, monkeypatch):
    monkeypatch.setattr(top_k, "TREE", 100)
    monkeypatch.setattr(top_k, "QUERIES", 16)
    random = np.random.default_rng(2)
    made = [(i, random.integers(-9, 9, 6).astype(float).tolist()) for i in range(500)]
    made += [(500 + i, made[i][1]) for i in range(40)]  # ties
    rows = spark.createDataFrame([*made, (None, [1.0] * 6), (999, None)], "vec_id long, vector array<double>")
    found = top_k.top_products(rows, rows.filter("vec_id % 10 = 0"), 7)
    assert sorted(map(tuple, found.collect())) == brute(made, [x for x in made if x[0] % 10 == 0], 7)


def test_repeated_ids_take_one_place_each(spark, monkeypatch):
    monkeypatch.setattr(top_k, "TREE", 50)
    random = np.random.default_rng(6)
    made = [(i, random.integers(-9, 9, 6).astype(float).tolist()) for i in range(200)]
    other = [(i, random.integers(-9, 9, 6).astype(float).tolist()) for i in range(0, 200, 5)]  # a second vector of the same id
    rows = spark.createDataFrame(made * 2 + other, "vec_id long, vector array<double>")
    found = top_k.top_products(rows, rows.filter("vec_id % 10 = 0"), 7)
    expected = []
    for i in range(0, 200, 10):
        products = defaultdict(list)
        for j, v in made + other:
            products[j] += [int(np.dot(q, v)) for q in (made[i][1], other[i // 5][1])]
        best = sorted((-max(scores), j) for j, scores in products.items() if j != i)[:7]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_quantised_leaves_out_broken_vectors(spark):
    rows = spark.createDataFrame([([0.5, -0.01],), ([1.0, None],), ([float("nan"), 0.0],), ([float("inf")],), (None,)], "e array<float>")
    assert [r.v for r in rows.select(top_k.quantised(F.col("e")).alias("v")).collect()] == [[32.0, -1.0], None, None, None, None]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_k.top_products(none, none).count() == 0


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(205 - i, 205 - (i + 1) % 5) for i in range(5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)} | {i: 201 for i in range(201, 206)}


def test_every_near_pair_is_linked_also_in_split_leaves(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SPLIT_LEAF", 10)
    random = np.random.default_rng(4)
    values = [int(x) for x in random.integers(0, 1 << 64, 300, np.uint64)]
    values += [values[0] ^ sum(1 << int(b) for b in random.choice(64, random.integers(1, 5), replace=False)) for _ in range(60)]
    values = sorted(set(values))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = spark.createDataFrame([(signed(v), i) for i, v in enumerate(values)], "fingerprint long, doc_id long")
    found = dict(map(tuple, connected_components(simhash.near_links(rows)).collect()))
    part = list(range(len(values)))
    for _ in range(6):
        part = [min(part[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= 4) for v in values]
    assert [found.get(i, i) for i in range(len(values))] == part


def test_pipeline(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    texts = dict(docs.select("doc_id", "text").collect())
    assert kept <= set(texts) and len({texts[i] for i in kept}) == len(kept) >= 0.9 * len(set(texts.values()))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_language_stage_keeps_clean_text_whatever_the_corpus(spark):
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("aeinrst"), 5)) for _ in range(50)]
    sentence = "The committee will meet on Tuesday, because half of them have questions about next year's budget."
    asked = [(-1, sentence, None, None, None), (-2, "12 34 !", "en", None, None), (-3, None, "en", None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for size, lang in ((2, "en"), (2000, "en"), (20, None)):
        learnt = [(i, " ".join(random.choice(words, 200)), lang, None, None) for i in range(size)]
        kept = corpus_pipeline.known_language(spark, spark.createDataFrame(learnt + asked, schema), "")
        assert {r.doc_id: r.lang for r in kept.collect()} == dict.fromkeys([-1, *range(size)], lang)


def test_deduplication_stages_leave_one_row_of_repeated_rows_and_missing_ids(spark):
    long = " ".join(f"word{i}" for i in range(300))
    texts = {"a": long, "b": long + " end", "c": "some other text", "d": "a text without any id", "e": " ".join(f"term{i}" for i in range(300))}
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (None, "c"), (None, "d"), (None, "d"), (None, "e"), (4, "a")]
    made = [(i, texts[t], "en", "web", 1) for i, t in rows * 3]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long").repartition(4)
    names = {text: name for name, text in texts.items()}
    left = lambda kept: sorted(((r.doc_id, names[r.text]) for r in kept.collect()), key=str)
    exact = corpus_pipeline.distinct_texts(spark, docs, "")
    assert left(exact) == [(2, "b"), (3, "c"), (4, "a"), (None, "d"), (None, "e")]
    assert left(corpus_pipeline.distinct_fingerprints(spark, exact, "")) == [(2, "b"), (3, "c"), (None, "d"), (None, "e")]
    assert left(corpus_pipeline.distinct_fingerprints(spark, docs, "")) == [(1, "a"), (3, "c"), (None, "d"), (None, "e")]


def test_tree_of_nodes_finds_the_best_and_skips_most_vectors(monkeypatch):
    """Clustered vectors: whole nodes and pages are left out, and every query still gets its best candidates."""
    monkeypatch.setattr(top_k, "PAGE", 16)
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(40, 16)) * 60
    vectors = np.floor(centres[draw.integers(0, 40, 4000)] + draw.normal(size=(4000, 16)) * 3)
    tree, ids = top_k.Tree(np.arange(4000), vectors), np.arange(0, 4000, 100)
    assert len(tree.top) == -(-250 // top_k.NODE) and (np.diff(tree.node_bounds) > 0).sum() > 10
    computed = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            computed.append(len(self))
            return np.asarray(self) @ np.asarray(other)

    tree.vectors = tree.vectors.view(Counted)
    best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
    tree.search(ids, vectors[ids], 5, best)
    for i, (scores, found) in zip(ids.tolist(), best):
        products = vectors @ vectors[i]
        expected = sorted((-p, j) for j, p in enumerate(products.tolist()) if j != i)[:5]
        assert list(zip((-scores).tolist(), found.tolist())) == expected
    assert sum(computed) < len(ids) * len(vectors) / 2
