"""Near-duplicate vectors against all pairs, on small vectors made for the tests."""

import numpy as np
import pytest

from tracecost.llm import embedding_dedup
from tracecost.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links int"


def by_all_pairs(rows, threshold):
    def direction(v):
        v = None if v is None or any(x is None for x in v) else np.array(v, float)
        return v / np.linalg.norm(v) if v is not None and np.isfinite(v).all() and v.any() else None

    units = {i: (direction(v), label) for i, v, label, _ in rows}
    near = {i: {j for j, (w, m) in units.items() if i != j and label is not None and label == m and v is not None and w is not None and v @ w >= threshold} for i, (v, label) in units.items()}
    found = {}
    for i in units:
        reached, new = {i}, {i}
        while new := set().union(*(near[j] for j in new)) - reached:
            reached |= new
        found[i] = (len(near[i]), min(reached), i == min(reached))
    return found


@pytest.mark.parametrize("tile", [1 << 19, 12 * 40])
def test_same_links_and_groups_as_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE_SIZE", tile)  # the smaller one cuts each label into many tiles
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(25, 12))
    vectors = centres[draw.integers(0, 25, 300)] + draw.normal(size=(300, 12)) * draw.choice([0.05, 0.25], (300, 1))
    vectors[40:90] = vectors[40]  # one vector many times
    vectors[100:110] = vectors[40] * 3  # and others of the same direction
    rows = [(1000 - i, v.astype(np.float32).tolist(), int(i % 3 == 0), 0) for i, v in enumerate(vectors)]
    rows += [(2001, None, 1, 0), (2002, [0.0] * 12, 1, 0), (2003, [float("nan")] * 12, 1, 0), (2004, [None] * 12, 1, 0), (2005, rows[40][1], None, 0), (2006, [1e-30] * 12, 1, 0), (2007, [1e30] * 12, 1, 0), (2008, [], 1, 0)]
    found = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == by_all_pairs(rows, 0.93)
    assert found[2006][0] == 1 and found[2007][1] == 2006


def test_repeated_and_missing_ids_and_empty_table(spark):
    rows = [(3, [1.0, 0.0], 1, 0), (3, [1.0, 0.0], 1, 0), (None, [1.0, 0.0], 1, 0), (5, [1.0], 1, 0)]
    found = sorted((tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == [(3, 2, 3, True), (3, 2, 3, True), (5, 2, 3, False), (None, 0, None, True)]
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
