import os

import numpy as np
import pytest

from newslex.llm import pivot_lists
from newslex.llm.pivot_lists import near_copies

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, n_links string"


def by_comparing_all(rows, min_cosine=0.93):
    """Links and components of (id, vector, label) by all pairs."""
    ids = np.array([r[0] for r in rows])
    unit = np.array([r[1] for r in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= min_cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    low = ids.copy()
    while True:
        new = np.minimum(low, np.where(linked, low, ids.max() + 1).min(axis=1))
        if (new == low).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids.tolist(), linked.sum(1), low, strict=True)}
        low = new


def made_up_vectors(seed, n=1500, size=32):
    """Random vectors with copies, groups of near copies and chains of pairs near the least cosine."""
    draw = np.random.default_rng(seed)
    vectors = draw.normal(size=(n, size))
    vectors[100:160] = vectors[100]
    vectors[200:500] = vectors[200] + 0.1 * draw.normal(size=(300, size))
    for i in range(600, 800):
        vectors[i] = vectors[i - 1] + 0.35 * draw.normal(size=size)
    return [(i, v.tolist(), int(i % 7 == 0)) for i, v in enumerate(vectors)]


def make(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)


@pytest.mark.parametrize("block", [pivot_lists.BLOCK, 40])
def test_finds_the_links_of_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(pivot_lists, "BLOCK", block)
    rows = made_up_vectors(3)
    want = by_comparing_all(rows)
    got = {r.vec_id: r for r in near_copies(make(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    found, there = sum(r.n_links for r in got.values()), sum(n for n, _ in want.values())
    assert found >= 0.97 * there
    exact = range(100, 500)
    assert [(got[i].n_links, got[i].component_id) for i in exact] == [want[i] for i in exact]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_given_embeddings_equal_a_comparison_of_all_pairs(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    want = by_comparing_all([tuple(r) for r in table.select("vec_id", "embedding", "label").collect()])
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_copies(table).collect()} == want


def test_odd_rows(spark):
    one, far = [1.0, 0.0, -0.0], [0.0, 1.0, 0.0]
    rows = [(9, one, 1), (4, [2.0, 0.0, 0.0], 1), (5, one, 2), (6, one, None), (7, None, 1), (8, [0.0] * 3, 1),
            (10, [1.0, None, 0.0], 1), (11, [float("nan"), 1.0, 0.0], 1), (12, [float("inf"), 0.0, 0.0], 1),
            (13, [], 1), (14, [1.0, 0.0], 1), (15, far, 1), (16, far, 1), (16, far, 1), (None, one, 1),
            (17, [1e30, 0.0, 0.0], 1)]
    got = sorted((tuple(r) for r in near_copies(make(spark, rows)).collect()), key=lambda r: (r[0] is None, r))
    alone = [(i, 0, i, True) for i in (5, 6, 7, 8)]
    assert got == [(4, 2, 4, True), *alone, (9, 2, 4, False), *((i, 0, i, True) for i in (10, 11, 12, 13, 14)),
                   (15, 2, 15, True), (16, 2, 15, False), (16, 2, 15, False), (17, 2, 4, False), (None, 0, None, True)]
    assert near_copies(make(spark, []).limit(0)).collect() == []
