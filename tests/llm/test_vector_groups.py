"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lakeforge.llm import vector_groups
from tests.llm.test_corpus_filters import roots


def all_pairs(vectors: dict[int, list[float]], cosine: float) -> dict[int, tuple[int, int]]:
    ids = [*vectors]
    x = np.array([vectors[i] for i in ids], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(x @ x.T >= cosine, 1))
    edges = [(ids[i], ids[j]) for i, j in zip(a, b)]
    root = roots(ids, edges)
    links = dict.fromkeys(ids, 0)
    for pair in edges:
        for i in pair:
            links[i] += 1
    return {i: (links[i], root[i]) for i in ids}


def grouped(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    return {r.id: (r.links, r.component) for r in vector_groups.near_duplicate_vectors(df, **options).collect()}


def near_copies(rng, centres, each, noise):
    x = np.repeat(rng.standard_normal((centres, 32)), each, axis=0)
    x += noise * rng.standard_normal(x.shape)
    return {1000 - i: np.float32(v).tolist() for i, v in enumerate(x)}


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BUCKET", 30)
    monkeypatch.setattr(vector_groups, "BLOCK", 25)  # buckets are split, so pairs across blocks count too
    vectors = near_copies(np.random.default_rng(1), 60, 6, 0.1) | {5000 + i: [1.0] * 32 for i in range(70)}
    want = all_pairs(vectors, 0.9)
    got = grouped(spark, [(i, v, "x") for i, v in vectors.items()], recall=0.9999)
    assert got == want
    assert want[5000] == (69, 5000)


def test_recall_just_above_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BUCKET", 10)
    rng = np.random.default_rng(2)
    x = rng.standard_normal((1000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    off = rng.standard_normal(x.shape)
    off -= (off * x).sum(axis=1, keepdims=True) * x
    off /= np.linalg.norm(off, axis=1, keepdims=True)
    both = np.concatenate([x, 0.905 * x + np.sqrt(1 - 0.905**2) * off])
    got = grouped(spark, [(i, v.tolist(), "x") for i, v in enumerate(both)])
    found = sum(got[i] == (1, i) == got[i + 1000] for i in range(1000))
    assert 900 <= found <= 1000 and sum(n for n, _ in got.values()) == 2 * found


@pytest.mark.parametrize("rows, want", [
    ([], {}),
    ([(3, None, "x")], {3: (0, 3)}),
    ([(1, [0.0, 0.0], "x"), (2, [1.0, None], "x"), (3, [float("nan"), 1.0], "x"), (4, [float("inf"), 1.0], "x"), (5, [], "x"), (6, [1.0], "x"),
      (7, [1.0, 2.0], "x"), (8, [1e-30, 2e-30], "x"), (None, [1.0, 2.0], None)],
     {1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (2, 7), 8: (2, 7), None: (2, 7)}),
])
def test_odd_vectors(spark, rows, want):
    assert grouped(spark, rows) == want
