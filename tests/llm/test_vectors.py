"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, asks, k):
    fine = [(i, np.array(v, np.float64)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8]
    out = {}
    for i, v in fine:
        if asks(i):
            near = sorted((-float((v * w).sum()), j) for j, w in fine if j != i)
            out[i] = [(j, -s) for s, j in near[:k]]
    return out


def found(spark, rows, k, **options):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = {}
    for r in vectors.nearest(df, F.col("vec_id") % 20 == 0, k, **options).orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((r.id, r.score))
        assert r.rank == len(got[r.query])
    return got


def test_small_and_odd_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(8).astype(np.float32).tolist()) for i in range(60)]
    rows += [(100 + i, rows[20][1]) for i in range(30)]  # ties go to the smaller id
    rows += [(200, None), (220, [0.0] * 8), (240, [float("nan")] * 8), (260, [None, *[1.0] * 7]), (280, [1.0, 2.0]), (300, []), (320, [float("inf")] * 8)]
    want, got = brute(rows, lambda i: i % 20 == 0, 20), found(spark, rows, 20)
    assert got.keys() == want.keys()
    for i in want:
        assert [j for j, _ in got[i]] == [j for j, _ in want[i]]
        np.testing.assert_allclose([s for _, s in got[i]], [s for _, s in want[i]], rtol=1e-12)
    assert len(found(spark, rows[:5], 20)[0]) == 4
    assert found(spark, rows[-7:], 20) == {} == found(spark, [], 20)


def test_recall_and_split_lists(spark, monkeypatch):
    """The sample holds a tenth of the table, so results can only come from the lists."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 8)) * 3
    rows = [(i, (centres[i % 12] * (1 + i % 3) + rng.standard_normal(8)).astype(np.float32).tolist()) for i in range(4000)]
    monkeypatch.setattr(vectors, "SAMPLE", 400)
    monkeypatch.setattr(vectors, "LIST_ROWS", 20)  # 50 lists of 4 parts
    monkeypatch.setattr(vectors, "BLOCK", 30)
    want = brute(rows, lambda i: i % 20 == 0, 10)
    for exact in (False, True):
        got = found(spark, rows, 10, exact=exact)
        hits = sum(len({j for j, _ in want[i]} & {j for j, _ in got[i]}) for i in want)
        assert got.keys() == want.keys() and hits >= (1 if exact else 0.9) * 10 * len(want)


@pytest.mark.parametrize("lists,codes", [(2500, 1), (400, 16)])
def test_recall_with_thousands_of_lists(lists, codes):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400_000, 64), np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = vectors.ListIndex.learn(x[:20_000].astype(np.float64), np.arange(20_000), 1.0, lists, codes)
    assert len(index.centres) > 0.8 * lists and len(index.codes) >= codes
    asks = x[-100:]
    scores = asks @ x.T
    scores[np.arange(100), np.arange(len(x) - 100, len(x))] = -np.inf
    true = np.argpartition(scores, -20, axis=1)[:, -20:]
    least = index.least_scores(asks.astype(np.float64), np.arange(len(x) - 100, len(x)), 20)
    read = np.zeros((100, len(index.centres), len(index.codes)), bool)
    read[index.lists_for(asks.astype(np.float64), least)] = True
    row, lists, codes, _ = index.lists_of(x[true.ravel()])
    hits = np.zeros(true.size, bool)
    np.logical_or.at(hits, row, read[row // 20, lists, codes])
    assert hits.mean() >= 0.9


def test_a_query_far_from_its_neighbours_gets_all_results(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(8).astype(np.float32).tolist()) for i in range(3000)]
    monkeypatch.setattr(vectors, "LIST_ROWS", 10)
    monkeypatch.setattr(vectors, "WIDTH", 1)
    monkeypatch.setattr(vectors, "GROWTH", 0)
    want, got = brute(rows, lambda i: i % 20 == 0, 20), found(spark, rows, 20)
    assert {i: [j for j, _ in v] for i, v in got.items()} == {i: [j for j, _ in v] for i, v in want.items()}
