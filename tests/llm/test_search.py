"""Vector search pairs blocks in tasks; queries aren't gathered in one process."""

from __future__ import annotations

import numpy as np
import pytest

from tubejoin.llm import search
from tubejoin.llm.search import top_k


def test_queries_meet_blocks_in_tasks(spark):
    vectors = np.random.default_rng(3).integers(-40, 40, (300, 6))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = top_k(rows, rows.where("vec_id % 3 = 0"), 4, block=16)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "BroadcastNestedLoopJoin" not in plan
    want = set()
    for q in range(0, 300, 3):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:4]
        want |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def brute_force(rows, queries, k):
    want = set()
    for q in queries:
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:k]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return want


@pytest.mark.parametrize("largest", [3, 3_000, 10**6, 10**8])
def test_ties_copies_and_odd_rows(spark, monkeypatch, largest):
    monkeypatch.setattr(search, "TOGETHER", 3)
    draw = np.random.default_rng(5)
    vectors = draw.integers(-largest, largest, (120, 5)) * (draw.random((120, 5)) < 0.5)  # many zeros, so many equal scores
    vectors[20:50] = vectors[20]
    rows = dict(enumerate(vectors))
    table = [(i, v.tolist()) for i, v in rows.items()]
    odd = [(None, [1] * 5), (900, None), *table[:9]]
    df = spark.createDataFrame(table + odd, "vec_id long, vector array<long>")
    found = top_k(df, df.where("vec_id % 4 = 0 or vec_id is null"), 6, block=24)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, range(0, 120, 4), 6))


def test_best_entries_of_all_queries_at_once():
    local = [np.array([[5, 1, 4, 0], [0, 0, 9, 1]], np.float32), np.array([[0, 5, 4, 0], [3, 0, -9, 1]], np.float32)]
    ids = np.array([40, 30, 20, 10])
    named = lambda cutoffs, k: [tuple(map(int, x)) for x in zip(*search._best_entries(local, np.array(cutoffs), ids, k))]
    # The third entry of the first query is best, but in no list first.
    assert named([np.nan, np.nan], 1) == [(0, 30, 6), (1, 40, 3)]
    assert named([6.0, 2.0], 2) == [(0, 20, 8), (0, 30, 6), (1, 40, 3), (1, 10, 2)]
    assert named([-np.inf, 3.0], 3) == [(0, 20, 8), (0, 30, 6), (0, 40, 5), (1, 40, 3)]


def test_both_passes_read_the_blocks_of_one_shuffle(spark):
    vectors = np.random.default_rng(6).integers(-40, 40, (200, 6))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = top_k(rows, rows.where("vec_id % 5 = 0"), 3, block=16)
    assert len(found.collect()) == 40 * 3
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("CartesianProduct") == 2 and "ReusedExchange" in plan
