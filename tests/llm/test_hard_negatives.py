"""Hard negatives against brute force over vectors made up for the test."""

import numpy as np
import pytest

from tubejoin.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, kind string"


def brute_force(rows, anchors, positives=5, negatives=3):
    out = set()
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-int(vector @ v), i) for i, (_, v) in rows.items() if i != a)
        for ps, p in [(-s, i) for s, i in scores if rows[i][0] == label][:positives]:
            inside = [(-s, i) for s, i in scores if rows[i][0] != label and 50 * ps <= -100 * s <= 95 * ps]
            out |= {(a, p, r, i, ps, s) for r, (s, i) in enumerate(inside[:negatives], 1)}
    return out


@pytest.mark.parametrize("shard", [400, 1 << 20])
def test_negatives_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD_NUMBERS", shard)
    monkeypatch.setattr(hard_negatives, "WAVE", 8)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    draw = np.random.default_rng(3)
    vectors = draw.integers(-9, 9, (10, 7))[draw.integers(0, 10, 400)] * 5 + draw.integers(-4, 4, (400, 7))
    vectors[50:180] = vectors[50]  # many copies of one vector under several labels
    labels = draw.integers(0, 4, 400)
    rows = {i: (int(l), v) for i, (l, v) in enumerate(zip(labels, vectors))}
    table = [(i, l, v.tolist(), "x") for i, (l, v) in rows.items()]
    odd = [(900, None, [1] * 7, "x"), (901, 1, None, "x"), (None, 1, [1] * 7, "x"), *table[:30]]
    found = hard_negatives.mine_negatives(spark.createDataFrame(table + odd, SCHEMA), spark.createDataFrame(table[::3] + odd, SCHEMA))
    anchors = sorted({*range(0, 400, 3), *range(30)})
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, anchors))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, 1, [3, 1], "x"), (2, 1, [2, 2, 5], "x"), (3, 2, [2], "x")], SCHEMA)
    assert [tuple(r) for r in hard_negatives.mine_negatives(table, table.where("vec_id = 2")).collect()] == [(2, 1, 1, 3, 8, 4)]
    assert [tuple(r) for r in hard_negatives.mine_negatives(table, table.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 8, 6)]
    assert hard_negatives.mine_negatives(table.limit(0), table.limit(0)).count() == 0


def test_visits_reach_every_row_and_keep_their_bounds():
    draw = np.random.default_rng(1)
    vectors = draw.integers(-50, 50, (500, 5)).astype(float)
    index = hard_negatives.MultiIndex(vectors, hard_negatives.learn_codebooks(vectors[:200], 6))
    for anchor in vectors[:20]:
        seen, least = [], np.inf
        for bound, rows in index.visits(anchor):
            assert bound <= least and (vectors[rows] @ anchor).max() <= bound + 1e-6
            least, seen = bound, seen + rows.tolist()
        assert sorted(seen) == list(range(500))


def test_near_anchors_visit_cells_together():
    draw = np.random.default_rng(2)
    vectors = draw.integers(-50, 50, (900, 6)).astype(float)
    index = hard_negatives.MultiIndex(vectors, hard_negatives.learn_codebooks(vectors[:200], 6))
    groups = index.groups(vectors[:150])
    assert sorted(np.concatenate(groups)) == list(range(150)) and len(groups) == -(-150 // hard_negatives.GROUP)
    for group in groups:
        seen = []
        for bound, rows in index.visits(vectors[group]):
            assert (vectors[rows] @ vectors[group].T).max() <= bound + 1e-6
            seen += rows.tolist()
        assert sorted(seen) == list(range(900))


@pytest.mark.parametrize("largest", [100, 5_000, 10**6, 10**8])
def test_scores_are_exact_at_any_size(largest):
    vectors = np.random.default_rng(4).integers(-largest, largest, (40, 9))
    index = hard_negatives.MultiIndex(vectors.astype(float), hard_negatives.learn_codebooks(vectors.astype(float), 3))
    assert (index.scores(vectors[:7].astype(float), np.arange(40)).astype(np.int64) == vectors[:7] @ vectors.T).all()


def test_windows_without_rows_and_negative_scores(spark):
    rows = {i: (l, np.array(v)) for i, (l, v) in enumerate([(1, [4, 0]), (1, [-3, 1]), (2, [-2, 5]), (2, [2, 0]), (3, [0, 0]), (3, [3, -9]), (4, [1, 1])])}
    table = spark.createDataFrame([(i, l, v.tolist(), "x") for i, (l, v) in rows.items()], SCHEMA)
    assert sorted(map(tuple, hard_negatives.mine_negatives(table, table).collect())) == sorted(brute_force(rows, rows))


def test_each_shard_is_read_without_another_shuffle(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_NUMBERS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "MOST_SAMPLED", 30)
    plans, search = [], hard_negatives._search
    monkeypatch.setattr(hard_negatives, "_search", lambda pairs, *others: plans.append(pairs._jdf.queryExecution().optimizedPlan().toString()) or search(pairs, *others))
    draw = np.random.default_rng(8)
    rows = {i: (int(l), v) for i, (l, v) in enumerate(zip(draw.integers(0, 3, 120), draw.integers(-20, 20, (120, 4))))}
    table = spark.createDataFrame([(i, l, v.tolist(), "x") for i, (l, v) in rows.items()], SCHEMA)
    found = hard_negatives.mine_negatives(table, table.where("vec_id % 4 = 0")).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, range(0, 120, 4)))
    assert [plan.count("Repartition") for plan in plans] == [1, 1]  # that of the anchors
