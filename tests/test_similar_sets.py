"""The similarity join keeps its spread-out sets in shuffles, however small the bills are as files."""

from __future__ import annotations

from tubejoin.plans.similarity import similar_sets


def test_sets_are_never_sent_whole_to_every_task(spark):
    sets = spark.createDataFrame([(["a", "b", "c", "d"],), (["a", "b", "c", "d", "e"],), (["x", "y"],)], "components array<string>")
    found = similar_sets(sets)
    assert [tuple(r) for r in found.collect()] == [(["a", "b", "c", "d"], ["a", "b", "c", "d", "e"], 0.8)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
