"""Approximate and learnt results checked against brute force on the odd tables."""

import math

import numpy as np
import pandas as pd

from tubejoin.functions.casts import to_double_strict
from tubejoin.plans.quality import approx_column_profile, approx_cost_quantiles, column_profile
from tubejoin.plans.quote_reports import bills_without_quotes
from tubejoin.plans.similarity import BRACKET_QUANTITIES, NUMERIC_FEATURES, QUOTES_OF_NO_EFFECT, fit_cost_model, quote_cost_model
from tubejoin.sources.tables import read_quotes


def test_approx_distinct_within_bounds(spark, odd):
    exact = {(r.table_name, r.column_name): r.distinct_count for r in column_profile(spark, odd).collect()}
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in approx_column_profile(spark, odd).collect()}
    assert set(exact) == set(approx) and len(exact) == 40
    for key, true in exact.items():
        if true < 100:
            assert approx[key] == true, key
        else:
            assert abs(approx[key] - true) <= 0.05 * true, key


def test_cost_quantiles_are_costs_within_rank_error(spark, odd):
    got = approx_cost_quantiles(spark, odd).toPandas()
    costs = (
        read_quotes(spark, odd, lineage=False)
        .select("supplier", to_double_strict("cost").alias("c"))
        .where("c IS NOT NULL")
        .toPandas()
    )
    groups = {k: np.sort(g["c"].to_numpy()) for k, g in costs.groupby("supplier", dropna=False)}
    assert len(got) == len(groups)
    for row in got.itertuples():
        key = row.supplier if isinstance(row.supplier, str) else np.nan
        values = groups[key] if isinstance(key, str) else groups[next(k for k in groups if not isinstance(k, str))]
        n = len(values)
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.cost_p50), (0.9, row.cost_p90), (0.99, row.cost_p99)):
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - q * n)) <= slack, (row.supplier, q)


def test_cost_model_beats_a_constant_on_held_out_assemblies(spark, odd):
    pred = quote_cost_model(spark, odd).toPandas()
    assert len(pred) > 100
    y = np.log(pred["cost"].astype(float))
    p = np.log(pred["predicted_cost"].astype(float))
    model_err = float(np.sqrt(np.mean((y - p) ** 2)))
    baseline_err = float(np.sqrt(np.mean((y - y.mean()) ** 2)))
    assert model_err < baseline_err
    assert pd.notna(pred["predicted_cost"]).all()


def test_every_assembly_without_quotes_gets_costs(spark, odd):
    unquoted = {r.tube_assembly_id for r in bills_without_quotes(spark, odd).collect()} - {None}
    found = quote_cost_model(spark, odd).where("cost IS NULL").collect()
    assert unquoted and {(r.tube_assembly_id, r.quantity) for r in found} == {(a, n) for a in unquoted for n in BRACKET_QUANTITIES}
    assert len(found) == len(unquoted) * len(BRACKET_QUANTITIES) and all(0 < r.predicted_cost < math.inf for r in found)


def test_each_component_has_its_own_effect(spark):
    numbers = "0D log_quantity, 0D log_usage, 0D log_min_order, 0D bracket, 1D slots_used, 0D log_weight"
    quotes = spark.range(360_000).selectExpr("array(concat('C-', id % 600)) components", "CAST(id % 600 % 7 AS DOUBLE) label", *numbers.split(", "))
    error = fit_cost_model(quotes).transform(quotes).selectExpr("sqrt(avg(pow(label - prediction, 2))) e").first().e
    assert error < 1  # the labels' own deviation is 2


def test_cost_model_reaches_the_best_fit_in_few_steps(spark):
    numbers = "log(1 + id % 7) log_quantity, log(1 + id % 900) log_usage, 0D log_min_order, CAST(id % 3 > 0 AS DOUBLE) bracket, 2D slots_used, sqrt(id % 11) log_weight"
    rare = "array_distinct(array(concat('C-', CAST(pow(2000, rand(1)) AS INT)), concat('C-', CAST(pow(2000, rand(2)) AS INT))))"
    quotes = spark.range(0, 20_000, 1, 4).selectExpr(f"{rare} components", "3 - log(1 + id % 7) + randn(3) label", *numbers.split(", ")).localCheckpoint()
    model = fit_cost_model(quotes)
    assert model.stages[-1].summary.totalIterations <= 25

    rows = quotes.toPandas()
    parts = pd.get_dummies(rows["components"].explode()).groupby(level=0).sum()
    x = np.column_stack([np.ones(len(rows)), rows[list(NUMERIC_FEATURES)], parts]).astype(float)
    penalty = np.full(x.shape[1], QUOTES_OF_NO_EFFECT / rows["label"].std())
    penalty[0] = 0
    best = x @ np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ rows["label"])
    found = model.transform(quotes).toPandas()["prediction"]
    assert np.abs(found - best).max() < 0.05 and np.sqrt(np.mean((found - best) ** 2)) < 0.005
