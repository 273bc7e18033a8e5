"""Cost quantiles from stored cells, against the exact costs of all quotes. Price fits, against a direct solution."""

import bisect
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tubejoin.functions.casts import to_date_strict, to_double_strict
from tubejoin.plans import component_prices, cost_cube
from tubejoin.plans.denormalise import denormalise_quotes


def exact_costs(spark, data_dir):
    month = F.trunc(to_date_strict("quote_date"), "month")
    rows = denormalise_quotes(spark, data_dir).select("supplier", month.alias("month"), "comp1_type", to_double_strict("cost").alias("cost"))
    return [tuple(r) for r in rows.where("cost is not null").collect()]


def assert_totals(rows, quotes):
    groups = {}
    for *values, cost in quotes:
        for level in range(8):
            has = tuple(bool(level >> i & 1) for i in range(3))
            groups.setdefault((*has, *[v if h else None for v, h in zip(values, has)]), []).append(cost)
    assert len(rows) == len(groups)
    for row in rows:
        costs = sorted(groups.pop(tuple(row)[:6]))
        assert row.quotes == len(costs)
        for name, q in cost_cube.QUANTILES.items():
            low, high = bisect.bisect_left(costs, row[name]) + 1, bisect.bisect_right(costs, row[name])
            off = max(1, 0.01 * len(costs))
            assert low <= high and low - off <= q * len(costs) <= high + off


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_totals_at_all_levels(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_totals(cost_cube.quote_cost_cube(spark, data_dir).collect(), exact_costs(spark, data_dir))


def test_a_span_of_months_follows_from_stored_cells(spark, sf001, scratch_dir):
    cost_cube.quote_cost_cube(spark, sf001, f"{scratch_dir}/cells")
    cells = spark.read.parquet(f"{scratch_dir}/cells").where("month between '2013-01-01' and '2014-06-01'")
    quotes = [q for q in exact_costs(spark, sf001) if q[1] and (2013, 1) <= (q[1].year, q[1].month) <= (2014, 6)]
    assert quotes
    assert_totals(cost_cube.cost_totals(cells).collect(), quotes)


QUOTES = "quote_id long, quantity long, cost double, components array<struct<component_id: string, quantity: long>>"


def test_prices_equal_a_direct_solution(spark):
    """The quotes are made up for the test."""
    draw, names = random.Random(3), ["a", "b", "c", "d", "e"]
    rows = []
    for i in range(200):
        parts = [(draw.choice(names), draw.randint(1, 4)) for _ in range(draw.randint(0, 4))]
        rows.append((i, draw.choice([2, 5, 10]), 3 + draw.random() * 9 + sum(n * ord(c) % 7 for c, n in parts), parts))
    unusable = [(900, 0, 1.0, []), (901, 1, -1.0, []), (902, 1, math.inf, []), (903, 1, 5.0, None), (904, 1, 5.0, [("a", None)]), (905, 1, 5.0, [(None, 1)])]
    found = {r.component_id: r for r in component_prices.component_prices(spark.createDataFrame(rows + unusable, QUOTES)).collect()}
    usual = {q: np.mean([math.log(r[2]) for r in rows if r[1] == q]) for q in (2, 5, 10)}
    y = np.array([r[2] / math.exp(usual[r[1]] - usual[2]) for r in rows])
    x = np.array([[sum(n for c, n in r[3] if c == name) for name in names] + [1] for r in rows], float)
    expected = np.linalg.solve(x.T @ x + np.diag([1.0] * 5 + [0]), x.T @ y)
    assert [found[name].price for name in [*names, None]] == pytest.approx(expected, abs=1e-5)
    assert [found[name].quotes for name in names] == [sum(any(c == name for c, _ in r[3]) for r in rows) for name in names] and found[None].quotes == 200


def test_few_quotes_have_prices_too(spark):
    price = lambda rows: {r.component_id: (round(r.price, 6), r.quotes) for r in component_prices.component_prices(spark.createDataFrame(rows, QUOTES)).collect()}
    assert price([]) == {}
    assert price([(1, 1, 4.0, [])]) == {None: (4.0, 1)}
    assert price([(1, 1, 4.0, [("a", 2)])]) == {"a": (0.0, 1), None: (4.0, 1)}
