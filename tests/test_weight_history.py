"""Periods of equal values and weights of assemblies over time. All rows are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, normalise_rows
from tubejoin.operators.changes import value_periods
from tubejoin.plans import weight_history
from tubejoin.plans.bill_reports import assembly_weight


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(weight_history.assembly_weight_history(spark, data_dir), weight_history.ASSEMBLY_WEIGHT_HISTORY_SQL, data_dir)


def test_last_periods_give_current_weights(spark, sf001):
    history = weight_history.assembly_weight_history(spark, sf001)
    last = history.where("valid_to is null").drop("valid_from", "valid_to")
    assert normalise_rows(last.collect()) == normalise_rows(assembly_weight(spark, sf001).collect())


def test_periods_equal_brute_force(spark):
    draw, start = random.Random(5), dt.datetime(2020, 1, 1)
    rows = [(draw.choice("aaab"), start + dt.timedelta(hours=draw.randint(0, 300)), i, draw.choice([None, None, "x", "y"])) for i in range(400)]
    table = spark.createDataFrame([*rows, (None, start, 1, "x"), ("a", None, 1, "x")], "key string, received_at timestamp, line int, value string")
    found = sorted(map(tuple, value_periods(table, "key", F.col("value"), order=("received_at", "line")).collect()))
    expected = []
    for key in "ab":
        at = {r[1]: r[3] for r in sorted(rows, key=lambda r: r[1:3]) if r[0] == key}
        value, own = None, []
        for time in sorted(at):
            if at[time] != value:
                value = at[time]
                own.append((key, time, value))
        expected += [(k, time, after[1] if after else None, v) for (k, time, v), after in zip(own, [*own[1:], None])]
    assert found == expected
