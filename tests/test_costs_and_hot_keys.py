"""Costs by bill version, the error of the cost model, and joins that split a hot key."""

import pytest

from helpers import assert_matches_sql
from tubejoin.plans import bill_prices, cost_metrics, denormalise
from tubejoin.schemas import SLOTS
from tubejoin.sources.tables import read_bills, read_components, read_quotes, read_table

SPLIT_SOON = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_costs_by_bill_version(spark, odd):
    assert_matches_sql(bill_prices.price_after_bill_change(spark, odd), bill_prices.PRICE_AFTER_BILL_CHANGE_SQL, odd)


def test_cost_model_beats_means_by_quantity(spark, sf001):
    found = cost_metrics.quote_cost_model_metrics(spark, sf001).first()
    assert found.training_rows > 0 and found.test_rows > 0
    assert found.model_rmse <= 0.7 * found.baseline_rmse, found


def test_cost_model_without_rows(spark, odd):
    found = cost_metrics.cost_model_metrics(read_table(spark, odd, "component_quotes").limit(0)).first()
    assert tuple(found) == (0, 0, None, None)


@pytest.mark.parametrize("broadcast", ["-1", "100k"])
@pytest.mark.parametrize("slots", [(), (1,), SLOTS])
def test_hot_assemblies_are_split(spark, sf001, slots, broadcast):
    settings = {**SPLIT_SOON, "spark.sql.autoBroadcastJoinThreshold": broadcast}
    before = {k: spark.conf.get(k, None) for k in settings}
    quotes = read_quotes(spark, sf001, lineage=False).repartition(8)  # a partition is split between the tasks that wrote it
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = denormalise.denormalise_tables(quotes, read_bills(spark, sf001), read_components(spark, sf001), slots)
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "SortMergeJoin(skew=true)" in joins[0], joins
