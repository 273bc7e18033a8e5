from pyspark.sql import functions as F

from tubejoin.operators.changes import value_periods
from tubejoin.operators.cogroup import cogroup
from tubejoin.plans.denormalise import current_bills
from tubejoin.schemas import BILL_SLOT_FIELDS


def bills(spark):
    rows = spark.range(200).select(
        F.concat(F.lit("TA-"), F.col("id") % 20).alias("tube_assembly_id"),
        *[F.col("id").cast("string").alias(c) for c in BILL_SLOT_FIELDS],
        F.timestamp_seconds(F.col("id")).alias("received_at"), F.lit("f").alias("src_file"), F.col("id").alias("src_line"),
    )
    return rows.coalesce(1)


def dealt_out_first(df):
    """Whether rows are dealt out in parts before the limit that sorts them."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "REBALANCE_PARTITIONS_BY_COL" in plan[plan.index("Partial"):]


def test_current_bills_sort_parts_and_not_whole_scans(spark):
    current = current_bills(bills(spark))
    assert dealt_out_first(current)
    assert sorted(int(r.component_id_1) for r in current.collect()) == list(range(180, 200))


def test_periods_sort_parts_and_not_whole_scans(spark):
    periods = value_periods(bills(spark), "tube_assembly_id", F.col("component_id_1"))
    assert dealt_out_first(periods)
    assert periods.count() == 200


def test_groups_of_a_common_key_fill_several_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        rows = spark.range(5000).select(F.lit("TA-1").alias("k"), "id").repartition(4)
        groups = cogroup({"a": rows}, "k", most=100).select(F.spark_partition_id().alias("task"), F.size("a").alias("n")).collect()
    finally:
        spark.conf.unset(name)
    assert sum(g.n for g in groups) == 5000
    assert len({g.task for g in groups}) > 1
