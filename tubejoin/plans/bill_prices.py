"""How quoted unit costs moved when an assembly's bill of materials changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubejoin.functions.casts import to_double_strict, to_long_strict
from tubejoin.plans.publish import BILL_HISTORY_SQL, bill_versions
from tubejoin.plans.sqltext import sql_typed
from tubejoin.sources.tables import read_quotes, read_table


def costs_by_version(quotes: DataFrame, versions: DataFrame) -> DataFrame:
    """Mean unit cost per assembly, bill version and quantity, next to that of the version before.

    A quote belongs to the version in force when it landed. Quotes whose quantity or cost can't be typed, and
    those older than the first version, don't count.
    """
    lines = quotes.select(
        "tube_assembly_id", "received_at", "src_file", "src_line",
        to_long_strict("quantity").alias("quantity"), to_double_strict("cost").alias("cost"),
    )
    lines = lines.where("quantity is not null and cost is not null").dropDuplicates(["src_file", "src_line"])
    # Spread by version too, the join shuffles both sides itself, and only then does Spark split an assembly with very many quotes.
    spans = versions.select("tube_assembly_id", "version", "valid_from", "valid_to").repartition("tube_assembly_id", "version")
    in_force = (F.col("valid_from") <= F.col("received_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("received_at")))
    placed = lines.join(spans, "tube_assembly_id").where(in_force)
    means = placed.groupBy("tube_assembly_id", "version", "quantity").agg(F.count(F.lit(1)).alias("quotes"), F.avg("cost").alias("mean_cost"))
    earlier = Window.partitionBy("tube_assembly_id", "quantity").orderBy("version")
    return means.withColumn("previous_mean_cost", F.lag("mean_cost").over(earlier))


def price_after_bill_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit costs before and after each change of a bill, from all bill batches."""
    return costs_by_version(read_quotes(spark, data_dir), bill_versions(read_table(spark, data_dir, "bill_batches")))


PRICE_AFTER_BILL_CHANGE_SQL = f"""
WITH v AS ({BILL_HISTORY_SQL.replace("bill_of_materials", "bill_batches")}),
q AS (SELECT DISTINCT ON (src_file, src_line) tube_assembly_id, received_at,
             {sql_typed('quantity')} AS quantity, {sql_typed('cost')} AS cost FROM price_quote),
p AS (SELECT q.tube_assembly_id, version, quantity, count(*) AS quotes, avg(cost) AS mean_cost
      FROM q JOIN v ON q.tube_assembly_id = v.tube_assembly_id AND valid_from <= received_at
                   AND (valid_to IS NULL OR valid_to > received_at)
      WHERE quantity IS NOT NULL AND cost IS NOT NULL GROUP BY ALL)
SELECT *, lag(mean_cost) OVER (PARTITION BY tube_assembly_id, quantity ORDER BY version) AS previous_mean_cost FROM p
"""
