"""Unit-cost quantiles by supplier, month and component type, at every level of totals.

Quotes are read once, into one cell per supplier, month and type. A cell holds a
quantile sketch. Sketches merge, so totals over any cells, such as a span of
months, follow from the cells alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.functions.casts import to_date_strict, to_double_strict
from tubejoin.operators.joins import left_join_first
from tubejoin.plans.denormalise import current_bills, current_components
from tubejoin.session import fresh_dir
from tubejoin.sources.tables import read_bills, read_components, read_quotes

DIMENSIONS = ("supplier", "month", "component_type")
QUANTILES = {"cost_p50": 0.5, "cost_p90": 0.9, "cost_p99": 0.99}
# Size of a sketch. With 1000, ranks are off by less than half a percent in 99 of 100 cases, and a cell takes up to about 25 KB.
SKETCH_SIZE = 1000


def cost_cells(quotes: DataFrame, bills: DataFrame, components: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per supplier, month of the quote date and type of the first component: quotes with a cost, and a sketch of their costs."""
    types = current_components(components).select(F.col("component_id").alias("component_id_1"), F.col("type").alias("component_type"))
    kinds = left_join_first(current_bills(bills).select("tube_assembly_id", "component_id_1"), types, "component_id_1", right_unique=True)
    priced = quotes.select("tube_assembly_id", "supplier", F.trunc(to_date_strict("quote_date"), "month").alias("month"), to_double_strict("cost").alias("cost"))
    typed = left_join_first(priced.where("cost is not null"), kinds, "tube_assembly_id", attach=["component_type"], right_unique=True)
    return typed.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("quotes"), F.kll_sketch_agg_double("cost", F.lit(size)).alias("costs"))


def cost_totals(cells: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Quotes and cost quantiles of ``cells`` at all eight levels. A dimension that a level lacks is NULL, and its ``by_`` column false."""
    levels = [(F.grouping(d) == 0).alias(f"by_{d.removeprefix('component_')}") for d in DIMENSIONS]
    merged = F.kll_merge_agg_double("costs", F.lit(size)).alias("costs")
    totals = cells.cube(*DIMENSIONS).agg(*levels, F.sum("quotes").alias("quotes"), merged)
    quantiles = [F.kll_sketch_get_quantile_double("costs", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return totals.select("by_supplier", "by_month", "by_type", *DIMENSIONS, "quotes", *quantiles)


def quote_cost_cube(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the cells of all quotes in ``folder``, by default a new one, and return the totals that follow from them."""
    folder = folder or fresh_dir(spark, "cost-cells")
    cells = cost_cells(read_quotes(spark, data_dir, lineage=False), read_bills(spark, data_dir), read_components(spark, data_dir))
    cells.write.parquet(folder)
    return cost_totals(spark.read.schema(cells.schema).parquet(folder))
