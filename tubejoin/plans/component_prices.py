"""What one unit of each component adds to an assembly's unit cost, estimated from all quotes together."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.session import fresh_dir
from tubejoin.sources.tables import read_table


def base_costs(quotes: DataFrame) -> DataFrame:
    """Quotes that can teach prices (quote_id, components, base_cost): their cost as if for the least quantity, by the mean log cost of each quantity."""
    whole = F.forall("components", lambda c: c["component_id"].isNotNull() & c["quantity"].isNotNull())
    rows = quotes.where((F.col("quantity") > 0) & (F.col("cost") > 0) & (F.col("cost") < float("inf")) & whole)
    usual = rows.groupBy("quantity").agg(F.avg(F.log("cost")).alias("usual"))
    least = usual.agg(F.min_by("usual", "quantity").alias("least"))
    factors = usual.crossJoin(F.broadcast(least)).select("quantity", F.exp(F.col("usual") - F.col("least")).alias("factor"))  # least is one row
    return rows.join(factors, "quantity").select("quote_id", "components", (F.col("cost") / F.col("factor")).alias("base_cost"))


def component_prices(quotes: DataFrame) -> DataFrame:
    """Price and number of quotes of each component, and the fixed amount of any assembly in a row without component_id.

    ``quotes`` has one row per quote_id. Prices minimise squared errors plus squared prices. The driver holds one number per
    component, never quotes.
    """
    spark, staged = quotes.sparkSession, fresh_dir(quotes.sparkSession, "component-prices")
    base_costs(quotes).write.parquet(f"{staged}/quotes")
    rows = spark.read.parquet(f"{staged}/quotes")
    n, spread = rows.agg(F.count(F.lit(1)), F.coalesce(F.stddev("base_cost"), F.lit(0.0))).first()
    if not n:
        return spark.createDataFrame([], "component_id string, price double, quotes long")
    parts = rows.select("quote_id", F.inline("components")).groupBy("quote_id", "component_id").agg(F.sum("quantity").cast("double").alias("quantity"))
    if parts.isEmpty():
        return rows.agg(F.lit(None).cast("string").alias("component_id"), F.avg("base_cost").alias("price"), F.count(F.lit(1)).alias("quotes"))
    index = StringIndexer(inputCol="component_id", outputCol="place", stringOrderType="alphabetAsc").fit(parts)
    size = len(index.labels)
    vector = F.udf(lambda entries: Vectors.sparse(size, [(int(e.place), e.quantity) for e in entries or []]), VectorUDT())
    entries = index.transform(parts).groupBy("quote_id").agg(F.collect_list(F.struct("place", "quantity")).alias("entries"))
    rows.join(entries, "quote_id", "left").select("base_cost", vector("entries").alias("amounts")).write.parquet(f"{staged}/vectors")

    # Spark multiplies the penalty by the number of rows and divides it by the spread of the costs; this undoes both.
    model = LinearRegression(featuresCol="amounts", labelCol="base_cost", regParam=spread / n, standardization=False, solver="l-bfgs", maxIter=1000, tol=1e-12)
    fitted = model.fit(spark.read.parquet(f"{staged}/vectors"))
    prices = spark.createDataFrame([*zip(index.labels, map(float, fitted.coefficients.toArray()))], "component_id string, price double")
    fixed = spark.createDataFrame([(None, float(fitted.intercept), n)], "component_id string, price double, quotes long")
    return prices.join(parts.groupBy("component_id").agg(F.count(F.lit(1)).alias("quotes")), "component_id").unionByName(fixed)


def component_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of all components in the quotes that list them."""
    return component_prices(read_table(spark, data_dir, "component_quotes"))
