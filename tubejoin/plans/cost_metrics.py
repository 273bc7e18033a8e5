"""How well the unit cost of assemblies never quoted before follows from their components.

The model has two linear steps. The first prices components: it explains a
cost, relative to what its quantity usually costs, as a sum over components.
The second predicts the log cost from that price, the quantity, the usage and the
bracket flag. Both are fitted by Spark on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.sources.tables import read_table

SPLIT_DATE = dt.date(2016, 1, 1)
LEAST_PRICE = 0.01


def _priced(quotes: DataFrame) -> DataFrame:
    """Quotes with a date, quantity and finite cost: their log cost and what the model may use."""
    named = lambda part: F.coalesce(F.transform("components", part), F.array().cast("array<string>"))
    components = named(lambda c: F.concat_ws("", c["component_id"]))
    amounts = named(lambda c: F.concat_ws(" x ", c["component_id"], c["quantity"].cast("string")))
    usable = quotes.where(F.col("quote_date").isNotNull() & (F.col("quantity") > 0) & (F.col("cost") > 0) & (F.col("cost") < float("inf")))
    return usable.select(
        "tube_assembly_id",
        "quote_date",
        "quantity",
        F.log("cost").alias("log_cost"),
        F.log("quantity").alias("log_quantity"),
        F.log1p(F.greatest(F.lit(0), F.coalesce("annual_usage", F.lit(0)))).alias("log_usage"),
        F.coalesce(F.col("bracket_pricing").cast("double"), F.lit(0.5)).alias("bracket"),
        F.concat(components, amounts).alias("parts"),
    )


def cost_model_metrics(quotes: DataFrame, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """One row: training and test rows, and the errors of the log cost by quantity means and by the model.

    Training rows are dated before ``split_date``; test rows belong to assemblies without any. Errors are NULL if
    either set is empty.
    """
    rows = _priced(quotes)
    train = rows.where(F.col("quote_date") < F.lit(split_date))
    test = rows.join(train.select("tube_assembly_id").distinct(), "tube_assembly_id", "left_anti")
    n, mean = train.agg(F.count(F.lit(1)), F.avg("log_cost")).first()
    counts = F.lit(n).cast("long").alias("training_rows"), F.count(F.lit(1)).alias("test_rows")
    if not n:
        return test.agg(*counts, F.lit(None).cast("double").alias("baseline_rmse"), F.lit(None).cast("double").alias("model_rmse"))

    usual = train.groupBy("quantity").agg(F.avg("log_cost").alias("usual"))
    vector = HashingTF(inputCol="parts", outputCol="part_counts")
    with_usual = lambda df: vector.transform(df.join(usual, "quantity", "left").withColumn("usual", F.coalesce("usual", F.lit(mean))))
    known = with_usual(train).withColumn("relative", F.exp(F.col("log_cost") - F.col("usual")))
    pricing = LinearRegression(featuresCol="part_counts", labelCol="relative", predictionCol="price", regParam=0.01).fit(known)

    inputs = VectorAssembler(inputCols=["log_price", "usual", "log_quantity", "log_usage", "bracket"], outputCol="features")
    priced = lambda df: inputs.transform(pricing.transform(df).withColumn("log_price", F.log(F.greatest("price", F.lit(LEAST_PRICE)))))
    model = LinearRegression(featuresCol="features", labelCol="log_cost", regParam=0.001).fit(priced(known))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("log_cost") - F.col(guess), 2)))
    return model.transform(priced(with_usual(test))).agg(*counts, error("usual").alias("baseline_rmse"), error("prediction").alias("model_rmse"))


def quote_cost_model_metrics(spark: SparkSession, data_dir: str, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """Errors of the cost model on assemblies first quoted from ``split_date`` on."""
    return cost_model_metrics(read_table(spark, data_dir, "component_quotes"), split_date)
