"""Assemblies compared by the components their current bills use: pairs of
near-identical component sets, and a cost model learnt from quotes.

The similarity join is exact and uses prefix filtering: with tokens ordered
from rarest to most common, two sets with Jaccard similarity at least t must
share a token among the first ``n - ceil(t * n) + 1`` tokens of each set of
size n. Candidate pairs are therefore found by an equi-join on prefix tokens
with a size filter, never by pairing all sets; common components sit at the
end of every set and rarely enter a prefix. Each candidate's similarity is
then computed exactly. Both joins are sort-merge joins: bills are small as files but
their sets are not once they are spread out by token, too large to be sent to every task.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.functions.casts import to_double_strict, to_long_strict
from tubejoin.operators.slots import used_component_set, used_slot_count
from tubejoin.plans.bill_reports import ASSEMBLY_COMPONENT_SETS_SQL, assembly_weight
from tubejoin.plans.denormalise import current_bills
from tubejoin.plans.quote_reports import bills_without_quotes
from tubejoin.session import fresh_dir
from tubejoin.sources.tables import read_bills, read_quotes


def similar_sets(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct sets (``set_a < set_b``) from the ``components`` column
    of ``sets`` with Jaccard similarity at least ``threshold`` (exact)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    distinct = sets.select("components").where(F.size("components") > 0).distinct()
    tokens = distinct.select("components", F.explode("components").alias("token"))
    # The added text makes Spark shuffle both sides, so that it can split the rows of a common token.
    freq = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).withColumn("token", F.concat("token", F.lit("")))
    ordered = (
        tokens.join(freq.hint("merge"), "token")
        .groupBy("components")
        .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("ordered"))
    )
    n = F.size("components")
    prefix_len = n - F.ceil(F.lit(threshold) * n) + 1
    prefixes = ordered.select(
        "components",
        n.alias("n"),
        F.explode(F.slice(F.col("ordered"), F.lit(1), prefix_len.cast("int"))).alias("p"),
    ).select("components", "n", F.col("p.token").alias("token"))
    a = prefixes.select(F.col("components").alias("set_a"), F.col("n").alias("n_a"), "token")
    b = prefixes.select(F.col("components").alias("set_b"), F.col("n").alias("n_b"), "token")
    cand = (
        a.join(
            b.hint("merge"),
            (a.token == b.token)
            & (a.set_a < b.set_b)
            & (F.col("n_b") >= F.lit(threshold) * F.col("n_a"))
            & (F.col("n_a") >= F.lit(threshold) * F.col("n_b")),
        )
        .select("set_a", "set_b")
        .distinct()
    )
    inter = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size(F.array_union("set_a", "set_b"))
    return (
        cand.select("set_a", "set_b", (inter / union).alias("jaccard"))
        .where(F.col("jaccard") >= F.lit(threshold) - F.lit(1e-12))
    )


def similar_assemblies(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of near-identical component sets among current bills."""
    bill = current_bills(read_bills(spark, data_dir))
    return similar_sets(bill.select(used_component_set().alias("components")), threshold)


SIMILAR_ASSEMBLIES_SQL = f"""
WITH s AS (SELECT DISTINCT components FROM ({ASSEMBLY_COMPONENT_SETS_SQL}) WHERE len(components) > 0)
SELECT * FROM (
  SELECT a.components AS set_a, b.components AS set_b,
         len(list_intersect(a.components, b.components)) / len(list_distinct(list_concat(a.components, b.components)))
           AS jaccard
  FROM s a JOIN s b ON a.components < b.components) WHERE jaccard >= 0.8 - 1e-12
"""


# ---- cost model -------------------------------------------------------------------------

BRACKET_QUANTITIES = (1, 2, 5, 10, 25, 50, 100, 250)
NUMERIC_FEATURES = ("log_quantity", "log_usage", "log_min_order", "bracket", "slots_used", "log_weight")
# A component's effect is shrunk as if this many more quotes had shown none.
QUOTES_OF_NO_EFFECT = 300.0


def with_bill_features(spark: SparkSession, data_dir: str, prices: DataFrame) -> DataFrame:
    """Features of each price (quantity, usage, bracket flag, minimum order) and
    of its assembly's current bill (used slots, total known weight, the component ids)."""
    bill = current_bills(read_bills(spark, data_dir)).select(
        "tube_assembly_id", used_component_set().alias("components"), used_slot_count().alias("slots_used")
    )
    weight = assembly_weight(spark, data_dir).select("tube_assembly_id", "weight_kg")
    j = prices.join(bill, "tube_assembly_id", "left").join(weight, "tube_assembly_id", "left")
    return j.select(
        "tube_assembly_id",
        "supplier",
        "quantity",
        "cost",
        F.log("cost").alias("label"),
        F.log1p("quantity").alias("log_quantity"),
        F.log1p(F.greatest(F.coalesce("annual_usage", F.lit(0)), F.lit(0))).alias("log_usage"),
        F.log1p(F.greatest(F.coalesce("min_order_quantity", F.lit(0)), F.lit(0))).alias("log_min_order"),
        F.coalesce("bracket", F.lit(0.0)).alias("bracket"),
        F.coalesce("slots_used", F.lit(0)).cast("double").alias("slots_used"),
        F.log1p(F.coalesce("weight_kg", F.lit(0.0))).alias("log_weight"),
        F.coalesce("components", F.array().cast("array<string>")).alias("components"),
    )


def quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per priced quote: its log unit cost and its features."""
    q = read_quotes(spark, data_dir, lineage=False).select(
        "tube_assembly_id",
        "supplier",
        to_long_strict("quantity").alias("quantity"),
        to_long_strict("annual_usage").alias("annual_usage"),
        to_long_strict("min_order_quantity").alias("min_order_quantity"),
        F.lower("bracket_pricing").isin("yes", "y", "true", "t", "1").cast("double").alias("bracket"),
        to_double_strict("cost").alias("cost"),
    ).where((F.col("cost") > 0) & (F.col("quantity") > 0))
    return with_bill_features(spark, data_dir, q)


def unquoted_features(spark: SparkSession, data_dir: str, usual_log_usage: float) -> DataFrame:
    """One row per billed assembly without any quote and bracket quantity, as if
    asked for with bracket prices; its usage isn't known, so it gets the usual one."""
    unquoted = bills_without_quotes(spark, data_dir).where("tube_assembly_id IS NOT NULL")
    prices = unquoted.select(
        "tube_assembly_id",
        F.lit(None).cast("string").alias("supplier"),
        F.explode(F.array(*[F.lit(n).cast("long") for n in BRACKET_QUANTITIES])).alias("quantity"),
        F.lit(None).cast("long").alias("annual_usage"),
        F.lit(0).cast("long").alias("min_order_quantity"),
        F.lit(1.0).alias("bracket"),
        F.lit(None).cast("double").alias("cost"),
    )
    return with_bill_features(spark, data_dir, prices).withColumn("log_usage", F.lit(usual_log_usage))


def held_out(df: DataFrame, fraction: float = 0.2) -> tuple:
    """Split by assembly, so held-out rows belong to assemblies never seen in training."""
    bucket = F.abs(F.xxhash64("tube_assembly_id")) % 1000
    test = bucket < int(fraction * 1000)
    return df.where(~test), df.where(test)


def fit_cost_model(quotes: DataFrame) -> PipelineModel:
    """A regularised linear model of the log unit cost with one feature for each component of ``quotes``.

    Effects are shrunk by added rows that each show no effect of one feature. A penalty would give the same model, but as rows
    they count in the features' spread, by which Spark scales its steps: rare components then take no more steps than common ones.
    """
    rows, spread, *means = quotes.agg(F.count(F.lit(1)), F.stddev("label"), *[F.avg(c) for c in NUMERIC_FEATURES]).first()
    if not rows:
        raise ValueError("no priced quotes to learn from")
    # The added rows have no share in the constant, so features must be centred first.
    centred = ", ".join(f"{c} - {mean!r}D AS _{c}" for c, mean in zip(NUMERIC_FEATURES, means))
    centre = SQLTransformer(statement=f"SELECT *, 1D AS _constant, {centred} FROM __THIS__")
    inputs = ["_constant", *[f"_{c}" for c in NUMERIC_FEATURES]]
    known = centre.transform(quotes).select("label", "components", *inputs, F.lit(1.0).alias("weight"))

    listed = quotes.select(F.explode("components").alias("component")).distinct()
    by_component = listed.select(F.array("component").alias("components"), *[F.lit(0.0).alias(c) for c in inputs])
    numbers = quotes.sparkSession.range(0, len(inputs) - 1, 1, 1)
    by_number = [(F.col("id") == i - 1).cast("double").alias(c) for i, c in enumerate(inputs)]
    no_effect = by_component.unionByName(numbers.select(F.array().cast("array<string>").alias("components"), *by_number))
    weight = QUOTES_OF_NO_EFFECT / (spread or 1.0)
    taught = known.unionByName(no_effect.withColumns({"label": F.lit(0.0), "weight": F.lit(weight)}))

    stages, components = [centre], listed.count()
    if components:
        stages.append(CountVectorizer(inputCol="components", outputCol="component_vec", vocabSize=components).fit(taught))
        inputs.append("component_vec")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    vectors = PipelineModel(stages[1:]).transform(taught)
    model = LinearRegression(featuresCol="features", labelCol="label", weightCol="weight", fitIntercept=False, solver="l-bfgs").fit(vectors)
    return PipelineModel([*stages, model])


def quote_cost_model(spark: SparkSession, data_dir: str, fraction: float = 0.2) -> DataFrame:
    """Predicted unit costs of all billed assemblies without quotes, one row per
    assembly and bracket quantity, learnt from all quotes.

    These rows have no ``cost``. Those with one show what error to expect: they are
    the quotes of a ``fraction`` of the quoted assemblies, predicted from the others alone.
    """
    path = fresh_dir(spark, "cost-model-quotes")
    quote_features(spark, data_dir).write.parquet(path)
    quotes = spark.read.parquet(path)
    train, test = held_out(quotes, fraction)
    unquoted = unquoted_features(spark, data_dir, quotes.agg(F.avg("log_usage")).first()[0])
    found = [fit_cost_model(known).transform(asked) for known, asked in ((quotes, unquoted), (train, test))]
    columns = ["tube_assembly_id", "supplier", "quantity", "cost", F.exp("prediction").alias("predicted_cost")]
    return found[0].select(*columns).unionByName(found[1].select(*columns))
