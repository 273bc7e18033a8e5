"""Reports over supplier quotes: per supplier, per month, per bracket.

Every report groups with aggregations that Spark combines map-side, so the
hot assembly that holds a large share of the quotes costs one partial row per
task. Text is compared exactly: nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.functions.casts import to_date_strict, to_double_strict, to_long_strict
from tubejoin.operators.keyed import latest_per_key
from tubejoin.operators.parse import filter_by_key
from tubejoin.plans.sqltext import sql_date, sql_double, sql_long
from tubejoin.schemas import QUOTE_FIELDS
from tubejoin.sources.tables import read_bills, read_quotes

BRACKET_WORDS = ("yes", "y", "true", "t", "1")


def _priced(quotes: DataFrame) -> DataFrame:
    """Quotes with a valid date, quantity and cost, typed."""
    return quotes.select(
        "tube_assembly_id",
        "supplier",
        "quote_date",
        "bracket_pricing",
        to_date_strict("quote_date").alias("qd"),
        to_long_strict("quantity").alias("qty"),
        to_double_strict("cost").alias("unit_cost"),
        "src_file",
        "src_line",
        "received_at",
    ).where(F.col("qd").isNotNull() & F.col("qty").isNotNull() & F.col("unit_cost").isNotNull())


def supplier_quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier (exact text, NULL and empty each one supplier): quote rows,
    distinct assemblies, and the first and last valid quote date."""
    q = read_quotes(spark, data_dir)
    d = to_date_strict("quote_date")
    return q.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("quote_rows"),
        F.countDistinct("tube_assembly_id").alias("assemblies"),
        F.min(d).alias("first_quote_date"),
        F.max(d).alias("last_quote_date"),
    )


SUPPLIER_QUOTE_SUMMARY_SQL = f"""
SELECT supplier, count(*) AS quote_rows, count(DISTINCT tube_assembly_id) AS assemblies,
       min({sql_date('quote_date')}) AS first_quote_date, max({sql_date('quote_date')}) AS last_quote_date
FROM price_quote GROUP BY supplier
"""


def latest_quote_per_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (assembly, supplier, numeric quantity): the most recent valid quote,
    ties broken by later landing, then greater file, then line."""
    p = _priced(read_quotes(spark, data_dir))
    latest = latest_per_key(
        p,
        ["tube_assembly_id", "supplier", "qty"],
        order=("qd", "received_at", "src_file", "src_line"),
        columns=["qd", "unit_cost", "src_file", "src_line"],
    )
    return latest.select(
        "tube_assembly_id",
        "supplier",
        F.col("qty").alias("quantity"),
        F.col("qd").alias("quote_date"),
        F.col("unit_cost").alias("cost"),
        "src_file",
        "src_line",
    )


_PRICED_SQL = f"""
SELECT tube_assembly_id, supplier, quote_date, bracket_pricing, {sql_date('quote_date')} AS qd,
       {sql_long('quantity')} AS qty, {sql_double('cost')} AS unit_cost, src_file, src_line, received_at
FROM price_quote
WHERE {sql_date('quote_date')} IS NOT NULL AND {sql_long('quantity')} IS NOT NULL
  AND {sql_double('cost')} IS NOT NULL
"""

LATEST_QUOTE_PER_BRACKET_SQL = f"""
SELECT tube_assembly_id, supplier, qty AS quantity, qd AS quote_date, unit_cost AS cost, src_file, src_line
FROM ({_PRICED_SQL})
QUALIFY row_number() OVER (PARTITION BY tube_assembly_id, supplier, qty
                           ORDER BY qd DESC, received_at DESC, src_file DESC, src_line DESC) = 1
"""


def quote_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of valid quote date: rows, distinct assemblies, distinct suppliers."""
    q = read_quotes(spark, data_dir).select(
        "tube_assembly_id", "supplier", to_date_strict("quote_date").alias("qd")
    ).where(F.col("qd").isNotNull())
    return q.groupBy(F.trunc("qd", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("quote_rows"),
        F.countDistinct("tube_assembly_id").alias("assemblies"),
        F.countDistinct("supplier").alias("suppliers"),
    )


QUOTE_COUNTS_BY_MONTH_SQL = f"""
SELECT date_trunc('month', {sql_date('quote_date')})::DATE AS month, count(*) AS quote_rows,
       count(DISTINCT tube_assembly_id) AS assemblies, count(DISTINCT supplier) AS suppliers
FROM price_quote WHERE {sql_date('quote_date')} IS NOT NULL GROUP BY 1
"""


def bracket_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracket quotes where more units cost more per unit than fewer, within
    one (assembly, supplier, quote date text) group.

    Rows are first reduced to distinct (group, quantity, cost), so repeated
    lines add nothing; the pairs are then found by an equi-join on the group
    with the two inequalities as the join condition.
    """
    q = read_quotes(spark, data_dir)
    rows = (
        q.where(F.lower("bracket_pricing").isin(*BRACKET_WORDS))
        .select(
            "tube_assembly_id",
            "supplier",
            "quote_date",
            to_long_strict("quantity").alias("qty"),
            to_double_strict("cost").alias("unit_cost"),
        )
        .where(F.col("qty").isNotNull() & F.col("unit_cost").isNotNull())
        .distinct()
    )
    lo = rows.select(
        F.col("tube_assembly_id").alias("a"), F.col("supplier").alias("s"), F.col("quote_date").alias("d"),
        F.col("qty").alias("quantity_low"), F.col("unit_cost").alias("cost_low"),
    )
    hi = rows.select(
        "tube_assembly_id", "supplier", "quote_date",
        F.col("qty").alias("quantity_high"), F.col("unit_cost").alias("cost_high"),
    )
    cond = (
        (F.col("a") == F.col("tube_assembly_id"))
        & F.col("s").eqNullSafe(F.col("supplier"))
        & F.col("d").eqNullSafe(F.col("quote_date"))
        & (F.col("quantity_low") < F.col("quantity_high"))
        & (F.col("cost_high") > F.col("cost_low"))
    )
    return lo.join(hi, cond, "inner").select(
        "tube_assembly_id", "supplier", "quote_date", "quantity_low", "cost_low", "quantity_high", "cost_high"
    )


BRACKET_PRICE_ANOMALIES_SQL = f"""
WITH r AS (
  SELECT DISTINCT tube_assembly_id, supplier, quote_date, {sql_long('quantity')} AS qty, {sql_double('cost')} AS c
  FROM price_quote
  WHERE lower(bracket_pricing) IN ('yes','y','true','t','1')
    AND {sql_long('quantity')} IS NOT NULL AND {sql_double('cost')} IS NOT NULL)
SELECT DISTINCT l.tube_assembly_id, l.supplier, l.quote_date, l.qty AS quantity_low, l.c AS cost_low,
       h.qty AS quantity_high, h.c AS cost_high
FROM r l JOIN r h ON l.tube_assembly_id = h.tube_assembly_id
  AND l.supplier IS NOT DISTINCT FROM h.supplier AND l.quote_date IS NOT DISTINCT FROM h.quote_date
  AND l.qty < h.qty AND h.c > l.c
"""


def cheapest_supplier_per_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (assembly, quantity): the supplier(s) whose latest valid unit cost is
    the lowest, with how many suppliers quote that bracket."""
    p = _priced(read_quotes(spark, data_dir))
    latest = latest_per_key(
        p,
        ["tube_assembly_id", "supplier", "qty"],
        order=("qd", "received_at", "src_file", "src_line"),
        columns=["unit_cost"],
    )
    best = latest.groupBy("tube_assembly_id", "qty").agg(
        F.min("unit_cost").alias("best_cost"), F.count(F.lit(1)).alias("suppliers_quoting")
    )
    return (
        latest.join(best, ["tube_assembly_id", "qty"])
        .where(F.col("unit_cost") == F.col("best_cost"))
        .select(
            "tube_assembly_id",
            F.col("qty").alias("quantity"),
            "supplier",
            F.col("unit_cost").alias("cost"),
            "suppliers_quoting",
        )
    )


CHEAPEST_SUPPLIER_PER_BRACKET_SQL = f"""
WITH latest AS (
  SELECT tube_assembly_id, supplier, qty, unit_cost FROM ({_PRICED_SQL})
  QUALIFY row_number() OVER (PARTITION BY tube_assembly_id, supplier, qty
                             ORDER BY qd DESC, received_at DESC, src_file DESC, src_line DESC) = 1),
best AS (SELECT tube_assembly_id, qty, min(unit_cost) AS best, count(*) AS n FROM latest GROUP BY 1, 2)
SELECT l.tube_assembly_id, l.qty AS quantity, l.supplier, l.unit_cost AS cost, b.n AS suppliers_quoting
FROM latest l JOIN best b USING (tube_assembly_id, qty) WHERE l.unit_cost = b.best
"""


def quotes_without_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted assemblies with no bill row (exact text), with their quote rows."""
    counts = read_quotes(spark, data_dir, lineage=False).groupBy("tube_assembly_id").agg(
        F.count(F.lit(1)).alias("quote_rows")
    )
    bill_keys = read_bills(spark, data_dir, lineage=False).select("tube_assembly_id")
    return counts.join(bill_keys, "tube_assembly_id", "left_anti")


QUOTES_WITHOUT_BILL_SQL = """
SELECT tube_assembly_id, count(*) AS quote_rows FROM price_quote q
WHERE NOT EXISTS (SELECT 1 FROM bill_of_materials b WHERE b.tube_assembly_id = q.tube_assembly_id)
GROUP BY tube_assembly_id
"""


def bills_without_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill assemblies with no quote (exact text), with their bill rows."""
    counts = read_bills(spark, data_dir, lineage=False).groupBy("tube_assembly_id").agg(
        F.count(F.lit(1)).alias("bill_rows")
    )
    quote_keys = read_quotes(spark, data_dir, lineage=False).select("tube_assembly_id")
    return counts.join(quote_keys, "tube_assembly_id", "left_anti")


BILLS_WITHOUT_QUOTES_SQL = """
SELECT tube_assembly_id, count(*) AS bill_rows FROM bill_of_materials b
WHERE NOT EXISTS (SELECT 1 FROM price_quote q WHERE q.tube_assembly_id = b.tube_assembly_id)
GROUP BY tube_assembly_id
"""


def late_quote_rows(spark: SparkSession, data_dir: str, threshold: int = 365) -> DataFrame:
    """Distinct quote lines that landed more than ``threshold`` days after a
    valid quote date (UTC calendar days)."""
    q = read_quotes(spark, data_dir)
    qd = to_date_strict("quote_date")
    landed_day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    lag = F.datediff(landed_day, qd)
    return (
        q.select(
            "src_file", "src_line", "tube_assembly_id", "supplier",
            qd.alias("quote_date"), "received_at", lag.alias("lag_days"),
        )
        .where(F.col("quote_date").isNotNull() & (F.col("lag_days") > threshold))
        .dropDuplicates(["src_file", "src_line"])
    )


LATE_QUOTE_ROWS_SQL = f"""
SELECT DISTINCT src_file, src_line, tube_assembly_id, supplier, {sql_date('quote_date')} AS quote_date,
       received_at, (CAST(timezone('UTC', received_at) AS DATE) - {sql_date('quote_date')})::INTEGER AS lag_days
FROM price_quote
WHERE {sql_date('quote_date')} IS NOT NULL
  AND CAST(timezone('UTC', received_at) AS DATE) - {sql_date('quote_date')} > 365
"""


def filter_quotes_by_key(
    spark: SparkSession, data_dir: str, field: str = "tube_assembly_id", value: str = "TA-00000417"
) -> DataFrame:
    """Quote rows whose ``field`` equals ``value`` exactly, all 11 columns."""
    return filter_by_key(read_quotes(spark, data_dir), field, value)


FILTER_BY_KEY_SQL = "SELECT * FROM price_quote WHERE tube_assembly_id = 'TA-00000417'"


def repeated_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote contents (8 fields, NULL equal to NULL) held by two rows or more,
    with their copies, distinct lines and distinct files.

    Rows are shuffled once, by content; lines, files and contents are then counted where they are."""
    q = read_quotes(spark, data_dir).select(*QUOTE_FIELDS, "src_file", "src_line").repartition(*QUOTE_FIELDS)
    lines = q.groupBy(*QUOTE_FIELDS, "src_file", "src_line").agg(F.count(F.lit(1)).alias("copies"))
    known = F.col("src_file").isNotNull() & F.col("src_line").isNotNull()
    files = lines.groupBy(*QUOTE_FIELDS, "src_file").agg(F.sum("copies").alias("copies"), F.count_if(known).alias("distinct_lines"))
    contents = files.groupBy(*QUOTE_FIELDS).agg(
        F.sum("copies").alias("copies"), F.sum("distinct_lines").alias("distinct_lines"), F.count("src_file").alias("files")
    )
    return contents.where(F.col("copies") >= 2)


REPEATED_QUOTE_ROWS_SQL = f"""
SELECT {', '.join(QUOTE_FIELDS)}, count(*) AS copies,
       count(DISTINCT (src_file, src_line)) AS distinct_lines, count(DISTINCT src_file) AS files
FROM price_quote GROUP BY ALL HAVING count(*) >= 2
"""
