"""Find the assembly that a quote means when its id is mistyped and so has no bill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.sources.tables import read_bills, read_quotes

# Lines of one quote share these, so an id that stands next to the faulty one is likely to be meant.
QUOTE_LINES = ("src_file", "supplier", "quote_date")


def folded(text: Column) -> Column:
    """A to Z in lower case, all else as it is."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def _shorter(text: Column) -> Column:
    """The text itself and all forms with one character left out. Texts at most one edit apart have one of these in common."""
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), cut)).otherwise(F.array().cast("array<string>"))))


def near_ids(faulty: DataFrame, known: DataFrame) -> DataFrame:
    """For each id in ``faulty`` (id), the ids of ``known`` (id) nearest to it, if at most one edit away: (id, candidate).

    An edit inserts, deletes or replaces a character; case doesn't matter for A to Z. Only ids that share a shortened form are
    compared, so no id meets all others. These forms are many times larger than the ids, so both sides are sorted and merged,
    and only pairs that are near go on.
    """
    forms = lambda df, name: df.where("id is not null").select("id").distinct().withColumn("form", F.explode(_shorter(folded(F.col("id"))))).withColumnRenamed("id", name)
    away = F.levenshtein(folded(F.col("id")), folded(F.col("candidate")), 1)  # -1 beyond one edit
    pairs = forms(faulty, "id").join(forms(known, "candidate").hint("merge"), "form")
    pairs = pairs.select("id", "candidate", away.alias("away")).where("away >= 0").distinct()
    least = pairs.groupBy("id").agg(F.min("away").alias("least"))
    return pairs.join(least, "id").where("away = least").select("id", "candidate")


def repair_ids(quotes: DataFrame, bills: DataFrame) -> DataFrame:
    """One row per quoted assembly id without a bill: (tube_assembly_id, quote_rows, candidates, supported, repaired_id).

    A candidate is supported if a line of the same quote carries it. The one supported candidate is taken; if none is supported,
    the only candidate; an id that stays ambiguous, or that nothing is near to, has a NULL ``repaired_id``.
    """
    known = bills.select(F.col("tube_assembly_id").alias("id")).distinct()
    counts = quotes.groupBy(F.col("tube_assembly_id").alias("id")).agg(F.count(F.lit(1)).alias("quote_rows"))
    faulty = counts.join(known, "id", "left_anti")
    pairs = near_ids(faulty.select("id"), known)

    lines = quotes.select(F.col("tube_assembly_id").alias("id"), *QUOTE_LINES).dropna().distinct()
    beside = pairs.join(lines, "id").join(lines.withColumnRenamed("id", "candidate"), ["candidate", *QUOTE_LINES], "left_semi")
    marked = pairs.join(beside.select("id", "candidate").distinct().withColumn("beside", F.lit(True)), ["id", "candidate"], "left")
    found = marked.groupBy("id").agg(
        F.count(F.lit(1)).alias("candidates"), F.count("beside").alias("supported"),
        F.min("candidate").alias("only"), F.min(F.when(F.col("beside"), F.col("candidate"))).alias("only_supported"),
    )
    repaired = F.when(F.col("supported") == 1, F.col("only_supported")).when((F.col("supported") == 0) & (F.col("candidates") == 1), F.col("only"))
    out = faulty.join(found, "id", "left").na.fill(0, ["candidates", "supported"])
    return out.select(F.col("id").alias("tube_assembly_id"), "quote_rows", "candidates", "supported", repaired.alias("repaired_id"))


def repair_assembly_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely assemblies of all quoted ids without a bill."""
    return repair_ids(read_quotes(spark, data_dir), read_bills(spark, data_dir))


REPAIR_ASSEMBLY_IDS_SQL = """
WITH known AS (SELECT DISTINCT tube_assembly_id AS c, translate(tube_assembly_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fc FROM bill_of_materials),
faulty AS (SELECT tube_assembly_id AS id, translate(tube_assembly_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fi, count(*) AS quote_rows
  FROM price_quote WHERE tube_assembly_id NOT IN (SELECT c FROM known) GROUP BY ALL),
near AS (SELECT id, c, levenshtein(fi, fc) AS away FROM faulty JOIN known ON abs(length(fi) - length(fc)) <= 1
  WHERE levenshtein(fi, fc) <= 1 QUALIFY away = min(away) OVER (PARTITION BY id)),
marked AS (SELECT id, c, EXISTS (SELECT 1 FROM price_quote a JOIN price_quote b USING (src_file, supplier, quote_date)
  WHERE a.tube_assembly_id = near.id AND b.tube_assembly_id = near.c) AS beside FROM near)
SELECT id AS tube_assembly_id, any_value(quote_rows) AS quote_rows, count(c) AS candidates, count(*) FILTER (WHERE beside) AS supported,
  CASE WHEN count(*) FILTER (WHERE beside) = 1 THEN min(c) FILTER (WHERE beside)
       WHEN count(*) FILTER (WHERE beside) = 0 AND count(c) = 1 THEN min(c) END AS repaired_id
FROM faulty LEFT JOIN marked USING (id) GROUP BY id
"""
