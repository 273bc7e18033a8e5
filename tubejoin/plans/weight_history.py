"""Weights of assemblies over time, as their bills change and their components are listed anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubejoin.functions.casts import DIGITS_PATTERN, to_measure
from tubejoin.operators.changes import value_periods
from tubejoin.plans.sqltext import sql_measure
from tubejoin.schemas import BILL_SLOT_FIELDS, SLOTS
from tubejoin.sources.tables import read_bills, read_components


def weight_history(bills: DataFrame, components: DataFrame) -> DataFrame:
    """One row per assembly and period with the same bill and the same weights of its components.

    Each used slot meets only the weights that its component had while the bill was in force.
    """
    weights = value_periods(components, "component_id", F.col("weight"))
    weights = weights.select("component_id", F.col("valid_from").alias("since"), F.col("valid_to").alias("until"), F.col("value").alias("weight"))
    versions = value_periods(bills, "tube_assembly_id", F.struct(*BILL_SLOT_FIELDS))
    slots = F.array(*[F.struct(F.lit(n).alias("slot"), F.col(f"value.component_id_{n}").alias("component_id"), F.col(f"value.quantity_{n}").alias("quantity")) for n in SLOTS])
    used = F.filter(slots, lambda s: s["component_id"].isNotNull() & (s["component_id"] != "NA"))
    versions = versions.select("tube_assembly_id", "valid_from", "valid_to", F.size(used).alias("slots_used"), used.alias("used"))

    meets = (F.col("valid_to").isNull() | (F.col("since") < F.col("valid_to"))) & (F.col("until").isNull() | (F.col("until") > F.col("valid_from")))
    listed = versions.select("*", F.inline("used")).join(weights, "component_id").where(meets)
    kg = F.when(F.col("quantity").rlike(DIGITS_PATTERN), F.col("quantity").cast("double") * to_measure("weight"))
    version = ["tube_assembly_id", "valid_from", "valid_to", "slots_used"]
    events = listed.select(*version, F.greatest("valid_from", "since").alias("at"), "slot", F.struct(kg.alias("kg")).alias("new"))
    events = events.unionByName(versions.select(*version, F.col("valid_from").alias("at")), allowMissingColumns=True)

    # One row per moment with the slots that change then; the others keep what they had.
    moments = events.groupBy(*version, "at").agg(*[F.max(F.when(F.col("slot") == n, F.col("new"))).alias(f"s{n}") for n in SLOTS])
    in_version = Window.partitionBy("tube_assembly_id", "valid_from").orderBy("at")
    kept = [F.last(f"s{n}", ignorenulls=True).over(in_version)["kg"] for n in SLOTS]
    periods = moments.select(*version, "at", F.lead("at").over(in_version).alias("next"), F.filter(F.array(*kept), lambda x: x.isNotNull()).alias("kgs"))
    return periods.select(
        "tube_assembly_id",
        F.col("at").alias("valid_from"),
        F.coalesce("next", "valid_to").alias("valid_to"),
        "slots_used",
        F.size("kgs").alias("slots_weighed"),
        F.when(F.size("kgs") > 0, F.aggregate("kgs", F.lit(0.0), lambda total, x: total + x)).alias("weight_kg"),
    )


def assembly_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every assembly over time; its last period gives its current weight."""
    return weight_history(read_bills(spark, data_dir), read_components(spark, data_dir))


# Works out every assembly's state whenever its bill or any of its components landed, then joins equal neighbours.
ASSEMBLY_WEIGHT_HISTORY_SQL = f"""
WITH slots AS ({' UNION ALL '.join(f"SELECT tube_assembly_id, received_at, src_file, src_line, {n} AS slot, component_id_{n} AS cid, quantity_{n} AS q FROM bill_of_materials" for n in SLOTS)}),
moments AS (SELECT tube_assembly_id, received_at AS t FROM bill_of_materials
  UNION SELECT s.tube_assembly_id, c.received_at FROM slots s JOIN comp_boss c ON c.component_id = s.cid WHERE s.cid <> 'NA'),
latest AS (SELECT m.tube_assembly_id, m.t, arg_max({{'r': b.received_at, 'f': b.src_file, 'l': b.src_line}}, {{'r': b.received_at, 'f': b.src_file, 'l': b.src_line}}) AS o
  FROM moments m JOIN bill_of_materials b ON b.tube_assembly_id = m.tube_assembly_id AND b.received_at <= m.t GROUP BY ALL),
states AS (SELECT DISTINCT l.tube_assembly_id, l.t, s.slot, s.cid, s.q
  FROM latest l JOIN slots s ON s.tube_assembly_id = l.tube_assembly_id AND s.received_at = l.o.r AND s.src_file = l.o.f AND s.src_line = l.o.l),
weighed AS (SELECT s.tube_assembly_id, s.t, s.slot, s.cid, s.q, arg_max({{'w': c.weight}}, {{'r': c.received_at, 'f': c.src_file, 'l': c.src_line}}).w AS w
  FROM states s LEFT JOIN comp_boss c ON c.component_id = s.cid AND s.cid <> 'NA' AND c.received_at <= s.t GROUP BY ALL),
whole AS (SELECT tube_assembly_id, t, list({{'c': cid, 'q': q, 'w': w}} ORDER BY slot) AS state,
    count(*) FILTER (WHERE cid <> 'NA')::INT AS slots_used,
    count(*) FILTER (WHERE cid <> 'NA' AND regexp_full_match(q, '[0-9]+') AND {sql_measure('w')} IS NOT NULL)::INT AS slots_weighed,
    sum(CASE WHEN cid <> 'NA' AND regexp_full_match(q, '[0-9]+') THEN CAST(q AS DOUBLE) * {sql_measure('w')} END) AS weight_kg
  FROM weighed GROUP BY ALL),
changed AS (SELECT * FROM whole QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tube_assembly_id ORDER BY t))
SELECT tube_assembly_id, t AS valid_from, lead(t) OVER (PARTITION BY tube_assembly_id ORDER BY t) AS valid_to, slots_used, slots_weighed, weight_kg FROM changed
"""
