"""Reports over bills of materials and component attributes.

A bill line is a distinct (src_file, src_line); rows equal in those are copies
of one line read twice, so line-level reports drop duplicates on that pair
(a shuffle on the line identity, which has no hot key). A slot is used when
its component id is neither NULL nor the ``NA`` placeholder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.functions.casts import DIGITS_PATTERN, to_measure
from tubejoin.operators.keyed import latest_per_key
from tubejoin.operators.slots import (
    bill_slots_long as slots_long,
)
from tubejoin.operators.slots import has_slot_gap, used_component_set, used_slot_count
from tubejoin.operators.validate import missing_columns
from tubejoin.plans.denormalise import current_bills, current_components
from tubejoin.plans.sqltext import sql_current, sql_distinct_lines, sql_measure
from tubejoin.schemas import BILL_FIELDS, BILL_SLOT_FIELDS, COMPONENT_ATTRIBUTES, SLOTS
from tubejoin.sources.tables import read_bills, read_components

LINE = ["src_file", "src_line"]


def distinct_bill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bills(spark, data_dir).dropDuplicates(LINE)


def bill_slots_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct bill line and used slot."""
    return slots_long(distinct_bill_lines(spark, data_dir), ["tube_assembly_id", "src_file", "src_line"])


_SLOTS_SQL = " UNION ALL ".join(
    f"SELECT tube_assembly_id, src_file, src_line, {n} AS slot, component_id_{n} AS component_id, "
    f"quantity_{n} AS quantity FROM {sql_distinct_lines('bill_of_materials')} "
    f"WHERE component_id_{n} IS NOT NULL AND component_id_{n} <> 'NA'"
    for n in SLOTS
)
BILL_SLOTS_LONG_SQL = _SLOTS_SQL


def component_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component id in a used slot: slot uses, distinct assemblies, and
    whether the component table lists it."""
    used = bill_slots_long(spark, data_dir)
    usage = used.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("slot_uses"),
        F.countDistinct("tube_assembly_id").alias("assemblies"),
    )
    known = (
        read_components(spark, data_dir, lineage=False)
        .select("component_id")
        .distinct()
        .withColumn("in_catalog", F.lit(True))
    )
    return usage.join(known, "component_id", "left").select(
        "component_id", "slot_uses", "assemblies", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")
    )


COMPONENT_USAGE_SQL = f"""
SELECT u.component_id, count(*) AS slot_uses, count(DISTINCT u.tube_assembly_id) AS assemblies,
       u.component_id IN (SELECT component_id FROM comp_boss WHERE component_id IS NOT NULL) AS in_catalog
FROM ({_SLOTS_SQL}) u GROUP BY u.component_id
"""


def slot_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number of used slots: distinct bill lines, and those with a gap."""
    lines = distinct_bill_lines(spark, data_dir)
    return (
        lines.select(used_slot_count().alias("filled_slots"), has_slot_gap().alias("gap"))
        .groupBy("filled_slots")
        .agg(F.count(F.lit(1)).alias("bill_lines"), F.count_if("gap").alias("with_gap"))
    )


def _sql_used(n: int) -> str:
    return f"(component_id_{n} IS NOT NULL AND component_id_{n} <> 'NA')"


SLOT_FILL_PROFILE_SQL = f"""
SELECT filled_slots, count(*) AS bill_lines, count(*) FILTER (WHERE gap) AS with_gap FROM (
  SELECT ({' + '.join(f'{_sql_used(n)}::INT' for n in SLOTS)})::INT AS filled_slots,
         ({' OR '.join(f'({_sql_used(n)} AND NOT ({" AND ".join(_sql_used(m) for m in range(1, n))}))' for n in SLOTS[1:])}) AS gap
  FROM {sql_distinct_lines('bill_of_materials')}) GROUP BY filled_slots
"""


def assembly_components_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every used slot of every distinct bill line with its component's
    current attributes, and whether the component is known."""
    used = bill_slots_long(spark, data_dir)
    comp = current_components(read_components(spark, data_dir)).withColumn("matched", F.lit(True))
    return used.join(comp, "component_id", "left").select(
        "tube_assembly_id", "src_file", "src_line", "slot", "component_id", "quantity",
        F.coalesce("matched", F.lit(False)).alias("matched"), *COMPONENT_ATTRIBUTES,
    )


ASSEMBLY_COMPONENTS_LONG_SQL = f"""
SELECT u.tube_assembly_id, u.src_file, u.src_line, u.slot, u.component_id, u.quantity,
       c.component_id IS NOT NULL AS matched, {', '.join(f'c.{a}' for a in COMPONENT_ATTRIBUTES)}
FROM ({_SLOTS_SQL}) u LEFT JOIN {sql_current('comp_boss', 'component_id')} c ON c.component_id = u.component_id
"""


def assembly_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assembly: used slots of its current bill, slots whose quantity and
    current component weight are plain numbers, and the summed weight."""
    bill = current_bills(read_bills(spark, data_dir))
    slots = F.array(
        *[
            F.struct(
                F.lit(n).alias("slot"),
                F.col(f"component_id_{n}").alias("component_id"),
                F.col(f"quantity_{n}").alias("quantity"),
            )
            for n in SLOTS
        ]
    )
    long = bill.select("tube_assembly_id", F.inline(slots)).where(
        F.col("component_id").isNotNull() & (F.col("component_id") != "NA")
    )
    weights = current_components(read_components(spark, data_dir)).select(
        "component_id", to_measure("weight").alias("w")
    )
    joined = long.join(weights, "component_id", "left").withColumn(
        "weighed", F.col("quantity").rlike(DIGITS_PATTERN) & F.col("w").isNotNull()
    )
    per = joined.groupBy("tube_assembly_id").agg(
        F.count(F.lit(1)).cast("int").alias("slots_used"),
        F.count_if(F.coalesce("weighed", F.lit(False))).cast("int").alias("slots_weighed"),
        F.sum(F.when(F.col("weighed"), F.col("quantity").cast("double") * F.col("w"))).alias("weight_kg"),
    )
    return bill.select("tube_assembly_id").join(per, "tube_assembly_id", "left").select(
        "tube_assembly_id",
        F.coalesce("slots_used", F.lit(0)).alias("slots_used"),
        F.coalesce("slots_weighed", F.lit(0)).alias("slots_weighed"),
        "weight_kg",
    )


ASSEMBLY_WEIGHT_SQL = f"""
WITH bill AS {sql_current('bill_of_materials', 'tube_assembly_id')},
comp AS (SELECT component_id, {sql_measure('weight')} AS w FROM {sql_current('comp_boss', 'component_id')}),
long AS ({' UNION ALL '.join(f"SELECT tube_assembly_id, component_id_{n} AS cid, quantity_{n} AS q FROM bill WHERE {_sql_used(n)}" for n in SLOTS)}),
j AS (SELECT l.tube_assembly_id, l.q, c.w,
             (regexp_full_match(l.q, '[0-9]+') AND c.w IS NOT NULL) AS weighed
      FROM long l LEFT JOIN comp c ON c.component_id = l.cid)
SELECT b.tube_assembly_id, COALESCE(count(j.tube_assembly_id), 0)::INT AS slots_used,
       COALESCE(count(*) FILTER (WHERE j.weighed), 0)::INT AS slots_weighed,
       sum(CASE WHEN j.weighed THEN CAST(j.q AS DOUBLE) * j.w END) AS weight_kg
FROM bill b LEFT JOIN j ON j.tube_assembly_id = b.tube_assembly_id GROUP BY b.tube_assembly_id
"""


def typed_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per component from its current row: placeholders and
    empty text become NULL, measurements doubles, Yes/No flags booleans."""
    comp = current_components(read_components(spark, data_dir))
    text = ("component_type_id", "type", "connection_type_id", "outside_shape", "base_type")
    flags = ("groove", "unique_feature", "orientation")
    cols = [F.col("component_id")]
    for a in COMPONENT_ATTRIBUTES:
        c = F.col(a)
        if a in text:
            cols.append(F.when((c != "NA") & (c != ""), c).alias(a))
        elif a in flags:
            cols.append(F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False)).alias(a))
        else:
            cols.append(to_measure(c).alias(a))
    return comp.select(*cols)


def _sql_typed_component(a: str) -> str:
    if a in ("component_type_id", "type", "connection_type_id", "outside_shape", "base_type"):
        return f"CASE WHEN {a} <> 'NA' AND {a} <> '' THEN {a} END AS {a}"
    if a in ("groove", "unique_feature", "orientation"):
        return f"CASE WHEN {a} = 'Yes' THEN true WHEN {a} = 'No' THEN false END AS {a}"
    return f"{sql_measure(a)} AS {a}"


TYPED_COMPONENTS_SQL = (
    "SELECT component_id, "
    + ", ".join(_sql_typed_component(a) for a in COMPONENT_ATTRIBUTES)
    + f" FROM {sql_current('comp_boss', 'component_id')}"
)


def assembly_component_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of assemblies whose current bills use the same component set."""
    bill = current_bills(read_bills(spark, data_dir))
    return (
        bill.select("tube_assembly_id", used_component_set().alias("components"))
        .groupBy("components")
        .agg(F.count(F.lit(1)).alias("assemblies"), F.min("tube_assembly_id").alias("first_assembly"))
    )


_SET_SQL = (
    "list_sort(list_distinct(list_filter(["
    + ", ".join(f"CASE WHEN {_sql_used(n)} THEN component_id_{n} END" for n in SLOTS)
    + "], lambda x: x IS NOT NULL)))"
)

ASSEMBLY_COMPONENT_SETS_SQL = f"""
SELECT components, count(*) AS assemblies, min(tube_assembly_id) AS first_assembly
FROM (SELECT tube_assembly_id, {_SET_SQL} AS components FROM {sql_current('bill_of_materials', 'tube_assembly_id')})
GROUP BY components
"""


def duplicate_bill_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemblies with two or more distinct bill lines: lines, distinct slot
    contents (NULL equal to NULL) and the latest landing."""
    lines = distinct_bill_lines(spark, data_dir)
    return (
        lines.groupBy("tube_assembly_id")
        .agg(
            F.count(F.lit(1)).alias("bill_lines"),
            F.countDistinct(F.struct(*BILL_SLOT_FIELDS)).alias("distinct_contents"),
            F.max("received_at").alias("latest_received_at"),
        )
        .where(F.col("bill_lines") >= 2)
    )


DUPLICATE_BILL_KEYS_SQL = f"""
SELECT tube_assembly_id, count(*) AS bill_lines,
       count(DISTINCT ({', '.join(BILL_SLOT_FIELDS)})) AS distinct_contents, max(received_at) AS latest_received_at
FROM {sql_distinct_lines('bill_of_materials')} GROUP BY tube_assembly_id HAVING count(*) >= 2
"""


def duplicate_component_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components listed on two or more distinct lines, with the number of
    distinct attribute tuples (NULL equal to NULL, empty distinct from NULL)."""
    lines = read_components(spark, data_dir).dropDuplicates(LINE)
    return (
        lines.groupBy("component_id")
        .agg(
            F.count(F.lit(1)).alias("component_lines"),
            F.countDistinct(F.struct(*COMPONENT_ATTRIBUTES)).alias("distinct_contents"),
        )
        .where(F.col("component_lines") >= 2)
    )


DUPLICATE_COMPONENT_KEYS_SQL = f"""
SELECT component_id, count(*) AS component_lines,
       count(DISTINCT ({', '.join(COMPONENT_ATTRIBUTES)})) AS distinct_contents
FROM {sql_distinct_lines('comp_boss')} GROUP BY component_id HAVING count(*) >= 2
"""


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bill lines with a required column NULL or empty, naming them in
    table order ('NA' and spaces count as present)."""
    lines = distinct_bill_lines(spark, data_dir)
    return (
        lines.select("src_file", "src_line", "tube_assembly_id", missing_columns(BILL_FIELDS).alias("missing_columns"))
        .where(F.size("missing_columns") > 0)
    )


CHECK_REQUIRED_SQL = (
    "SELECT src_file, src_line, tube_assembly_id, missing_columns FROM (SELECT src_file, src_line, tube_assembly_id, "
    "list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL OR {c} = '' THEN '{c}' END" for c in BILL_FIELDS)
    + f"], lambda x: x IS NOT NULL) AS missing_columns FROM {sql_distinct_lines('bill_of_materials')}) "
    "WHERE len(missing_columns) > 0"
)


def upsert_frame(df: DataFrame, key: str, values) -> DataFrame:
    """The merge result of landed rows: per key, the values of its current row
    and that row's landing time."""
    return latest_per_key(df, key, columns=list(values) + ["received_at"])


UPSERT_BILL_OF_MATERIALS_SQL = (
    f"SELECT tube_assembly_id, {', '.join(BILL_SLOT_FIELDS)}, received_at "
    f"FROM {sql_current('bill_of_materials', 'tube_assembly_id')}"
)

UPSERT_COMP_BOSS_SQL = (
    f"SELECT component_id, {', '.join(COMPONENT_ATTRIBUTES)}, received_at "
    f"FROM {sql_current('comp_boss', 'component_id')}"
)
