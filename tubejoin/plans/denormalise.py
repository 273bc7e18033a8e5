"""The denormalising jobs: quotes enriched with their bill of materials and
the attributes of the bill's components.

Every quote row yields exactly one output row. Each assembly gets one whole
bill row and each component one whole attribute row: from the landed tables
the current row (latest landing, then file, then line), from plain files the
first row in file order. Values stay text exactly as stored.

Plan shape: the bill and the component table are each reduced to one row per
key by a window whose limit Spark applies before the shuffle; the component
reduction is computed once and reused for every slot looked up. Joins are chosen by
adaptive execution from measured sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.operators.joins import left_join_first
from tubejoin.operators.keyed import LANDING_ORDER, first_per_key, in_parts, latest_per_key
from tubejoin.operators.parse import filter_by_key, parse_positional
from tubejoin.plans.common import slot_lookup
from tubejoin.schemas import (
    BILL_FIELDS,
    BILL_SLOT_FIELDS,
    COMPONENT_ATTRIBUTES,
    COMPONENT_FIELDS,
    QUOTE_FIELDS,
    SLOTS,
    slot_attributes,
    slot_key,
)
from tubejoin.sinks.files import write_json_records, write_manifest, write_text_records
from tubejoin.session import fresh_dir
from tubejoin.sources.landed import data_lines, read_text_lines
from tubejoin.sources.tables import read_bills, read_components, read_quotes

# Order of a landed text file's lines.
FILE_ORDER = ("src_file", "file_offset", "line_pos")


def current_bills(bills: DataFrame, order=LANDING_ORDER) -> DataFrame:
    """One bill row per assembly: the current one."""
    return latest_per_key(in_parts(bills, "tube_assembly_id"), "tube_assembly_id", order, BILL_SLOT_FIELDS)


def current_components(components: DataFrame, order=LANDING_ORDER) -> DataFrame:
    """One attribute row per component: the current one."""
    return latest_per_key(in_parts(components, "component_id"), "component_id", order, COMPONENT_ATTRIBUTES)


def enrich(quotes: DataFrame, bill_one: DataFrame, comp_one: DataFrame | None, slots=(1,)) -> DataFrame:
    """Attach to ``quotes`` the bill of ``bill_one`` and, for each of ``slots``,
    the attributes of ``comp_one``; both lookups must have one row per key.

    Component attributes depend only on the bill, so they are attached to the
    one-row-per-assembly bill first; the quotes, the large side, are then
    joined once to the enriched bill. More than two slots are looked up together.
    """
    if len(slots) > 2:
        found = components_by_slot(bill_one, comp_one, slots)
        bill_one = left_join_first(bill_one, found, on="tube_assembly_id", attach=["_found"], right_unique=True)
        # The added text makes Spark shuffle bills again, so that it can split the quotes of a common assembly.
        bill_one = bill_one.withColumn("tube_assembly_id", F.concat("tube_assembly_id", F.lit("")))
        joined = left_join_first(quotes, bill_one, on="tube_assembly_id", attach=[*BILL_SLOT_FIELDS, "_found"], right_unique=True)
        attributes = [F.col("_found")[n][a].alias(c) for n in slots for a, c in zip(COMPONENT_ATTRIBUTES, slot_attributes(n))]
        return joined.select(*[c for c in joined.columns if c != "_found"], *attributes)
    attach = list(BILL_SLOT_FIELDS)
    for n in slots:
        bill_one = left_join_first(
            bill_one, slot_lookup(comp_one, n), on=slot_key(n), attach=slot_attributes(n), right_unique=True
        )
        attach += slot_attributes(n)
    return left_join_first(quotes, bill_one, on="tube_assembly_id", attach=attach, right_unique=True)


def components_by_slot(bill_one: DataFrame, comp_one: DataFrame, slots) -> DataFrame:
    """For each assembly of ``bill_one`` a map ``_found`` from slot to the attributes of its component.

    Only ids travel to the components and only found attributes travel back, once for all slots; a join for each slot
    would move the whole bill with all attributes found so far.
    """
    ids = F.array(*[F.struct(F.lit(n).alias("slot"), F.col(slot_key(n)).alias("component_id")) for n in slots])
    listed = bill_one.select("tube_assembly_id", F.inline(ids)).where("component_id IS NOT NULL")
    # The added text makes Spark shuffle both sides, so that it can split the rows of a common component.
    one = comp_one.select(F.concat("component_id", F.lit("")).alias("_id"), F.struct(*COMPONENT_ATTRIBUTES).alias("attributes"))
    entries = listed.join(one, F.col("component_id") == F.col("_id")).groupBy("tube_assembly_id").agg(F.collect_list(F.struct("slot", "attributes")).alias("e"))
    # The added text serves the quotes of a common assembly in the same way.
    return entries.select(F.concat("tube_assembly_id", F.lit("")).alias("tube_assembly_id"), F.map_from_entries("e").alias("_found"))


def output_columns(slots=(1,), extra=()) -> list[str]:
    cols = list(QUOTE_FIELDS) + list(BILL_SLOT_FIELDS)
    for n in slots:
        cols += slot_attributes(n)
    return cols + list(extra)


def denormalise_tables(quotes, bills, components, slots=(1,), keep=()) -> DataFrame:
    """Quotes with current bill and current slot components, from landed tables."""
    comp_one = current_components(components) if slots else None
    out = enrich(quotes, current_bills(bills), comp_one, slots)
    return out.select(*output_columns(slots, keep))


def _tables(spark, data_dir):
    return (
        read_quotes(spark, data_dir, lineage=False),
        read_bills(spark, data_dir),
        read_components(spark, data_dir),
    )


def denormalise_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship result: each quote with its bill and its slot-1 component (38 text columns)."""
    q, b, c = _tables(spark, data_dir)
    return denormalise_tables(q, b, c, slots=(1,))


def denormalise_quotes_two_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote with its bill and its slot-1 and slot-2 components (52 columns)."""
    q, b, c = _tables(spark, data_dir)
    return denormalise_tables(q, b, c, slots=(1, 2))


def denormalise_all_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote with its bill and the attributes of all eight slots (136 columns)."""
    q, b, c = _tables(spark, data_dir)
    return denormalise_tables(q, b, c, slots=SLOTS)


def denormalise_one_assembly(spark: SparkSession, data_dir: str, assembly_id: str = "TA-00000417") -> DataFrame:
    """The flagship join narrowed to one assembly: quotes and bills filtered by
    exact id before the join, components not filtered."""
    q, b, c = _tables(spark, data_dir)
    q = filter_by_key(q, "tube_assembly_id", assembly_id)
    b = filter_by_key(b, "tube_assembly_id", assembly_id)
    return denormalise_tables(q, b, c, slots=(1,))


def join_price_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first join alone: each quote with one bill of its assembly (24 columns)."""
    q, b, _ = _tables(spark, data_dir)
    return denormalise_tables(q, b, None, slots=())


def quotes_view_as_of(spark: SparkSession, data_dir: str, as_of: str = "2015-01-01 00:00:00") -> DataFrame:
    """The current-quotes view as it stood at ``as_of`` (UTC): only rows landed
    at or before it count, for quotes and for the current bill and component."""
    moment = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    cutoff = F.timestamp_micros(F.lit((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))
    q = read_quotes(spark, data_dir).where(F.col("received_at") <= cutoff).select(*QUOTE_FIELDS)
    b = read_bills(spark, data_dir).where(F.col("received_at") <= cutoff)
    c = read_components(spark, data_dir).where(F.col("received_at") <= cutoff)
    return denormalise_tables(q, b, c, slots=(1,))


def left_join_first_bills_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The never-multiplying left join shown on bills and components: each
    bill row with the attributes of one component row matching slot 1."""
    bills = read_bills(spark, data_dir, lineage=False)
    comps = read_components(spark, data_dir)
    out = left_join_first(
        bills,
        comps,
        on="component_id_1",
        right_on="component_id",
        attach=COMPONENT_ATTRIBUTES,
        order_by=("received_at", "src_file", "src_line"),
        latest=True,
    )
    return out.select(*BILL_FIELDS, *COMPONENT_ATTRIBUTES)


# ---- the job over plain text files -------------------------------------------------


def parse_landed(spark: SparkSession, path, names) -> DataFrame:
    """Text files as records bound by position, headers dropped; short lines fail."""
    lines = read_text_lines(spark, path)
    return parse_positional(lines, names, keep=FILE_ORDER, fail_short=True)


def denormalise_files(
    spark: SparkSession,
    quote_path,
    bill_path,
    component_path,
    slots=(1,),
    on_unmatched: str = "keep",
) -> DataFrame:
    """The flagship join over plain CSV text files (header line first, fields
    split on every comma). The first row of a key in file order is attached."""
    quotes = parse_landed(spark, quote_path, QUOTE_FIELDS)
    bills = parse_landed(spark, bill_path, BILL_FIELDS)
    comps = parse_landed(spark, component_path, COMPONENT_FIELDS)
    bill_one = first_per_key(in_parts(bills, "tube_assembly_id"), "tube_assembly_id", FILE_ORDER, BILL_SLOT_FIELDS)
    comp_one = first_per_key(in_parts(comps, "component_id"), "component_id", FILE_ORDER, COMPONENT_ATTRIBUTES)
    attach = list(BILL_SLOT_FIELDS)
    for n in slots:
        bill_one = left_join_first(
            bill_one, slot_lookup(comp_one, n), on=slot_key(n), attach=slot_attributes(n), right_unique=True
        )
        attach += slot_attributes(n)
    out = left_join_first(
        quotes.select(*QUOTE_FIELDS), bill_one, on="tube_assembly_id", attach=attach,
        right_unique=True, on_unmatched=on_unmatched,
    )
    return out.select(*output_columns(slots))


def run_denormalise_job(
    spark: SparkSession,
    quote_path,
    bill_path,
    component_path,
    output_dir: str,
    slots=(1,),
) -> dict:
    """Run the flagship job end to end: read the three CSV inputs, join, and
    write the records as dictionary-style text, as JSON lines, and a manifest
    naming the text files. The joined records are checkpointed once into the
    output folder (as the JSON sink) and the text sink reads them back, so the
    join runs once. Returns the output locations."""
    records = denormalise_files(spark, quote_path, bill_path, component_path, slots)
    json_dir = f"{output_dir}/json"
    text_dir = f"{output_dir}/text"
    manifest = f"{output_dir}/records.json"
    write_json_records(records, json_dir)
    written = spark.read.schema(records.schema).json(json_dir).select(*records.columns)
    write_text_records(written, text_dir)
    write_manifest(spark, text_dir, manifest)
    return {"json": json_dir, "text": text_dir, "manifest": manifest}


__all__ = [
    "DENORMALISE_QUOTES_SQL",
    "COMPONENT_FIELDS",
    "current_bills",
    "current_components",
    "denormalise_all_slots",
    "denormalise_files",
    "denormalise_one_assembly",
    "denormalise_quotes",
    "denormalise_quotes_two_slots",
    "denormalise_tables",
    "enrich",
    "join_price_bill",
    "left_join_first_bills_components",
    "quotes_view_as_of",
    "run_denormalise_job",
]


# ---- reference SQL (DuckDB) stating the same results over the landed tables ----------

_CURRENT = "QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY received_at DESC, src_file DESC, src_line DESC) = 1"
_BILL_CTE = (
    "bill AS (SELECT * FROM bill_of_materials{where} WHERE tube_assembly_id IS NOT NULL "
    + _CURRENT.format(k="tube_assembly_id") + ")"
)
_COMP_CTE = "comp AS (SELECT * FROM comp_boss WHERE component_id IS NOT NULL " + _CURRENT.format(k="component_id") + ")"


def _slot_select(n: int, alias: str) -> str:
    return ", ".join(f"{alias}.{a} AS comp{n}_{a}" for a in COMPONENT_ATTRIBUTES)


_QUOTE_SELECT = ", ".join(f"q.{c}" for c in QUOTE_FIELDS)
_BILL_SELECT = ", ".join(f"b.{c}" for c in BILL_SLOT_FIELDS)

JOIN_PRICE_BILL_SQL = (
    f"WITH {_BILL_CTE.format(where='')} "
    f"SELECT {_QUOTE_SELECT}, {_BILL_SELECT} FROM price_quote q "
    "LEFT JOIN bill b ON b.tube_assembly_id = q.tube_assembly_id"
)

DENORMALISE_QUOTES_SQL = (
    f"WITH {_BILL_CTE.format(where='')}, {_COMP_CTE} "
    f"SELECT {_QUOTE_SELECT}, {_BILL_SELECT}, {_slot_select(1, 'c1')} FROM price_quote q "
    "LEFT JOIN bill b ON b.tube_assembly_id = q.tube_assembly_id "
    "LEFT JOIN comp c1 ON c1.component_id = b.component_id_1"
)

DENORMALISE_QUOTES_TWO_SLOTS_SQL = (
    f"WITH {_BILL_CTE.format(where='')}, {_COMP_CTE} "
    f"SELECT {_QUOTE_SELECT}, {_BILL_SELECT}, {_slot_select(1, 'c1')}, {_slot_select(2, 'c2')} "
    "FROM price_quote q "
    "LEFT JOIN bill b ON b.tube_assembly_id = q.tube_assembly_id "
    "LEFT JOIN comp c1 ON c1.component_id = b.component_id_1 "
    "LEFT JOIN comp c2 ON c2.component_id = b.component_id_2"
)

DENORMALISE_ALL_SLOTS_SQL = (
    f"WITH {_BILL_CTE.format(where='')}, {_COMP_CTE} "
    f"SELECT {_QUOTE_SELECT}, {_BILL_SELECT}, "
    + ", ".join(_slot_select(n, f"c{n}") for n in SLOTS)
    + " FROM price_quote q LEFT JOIN bill b ON b.tube_assembly_id = q.tube_assembly_id "
    + " ".join(f"LEFT JOIN comp c{n} ON c{n}.component_id = b.component_id_{n}" for n in SLOTS)
)

DENORMALISE_ONE_ASSEMBLY_SQL = (
    f"WITH {_BILL_CTE.format(where='')}, {_COMP_CTE} "
    f"SELECT {_QUOTE_SELECT}, {_BILL_SELECT}, {_slot_select(1, 'c1')} FROM price_quote q "
    "LEFT JOIN bill b ON b.tube_assembly_id = q.tube_assembly_id "
    "LEFT JOIN comp c1 ON c1.component_id = b.component_id_1 "
    "WHERE q.tube_assembly_id = 'TA-00000417'"
)

QUOTES_VIEW_AS_OF_SQL = (
    "WITH bill AS (SELECT * FROM bill_of_materials WHERE tube_assembly_id IS NOT NULL "
    "AND received_at <= TIMESTAMPTZ '2015-01-01 00:00:00+00' "
    + _CURRENT.format(k="tube_assembly_id") + "), "
    "comp AS (SELECT * FROM comp_boss WHERE component_id IS NOT NULL "
    "AND received_at <= TIMESTAMPTZ '2015-01-01 00:00:00+00' "
    + _CURRENT.format(k="component_id") + ") "
    f"SELECT {_QUOTE_SELECT}, {_BILL_SELECT}, {_slot_select(1, 'c1')} FROM price_quote q "
    "LEFT JOIN bill b ON b.tube_assembly_id = q.tube_assembly_id "
    "LEFT JOIN comp c1 ON c1.component_id = b.component_id_1 "
    "WHERE q.received_at <= TIMESTAMPTZ '2015-01-01 00:00:00+00'"
)

LEFT_JOIN_FIRST_SQL = (
    f"WITH {_COMP_CTE} SELECT "
    + ", ".join(f"l.{c}" for c in BILL_FIELDS)
    + ", "
    + ", ".join(f"c.{a}" for a in COMPONENT_ATTRIBUTES)
    + " FROM bill_of_materials l LEFT JOIN comp c ON c.component_id = l.component_id_1"
)


def denormalise_landed_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Quotes of landed CSV lines with their bill and its first component, written to ``output_dir``.

    ``lines`` (src_file, line_no, feed, line) hold the files of all three feeds. Fields bind by position after a
    split on every comma; lines with too few are left out of the join and written to ``short_lines``. Of several
    lines of a key the first in file order counts. Records are written as text, as JSON lines and named in a
    manifest; the result has their columns after src_file and line_no.
    """
    spark = lines.sparkSession
    order = ("src_file", "line_no")

    def parsed(feed: str, names) -> DataFrame:
        fields = parse_positional(data_lines(lines, feed), names, keep=order)
        return fields.withColumn("feed", F.lit(feed)).withColumn("short", F.col("field_count") < len(names))

    feeds = {"price_quote": QUOTE_FIELDS, "bill_of_materials": BILL_FIELDS, "comp_boss": COMPONENT_FIELDS}
    tables = {feed: parsed(feed, names) for feed, names in feeds.items()}
    quotes, bills, comps = (t.where("not short") for t in tables.values())
    bill_one = first_per_key(in_parts(bills, "tube_assembly_id"), "tube_assembly_id", order, BILL_SLOT_FIELDS)
    comp_one = first_per_key(in_parts(comps, "component_id"), "component_id", order, COMPONENT_ATTRIBUTES)
    records = enrich(quotes.select(*order, *QUOTE_FIELDS), bill_one, comp_one, (1,)).select(*order, *output_columns((1,)))
    records.write.parquet(f"{output_dir}/records")
    written = spark.read.schema(records.schema).parquet(f"{output_dir}/records")
    write_json_records(written.drop(*order), f"{output_dir}/json")
    write_text_records(written.drop(*order), f"{output_dir}/text")
    write_manifest(spark, f"{output_dir}/text", f"{output_dir}/records.json")
    short = [t.where("short").select(*order, "feed", "field_count") for t in tables.values()]
    short[0].unionByName(short[1]).unionByName(short[2]).write.parquet(f"{output_dir}/short_lines")
    return written


def denormalise_landed_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole file job over one delivery of landed CSV files."""
    lines = spark.read.parquet(f"{data_dir}/delivery_lines.parquet")
    return denormalise_landed_lines(lines, output_dir or fresh_dir(spark, "denormalised_delivery"))
