"""Publishing jobs: record sinks, typed tables, merged current tables,
bill history and a month-partitioned export.

Every table is replaced only after its new version is fully written (a
staging table or a fresh folder), so a failed run leaves the previous
version in place. Typed tables and their quarantines come from one pass: the
typed rows are written once, partitioned by whether they failed typing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubejoin.functions.casts import failing_columns, to_type_strict
from tubejoin.operators.observe import tap, tap_report
from tubejoin.operators.parse import conform_schema
from tubejoin.operators.tables import replace_table, swap_in
from tubejoin.operators.versions import complete_versions, read_version, write_version
from tubejoin.plans.bill_reports import upsert_frame
from tubejoin.plans.common import publish_database
from tubejoin.plans.denormalise import denormalise_quotes, denormalise_tables
from tubejoin.plans.quality import TYPED_QUOTE_FIELDS
from tubejoin.plans.sqltext import sql_any_unparsable, sql_date, sql_typed
from tubejoin.schemas import (
    BILL_SLOT_FIELDS,
    COMPONENT_ATTRIBUTES,
    QUOTE_FIELDS,
    price_bill_comp_schema,
    slot_attributes,
    typed_quote_schema,
)
from tubejoin.session import fresh_dir
from tubejoin.sinks.files import open_writers, read_manifest, write_json_records, write_manifest, write_text_records
from tubejoin.sources.tables import read_bills, read_components, read_quotes

# ---- record sinks ---------------------------------------------------------------------


def write_text_records_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flagship records as dictionary-style text lines to ``out_dir``
    and return the lines as written."""
    out_dir = out_dir or fresh_dir(spark, "text_records")
    write_text_records(denormalise_quotes(spark, data_dir), out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def write_json_records_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flagship records as JSON lines to ``out_dir`` (NULL fields
    left out) and return the lines as written."""
    out_dir = out_dir or fresh_dir(spark, "json_records")
    write_json_records(denormalise_quotes(spark, data_dir), out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def write_manifest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the text records, then a ``records.json`` file listing the record
    files, one path per line; return the listed paths."""
    out_dir = out_dir or fresh_dir(spark, "manifest")
    text_dir = f"{out_dir}/text"
    write_text_records(denormalise_quotes(spark, data_dir), text_dir)
    manifest = f"{out_dir}/records.json"
    write_manifest(spark, text_dir, manifest)
    return read_manifest(spark, manifest)


def _sql_dict_record(cols) -> str:
    def esc(c):
        return f"replace(replace({c}, '\\', '\\\\'), '''', '\\''')"

    parts = ", ".join(f"CASE WHEN {c} IS NOT NULL THEN '''{c}'': ''' || {esc(c)} || '''' END" for c in cols)
    return f"'{{' || concat_ws(', ', {parts}) || '}}'"


def _text_records_sql() -> str:
    from tubejoin.plans.denormalise import DENORMALISE_QUOTES_SQL, output_columns

    return f"SELECT {_sql_dict_record(output_columns((1,)))} AS line FROM ({DENORMALISE_QUOTES_SQL})"


WRITE_TEXT_RECORDS_SQL = _text_records_sql()


# ---- tap ------------------------------------------------------------------------------


def tap_quotes(spark: SparkSession, data_dir: str, label: str = "?????", sample_size: int = 5) -> DataFrame:
    """Pass price_quote through a tap on its way to a sink, then report the
    tap's labelled row count and sample. The data is read once."""
    passed, obs = tap(read_quotes(spark, data_dir), label, sample_size)
    passed.write.format("noop").mode("overwrite").save()
    report = tap_report(obs, label, sample_size)
    return spark.createDataFrame([report], "label string, row_count bigint, sample array<string>")


# ---- typed tables with quarantine -------------------------------------------------------


def _publish_typed(df: DataFrame, table: str, quarantine: str) -> dict:
    """Write typed rows once, split by ``errors``; publish the good ones as
    ``table`` and the failed ones as ``quarantine``, with the names of the failing
    columns, the quote fields as they came (raw_*) and their source file and line.

    The good rows land in a fresh folder that becomes the table's location
    only after the write succeeded; the previous table is then dropped.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, table.replace(".", "_"))
    obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
    flagged = df.withColumn("quarantined", F.size("errors") > 0).observe(
        obs, F.count_if(~F.col("quarantined")).alias("rows_written"), F.count_if("quarantined").alias("rows_quarantined")
    )
    with open_writers(spark, 2):
        flagged.write.mode("overwrite").partitionBy("quarantined").parquet(folder)
    good_cols = [c for c in df.columns if c not in ("errors", "src_file", "src_line") and not c.startswith("raw_")]
    for name, part, cols in ((table, "false", good_cols), (quarantine, "true", df.columns)):
        schema = df.select(*cols).schema
        staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
        spark.catalog.createTable(staging, path=f"{folder}/quarantined={part}", source="parquet", schema=schema)
        swap_in(spark, staging, name)
    return {"rows_written": int(obs.get["rows_written"]), "rows_quarantined": int(obs.get["rows_quarantined"])}


def _typed_joined(spark: SparkSession, data_dir: str, slots) -> DataFrame:
    """Quotes joined to their current bill (and slot components), the quote
    fields typed as declared and ``errors`` naming fields that failed typing."""
    lineage = ("src_file", "src_line")
    joined = denormalise_tables(read_quotes(spark, data_dir), read_bills(spark, data_dir), read_components(spark, data_dir), slots, lineage)
    typed = [to_type_strict(F.col(f.name), f.dataType).alias(f.name) for f in typed_quote_schema().fields]
    extra = [F.col(c) for c in BILL_SLOT_FIELDS] + [F.col(c) for n in slots for c in slot_attributes(n)]
    errors = failing_columns(TYPED_QUOTE_FIELDS)
    raw = [F.when(F.size(errors) > 0, F.col(c)).alias(f"raw_{c}") for c in QUOTE_FIELDS]
    out = joined.select(*typed, *extra, errors.alias("errors"), *raw, *lineage)
    declared = price_bill_comp_schema().fieldNames()
    return out.select(*declared, *[c for n in slots for c in slot_attributes(n)], "errors", *[f"raw_{c}" for c in QUOTE_FIELDS], *lineage)


def publish_price_bill_comp_table(
    spark: SparkSession, data_dir: str, database: str | None = None, wide: bool = False
) -> dict:
    """Publish quotes with their bill as the typed ``price_bill_comp`` table
    (declared 24 columns; with ``wide`` plus the slot-1 component attributes),
    untypable rows set aside in ``<table>_quarantine``. Returns the counts."""
    database = database or publish_database(spark)
    name = "price_bill_comp_wide" if wide else "price_bill_comp"
    df = _typed_joined(spark, data_dir, (1,) if wide else ())
    report = _publish_typed(df, f"{database}.{name}", f"{database}.{name}_quarantine")
    report["table"] = f"{database}.{name}"
    return report


def publish_price_bill_comp(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Publish ``price_bill_comp`` and return the published table."""
    report = publish_price_bill_comp_table(spark, data_dir, database)
    return spark.table(report["table"])


def publish_price_bill_comp_wide(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Publish ``price_bill_comp_wide`` (24 declared columns plus comp1_*) and return it."""
    report = publish_price_bill_comp_table(spark, data_dir, database, wide=True)
    return spark.table(report["table"])


_TYPED_QUOTE_SQL = ", ".join(f"{sql_typed(c, 'q')} AS {c}" for c in QUOTE_FIELDS)


def _publish_sql(wide: bool) -> str:
    from tubejoin.plans.denormalise import DENORMALISE_QUOTES_SQL

    extra = ", ".join(f"q.{c}" for c in BILL_SLOT_FIELDS + (tuple(slot_attributes(1)) if wide else ()))
    return f"SELECT {_TYPED_QUOTE_SQL}, {extra} FROM ({DENORMALISE_QUOTES_SQL}) q WHERE NOT {sql_any_unparsable('q')}"


PUBLISH_PRICE_BILL_COMP_SQL = _publish_sql(False)
PUBLISH_PRICE_BILL_COMP_WIDE_SQL = _publish_sql(True)


# ---- current view, merged current tables, history ---------------------------------------


def refresh_current_quotes_view(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild quotes joined to the current bill and current slot-1 component
    and replace the ``current_quotes_view`` table only after the rebuild
    succeeded; return the table."""
    database = database or publish_database(spark)
    name = f"{database}.current_quotes_view"
    replace_table(denormalise_quotes(spark, data_dir), name)
    return spark.table(name)


def merge_latest(folder: str, version: int, batch: DataFrame, key: str, values) -> None:
    """Merge a batch of landed rows into the current rows kept in ``folder`` (see ``operators.versions``).

    Per key the row with the greatest (received_at, src_file, src_line) wins, so merging is order-free and a batch
    merged again changes nothing. A failed merge leaves the earlier version as it was.
    """
    rows = batch.select(key, *values, "received_at", "src_file", "src_line")
    stored = read_version(batch.sparkSession, folder, rows.schema, before=version)
    merged = upsert_frame(rows.unionByName(stored), key, [*values, "src_file", "src_line"])
    write_version(merged.select(*rows.columns), folder, version)


def _merge_by_year(spark: SparkSession, df: DataFrame, key: str, values, folder: str) -> DataFrame:
    """Merge ``df`` into ``folder`` one landing year at a time, after what is stored there, and return the current rows."""
    year = F.year("received_at")
    done = max(complete_versions(spark, folder), default=0)
    for i, (landed,) in enumerate(sorted(df.select(year).distinct().collect()), 1):
        merge_latest(folder, done + i, df.where(year == F.lit(landed)), key, values)
    columns = df.select(key, *values, "received_at", "src_file", "src_line")
    return read_version(spark, folder, columns.schema).select(key, *values, "received_at")


def upsert_bill_of_materials(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keep one current bill per assembly in ``folder``, merging the landed bill rows one landing year at a time."""
    folder = folder or fresh_dir(spark, "current_bills")
    return _merge_by_year(spark, read_bills(spark, data_dir), "tube_assembly_id", BILL_SLOT_FIELDS, folder)


def upsert_comp_boss(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keep one current attribute row per component in ``folder``, merged by landing year."""
    folder = folder or fresh_dir(spark, "current_components")
    return _merge_by_year(spark, read_components(spark, data_dir), "component_id", COMPONENT_ATTRIBUTES, folder)


HISTORY_ORDER = ("received_at", "src_file", "src_line")


def bill_versions(lines: DataFrame) -> DataFrame:
    """Bill versions per assembly from bill lines: a line opens a new version
    when its 16 slot values differ (NULL equal to NULL) from the previous
    line's, in (received_at, src_file, src_line) order."""
    lines = lines.dropDuplicates(["src_file", "src_line"])
    w = Window.partitionBy("tube_assembly_id").orderBy(*HISTORY_ORDER)
    content = F.struct(*BILL_SLOT_FIELDS)
    starts = lines.withColumn("_c", content).withColumn(
        "_new", ~F.coalesce(F.col("_c").eqNullSafe(F.lag("_c").over(w)), F.lit(False))
    ).where("_new")
    v = Window.partitionBy("tube_assembly_id").orderBy(*HISTORY_ORDER)
    return starts.select(
        "tube_assembly_id",
        F.row_number().over(v).cast("int").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(v).alias("valid_to"),
        *BILL_SLOT_FIELDS,
    )


def merge_bill_history(folder: str, batch: int, new_lines: DataFrame) -> DataFrame:
    """Merge bill lines into the history kept in ``folder`` and return it, with ``changed`` telling what this batch altered.

    The folder keeps every line, so one that comes late may split, move or renumber versions; only assemblies that
    the batch touches are built anew. A failed merge leaves the history as it was; merge that batch again before the next.
    """
    spark = new_lines.sparkSession
    lines = new_lines.select("tube_assembly_id", *BILL_SLOT_FIELDS, *HISTORY_ORDER)
    write_version(lines.dropDuplicates(["src_file", "src_line"]), f"{folder}/lines", batch)
    known = spark.read.schema(T.StructType([*lines.schema, T.StructField("v", T.LongType())])).parquet(f"{folder}/lines")
    known = known.where(F.col("v") <= batch)
    touched = known.where(F.col("v") == batch).select(F.col("tube_assembly_id").alias("_id")).distinct()
    same = F.col("tube_assembly_id").eqNullSafe(F.col("_id"))
    rebuilt = bill_versions(known.join(touched, same, "left_semi"))
    schema = rebuilt.withColumn("changed", F.lit(True)).schema
    before = read_version(spark, f"{folder}/history", schema, before=batch).drop("changed")
    old = before.select(F.struct(*rebuilt.columns).alias("_old"), F.col("tube_assembly_id").alias("_id"), F.col("version").alias("_version"))
    compared = rebuilt.join(old, same & (F.col("version") == F.col("_version")), "left")
    changed = compared.select(*rebuilt.columns, (~F.struct(*rebuilt.columns).eqNullSafe(F.col("_old"))).alias("changed"))
    kept = before.join(touched, same, "left_anti").withColumn("changed", F.lit(False))
    write_version(kept.unionByName(changed), f"{folder}/history", batch)
    return read_version(spark, f"{folder}/history", schema)


def bill_history_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bill history after merging all batches of ``bill_batches`` in their order."""
    lines = spark.read.parquet(f"{data_dir}/bill_batches.parquet")
    folder = folder or fresh_dir(spark, "bill_history")
    for (batch,) in sorted(lines.select("batch").distinct().collect()):
        history = merge_bill_history(folder, batch, lines.where(F.col("batch") == batch))
    return history


def bill_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each assembly's bill versions with validity intervals, from the earlier half of the landed lines and then the later one."""
    lines = read_bills(spark, data_dir)
    folder = folder or fresh_dir(spark, "bill_history")
    landed = F.unix_micros("received_at")
    half = lines.select(F.percentile_approx(landed, 0.5)).first()[0] or 0
    merge_bill_history(folder, 1, lines.where(landed <= half))
    return merge_bill_history(folder, 2, lines.where(landed > half)).drop("changed")


BILL_HISTORY_SQL = f"""
WITH l AS (SELECT * FROM bill_of_materials QUALIFY row_number() OVER (PARTITION BY src_file, src_line) = 1),
s AS (SELECT *, lag(({', '.join(BILL_SLOT_FIELDS)})) OVER w AS prev, ({', '.join(BILL_SLOT_FIELDS)}) AS cur
      FROM l WINDOW w AS (PARTITION BY tube_assembly_id ORDER BY received_at, src_file, src_line)),
v AS (SELECT * FROM s WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT tube_assembly_id,
       row_number() OVER (PARTITION BY tube_assembly_id ORDER BY received_at, src_file, src_line)::INT AS version,
       received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY tube_assembly_id ORDER BY received_at, src_file, src_line) AS valid_to,
       {', '.join(BILL_SLOT_FIELDS)}
FROM v
"""


# ---- partitioned export ------------------------------------------------------------------


def export_quotes_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed quotes (all present fields typed, quote date present) to
    ``out_dir`` partitioned by ``quote_month``; only the months in this run
    are replaced. Return the written rows read back."""
    out_dir = out_dir or fresh_dir(spark, "quotes_by_month")
    q = read_quotes(spark, data_dir, lineage=False)
    typed = conform_schema(q, typed_quote_schema())
    rows = typed.where((F.size("errors") == 0) & F.col("quote_date").isNotNull()).drop("errors").withColumn(
        "quote_month", F.date_format("quote_date", "yyyy-MM")
    )
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("quote_month").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir).select(*rows.columns)


EXPORT_QUOTES_PARTITIONED_SQL = f"""
SELECT {', '.join(f"{sql_typed(c)} AS {c}" for c in QUOTE_FIELDS)}, strftime({sql_date('quote_date')}, '%Y-%m') AS quote_month
FROM price_quote WHERE NOT {sql_any_unparsable()} AND {sql_date('quote_date')} IS NOT NULL
"""
