"""Load a whole delivery of CSV files, and publish its quotes with their bills.

Lines are read and judged once. A file with a bad line is refused whole; the rows
of all others replace the three typed tables and the output table in one commit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.functions.casts import to_type_strict
from tubejoin.functions.text import csv_fields, strip_final_cr
from tubejoin.operators.joins import left_join_first
from tubejoin.operators.table_sets import commit, last_commit, read_member, register_tables, write_member
from tubejoin.operators.tables import ensure_database
from tubejoin.plans.landed_files import csv_lines_sql, line_is_bad
from tubejoin.plans.loads import feed_types
from tubejoin.plans.sqltext import SQL_TYPERS
from tubejoin.schemas import BILL_SLOT_FIELDS, FEEDS, QUOTE_FIELDS
from tubejoin.session import fresh_dir
from tubejoin.sources.landed import data_lines, read_text_lines
from tubejoin.sources.tables import read_table

OUTPUT_TABLE = "price_bill_comp"


class DeliveryReport(NamedTuple):
    """What a load did: rows by table, and the refused files (feed, src_file, lines, bad_lines)."""

    rows_loaded: dict[str, int]
    refused: DataFrame


def file_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of a delivery whose CSV files lie in one folder per feed under ``landing``, without their headers: (feed, src_file, place, line)."""
    out = None
    for feed in FEEDS:
        own = read_text_lines(spark, f"{landing}/{feed}").select(F.lit(feed).alias("feed"), "src_file", F.struct("file_offset", "line_pos").alias("place"), "line")
        out = own if out is None else out.unionByName(own)
    return out


def table_lines(lines: DataFrame) -> DataFrame:
    """The same from a table of raw lines (feed, src_file, line_no, line), whose first lines are headers."""
    place = F.struct(F.col("line_no").alias("file_offset"), F.lit(0).cast("long").alias("line_pos"))
    return data_lines(lines).select("feed", "src_file", place.alias("place"), "received_at", "line")


def _judged(lines: DataFrame) -> DataFrame:
    """Lines that aren't empty, with their CSV fields in place of their text and whether their loader refuses them."""
    rows = lines.withColumn("line", strip_final_cr("line")).where("line <> ''").withColumn("fields", csv_fields("line")).drop("line")
    bad = F.coalesce(*[F.when(F.col("feed") == feed, line_is_bad(feed, F.col("fields"), F.size("fields"))) for feed in FEEDS])
    return rows.withColumn("bad", bad)


def accepted_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of all files without a bad line, split into ``fields``, and the refused files (feed, src_file, lines, bad_lines). Lines are parsed once."""
    spark, staged, write_refused = lines.sparkSession, fresh_dir(lines.sparkSession, "delivery-lines"), fresh_dir(lines.sparkSession, "delivery-refused")
    judged = _judged(lines)
    judged.write.partitionBy("feed").parquet(staged)
    judged = spark.read.schema(judged.schema).parquet(staged)
    files = judged.groupBy("feed", "src_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad_lines"))
    files.where("bad_lines > 0").write.parquet(write_refused)
    refused = spark.read.schema("feed string, src_file string, lines long, bad_lines long").parquet(write_refused)
    return judged.join(refused.select("feed", "src_file"), ["feed", "src_file"], "left_anti"), refused


def _typed(rows: DataFrame, feed: str) -> DataFrame:
    """Rows of ``feed`` in their declared types, with src_file and place. A bill's columns are marked as required: Spark's file tables don't keep NOT NULL."""
    note = {"comment": "required"} if feed == "bill_of_materials" else {}
    fields = [to_type_strict(F.get("fields", F.lit(i)), kind).alias(name, metadata=note) for i, (name, kind) in enumerate(feed_types(feed).items())]
    return rows.where(F.col("feed") == feed).select(*fields, "src_file", "place")


def load_delivery(lines: DataFrame | None, folder: str, output_table: str = OUTPUT_TABLE, database: str | None = None, spark: SparkSession | None = None) -> DeliveryReport:
    """Replace the typed tables price_quote, bill_of_materials and comp_boss and the output table, all kept in the table set ``folder``.

    ``lines`` come from ``file_lines`` or ``table_lines``. The output has a row for each loaded quote line, with the slots of the first
    bill line of its assembly by file, then line, or NULLs. Nothing changes unless all tables were written. Without ``lines``, the three
    typed tables are made empty and the output table stays. With ``database``, catalog tables of these names follow.
    """
    spark = spark or lines.sparkSession
    start, _ = last_commit(spark, folder)
    if lines is None:
        made = {feed: write_member(_typed(spark.createDataFrame([], "feed string, src_file string, place long, fields array<string>"), feed).select(*FEEDS[feed]), folder, feed) for feed in FEEDS}
        refused = spark.createDataFrame([], "feed string, src_file string, lines long, bad_lines long")
    else:
        good, refused = accepted_lines(lines)
        made = {feed: write_member(_typed(good, feed).select(*FEEDS[feed]), folder, feed) for feed in FEEDS}
        quotes = _typed(good, "price_quote").select(*QUOTE_FIELDS)
        joined = left_join_first(quotes, _typed(good, "bill_of_materials"), "tube_assembly_id", attach=BILL_SLOT_FIELDS, order_by=("src_file", "place"))
        made[output_table] = write_member(joined, folder, output_table)
    commit(spark, folder, {name: entry for name, (entry, _) in made.items()}, start)
    if database:
        ensure_database(spark, database)
        register_tables(spark, folder, database)
    return DeliveryReport({name: rows for name, (_, rows) in made.items()}, refused)


def load_and_publish_delivery(spark: SparkSession, data_dir: str, folder: str | None = None, output_table: str = OUTPUT_TABLE) -> DataFrame:
    """Load the delivery whose raw lines lie in ``data_dir`` into the table set ``folder``, by default a new one, and return its output table."""
    folder = folder or fresh_dir(spark, "delivered-tables")
    load_delivery(table_lines(read_table(spark, data_dir, "delivery_lines")), folder, output_table)
    return read_member(spark, folder, output_table)


LOAD_AND_PUBLISH_DELIVERY_SQL = f"""
WITH judged AS ({csv_lines_sql('delivery_lines')}),
good AS (SELECT * FROM judged WHERE src_file NOT IN (SELECT src_file FROM judged WHERE bad)),
bills AS (SELECT c FROM good WHERE feed = 'bill_of_materials' QUALIFY row_number() OVER (PARTITION BY c[1] ORDER BY src_file, line_no) = 1)
SELECT {', '.join(f"{SQL_TYPERS[n](f'q.c[{i}]') if n in SQL_TYPERS else f'nullif(q.c[{i}], {chr(39) * 2})'} AS {n}" for i, n in enumerate(QUOTE_FIELDS, 1))},
  {', '.join(f'b.c[{i}] AS {n}' for i, n in enumerate(BILL_SLOT_FIELDS, 2))}
FROM good q LEFT JOIN bills b ON q.c[1] = b.c[1] WHERE q.feed = 'price_quote'
"""
