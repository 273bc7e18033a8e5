"""Jobs over raw landed lines (``feed_lines``): text scans, positional parsing,
header and structure checks, and the CSV view a loader takes.

All line handling is built-in string and array expressions; no row leaves
the JVM. Per-file results are single aggregations over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubejoin.functions.casts import is_unparsable, to_type_strict
from tubejoin.functions.text import csv_fields, naive_fields, strip_final_cr
from tubejoin.operators.parse import parse_positional
from tubejoin.plans.sqltext import SQL_TYPERS
from tubejoin.schemas import (
    BILL_FIELDS,
    FEEDS,
    QUOTE_FIELDS,
    QUOTE_TYPES,
    slot_lookup_names,
)
from tubejoin.sources.landed import csv_data_lines, data_lines, header_lines
from tubejoin.sources.tables import read_feed_lines

EXPECTED_FIELDS = {feed: len(names) for feed, names in FEEDS.items()}
BOM = "\ufeff"  # byte-order mark
REPLACEMENT_CHAR = "\ufffd"  # Unicode replacement character


def _expected(mapping) -> Column:
    """A per-feed constant looked up by the row's ``feed``."""
    expr = None
    for feed, value in mapping.items():
        expr = (F.when(F.col("feed") == feed, F.lit(value))) if expr is None else expr.when(F.col("feed") == feed, F.lit(value))
    return expr


def expected_count() -> Column:
    return _expected(EXPECTED_FIELDS)


def expected_header() -> Column:
    return _expected({feed: ",".join(names) for feed, names in FEEDS.items()})


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every landed file but the header, as text."""
    return data_lines(read_feed_lines(spark, data_dir)).select("src_file", "line_no", "feed", "line")


SCAN_LINES_SQL = (
    "SELECT src_file, line_no, feed, regexp_replace(line, '\\r$', '') AS line FROM feed_lines WHERE line_no > 1"
)


def parse_feed(spark: SparkSession, data_dir: str, feed: str, names, fail_short: bool = False) -> DataFrame:
    lines = data_lines(read_feed_lines(spark, data_dir), feed)
    return parse_positional(lines, names, fail_short=fail_short)


def parse_price_quote(spark: SparkSession, data_dir: str, fail_short: bool = False) -> DataFrame:
    """Quote lines split on every comma into the 8 quote fields by position."""
    return parse_feed(spark, data_dir, "price_quote", QUOTE_FIELDS, fail_short)


def parse_bill_of_materials(spark: SparkSession, data_dir: str, fail_short: bool = False) -> DataFrame:
    """Bill lines split on every comma into the assembly and 16 slot fields."""
    return parse_feed(spark, data_dir, "bill_of_materials", BILL_FIELDS, fail_short)


def parse_component_slot1(spark: SparkSession, data_dir: str, fail_short: bool = False) -> DataFrame:
    """Component lines as a slot-1 lookup: component_id_1 and comp1_* fields."""
    return parse_feed(spark, data_dir, "comp_boss", slot_lookup_names(1), fail_short)


def parse_component_slot2(spark: SparkSession, data_dir: str, fail_short: bool = False) -> DataFrame:
    """Component lines as a slot-2 lookup: component_id_2 and comp2_* fields."""
    return parse_feed(spark, data_dir, "comp_boss", slot_lookup_names(2), fail_short)


def _parse_sql(feed: str, names) -> str:
    cols = ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(names))
    return (
        f"SELECT src_file, line_no, len(f)::INT AS field_count, {cols} FROM ("
        f"SELECT src_file, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f "
        f"FROM feed_lines WHERE feed = '{feed}' AND line_no > 1)"
    )


PARSE_PRICE_QUOTE_SQL = _parse_sql("price_quote", QUOTE_FIELDS)
PARSE_BILL_OF_MATERIALS_SQL = _parse_sql("bill_of_materials", BILL_FIELDS)
PARSE_COMPONENT_SLOT1_SQL = _parse_sql("comp_boss", slot_lookup_names(1))
PARSE_COMPONENT_SLOT2_SQL = _parse_sql("comp_boss", slot_lookup_names(2))

# CSV splitting and unquoting in DuckDB, the same pattern as the Spark expression.
_SQL_LINE = "regexp_replace(line, '\\r$', '')"
_SQL_RAW = f"""regexp_extract_all(',' || {_SQL_LINE}, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)"""
_SQL_CSV = (
    f"list_transform({_SQL_RAW}, lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(x[2:-2], '\"\"', '\"') ELSE x END)"
)
_SQL_EXPECTED = (
    "CASE feed WHEN 'price_quote' THEN 8 WHEN 'bill_of_materials' THEN 17 WHEN 'comp_boss' THEN 15 END"
)
_SQL_HEADER = "CASE feed " + " ".join(f"WHEN '{f}' THEN '{','.join(n)}'" for f, n in FEEDS.items()) + " END"


def feed_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structurally broken data lines, each with its first problem: blank,
    header repeated, wrong CSV field count, or a U+FFFD replacement character."""
    lines = data_lines(read_feed_lines(spark, data_dir))
    line = F.col("line")
    field_count = F.size(csv_fields("line"))
    stripped = F.regexp_replace(line, f"^{BOM}", "")
    problem = (
        F.when(line.rlike(r"^ *\z"), F.lit("blank"))
        .when(F.lower(stripped) == F.lower(expected_header()), F.lit("header"))
        .when(field_count != expected_count(), F.lit("field_count"))
        .when(line.contains(REPLACEMENT_CHAR), F.lit("bad_character"))
    )
    return (
        lines.select("src_file", "line_no", "feed", problem.alias("problem"), field_count.alias("field_count"))
        .where(F.col("problem").isNotNull())
    )


FEED_LINE_ERRORS_SQL = f"""
SELECT * FROM (
  SELECT src_file, line_no, feed,
    CASE WHEN regexp_full_match({_SQL_LINE}, ' *') THEN 'blank'
         WHEN lower(regexp_replace({_SQL_LINE}, '^{BOM}', '')) = lower({_SQL_HEADER}) THEN 'header'
         WHEN len({_SQL_RAW}) <> {_SQL_EXPECTED} THEN 'field_count'
         WHEN contains({_SQL_LINE}, '{REPLACEMENT_CHAR}') THEN 'bad_character' END AS problem,
    len({_SQL_RAW})::INT AS field_count
  FROM feed_lines WHERE line_no > 1) WHERE problem IS NOT NULL
"""


def dialect_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that the bare comma split and a CSV reader read differently."""
    lines = data_lines(read_feed_lines(spark, data_dir))
    naive = naive_fields("line")
    csv = csv_fields("line")
    return (
        lines.select("src_file", "line_no", "feed", naive.alias("n"), csv.alias("c"))
        .where(F.col("n") != F.col("c"))
        .select("src_file", "line_no", "feed", F.size("n").alias("naive_fields"), F.size("c").alias("csv_fields"))
    )


DIALECT_MISMATCH_LINES_SQL = f"""
SELECT src_file, line_no, feed, len(n)::INT AS naive_fields, len(c)::INT AS csv_fields FROM (
  SELECT src_file, line_no, feed, string_split({_SQL_LINE}, ',') AS n, {_SQL_CSV} AS c
  FROM feed_lines WHERE line_no > 1) WHERE n <> c
"""


def schema_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's header against its feed's declared column order."""
    h = header_lines(read_feed_lines(spark, data_dir))
    stripped = F.regexp_replace("line", f"^{BOM}", "")
    want = expected_header()
    return h.select(
        "src_file",
        "feed",
        F.col("line").startswith(BOM).alias("has_bom"),
        (stripped == want).alias("exact"),
        (F.lower(stripped) == F.lower(want)).alias("same_ignoring_case"),
        (
            F.array_sort(F.split(F.lower(stripped), ",", -1)) == F.array_sort(F.split(F.lower(want), ",", -1))
        ).alias("same_names_any_order"),
    )


SCHEMA_HEADER_CHECK_SQL = f"""
SELECT src_file, feed, starts_with(l, '{BOM}') AS has_bom, s = h AS exact, lower(s) = lower(h) AS same_ignoring_case,
       list_sort(string_split(lower(s), ',')) = list_sort(string_split(lower(h), ',')) AS same_names_any_order
FROM (SELECT src_file, feed, {_SQL_LINE} AS l, regexp_replace({_SQL_LINE}, '^{BOM}', '') AS s, {_SQL_HEADER} AS h
      FROM feed_lines WHERE line_no = 1)
"""


def typed_field(fields: Column, i: int, dtype: T.DataType) -> Column:
    return to_type_strict(F.get(fields, i), dtype)


def line_is_bad(feed: str, fields: Column, field_count: Column) -> Column:
    """Whether a CSV data line of ``feed`` would be rejected by its loader."""
    names = FEEDS[feed]
    wrong_count = field_count != len(names)
    if feed == "price_quote":
        fails = F.lit(False)
        for i, n in enumerate(names):
            if n in QUOTE_TYPES and not isinstance(QUOTE_TYPES[n], T.StringType):
                fails = fails | is_unparsable(F.get(fields, i), QUOTE_TYPES[n])
        return wrong_count | fails
    if feed == "bill_of_materials":
        return wrong_count | F.exists(fields, lambda x: x == "")
    return wrong_count


def reconcile_feed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: non-empty data lines, well-formed lines (expected CSV
    field count) and lines its loader would accept. One pass, one aggregation."""
    fl = read_feed_lines(spark, data_dir)
    line = strip_final_cr("line")
    fields = csv_fields(line)
    count = F.size(fields)
    is_data = (F.col("line_no") > 1) & (line != "")
    bad = F.when(F.col("feed") == "price_quote", line_is_bad("price_quote", fields, count)).when(
        F.col("feed") == "bill_of_materials", line_is_bad("bill_of_materials", fields, count)
    ).otherwise(line_is_bad("comp_boss", fields, count))
    return fl.groupBy("src_file").agg(
        F.first("feed").alias("feed"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & (count == expected_count())).alias("well_formed"),
        F.count_if(is_data & ~bad).alias("loadable"),
    )


def _sql_typed_ref(name: str, ref: str) -> str:
    if name in SQL_TYPERS:
        return SQL_TYPERS[name](ref)
    return f"(CASE WHEN {ref} <> '' THEN {ref} END)"


def _sql_quote_bad(fields: str) -> str:
    parts = []
    for i, n in enumerate(QUOTE_FIELDS):
        if n in SQL_TYPERS:
            ref = f"{fields}[{i + 1}]"
            parts.append(f"({ref} IS NOT NULL AND {ref} <> '' AND {SQL_TYPERS[n](ref)} IS NULL)")
    return "(" + " OR ".join(parts) + ")"


_SQL_BAD = (
    "CASE feed WHEN 'price_quote' THEN len(c) <> 8 OR " + _sql_quote_bad("c")
    + " WHEN 'bill_of_materials' THEN len(c) <> 17 OR list_contains(c, '') ELSE len(c) <> 15 END"
)

RECONCILE_FEED_LOADS_SQL = f"""
SELECT src_file, first(feed) AS feed, count(*) FILTER (WHERE d) AS data_lines,
       count(*) FILTER (WHERE d AND len(c) = {_SQL_EXPECTED}) AS well_formed,
       count(*) FILTER (WHERE d AND NOT ({_SQL_BAD})) AS loadable
FROM (SELECT src_file, feed, line_no > 1 AND {_SQL_LINE} <> '' AS d, {_SQL_CSV} AS c FROM feed_lines)
GROUP BY src_file
"""


def quote_csv_lines(feed_lines: DataFrame) -> DataFrame:
    """Quote data lines read as CSV and typed by position, with ``bad``."""
    lines = csv_data_lines(feed_lines, "price_quote")
    fields = F.col("fields")
    return lines.select(
        "src_file",
        "line_no",
        "field_count",
        *[typed_field(fields, i, QUOTE_TYPES[n]).alias(n) for i, n in enumerate(QUOTE_FIELDS)],
        line_is_bad("price_quote", fields, F.col("field_count")).alias("bad"),
        "received_at",
    )


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quote files read as real CSV into the declared types, each line
    flagged bad on a wrong field count or an untypable field."""
    return quote_csv_lines(read_feed_lines(spark, data_dir)).drop("received_at")


SCAN_CSV_TYPED_SQL = f"""
SELECT src_file, line_no, len(c)::INT AS field_count,
  {', '.join(f"{_sql_typed_ref(n, f'c[{i + 1}]')} AS {n}" for i, n in enumerate(QUOTE_FIELDS))},
  len(c) <> 8 OR {_sql_quote_bad('c')} AS bad
FROM (SELECT src_file, line_no, {_SQL_CSV} AS c FROM feed_lines
      WHERE feed = 'price_quote' AND line_no > 1 AND {_SQL_LINE} <> '')
"""


def check_bad_records(spark: SparkSession, data_dir: str, max_bad_records: int = 0) -> DataFrame:
    """Per feed: data lines read, bad lines, the budget and whether a load would pass. A feed without data lines has a row too."""
    lines = csv_data_lines(read_feed_lines(spark, data_dir), None)
    bad = F.coalesce(*[F.when(F.col("feed") == feed, line_is_bad(feed, F.col("fields"), F.col("field_count"))) for feed in FEEDS])
    counts = lines.select("feed", bad.alias("bad")).groupBy("feed").agg(F.count(F.lit(1)).alias("read"), F.count_if("bad").alias("bad"))
    feeds = spark.createDataFrame([(feed,) for feed in FEEDS], "table_name string")
    found = feeds.join(counts, F.col("feed") == F.col("table_name"), "left").na.fill(0, ["read", "bad"])
    return found.select(
        "table_name",
        F.col("read").alias("rows_read"),
        F.col("bad").alias("bad_rows"),
        F.lit(max_bad_records).cast("bigint").alias("max_bad_records"),
        (F.col("bad") <= F.lit(max_bad_records)).alias("passes"),
    )


CHECK_BAD_RECORDS_SQL = f"""
SELECT feed AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE bad) AS bad_rows,
       0::BIGINT AS max_bad_records, count(*) FILTER (WHERE bad) <= 0 AS passes
FROM (SELECT feed, {_SQL_BAD} AS bad FROM (SELECT feed, {_SQL_CSV} AS c FROM feed_lines
      WHERE line_no > 1 AND {_SQL_LINE} <> ''))
GROUP BY feed
"""


def csv_lines_sql(table: str) -> str:
    """Data lines of a table of raw lines in reference SQL, with their CSV fields ``c`` and whether their loader refuses them."""
    return f"SELECT *, {_SQL_BAD} AS bad FROM (SELECT *, {_SQL_CSV} AS c FROM {table} WHERE line_no > 1 AND {_SQL_LINE} <> '')"
