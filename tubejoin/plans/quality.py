"""Data-quality reports on the landed tables: profiles, typing failures,
duplicate files, join coverage, and the co-grouped views of quotes and bills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.functions.casts import failing_columns, is_unparsable, to_double_strict
from tubejoin.operators.keyed import latest_per_key
from tubejoin.operators.parse import conform_schema
from tubejoin.plans.denormalise import current_bills, current_components
from tubejoin.plans.sqltext import (
    SQL_TYPERS,
    sql_bad_columns,
    sql_current,
    sql_double,
    sql_typed,
    sql_unparsable,
)
from tubejoin.schemas import (
    BILL_FIELDS,
    BILL_SLOT_FIELDS,
    COMPONENT_ATTRIBUTES,
    COMPONENT_FIELDS,
    QUOTE_FIELDS,
    QUOTE_TYPES,
    typed_quote_schema,
)
from tubejoin.session import fresh_dir
from tubejoin.sources.tables import read_bills, read_components, read_quotes, read_table

PROFILED = (
    ("price_quote", QUOTE_FIELDS),
    ("bill_of_materials", BILL_FIELDS),
    ("comp_boss", COMPONENT_FIELDS),
)
TYPED_QUOTE_FIELDS = [(c, QUOTE_TYPES[c]) for c in QUOTE_FIELDS if c in SQL_TYPERS]


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source text cell of the three tables as (table_name, column_name,
    ord, value): a narrow unpivot that the profiles aggregate."""
    parts = []
    for table, cols in PROFILED:
        df = read_table(spark, data_dir, table, cols)
        cells = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ord"), F.col(c).alias("value")) for i, c in enumerate(cols)]
        )
        parts.append(df.select(F.lit(table).alias("table_name"), F.inline(cells)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and source column: rows, NULLs, empties, exact 'NA's, distinct
    non-NULL values and the longest value in characters."""
    v = F.col("value")
    return _cells(spark, data_dir).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_count"),
        F.count_if(v == "").alias("empty_count"),
        F.count_if(v == "NA").alias("na_count"),
        F.countDistinct(v).alias("distinct_count"),
        F.max(F.length(v)).alias("max_length"),
    )


def _profile_sql(table: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) FILTER (WHERE {c} = '') AS empty_count, "
        f"count(*) FILTER (WHERE {c} = 'NA') AS na_count, count(DISTINCT {c}) AS distinct_count, "
        f"max(length({c}))::INT AS max_length FROM {table}"
        for c in cols
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t, cols) for t, cols in PROFILED)


def approx_column_profile(spark: SparkSession, data_dir: str, lg_entries: int = 14) -> DataFrame:
    """Per table and source column: exact rows and an estimated distinct count.

    One pass per table feeds a theta sketch of 2**``lg_entries`` entries per column. A sketch that isn't full
    counts exactly; a full one is about 1% off. Sketches skip empty text, so values get a letter in front.
    """
    found = None
    for name, cols in PROFILED:
        sketches = [F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("v"), F.col(c)), lg_entries)).alias(c) for c in cols]
        wide = read_table(spark, data_dir, name, cols).agg(F.count(F.lit(1)).alias("rows"), *sketches)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("approx_distinct")) for c in cols])
        one = wide.select(F.inline(cells)).select(F.lit(name).alias("table_name"), "column_name", "rows", "approx_distinct")
        found = found.unionByName(one) if found else one
    return found


def approx_cost_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per supplier with a valid cost: exact count and approximate 50th, 90th
    and 99th percentile unit costs (rank error about ``1/accuracy`` of n),
    each an actual cost of that supplier."""
    q = read_quotes(spark, data_dir, lineage=False).select("supplier", to_double_strict("cost").alias("c"))
    q = q.where(F.col("c").isNotNull())
    pct = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return q.groupBy("supplier").agg(F.count(F.lit(1)).alias("n"), pct.alias("p")).select(
        "supplier",
        "n",
        F.col("p")[0].alias("cost_p50"),
        F.col("p")[1].alias("cost_p90"),
        F.col("p")[2].alias("cost_p99"),
    )


def bad_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, column and problem, the rows the loader would reject: quote
    fields whose text fails typing, bill fields that are NULL or empty."""
    q = read_quotes(spark, data_dir, lineage=False)
    b = read_bills(spark, data_dir, lineage=False)
    qcounts = q.agg(*[F.count_if(is_unparsable(c, t)).alias(c) for c, t in TYPED_QUOTE_FIELDS])
    bcounts = b.agg(*[F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(c) for c in BILL_FIELDS])

    def unpivot(df, table, cols, problem):
        stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in cols])
        return df.select(F.inline(stacked)).select(
            F.lit(table).alias("table_name"), "column_name", F.lit(problem).alias("problem"), "rows"
        )

    out = unpivot(qcounts, "price_quote", [c for c, _ in TYPED_QUOTE_FIELDS], "unparsable").unionByName(
        unpivot(bcounts, "bill_of_materials", BILL_FIELDS, "missing")
    )
    return out.where(F.col("rows") > 0)


BAD_RECORD_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT * FROM (SELECT 'price_quote' AS table_name, '{c}' AS column_name, 'unparsable' AS problem, "
        f"count(*) FILTER (WHERE {sql_unparsable(c)}) AS rows FROM price_quote) WHERE rows > 0"
        for c in QUOTE_FIELDS
        if c in SQL_TYPERS
    ]
    + [
        f"SELECT * FROM (SELECT 'bill_of_materials' AS table_name, '{c}' AS column_name, 'missing' AS problem, "
        f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS rows FROM bill_of_materials) WHERE rows > 0"
        for c in BILL_FIELDS
    ]
)


def bad_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quote lines with at least one field that fails typing."""
    q = read_quotes(spark, data_dir)
    return (
        q.select("src_file", "src_line", *QUOTE_FIELDS, failing_columns(TYPED_QUOTE_FIELDS).alias("bad_columns"))
        .where(F.size("bad_columns") > 0)
        .dropDuplicates(["src_file", "src_line"])
    )


def quarantine_bad_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the untypable quote lines, with the fields at fault, to a
    quarantine folder (Parquet) and return them as written."""
    out_dir = out_dir or fresh_dir(spark, "quarantine_quotes")
    bad_quote_lines(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


QUARANTINE_BAD_QUOTES_SQL = f"""
SELECT DISTINCT src_file, src_line, {', '.join(QUOTE_FIELDS)}, {sql_bad_columns()} AS bad_columns
FROM price_quote WHERE len({sql_bad_columns()}) > 0
"""


def conform_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """price_quote's text typed to the declared quote schema, with the names of
    the columns whose text failed typing."""
    return conform_schema(read_quotes(spark, data_dir, lineage=False), typed_quote_schema())


CONFORM_SCHEMA_SQL = (
    "SELECT "
    + ", ".join(f"{sql_typed(c)} AS {c}" for c in QUOTE_FIELDS)
    + f", {sql_bad_columns()} AS errors FROM price_quote"
)


def cost_by_component_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted unit costs summarised by the type of each quote's slot-1
    component (current bill, current component row).

    Quotes are first reduced per assembly (rows, priced rows, cost sum), so
    the joins see one row per assembly and the hot assembly is no hot key.
    """
    q = read_quotes(spark, data_dir, lineage=False).select("tube_assembly_id", to_double_strict("cost").alias("c"))
    per = q.groupBy("tube_assembly_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("c").alias("priced"), F.sum("c").alias("cost_sum")
    )
    bill = current_bills(read_bills(spark, data_dir)).select("tube_assembly_id", "component_id_1")
    comp = current_components(read_components(spark, data_dir)).select(
        F.col("component_id").alias("component_id_1"), F.col("type").alias("component_type"), F.lit(True).alias("m")
    )
    j = per.join(bill, "tube_assembly_id", "left").join(comp, "component_id_1", "left")
    return j.groupBy("component_type", F.coalesce("m", F.lit(False)).alias("matched")).agg(
        F.sum("rows").alias("quote_rows"),
        F.sum("priced").alias("priced_rows"),
        (F.sum("cost_sum") / F.sum("priced")).alias("mean_cost"),
    )


COST_BY_COMPONENT_TYPE_SQL = f"""
SELECT c.type AS component_type, c.component_id IS NOT NULL AS matched, count(*) AS quote_rows,
       count({sql_double('q.cost')}) AS priced_rows, avg({sql_double('q.cost')}) AS mean_cost
FROM price_quote q
LEFT JOIN {sql_current('bill_of_materials', 'tube_assembly_id')} b ON b.tube_assembly_id = q.tube_assembly_id
LEFT JOIN {sql_current('comp_boss', 'component_id')} c ON c.component_id = b.component_id_1
GROUP BY 1, 2
"""


def join_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row on how quotes, bills and components link up."""
    per = read_quotes(spark, data_dir, lineage=False).groupBy("tube_assembly_id").agg(F.count(F.lit(1)).alias("rows"))
    bills = read_bills(spark, data_dir)
    comps = read_components(spark, data_dir)
    bill = current_bills(bills).select("tube_assembly_id", "component_id_1", F.lit(True).alias("has_bill"))
    known = comps.select(F.col("component_id").alias("component_id_1")).distinct().withColumn("known", F.lit(True))
    linked = per.join(bill, "tube_assembly_id", "left").join(known, "component_id_1", "left")
    zero = F.lit(0).cast("bigint")
    quote_part = linked.select(
        F.col("rows").alias("quote_rows"),
        F.when(F.col("has_bill"), F.col("rows")).otherwise(zero).alias("with_bill"),
        F.when(F.col("known"), F.col("rows")).otherwise(zero).alias("with_slot1_component"),
        zero.alias("assemblies_multi_bill"),
        zero.alias("components_multi_row"),
    )
    bill_part = (
        bills.groupBy("tube_assembly_id")
        .agg(F.countDistinct(F.struct(*BILL_SLOT_FIELDS)).alias("n"))
        .select(zero.alias("quote_rows"), zero.alias("with_bill"), zero.alias("with_slot1_component"),
                (F.col("n") > 1).cast("bigint").alias("assemblies_multi_bill"), zero.alias("components_multi_row"))
    )
    comp_part = (
        comps.groupBy("component_id")
        .agg(F.countDistinct(F.struct(*COMPONENT_ATTRIBUTES)).alias("n"))
        .select(zero.alias("quote_rows"), zero.alias("with_bill"), zero.alias("with_slot1_component"),
                zero.alias("assemblies_multi_bill"), (F.col("n") > 1).cast("bigint").alias("components_multi_row"))
    )
    parts = quote_part.unionByName(bill_part).unionByName(comp_part)
    names = ["quote_rows", "with_bill", "with_slot1_component", "assemblies_multi_bill", "components_multi_row"]
    return parts.agg(*[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in names])


JOIN_MATCH_SUMMARY_SQL = f"""
SELECT
  (SELECT count(*) FROM price_quote) AS quote_rows,
  (SELECT count(*) FROM price_quote q WHERE EXISTS
     (SELECT 1 FROM bill_of_materials b WHERE b.tube_assembly_id = q.tube_assembly_id)) AS with_bill,
  (SELECT count(*) FROM price_quote q JOIN {sql_current('bill_of_materials', 'tube_assembly_id')} b
     ON b.tube_assembly_id = q.tube_assembly_id
     WHERE b.component_id_1 IN (SELECT component_id FROM comp_boss WHERE component_id IS NOT NULL)) AS with_slot1_component,
  (SELECT count(*) FROM (SELECT tube_assembly_id FROM
     (SELECT DISTINCT tube_assembly_id, {', '.join(BILL_SLOT_FIELDS)} FROM bill_of_materials)
     GROUP BY 1 HAVING count(*) > 1)) AS assemblies_multi_bill,
  (SELECT count(*) FROM (SELECT component_id FROM
     (SELECT DISTINCT component_id, {', '.join(COMPONENT_ATTRIBUTES)} FROM comp_boss)
     GROUP BY 1 HAVING count(*) > 1)) AS components_multi_row
"""


def cogroup_quotes_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assembly found in quotes or bills: quote rows, bill rows and the
    sorted list of its bill lines (``src_file:src_line``).

    Quotes are only counted (combined map-side); only bill lines, a few per
    assembly, are gathered into lists.
    """
    q = read_quotes(spark, data_dir, lineage=False).groupBy("tube_assembly_id").agg(
        F.count(F.lit(1)).alias("quote_rows")
    )
    b = read_bills(spark, data_dir).groupBy("tube_assembly_id").agg(
        F.count(F.lit(1)).alias("bill_rows"),
        F.sort_array(F.collect_list(F.concat("src_file", F.lit(":"), F.col("src_line").cast("string")))).alias("bill_lines"),
    )
    return q.join(b, "tube_assembly_id", "full").select(
        "tube_assembly_id",
        F.coalesce("quote_rows", F.lit(0)).alias("quote_rows"),
        F.coalesce("bill_rows", F.lit(0)).alias("bill_rows"),
        F.coalesce("bill_lines", F.array().cast("array<string>")).alias("bill_lines"),
    )


COGROUP_SQL = """
WITH q AS (SELECT tube_assembly_id, count(*) AS n FROM price_quote GROUP BY 1),
b AS (SELECT tube_assembly_id, count(*) AS n,
             list_sort(list(src_file || ':' || CAST(src_line AS VARCHAR))) AS lines
      FROM bill_of_materials GROUP BY 1)
SELECT COALESCE(q.tube_assembly_id, b.tube_assembly_id) AS tube_assembly_id, COALESCE(q.n, 0) AS quote_rows,
       COALESCE(b.n, 0) AS bill_rows, COALESCE(b.lines, []::VARCHAR[]) AS bill_lines
FROM q FULL JOIN b ON q.tube_assembly_id = b.tube_assembly_id
"""


def _joined_line(cols):
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def flatten_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assembly in quotes or bills: its quote lines (8 fields joined by
    commas, sorted), then the 17 fields of its current bill line. No quotes
    gives an empty list; quotes without a bill give NULL.

    The list holds every quote line of the assembly, so the hot assembly's
    list is long: it is one output value, built by one task.
    """
    q = read_quotes(spark, data_dir, lineage=False).groupBy("tube_assembly_id").agg(
        F.sort_array(F.collect_list(_joined_line(QUOTE_FIELDS))).alias("quote_lines")
    )
    bills = read_bills(spark, data_dir)
    bill = latest_per_key(bills, "tube_assembly_id", columns=list(BILL_SLOT_FIELDS)).select(
        "tube_assembly_id",
        F.array(*[F.coalesce(F.col(c), F.lit("")) for c in BILL_FIELDS]).alias("bill_fields"),
    )
    j = q.join(bill, "tube_assembly_id", "full")
    items = (
        F.when(F.col("quote_lines").isNull(), F.array().cast("array<string>"))
        .when(F.col("bill_fields").isNull(), F.lit(None).cast("array<string>"))
        .otherwise(F.concat("quote_lines", "bill_fields"))
    )
    return j.select("tube_assembly_id", items.alias("items")).select(
        "tube_assembly_id", F.when(F.col("items").isNotNull(), F.size("items")).cast("int").alias("item_count"), "items"
    )


_BILL_LIST = "[" + ", ".join(f"COALESCE(b.{c}, '')" for c in BILL_FIELDS) + "]"

FLATTEN_COGROUP_SQL = f"""
WITH q AS (SELECT tube_assembly_id,
                  list_sort(list(concat_ws(',', {', '.join(f"COALESCE({c}, '')" for c in QUOTE_FIELDS)}))) AS lines
           FROM price_quote GROUP BY 1),
b AS {sql_current('bill_of_materials', 'tube_assembly_id')},
k AS (SELECT tube_assembly_id FROM price_quote UNION SELECT tube_assembly_id FROM bill_of_materials)
SELECT k.tube_assembly_id,
       CASE WHEN q.lines IS NULL THEN 0 WHEN b.tube_assembly_id IS NULL THEN NULL
            ELSE len(q.lines) + 17 END::INT AS item_count,
       CASE WHEN q.lines IS NULL THEN []::VARCHAR[] WHEN b.tube_assembly_id IS NULL THEN NULL
            ELSE list_concat(q.lines, {_BILL_LIST}) END AS items
FROM k LEFT JOIN q ON q.tube_assembly_id = k.tube_assembly_id
LEFT JOIN b ON b.tube_assembly_id = k.tube_assembly_id
"""


def duplicate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote files whose content (distinct line number and 8 fields) equals an
    earlier landed file's; the original is the earliest landed, then least name.

    Each file gets a fingerprint: its distinct line count and two hash sums,
    of 64 and 32 bits, of its distinct lines (NULL marked apart from any text).
    Files are grouped by fingerprint with aggregations only, so no file's
    lines are ever gathered in one place.
    """
    q = read_quotes(spark, data_dir)
    cols = ["src_line"] + list(QUOTE_FIELDS)
    marked = [F.struct(F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in cols]
    rows = q.select("src_file", "received_at", *cols).groupBy("src_file", *cols).agg(
        F.min("received_at").alias("landed")
    )
    h1 = F.xxhash64(*marked).cast("decimal(38,0)")
    h2 = F.hash(F.lit("second"), *marked).cast("decimal(38,0)")
    files = rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
        F.countDistinct("src_line").alias("lines"),
        F.min("landed").alias("landed"),
    )
    first = files.groupBy("n", "h1", "h2").agg(
        F.min(F.struct("landed", "src_file")).getField("src_file").alias("original")
    )
    return (
        files.join(first, ["n", "h1", "h2"])
        .where(F.col("src_file") != F.col("original"))
        .select("src_file", "original", "lines")
    )


DUPLICATE_LANDED_FILES_SQL = f"""
WITH rows AS (SELECT DISTINCT src_file, src_line, {', '.join(QUOTE_FIELDS)} FROM price_quote),
files AS (
  SELECT r.src_file, list(r ORDER BY r.src_line, {', '.join(f'r.{c}' for c in QUOTE_FIELDS)}) AS content,
         count(DISTINCT r.src_line) AS lines
  FROM (SELECT src_file, src_line, {', '.join(QUOTE_FIELDS)} FROM rows) r GROUP BY r.src_file),
stripped AS (SELECT src_file, list_transform(content, lambda x: struct_pack(
     {', '.join(f'{c} := x.{c}' for c in ['src_line'] + list(QUOTE_FIELDS))})) AS content, lines FROM files),
landed AS (SELECT src_file, min(received_at) AS t FROM price_quote GROUP BY 1),
ranked AS (SELECT s.src_file, s.lines, first(s.src_file ORDER BY l.t, s.src_file) OVER (PARTITION BY s.content) AS original
           FROM stripped s JOIN landed l USING (src_file))
SELECT src_file, original, lines FROM ranked WHERE src_file <> original
"""
