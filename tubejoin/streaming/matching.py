"""Match quotes to bills while both keep landing.

A quote takes the bill that is in force when it lands. One whose assembly has no
bill yet waits, however long, and goes on with the first bill that lands.

Quotes and bills come as one stream in landing order (``landed_rows``), so a
batch knows every bill that landed before its own rows. What must outlast a batch
lies in two folders that batches only add to:

* ``bills``: the latest bill of each assembly in the batch;
* ``quotes``: the quotes it decided on, matched or waiting, written at once, so
  none is lost or sent twice if a batch stops half-way and runs again.

A waiting quote never has to be taken off: it counts only until its assembly's
first bill, and in that batch it is written again as matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tubejoin.operators.asof import asof_join
from tubejoin.operators.keyed import LANDING_ORDER, first_per_key, latest_per_key
from tubejoin.operators.versions import read_parts, write_version
from tubejoin.schemas import BILL_SLOT_FIELDS, LINEAGE, QUOTE_FIELDS

KEY = "tube_assembly_id"
QUOTE_COLUMNS = [*QUOTE_FIELDS, *LINEAGE]
BILL_COLUMNS = [KEY, *BILL_SLOT_FIELDS, *LINEAGE]
MATCH_COLUMNS = [*QUOTE_COLUMNS, *BILL_SLOT_FIELDS, "matched_at"]


def landed_rows(quotes: DataFrame, bills: DataFrame) -> DataFrame:
    """Quote and bill rows in one layout, told apart by ``feed``."""
    one = quotes.select(F.lit("price_quote").alias("feed"), *QUOTE_COLUMNS)
    return one.unionByName(bills.select(F.lit("bill_of_materials").alias("feed"), *BILL_COLUMNS), allowMissingColumns=True)


def _with_bill(quotes: DataFrame, bills: DataFrame) -> DataFrame:
    """``quotes`` with the first of ``bills`` for their assembly, and when both were there."""
    first = first_per_key(bills, KEY, LANDING_ORDER, [*BILL_SLOT_FIELDS, "received_at"])
    first = first.withColumnsRenamed({KEY: "_key", "received_at": "_at"})
    joined = quotes.join(first, F.col(KEY) == F.col("_key"))
    return joined.select(*QUOTE_COLUMNS, *BILL_SLOT_FIELDS, F.greatest("received_at", "_at").alias("matched_at"))


def match_batch(landed: DataFrame, batch_id: int, folder: str) -> None:
    """Match the quotes of one batch, and those that waited for its bills."""
    spark = landed.sparkSession
    quotes = landed.where("feed = 'price_quote'").select(*QUOTE_COLUMNS)
    bills = landed.where("feed = 'bill_of_materials'").select(*BILL_COLUMNS)
    write_version(latest_per_key(bills.where(F.col(KEY).isNotNull()), KEY), f"{folder}/bills", batch_id)

    asked = landed.select(KEY).distinct()
    stored = read_parts(spark, f"{folder}/bills", bills.schema, batch_id).join(asked, KEY, "left_semi")
    earlier = latest_per_key(stored, KEY).select(*BILL_COLUMNS)
    known = bills.unionByName(earlier).withColumn("_bill_at", F.col("received_at"))
    placed = asof_join(quotes, known, KEY, [*BILL_SLOT_FIELDS, "_bill_at"])
    matched = placed.where("_bill_at is not null").select(*QUOTE_COLUMNS, *BILL_SLOT_FIELDS, F.col("received_at").alias("matched_at"))

    # Assemblies whose first bill is in this batch: their quotes have waited, perhaps only since earlier in the batch.
    new = bills.join(earlier.select(KEY), KEY, "left_anti")
    early = placed.where("_bill_at is null").select(*QUOTE_COLUMNS)
    waited = read_parts(spark, f"{folder}/quotes", _decided_schema(landed), batch_id).where("matched_at is null").select(*QUOTE_COLUMNS)
    late = _with_bill(early.unionByName(waited), new)
    waiting = early.join(new.select(KEY).distinct(), KEY, "left_anti").select(*QUOTE_COLUMNS)
    decided = matched.unionByName(late).unionByName(waiting, allowMissingColumns=True)
    write_version(decided.select(*MATCH_COLUMNS), f"{folder}/quotes", batch_id)


def _decided_schema(landed: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(c, T.TimestampType() if c == "matched_at" else landed.schema[c].dataType) for c in MATCH_COLUMNS])


def match_quotes_to_bills(landed: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Match the stream ``landed`` (rows as from ``landed_rows``) into ``folder``; read the result with ``matched_quotes``.

    Files must land in the order of received_at, rows of one moment in one file; how many come in a batch doesn't matter.
    Repeated quote rows stay repeated, and a quote with a NULL assembly waits for ever.
    """
    writer = landed.writeStream.foreachBatch(lambda batch, batch_id: match_batch(batch, batch_id, folder)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def matched_quotes(spark: SparkSession, folder: str, landed_schema: T.StructType) -> DataFrame:
    """Quotes matched so far: the quote's fields and lineage, its bill's slots, and when both were there."""
    schema = _decided_schema(spark.createDataFrame([], landed_schema))
    return read_parts(spark, f"{folder}/quotes", schema).where("matched_at is not null")


# The same result from the whole tables, in SQL.
MATCHED_QUOTES_SQL = f"""
WITH b AS (SELECT * FROM bill_of_materials QUALIFY row_number() OVER (
    PARTITION BY tube_assembly_id, received_at ORDER BY src_file DESC, src_line DESC) = 1),
f AS (SELECT * FROM bill_of_materials QUALIFY row_number() OVER (
    PARTITION BY tube_assembly_id ORDER BY received_at, src_file, src_line) = 1)
SELECT {', '.join(f'q.{c}' for c in QUOTE_COLUMNS)},
  {', '.join(f'CASE WHEN b.received_at IS NULL THEN f.{c} ELSE b.{c} END AS {c}' for c in BILL_SLOT_FIELDS)},
  greatest(q.received_at, f.received_at) AS matched_at
FROM price_quote q ASOF LEFT JOIN b ON q.tube_assembly_id = b.tube_assembly_id AND q.received_at >= b.received_at
JOIN f ON q.tube_assembly_id = f.tube_assembly_id
"""
