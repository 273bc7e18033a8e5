"""Structured Streaming jobs over landed files.

Each job reads a landing folder of Parquet files as a stream, does its work
per micro-batch with built-in operators, and records progress in a
checkpoint folder, so a stop and restart resumes exactly where it stopped:
Spark's checkpoint holds the consumed file offsets and any aggregation
state, and every sink below is either Spark's transactional file sink or a
``foreachBatch`` writer whose output for a batch id is overwritten, never
appended twice, when a batch is replayed.

Jobs return the started ``StreamingQuery``; callers choose the trigger
(for example ``availableNow`` to drain what has landed and stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tubejoin.functions.casts import failing_columns, to_date_strict, to_type_strict
from tubejoin.functions.text import csv_fields, strip_final_cr
from tubejoin.operators.versions import complete_versions, read_version, write_version
from tubejoin.plans.denormalise import enrich
from tubejoin.plans.landed_files import line_is_bad
from tubejoin.plans.publish import merge_latest
from tubejoin.plans.quality import TYPED_QUOTE_FIELDS
from tubejoin.schemas import BILL_SLOT_FIELDS, QUOTE_FIELDS, QUOTE_TYPES, slot_attributes


def landing_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Files landing in ``landing_dir`` (Parquet, given schema) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def versioned_writer(out_dir: str):
    """foreachBatch writer that stores each batch's complete result as a version of ``out_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out_dir, batch_id)

    return write


def quote_counts_by_day(
    quotes: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running quote counts per valid quote date; late rows update old days.
    The counts live in the checkpointed aggregation state; each batch
    publishes the full, updated table as a new version."""
    counts = (
        quotes.select(to_date_strict("quote_date").alias("quote_date"))
        .where(F.col("quote_date").isNotNull())
        .groupBy("quote_date")
        .agg(F.count(F.lit(1)).alias("quote_rows"))
    )
    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(versioned_writer(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


COUNTS_SCHEMA = T.StructType([T.StructField("quote_date", T.DateType()), T.StructField("quote_rows", T.LongType())])


def dedupe_quote_lines(quotes: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each landed quote line once to ``out_dir``, dropping lines read again.

    A line is (src_file, src_line). What is written already is the set of seen lines, so it survives restarts and
    forgets nothing, however late a file lands. Copies share their landing time: a batch is compared only with
    lines of its own landing days, which are folders of the output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.withColumn("landed", F.to_date("received_at")).dropDuplicates(["src_file", "src_line"])
        if any(v < batch_id for v in complete_versions(spark, out_dir)):
            days = fresh.select("landed").distinct()
            seen = spark.read.schema(batch.schema).parquet(out_dir).where(F.col("v") < batch_id)
            seen = seen.withColumn("landed", F.col("landed").cast("date")).join(days, "landed", "left_semi")
            fresh = fresh.join(seen.select("landed", "src_file", "src_line"), ["landed", "src_file", "src_line"], "left_anti")
        whole_days = fresh.select(*batch.columns, "landed").hint("rebalance", "landed")  # else every task writes a file for every day
        whole_days.write.mode("overwrite").partitionBy("landed").parquet(f"{out_dir}/v={batch_id:012d}")

    return _start(quotes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def bad_record_monitor(
    quotes: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per landed quote file: rows and untypable rows, updated as files land."""
    bad = F.size(failing_columns(TYPED_QUOTE_FIELDS)) > 0
    counts = quotes.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad_rows"))
    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(versioned_writer(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


MONITOR_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("rows", T.LongType()), T.StructField("bad_rows", T.LongType())]
)


def split_writer(good_dir: str, bad_dir: str, good_cols, bad_cols):
    """foreachBatch writer sending good rows to ``good_dir`` and bad rows to
    ``bad_dir``, one folder per batch id, so a replayed batch replaces itself."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(~F.col("_bad")).select(*good_cols).write.mode("overwrite").parquet(
                f"{good_dir}/batch={batch_id:012d}"
            )
            batch.where(F.col("_bad")).select(*bad_cols).write.mode("overwrite").parquet(
                f"{bad_dir}/batch={batch_id:012d}"
            )
        finally:
            batch.unpersist()

    return write


def ingest_typed_quotes(
    quotes: DataFrame, good_dir: str, bad_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Type landed quote rows as they arrive: good rows to the typed table,
    rows with an untypable field to the quarantine with the field names."""
    typed = quotes.select(
        *[to_type_strict(F.col(c), QUOTE_TYPES[c]).alias(c) for c in QUOTE_FIELDS],
        "src_file", "src_line", "received_at",
        *[F.col(c).alias(f"raw_{c}") for c in QUOTE_FIELDS],
        failing_columns(TYPED_QUOTE_FIELDS).alias("bad_columns"),
    ).withColumn("_bad", F.size("bad_columns") > 0)
    good_cols = list(QUOTE_FIELDS) + ["src_file", "src_line", "received_at"]
    bad_cols = ["src_file", "src_line", "received_at"] + [F.col(f"raw_{c}").alias(c) for c in QUOTE_FIELDS] + ["bad_columns"]
    writer = (
        typed.writeStream.foreachBatch(split_writer(good_dir, bad_dir, good_cols, bad_cols))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def ingest_landed_quote_lines(
    lines: DataFrame, good_dir: str, bad_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load landed quote lines (``feed_lines`` rows) as they arrive: header and
    empty lines skipped, CSV split, good lines typed, bad lines quarantined
    with their problem."""
    data = (
        lines.where((F.col("feed") == "price_quote") & (F.col("line_no") > 1))
        .withColumn("line", strip_final_cr("line"))
        .where(F.col("line") != "")
        .withColumn("fields", csv_fields("line"))
        .withColumn("field_count", F.size("fields"))
    )
    typed = data.select(
        "src_file",
        "line_no",
        "line",
        *[to_type_strict(F.get(F.col("fields"), i), QUOTE_TYPES[n]).alias(n) for i, n in enumerate(QUOTE_FIELDS)],
        line_is_bad("price_quote", F.col("fields"), F.col("field_count")).alias("_bad"),
        F.when(F.col("field_count") != len(QUOTE_FIELDS), F.lit("field_count")).otherwise(F.lit("unparsable")).alias("problem"),
    )
    good_cols = ["src_file", "line_no", *QUOTE_FIELDS]
    bad_cols = ["src_file", "line_no", "line", "problem"]
    writer = (
        typed.writeStream.foreachBatch(split_writer(good_dir, bad_dir, good_cols, bad_cols))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def bill_upserts(bills: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of landed bill rows into the current bills kept in ``out_dir``.

    The latest landed row per assembly wins. Each batch writes a version of its own, built on the one before it, so
    a stop at any time loses nothing and a batch that runs again replaces only its own version.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(out_dir, batch_id, batch, "tube_assembly_id", BILL_SLOT_FIELDS)

    return _start(bills.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger)


def denormalise_quote_stream(
    quotes: DataFrame,
    bill_one: DataFrame,
    comp_one: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Enrich landing quotes with the current bill and slot-1 component
    (static lookups with one row per key, joined stream-to-static) and append
    the records, with their lineage, to ``out_dir``."""
    enriched = enrich(quotes, bill_one, comp_one, (1,))
    cols = list(QUOTE_FIELDS) + list(BILL_SLOT_FIELDS) + slot_attributes(1) + ["src_file", "src_line", "received_at"]
    writer = (
        enriched.select(*cols).writeStream.outputMode("append").format("parquet").option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)
