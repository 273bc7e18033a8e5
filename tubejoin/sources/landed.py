"""Landed CSV files as lines of text.

Two forms are supported:

* ``feed_lines``: a table of raw lines (``src_file``, ``line_no``, ``feed``,
  ``line``, ``received_at``), one row per line of each landed file;
* plain text files, read with Spark's CSV reader in a mode that keeps each line
  whole and drops the first line of every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.functions.text import csv_fields, strip_final_cr

# Separator the whole-line reader splits on. No feed uses it, so a line is one field.
LINE_SEPARATOR = "\u0001"


def data_lines(feed_lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Every line after each file's header line, one final carriage return dropped.

    Empty lines, lines of spaces and repeated header lines are kept as data.
    """
    df = feed_lines if feed is None else feed_lines.where(F.col("feed") == feed)
    return df.where(F.col("line_no") > 1).withColumn("line", strip_final_cr("line"))


def header_lines(feed_lines: DataFrame) -> DataFrame:
    """Line 1 of each file, one final carriage return dropped."""
    return feed_lines.where(F.col("line_no") == 1).select(
        "src_file", "feed", strip_final_cr("line").alias("line")
    )


def csv_data_lines(feed_lines: DataFrame, feed: str | None) -> DataFrame:
    """The data lines a CSV loader reads: header and empty lines skipped, with
    the quote-aware field values and their count."""
    return (
        data_lines(feed_lines, feed)
        .where(F.col("line") != "")
        .withColumn("fields", csv_fields("line"))
        .withColumn("field_count", F.size("fields"))
    )


def read_text_lines(spark: SparkSession, path) -> DataFrame:
    """Lines of text files under ``path``, each file's first line dropped.

    Columns: ``src_file``, ``file_offset`` (the split's start in the file) and
    ``line``. Blank lines are skipped. Order within a file follows
    ``file_offset`` then ``line_pos``, a per-task increasing id.
    """
    return (
        spark.read.schema("line string")
        .option("header", True)
        .option("sep", LINE_SEPARATOR)
        .option("quote", "")
        .option("escape", "")
        .option("comment", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000null\u0000")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
        .select(
            F.col("_metadata.file_path").alias("src_file"),
            F.col("_metadata.file_block_start").alias("file_offset"),
            F.monotonically_increasing_id().alias("line_pos"),
            F.coalesce(F.col("line"), F.lit("")).alias("line"),
        )
    )
