"""Record sinks: dictionary-style text lines, JSON lines and a file manifest.

Records repeat their column names and, for each quote, a whole bill, so their
files are many times larger than the tables. They are written with gzip unless
told otherwise; Spark and Hadoop tools read such files as plain text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.functions.text import dict_record


@contextmanager
def open_writers(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Let each task of a partitioned write keep a file open for each of ``partitions`` values.

    Otherwise Spark sorts all rows of a task by partition first, whole rows in memory, to have one file open at a time.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, max(partitions, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_text_records(df: DataFrame, out_dir: str, mode: str = "overwrite", compression: str = "gzip") -> None:
    """One ``{'name': 'value', ...}`` line per row, NULL columns left out."""
    df.select(dict_record(df.columns).alias("value")).write.mode(mode).option("compression", compression).text(out_dir)


def write_json_records(df: DataFrame, out_dir: str, mode: str = "overwrite", compression: str = "gzip") -> None:
    """One JSON object per row, keys in column order, NULL columns left out."""
    df.write.mode(mode).option("ignoreNullFields", True).option("compression", compression).json(out_dir)


def record_files(spark: SparkSession, records_dir: str) -> DataFrame:
    """Paths of the non-empty data files in ``records_dir``; file contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(records_dir)
        .where(F.col("length") > 0)
        .select("path")
    )


def write_manifest(spark: SparkSession, records_dir: str, manifest_path: str) -> DataFrame:
    """Write the list of ``records_dir``'s record files, one path per line, to
    the text file ``manifest_path`` (a ``.json`` name, as the text job used).

    The list has one line per output file, so it is small and is written
    through the Hadoop file system from the driver. Returns the listed paths.
    """
    paths = record_files(spark, records_dir)
    listed = sorted(r.path for r in paths.collect())
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(manifest_path)
    fs = target.getFileSystem(conf)
    stream = fs.create(target, True)
    try:
        stream.write(bytearray("".join(p + "\n" for p in listed).encode("utf-8")))
    finally:
        stream.close()
    return spark.createDataFrame([(p,) for p in listed], "path string")


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    return spark.read.text(manifest_path).select(F.col("value").alias("path"))
