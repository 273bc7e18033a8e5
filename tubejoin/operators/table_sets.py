"""Tables that are replaced together.

A set is a folder. Each table's rows lie in a folder of their own, and a commit
file names the folders that make up the set. Commit files are numbered and come
into being by a rename, so a reader sees either all new tables or all old ones,
whenever a run stops. Folders of earlier commits stay for readers that still use
them; whoever runs the store decides when to delete them.

Catalog tables can point at a set. They are moved after the commit, one by one; a
run that stops in between is put right by calling ``register_tables`` again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"


def _files(spark: SparkSession, folder: str):
    """Hadoop's file system for ``folder`` and its Path class."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def last_commit(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number of the set's last commit, and its tables by name with ``path`` and ``schema``; (0, {}) before the first."""
    fs, path = _files(spark, folder)
    if not fs.exists(path(f"{folder}/{COMMITS}")):
        return 0, {}
    names = [status.getPath().getName() for status in fs.listStatus(path(f"{folder}/{COMMITS}"))]
    numbers = [int(name[:-5]) for name in names if name.endswith(".json")]
    if not numbers:
        return 0, {}
    text = spark.read.text(f"{folder}/{COMMITS}/{max(numbers):012d}.json", wholetext=True).first()[0]
    return max(numbers), json.loads(text)


def write_member(df: DataFrame, folder: str, name: str) -> tuple[dict, int]:
    """Write the rows of a table of the set ``folder``. They take effect with a commit of the entry returned; the other value is their number."""
    own, rows = f"{name}-{uuid.uuid4().hex[:12]}", Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/{own}")
    return {"path": own, "schema": df.schema.jsonValue()}, int(rows.get["rows"])


def commit(spark: SparkSession, folder: str, members: dict[str, dict], after: int) -> int:
    """Make ``members`` the tables of their names; other tables of the set stay as they are.

    ``after`` is the number of the commit that the work started from. Fails if another one has come since.
    """
    number, current = last_commit(spark, folder)
    fs, path = _files(spark, folder)
    unnamed, final = path(f"{folder}/{COMMITS}/.{uuid.uuid4().hex}"), path(f"{folder}/{COMMITS}/{after + 1:012d}.json")
    out = fs.create(unnamed)
    out.write(bytearray(json.dumps({**current, **members}).encode()))
    out.close()
    if number != after or fs.exists(final) or not fs.rename(unnamed, final):
        raise RuntimeError(f"another run has replaced tables in {folder}")
    return after + 1


def read_member(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the set as of its last commit."""
    entry = last_commit(spark, folder)[1][name]
    return spark.read.schema(T.StructType.fromJson(entry["schema"])).parquet(f"{folder}/{entry['path']}")


def register_tables(spark: SparkSession, folder: str, database: str) -> None:
    """Point the catalog tables of ``database`` at the set's last commit, making those that are missing."""
    for name, entry in last_commit(spark, folder)[1].items():
        table, location = f"{database}.{name}", f"{folder}/{entry['path']}"
        schema = T.StructType.fromJson(entry["schema"])
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} isn't a table of this set")
            if [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in schema]:
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                continue
            spark.sql(f"DROP TABLE {table}")  # its rows lie in the set and stay
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)
