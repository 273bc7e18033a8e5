"""Co-groups: for each key, the rows that each of several inputs has for it.

A group is stored in chunks of bounded size, so no task and no value ever holds
all rows of a very common key. ``unnest_cogroup`` turns groups back into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 10_000


def cogroup(inputs: dict[str, DataFrame], key: str, most: int = CHUNK_ROWS) -> DataFrame:
    """Rows of all ``inputs`` by ``key``: (key, chunk, one array of rows per input).

    Every key of any input appears, with an empty array where an input has no rows. A key with more than ``most`` rows has several
    chunks, with about ``most`` rows in each. A row holds all columns of its input but the key. NULL keys form no group.
    """
    rows = None
    for name, df in inputs.items():
        own = df.where(F.col(key).isNotNull()).select(key, F.struct(*[F.col(c) for c in df.columns if c != key]).alias(name))
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    # At most one key in ``most`` rows is large, so these are few. Chunks are dealt out one by one: a common key fills many tasks.
    large = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most)
    rows = rows.withColumn("_at", F.monotonically_increasing_id()).join(F.broadcast(large), F.col(key) == F.col("_key"), "left")
    chunk = F.coalesce(F.pmod(F.col("_at"), F.ceil(F.col("_rows") / most)), F.lit(0)).alias("chunk")
    return rows.select(key, chunk, *inputs).repartition(key, "chunk").groupBy(key, "chunk").agg(*[F.collect_list(name).alias(name) for name in inputs])


def unnest_cogroup(groups: DataFrame, source: str, key: str) -> DataFrame:
    """One row per row of the input ``source``, merged with one row of every other input in the order of ``groups``' columns.

    The row taken from an input is its least one, the same for all rows of a key. Its columns are added, and replace columns
    of the same name, also with NULL. An input without rows for the key changes nothing. Keys without source rows give none.
    """
    names = [c for c in groups.columns if c not in (key, "chunk")]
    others = [name for name in names if name != source]
    rows = groups.select(key, F.explode(source).alias("_source"))
    fields = {c: F.col(f"_source.{c}") for c in groups.schema[source].dataType.elementType.names}
    if others:
        one = groups.groupBy(F.col(key).alias("_key")).agg(*[F.min(F.array_min(name)).alias(f"_{name}_row") for name in others])
        # The added text keeps Spark from taking both sides as dealt out by key already, so that it can split a common key's rows.
        rows = rows.join(one.withColumn("_key", F.concat("_key", F.lit(""))), F.col(key) == F.col("_key"), "left")
    for name in others:
        for c in groups.schema[name].dataType.elementType.names:
            own = F.col(f"_{name}_row.{c}")
            fields[c] = F.when(F.col(f"_{name}_row").isNotNull(), own).otherwise(fields[c]) if c in fields else own
    return rows.select(key, *[value.alias(c) for c, value in fields.items()])
