"""Exact top-k inner-product search in three phases with a uniform threshold.

Candidates are dealt into blocks; a block keeps each vector in slices, and a
slice gives every query a list of local scores. Three passes find the answer:

1. each block resolves the best few entries of its local lists; the k-th best
   of these true scores over all blocks is a safe cutoff for the query;
2. a vector that reaches cutoff c must reach c / m in at least one of its m
   slices: blocks collect just the entries that do;
3. the remaining slices of those entries are added up, and what reaches the
   cutoff is the answer.

Equal vectors are one candidate with the smallest ids of its copies, so a very
common vector costs one comparison. Queries meet candidates block by block, each
task reading its own blocks, so that no process ever holds all queries or vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubejoin.llm.storage import stored

BLOCK = 4096
SLICES = 2
# Queries whose scores with a block are in memory at once.
TOGETHER = 64


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows, short ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices of whole numbers in the smallest type that holds all their inner products exactly."""
    most = np.nanmax(np.abs(a), initial=0) * np.nanmax(np.abs(b), initial=0) * a.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return a.astype(kind), b.astype(kind)


def _best_entries(local: list[np.ndarray], cutoffs: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, id, score) of the first k entries of each query.

    `local` has a matrix of scores for each slice, with a row for each query. Without cutoffs (NaN) just the k best
    entries of each local list are added up, else those that have an even share of the cutoff in one of the lists.
    """
    if np.isnan(cutoffs).any():
        cutoffs = np.full(len(cutoffs), -np.inf)
        least = [np.partition(p, -k, axis=1)[:, -k] if p.shape[1] > k else cutoffs for p in local]
    else:
        least = [cutoffs / len(local)] * len(local)
    floats = np.result_type(local[0], np.float32)
    query, entry = np.nonzero(np.any([p >= x.astype(floats)[:, None] for p, x in zip(local, least)], axis=0))
    score = sum(p[query, entry] for p in local)
    enough = score >= cutoffs[query]
    query, found, score = query[enough], ids[entry[enough]], score[enough]
    order = np.lexsort((found, -score, query))
    order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return query[order], found[order], score[order]


def _search_blocks(k: int, slices: int):
    """Best entries of each pair of a query block and a candidate block."""

    def found(q_ids: pa.Array, q_vectors: pa.ListArray, q_cutoffs: pa.Array, c_ids: pa.Array, c_vectors: pa.ListArray) -> Iterator[list[np.ndarray]]:
        width = max(v.value_lengths().to_numpy().max() for v in (q_vectors, c_vectors))
        queries, candidates = _exact(_matrix(q_vectors, width), _matrix(c_vectors, width))
        q_ids, q_cutoffs, c_ids = (x.to_numpy() for x in (q_ids, q_cutoffs, c_ids))
        edges = np.linspace(0, width, slices + 1).astype(int)
        for at in range(0, len(queries), TOGETHER):
            some = slice(at, at + TOGETHER)
            local = [queries[some, a:b] @ candidates[:, a:b].T for a, b in zip(edges, edges[1:])]
            query, candidate, score = _best_entries(local, q_cutoffs[some], c_ids, k)
            yield [q_ids[some][query], candidate, score.astype(np.int64)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*(batch.column(c) for c in ("q_ids", "q_vectors", "q_cutoffs", "c_ids", "c_vectors"))):
                columns = zip(*found(*(x.values for x in pair)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["query", "candidate", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int, block: int = BLOCK, slices: int = SLICES) -> DataFrame:
    """The k highest inner products of each query with all other rows: (query_id, rank, vec_id, score).

    Both tables have vec_id (long) and vector (array of long); `queries` are rows of `vectors`. Ties go to the
    smaller vec_id. A query doesn't find its own vec_id; with fewer than k others it finds all. Vectors of unequal
    length are padded with zeros. Rows with a null id or vector are left out; repeated rows count once.
    """
    rows = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = rows.distinct().withColumn("_n", order).where(F.col("_n") <= k + 1)  # k others, and perhaps the query itself
    kinds = stored(first.groupBy("vector").agg(F.min("vec_id").alias("kind"), F.sort_array(F.collect_list("vec_id")).alias("members")), "search-kinds")
    asked = queries.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    asked = stored(asked.join(kinds.select("vector", "kind").hint("merge"), "vector"), "search-queries")
    n = max(1, -(-kinds.count() // block))
    q_kinds = asked.select("kind", "vector").distinct()
    q_blocks = max(1, -(-q_kinds.count() // block))

    def packed(df: DataFrame, count: int, names: list[str]) -> DataFrame:
        """Rows in `count` blocks, each in a partition of its own; a column's values are a list named after it in `names`."""
        at = F.pmod(F.xxhash64("kind"), F.lit(count)).cast("int").alias("_at")
        blocks = df.groupBy(at).agg(F.collect_list(F.struct(*df.columns)).alias("_rows")).repartitionById(count, "_at")
        return blocks.select(*[F.col(f"_rows.{c}").alias(name) for c, name in zip(df.columns, names)])

    shelves = packed(kinds.select("kind", "vector"), n, ["c_ids", "c_vectors"])  # shuffled once for both passes

    def ask(these: DataFrame) -> DataFrame:
        groups = packed(these.select("kind", "vector", "cutoff"), q_blocks, ["q_ids", "q_vectors", "q_cutoffs"])
        pairs = shelves.hint("shuffle_replicate_nl").crossJoin(groups)
        return pairs.mapInArrow(_search_blocks(k + 1, slices), "query long, candidate long, score long")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "candidate")
    lists = ask(q_kinds.withColumn("cutoff", F.lit(float("nan"))))
    highest = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    cutoffs = lists.select("query", "score").withColumn("_n", highest).where(F.col("_n") <= k + 1)
    # With fewer than k + 1 kinds in reach every score counts, so the cutoff stays open.
    cutoffs = cutoffs.groupBy("query").agg(F.when(F.count(F.lit(1)) > k, F.min("score").cast("double")).otherwise(F.lit(float("-inf"))).alias("cutoff"))
    found = ask(q_kinds.join(cutoffs, F.col("kind") == F.col("query")).drop("query"))
    found = found.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).drop("_n")

    members = kinds.select(F.col("kind").alias("candidate"), "members")
    copies = found.join(members, "candidate").select("query", "score", F.explode("members").alias("vec_id"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    copies = copies.withColumn("_n", F.row_number().over(ranked)).where(F.col("_n") <= k + 1).drop("_n")
    named = asked.select(F.col("vec_id").alias("query_id"), F.col("kind").alias("query"))
    hits = named.join(copies, "query").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); vectors null or holding null or non-finite components are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = table.where(F.col("embedding").isNotNull()).where(~bad)
    return whole.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
