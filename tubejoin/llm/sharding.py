"""Assign rows to shards by a hierarchical weighted hash tree.

A key walks down from region to rack to shard. At each level every child draws
a number from the key's hash, scaled by the child's weight, and the smallest
draw wins, so a child gets keys in proportion to its weight. A draw depends on
nothing but key and child: when weights change below one node, only keys that
enter or leave that node's subtree move. The walk is one column expression:
no shuffle, no Python, and a hot key costs as much as any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.llm.numbering import running_total

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def regular_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """Shards of weight 1, `per_rack` to a rack and `racks` racks to a region; the last ones may be partly filled."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // per_rack
        tree.setdefault(f"region-{rack // racks}", {}).setdefault(f"rack-{rack}", {})[s] = 1.0
    return tree


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own: rows move into that shard and nowhere else."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (int) of a key. Null keys all go to one shard; children of weight 0 get nothing."""
    if _weight(tree) <= 0:
        raise ValueError("no shard has a weight above 0")
    levels: list[list[Column]] = [[], [], []]  # for each level, the children of its nodes

    def add(node, path: str, depth: int) -> int:
        """The node's number within its level."""
        inner = [(name, c, f"{path}/{name}") for name, c in node.items() if _weight(c) > 0]
        ids = [add(c, p, depth + 1) if isinstance(c, dict) else int(name) for name, c, p in inner]
        children = [F.struct(F.lit(i).alias("id"), F.lit(p).alias("name"), F.lit(float(_weight(c))).alias("weight")) for i, (_, c, p) in zip(ids, inner)]
        levels[depth].append(F.array(*children))
        return len(levels[depth]) - 1

    add(tree, "", 0)

    def draw(child: Column) -> Column:
        """An exponential draw with the child's weight as its rate, from the key's hash for this child."""
        unit = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + F.lit(0.5)) / F.lit(float(2**52))
        return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["id"].alias("id"))

    node = F.lit(0)
    for nodes in levels:
        node = F.array_min(F.transform(F.get(F.array(*nodes), node), draw))["id"]
    return node


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row of `docs` in a shard of `tree`, and tell where `grown` would place it.

    Returns, for each row, the key, size (UTF-8 bytes of the text plus 16), text_crc32, law ('key': the key
    and the tree decide), shard, slot (place within the shard, gapless from 0) and grown_shard.
    Null texts have no bytes and checksum 0. Rows with equal key and text are counted before the
    shuffle and take neighbouring slots, so many copies of a row are one row to number. Other columns are ignored.
    """
    bytes_ = F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    rows = docs.select(F.col(key), (F.octet_length(bytes_) + 16).cast("long").alias("size"), F.crc32(bytes_).alias("text_crc32"))
    kinds = rows.groupBy(key, "size", "text_crc32").agg(F.count(F.lit(1)).alias("_copies"))
    kinds = kinds.withColumn("shard", shard_of(F.col(key), tree)).withColumn("grown_shard", shard_of(F.col(key), grown))
    order = F.xxhash64(key, "size", "text_crc32")
    placed = running_total(kinds, "shard", order, [key, "size", "text_crc32"], "_copies", "_slot")
    slots = F.explode(F.sequence(F.col("_slot"), F.col("_slot") + F.col("_copies") - 1)).alias("slot")
    return placed.select(key, "size", "text_crc32", F.lit("key").alias("law"), "shard", slots, "grown_shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards, with the shard each would have if a 41st were added."""
    tree = regular_tree(40)
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tree, with_region(tree, 40))
