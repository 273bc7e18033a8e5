"""Join of near-duplicate texts by the Jaccard similarity of their word n-grams.

Two sets of similarity t or more share an n-gram among the first
n - ceil(t n) + 1 of each, whatever order the n-grams are put in, if it is the
same for all sets. Candidates must pass this test under several orders:

* rarest first, by a join on the n-grams. Rare ones tell texts apart, so shared
  passages and phrases make no candidates;
* by ascending and by descending hash, checked for each candidate pair.

Pairs that pass all are verified on the whole sets.

Equal sets are one node, however many rows have them. Families of near copies
don't make all pairs either: members are first compared with a few leaders, and
pairs that have a leader in common need no link of their own to be connected.
Other pairs must pass a test on the leader before they are made: distances
(one less the similarity) obey the triangle inequality, so a set can only be
similar to followers that are about as far from their leader as it is itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.llm.batches import mix, pieces, texts, word_hashes
from tubejoin.llm.components import components
from tubejoin.llm.storage import packed_once, stored

WORDS = 5
PERCENT = 80
SHARE = 0.3
LEADERS = 2
MOST_SENT = 1_000_000


def _sets(strings: pa.LargeStringArray) -> Iterator[np.ndarray]:
    """The sorted set of n-gram hashes of each text; one with fewer words has its whole sequence as the only member."""
    words, offsets = word_hashes(pc.ascii_lower(strings))
    grams = words[: max(0, len(words) - WORDS + 1)]
    for i in range(1, WORDS):
        grams = mix(grams, words[i : i + len(grams)])
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        if stop - start >= WORDS:
            yield np.unique(grams[start : stop - WORDS + 1])
        elif stop > start:
            whole = words[start : start + 1]
            for i in range(start + 1, stop):
                whole = mix(whole, words[i : i + 1])
            yield mix(whole, np.array([stop - start], np.uint64))
        else:
            yield words[:0]


def ngram_sets(docs: DataFrame, share: float | None = None) -> DataFrame:
    """The n-gram set of each row of `docs` (doc_id, text): (doc_id, node, n, grams).

    `node` is a 64-bit hash of the set, null if it is empty; `grams` holds the members in the lowest `share` of the hash range, null without a share.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    most = np.uint64(min((share or 0) * 2.0**64, 2.0**64 - 2048))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets = list(_sets(texts(piece)))
            nodes = [int(mix(s, s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
            grams = pa.nulls(len(sets), pa.list_(pa.int64()))
            if share:
                low = [s if share >= 1 else s[: np.searchsorted(s, most)] for s in sets]
                ends = np.cumsum([0, *map(len, low)]).astype(np.int32)
                grams = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(low).view(np.int64)))
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(nodes, pa.int64()), pa.array([*map(len, sets)], pa.int64()), grams], ["doc_id", "node", "n", "grams"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, node long, n long, grams array<long>")


def _prefix(n: Column) -> Column:
    """Members of a set of n, of which a similar set must hold at least one."""
    return n - F.ceil(n * PERCENT / 100) + 1


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the similarity of their sets: (a, b, alike)."""
    side = lambda name: sets.select(F.col("node").alias(f"_{name}"), F.col("grams").alias(f"{name}_grams"))
    both = pairs.join(side("a"), F.col("a") == F.col("_a")).join(side("b"), F.col("b") == F.col("_b"))
    common = F.size(F.array_intersect("a_grams", "b_grams"))
    return both.select("a", "b", (common / (F.size("a_grams") + F.size("b_grams") - common)).alias("alike"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar, after the tests by ascending and descending hash: (a, b, alike)."""
    orders = sets.select("node", "n", F.slice("grams", F.lit(1), _prefix(F.col("n")).cast("int")).alias("up"), F.slice("grams", (F.col("n") - _prefix(F.col("n")) + 1).cast("int"), _prefix(F.col("n")).cast("int")).alias("down"))
    side = lambda name, t: t.select(*[F.col(c).alias(f"{name}_{c}") for c in t.columns])
    near = pairs.join(side("a", orders), F.col("a") == F.col("a_node")).join(side("b", orders), F.col("b") == F.col("b_node"))
    near = near.where(F.arrays_overlap("a_up", "b_up") & F.arrays_overlap("a_down", "b_down")).select("a", "b")
    return _compared(near, sets).where(F.col("alike") >= PERCENT / 100)


def _may_link(n: str, k: str, other_n: str, other_k: str) -> Column:
    """Whether sets of n members can be similar if only k of them are in any other set."""
    common = F.least(k, other_k)
    return 100 * common >= PERCENT * (F.col(n) + F.col(other_n) - common)


def _early(at: str, n: str, other_n: str) -> Column:
    """Whether place `at` in the order is among the first of n members that similar sets of these sizes must share."""
    common = F.ceil((F.col(n) + F.col(other_n)) * PERCENT / (100 + PERCENT))
    return F.col(at) <= F.col(n) - common + 1


def similar_links(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that connect all similar sets of `docs`; `rows` is ngram_sets(docs)."""
    # A set with too many n-grams that no other set has can't be similar to any. The lowest part of the hash range shows most of them.
    low = ngram_sets(docs, SHARE).select("node", F.explode("grams").alias("gram"))
    holders = low.groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("_last"))
    alone = holders.where("node = _last").groupBy("node").agg(F.count(F.lit(1)).alias("_alone"))
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    open_ = nodes.join(alone, "node", "left").where(F.coalesce("_alone", F.lit(0)) < _prefix(F.col("n")))
    open_ = stored(open_.select(F.xxhash64("doc_id").alias("_key")).distinct(), "join-open")
    if open_.count() <= MOST_SENT:  # few numbers go to the texts; many, and the texts meet them in a shuffle
        open_ = F.broadcast(open_)
    sets = stored(ngram_sets(docs.withColumn("_key", F.xxhash64("doc_id")).join(open_, "_key", "left_semi"), 1).where("n > 0").select("node", "n", "grams"), "join-sets")

    grams = sets.select("node", "n", F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_count")).where("_count > 1")
    shared = grams.join(counts, "gram").groupBy("node", "n").agg(F.sort_array(F.collect_set(F.struct("_count", "gram"))).alias("_shared"))
    room = _prefix(F.col("n")) - (F.col("n") - F.size("_shared"))
    first = shared.where(room > 0).select("node", "n", F.size("_shared").alias("k"), F.posexplode(F.slice("_shared", F.lit(1), room.cast("int"))["gram"]).alias("at", "gram"))
    first = first.withColumn("at", F.col("n") - F.col("k") + F.col("at") + 1)  # members that no other set has come first
    first = stored(first, "join-prefixes")

    links, labels = [], first.select("node", "n", "k").distinct()
    for i in range(LEADERS):
        # What a family was copied from has few members of its own, so the first leader is the one with the fewest.
        rank = F.xxhash64("node") if i else F.col("n") - F.col("k")
        order = F.struct(rank.alias("rank"), "node", "n", "k")
        leaders = first.groupBy("gram").agg(F.min(order).alias("_lead"), F.count(F.lit(1)).alias("_count")).where("_count > 1")
        pairs = first.join(leaders, "gram").where((F.col("node") != F.col("_lead.node")) & _may_link("n", "k", "_lead.n", "_lead.k") & _early("at", "n", "_lead.n"))
        found = stored(_verified(pairs.select(F.col("node").alias("a"), F.col("_lead.node").alias("b")).distinct(), sets), f"join-leaders-{i}")
        links.append(found)
        # Everyone follows the first of the leaders similar to it; a leader without one follows itself.
        follow = found.groupBy("a").agg(F.min(F.struct("b", "alike")).alias("_to"))
        labels = labels.join(follow, F.col("node") == F.col("a"), "left").withColumn(f"label_{i}", F.coalesce("_to.b", "node"))
        labels = labels.withColumn(f"alike_{i}", F.coalesce("_to.alike", F.lit(1.0))).drop("a", "_to")

    # What is left: pairs that share a prefix member, but no leader. In each group, only those outside its largest following look for partners.
    labels = stored(labels, "join-labels")
    members = first.select("node", "gram", "at").join(labels, "node")
    following = stored(members.groupBy("gram", "label_0").agg(F.count(F.lit(1)).alias("_count"), F.min("n").alias("_n")), "join-followings")
    largest = following.groupBy("gram").agg(F.max(F.struct("_count", "label_0"))["label_0"].alias("_largest"), F.count(F.lit(1)).alias("_labels")).where("_labels > 1")
    seekers = members.join(largest, "gram").where(F.col("label_0") != F.col("_largest"))
    # They look at leaders first. Where b follows c, a can't be similar to b unless it is within twice the distance of c.
    others = following.select("gram", F.col("label_0").alias("b"), "_n")
    near = seekers.join(others, "gram").where((F.col("label_0") != F.col("b")) & _may_link("n", "k", "_n", "n") & _early("at", "n", "_n"))
    distance = 1 - PERCENT / 100 + 1e-9
    near = stored(_compared(near.select(F.col("node").alias("a"), "b").distinct(), sets).where(F.col("alike") >= 1 - 2 * distance), "join-near-leaders")
    asking = near.join(labels, F.col("a") == F.col("node")).select("a", F.col("b").alias("leader"), "alike", "n", "k", F.col("label_1").alias("_label_1"))
    followers = labels.select(F.col("node").alias("b"), F.col("label_0").alias("leader"), "alike_0", F.col("n").alias("_n"), F.col("k").alias("_k"), "label_1")
    close = F.abs(F.col("alike") - F.col("alike_0")) <= distance
    pairs = asking.join(followers, "leader").where(close & (F.col("a") != F.col("b")) & (F.col("label_1") != F.col("_label_1")) & _may_link("n", "k", "_n", "_k"))
    rest = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links.append(_verified(rest, sets))
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out.select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of similar texts among `docs` (doc_id, text): (doc_id, n_shingles, component_id), one row for each of `docs`.

    Two texts are linked if the sets of their 5-word n-grams (A to Z in lower case) have a Jaccard similarity of at
    least 0.8. component_id is the smallest doc_id that links lead to. Texts that are null or have no words are linked
    with nothing. Sets and n-grams are told apart by 64-bit hashes. Other columns are ignored.
    """
    rows = stored(ngram_sets(docs).select("doc_id", "node", F.col("n").alias("n")), "join-rows")
    joined = components(similar_links(docs, rows))
    ids = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("_id"))
    ids = ids.join(joined.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select("node", "_id", F.coalesce("component", "node").alias("component"))
    ids = stored(ids, "join-ids")
    least = ids.groupBy("component").agg(F.min("_id").alias("component_id"))
    named = ids.join(least, "component").select(F.col("node").alias("_node"), "component_id")
    found = rows.join(named, F.col("node") == F.col("_node"), "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group the one with the smallest doc_id. Null ids come first; of rows equal in id and text one stays."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("doc_id", "text").alias("key")).alias("doc_id"), "text")
    first = near_duplicates(keyed).where("doc_id = component_id").select("doc_id.key").distinct()
    return packed_once(docs, ["doc_id", "text"]).join(first, "key", "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
