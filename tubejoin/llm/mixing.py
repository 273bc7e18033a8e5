"""Mix sources to target weights by a low-discrepancy schedule.

Training order is a line of slots. Slot i has the golden-ratio point i; laid
over the sources' cumulative targets, it falls on the source that fills the
slot. Such points leave no gaps, so any stretch of the order has nearly the
target mix. A source's slots are ranked, and its documents, shuffled and repeated end
to end, are cut into as many blocks of equal length, which join the slots by rank.

Every source with words to take has at least one slot, and its blocks are as
long as it needs to take exactly its target, however small it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubejoin.llm.batches import WORD
from tubejoin.llm.numbering import running_total
from tubejoin.llm.storage import packed_once, stored

SLOTS = 1 << 16
WEIGHTS = (1.0, 2.0, 3.0)
MOST_PASSES = 3
GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source: (source_id, source, source_size, target).

    `sizes` has one row per source (source, source_size). Sources by code point, null last, get `weights` in
    turn. Together they share all words; no target passes `most_passes` times its source's size, and what
    that frees is shared among the others by weight. With sources in order of cap / weight, the capped
    ones come first, so one running sum finds the common level of the rest.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    table = sizes.withColumn("source_id", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    table = table.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most_passes)))
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy(F.col("_cap") / F.col("_w"), "source_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    table = table.withColumn("_level", left / weight_left).withColumn("_open", F.col("_cap") > F.col("_w") * F.col("_level"))
    level = F.max(F.when(F.col("_open"), F.col("_level"))).over(everything)
    target = F.when(F.col("_open"), F.col("_w") * level).otherwise(F.col("_cap"))
    return table.select("source_id", "source", "source_size", target.alias("target"))


def schedule(sources: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The slots of each source (source_id, target, drawn): (source_id, rank, place), with places from 0 to 1.

    No source has more slots than words to take, `drawn`; one that takes some but that no point falls on has a slot at a point of its own.
    """
    taking = sources.where("drawn > 0")
    everything = Window.partitionBy(F.lit(0))
    before = F.sum("target").over(everything.orderBy("source_id").rowsBetween(Window.unboundedPreceding, -1))
    starts = taking.select((F.coalesce(before, F.lit(0.0)) / F.sum("target").over(everything)).alias("at"), "source_id", F.lit(None).cast("long").alias("slot"))
    point = lambda i: (i + 1) * F.lit(GOLDEN) - F.floor((i + 1) * F.lit(GOLDEN))
    points = sources.sparkSession.range(slots).select(point(F.col("id")).alias("at"), F.lit(None).cast("long").alias("source_id"), F.col("id").alias("slot"))
    here = F.last("source_id", ignorenulls=True).over(everything.orderBy("at", F.col("slot").asc_nulls_first()))
    won = starts.select("at", F.col("source_id").cast("long"), "slot").unionByName(points).select(here.alias("source_id"), "slot").where("slot is not null and source_id is not null")
    won = won.select("source_id", ((F.col("slot") + 0.5) / slots).alias("place"))
    empty = taking.join(won, "source_id", "left_anti").select("source_id", point(F.col("source_id")).alias("place"))
    ranked = won.unionByName(empty).withColumn("rank", F.row_number().over(Window.partitionBy("source_id").orderBy("place")) - 1)
    return ranked.join(taking.select("source_id", "drawn"), "source_id").where("rank < drawn").select("source_id", "rank", "place")


def mix_documents(docs: DataFrame, slots: int = SLOTS, weights: tuple[float, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """The mix, in pieces of documents: (row, doc_id, source, size, source_size, target, place, first_word, words).

    `row` numbers the rows of `docs`, so that repeated ids stay apart. A piece is `words` words of a document
    from `first_word` on; training order is by `place`, from 0 to 1. A document that the mix leaves out, as any without
    words, has one piece of 0 words and null place. No document comes more than `most_passes` times. Null texts
    have no words; null is a source like others. Other columns of `docs` are ignored. Reruns give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"), F.crc32("text").alias("_crc")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_passes)
    targets = stored(targets.withColumn("drawn", F.round("target").cast("long")), "mix-targets")
    plan = stored(schedule(targets, slots), "mix-schedule")
    n_slots = plan.groupBy("source_id").agg(F.count(F.lit(1)).alias("n_slots"))
    sources = targets.join(n_slots, "source_id", "left").withColumnRenamed("source", "_source")
    known = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = running_total(known, "source_id", F.xxhash64("doc_id", "_crc"), ["doc_id", "_crc", "size"], "size", "_start")

    passes = placed.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))))
    passes = passes.withColumn("_from", F.col("_start") + F.col("_pass") * F.col("source_size"))
    passes = passes.withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("drawn")))
    passes = passes.where("_pass = 0 or _to > _from")
    # The slot of rank r has the words from r * drawn div n_slots on.
    ranks = F.when(F.col("_to") > F.col("_from"), F.sequence(F.expr("((_from + 1) * n_slots - 1) div drawn"), F.expr("(_to * n_slots - 1) div drawn")))
    pieces = passes.withColumn("_rank", F.explode_outer(ranks))
    first = F.greatest(F.col("_from"), F.expr("_rank * drawn div n_slots"))
    pieces = pieces.withColumn("first_word", first - F.col("_from"))
    pieces = pieces.withColumn("words", F.when(F.col("_rank").isNull(), 0).otherwise(F.least(F.col("_to"), F.expr("(_rank + 1) * drawn div n_slots")) - first))
    pieces = pieces.join(plan.withColumnRenamed("rank", "_rank"), ["source_id", "_rank"], "left")
    return pieces.select("row", "doc_id", "source", "size", "source_size", "target", "place", "first_word", "words")


def taken_words(docs: DataFrame) -> DataFrame:
    """Words that the mix takes of each row of `docs`, repeats counted: (doc_id, size, source_size, target, taken)."""
    pieces = mix_documents(docs)
    return pieces.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken")).drop("row")


def draw_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` as often as the mix takes them, rounded to whole texts, in training order. Rows equal in id, source and text count as one."""
    rows = packed_once(docs, ["doc_id", "source", "text"])
    pieces = mix_documents(docs.select(F.xxhash64("doc_id", "source", "text").alias("doc_id"), "source", "text"))
    times = F.round(F.try_divide(F.sum("words"), F.max("size"))).cast("int")
    taken = pieces.groupBy(F.col("doc_id").alias("key")).agg(times.alias("times"), F.array_sort(F.collect_list("place")).alias("places")).where("times > 0")
    copies = taken.select("key", "places", "times", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time"))
    copies = copies.select("key", F.expr("places[cast((time - 1) * size(places) div times as int)]").alias("place"))
    return rows.join(copies, "key").sort("place").select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources with weights 1, 2, 3 in turn takes."""
    return taken_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
