"""Collocations: phrases whose words occur together more often than chance, by language.

1. Texts become chunks of word codes, each chunk with a word list of its own.
2. Words as frequent as a phrase must be get numbers; chunks look these up.
3. Each chunk counts its pairs and triples of such words in quotient filters,
   one for each range of quotients. Ranges are so many that the filters of a range,
   merged from all chunks, stay of bounded size however large a language is.
4. What is frequent enough is scored against the counts of its parts.

A phrase can't be more frequent than its words, so nothing is lost by leaving rare words without a number.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubejoin.llm import quotient_filter
from tubejoin.llm.batches import pieces, texts, word_codes
from tubejoin.llm.numbering import running_total
from tubejoin.llm.storage import stored

LEAST_COUNT = 10
INSIDE_PERCENT = 50
MOST_RANKED = 2000
SCALE = 1_000_000
STOP = "."  # stands for the end of a piece; no word holds it
PIECE_END = r"[.,;:!?\x0A-\x0D]"
CHUNK_BYTES = 4_000_000
RANGE_ENTRIES = 1_000_000


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts as codes into their chunk's word list: (chunk, lang, codes, words, counts)."""
    names = ["chunk", "lang", "codes", "words", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=CHUNK_BYTES):
            langs, strings = pc.fill_null(piece.column(0), "und"), texts(piece)
            for lang in pc.unique(langs).to_pylist():
                own = pc.replace_substring_regex(pc.ascii_lower(strings.filter(pc.equal(langs, lang))), PIECE_END, f" {STOP} ")
                ends = pa.repeat(pa.scalar(f" {STOP}", pa.large_string()), len(own))
                codes, words, _ = word_codes(pc.binary_join_element_wise(own, ends, pa.scalar("", pa.large_string())))
                counts = np.bincount(codes, minlength=len(words))
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                columns = [pa.array([uuid.uuid4().hex]), pa.array([lang]), pa.array([quotient_filter.by_byte(codes.astype(np.uint32))]), whole(words.cast(pa.string())), whole(pa.array(counts, pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("lang").cast("string").alias("lang"), "text").mapInArrow(run, "chunk string, lang string, codes binary, words array<string>, counts array<long>")


def _filters(chunks: DataFrame) -> DataFrame:
    """Pairs and triples of numbered words in each chunk (lang, codes, n_words, numbers, ranges): (lang, range, filter)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lang, codes, n_words, numbers, ranges = (column[i] for column in batch.columns)
                numbers, ranges = numbers.values, ranges.as_py()
                if pc.max(numbers.field("number")).as_py() >= 2**quotient_filter.BITS:
                    raise OverflowError("more frequent words than word numbers")
                table = np.zeros(n_words.as_py(), np.uint32)
                table[numbers.field("at").to_numpy()] = numbers.field("number").to_numpy()
                words = np.append(table[quotient_filter.from_bytes_of(codes.as_buffer(), np.uint32, codes.as_buffer().size // 4)], np.zeros(2, np.uint32))
                first, second, third = words[:-2], words[1:-1], words[2:]
                pairs = (first > 0) & (second > 0)
                triples = pairs & (third > 0)
                grams = [np.append(x[pairs], x[triples]) for x in (first, second)] + [np.append(np.zeros(pairs.sum(), np.uint32), third[triples])]
                quotient, remainder, count = quotient_filter.counted(*quotient_filter.split_keys(*grams))
                place = (quotient.astype(np.uint64) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                first = np.flatnonzero(np.diff(place, prepend=-1))
                parts = [quotient_filter.to_bytes(quotient[a:b], remainder[a:b], count[a:b]) for a, b in zip(first, [*first[1:], len(place)])]
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(first)), pa.array(place[first]), pa.array(parts, pa.binary())], ["lang", "range", "filter"])
            pa.default_memory_pool().release_unused()

    return chunks.select("lang", "codes", "n_words", "numbers", "ranges").mapInArrow(run, "lang string, range long, filter binary")


def _merged(filters: DataFrame, least: int) -> DataFrame:
    """Entries of the merged filters of each range with a count of at least `least`: (lang, first, second, third, a)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, own in zip(batch.column("lang"), batch.column("filters")):
                parts = [quotient_filter.from_bytes(f.as_buffer()) for f in own.values]
                quotient, remainder, count = quotient_filter.counted(*map(np.concatenate, zip(*parts)))
                often = count >= least
                keys = quotient_filter.join_keys(quotient[often], remainder[often])
                columns = [pa.repeat(lang, int(often.sum())), *[pa.array(k.astype(np.int64)) for k in keys], pa.array(count[often])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "first", "second", "third", "a"])

    groups = filters.groupBy("lang", "range").agg(F.collect_list("filter").alias("filters")).select("lang", "filters")
    return groups.mapInArrow(run, "lang string, first long, second long, third long, a long")


def _ratio(a: str, left: Column, right: Column) -> Column:
    """floor(SCALE * a * a / (left * right)), exact: what a division leaves over is taken off before dividing."""
    wide = lambda c: c.cast("decimal(19,0)")
    above, below = (wide(F.col(a)) * wide(F.col(a)) * F.lit(SCALE)).cast("decimal(38,0)"), (wide(left) * wide(right)).cast("decimal(38,0)")
    return ((above - above % below) / below).cast("long")


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, inside_percent: int = INSIDE_PERCENT, most: int = MOST_RANKED) -> DataFrame:
    """The best phrases of 2 and 3 words of each language in `docs` (lang, text): (lang, rank, phrase, a, l, r, n, score).

    Words are runs without spaces and tabs, A to Z in lower case; a phrase never reaches over punctuation or a line's end.
    `a` is how often it occurs, at least `least` times; n is the number of all words. Cut in two, its parts occur l and r times,
    which gives floor(1,000,000 a a / (l r)); the cut with the lowest score counts, the earlier one of equals. A pair is left out if a
    triple around it occurs at least `inside_percent` percent as often. Of equal scores, the more frequent phrase comes first, then
    the first by code point. A null language is `und`; null and empty texts have no words. Other columns are ignored.
    """
    chunks = stored(_chunks(docs), "phrases-chunks")
    listed = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("_w")).select("lang", "_w.words", "_w.counts").where((F.col("words") != STOP) & (F.col("counts") > 0))
    words = stored(listed.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("f")), "phrases-words")
    sizes = stored(words.groupBy("lang").agg(F.sum("f").alias("n")), "phrases-sizes")
    numbered = running_total(words.where(F.col("f") >= least).withColumn("_one", F.lit(1)), "lang", F.xxhash64("word"), ["word"], "_one", "_before")
    numbered = stored(numbered.select("lang", "word", "f", (F.col("_before") + 1).alias("number")), "phrases-numbers")

    asked = chunks.select("chunk", "lang", F.posexplode("words").alias("at", "word"))
    known = asked.join(numbered, ["lang", "word"]).groupBy("chunk").agg(F.collect_list(F.struct("at", "number")).alias("numbers"))
    ranges = sizes.select("lang", F.ceil(2 * F.col("n") / RANGE_ENTRIES).alias("ranges"))
    ready = chunks.select("chunk", "lang", "codes", F.size("words").alias("n_words")).join(known, "chunk").join(ranges, "lang")
    phrases = stored(_merged(_filters(ready), least), "phrases-counts")

    pairs, triples = phrases.where("third = 0").drop("third"), phrases.where("third > 0")
    part = lambda a, b, name: pairs.select("lang", F.col("first").alias(a), F.col("second").alias(b), F.col("a").alias(name))
    long = triples.join(part("first", "second", "head"), ["lang", "first", "second"]).join(part("second", "third", "tail"), ["lang", "second", "third"])
    around = triples.select("lang", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("_p"), "a")
    around = around.groupBy("lang", "_p.first", "_p.second").agg(F.max("a").alias("_around"))
    short = pairs.join(around, ["lang", "first", "second"], "left").where(100 * F.coalesce("_around", F.lit(0)) < inside_percent * F.col("a"))
    columns = ["lang", "first", "second", "third", "a", "head", "tail"]
    none = F.lit(None).cast("long")
    both = short.select("lang", "first", "second", F.lit(0).cast("long").alias("third"), "a", none.alias("head"), none.alias("tail")).unionByName(long.select(*columns))

    word = lambda at, *names: numbered.select("lang", F.col("number").alias(at), *[F.col(old).alias(new) for old, new in names])
    both = both.withColumn("last", F.when(F.col("third") > 0, F.col("third")).otherwise(F.col("second")))
    both = both.join(word("first", ("f", "f_first")), ["lang", "first"]).join(word("last", ("f", "f_last")), ["lang", "last"])
    cut = lambda k, left, right: F.struct(_ratio("a", F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    lowest = F.when(F.col("third") == 0, cut(1, "f_first", "f_last")).otherwise(F.least(cut(1, "f_first", "tail"), cut(2, "head", "f_last")))
    scored = both.select("lang", "first", "second", "third", "a", lowest.alias("_cut")).select("lang", "first", "second", "third", "a", "_cut.score", "_cut.l", "_cut.r")

    # Only phrases that can be ranked, with all ties at the end, get their words back.
    order = [F.desc("score"), F.desc("a")]
    best = scored.withColumn("_n", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("_n") <= most)
    best = best.join(word("first", ("word", "w1")), ["lang", "first"]).join(word("second", ("word", "w2")), ["lang", "second"]).join(word("third", ("word", "w3")), ["lang", "third"], "left")
    best = best.withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    best = best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language over all documents."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
