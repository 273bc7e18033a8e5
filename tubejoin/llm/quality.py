"""Quality rules on repetition inside a text, found with a suffix array.

The suffixes of a text's word sequence are sorted by prefix doubling. The
common prefix of neighbours in the suffix array is the longest run of words at
that place which the text holds elsewhere too; runs that the run before them
doesn't cover are the maximal repeats. The union of their spans, short repeats
included, gives the covered fraction. A text is kept if neither that nor its
longest repeat, as a share of its words, is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.llm.batches import pieces, texts, word_codes

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Two separate copies of more than this fail the limit above already; this one finds a phrase said over and over.
MOST_LONGEST_PERCENT = 15
# Short phrases said in turns escape both limits above. Of 3302 texts labelled as good that pass those, none has over 30 % of its words in
# repeats of this length. Shorter ones come up by chance, the more so the longer a text is.
SHORT_REPEAT = 5
MOST_COVERED_PERCENT = 40
SYMBOLS = "#*$%&|<>"


def suffix_array(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """All texts' suffixes in order, text by text, and for growing sizes the ranks that only equal runs of that size share.

    `words` are codes; `offsets` tell where each text begins and the last one ends. A suffix never leaves its text.
    """
    n = len(words)
    lengths = np.diff(offsets)
    end = np.repeat(offsets[1:], lengths)
    rank, levels, size = np.zeros(n, np.int64), [], 0
    active = np.arange(n)
    key = np.repeat(np.arange(len(lengths)), lengths) << 32 | words
    while len(active):
        order = np.argsort(key)
        active, key, old = active[order], key[order], rank[active[order]]
        at = np.arange(len(active))
        first = np.maximum.accumulate(np.where(np.concatenate(([True], key[1:] != key[:-1])), at, 0))
        group = np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), at, 0))
        rank = rank.copy()
        rank[active] = old + first - group
        size = size * 2 or 1
        levels.append((size, rank))
        shared = np.bincount(first, minlength=len(active))[first] > 1
        active = active[shared]
        ahead = active + size
        inside = ahead < end[active]
        key = rank[active] << 32 | np.where(inside, rank[np.minimum(ahead, n - 1)] + 1, 0)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes, levels


def repeated_runs(words: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each word, the length of the longest run starting there that its text has elsewhere too; 0 if under `window`."""
    n = len(words)
    longest = np.zeros(n, np.int64)
    suffixes, levels = suffix_array(words, offsets)
    a, b = suffixes[:-1], suffixes[1:]
    for size, rank in levels:  # neighbours that share too little drop out early
        if size <= window:
            near = rank[a] == rank[b]
            a, b = a[near], b[near]
    here, there, common = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for size, rank in reversed(levels):
        equal = (here < n) & (there < n)
        equal &= rank[np.minimum(here, n - 1)] == rank[np.minimum(there, n - 1)]
        common += size * equal
        here += size * equal
        there += size * equal
    common[common < window] = 0
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _repetition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words, _, offsets = word_codes(texts(piece))
        short = repeated_runs(words, offsets, SHORT_REPEAT)
        runs = np.where(short >= WINDOW, short, 0)
        at, text = np.arange(len(runs)), np.repeat(np.arange(piece.num_rows), np.diff(offsets))
        covered = lambda spans: np.maximum.accumulate(np.where(spans > 0, at + spans, 0)) > at
        longest = np.zeros(piece.num_rows, np.int64)
        np.maximum.at(longest, text, runs)
        before = np.concatenate(([0], runs))[:-1]
        count = lambda which: np.bincount(text[which], minlength=piece.num_rows)
        yield pa.RecordBatch.from_pydict({
            "row": piece.column(0),
            "n_words": np.diff(offsets),
            "n_repeat_words": count(covered(runs)),
            "n_covered_words": count(covered(short)),
            "n_maximal_repeats": count((runs > 0) & (before <= runs)),
            "longest_repeat": longest,
        })


def repetition(rows: DataFrame) -> DataFrame:
    """Repetition within each text of `rows` (row, text): (row, n_words, n_repeat_words, n_covered_words, n_maximal_repeats, longest_repeat).

    n_covered_words counts the words in repeats of SHORT_REPEAT words or more, all others look at those of WINDOW or more.
    `row` can be of any type and is passed on, so that a struct of a table's columns keeps them whatever their names.
    Words are runs without ASCII white space. Null and empty texts have none.
    """
    kind = rows.schema["row"].dataType.simpleString()
    return rows.select("row", "text").mapInArrow(_repetition, f"row {kind}, n_words long, n_repeat_words long, n_covered_words long, n_maximal_repeats long, longest_repeat long")


def _removed(text, characters: str):
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _verdicts() -> tuple[Column, Column]:
    """base_failed and kept, from the columns of `repetition`."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    limits = ("longest_repeat", MOST_LONGEST_PERCENT), ("n_covered_words", MOST_COVERED_PERCENT)
    longest, covered = [100 * F.col(figure) <= most * F.col("n_words") for figure, most in limits]
    return failed, ~failed & longest & covered


def rule_figures(docs: DataFrame) -> DataFrame:
    """All figures of the quality rules and the verdict for each row of `docs` (doc_id, text).

    base_failed: too few words, or too many of them in repeated windows. kept: not failed, no repeat is longer than
    MOST_LONGEST_PERCENT of the words, and repeats cover no more than MOST_COVERED_PERCENT. Null and empty texts have no words and fail.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0), lambda x: x)
    counts = F.struct(
        "doc_id",
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        _removed(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    found = repetition(docs.select(counts.alias("row"), "text"))
    failed, kept = _verdicts()
    covered = F.when(F.col("n_words") > 0, F.col("n_covered_words") / F.col("n_words")).otherwise(0.0)
    return found.select(
        "row.doc_id", "n_words", "row.word_chars", "row.n_symbols", "row.n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), kept.alias("kept"), covered.alias("covered"), "longest_repeat", "n_maximal_repeats",
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the quality rules, with all their columns; null and empty texts don't. Texts travel to Python once."""
    found = repetition(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"))
    return found.where(_verdicts()[1]).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules over all documents."""
    return rule_figures(spark.read.parquet(f"{data_dir}/documents.parquet"))
