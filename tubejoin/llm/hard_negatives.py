"""Hard negatives for contrastive training, found by an inverted multi-index.

Vectors are cut into halves, and each half is assigned to the nearest word of a
codebook of its own. The pairs of words are the cells of the index. A vector's
score with an anchor is at most the sum of two bounds, one for each half: the
score of its code word, plus the anchor half's length times the word's radius.
Cells are visited by falling sum of these bounds, taken from the two sorted
lists with a heap. A visit ends when no cell that is left can change an answer.
Anchors that are near each other visit together, by the highest bound of any of
them, so that one matrix product scores a cell's rows for all.

Rows are dealt over shards of bounded size, each with its own cells, and every
block of anchors meets every shard. It takes two passes: the first finds an
anchor's positives, whose scores open the windows in which the second looks for
negatives.

Equal vectors of one label are one entry that knows the ids of its first few copies.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubejoin.llm.storage import stored

SHARD_NUMBERS = 1 << 20  # in the vectors of a shard
BLOCK_ANCHORS = 4096
WORDS = 16
MOST_SAMPLED = 10_000
ROUNDS = 8
WAVE = 1024  # rows that a visit scores at first; twice as many each time, up to MOST_WAVE
MOST_WAVE = 4096
GROUP = 64  # anchors that visit cells together
ANY_SCORE = (-(2**63 - 1), 2**63 - 1)


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def _nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(1) - 2 * points @ words.T, axis=1)


def learn_codebooks(sample: np.ndarray, words: int = WORDS) -> list[np.ndarray]:
    """A codebook for each half of the vectors, by k-means from evenly spaced rows of the sample."""
    books = []
    for half in _halves(sample):
        book = half[np.linspace(0, len(half) - 1, min(words, len(half))).astype(int)].astype(float)
        for _ in range(ROUNDS):
            near = _nearest(half, book)
            for i in np.unique(near):
                book[i] = half[near == i].mean(0)
        books.append(book)
    return books


class MultiIndex:
    """The cells of one shard: rows by cell, and for each code word the largest distance of a row assigned to it."""

    def __init__(self, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.books, self.largest = codebooks, np.abs(vectors).max(initial=0)
        self.vectors = vectors.astype(np.float32) if self.largest < 2**24 else vectors
        near = [_nearest(half, book) for half, book in zip(_halves(vectors), codebooks)]
        self.radii = []
        for half, book, own in zip(_halves(vectors), codebooks, near):
            radius = np.full(len(book), -np.inf)  # a word without rows is never visited
            np.maximum.at(radius, own, np.linalg.norm(half - book[own], axis=1))
            self.radii.append(radius)
        cells = near[0] * len(codebooks[1]) + near[1]
        self.order = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()

    def scores(self, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Integer inner products of each anchor with the rows, in the smallest type that holds every sum exactly."""
        most = np.abs(anchors).max(initial=0) * self.largest * anchors.shape[1]
        exact = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
        return anchors.astype(exact) @ self.vectors[rows].astype(exact, copy=False).T

    def groups(self, anchors: np.ndarray) -> list[np.ndarray]:
        """The numbers of the anchors in groups of near ones, which have their best cells in common."""
        near = np.lexsort([_nearest(half, book) for half, book in zip(_halves(anchors), self.books)])
        return np.array_split(near, -(-len(near) // GROUP))

    def visits(self, anchors: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """The rows of the next cells, and before them the most that any of these or later ones can score with one of the anchors."""
        bounds, words = [], []
        for half, book, radius in zip(_halves(np.atleast_2d(anchors)), self.books, self.radii):
            reach = np.linalg.norm(half, axis=1)[:, None] * np.where(np.isfinite(radius), radius, 0)
            bound = np.where(np.isfinite(radius), (half @ book.T + reach).max(0), -np.inf)
            words.append(np.argsort(-bound)[: np.isfinite(radius).sum()])
            bounds.append(bound[words[-1]])
        bounds, words = [b.tolist() for b in bounds], [w.tolist() for w in words]
        starts, n_second, wave = self.starts, len(self.books[1]), WAVE
        heap, found, held, most = [(-bounds[0][0] - bounds[1][0], 0, 0)], [], 0, None
        while heap:
            bound, i, j = heapq.heappop(heap)
            most = -bound if most is None else most
            cell = words[0][i] * n_second + words[1][j]
            if starts[cell] < starts[cell + 1]:
                found.append(self.order[starts[cell] : starts[cell + 1]])
                held += len(found[-1])
            if j + 1 < len(words[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(words[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            if held >= wave:
                yield most, np.concatenate(found)
                found, held, most, wave = [], 0, None, min(2 * wave, MOST_WAVE)
        if found:
            yield most, np.concatenate(found)


def search_windows(index: MultiIndex, anchors: np.ndarray, usable: Callable[[int, np.ndarray], np.ndarray], ids: np.ndarray, windows: list[np.ndarray], k: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each anchor and each of its windows of scores (least, most), the first k usable rows inside it and their scores.

    Higher scores come first, ties by smaller id. `usable` tells which of some rows an anchor may have. The anchors visit
    the cells together. One is done once nothing that is left scores as high as what its windows still need: the last of
    their k rows, or their least score while they have fewer.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(anchors)
    inside = [[(0, 0)] * len(w) for w in windows]  # where the rows of each window begin and end in `found`
    needed = [int(w[:, 0].min()) for w in windows]
    for bound, rows in index.visits(anchors):
        bound += 1 + abs(bound) * 1e-9  # room for rounding
        open_ = [a for a in range(len(anchors)) if needed[a] <= bound]
        if not open_:
            break
        for a, scores in zip(open_, index.scores(anchors[open_], rows)):
            high = np.flatnonzero(scores >= needed[a])
            high = high[usable(a, rows[high])]
            if len(high):
                least, most = windows[a].T
                both, own = np.concatenate((found[a][0], rows[high])), np.concatenate((found[a][1], scores[high].astype(np.int64)))
                order = np.lexsort((ids[both], -own))
                both, own = both[order], own[order]
                first = np.searchsorted(-own, -most)
                last = np.clip(np.searchsorted(-own, -least, side="right"), first, first + k)
                needed[a] = int(np.where(last - first == k, own[last - 1], least).min())
                start, end = first.min(), last.max()  # rows before and after can't come into a window any more
                found[a], inside[a] = (both[start:end], own[start:end]), list(zip(first - start, last - start))
    return [[(rows[i:j], scores[i:j]) for i, j in spans] for (rows, scores), spans in zip(found, inside)]


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows, short ones filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _search(pairs: DataFrame, codebooks: list[np.ndarray], width: int, alike: bool, k: int, low: int, high: int) -> DataFrame:
    """The best k entries of each shard for each window of each anchor: (anchor, positive_score, vec_id, score).

    With `alike`, rows of the anchor's own label are wanted and there is one window, open at both ends.
    """

    def answers(batch: pa.RecordBatch) -> Iterator[tuple[int, int | None, np.ndarray, np.ndarray]]:
        for shard, block in zip(batch.column("shard"), batch.column("block")):
            entries, anchors = shard.values, block.values
            labels, members = entries.field("label").to_numpy(), entries.field("members")
            sizes, members = members.value_lengths().to_numpy(), members.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            index = MultiIndex(_matrix(entries.field("vector"), width), codebooks)
            names, own_labels, positives = anchors.field("kind").to_numpy(), anchors.field("label").to_numpy(), anchors.field("scores").to_pylist()
            vectors = _matrix(anchors.field("vector"), width)
            for group in index.groups(vectors):
                windows = [np.array([ANY_SCORE] if alike else [(-(-low * s // 100), high * s // 100) for s in positives[i]]) for i in group]
                usable = lambda a, rows: (labels[rows] == own_labels[group[a]]) == alike
                for i, found in zip(group, search_windows(index, vectors[group], usable, members[starts], windows, k)):
                    for score, (rows, own) in zip([None] if alike else positives[i], found):
                        if len(rows):
                            copies = [members[starts[r] : starts[r] + min(sizes[r], k)] for r in rows]
                            yield names[i], score, np.concatenate(copies), np.repeat(own, [len(c) for c in copies])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "positive_score", "vec_id", "score"]
        for batch in batches:
            found = [*answers(batch)]
            sizes = [len(x[2]) for x in found]
            if found:
                heads = [pa.array([x[i] for x in found], pa.int64()).take(pa.array(np.repeat(np.arange(len(found)), sizes))) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*heads, pa.array(np.concatenate([x[2] for x in found])), pa.array(np.concatenate([x[3] for x in found]))], names)

    found = pairs.mapInArrow(run, "anchor long, positive_score long, vec_id long, score long")
    order = F.row_number().over(Window.partitionBy("anchor", "positive_score").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("_n", order).where(F.col("_n") <= k).drop("_n")


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for pairs of an anchor and a positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have vec_id and label (whole numbers) and vector (array of long); `anchors` are rows of `vectors`. A score is
    the inner product with the anchor; higher ones come first, ties by smaller vec_id. An anchor's positives are its
    first `positives` other rows of its label; a pair's negatives are the first `negatives` rows of other labels that score from
    `low` to `high` percent of the positive. A pair without any has no row. Rows with a null in a column are left out,
    repeated rows count once, and short vectors are filled up with zeros. Other columns are ignored.
    """
    spark, wanted = vectors.sparkSession, positives + 1  # an anchor may be among its own copies
    rows = lambda df: df.select("vec_id", F.col("label").cast("long").alias("label"), "vector").dropna().distinct().withColumn("kind", F.xxhash64("vector", "label"))
    copy = F.row_number().over(Window.partitionBy("kind").orderBy("vec_id"))
    kinds = rows(vectors).withColumn("_n", copy).where(F.col("_n") <= wanted)
    kinds = stored(kinds.groupBy("kind", "vector", "label").agg(F.sort_array(F.collect_list("vec_id")).alias("members")), "negatives-kinds")
    asked = stored(rows(anchors), "negatives-anchors")
    width, n = kinds.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count(F.lit(1))).first()
    if not n:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    some = F.pmod(F.xxhash64("kind"), F.lit(-(-n // MOST_SAMPLED))) == 0  # so that few rows are sorted
    sample = kinds.where(some).orderBy(F.xxhash64("kind"), "kind").limit(MOST_SAMPLED).select("vector").toArrow()
    codebooks = learn_codebooks(_matrix(sample.column(0).combine_chunks(), width))

    n_shards = -(-n * width // SHARD_NUMBERS) or 1
    dealt = kinds.withColumn("_at", F.pmod(F.xxhash64("kind"), F.lit(n_shards)).cast("int")).repartitionById(n_shards, "_at")
    shards = stored(dealt.groupBy("_at").agg(F.collect_list(F.struct("label", "members", "vector")).alias("shard")), "negatives-shards")
    heads = asked.select("kind", "label", "vector").distinct()
    n_blocks = max(1, -(-heads.count() // BLOCK_ANCHORS))

    def met(these: DataFrame) -> DataFrame:
        """Each block of anchors beside each shard."""
        at = F.pmod(F.xxhash64("kind"), F.lit(n_blocks)).cast("int").alias("_block")
        blocks = these.groupBy(at).agg(F.collect_list(F.struct("kind", "label", "vector", "scores")).alias("block")).repartitionById(n_blocks, "_block")
        return shards.select("shard").hint("shuffle_replicate_nl").crossJoin(blocks.select("block"))

    near = _search(met(heads.withColumn("scores", F.array().cast("array<long>"))), codebooks, width, True, wanted, low, high)
    near = stored(near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id"))).alias("near")), "negatives-near")
    scores = near.select(F.col("anchor").alias("kind"), F.array_distinct(F.transform("near", lambda x: -x["away"])).alias("scores"))
    hard = _search(met(heads.join(scores, "kind")), codebooks, width, False, negatives, low, high)
    hard = stored(hard.groupBy("anchor", "positive_score").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id"))).alias("hard")), "negatives-hard")

    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("anchor_id")), 1, positives)
    pairs = asked.select(F.col("vec_id").alias("anchor_id"), F.col("kind").alias("anchor")).join(near, "anchor").select("anchor", "anchor_id", F.explode(others).alias("_p"))
    pairs = pairs.select("anchor", "anchor_id", F.col("_p.vec_id").alias("positive_id"), (-F.col("_p.away")).alias("positive_score"))
    out = pairs.join(hard, ["anchor", "positive_score"]).select("anchor_id", "positive_id", "positive_score", F.posexplode("hard").alias("_at", "_n"))
    return out.select("anchor_id", "positive_id", (F.col("_at") + 1).alias("rank"), F.col("_n.vec_id").alias("negative_id"), "positive_score", (-F.col("_n.away")).alias("negative_score"))
