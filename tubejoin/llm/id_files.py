"""Token-id files, packed by an adaptive context-mixing range coder.

Ids are cut into blocks. A block's models start empty, so it can be decoded by
itself, and it carries a checksum. For each id, the id last seen after the same
two ids (order 2) and after the same one (order 1) are predictions; how often
such predictions held so far, by their record, mixes them with the order-0
distribution of the block's ids, and the mix drives the range coder.

Python can't code id by id fast enough, so all blocks of a row advance side by
side: one numpy step codes one id of every block. Models learn after every few
ids, and weights and the order-0 distribution are worked out again at a few places
of a block. So most of the work is done for many ids at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubejoin.llm.batches import pieces, texts
from tubejoin.llm.bpe import read_definition, tokenizer
from tubejoin.llm.storage import stored
from tubejoin.session import fresh_dir

PIECE_BYTES = 4_000_000
BLOCK = 2048
STRIDE = 32  # models learn after so many ids of a block
RENEWALS = (0, 32, 128, 512, 1024)  # where in a block weights and distributions are worked out again
END = 2
MIX_BITS, HIGH_BITS, LOW_BITS = 8, 11, 10
REST_BITS = HIGH_BITS + LOW_BITS
U = np.uint64
WORD_BITS = U(32)
WORD = U(2**32 - 1)
UNIT_BITS = U(MIX_BITS + REST_BITS)
RECORDS = np.arange(32)  # confidence of order 2, that of order 1, and whether both predict the same id
TRUST = np.array([0, 5, 10, 13])  # of 16: how often a prediction of each confidence is taken to hold before any was tried


class _Models:
    """Predictions for the next id of each of `n` blocks. Ids are below 2**16."""

    def __init__(self, n: int):
        lane = np.arange(n)
        self.seen, self.tables = np.zeros(n * 1536, np.int32), lane * 1536 + np.array([[0], [1024]])  # id << 2 | confidence, after two ids and after one
        self.lane, self.records, self.highs, self.lows = lane, lane << 5, lane * 257, lane * 4
        self.tried, self.held_two, self.held_one = np.zeros((3, n, 32), np.int64)
        self.counts = [np.zeros((n, 256), np.int32), np.zeros((n * 4, 256), np.int32)]  # of high bytes; of low bytes by high byte 0, 1, 2, more
        self.bounds = [np.zeros((n, 257), np.int32), np.zeros((n * 4, 257), np.int32)]

    def places(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Where the predictions after the ids `two`, `one` stand: those of order 2, then those of order 1."""
        mixed = one.view(np.uint32) * np.uint32(0x9E3779B1)
        at = np.empty((2, *one.shape), np.int64)
        np.add((mixed ^ two.view(np.uint32) * np.uint32(0x85EBCA77)) >> np.uint32(22), self.tables[0], out=at[0])
        np.add(mixed >> np.uint32(23), self.tables[1], out=at[1])
        return at

    def record(self, old: np.ndarray) -> np.ndarray:
        sure = old & 3
        return self.records + ((sure[0] << 3) + (sure[1] << 1) + (old[0] >> 2 == old[1] >> 2))

    def learn(self, at: np.ndarray, old: np.ndarray, ids: np.ndarray) -> None:
        """Take in some ids of each block, for which the predictions `old` stood at the places `at`."""
        hits, new = old >> 2 == ids, ids << 2
        new = np.where(hits, np.minimum(old + 1, new + 3), np.where(old & 3 != 0, old - 1, new))
        self.seen[at.ravel()] = new.ravel()  # of equal places the last one counts
        record, high = self.record(old), ids >> 8
        places = record, record[hits[0]], record[hits[1] & ~hits[0]], (self.lane << 8) + high, (self.lows + np.minimum(high, 3) << 8) + (ids & 255)
        for total, place in zip((self.tried, self.held_two, self.held_one, *self.counts), places):
            np.add.at(total.ravel(), place.ravel(), total.dtype.type(1))

    def renew(self) -> None:
        """Work out weights and distributions from what was learned so far."""
        two = 1 + 253 * (16 * self.held_two + TRUST[RECORDS >> 3]) // (16 * self.tried + 16)
        one = two + 1 + (254 - two) * (16 * self.held_one + TRUST[RECORDS >> 1 & 3]) // (16 * (self.tried - self.held_two) + 16)
        # Where the shares of order 2 and of order 1 end in the mix.
        self.end_two, self.end_one = two.ravel().astype(np.int32), one.ravel().astype(np.int32)
        for counts, bounds, bits in zip(self.counts, self.bounds, (HIGH_BITS, LOW_BITS)):
            total = np.cumsum(counts, axis=1, dtype=np.int32)
            scale = np.float32((1 << bits) - 256) / np.maximum(total[:, -1:], 1).astype(np.float32)
            bounds[:, 1:] = total.astype(np.float32) * scale
            bounds[:, 1:] += np.arange(1, 257, dtype=np.int32)
            bounds[:, -1] = 1 << bits

    def shares(self, old: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of each id starts in the mix, and its size."""
        record, (hit_two, hit_one) = self.record(old), old >> 2 == ids
        end_two, end_one = self.end_two[record], self.end_one[record]
        start, share = self.rest(end_one, *self.byte(0, self.highs + (ids >> 8)), *self.byte(1, (self.lows + np.minimum(ids >> 8, 3)) * 257 + (ids & 255)))
        start = np.where(hit_two, 0, np.where(hit_one, end_two << REST_BITS, start))
        return start, np.where(hit_two, end_two << REST_BITS, np.where(hit_one, end_one - end_two << REST_BITS, share))

    def byte(self, order: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = self.bounds[order].ravel()
        start = bounds[at]
        return start, bounds[1:][at] - start

    @staticmethod
    def rest(end_one: np.ndarray, a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the share of an id that wasn't predicted, from those of its high and low byte."""
        left = (1 << MIX_BITS) - end_one
        return (end_one << REST_BITS) + left * ((a << LOW_BITS) + size_a * b), left * size_a * size_b


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Payloads of consecutive blocks of BLOCK ids, the last one filled up with zeros."""
    n = -(-len(ids) // BLOCK)
    table = np.zeros(n * BLOCK, np.int32)
    table[: len(ids)] = ids
    table = np.concatenate((np.zeros((2, n), np.int32), table.reshape(n, BLOCK).T))
    models = _Models(n)
    low, width = np.zeros(n, U), np.full(n, 2**64 - 1, U)
    words, settled, carried = np.empty((BLOCK + 2, n), np.uint32), np.ones((BLOCK + 2, n), bool), np.zeros((BLOCK + 2, n), bool)
    for begin in range(0, BLOCK, STRIDE):
        if begin in RENEWALS:
            models.renew()
        one, two, now = (table[begin + i : begin + i + STRIDE] for i in (1, 0, 2))
        at = models.places(one, two)
        old = models.seen[at]
        for i, start, share in zip(range(begin, begin + STRIDE), *models.shares(old, now)):
            unit = width >> UNIT_BITS
            moved, width = low + unit * start.astype(U), unit * share.astype(U)
            np.less(moved, low, out=carried[i])
            np.less_equal(width, WORD, out=settled[i])
            words[i] = moved >> WORD_BITS
            shift = settled[i] * WORD_BITS
            low, width = moved << shift, width << shift
        models.learn(at, old, now)
    words[BLOCK], words[BLOCK + 1] = low >> WORD_BITS, low & WORD
    return _payloads(words.T, settled.T.copy(), carried.T)


def _payloads(words: np.ndarray, settled: np.ndarray, carried: np.ndarray) -> list[bytes]:
    """The settled words of each row. A carry adds one to the last word settled before it."""
    found = words[settled].astype(np.int64)
    before = np.cumsum(settled.ravel(), dtype=np.int32) - settled.ravel()
    np.add.at(found, before[np.flatnonzero(carried)] - 1, 1)
    while len(over := np.flatnonzero(found >> 32)):
        found[over] &= 2**32 - 1
        found[over - 1] += 1
    data, ends = found.astype("<u4").tobytes(), np.cumsum(settled.sum(axis=1)) * 4
    return [data[a:b] for a, b in pairwise([0, *ends.tolist()])]


def decode_blocks(payloads: list[bytes], count: int) -> np.ndarray:
    """The `count` ids that encode_blocks packed."""
    n = len(payloads)
    sizes = np.array([len(p) // 4 for p in payloads], np.int64)
    words = np.append(np.frombuffer(b"".join(payloads), "<u4"), 0).astype(U)
    next_ = np.cumsum(sizes) - sizes
    code, width = words[next_] << WORD_BITS | words[next_ + 1], np.full(n, 2**64 - 1, U)  # code: how far into the interval
    next_ += 2
    models, out = _Models(n), np.zeros((BLOCK + 2, n), np.int32)
    high_row = models.lane << HIGH_BITS
    places, olds = np.empty((2, STRIDE, n), np.int64), np.empty((2, STRIDE, n), np.int32)
    for begin in range(0, BLOCK if n > 1 else count, STRIDE):
        if begin in RENEWALS:
            models.renew()
            # The byte at each place of the distributions, so that finding one takes no search.
            high_at, low_at = (np.repeat(np.tile(np.arange(256, dtype=np.uint8), len(b)), np.diff(b, axis=1).ravel()) for b in models.bounds)
        for i in range(begin, begin + STRIDE):
            places[:, i - begin] = at = models.places(out[i + 1], out[i])
            olds[:, i - begin] = old = models.seen[at]
            record = models.record(old)
            end_two, end_one = models.end_two[record], models.end_one[record]
            unit = width >> UNIT_BITS
            value = (code // unit).astype(np.int32)
            inside = (np.maximum(value - (end_one << REST_BITS), 0) / ((1 << MIX_BITS) - end_one)).astype(np.int32)
            high = high_at[high_row + (inside >> LOW_BITS)]
            a, size_a = models.byte(0, models.highs + high)
            group = models.lows + np.minimum(high, 3)
            tail = low_at[(group << LOW_BITS) + ((inside - (a << LOW_BITS)) / size_a).astype(np.int32)]
            start, share = models.rest(end_one, a, size_a, *models.byte(1, group * 257 + tail))
            now = out[i + 2]
            np.add(high * np.int32(256), tail, out=now)

            hit = np.flatnonzero(value < end_one << REST_BITS)
            two, one = end_two[hit], end_one[hit]
            held = value[hit] >> REST_BITS < two
            now[hit] = np.where(held, old[0, hit], old[1, hit]) >> 2
            start[hit] = np.where(held, 0, two) << REST_BITS
            share[hit] = np.where(held, two, one - two) << REST_BITS
            code, width = code - unit * start.astype(U), unit * share.astype(U)
            full = width <= WORD
            shift = full * WORD_BITS
            code, width = code << shift | words.take(next_, mode="clip") * full, width << shift
            next_ += full
        models.learn(places, olds, out[begin + 2 : begin + 2 + STRIDE])
    return out[2:].T.ravel()[:count]


FILE_SCHEMA = "part int, piece int, doc_ids array<{id}>, counts array<long>, blocks array<binary>, checksums array<long>"


def write_ids(docs: DataFrame, path: str, definition: str) -> None:
    """Encode each whole text of `docs` (doc_id, text), end it with END, and write the ids to `path` in ascending order of doc_id.

    Files hold rows of whole documents, ordered by part and piece. Null texts are empty; null ids come first; rows with the same id are ordered by a hash of their text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, schema = tokenizer(definition), None
        for number, piece in enumerate(pieces(batches, most=PIECE_BYTES)):
            ids, offsets = bpe.encode(texts(piece))
            ids = np.insert(ids, offsets[1:], END)
            blocks = encode_blocks(ids)
            schema = schema or pa.schema([("part", pa.int32()), ("piece", pa.int32()), ("doc_ids", pa.list_(piece.schema.field(0).type)), ("counts", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))])
            row = [TaskContext.get().partitionId(), number, piece.column(0).to_pylist(), np.diff(offsets) + 1, blocks, [zlib.crc32(b) for b in blocks]]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("_h")).repartitionByRange("doc_id", "_h").sortWithinPartitions("doc_id", "_h")
    ordered.select("doc_id", "text").mapInArrow(run, FILE_SCHEMA.format(id=kind)).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents in files of write_ids: (part, piece, first, doc_id, ids), `first` being the number of ids before it in its piece. Damaged blocks fail the read."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, piece, doc_ids, counts, blocks, checksums = (c[i] for c in batch.columns)
                payloads = blocks.as_py()
                if [zlib.crc32(b) for b in payloads] != checksums.as_py():
                    raise ValueError(f"part {part}, piece {piece}: a block doesn't match its checksum")
                offsets = np.cumsum([0, *counts.as_py()])
                ids = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(decode_blocks(payloads, int(offsets[-1])).astype(np.int32)))
                same = np.ones(len(counts), np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(same * part.as_py()), pa.array(same * piece.as_py()), pa.array(offsets[:-1]), doc_ids.values, ids], ["part", "piece", "first", "doc_id", "ids"])

    return files.mapInArrow(run, f"part int, piece int, first long, doc_id {kind}, ids array<int>")


def id_summary(documents: DataFrame) -> DataFrame:
    """Place and checksum of each document of read_ids: (doc_id, start, n_tokens, ids_crc32).

    start counts the ids of all documents before it; ids_crc32 is of its ids as little-endian unsigned 32-bit integers.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(4)
            offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(values[a:b].data) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())], ["part", "piece", "first", "doc_id", "n_tokens", "ids_crc32"])

    found = stored(documents.mapInArrow(run, f"part int, piece int, first long, doc_id {kind}, n_tokens long, ids_crc32 long"), "id-summary")
    sizes = found.groupBy("part", "piece").agg(F.sum("n_tokens").alias("_n"))
    parts = sizes.groupBy("part").agg(F.sum("_n").alias("_n"))
    before = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("part").alias("_part"), before(Window.partitionBy(F.lit(0)).orderBy("part")).alias("_base"))
    sizes = sizes.withColumn("_inner", before(Window.partitionBy("part").orderBy("piece"))).join(parts, F.col("part") == F.col("_part"))
    bases = sizes.select(F.col("part").alias("_part"), F.col("piece").alias("_piece"), (F.col("_base") + F.col("_inner")).alias("_start"))
    placed = found.join(bases, (F.col("part") == F.col("_part")) & (F.col("piece") == F.col("_piece")))
    return placed.select("doc_id", (F.col("_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, written as files of word-level token ids and read back."""
    path = fresh_dir(spark, "token-ids")
    write_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), path, read_definition("word_bpe_49k.json"))
    return id_summary(read_ids(spark, path))
