"""Helpers for operators that work on Arrow batches of whole texts with numpy.

Texts are never cut: a batch is split between rows, so that the arrays made for
one piece stay small however many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PIECE_BYTES = 1_500_000
WORD = r"[^\x20\x09-\x0D]+"


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches between rows into pieces with about `most` bytes of text; null texts count as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()  # an executor's workers and its JVM share one limit


def texts(batch: pa.RecordBatch, text: str = "text") -> pa.LargeStringArray:
    """The texts of a batch, null as empty, in one buffer of their own."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string())
    return pa.concat_arrays([pc.fill_null(column, "")])


def word_codes(strings: pa.LargeStringArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words (runs without ASCII white space) as codes into a dictionary, that dictionary, and where each text's words begin and the last ones end."""
    split = pc.ascii_split_whitespace(strings)
    offsets = split.offsets.to_numpy().astype(np.int64)
    words = split.flatten().dictionary_encode()
    real = pc.not_equal(pc.binary_length(words.dictionary), 0).to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    keep = real[codes]  # white space at either end of a text gives an empty word there
    kept = np.concatenate(([0], np.cumsum(keep)))
    return codes[keep], words.dictionary, kept[offsets]


def word_hashes(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin and the last ones end."""
    codes, words, offsets = word_codes(strings)
    table = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))
    return table[codes], offsets


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the pair (a, b), element by element."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))
