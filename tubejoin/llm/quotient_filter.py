"""Counting quotient filters over packed n-grams of word numbers.

A key is an n-gram of up to three word numbers. Its first number is mixed with a
hash of the others, which can be undone: the result is the quotient and the
others, kept in full, are the remainder. So entries are spread evenly by
quotient, yet no two keys are ever confused and every key can be read back.

A filter is the list of its entries in order of quotient and remainder. It is
stored as steps between quotients, remainders, and counts of one byte with the
few larger ones apart. Numbers are laid out byte by byte: all lowest bytes first, the
highest last. Those are mostly 0 and vanish when Spark compresses what it writes.
Filters over the same keys merge into one by adding counts.
"""

from __future__ import annotations

import numpy as np

from tubejoin.llm.batches import mix

BITS = 32  # of a word number; 0 means that the n-gram is shorter
MOST_SHORT = 255


def split_keys(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(quotients, remainders) of n-grams."""
    remainder = second.astype(np.uint64) << np.uint64(BITS) | third.astype(np.uint64)
    return (first.astype(np.uint64) ^ _spread(remainder)).astype(np.uint32), remainder


def join_keys(quotient: np.ndarray, remainder: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams that `split_keys` was given."""
    low = np.uint64(2**BITS - 1)
    return quotient.astype(np.uint64) ^ _spread(remainder), remainder >> np.uint64(BITS), remainder & low


def _spread(remainder: np.ndarray) -> np.ndarray:
    return mix(remainder, remainder) >> np.uint64(64 - BITS)


def counted(quotient: np.ndarray, remainder: np.ndarray, count: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in order, each key once with its counts added up; without `count`, each counts one."""
    order = np.lexsort((remainder, quotient))
    quotient, remainder = quotient[order], remainder[order]
    first = np.flatnonzero(np.concatenate(([True], (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])))[: len(order)])
    total = np.diff(np.append(first, len(order))) if count is None else np.add.reduceat(count[order], first) if len(first) else count
    return quotient[first], remainder[first], total.astype(np.int64)


def by_byte(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, up to the highest."""
    return numbers.astype(numbers.dtype.newbyteorder("<")).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def from_bytes_of(stored: bytes, kind: type, n: int, start: int = 0) -> np.ndarray:
    """The n numbers of type `kind` that `by_byte` was given."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(stored, np.uint8, n * size, start).reshape(size, n).T).reshape(-1).view(np.dtype(kind).newbyteorder("<"))


def to_bytes(quotient: np.ndarray, remainder: np.ndarray, count: np.ndarray) -> bytes:
    """A filter's entries, in order, as bytes."""
    large = count >= MOST_SHORT
    head = np.array([len(count), large.sum()], np.uint32).tobytes()
    steps = np.diff(quotient, prepend=np.uint32(0)).astype(np.uint32)
    short = np.where(large, MOST_SHORT, count).astype(np.uint8).tobytes()
    return b"".join((head, by_byte(steps), by_byte(remainder), short, count[large].astype(np.int64).tobytes()))


def from_bytes(stored: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What `to_bytes` was given."""
    n, n_large = np.frombuffer(stored, np.uint32, 2).tolist()
    quotient = np.cumsum(from_bytes_of(stored, np.uint32, n, 8), dtype=np.uint32)
    remainder = from_bytes_of(stored, np.uint64, n, 8 + 4 * n)
    count = np.frombuffer(stored, np.uint8, n, 8 + 12 * n).astype(np.int64)
    count[count == MOST_SHORT] = np.frombuffer(stored, np.int64, n_large, 8 + 13 * n)
    return quotient, remainder, count
