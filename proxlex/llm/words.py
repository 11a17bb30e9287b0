"""Vectorised word hashing for Arrow text batches.

Text operators that look at every word of a large corpus spend most of their
time splitting and hashing.  These helpers do both with a few array passes
over the UTF-8 bytes Spark hands to Python, without one Python object per
word.  A word is named by a 64-bit polynomial hash of its bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 19
GROUP_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                          *range(0x7B, 0x80)])


def worker_cache() -> dict:
    """A dictionary that lives as long as the Python worker process.

    Code shipped by value gets new module globals with every task, so tables
    that are costly to build are kept here.
    """
    return sys.__dict__.setdefault("_proxlex_llm_cache", {})


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    cache = worker_cache()
    have = cache.get("powers")
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        both = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        have = cache["powers"] = tuple(both)
    return have


class Alphabet(NamedTuple):
    """What each byte is: its class (0 separates tokens; tokens end where it changes) and value."""

    classes: np.ndarray
    values: np.ndarray


def alphabet(separators: bytes, symbols: bytes = b"") -> Alphabet:
    """Tokens are runs between ``separators``; runs of ``symbols`` are tokens of their own.

    A-Z have the values of a-z, so hashes ignore ASCII case.
    """
    classes = np.ones(256, dtype=np.uint8)
    classes[list(symbols)] = 2
    classes[list(separators)] = 0
    byte = np.arange(256, dtype=np.uint64)
    byte[65:91] += np.uint64(32)
    for upper in range(65, 91):
        classes[upper] = classes[upper + 32]
    return Alphabet(classes, mix(byte + np.uint64(1)))


class Words(NamedTuple):
    """Hash and first byte of every word, and where each text's words begin (one more entry)."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the bounds of its rows; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw, bounds.astype(np.int64)


def hash_words(data: np.ndarray, bounds: np.ndarray, letters: Alphabet) -> Words:
    """Every word of the texts ``data[bounds[i]:bounds[i + 1]]``, in order.

    Works in blocks that end between words, so a text of any length needs
    memory for its words only.
    """
    hashes, starts = [], []
    low, end = int(bounds[0]), int(bounds[-1])
    while low < end:
        high = min(low + BLOCK_BYTES, end)
        while high < end:
            gap = np.flatnonzero(letters.classes[data[high:high + 4096]] == 0)
            if gap.size:
                high += int(gap[0])
                break
            high = min(high + 4096, end)
        block = data[low:high]
        kind = letters.classes[block]
        cut = np.ones(high - low + 1, dtype=bool)
        np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
        inner = bounds[np.searchsorted(bounds, low):np.searchsorted(bounds, high)] - low
        cut[inner] = True
        edges = np.flatnonzero(cut)
        real = kind[edges[:-1]] != 0
        begin, stop = edges[:-1][real], edges[1:][real]
        power, inverse = powers(high - low)
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(letters.values[block] * power[:high - low], out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * inverse[begin]))
        starts.append(begin + low)
        low = high
    if not hashes:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64),
                     np.zeros(len(bounds), dtype=np.int64))
    all_starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), all_starts, np.searchsorted(all_starts, bounds))


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words within a text, and the bounds of each text.

    A text of fewer words, but not none, has its whole sequence as one run.
    """
    h, first = words.hashes, words.first
    count = np.diff(first)
    runs = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    factor = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([h, np.zeros(length, dtype=np.uint64)])
    rolled = np.zeros(len(h), dtype=np.uint64)
    for i in range(length):
        rolled += padded[i:i + len(h)] * factor[i]
    for text in np.flatnonzero((count > 0) & (count < length)):
        own = h[first[text]:first[text + 1]]
        rolled[first[text]] = (own * factor[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    keep = ragged(first[:-1], runs)
    return mix(rolled[keep]), bounds


def ragged(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions ``begin[i] .. begin[i] + count[i] - 1`` of every i, one after another."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(begin - (ends - count), count) + np.arange(total)


def groups(batches: Iterator[pa.RecordBatch], text: str, limit: int = GROUP_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each have about ``limit`` bytes, or are a single one.

    At the end, memory that Arrow holds for later use goes back to the system,
    as a worker may stay idle beside others that need it.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, bounds = text_bytes(batch.column(text))
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(bounds, bounds[low] + limit, side="right")) - 1
            high = min(max(high, low + 1), batch.num_rows)
            yield batch.slice(low, high - low)
            low = high
    pa.default_memory_pool().release_unused()


def list_column(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose row i is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, type=kind))
