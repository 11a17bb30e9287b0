"""Find benchmark passages in training documents by suffix arrays, and remove what holds them.

A benchmark item is searched by its windows of consecutive words.  Every
shard of documents (a bounded group of an Arrow batch) gets a suffix array of
its words; every window is looked up in it by binary search, one word deeper
at a time, which finds all places where it stands verbatim.  Overlapping
places merge into the longest verbatim matches.

Words that occur in no item are all named 0, and suffixes that reach such a
word before the shortest window ends are left out of the array: no window can
match there.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from proxlex.llm.words import (NOT_ALPHANUMERIC, alphabet, groups, hash_words, list_column,
                               ragged, text_bytes)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 10
BLOCK_ITEMS = 20_000


class Windows(NamedTuple):
    """One block of benchmark items: their vocabulary, distinct windows, and the items of each."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


def benchmark_windows(items: Sequence[int], texts: Sequence[str | None], window: int = WINDOW
                      ) -> Windows:
    """Cut items into windows of ``window`` words; a shorter item is one window, an empty one none."""
    data, bounds = text_bytes(pa.array(texts, type=pa.string()))
    found = hash_words(data, bounds, alphabet(NOT_ALPHANUMERIC))
    vocabulary, codes = np.unique(found.hashes, return_inverse=True)
    count = np.diff(found.first)
    runs = np.where(count >= window, count - window + 1, np.minimum(count, 1))
    begin = ragged(found.first[:-1], runs)
    length = np.repeat(np.minimum(count, window), runs)
    padded = np.concatenate([codes + 1, np.zeros(window, dtype=np.int64)])
    rows = padded[begin[:, None] + np.arange(window)]
    rows[np.arange(window) >= length[:, None]] = 0
    if not len(rows):
        none = np.zeros(0, dtype=np.int64)
        return Windows(vocabulary, rows, none, none, np.zeros(1, dtype=np.int64))
    distinct, which = np.unique(rows, axis=0, return_inverse=True)
    owner = np.repeat(np.asarray(items, dtype=np.int64), runs)
    pairs = np.unique(np.stack([which.ravel(), owner], axis=1), axis=0)
    return Windows(vocabulary, distinct, (distinct > 0).sum(axis=1), pairs[:, 1],
                   np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)))


def suffix_array(codes: np.ndarray, shortest: int, depth: int) -> np.ndarray:
    """Positions of ``codes`` sorted by the ``depth`` codes that follow.

    ``codes`` ends with ``depth`` zeros.  Suffixes with a zero among their
    first ``shortest`` codes are left out.
    """
    n = len(codes) - depth
    whole = codes[:n] > 0
    for i in range(1, shortest):
        whole &= codes[i:n + i] > 0
    at = np.flatnonzero(whole)
    bits = max(1, int(codes.max(initial=0)).bit_length())
    each = max(1, 63 // bits)
    keys = []
    for i in range(0, depth, each):
        key = np.zeros(len(at), dtype=np.int64)
        for j in range(i, min(i + each, depth)):
            key = (key << bits) | codes[at + j]
        keys.append(key)
    return at[np.lexsort(keys[::-1])]


def search(codes: np.ndarray, suffixes: np.ndarray, windows: Windows
           ) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the range of ``suffixes`` that begin with it."""
    low = np.zeros(len(windows.words), dtype=np.int64)
    high = np.full(len(windows.words), len(suffixes), dtype=np.int64)

    def bound(word: np.ndarray, depth: int, after: bool) -> np.ndarray:
        a, b = low.copy(), high.copy()
        while (open_ := a < b).any():
            mid = (a + b) >> 1
            there = codes[suffixes[np.minimum(mid, len(suffixes) - 1)] + depth]
            right = open_ & ((there <= word) if after else (there < word))
            a = np.where(right, mid + 1, a)
            b = np.where(open_ & ~right, mid, b)
        return a

    if len(suffixes):
        for depth in range(windows.words.shape[1]):
            word = windows.words[:, depth]
            asked = word > 0
            new_low, new_high = bound(word, depth, False), bound(word, depth, True)
            low, high = np.where(asked, new_low, low), np.where(asked, new_high, high)
    return low, high


def mark_batch(column: pa.Array, windows: Windows, before: list | None = None
               ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Per text: number of words, matched spans (flattened begin, end pairs) and matched items."""
    data, bounds = text_bytes(column)
    found = hash_words(data, bounds, alphabet(NOT_ALPHANUMERIC))
    n_texts, depth = len(column), max(1, windows.words.shape[1])
    counts = np.diff(found.first)
    place = np.searchsorted(windows.vocabulary, found.hashes)
    place = np.minimum(place, max(0, len(windows.vocabulary) - 1))
    known = (windows.vocabulary[place] == found.hashes) if len(windows.vocabulary) else (
        np.zeros(len(place), dtype=bool))
    # one zero between texts keeps matches within a text
    where = np.arange(len(place)) + np.repeat(np.arange(n_texts), counts)
    codes = np.zeros(len(place) + n_texts + depth, dtype=np.int64)
    codes[where] = np.where(known, place + 1, 0)
    shortest = int(windows.lengths.min()) if len(windows.lengths) else depth
    suffixes = suffix_array(codes, shortest, depth)
    low, high = search(codes, suffixes, windows)
    many = high - low
    at = suffixes[ragged(low, many)]
    which = np.repeat(np.arange(len(many)), many)
    begins = found.first + np.arange(n_texts + 1)
    text = np.searchsorted(begins, at, side="right") - 1
    return counts, *_by_text(text, at - begins[text], which, windows, n_texts, before)


def _by_text(text, at, which, windows, n_texts, before):
    """Merge the places of each text into spans, and list its items."""
    spans = [np.zeros(0, dtype=np.int64)] * n_texts
    items = [np.zeros(0, dtype=np.int64)] * n_texts
    order = np.lexsort((at, text))
    text, at, which = text[order], at[order], which[order]
    edges = np.flatnonzero(np.diff(text, prepend=-1))
    for low, high in zip(edges, [*edges[1:], len(text)]):
        i = int(text[low])
        own = np.unique(which[low:high])
        items[i] = np.unique(windows.items[ragged(windows.item_bounds[own],
                                                  np.diff(windows.item_bounds)[own])])
        spans[i] = merge_spans(at[low:high], at[low:high] + windows.lengths[which[low:high]])
    if before:
        for i, (old_spans, old_items) in enumerate(before):
            if old_items:
                old = np.asarray(old_spans, dtype=np.int64)
                spans[i] = merge_spans(np.concatenate([old[::2], spans[i][::2]]),
                                       np.concatenate([old[1::2], spans[i][1::2]]))
                items[i] = np.union1d(items[i], np.asarray(old_items, dtype=np.int64))
    return spans, items


def merge_spans(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Join spans that overlap or touch; the result is begin, end, begin, end, ..."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], begin[1:] > end[:-1]]) if len(begin) else np.zeros(0, dtype=bool)
    last = np.concatenate([new[1:], [True]]) if len(begin) else new
    return np.stack([begin[new], end[last]], axis=1).ravel()


def _lists(parts: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return list_column(np.concatenate(parts).astype(np.int64), bounds, pa.int64())


def _passages(text: str, block, keep_text: bool, later: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = block.value
        for batch in groups(batches, text):
            before = None
            if later:
                before = list(zip(batch.column("_spans").to_pylist(),
                                  batch.column("_items").to_pylist()))
            counts, spans, items = mark_batch(batch.column(text), windows, before)
            names = [n for n in batch.schema.names
                     if n not in ("_n_words", "_spans", "_items") and (keep_text or n != text)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names]
                + [pa.array(counts, type=pa.int64()), _lists(spans), _lists(items)],
                names=[*names, "_n_words", "_spans", "_items"])
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item: str = "item_id", item_text: str = "text", keep: Sequence[str] = (),
                  window: int = WINDOW, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``keep`` columns of every document with its benchmark passages.

    Adds ``_n_words``, ``_spans`` (word positions begin, end, begin, end, ...
    of the longest verbatim matches) and ``_items`` (ascending ids of the
    items with a matched window).  Words are runs of ASCII letters and digits
    and of all non-ASCII characters, without regard to ASCII case.  A NULL or
    empty text has no words; a NULL item id is skipped, and an item listed
    twice counts once.

    The benchmark is the query set: it visits all documents in blocks of
    about ``block_items`` items, each block broadcast on its own.
    """
    spark = docs.sparkSession
    queries = benchmark.select(F.col(item).cast("long").alias("item"),
                               F.col(item_text).alias("text")).where("item IS NOT NULL")
    n_blocks = max(1, -(-queries.count() // block_items))
    out = docs.select(*dict.fromkeys([*keep, text]))
    for number in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == number).collect()
        block = spark.sparkContext.broadcast(
            benchmark_windows([r[0] for r in rows], [r[1] for r in rows], window))
        last = number == n_blocks - 1
        fields = [f for f in out.schema if f.name not in ("_n_words", "_spans", "_items")
                  and (f.name != text or not last or text in keep)]
        added = [StructField("_n_words", LongType()), StructField("_spans", ArrayType(LongType())),
                 StructField("_items", ArrayType(LongType()))]
        out = out.mapInArrow(_passages(text, block, not last or text in keep, number > 0),
                             StructType([*fields, *added]))
    return out


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found.

    ``items_sha256`` names the set of items: SHA-256 of their ids, sorted as
    strings and joined by commas.  Documents without words are clean.
    """
    found = find_passages(docs, benchmark, keep=[key])
    pairs = F.sequence(F.lit(0), F.size("_spans") - 2, F.lit(2))
    hit = F.when(F.size("_spans") > 0, F.aggregate(
        pairs, F.lit(0).cast("long"),
        lambda total, i: total + F.get("_spans", i + 1) - F.get("_spans", i))).otherwise(0)
    ids = F.array_sort(F.col("_items").cast("array<string>"))
    return found.select(
        key, F.col("_n_words").alias("n_words"), hit.cast("long").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("_items") > 0).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they were.

    Columns may have any names: they are set aside while the passages are
    searched.
    """
    renamed = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    own = renamed.columns[docs.columns.index(text)]
    clean = find_passages(renamed, benchmark, text=own, keep=renamed.columns)
    return (clean.where(F.size("_items") == 0).select(*renamed.columns).toDF(*docs.columns))


def overlap_of_tables(spark, tables: str) -> DataFrame:
    """Benchmark passages in every document of ``tables``."""
    return benchmark_overlap(spark.read.parquet(f"{tables}/documents.parquet"),
                             spark.read.parquet(f"{tables}/benchmark.parquet"))
