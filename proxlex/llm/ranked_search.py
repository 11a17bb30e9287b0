"""Ranked search of documents by their words, with block maxima.

``index_documents`` turns a corpus into shards of inverted lists.  A list
holds a term's documents in compressed blocks, and beside each block the most
occurrences and the fewest words of its documents, which bound every score in
it, whatever the collection grows to.

``search`` ranks all documents for many queries.  A query reads a shard in
widening windows.  Once it has enough results, the lists that cannot lift a
document above the weakest of them, all together, are no longer read for
candidates.  A candidate from the essential lists is dropped as soon as its
score and the maxima of its blocks in the other lists stay below that result;
blocks are only unpacked for candidates that remain.  The best of all shards
are merged at the end.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField, StructType)

from proxlex.llm.words import NOT_ALPHANUMERIC, alphabet, groups, hash_words, list_column, ragged, text_bytes
from proxlex.operators.partitioning import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULTS = 20
BLOCK = 128
SHARD_DOCUMENTS = 1 << 16
SHARD_WORDS = 1 << 22
FIRST_WINDOW = 1 << 10
QUERY_TERMS = 1 << 19
LISTS = StructType([StructField("shard", LongType()), StructField("term", LongType()),
                    StructField("size", IntegerType()), StructField("starts", ArrayType(IntegerType())),
                    StructField("most", ArrayType(IntegerType())), StructField("fewest", ArrayType(IntegerType())),
                    StructField("blocks", ArrayType(BinaryType()))])


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of every text, in order, and the bounds of each text."""
    data, bounds = text_bytes(column)
    words = hash_words(data, bounds, alphabet(NOT_ALPHANUMERIC))
    return words.hashes.view(np.int64), words.first


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits, lowest first, the last one marked; and how many bytes each has."""
    size = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    place = ragged(np.zeros(len(values), dtype=np.int64), size)
    out = (np.repeat(values, size) >> (7 * place)) & 127
    out[np.cumsum(size) - 1] |= 128
    return out.astype(np.uint8), size


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that ``packed`` made into ``data``."""
    ends = np.flatnonzero(data & 128) + 1
    begin = np.concatenate([[0], ends[:-1]])
    place = ragged(np.zeros(len(ends), dtype=np.int64), ends - begin)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), begin) if len(ends) else ends


def _lists(shard: int, terms: np.ndarray, numbers: np.ndarray, words: np.ndarray) -> dict[str, pa.Array]:
    """The inverted lists of one shard; ``numbers`` has the document of each term, ``words`` each one's length."""
    order = np.lexsort((numbers, terms))
    terms, numbers = terms[order], numbers[order]
    new_term = np.ones(len(terms), dtype=bool)
    new_term[1:] = terms[1:] != terms[:-1]
    first = np.flatnonzero(new_term | np.concatenate([[True], numbers[1:] != numbers[:-1]]))
    times = np.diff(np.append(first, len(terms)))
    document = numbers[first]
    lists = np.flatnonzero(new_term[first])
    size = np.diff(np.append(lists, len(first)))

    count = -(-size // BLOCK)
    cut = np.repeat(lists, count) + BLOCK * ragged(np.zeros(len(count), dtype=np.int64), count)
    gap = np.diff(document, prepend=0)
    gap[cut] = 0
    data, length = packed(np.column_stack([gap, times]).ravel())
    begin = np.concatenate([[0], np.cumsum(length)])[np.append(2 * cut, 2 * len(first))]
    blocks = pa.Array.from_buffers(pa.binary(), len(cut), [None, pa.py_buffer(begin.astype(np.int32)), pa.py_buffer(data)])
    bounds = np.concatenate([[0], np.cumsum(count)])
    per_block = {"starts": document[cut], "most": np.maximum.reduceat(times, cut),
                 "fewest": np.minimum.reduceat(words[document], cut)}
    return {"shard": pa.array(np.full(len(lists), shard)), "term": pa.array(terms[first[lists]]),
            "size": pa.array(size.astype(np.int32)),
            **{name: list_column(v.astype(np.int32), bounds, pa.int32()) for name, v in per_block.items()},
            "blocks": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), blocks)}


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def shard(parts):
        number = (TaskContext.get().partitionId() << 32) + done
        keys = pa.concat_arrays([p[0] for p in parts])
        order = pc.sort_indices(keys, null_placement="at_end").to_numpy()
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        words = np.concatenate([p[2] for p in parts])
        own = {"shard": pa.array([number]), "keys": pa.ListArray.from_arrays([0, len(keys)], keys.take(pa.array(order))),
               "words": list_column(words[order], np.array([0, len(keys)]), pa.int32())}
        tables = [own]
        if words.sum():
            tables.append(_lists(number, np.concatenate([p[1] for p in parts]), np.repeat(place, words), words[order]))
        for columns in tables:
            rows = len(columns["shard"])
            for low in range(0, rows, 10_000):
                yield pa.RecordBatch.from_arrays(
                    [columns[f.name].slice(low, 10_000) if f.name in columns else pa.nulls(min(10_000, rows - low), f.type)
                     for f in schema], schema=schema)

    schema, parts, done = None, [], 0
    for batch in groups(batches, "text"):
        if schema is None:
            item = batch.schema.field("key").type
            schema = pa.schema([("shard", pa.int64()), ("term", pa.int64()), ("size", pa.int32()),
                                *[(n, pa.list_(pa.int32())) for n in ("starts", "most", "fewest")],
                                ("blocks", pa.list_(pa.binary())), ("keys", pa.list_(item)), ("words", pa.list_(pa.int32()))])
        for low in range(0, batch.num_rows, SHARD_DOCUMENTS):
            part = batch.slice(low, SHARD_DOCUMENTS)
            if sum(len(p[0]) for p in parts) + part.num_rows > SHARD_DOCUMENTS or sum(len(p[1]) for p in parts) > SHARD_WORDS:
                yield from shard(parts)
                parts, done = [], done + 1
            terms, first = terms_of(part.column("text"))
            parts.append((part.column("key"), terms, np.diff(first)))
    if parts:
        yield from shard(parts)


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The search index of a corpus, to be written as a table: one row per shard and term.

    A further row per shard, without a term, has its documents' keys and
    numbers of terms.  Terms are runs of letters, digits and characters
    outside ASCII; A-Z count as a-z.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType([*LISTS.fields, StructField("keys", ArrayType(source.schema["key"].dataType)),
                         StructField("words", ArrayType(IntegerType()))])
    return source.mapInArrow(_index, schema)


def impact(times, norm):
    """What ``times`` occurrences count in a document of length norm ``norm``, in whole numbers."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


class List:
    """One term's list in a shard; its blocks are unpacked when they are first read."""

    def __init__(self, row: dict, norm_of, norms: np.ndarray):
        self.weight, self.norms, self.blocks = row["weight"], norms, row["blocks"]
        self.starts = np.array(row["starts"], dtype=np.int64)
        self.bounds = impact(np.array(row["most"], dtype=np.int64), norm_of(np.array(row["fewest"], dtype=np.int64)))
        self.known = np.zeros(len(self.starts), dtype=bool)
        sizes = np.full(len(self.starts), BLOCK)
        sizes[-1] = row["size"] - BLOCK * (len(sizes) - 1)
        # blocks not yet unpacked repeat their first document, so the order holds
        self.documents = np.repeat(self.starts, sizes)
        self.impacts = np.zeros(row["size"], dtype=np.int64)

    def read(self, blocks: np.ndarray) -> None:
        for b in blocks[~self.known[blocks]].tolist():
            values = unpacked(np.frombuffer(self.blocks[b], dtype=np.uint8))
            own = slice(b * BLOCK, b * BLOCK + len(values) // 2)
            self.documents[own] = self.starts[b] + np.cumsum(values[::2])
            self.impacts[own] = impact(values[1::2], self.norms[self.documents[own]])
            self.known[b] = True

    def between(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``low`` to before ``high``, and their impacts."""
        first = max(0, int(np.searchsorted(self.starts, low, side="right")) - 1)
        self.read(np.arange(first, np.searchsorted(self.starts, high)))
        own = slice(*np.searchsorted(self.documents, [low, high]))
        return self.documents[own], self.impacts[own]

    def block_of(self, documents: np.ndarray) -> np.ndarray:
        """The block that may hold each document, or -1."""
        return np.searchsorted(self.starts, documents, side="right") - 1

    def of(self, documents: np.ndarray) -> np.ndarray:
        """The impacts of ``documents``, 0 where they lack the term."""
        block = self.block_of(documents)
        self.read(np.unique(block[block >= 0]))
        place = np.minimum(np.searchsorted(self.documents, documents), len(self.documents) - 1)
        return np.where((block >= 0) & (self.documents[place] == documents), self.impacts[place], 0)


def best_of_shard(lists: list[tuple[int, List]], documents: int, results: int) -> tuple[np.ndarray, np.ndarray]:
    """The best documents of a shard and their scores, for lists with the weight of each in the query."""
    lists = sorted(lists, key=lambda pair: pair[0] * int(pair[1].bounds.max()))
    reach = np.cumsum([weight * int(own.bounds.max()) for weight, own in lists])
    best, scores, least = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 1
    low, window = 0, FIRST_WINDOW
    while low < documents:
        high = min(documents, low + window)
        essential = int(np.searchsorted(reach, least))
        if essential == len(lists):
            break
        total = np.zeros(high - low, dtype=np.int64)
        for weight, own in lists[essential:]:
            found, impacts = own.between(low, high)
            total[found - low] += weight * impacts
        found = np.flatnonzero(total)
        score, found = total[found], found + low
        others = lists[:essential][::-1]
        bounds = [weight * np.append(own.bounds, 0)[own.block_of(found)] for weight, own in others]
        rest = sum(bounds, np.zeros(len(found), dtype=np.int64))
        alive = np.flatnonzero(score + rest >= least)
        for (weight, own), bound in zip(others, bounds):
            score[alive] += weight * own.of(found[alive])
            rest[alive] -= bound[alive]
            alive = alive[score[alive] + rest[alive] >= least]
        best, scores = np.concatenate([best, found[alive]]), np.concatenate([scores, score[alive]])
        top = np.lexsort((best, -scores))[:results]
        best, scores = best[top], scores[top]
        if len(best) == results:
            least = int(scores[-1])
        low, window = high, 2 * window
    return best, scores


def _search_shard(results: int, documents: int, terms: int):
    def norm_of(words):
        return 75 + 25 * words * documents // terms

    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        own = index.filter(pc.is_null(index["term"]))
        keys, words = own["keys"].combine_chunks().flatten(), own["words"].combine_chunks().flatten()
        norms = norm_of(words.to_numpy().astype(np.int64))
        lists = {row["term"]: List(row, norm_of, norms) for row in
                 index.filter(pc.is_valid(index["term"])).drop_columns(["keys", "words"]).to_pylist()}
        query, place, score = [], [], []
        for number, wanted in zip(queries["query"].to_pylist(), queries["terms"].to_pylist()):
            times = [(count, lists[term]) for term, count in zip(*np.unique(wanted, return_counts=True)) if term in lists]
            if times:
                best, scores = best_of_shard([(int(n) * one.weight, one) for n, one in times], len(norms), results)
                query.append(np.full(len(best), number))
                place.append(best)
                score.append(scores)
        place, score, query = (np.concatenate([np.zeros(0, dtype=np.int64), *v]) for v in (place, score, query))
        return pa.table({"query": query, "key": keys.take(pa.array(place)), "place": place, "score": score})
    return run


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches, "text"):
        terms, first = terms_of(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("item"), list_column(terms, first, pa.int64())],
                                         names=["query", "item", "terms"])


def search(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", key: str = "doc_id",
           results: int = RESULTS) -> DataFrame:
    """The best documents for every row of ``items``: ``item``, ``rank`` from 1, ``key`` and ``score``.

    A document scores, for each term of the item, repeats included, its
    occurrences damped by the document's length and weighed by the rarity of
    the term among all documents.  Only scores above 0 count, the smaller key
    first among equal ones and a NULL key last.  An item without terms, or
    whose terms no document has, gives no rows.  Repeated items and documents
    are ranked each on its own.
    """
    numbered = materialize(items.select(F.monotonically_increasing_id().alias("query"), F.col(item).alias("item"),
                                        F.col(text).alias("text")), "search")
    schema = StructType([StructField("query", LongType()), StructField("item", numbered.schema["item"].dataType),
                         StructField("terms", ArrayType(LongType()))])
    queries = materialize(numbered.mapInArrow(_terms, schema), "search")
    shards = index.where("term IS NULL").select("shard", F.explode("words").alias("words")).groupBy("shard").agg(
        F.count_if(F.col("words") > 0).alias("documents"), F.sum("words").alias("terms"))
    sums = shards.agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    documents, terms = sums["documents"] or 0, max(1, sums["terms"] or 0)
    # queries are spread over so many parts that the terms of each fit a task
    size = queries.agg(F.sum(F.size("terms")).alias("n")).first()["n"] or 0
    part = F.pmod(F.xxhash64("query"), F.lit(size // QUERY_TERMS + 1)).alias("part")
    wanted = queries.select(part, F.explode("terms").alias("term")).distinct()
    lists = index.where("term IS NOT NULL").join(wanted.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.sum("size") + 1)))
    weights = lists.groupBy("term").agg(weight.alias("weight")).where("weight > 0")
    rows = wanted.join(weights, "term").join(index, "term")
    own = index.where("term IS NULL").crossJoin(F.broadcast(queries.select(part).distinct())).withColumn(
        "weight", F.lit(None).cast("long"))
    columns = ["shard", "part", "term", "weight", "size", "starts", "most", "fewest", "blocks", "keys", "words"]
    asked = index.where("term IS NULL").select("shard").join(queries.select(part, "query", "terms"))

    found = StructType([StructField("query", LongType()), StructField("key", index.schema["keys"].dataType.elementType),
                        StructField("place", LongType()), StructField("score", LongType())])
    best = rows.select(columns).union(own.select(columns)).groupBy("shard", "part").cogroup(
        asked.groupBy("shard", "part")).applyInArrow(_search_shard(results, documents, terms), found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"), "place")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
            .join(queries.select("query", "item"), "query")
            .select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score"))


def best_documents_of_tables(spark, tables: str) -> DataFrame:
    """The documents of ``tables`` that match each benchmark item best."""
    index = materialize(index_documents(spark.read.parquet(f"{tables}/documents.parquet")), "search")
    return search(index, spark.read.parquet(f"{tables}/benchmark.parquet"))
