"""Exact Jaccard similarity join of documents as a join in a metric space.

A document is the set of its distinct word shingles; 1 minus the Jaccard
similarity is a metric.  Random documents are at distance 1 from almost
every other document, so document pivots alone would put every document
into every region.  The first pivots are therefore single shingles.  With all
shingles in one order, frequent ones last, a document's nearest pivot is its
first shingle, and any document within the radius has its own nearest pivot
among a short prefix of that order: that prefix is the window into whose
regions a document is replicated.

Within a region, the most central documents become pivots.  All others are compared with
them, pairs whose distances to the first pivot differ by more than the radius
are ruled out by the triangle inequality, and regions whose documents are
all connected are finished.  What is left is joined again with more pivots,
until no pair is left.  A group of many near copies is thus connected through
its pivots in linear work, without listing its pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StructField,
                               StructType)

from proxlex.operators.components import connected_components
from proxlex.llm.words import (SPACES, alphabet, groups, hash_words, list_column, mix, shingles,
                               text_bytes)
from proxlex.operators.partitioning import broadcast_if_small, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
PERCENT = 80
LAST_SHINGLES = 1 << 17
GROWTH = 8
BROADCAST_KEYS = 1_000_000


def shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, their bounds, and a hash that names each set."""
    data, bounds = text_bytes(column)
    hashes, first = shingles(hash_words(data, bounds, alphabet(SPACES)), length)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    size = np.array([len(s) for s in sets], dtype=np.int64)
    ends = np.concatenate([[0], np.cumsum(size)])
    flat = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat))])
    return flat, ends, mix(total[ends[1:]] - total[ends[:-1]] + size.astype(np.uint64))


def _signatures(key: str, text: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, text):
            flat, ends, node = shingle_sets(batch.column(text), length)
            size = np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(size), pa.array(node.view(np.int64)),
                 pa.array(np.zeros(len(size), dtype=bool))], names=["key", "n", "node", "common"])
            _, one_each = np.unique(node, return_index=True)
            kept = np.zeros(len(size), dtype=bool)
            kept[one_each] = True
            shingle, count = np.unique(flat[np.repeat(kept, size)], return_counts=True)
            often = count >= 3
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(int(often.sum()), batch.column(key).type), pa.array(count[often]),
                 pa.array(shingle[often].view(np.int64)), pa.array(np.ones(int(often.sum()), bool))],
                names=["key", "n", "node", "common"])
    return run


def _prefixes(text: str, length: int, percent: int, last):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, rank = last.value
        seen: set[int] = set()
        for batch in groups(batches, text):
            flat, ends, node = shingle_sets(batch.column(text), length)
            place = np.minimum(np.searchsorted(common, flat), max(0, len(common) - 1))
            order = mix(flat) >> np.uint64(1)
            if len(common):
                late = common[place] == flat
                order[late] = np.uint64(1 << 63) + rank[place[late]]
            rows = []
            for i in range(len(node)):
                n = int(ends[i + 1] - ends[i])
                if n and int(node[i]) not in seen:
                    seen.add(int(node[i]))
                    own = slice(ends[i], ends[i + 1])
                    size = n - -(-percent * n // 100) + 1
                    chosen = (np.argpartition(order[own], size - 1)[:size] if size < n
                              else np.arange(n))
                    chosen = chosen[np.argsort(order[own][chosen])]
                    rows.append((flat[own][chosen], node[i], n))
            if rows:
                count = [len(r[0]) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)),
                     pa.array(np.repeat(np.array([r[1] for r in rows]), count).view(np.int64)),
                     pa.array(np.repeat(np.array([r[2] for r in rows], np.int32), count)),
                     pa.array(np.concatenate([np.arange(c, dtype=np.int32) for c in count]))],
                    names=["region", "node", "n", "at"])
    return run


def _full_sets(text: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, text):
            flat, ends, _ = shingle_sets(batch.column(text), length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), list_column(flat.view(np.int64), ends, pa.int64())],
                names=["node", "shingles"])
    return run


def _regions(docs: DataFrame, text: str, length: int, percent: int, common: DataFrame) -> DataFrame:
    """Rows (region, node, n, at) of every region that holds at least two different sets.

    ``at`` is the place of the region's shingle in the order of the node's own.
    """
    often = (common.groupBy("node").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "node").limit(LAST_SHINGLES).toPandas())
    shingle = often["node"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(shingle)
    rank = np.arange(len(shingle), 0, -1).astype(np.uint64)
    last = docs.sparkSession.sparkContext.broadcast((shingle[order], rank[order]))
    schema = StructType([StructField("region", LongType()), StructField("node", LongType()),
                         StructField("n", IntegerType()), StructField("at", IntegerType())])
    prefixes = docs.select(text).mapInArrow(_prefixes(text, length, percent, last), schema)
    region = Window.partitionBy("region")
    return materialize(prefixes.withColumns({"low": F.min("node").over(region),
                                             "high": F.max("node").over(region)})
                       .where("low <> high").select("region", "node", "n", "at").distinct(), "near")


def _may_link(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Pairs that share enough prefix shingles to be similar enough.

    A similar pair has at least ``least`` common shingles.  The document whose
    prefix ends first misses at most the others of its own, so the rest of its
    prefix stands in both.
    """
    least = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    needed = F.greatest(F.lit(1), least - F.ceil(percent * F.greatest("n_a", "n_b") / 100) + 1)
    left = marks.select(F.col("node").alias("a"), F.col("marks").alias("x"))
    right = marks.select(F.col("node").alias("b"), F.col("marks").alias("y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(F.size(F.array_intersect("x", "y")) >= needed).select("a", "b"))


class _Sets:
    """Shingle sets of nodes, read from the documents when a pair first needs them."""

    def __init__(self, docs: DataFrame, one_each: DataFrame, length: int):
        self.docs, self.one_each, self.length = docs, one_each, length
        self.have: DataFrame | None = None

    def of(self, pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        if self.have is not None:
            wanted = wanted.join(self.have.select("node"), "node", "left_anti")
        keys = broadcast_if_small(materialize(self.one_each.join(wanted, "node"), "near"),
                                  BROADCAST_KEYS)
        schema = StructType([StructField("node", LongType()),
                             StructField("shingles", ArrayType(LongType()))])
        new = materialize(self.docs.join(keys, "key").select("node", "text").mapInArrow(
            _full_sets("text", self.length), schema).dropDuplicates(["node"]), "near")
        self.have = new if self.have is None else self.have.union(new)
        return self.have


def _links(regions: DataFrame, sets: _Sets, percent: int) -> DataFrame | None:
    """Labels that two nodes share if links connect them; None without any link."""
    radius = (100 - percent) / 100
    links, labels, pivots = None, None, 1
    region = Window.partitionBy("region")
    marks = materialize(
        regions.withColumn("size", F.count("*").over(region)).groupBy("node")
        .agg(F.collect_list("region").alias("marks"), F.sum("size").alias("centre")), "near")
    # the original of many copies shares more with them than they do with each other
    regions = regions.join(marks.select("node", "centre"), "node").withColumn(
        "away", F.lit(None).cast("double"))
    central = region.orderBy(F.desc("centre"), "node")
    while True:
        if labels is None:
            rows = regions.withColumn("label", F.col("node"))
        else:
            rows = regions.join(labels, "node", "left").withColumn(
                "label", F.coalesce("label", "node"))
        rows = materialize(
            rows.withColumns({"low": F.min("label").over(region), "high": F.max("label").over(region)})
            .where("low <> high")
            .withColumns({"rank": F.row_number().over(central), "first": F.first("node").over(central)})
            .select("region", "node", "n", "at", "centre", "away", "label", "rank", "first"), "near")
        if rows.isEmpty():
            return labels
        p = rows.where(F.col("rank") <= pivots).select(
            "region", *[F.col(c).alias(f"p_{c}") for c in ("node", "n", "at", "away", "label", "rank")])
        near = F.coalesce(F.abs(F.col("away") - F.col("p_away")) <= radius + 1e-9, F.lit(True))
        # the first common shingle of a similar pair has enough shingles after it in both
        least = F.ceil(percent * (F.col("n") + F.col("p_n")) / (100 + percent))
        enough = F.least(F.col("n") - F.col("at"), F.col("p_n") - F.col("p_at")) >= least
        pairs = (rows.join(p, "region").where(
            (F.col("rank") > F.col("p_rank")) & (F.col("label") != F.col("p_label"))
            & (100 * F.least("n", "p_n") >= percent * F.greatest("n", "p_n")) & enough & near)
            .select(F.col("p_node").alias("a"), F.col("node").alias("b"),
                    F.col("p_n").alias("n_a"), F.col("n").alias("n_b")).distinct())
        pairs = materialize(_may_link(pairs, marks, percent), "near")
        regions = rows.where(F.col("rank") > pivots)
        if pairs.isEmpty():
            regions = regions.select("region", "node", "n", "at", "centre", "away")
        else:
            known = sets.of(pairs)
            left = known.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
            right = known.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
            common = F.size(F.array_intersect("x", "y"))
            union = F.size("x") + F.size("y") - F.col("common")
            tested = materialize(
                pairs.join(left, "a").join(right, "b").withColumn("common", common)
                .select("a", "b", (100 * F.col("common") >= percent * union).alias("linked"),
                        (1 - F.col("common") / union).alias("distance")), "near")
            found = tested.where("linked").select("a", "b")
            links = found if links is None else links.union(found)
            labels = connected_components(links)
            regions = regions.join(
                tested.select(F.col("a").alias("first"), F.col("b").alias("node"), "distance"),
                ["first", "node"], "left").select(
                    "region", "node", "n", "at", "centre", F.col("distance").alias("away"))
        pivots *= GROWTH


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest key reachable by links.

    Two documents link when 100 times their common shingles are at least
    ``percent`` times those of either.  Words are separated by ASCII white
    space and compared without ASCII case.  A text of fewer words than a
    shingle has its whole sequence as one; a NULL, empty or blank text has
    none, links with nothing and is a group of its own.

    Equal sets count as one node, named by a 64-bit hash: among n different
    sets, about n * n / 2**65 pairs are expected to share a name by chance.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType([StructField("key", source.schema["key"].dataType),
                         StructField("n", LongType()), StructField("node", LongType()),
                         StructField("common", BooleanType())])
    first = materialize(source.mapInArrow(_signatures("key", "text", length), schema), "near")
    nodes = first.where("NOT common").select("key", "n", "node")
    regions = _regions(source, "text", length, percent, first.where("common"))

    one_each = nodes.where("n > 0").groupBy("node").agg(F.min("key").alias("key"))
    labels = _links(regions, _Sets(source, one_each, length), percent)
    if labels is not None:
        nodes = nodes.join(labels, "node", "left").withColumn("node", F.coalesce("label", "node"))
    smallest = nodes.where("n > 0").groupBy("node").agg(F.min("key").alias("smallest"))
    return nodes.join(smallest, "node", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("key")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of every group of similar ones, the one with the smallest key.

    Columns stay as they were.  Rows are numbered first, so that those without
    a key, or with the same, are told apart; a row without a key stays only if
    no similar one has a key.
    """
    own = materialize(docs.select(F.monotonically_increasing_id().alias("_id"),
                                  F.struct(*docs.columns).alias("_row")), "near")
    groups = similar_groups(own.select("_id", F.col(f"_row.{text}").alias("_text")), "_id", "_text", length, percent)
    kept = groups.join(own.select("_id", F.col(f"_row.{key}").alias("_key")), "_id").groupBy("component_id").agg(
        F.min(F.struct(F.col("_key").isNull().alias("none"), "_key", "_id")).alias("first"))
    return own.join(kept.select("first._id"), "_id", "left_semi").select("_row.*")


def similar_groups_of_tables(spark, tables: str) -> DataFrame:
    """The group of similar texts of every document of ``tables``."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))
