"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct word shingles.  MinHash gives two kinds
of samples of it.  The minima under 128 hash functions form 32 bands of four;
documents that agree in a band share a bucket and may be similar.  The
smallest 512 hashes are folded into an odd sketch: a bitmap of 1,024 bits in
which every sample flips one.  Common samples of two documents cancel out, so
the bits in which their sketches differ count the samples that do, almost
exactly if these are few.  They never outnumber them, so a pair whose sketches
are further apart than its sizes allow is dropped without being looked at;
the others are confirmed on their full sets.

Not all pairs of a group are listed.  First every document is tested with one
other, the closest among the most central documents of its buckets.  Then the
documents of a bucket that are not connected to most of it meet all others of
the bucket, and only those whose sketches are close enough leave the join.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from proxlex.operators.components import connected_components
from proxlex.llm.words import SPACES, alphabet, groups, hash_words, list_column, mix, ragged, shingles, text_bytes
from proxlex.operators.partitioning import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 2
PERCENT = 80
BANDS = 32
BAND_SAMPLES = 4
SKETCH_SAMPLES = 512
SKETCH_BITS = 1024
DEVIATIONS = 6


def most_apart(n: Column, m: Column, percent: int) -> Column:
    """The most samples in which similar sets of sizes ``n`` and ``m`` differ.

    Exact while both sets are samples as a whole.  Of larger sets, the number
    of common samples varies; six standard deviations are allowed for.
    """
    large, small = F.greatest(n, m), F.least(n, m)
    common = percent * (n + m) / (100 + percent)
    drawn, share = F.least(large, F.lit(SKETCH_SAMPLES)), common / large
    spread = F.sqrt(F.greatest(F.lit(0.0), drawn * share * (1 - share) * (1 - drawn / large)))
    return drawn + F.least(small, F.lit(SKETCH_SAMPLES)) - 2 * (drawn * share - DEVIATIONS * spread) + 1e-6


def sets_of(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text, their bounds, and a hash that names each set."""
    data, bounds = text_bytes(column)
    hashes, first = shingles(hash_words(data, bounds, alphabet(SPACES)), length)
    order = np.lexsort((hashes, np.repeat(np.arange(len(first) - 1), np.diff(first))))
    hashes = hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    ends = np.concatenate([[0], np.cumsum(new)])[first]
    flat = hashes[new]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat))])
    return flat, ends, mix(total[ends[1:]] - total[ends[:-1]] + np.diff(ends).astype(np.uint64))


def sample(flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and odd sketches of sorted sets that are not empty, one row each."""
    count = BANDS * BAND_SAMPLES
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    minima = np.stack([np.minimum.reduceat(flat * f, ends[:-1]) for f in factors], axis=1)
    minima = mix(minima + np.arange(count, dtype=np.uint64)).reshape(-1, BANDS, BAND_SAMPLES)
    drawn = np.minimum(np.diff(ends), SKETCH_SAMPLES)
    bit = (mix(flat[ragged(ends[:-1], drawn)]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    bit += np.repeat(np.arange(len(drawn)) * SKETCH_BITS, drawn)
    odd = np.bincount(bit, minlength=len(drawn) * SKETCH_BITS) & 1
    sketches = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(drawn), -1)
    return mix(minima.sum(axis=2, dtype=np.uint64)).view(np.int64), sketches


def _samples(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            flat, ends, node = sets_of(batch.column("text"), length)
            size = np.diff(ends)
            # equal sets of a batch send their samples once
            own = np.zeros(len(size), dtype=bool)
            own[np.unique(node, return_index=True)[1]] = True
            own &= size > 0
            buckets, sketches = (np.zeros((0, n), dtype=np.int64) for n in (BANDS, SKETCH_BITS // 64))
            if own.any():
                bounds = np.concatenate([[0], np.cumsum(size[own])])
                buckets, sketches = sample(flat[np.repeat(own, size)], bounds)
            lists = [list_column(v.ravel(), np.concatenate([[0], np.cumsum(own * v.shape[1])]), pa.int64())
                     for v in (buckets, sketches)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("text_hash"), pa.array(size), pa.array(node.view(np.int64)), *lists],
                names=["key", "text_hash", "n", "node", "buckets", "sketch"])
    return run


def _full_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            flat, ends, node = sets_of(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node.view(np.int64)), list_column(flat.view(np.int64), ends, pa.int64())],
                names=["node", "shingles"])
    return run


def _close(rows: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """Unconnected pairs (a, b, apart) of a leader and a row of its bucket that may be similar."""
    a = leaders.select("bucket", *[F.col(c).alias(f"{c}_a") for c in ("node", "label", "n", "sketch")])
    b = rows.select("bucket", *[F.col(c).alias(f"{c}_b") for c in ("node", "label", "n", "sketch")])
    apart = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i]))
                 for i in range(SKETCH_BITS // 64)), F.lit(0))
    may_link = ((F.col("label_a") != F.col("label_b"))
                & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                & (apart <= most_apart(F.col("n_a"), F.col("n_b"), percent)))
    return a.join(b, (a["bucket"] == b["bucket"]) & may_link).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b"), apart.alias("apart"))


def _confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, length: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that are similar enough by their full sets."""
    pairs = materialize(pairs, "sketches")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = materialize(nodes.join(wanted, "node").select("text_hash").distinct(), "sketches")
    schema = StructType([StructField("node", LongType()), StructField("shingles", ArrayType(LongType()))])
    sets = materialize(docs.join(texts, "text_hash", "left_semi").select("text")
                       .mapInArrow(_full_sets(length), schema).dropDuplicates(["node"]), "sketches")
    left, right = (sets.select(F.col("node").alias(c), F.col("shingles").alias(s)) for c, s in (("a", "x"), ("b", "y")))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", (F.size("x") + F.size("y")).alias("sizes"), common.alias("common"))
            .where((100 + percent) * F.col("common") >= percent * F.col("sizes")).select("a", "b"))


def _labels(rows: DataFrame, sizes: DataFrame, docs: DataFrame, nodes: DataFrame, length: int,
            percent: int) -> DataFrame:
    """``node``, ``label``: nodes with a link, and the smallest node that links lead to."""
    centre = rows.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("centre"))
    known = nodes.select("node", "n", "sketch")
    alone = materialize(rows.join(centre, "node").join(known, "node").withColumn("label", F.col("node")), "sketches")
    top = alone.groupBy("bucket").agg(F.max(F.struct("centre", "node")).alias("top"))
    leaders = top.select("top.node").distinct().join(known, "node").join(
        top.select("bucket", "top.node"), "node").withColumn("label", F.col("node"))
    closest = _close(alone, leaders, percent).groupBy("b").agg(F.min(F.struct("apart", "a")).alias("best"))
    links = materialize(_confirmed(closest.select("best.a", "b"), docs, nodes, length, percent), "sketches")

    labelled = materialize(alone.drop("label", "centre").join(connected_components(links), "node", "left")
                           .withColumn("label", F.coalesce("label", "node")), "sketches")
    most = labelled.groupBy("bucket", "label").agg(F.count("*").alias("members")).groupBy("bucket").agg(
        F.max(F.struct("members", "label")).alias("most"))
    others = labelled.join(most, "bucket").where("label <> most.label")
    rest = _close(labelled, others, percent).select("a", "b").distinct()
    return connected_components(links.union(_confirmed(rest, docs, nodes, length, percent)))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SHINGLE_WORDS,
                percent: int = PERCENT) -> DataFrame:
    """Per row: ``n_shingles``, ``component_id`` (smallest key reachable by links) and ``kept``.

    Two documents link when 100 times their common shingles are at least
    ``percent`` times those of either.  Words are separated by ASCII white
    space and compared without ASCII case.  A text of fewer words than a
    shingle has its whole sequence as one; a NULL, empty or blank text has
    none and links with nothing.  ``kept`` marks rows whose key is their
    component's.

    Rows are told apart by their text, not by their key, so repeated and NULL
    keys lose no link.  A component without any key has a NULL id, and its
    rows stay.  At a similarity of 0.8, the samples of a pair agree in no band
    once in 2 * 10**7 pairs, and less often above.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    longs = ArrayType(LongType())
    schema = StructType([StructField("key", source.schema["key"].dataType), StructField("text_hash", LongType()),
                         StructField("n", LongType()), StructField("node", LongType()),
                         StructField("buckets", longs), StructField("sketch", longs)])
    first = materialize(source.mapInArrow(_samples(length), schema), "sketches")

    every = first.select("node", F.explode("buckets").alias("bucket"))
    sizes = materialize(every.groupBy("bucket").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size"))
        .where("low <> high").select("bucket", "size"), "sketches")
    rows = materialize(every.join(sizes.select("bucket"), "bucket").distinct(), "sketches")
    nodes = materialize(first.where(F.size("buckets") > 0).join(rows.select("node").distinct(), "node")
                        .select("node", "n", "sketch", "text_hash").dropDuplicates(["node"]), "sketches")
    rest = first.select("key", "n", "node")
    if not rows.isEmpty():
        labels = _labels(rows, sizes, source, nodes, length, percent)
        rest = rest.join(labels, "node", "left").withColumn("node", F.coalesce("label", "node"))
    smallest = rest.where("n > 0").groupBy("node").agg(F.min("key").alias("smallest"))
    return rest.join(smallest, "node", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("key")).alias("component_id")).withColumn(
            "kept", F.col(key).eqNullSafe(F.col("component_id")))


def near_copies_of_tables(spark, tables: str) -> DataFrame:
    """The group of near copies of every document of ``tables``, and the one of each group that stays."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
