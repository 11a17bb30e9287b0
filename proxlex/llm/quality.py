"""Quality classifier: logistic regression on hashed word n-grams, learnt by FTRL-proximal.

Tokens are words and runs of punctuation; single tokens and pairs of
neighbours are hashed into a fixed number of weights, and a word followed by
itself is one pair whatever the word.  A text's features are their shares
among its n-grams, so a score is one sparse dot product and
needs no memory beyond the weights.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from proxlex.llm.words import SPACES, alphabet, groups, hash_words, mix, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = bytes([*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)])
BITS = 18
SAMPLE = 12_000
EPOCHS = 3
THRESHOLD = 0.3
INTERCEPT = 0.1


class Model(NamedTuple):
    """Weights of the hashed n-grams; the last one is the intercept."""

    weights: np.ndarray


def ngrams(column: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single tokens and pairs of every text, and each text's bounds."""
    data, bounds = text_bytes(column)
    words = hash_words(data, bounds, alphabet(SPACES, SYMBOLS))
    one = words.hashes
    following = np.concatenate([one[1:], one[:1]])
    pair = np.where(one == following, np.uint64(1 << 63), mix(one + np.uint64(3) * following))
    out = np.empty(2 * len(one), dtype=np.int64)
    out[::2] = one >> np.uint64(64 - bits)
    out[1::2] = pair >> np.uint64(64 - bits)
    last = words.first[1:][np.diff(words.first) > 0] - 1
    out[2 * last + 1] = out[2 * last]  # the last token has no neighbour: it counts twice
    return out, 2 * words.first


def features(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct n-grams of one text, how often each occurs, and how many there are in all."""
    index, count = np.unique(grams, return_counts=True)
    return index.astype(np.uint32), count.astype(np.uint32), len(grams)


def train_ftrl(texts: list[tuple[tuple[np.ndarray, np.ndarray, int], float]], bits: int = BITS,
               epochs: int = EPOCHS, alpha: float = 50.0, beta: float = 0.01, l1: float = 0.0,
               l2: float = 0.0) -> Model:
    """Follow the regularised leader over (features, label) rows, in the order given.

    Shares are computed when a row is looked at, so the rows stay small.
    """
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0,
                        -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))

    for _ in range(epochs):
        for (index, count, size), y in texts:
            i, x = np.append(index, 1 << bits), np.append(count / max(1, size), INTERCEPT)
            zi, ni = z[i], n[i]
            w = weights(zi, ni)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[i] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[i] = ni + g * g
    return Model(weights(z, n).astype(np.float32))


def score_texts(column: pa.Array, model: Model) -> np.ndarray:
    """Probability of the label 1 for every text; one without words gets the intercept's."""
    grams, bounds = ngrams(column, (len(model.weights) - 1).bit_length() - 1)
    total = np.concatenate([[0.0], np.cumsum(model.weights[grams], dtype=np.float64)])
    mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(1, np.diff(bounds))
    return 1 / (1 + np.exp(-np.clip(mean + INTERCEPT * model.weights[-1], -30, 30)))


def _features_task(bits: int):
    """The features of every text in as few bytes as they need."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            grams, bounds = ngrams(batch.column("text"), bits)
            rows = [features(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("order"), batch.column("label"), pa.array([i.tobytes() for i, _, _ in rows], pa.binary()),
                 pa.array([c.astype(np.min_scalar_type(c.max(initial=0))).tobytes() for _, c, _ in rows], pa.binary()),
                 pa.array([size for _, _, size in rows], pa.int64())],
                names=["order", "label", "ngrams", "counts", "size"])
    return run


def _train_task(bits: int, epochs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            order, label, index, count, size = batch.columns
            for row in zip(order.to_pylist(), label.to_pylist(), index, count, size.to_pylist()):
                own = np.frombuffer(row[2].as_buffer(), dtype=np.uint32)
                width = len(row[3].as_buffer()) // max(1, len(own))
                rows.append((*row[:2], (own, np.frombuffer(row[3].as_buffer(), dtype=f"u{width or 1}"), row[4])))
        rows.sort(key=lambda r: r[:2])
        model = train_ftrl([(own, label) for _, label, own in rows], bits, epochs)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()])], names=["weights"])
    return run


def train(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
          sample: int = SAMPLE, bits: int = BITS, epochs: int = EPOCHS) -> Model:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their key.

    Rows with a NULL label, and keys labelled both ways, are left out.  The
    sample bounds the memory of the one task that learns, which gets n-grams
    and no texts; without any labelled document every score is 0.5.
    """
    known = (labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_key"))
             .agg(F.min(label).cast("double").alias("label"), F.max(label).cast("double").alias("high"))
             .where("label = high").withColumn("order", F.xxhash64(F.col("_key").cast("string")))
             .orderBy("order", "_key").limit(sample))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
            .join(F.broadcast(known), "_key").select("order", "label", "text")
            .mapInArrow(_features_task(bits), "order long, label double, ngrams binary, counts binary, size long")
            .repartition(1))
    weights = rows.mapInArrow(_train_task(bits, epochs),
                              StructType([StructField("weights", BinaryType())])).collect()
    return Model(np.frombuffer(weights[0][0], dtype=np.float32) if weights
                 else np.zeros((1 << bits) + 1, dtype=np.float32))


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """The documents with their score in column ``name`` (0 to 1), which replaces one of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "_text"):
            scores = pa.array(score_texts(batch.column("_text"), Model(shared.value)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores],
                                             names=[*batch.schema.names[:-1], "_score"])

    own = [c for c in docs.columns if c != name]
    source = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(own)],
                         F.col(text).alias("_text"))
    schema = StructType([*source.schema.fields[:-1], StructField("_score", DoubleType())])
    return source.mapInArrow(run, schema).toDF(*own, name)


def held_out(key: str, parts: int, part: int):
    """Whether a row is held out: the CRC-32 of its key as text, modulo ``parts``, is ``part``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def drop_low_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                     threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns as they were."""
    marked = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    model = train(docs, labels, label)
    return score(marked, model).where(F.col("score") >= threshold).select("row.*")


def quality_of_tables(spark, tables: str) -> DataFrame:
    """Quality of every document of ``tables``, learnt from labels of four fifths of the keys."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out("doc_id", 5, 0))
    scored = score(docs.select("doc_id", "text"), train(docs, labels, "quality"))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
