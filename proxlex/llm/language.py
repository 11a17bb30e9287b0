"""Language identification with one Bloom filter per language, stored bit-sliced.

A cell holds one bit per language, so a single look-up returns every language
whose filter has an n-gram: the AND of the cells its hashes point to.  A
text's hits per language, less those expected by false positives, decide.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from proxlex.llm.quality import held_out
from proxlex.llm.words import groups, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_BITS = 20
SAMPLE_PER_LANGUAGE = 2_000
NGRAMS_PER_LANGUAGE = 20_000
SLICE = 64
_HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))


class Filters(NamedTuple):
    """Languages, cells (a row per 64 languages), and each filter's rate of false positives."""

    languages: list[str]
    cells: np.ndarray
    false_positives: np.ndarray


def _folded() -> np.ndarray:
    """ASCII letters in lower case and all non-ASCII bytes; any other byte is a space."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    letters = np.zeros(256, dtype=bool)
    letters[97:123] = letters[65:91] = letters[128:] = True
    table[~letters] = 32
    return table


def four_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four bytes of every text, with a space before and after it, and their bounds."""
    padded = pc.binary_join_element_wise(" ", column.fill_null(""), " ", "")
    data, bounds = text_bytes(padded)
    own = _folded()[data[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    if len(own) < 4:
        return np.zeros(0, dtype=np.uint32), np.zeros(len(bounds), dtype=np.int64)
    grams = own[:-3] | own[1:-2] << 8 | own[2:-1] << 16 | own[3:] << 24
    inside = np.ones(len(grams), dtype=bool)
    for back in (1, 2, 3):
        inside[np.clip(bounds[1:-1] - back, 0, len(grams) - 1)] = False
    ends = np.concatenate([[0], np.cumsum(inside)])
    return grams[inside], ends[np.minimum(bounds, len(grams))]


def _places(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(grams ^ (grams >> np.uint32(15))) * h >> np.uint32(32 - bits) for h in _HASHES]


def build_filters(grams: dict[str, np.ndarray], bits: int = CELL_BITS) -> Filters:
    """Put each language's n-grams into its filter."""
    languages = sorted(grams)
    cells = np.zeros((-(-max(1, len(languages)) // SLICE), 1 << bits), dtype=np.uint64)
    rates = np.zeros(len(languages))
    for i, language in enumerate(languages):
        bit = np.uint64(1 << i % SLICE)
        for place in _places(grams[language].astype(np.uint32), bits):
            cells[i // SLICE, place] |= bit
        rates[i] = ((cells[i // SLICE] & bit) > 0).mean() ** len(_HASHES)
    smallest = np.uint8 if len(languages) <= 8 else np.uint64
    return Filters(languages, cells.astype(smallest), rates)


def identify(column: pa.Array, filters: Filters) -> tuple[list[str], np.ndarray]:
    """The likeliest language of every text and its share of all corrected hits."""
    grams, bounds = four_grams(column)
    n = np.maximum(1, np.diff(bounds))
    places = _places(grams, filters.cells.shape[1].bit_length() - 1)
    hits = np.zeros((len(filters.languages), len(column)))
    for part, cells in enumerate(filters.cells):
        found = cells[places[0]]
        for place in places[1:]:
            found &= cells[place]
        for i in range(part * SLICE, min(len(filters.languages), (part + 1) * SLICE)):
            own = (found >> found.dtype.type(i % SLICE)) & found.dtype.type(1)
            total = np.concatenate([[0], np.cumsum(own, dtype=np.int64)])
            share = (total[bounds[1:]] - total[bounds[:-1]]) / n
            rate = filters.false_positives[i]
            hits[i] = np.maximum(0, (share - rate) / max(1e-9, 1 - rate))
    best = hits.argmax(axis=0)
    top = hits[best, np.arange(len(column))]
    return ([filters.languages[i] for i in best],
            np.where(top > 0, top / np.maximum(hits.sum(axis=0), 1e-12), 0.0))


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches, "text"):
        language = np.asarray(batch.column("lang").to_pylist(), dtype=object)
        for each in sorted(set(language)):
            own = batch.column("text").filter(pa.array(language == each))
            gram, count = np.unique(four_grams(own)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([each] * len(gram), type=pa.string()), pa.array(gram.astype(np.int64)),
                 pa.array(count.astype(np.int64))], names=["lang", "gram", "count"])


def train(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          sample: int = SAMPLE_PER_LANGUAGE, ngrams: int = NGRAMS_PER_LANGUAGE) -> Filters:
    """Learn from about ``sample`` texts of each language, chosen by a hash of their key.

    A filter takes the ``ngrams`` most frequent n-grams of its language.  Rows
    without text or language teach nothing.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).cast("string").alias("lang"), F.col(text).alias("text"),
        (F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 20)) / (1 << 20)).alias("at"))
    size = known.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    rows = known.join(F.broadcast(size), "lang").where("at < share").select("lang", "text")
    counts = rows.mapInArrow(_count_task, StructType([
        StructField("lang", StringType()), StructField("gram", LongType()),
        StructField("count", LongType())])).groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    best = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top = (counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= ngrams)
           .select("lang", "gram").toPandas())
    return build_filters({str(k): g["gram"].to_numpy() for k, g in top.groupby("lang")})


def predict(docs: DataFrame, filters: Filters, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    A NULL text, one without a letter, and any text before a language was
    learnt are ``und`` with score 0.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not filters.languages:
        return source.select(F.col("key").alias(key), F.lit("und").alias("lang_pred"),
                             F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            language, certainty = identify(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("letter"), pa.array(language, type=pa.string()),
                 pa.array(certainty)], names=["key", "letter", "language", "certainty"])

    marked = source.select("key", has_letter.alias("letter"), "text")
    schema = StructType([*marked.schema.fields[:2], StructField("language", StringType()),
                         StructField("certainty", DoubleType())])
    return marked.mapInArrow(run, schema).select(
        F.col("key").alias(key), F.when(F.col("letter"), F.col("language")).otherwise("und")
        .alias("lang_pred"), F.when(F.col("letter"), F.col("certainty")).otherwise(0.0).alias("score"))


def languages_of_tables(spark, tables: str) -> DataFrame:
    """The language of every document of ``tables``, learnt from two thirds of the keys."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    filters = train(docs.where(~held_out("doc_id", 3, 1)))
    return predict(docs, filters).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")
