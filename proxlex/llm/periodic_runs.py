"""Find passages in which a text repeats itself, such as looping model output or stuck templates.

A run is a stretch of words that repeats with a period.  The search keeps a
dictionary of basic factors: for every width that is a power of two, equal
stretches of that many words share a name, made from the names of their
halves.  Where the next occurrence of a factor is at most its width away, its
distance proposes a period; inside a run that distance is the same at every
place, so such places form a progression whose ends give the ends of the run.
Each period is looked for at a single width, the smallest that is not below
it, so no run is proposed twice.

Factors that occur once in their text are left out of wider ones, so texts
without repetition cost one sorted pass over their words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from proxlex.llm.words import groups

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_WORDS = 6
LEAST_TIMES = 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def runs_in(names: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS,
            least_times: int = LEAST_TIMES) -> np.ndarray:
    """Columns (start, length, period) of every run of the texts ``names[bounds[i]:bounds[i + 1]]``.

    Equal words have equal names.  A run cannot be extended, has no smaller
    period, and is at least ``least_words`` and ``least_times`` (3 or more)
    periods long: a shorter one may not hold two factors that are as wide as its period.
    """
    counts = np.diff(bounds)
    end = np.repeat(bounds[1:], counts)
    name = names.astype(np.int64) * len(counts) + np.repeat(np.arange(len(counts)), counts)
    places, width, found = np.arange(len(names)), 1, []
    while len(places):
        order = np.argsort(name[places], kind="stable")
        at = places[order]
        same = np.diff(name[at]) == 0
        gap = np.zeros(len(names), dtype=np.int64)
        gap[at[:-1][same]] = np.diff(at)[same]

        close = np.flatnonzero((gap > width // 2) & (gap <= width))
        period = gap[close]
        first = np.ones(len(close), dtype=bool)
        first[1:] = (np.diff(close) != 1) | (np.diff(period) != 0)
        last = np.append(first[1:], True)[:len(close)]
        start, period = close[first], period[first]
        length = close[last] - start + period + width
        long = length >= np.maximum(least_words, least_times * period)
        found.append(np.column_stack([start, length, period])[long])

        recurs = np.zeros(len(names), dtype=bool)
        recurs[at[:-1][same]] = recurs[at[1:][same]] = True
        name[at] = np.concatenate([[0], np.cumsum(~same)])
        places = places[recurs[places] & (places + 2 * width <= end[places])]
        places = places[recurs[places + width]]
        name[places] = name[places] * len(names) + name[places + width]
        width *= 2
    every = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _search(least_words: int, least_times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "_text"):
            texts = [(t or b"").split() for t in batch.column("_text").cast(pa.binary()).to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
            words = [word for text in texts for word in text]
            names, _ = pd.factorize(np.array(words, dtype=object))
            runs = runs_in(names, bounds, least_words, least_times)
            start, length, period = runs.T
            copied = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(copied, start + period, 1)
            np.add.at(copied, start + length, -1)
            kept = np.cumsum(copied)[:-1] == 0
            collapsed = [b" ".join(compress(text, kept[low:low + len(text)].tolist()))
                         for low, text in zip(bounds, texts)]
            first = np.searchsorted(start, bounds)
            own = pa.StructArray.from_arrays(
                [pa.array(start - np.repeat(bounds[:-1], np.diff(first))), pa.array(length), pa.array(period)],
                names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), own),
                 pa.array(collapsed, type=pa.binary()).cast(pa.string())],
                names=[*batch.schema.names[:-1], "_runs", "_collapsed"])
    return run


def find_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS,
              least_times: int = LEAST_TIMES) -> DataFrame:
    """The documents with their ``runs`` and their text without the repetitions in ``collapsed``.

    ``runs`` lists (start, length, period) by start, then period, counted in
    words from 0.  ``collapsed`` keeps the words that are in no run or in the
    first period of every run around them, joined by single spaces.  Words are
    separated by ASCII white space and compared as they are.  A NULL, empty or
    blank text has no runs and an empty ``collapsed``.  ``least_times`` must be
    3 or more.  Columns of these two
    names are replaced; rows, repeated ones too, stay as they are.
    """
    if least_times < 3:
        raise ValueError("runs are found from three periods on")
    own = [c for c in docs.columns if c not in ("runs", "collapsed")]
    source = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(own)], F.col(text).alias("_text"))
    schema = StructType([*source.schema.fields[:-1], StructField("_runs", DataType.fromDDL(RUNS)),
                         StructField("_collapsed", StringType())])
    return source.mapInArrow(_search(least_words, least_times), schema).toDF(*own, "runs", "collapsed")


def summarise_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of ``find_runs``: number of runs, the longest one, and digests of runs and collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; without a run its four columns are NULL.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.select(
        F.col(key), F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
            key, "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
            (-F.col("longest.period")).alias("period"),
            F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
            "runs_sha256", "collapsed_sha256")
