"""Topics of a corpus: what its documents are about, as distributions over words.

The topics are learned by expectation maximisation from the corpus's most
frequent words, so the model has a fixed size.  Every step reads all documents,
as counts of those words, and only sums per word leave a task.  One more pass
over the corpus deals every occurrence of every word, however rare, to the
topics of its document, which gives all words their weights.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxlex.functions.text import tokens
from proxlex.operators.partitioning import materialize
from proxlex.operators.tokens import explode_nonempty, token_array

# Tasks get the functions of this module with their code, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPICS = 30
MODEL_WORDS = 20_000
STEPS = 10
# The first topics come from this many documents, in more but much shorter steps.
FIRST_DOCUMENTS = 2_000
FIRST_STEPS = 40
# Steps that fit a document's shares to given topics.
SHARE_STEPS = 8
# Added to a word's count in each topic, so that no word is impossible.
SMOOTHING = 0.01
# Word counts handled at once.
SLICE = 1 << 13


def _counted(lists: pa.Array, words: pa.Array):
    """Distinct words of token lists as arrays ``document``, ``word`` (place in ``words``), ``times``."""
    places = pc.fill_null(pc.index_in(lists.flatten(), value_set=words), -1).to_numpy().astype(np.int64)
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    document = np.repeat(np.arange(len(lists)), lengths)[places >= 0]
    codes, times = np.unique(document * len(words) + places[places >= 0], return_counts=True)
    return codes // max(len(words), 1), codes % max(len(words), 1), times


def _slices(groups):
    """Ranges of about ``SLICE`` rows of the ascending ``groups``, none of which is cut."""
    begin = 0
    while begin < len(groups):
        last = groups[min(begin + SLICE, len(groups)) - 1]
        end = int(np.searchsorted(groups, last, "right"))
        yield slice(begin, end)
        begin = end


def _fit(document, word, times, weights):
    """The distinct documents, their shares, and for each row its ``times`` dealt to the topics."""
    starts = np.flatnonzero(np.diff(document, prepend=-1))
    ends = np.append(starts[1:], len(document))
    times, likely = times.astype(np.float32), weights[word]
    shares = np.full((len(starts), weights.shape[1]), 1 / weights.shape[1], dtype=np.float32)
    for own, begin, end in zip(shares, starts, ends):
        found, part = times[begin:end], likely[begin:end]
        total = found.sum()
        for _ in range(SHARE_STEPS):
            own *= (found / (part @ own)) @ part / total
    dealt = likely * np.repeat(shares, ends - starts, axis=0)
    dealt *= (times / dealt.sum(axis=1))[:, None]
    return document[starts], shares, dealt


def _word_sums(document, word, times, weights):
    """Occurrences of each word that fall to each topic."""
    sums = np.zeros(weights.shape)
    for rows in _slices(document):
        dealt = _fit(document[rows], word[rows], times[rows], weights)[2]
        order = np.argsort(word[rows], kind="stable")
        ordered = word[rows][order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        sums[ordered[starts]] += np.add.reduceat(dealt[order], starts, axis=0)
    return sums


def _normal(sums):
    sums = sums + SMOOTHING
    return (sums / sums.sum(axis=0)).astype(np.float32)


def _unpacked(batch):
    """``document``, ``word`` and ``times`` of a batch of stored counts."""
    lengths = pc.list_value_length(batch.column("words")).to_numpy()
    return (np.repeat(np.arange(batch.num_rows), lengths), batch.column("words").flatten().to_numpy(),
            batch.column("times").flatten().to_numpy())


def learn_topics(docs: DataFrame, k: int = TOPICS, text: str = "text", words: int = MODEL_WORDS,
                 steps: int = STEPS, seed: int = 7) -> DataFrame:
    """``word`` and ``weights``: the probability of the ``words`` most frequent words in each of ``k`` topics.

    Every step reads all documents.  A corpus without any word is an error.
    """
    spark = docs.sparkSession
    listed = docs.select(token_array(text).alias("tokens"))
    frequent = explode_nonempty(listed, [], F.col("tokens"), ["word"]).groupBy("word").count().orderBy(
        F.desc("count"), "word").limit(words)
    vocabulary = pa.array([row["word"] for row in frequent.collect()], pa.string())
    if not len(vocabulary):
        raise ValueError("the corpus has no words")

    def count(batches):
        for batch in batches:
            document, word, times = _counted(batch.column(0), vocabulary)
            offsets = pa.array(np.append(np.flatnonzero(np.diff(document, prepend=-1)), len(document)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(offsets, pa.array(word, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], ["words", "times"])

    counts = materialize(listed.mapInArrow(count, "words array<int>, times array<int>"), "topics")  # read by all steps
    first = counts.orderBy(F.xxhash64("words", F.lit(seed))).limit(FIRST_DOCUMENTS).toArrow().combine_chunks()
    own = _unpacked(first.to_batches()[0])
    weights = _normal(np.random.default_rng(seed).random((len(vocabulary), k)))
    for _ in range(FIRST_STEPS):
        weights = _normal(_word_sums(*own, weights))

    names = [f"t{i}" for i in range(k)]
    for _ in range(steps):
        def deal(batches, weights=weights):
            sums = np.zeros(weights.shape)
            for batch in batches:
                sums += _word_sums(*_unpacked(batch), weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), *map(pa.array, sums.T.copy())],
                                             ["word", *names])

        sums = counts.mapInArrow(deal, "word long, " + ", ".join(f"{n} double" for n in names)).groupBy("word").agg(
            *[F.sum(n).alias(n) for n in names]).toArrow().sort_by("word")
        weights = _normal(np.column_stack([sums.column(n).to_numpy() for n in names]))
    return spark.createDataFrame(list(zip(vocabulary.to_pylist(), weights.tolist())),
                                 "word string, weights array<double>")


def _read_model(model: DataFrame):
    """The words of a model, which are bounded in number, and their weights."""
    rows = model.toArrow()
    weights = np.array(rows.column("weights").to_pylist(), dtype=np.float32)
    return rows.column("word").combine_chunks().cast(pa.string()), weights


def topic_shares(docs: DataFrame, model: DataFrame, text: str = "text", name: str = "shares") -> DataFrame:
    """The documents with the share of each topic in array ``name``.

    Documents that hold none of the model's words have equal shares, those
    without any word NULL.
    """
    words, weights = _read_model(model)
    k = weights.shape[1]

    @F.arrow_udf("array<double>")
    def fitted(lists: pa.Array) -> pa.Array:
        shares = np.full((len(lists), k), 1 / k)
        document, word, times = _counted(lists, words)
        for rows in _slices(document):
            found, own, _ = _fit(document[rows], word[rows], times[rows], weights)
            shares[found] = own
        return pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1) * k, pa.int32()), pa.array(shares.ravel()))

    own = docs.select(*[c for c in docs.columns if c != name], token_array(text).alias("_tokens"))
    return own.withColumn(name, F.when(F.size("_tokens") > 0, fitted("_tokens"))).drop("_tokens")


def word_weights(shared: DataFrame, model: DataFrame, text: str = "text", shares: str = "shares") -> DataFrame:
    """``topic``, ``word``, ``weight`` for every topic and every word of documents with ``shares``.

    An occurrence counts for each topic by the document's share of it times
    the word's weight in the model; words that the model lacks count by the
    shares alone.  The weights of a topic sum to 1.
    """
    words, weights = _read_model(model)
    k = weights.shape[1]
    weights = np.vstack([weights, np.ones(k, dtype=np.float32)])  # the last row is for words that the model lacks
    names = [f"t{i}" for i in range(k)]

    def deal(batches):
        for batch in batches:
            lists, own = batch.column(0), batch.column(1).flatten().to_numpy().reshape(-1, k)
            found = pc.unique(lists.flatten())
            known = pc.fill_null(pc.index_in(found, value_set=words), len(words)).to_numpy()
            document, word, times = _counted(lists, found)
            sums = np.zeros((len(found), k))
            order = np.argsort(word, kind="stable")
            document, word, times = document[order], word[order], times[order]
            for rows in _slices(word):
                parts = own[document[rows]] * weights[known[word[rows]]]
                parts *= (times[rows] / parts.sum(axis=1))[:, None]
                starts = np.flatnonzero(np.diff(word[rows], prepend=-1))
                sums[word[rows][starts]] = np.add.reduceat(parts, starts, axis=0)
            yield pa.RecordBatch.from_arrays([found, *map(pa.array, sums.T.copy())], ["word", *names])

    places = shared.where(F.col(shares).isNotNull()).select(tokens(F.col(text)).alias("tokens"), shares)
    parts = places.mapInArrow(deal, "word string, " + ", ".join(f"{n} double" for n in names))
    sums = materialize(parts.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]), "topics")
    totals = sums.agg(*[F.sum(n) for n in names]).first()
    normal = F.array(*[F.col(n) / F.lit(total or 1.0) for n, total in zip(names, totals)])
    return sums.select("word", F.posexplode(normal).alias("topic", "weight")).select(
        F.col("topic").cast("long").alias("topic"), "word", "weight")


def write_topics(docs: DataFrame, out: str, k: int = TOPICS, text: str = "text") -> DataFrame:
    """Learn topics and write them under ``out``; returns the weights of all words.

    ``out/model`` gives shares to new documents (``shares_of_new``),
    ``out/shares`` holds the documents with theirs, and ``out/words`` the weights.
    """
    spark = docs.sparkSession
    learn_topics(docs, k, text).write.parquet(f"{out}/model")
    model = spark.read.parquet(f"{out}/model")
    topic_shares(docs, model, text).write.parquet(f"{out}/shares")
    word_weights(spark.read.parquet(f"{out}/shares"), model, text).write.parquet(f"{out}/words")
    return spark.read.parquet(f"{out}/words")


def shares_of_new(docs: DataFrame, out: str, text: str = "text") -> DataFrame:
    """New documents with their shares of the topics stored under ``out``."""
    return topic_shares(docs, docs.sparkSession.read.parquet(f"{out}/model"), text)
