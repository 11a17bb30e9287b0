"""Score texts with a hierarchical Pitman-Yor language model.

Every word has a restaurant for the words that follow it, and all have the
restaurant of single words as their parent.  In a restaurant, customers are
occurrences and tables are the times a word was drawn from the parent.
Seatings are sampled by Gibbs sweeps, in which all customers are seated anew
given the parent and the tables of every restaurant, both counted over the
whole corpus after the sweep before.  Predictive probabilities use the
average of the last seatings.

Pairs of neighbours are dealt to parts by a hash of the second word, or of the
first if the second is frequent, so counts and scores of a pair meet in one
task and no word fills a part; parts grow in number with the corpus.  Values
of the frequent words themselves are sent to all tasks.

A text's words and the words before them are the same, as every text ends with
the token that stands before the next.  What a probability owes to either
word alone is therefore added up by word, and only pairs seen in training add
something of their own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxlex.llm.quality import held_out
from proxlex.llm.words import SPACES, alphabet, groups, hash_words, mix, text_bytes
from proxlex.operators.partitioning import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = np.uint64(0xE17D)
FREQUENT = 255
COUNT_BYTES = 1 << 24
PART_TOKENS = 2_000_000
DISCOUNT, STRENGTH = 0.8, 1.0
SWEEPS, BURN_IN = 4, 2


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, each text followed by END, and the text of each."""
    data, bounds = text_bytes(column)
    words = hash_words(data, bounds, alphabet(SPACES))
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count + 1)
    out = np.full(len(text), END, dtype=np.uint64)
    inside = np.ones(len(text), dtype=bool)
    inside[np.cumsum(count + 1) - 1] = False
    out[inside] = words.hashes
    return out, text


def place_of(words: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The place of each word in a sorted array, or its length if absent."""
    if not len(among):
        return np.zeros(len(words), dtype=np.int64)
    at = np.minimum(np.searchsorted(among, words), len(among) - 1)
    return np.where(among[at] == words, at, len(among))


def contexts_of(tokens: np.ndarray) -> np.ndarray:
    """The word before each token."""
    return np.concatenate([np.array([END]), tokens[:-1]])


def _pair(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    return mix(word * np.uint64(0x9E3779B97F4A7C15) + context)


def _frequent_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches, "text"):
        tokens, _ = tokens_of(batch.column("text"))
        word, count = np.unique(tokens, return_counts=True)
        often = count * 2048 >= len(tokens)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *word[often].view(np.int64).tolist()], pa.int64()),
             pa.array([len(tokens), *count[often].tolist()], pa.int64())], names=["word", "count"])


def _by_part(words: np.ndarray, contexts: np.ndarray, frequent: np.ndarray, parts: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of pairs by part and word, the parts that occur, and their bounds in that order."""
    home = np.where(place_of(words, frequent) < len(frequent), contexts, words)
    part = ((home >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((contexts, words, part))
    own, first = np.unique(part[order], return_index=True)
    return order, own, np.append(first, len(order))


def _lists(bounds: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return (table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
            if table.num_rows else np.zeros(0, dtype=np.int64))


def _count_task(frequent: np.ndarray, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text", COUNT_BYTES):
            tokens, _ = tokens_of(batch.column("text"))
            context = contexts_of(tokens)
            _, at, count = np.unique(_pair(tokens, context), return_index=True, return_counts=True)
            order, own, bounds = _by_part(tokens[at], context[at], frequent, parts)
            at, count = at[order], count[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), _lists(bounds, tokens[at].view(np.int64), pa.int64()),
                 _lists(bounds, context[at].view(np.int64), pa.int64()), _lists(bounds, count, pa.int32())],
                names=["part", "words", "contexts", "counts"])
    return run


def _merge_counts(table: pa.Table) -> pa.Table:
    """The pairs of a part, each once, in the order of their words."""
    words, contexts = _flat(table, "words"), _flat(table, "contexts")
    _, at, which = np.unique(_pair(words.view(np.uint64), contexts.view(np.uint64)),
                             return_index=True, return_inverse=True)
    count = np.bincount(which, weights=_flat(table, "counts")).astype(np.int64)
    order = np.lexsort((contexts[at], words[at]))
    at = at[order]
    return pa.table({"word": words[at], "context": contexts[at], "n": count[order]})


def seat(count: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables taken when ``count`` customers of a dish sit down one after another.

    ``weight`` is that of opening a table.  With i customers seated, the next
    i / 8 are seated at once with the chances of the first of them.
    """
    tables = np.ones(len(count))
    active, seated = np.flatnonzero(count > 1), 1
    while len(active):
        some = np.minimum(max(1, seated // 8), count[active] - seated)
        new = weight[active] / (weight[active] + np.maximum(seated - DISCOUNT * tables[active], 1e-9))
        tables[active] += rng.binomial(some, np.minimum(new, 1))
        seated += max(1, seated // 8)
        active = active[count[active] > seated]
    return tables


def _seat_task(count: str, into: str, kept: str, share: float):
    """Seat the customers of every row, and add ``share`` of the tables to those kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                value = {n: batch.column(n) for n in batch.schema.names}
                weight = value.pop("weight").to_numpy()
                rng = np.random.default_rng(int(value["word"][0].as_py()) % (1 << 63))
                tables = seat(value[count].to_numpy().astype(np.int64), weight, rng)
                value[into] = pa.array(tables)
                value[kept] = pa.array(value[kept].to_numpy() + share * tables)
                yield pa.RecordBatch.from_pydict(value)
    return run


class Totals(NamedTuple):
    """Distinct words, and the tables of all restaurants and of their parent."""

    vocabulary: int
    tables: float
    above: float

    @property
    def new(self) -> float:
        """The weight of one word when the parent opens a table."""
        return (STRENGTH + DISCOUNT * self.above) / (self.vocabulary + 1)

    def parent(self, drawn, above):
        """The parent's probability of a word drawn so often."""
        return (drawn - DISCOUNT * above + self.new) / (STRENGTH + self.tables)


def _totals(kinds: DataFrame) -> Totals:
    row = kinds.agg(F.count("*"), F.sum("drawn"), F.sum("above")).first()
    return Totals(row[0], row[1] or 0.0, row[2] or 0.0)


def _tally(kinds: DataFrame, several: DataFrame, tables: str) -> DataFrame:
    """Per word the times it was drawn and the tables of its restaurant, over all pairs."""
    zero = F.lit(0.0)
    fixed = ["n", "drawn_once", "tables_once", "kept_above"]
    none = [zero.cast("long").alias("n"), *[zero.alias(c) for c in fixed[1:]]]
    return (kinds.select("word", *fixed, F.col("drawn_once").alias("drawn"), F.col("tables_once").alias("tables"))
            .union(several.select("word", *none, F.col(tables), zero))
            .union(several.select("context", *none, zero, F.col(tables)))
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in (*fixed, "drawn", "tables")]))


def learn(pairs: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """The model of ``word``, ``context``, ``n`` rows: words and pairs as in ``Seatings``, and the unseen word.

    A pair seen once has one table; only the others are sampled.
    """
    once = F.when(F.col("n") == 1, 1.0).otherwise(0.0)
    zero = F.lit(0.0)
    kinds = pairs.select("word", "n", once.alias("drawn_once"), zero.alias("tables_once")).union(
        pairs.select("context", zero.cast("long"), zero, once)).groupBy("word").agg(
        *[F.sum(c).alias(c) for c in ("n", "drawn_once", "tables_once")]).withColumn("kept_above", zero)
    several = pairs.where("n > 1").select("word", "context", "n", F.lit(1.0).alias("tables"), zero.alias("kept"))
    kinds = materialize(_tally(kinds, several, "tables").withColumn("above", F.lit(1.0)), "language-model")
    for sweep in range(SWEEPS):
        totals, share = _totals(kinds), (sweep >= BURN_IN) / (SWEEPS - BURN_IN)
        parent = kinds.select("word", totals.parent(F.col("drawn"), F.col("above")).alias("parent"))
        own = kinds.select(F.col("word").alias("context"), (STRENGTH + DISCOUNT * F.col("tables")).alias("own"))
        several = materialize(
            several.select("word", "context", "n", "kept").join(parent, "word").join(own, "context").select(
                "word", "context", "n", "kept", (F.col("own") * F.col("parent")).alias("weight"))
            .sortWithinPartitions("word", "context").mapInArrow(
                _seat_task("n", "tables", "kept", share),
                "word long, context long, n long, kept double, tables double"), "language-model")
        kinds = materialize(
            _tally(kinds, several, "tables").withColumn("weight", F.lit(totals.new)).sortWithinPartitions("word")
            .mapInArrow(_seat_task("drawn", "above", "kept_above", share), (
                "word long, n long, drawn_once double, tables_once double, kept_above double, drawn double, "
                "tables double, above double")), "language-model")
    kinds = materialize(_tally(kinds, several, "kept").withColumn("above", F.col("kept_above")), "language-model")
    totals = _totals(kinds)
    words = kinds.select("word", "n", totals.parent(F.col("drawn"), F.col("above")).alias("parent"),
                         (STRENGTH + DISCOUNT * F.col("tables")).alias("own"))
    seated = pairs.where("n = 1").select("word", "context", F.lit(1 - DISCOUNT).alias("seated")).union(
        several.select("word", "context", F.col("n") - DISCOUNT * F.col("kept"))).join(
        words.select(F.col("word").alias("context"), "own"), "context").select(
        "word", "context", (F.col("seated") / F.col("own")).alias("seated"))
    return words, materialize(seated, "language-model"), totals.parent(0.0, 0.0)


class Lookup:
    """Values of words or pairs by their hash; the last one is for those not found."""

    def __init__(self, ids: np.ndarray, absent: float, values: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.values = ids[order], np.append(values[order], absent)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        return self.values[place_of(ids, self.ids)]


class Seatings:
    """Log-probabilities of the pairs and words at hand.

    ``words`` has a row ``word``, ``n``, ``parent``, ``own`` for each word: its
    occurrences, its probability in the parent, and the weight its restaurant
    gives the parent.  ``pairs`` has ``word``, ``context``, ``seated``: the
    customers of a pair less the discount of its tables, over the weight its
    restaurant gives the parent.
    """

    def __init__(self, words: dict, pairs: dict, unseen: float):
        ids, n, parent = words["word"], words["n"], words["parent"]
        self.count = Lookup(ids, 0.0, n)
        self.alone = Lookup(ids, np.log10(unseen), np.log10(parent * words["own"] / (STRENGTH + n)))
        self.more = Lookup(_pair(pairs["word"], pairs["context"]), 0.0,
                           np.log10(1 + pairs["seated"] / Lookup(ids, unseen, parent)(pairs["word"])))


def _sums(text, size, score, count) -> list[np.ndarray]:
    """Per text: known tokens, sum of log10 probabilities, and of log10(count + 1)."""
    add = lambda w: np.bincount(text, weights=w, minlength=size)
    return [add((count > 0).astype(float)), add(score), add(np.log10(count + 1))]


def _columns(table: pa.Table, hashes: tuple, numbers: tuple) -> dict:
    read = lambda n, kind: np.asarray(table.column(n).to_numpy(), dtype=kind)
    return {**{n: read(n, np.int64).view(np.uint64) for n in hashes}, **{n: read(n, float) for n in numbers}}


def _post_task(frequent: np.ndarray, parts: int, few: Seatings):
    """Score frequent words and pairs of them at once, and send the others to their part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            key = batch.column("key").to_numpy()
            tokens, text = tokens_of(batch.column("text"))
            context = contexts_of(tokens)
            here = place_of(tokens, frequent) < len(frequent)
            both = here & (place_of(context, frequent) < len(frequent))
            sums = _sums(text[here], len(key), few.alone(tokens[here]), few.count(tokens[here]))
            sums[1] += np.bincount(text[both], few.more(_pair(tokens[both], context[both])), len(key))
            rest = np.flatnonzero(~both)
            order, part, bounds = _by_part(tokens[rest], context[rest], frequent, parts)
            rest = rest[order]
            empty = np.zeros(len(part) + 2, dtype=np.int64)
            empty[-1] = len(key)  # one more row, sent anywhere, has the sums of each text
            bounds = np.append(bounds, bounds[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(part, int(key[0]) % parts)),
                 _lists(bounds, tokens[rest].view(np.int64), pa.int64()),
                 _lists(bounds, context[rest].view(np.int64), pa.int64()),
                 _lists(bounds, key[text[rest]], pa.int64()), _lists(empty, key, pa.int64()),
                 _lists(empty, np.bincount(text, minlength=len(key)).astype(float), pa.float64()),
                 *[_lists(empty, s, pa.float64()) for s in sums]],
                names=["part", "words", "contexts", "keys", "own", "n", "known", "score", "base"])
    return run


def _score_task(frequent: np.ndarray, common: dict, unseen: float, parts: int):
    """Sums of a part for each document, grouped by the part that adds them up."""
    def run(posts: pa.Table, model: pa.Table) -> pa.Table:
        rows = _columns(model, ("word", "context"), ("n", "parent", "own", "seated"))
        single = rows["seated"] < 0
        words = {n: np.concatenate([rows[n][single], common[n]]) for n in common}
        seatings = Seatings(words, {n: rows[n][~single] for n in ("word", "context", "seated")}, unseen)
        key, text = np.unique(_flat(posts, "keys").astype(np.int64), return_inverse=True)
        word, context = (_flat(posts, n).astype(np.int64).view(np.uint64) for n in ("words", "contexts"))
        rare = place_of(word, frequent) == len(frequent)
        sums = [np.zeros(len(key)), *_sums(
            text[rare], len(key), seatings.alone(word[rare]), seatings.count(word[rare]))]
        sums[2] += np.bincount(text, seatings.more(_pair(word, context)), len(key))
        own = [_flat(posts, n).astype(float) for n in ("n", "known", "score", "base")]
        keys = np.concatenate([key, _flat(posts, "own").astype(np.int64)])
        to = keys % parts
        order = np.argsort(to, kind="stable")
        part, first = np.unique(to[order], return_index=True)
        bounds = np.append(first, len(order))
        return pa.table([pa.array(part), _lists(bounds, keys[order], pa.int64()), *[
            _lists(bounds, np.concatenate(pair)[order], pa.float64()) for pair in zip(sums, own)]],
            names=["to", "keys", "n", "known", "score", "base"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """One row per document from the sums of all parts."""
    flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy()
    key, which = np.unique(flat("keys"), return_inverse=True)
    names = ["n", "known", "score", "base"]
    return pa.table([key, *[np.bincount(which, weights=flat(n)) for n in names]], names=["key", *names])


def _part_of(home: Column, parts: int) -> Column:
    """The part of a word, as in ``_by_part``: its hash counts as unsigned."""
    return F.call_function("shiftrightunsigned", home, F.lit(20)) % parts


def score_texts(docs: DataFrame, learn_from: DataFrame, key: str = "doc_id", text: str = "text",
                frequent_words: int = FREQUENT) -> DataFrame:
    """Per document its tokens, how many of them are known, and the log10 probability of its text.

    The model learns from ``learn_from``.  ``base_score`` is the probability
    by word counts alone, one added to each; a word that was never seen is
    one more word for both.  Every text ends with an end token, also a NULL or
    empty one.  Keys are integers; rows without one are left out, and rows
    with the same key count as one document.  ``frequent_words`` says how many
    words are spread over all tasks; the model is the same for any number.
    """
    source = lambda df: df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where(
        "key IS NOT NULL")
    often = source(learn_from).select("text").mapInArrow(_frequent_task, "word long, count long").groupBy(
        "word").agg(F.sum("count").alias("count")).orderBy(
        F.desc("count"), "word").limit(frequent_words + 2).collect()
    tokens = next((r["count"] for r in often if r["word"] is None), 0)
    chosen = [r["word"] for r in often if r["word"] is not None and r["word"] != int(END)][:frequent_words - 1]
    frequent = np.sort(np.array([int(END), *chosen], dtype=np.int64).view(np.uint64))
    parts = tokens // PART_TOKENS + 1

    lists = "part long, words array<long>, contexts array<long>"
    pairs = materialize(
        source(learn_from).mapInArrow(_count_task(frequent, parts), f"{lists}, counts array<int>")
        .groupBy("part").applyInArrow(_merge_counts, "word long, context long, n long"), "language-model")
    words, seated, unseen = learn(pairs)
    vocabulary = words.count()

    named = [int(w) for w in frequent.view(np.int64)]
    common = _columns(words.where(F.col("word").isin(named)).toArrow(), ("word",), ("n", "parent", "own"))
    few = Seatings(common, _columns(seated.where(F.col("word").isin(named) & F.col("context").isin(named)).toArrow(),
                                    ("word", "context"), ("seated",)), unseen)

    zero = F.lit(0.0)
    home = F.when(F.col("word").isin(named), F.col("context")).otherwise(F.col("word"))
    model = seated.select(_part_of(home, parts).alias("part"), "word", "context", zero.alias("n"),
                          zero.alias("parent"), zero.alias("own"), "seated").union(
        words.where(~F.col("word").isin(named)).select(
            _part_of(F.col("word"), parts), "word", F.lit(0).cast("long"), F.col("n").cast("double"),
            "parent", "own", F.lit(-1.0)))
    posts = source(docs).mapInArrow(
        _post_task(frequent, parts, few),
        f"{lists}, keys array<long>, own array<long>, n array<double>, known array<double>, "
        "score array<double>, base array<double>")
    scored = posts.groupBy("part").cogroup(model.groupBy("part")).applyInArrow(
        _score_task(frequent, common, unseen, parts),
        "to long, keys array<long>, n array<double>, known array<double>, "
        "score array<double>, base array<double>").groupBy("to").applyInArrow(
        _add_up, "key long, n double, known double, score double, base double")
    return (scored.where("n > 0").select(
        F.col("key").alias(key), F.round("n").cast("long").alias("n_tokens"),
        F.round("known").cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n") * float(np.log10(tokens + vocabulary + 1))).alias("base_score"),
        "score"))


def scores_of_tables(spark, tables: str) -> DataFrame:
    """Log-probability of every document of ``tables``, learnt from six sevenths of the keys."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, docs.where(~held_out("doc_id", 7, 2))).withColumn(
        "held_out", held_out("doc_id", 7, 2))
