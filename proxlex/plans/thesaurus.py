"""Associations of every word at once: a thesaurus, concepts made from it, and two-word phrases.

All counts come from pairs of neighbouring tokens within one row of text, so
a text is never joined with itself, and pairs are summed in each task before
they are shuffled.  A frequent word costs no more than its occurrences: its
pairs are spread by both words.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxlex.functions.scoring import association_score
from proxlex.functions.text import normalize_target
from proxlex.operators.components import connected_components
from proxlex.operators.partitioning import materialize, spread
from proxlex.operators.ranking import rank_rows, top_words_per_group
from proxlex.operators.tokens import explode_nonempty, token_array
from proxlex.plans import sqlparts as _q

# Tasks get the functions of this module with their code, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 5
LISTED = 10
PARTNERS = 3
# Tokens whose pairs a task counts together; more of them merge more repeats and take more memory.
COUNTED_AT_ONCE = 1 << 20


def _pair_counts(k: int):
    """Task function that counts, in token lists, the occurrences of words near each target."""

    def count(lists):
        coded = lists.flatten().dictionary_encode()
        words, own = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        document = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        size, steps = len(own), range(1, min(k, len(own) - 1) + 1)
        # whether a token comes again so many places later in its text
        again = {gap: (own[:-gap] == own[gap:]) & (document[:-gap] == document[gap:])
                 for gap in range(1, min(2 * k, size - 1) + 1)}
        codes = []
        for step in steps:
            left, right = own[:-step], own[step:]
            pair = (document[:-step] == document[step:]) & (left != right)
            # a word that was met nearer to its target, or with it on the left as near, counts already
            after, before = pair.copy(), pair
            for gap in again:
                if gap < step:
                    after &= ~again[gap][:size - step]
                    before &= ~again[gap][step - gap:]
                elif step < gap <= 2 * step:
                    before[gap - step:] &= ~again[gap]
                    if gap < 2 * step:
                        after[:size - gap] &= ~again[gap]
            codes += [left[after] * len(words) + right[after], right[before] * len(words) + left[before]]
        codes = np.sort(np.concatenate(codes)) if codes else np.zeros(0, dtype=np.int64)
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        times = np.diff(np.append(starts, len(codes)))
        return pa.RecordBatch.from_arrays(
            [words.take(pa.array(codes[starts] // max(len(words), 1))),
             words.take(pa.array(codes[starts] % max(len(words), 1))), pa.array(times)], ["target", "word", "near"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0))
            size += len(batch.column(0).flatten())
            if size >= COUNTED_AT_ONCE:
                yield from _cut(count(pa.concat_arrays(held)))
                held, size = [], 0
        if held:
            yield from _cut(count(pa.concat_arrays(held)))

    return run


def _cut(rows, size: int = 1 << 16):
    return (rows.slice(i, size) for i in range(0, rows.num_rows, size))


def near_words(docs: DataFrame, k: int = WINDOW, text_col: str = "text") -> DataFrame:
    """``target``, ``word``, ``near``: occurrences of ``word`` at most ``k`` tokens from ``target``.

    An occurrence counts once for a target, however many of them are near.
    """
    texts = spread(docs.select(F.col(text_col).alias("_text")))
    pairs = texts.select(token_array("_text").alias("_a")).mapInArrow(
        _pair_counts(k), "target string, word string, near long")
    return pairs.groupBy("target", "word").agg(F.sum("near").alias("near"))


def thesaurus(docs: DataFrame, k: int = WINDOW, n: int = LISTED, text_col: str = "text") -> DataFrame:
    """For every word of the corpus, the ``n`` words most associated with it nearby.

    Returns ``target``, ``rank``, ``word`` and ``score``, rounded to 9
    decimals before ranking; only scores above 0 are listed.
    """
    # a word's single occurrence near a target scores 0, which drops most pairs early
    pairs = near_words(docs, k, text_col).where(F.col("near") > 1)
    counts = explode_nonempty(docs.select(token_array(text_col).alias("_a")), [], F.col("_a"), ["word"]).groupBy(
        "word").agg(F.count("*").alias("occurrences"))
    scores = pairs.join(counts, "word").select(
        "target", "word", F.round(association_score("near", "occurrences"), 9).alias("score"))
    return top_words_per_group(scores.where(F.col("score") > 0), ["target"], n)


def write_thesaurus(listed: DataFrame, path: str) -> None:
    """Store a thesaurus as a table in which a target's rows lie together."""
    listed.repartitionByRange("target").sortWithinPartitions("target", "rank").write.mode("errorifexists").parquet(path)


def related_words(spark: SparkSession, path: str, target: str) -> DataFrame:
    """The stored words of one target; only the part of the table that may hold it is read."""
    return spark.read.parquet(path).where(F.col("target") == normalize_target(target)).orderBy("rank")


def word_concepts(listed: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """Words that hang together by mutual association: ``word``, ``concept``, ``words``.

    Two words are linked when each is among the other's first ``partners`` in
    the thesaurus ``listed``.  A concept is named after its alphabetically
    first word; ``words`` is its size.
    """
    near = materialize(listed.where(F.col("rank") <= partners).select(
        F.least("target", "word").alias("a"), F.greatest("target", "word").alias("b")), "concepts")
    labels = connected_components(near.groupBy("a", "b").count().where("count = 2"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("words"))
    return labels.join(sizes, "label").select(F.col("node").alias("word"), F.col("label").alias("concept"), "words")


def _information(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """``O * ln(O / E)`` of one cell of a two-by-two table, 0 for an empty one."""
    return F.when(observed > 0, observed * F.log(observed / (row * column / total))).otherwise(0.0)


def phrases(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All pairs of different words that follow each other more often than by chance, strongest first.

    ``strength`` is the log-likelihood ratio of the pair against independent
    words, rounded to 3 decimals before ranking.  Returns ``rank``,
    ``first_word``, ``second_word``, ``occurrences`` and ``strength``.
    """
    rows = explode_nonempty(docs.select(token_array(text_col).alias("_a")), ["_a"], F.col("_a"), ["_i", "first_word"])
    pairs = materialize(rows.select("first_word", F.get("_a", F.col("_i") + 1).alias("second_word"))
                        .where("second_word IS NOT NULL").groupBy("first_word", "second_word")
                        .agg(F.count("*").alias("occurrences")), "phrases")
    firsts = pairs.groupBy("first_word").agg(F.sum("occurrences").cast("double").alias("_r"))
    seconds = pairs.groupBy("second_word").agg(F.sum("occurrences").cast("double").alias("_c"))
    total = pairs.agg(F.sum("occurrences").cast("double").alias("_n"))
    both, r, c, n = F.col("occurrences").cast("double"), F.col("_r"), F.col("_c"), F.col("_n")
    strength = 2 * (_information(both, r, c, n) + _information(r - both, r, n - c, n)
                    + _information(c - both, n - r, c, n) + _information(n - r - c + both, n - r, n - c, n))
    scored = (pairs.where("first_word <> second_word").join(firsts, "first_word").join(seconds, "second_word")
              .crossJoin(F.broadcast(total)).where(both > r * c / n)
              .select("first_word", "second_word", "occurrences", F.round(strength, 3).alias("strength")))
    ranked = rank_rows(scored, [F.desc("strength"), F.asc("first_word"), F.asc("second_word")])
    return ranked.select("rank", "first_word", "second_word", "occurrences", "strength")


# SQL restatements (DuckDB, tables as views) used to cross-check these queries.
THESAURUS_SQL = f"""
WITH {_q.POST_TOKENS},
near AS (SELECT DISTINCT a.rid, a.pos, a.word, b.word AS target
         FROM tok a JOIN tok b ON a.rid = b.rid AND b.pos BETWEEN a.pos - 5 AND a.pos + 5 AND a.word <> b.word),
s AS (SELECT target, word, count(*)::DOUBLE AS s FROM near GROUP BY target, word),
v AS (SELECT word, count(*) AS a FROM tok GROUP BY word),
sc AS (SELECT target, word, round(s * ln(s) ** 3 / a, 9) AS score FROM s JOIN v USING (word))
SELECT target, row_number() OVER (PARTITION BY target ORDER BY score DESC, word) AS rank, word, score
FROM sc WHERE score > 0 QUALIFY rank <= 10"""
PHRASES_SQL = f"""
WITH {_q.POST_TOKENS},
p AS (SELECT a.word AS w1, b.word AS w2 FROM tok a JOIN tok b ON a.rid = b.rid AND b.pos = a.pos + 1),
o AS (SELECT w1, w2, count(*)::DOUBLE AS o11 FROM p GROUP BY w1, w2),
r AS (SELECT *, sum(o11) OVER (PARTITION BY w1) AS r1, sum(o11) OVER (PARTITION BY w2) AS c1, sum(o11) OVER () AS n
      FROM o),
e AS (SELECT *, [o11, r1 - o11, c1 - o11, n - r1 - c1 + o11] AS os,
             [r1 * c1 / n, r1 * (n - c1) / n, (n - r1) * c1 / n, (n - r1) * (n - c1) / n] AS es FROM r),
g AS (SELECT w1, w2, o11, round(2 * list_sum([CASE WHEN os[i] > 0 THEN os[i] * ln(os[i] / es[i]) ELSE 0 END
             FOR i IN [1, 2, 3, 4]]), 3) AS strength FROM e WHERE w1 <> w2 AND o11 > es[1])
SELECT row_number() OVER (ORDER BY strength DESC, w1, w2) AS rank, w1 AS first_word, w2 AS second_word,
       o11::BIGINT AS occurrences, strength FROM g"""
