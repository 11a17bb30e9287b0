"""Per-word statistics: weighted occurrences, sums, counts and scores.

Every aggregate here is a plain ``groupBy(...).agg(sum, count)``, which Spark
runs as a partial aggregate in each task, a shuffle of one row per word and
task, and a final aggregate.  A hot word therefore never concentrates raw
occurrences in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxlex.functions.scoring import association_score
from proxlex.functions.text import normalize_target
from proxlex.functions.weights import WeightFn, guarded, inverse, presence, resolve, square_root
from proxlex.operators.distance import nearest_distance
from proxlex.operators.tokens import explode_nonempty, token_array
from proxlex.plans import sqlparts as _q


def presence_occurrences(df: DataFrame, target: str, text_col: str = "text",
                         keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` + ``word`` + ``weight``: 1.0 in documents holding the target, else 0.0.

    Positions play no part, so no distance is computed.
    """
    t = normalize_target(target)
    base = df.select(*keep, token_array(text_col).alias("_a"))
    # The flag is computed once per document, before the explode; next to
    # the generator Spark would evaluate it once per token.
    flagged = base.select(*keep, "_a", F.array_contains("_a", t).alias("_has"))
    flagged = explode_nonempty(flagged, [*keep, "_has"], F.col("_a"), ["word"])
    return flagged.where(F.col("word") != t).select(
        *keep, "word", F.when(F.col("_has"), 1.0).otherwise(0.0).alias("weight"))


def weighted_occurrences(df: DataFrame, target: str, weight: int | str | WeightFn = 0,
                         text_col: str = "text", keep: Sequence[str] = (),
                         mode: str = "exact", with_position: bool = False) -> DataFrame:
    """``keep`` + (``pos``) + ``word`` + ``weight`` for every non-target occurrence."""
    t = normalize_target(target)
    fn, num = resolve(weight)
    if num == 0 and not with_position:
        return presence_occurrences(df, t, text_col, keep)
    dist = nearest_distance(df, t, text_col, keep, mode=mode)
    cols = [*keep, "pos"] if with_position else list(keep)
    return dist.select(*cols, "word", guarded(fn, F.col("distance")).alias("weight"))


def aggregate_stats(occurrences: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``group`` + ``word``, ``weight_sum``, ``occurrences`` from weighted occurrences."""
    return occurrences.groupBy(*group, "word").agg(
        F.sum("weight").alias("weight_sum"), F.count(F.lit(1)).alias("occurrences"))


def word_stats(df: DataFrame, target: str, weight: int | str | WeightFn = 0,
               text_col: str = "text", group: Sequence[str] = (),
               mode: str = "exact") -> DataFrame:
    """Corpus-wide ``weight_sum`` (S) and ``occurrences`` (A) per word other than the target."""
    occ = weighted_occurrences(df, target, weight, text_col, keep=group, mode=mode)
    return aggregate_stats(occ, group)


def score_words(stats: DataFrame) -> DataFrame:
    """Add ``score`` = S * ln(S)^3 / A (0.0 when S is not positive)."""
    return stats.withColumn("score", association_score("weight_sum", "occurrences"))


def cooccurrence_counts(df: DataFrame, target: str, text_col: str = "text",
                        group: Sequence[str] = ()) -> DataFrame:
    """Per word: occurrences in documents holding the target, and all occurrences."""
    occ = presence_occurrences(df, target, text_col, keep=group)
    return occ.groupBy(*group, "word").agg(
        F.count_if(F.col("weight") > 0).alias("cooccurrences"),
        F.count(F.lit(1)).alias("occurrences"))


def multi_weight_stats(df: DataFrame, target: str, text_col: str = "text",
                       group: Sequence[str] = ()) -> DataFrame:
    """S under all three built-in weights and A, from one distance pass."""
    t = normalize_target(target)
    dist = nearest_distance(df, t, text_col, keep=group)
    d = F.col("distance")
    return dist.groupBy(*group, "word").agg(
        F.sum(guarded(presence, d)).alias("weight_sum_presence"),
        F.sum(guarded(inverse, d)).alias("weight_sum_inverse"),
        F.sum(guarded(square_root, d)).alias("weight_sum_sqrt"),
        F.count(F.lit(1)).alias("occurrences"))


def merge_stats(*stats: DataFrame, key: Sequence[str] = ("word",)) -> DataFrame:
    """Add partial ``(weight_sum, occurrences)`` per key; any grouping of parts gives the same."""
    if not stats:
        raise ValueError("merge_stats needs at least one statistics table")
    merged = stats[0].select(*key, "weight_sum", "occurrences")
    for part in stats[1:]:
        merged = merged.unionByName(part.select(*key, "weight_sum", "occurrences"))
    return merged.groupBy(*key).agg(F.sum("weight_sum").alias("weight_sum"),
                                    F.sum("occurrences").alias("occurrences"))


def vocabulary(df: DataFrame, text_col: str = "text", group: Sequence[str] = ()) -> DataFrame:
    """Per word: all occurrences and the number of documents holding it.

    Each document's tokens are sorted in place, so a word's first occurrence
    in a document is the one that differs from its sorted predecessor.  One
    explode and one aggregate give both counts, with no document key.
    """
    base = df.select(*group, F.array_sort(token_array(text_col)).alias("_s"))
    occ = explode_nonempty(base, [*group, "_s"], F.col("_s"), ["_i", "word"])
    first = (F.col("_i") == 0) | (F.get(F.col("_s"), F.col("_i") - 1) != F.col("word"))
    return occ.groupBy(*group, "word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(first).alias("documents"))


# SQL restatements (DuckDB, tables as views) used to cross-check these operators.
INVERSE_WORD_STATS_SQL = (f"WITH {_q.POST_TOKENS}, {_q.nearest('capital')}, "
                          f"{_q.word_scores('capital', 1)} "
                          "SELECT word, s AS weight_sum, a AS occurrences FROM sc")
INVERSE_WEIGHTS_SQL = (f"WITH {_q.POST_TOKENS}, {_q.nearest('capital')} "
                       f"SELECT source_file, record_no, pos, word, {_q.weight_expr(1)} AS weight "
                       "FROM dist WHERE word <> 'capital'")
COOCCURRENCE_SQL = f"""
WITH {_q.POST_TOKENS},
has AS (SELECT rid, bool_or(word = 'capital') AS h FROM tok GROUP BY rid)
SELECT word, count(*) FILTER (WHERE h) AS cooccurrences, count(*) AS occurrences
FROM tok JOIN has USING (rid) WHERE word <> 'capital' GROUP BY word"""
VOCABULARY_SQL = (f"WITH {_q.POST_TOKENS} SELECT word, count(*) AS occurrences, "
                  "count(DISTINCT rid) AS documents FROM tok GROUP BY word")
