"""The association query and its variants over a corpus DataFrame.

``associate`` is one lazy plan: tokenise, measure distances, weigh, sum per
word with a partial aggregate, score, and take the top n.  It scans the text
column once and shuffles only per-word partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxlex.functions.text import normalize_target
from proxlex.functions.weights import WeightFn, resolve
from proxlex.operators.ranking import cap_ties, rank_all_scalable, top_words, top_words_per_group
from proxlex.operators.stats import multi_weight_stats, score_words, word_stats
from proxlex.plans import sqlparts as _q


def association_scores(docs: DataFrame, target: str, weight: int | str | WeightFn = 0,
                       text_col: str = "text", group: Sequence[str] = (),
                       mode: str = "exact") -> DataFrame:
    """Every word other than the target with ``weight_sum``, ``occurrences`` and ``score``.

    Words of documents without the target are kept with weight 0, so they
    count towards ``occurrences`` and score 0.
    """
    return score_words(word_stats(docs, target, weight, text_col, group, mode))


def associate(docs: DataFrame, target: str, weight: int | str | WeightFn = 0,
              n: int = 100, text_col: str = "text", mode: str = "exact") -> DataFrame:
    """The ``n`` words most associated with ``target``: ``rank``, ``word``, ``score``.

    ``weight`` is 0 (presence), 1 (inverse distance), 2 (square root of the
    distance), a name, or a ``Column -> Column`` function of the distance.
    ``mode='lagged'`` measures distances with the lagging cursor.
    Fails with ``ValueError`` before any job when the target is not one token.
    """
    normalize_target(target)
    resolve(weight)
    return top_words(association_scores(docs, target, weight, text_col, mode=mode), n)


def associate_as_coded(docs: DataFrame, target: str, weight: int | str | WeightFn = 1,
                       n: int = 100, text_col: str = "text") -> DataFrame:
    """Compatibility mode of stage one: cursor distances and a cap per distinct score.

    Reproduces rankings stored by earlier stage-one runs, whose distance
    cursor lags after runs of adjacent targets and whose limit applies to
    each score value rather than overall.
    """
    scores = association_scores(docs, target, weight, text_col, mode="lagged")
    return cap_ties(scores.select("word", "score"), n)


def associate_by_group(docs: DataFrame, target: str, group_col: str | F.Column,
                       n: int = 100, weight: int | str | WeightFn = 0,
                       text_col: str = "text", group_name: str = "group") -> DataFrame:
    """Per group of documents, its ``n`` most associated words with ranks.

    Rows whose group is NULL are left out.  The per-group limit is applied in
    each task before the shuffle, so a large group never sends its whole
    vocabulary to one task.
    """
    t = normalize_target(target)
    g = F.col(group_col) if isinstance(group_col, str) else group_col
    grouped = docs.select(g.alias(group_name), F.col(text_col).alias("_text"))
    grouped = grouped.where(F.col(group_name).isNotNull())
    scores = association_scores(grouped, t, weight, "_text", group=[group_name])
    return top_words_per_group(scores, [group_name], n)


def association_shift(docs: DataFrame, target: str, group_col: str,
                      left: str, right: str, text_col: str = "text") -> DataFrame:
    """Presence scores and full ranks of each word in two groups, for words in both."""
    t = normalize_target(target)
    scoped = docs.where(F.col(group_col).isin(left, right)).select(
        F.col(group_col).alias("_g"), F.col(text_col).alias("_text"))
    scores = association_scores(scoped, t, 0, "_text", group=["_g"])
    ranked = rank_all_scalable(scores, group=["_g"])
    a = ranked.where(F.col("_g") == left).select(
        "word", F.col("score").alias(f"score_{left}"), F.col("rank").alias(f"rank_{left}"))
    b = ranked.where(F.col("_g") == right).select(
        "word", F.col("score").alias(f"score_{right}"), F.col("rank").alias(f"rank_{right}"))
    both = a.join(b, "word")
    return both.select("word", f"score_{left}", f"score_{right}", f"rank_{left}", f"rank_{right}")


def multi_weight_scores(docs: DataFrame, target: str, text_col: str = "text") -> DataFrame:
    """Scores under presence, inverse and square-root weights from one pass."""
    from proxlex.functions.scoring import association_score

    stats = multi_weight_stats(docs, target, text_col)
    return stats.select(
        "word",
        association_score("weight_sum_presence", "occurrences").alias("score_presence"),
        association_score("weight_sum_inverse", "occurrences").alias("score_inverse"),
        association_score("weight_sum_sqrt", "occurrences").alias("score_sqrt"))


def distance_mode_diff(docs: DataFrame, target: str, text_col: str = "text") -> DataFrame:
    """Words whose inverse-distance score differs between exact and lagged distances.

    Both distances of every occurrence come from one pass; one aggregate per
    word sums both weights and counts occurrences whose distances differ.
    """
    from proxlex.functions.scoring import association_score
    from proxlex.functions.weights import guarded, inverse
    from proxlex.operators.distance import both_distances

    t = normalize_target(target)
    both = both_distances(docs.select(F.col(text_col).alias("_text")), t, "_text")
    stats = both.groupBy("word").agg(
        F.sum(guarded(inverse, F.col("distance"))).alias("s_exact"),
        F.sum(guarded(inverse, F.col("lagged_distance"))).alias("s_coded"),
        F.count(F.lit(1)).alias("a"),
        F.count_if(~F.col("distance").eqNullSafe(F.col("lagged_distance"))).alias("_diff"))
    return stats.where(F.col("_diff") > 0).select(
        "word", association_score("s_exact", "a").alias("score_exact"),
        association_score("s_coded", "a").alias("score_coded"))


def two_hop(docs: DataFrame, target: str, n: int = 10, text_col: str = "text") -> DataFrame:
    """The target's ``n`` best words, and for each of them its own ``n`` best (presence).

    The second level is one pass answering all first-level words as targets.
    """
    from proxlex.plans.requests import ALL_SCOPE, answer_requests

    from proxlex.operators.partitioning import materialize

    t = normalize_target(target)
    first = materialize(associate(docs, t, 0, n, text_col))
    reqs = first.select(F.col("rank").alias("request_id"), F.col("word").alias("target"),
                        F.lit(0).alias("weight"), F.lit(n).alias("top_n"),
                        F.lit(ALL_SCOPE).alias("scope"))
    second = answer_requests(docs, reqs, None, text_col)
    out = first.join(second, first["rank"] == second["request_id"])
    return out.select(first["rank"].alias("first_rank"), first["word"].alias("first_word"),
                      second["rank"].alias("second_rank"), second["word"].alias("second_word"),
                      second["score"].alias("second_score"))


def chain(docs: DataFrame, target: str, steps: int = 5, text_col: str = "text") -> DataFrame:
    """Follow best associations from the target, never revisiting a word.

    Each step depends on the word chosen by the previous one, so steps run
    one after another; each is a full distributed ranking of which only the
    ``steps + 1`` best words reach the driver.  Stops early when no unvisited
    word scores above 0.
    """
    t = normalize_target(target)
    spark = docs.sparkSession
    rows = []
    visited = [t]
    current = t
    for step in range(1, steps + 1):
        best = associate(docs, current, 0, len(visited) + 1, text_col).collect()
        pick = next((r for r in best if r["word"] not in visited), None)
        if pick is None or not pick["score"] > 0:
            break
        rows.append((step, current, pick["word"], float(pick["score"])))
        visited.append(pick["word"])
        current = pick["word"]
    return spark.createDataFrame(rows, "step long, source string, word string, score double")


# SQL restatements (DuckDB, tables as views) used to cross-check these plans.
PRESENCE_TOP_WORDS_SQL = _q.ranking("capital", 0)
INVERSE_TOP_WORDS_SQL = _q.ranking("capital", 1)
SQRT_TOP_WORDS_SQL = _q.ranking("capital", 2)
INVERSE_SQUARE_TOP_WORDS_SQL = _q.ranking("capital", 3)
PRESENCE_SCORES_SQL = (f"WITH {_q.POST_TOKENS}, {_q.nearest('capital')}, "
                       f"{_q.word_scores('capital', 0)} SELECT word, score FROM sc")
INVERSE_SCORES_SQL = (f"WITH {_q.POST_TOKENS}, {_q.nearest('capital')}, "
                      f"{_q.word_scores('capital', 1)} SELECT word, score FROM sc")
SQRT_SCORES_SQL = (f"WITH {_q.POST_TOKENS}, {_q.nearest('capital')}, "
                   f"{_q.word_scores('capital', 2)} SELECT word, score FROM sc")
UNRANKED_PRESENCE_STATS_SQL = (
    f"WITH {_q.POST_TOKENS}, {_q.nearest('capital')}, {_q.word_scores('capital', 0)} "
    "SELECT word, s AS weight_sum, a AS occurrences, score FROM sc")
CODED_CAPPED_SCORES_SQL = f"""
WITH {_q.POST_TOKENS}, {_q.lagged('capital')}, {_q.word_scores('capital', 1, 'lag')}
SELECT word, score FROM (
  SELECT word, score, row_number() OVER (PARTITION BY score ORDER BY word) AS r FROM sc)
WHERE r <= 100"""
MODE_DIFF_SQL = f"""
WITH {_q.POST_TOKENS}, {_q.nearest('capital')}, {_q.lagged('capital')},
both_d AS (SELECT dist.word, dist.d AS de, lag.d AS dc FROM dist JOIN lag USING (rid, pos)),
agg AS (SELECT word, sum({_q.weight_expr(1, 'de')}) AS se, sum({_q.weight_expr(1, 'dc')}) AS sc_,
               count(*) AS a, count(*) FILTER (WHERE de IS DISTINCT FROM dc) AS nd
        FROM both_d GROUP BY word)
SELECT word,
  CASE WHEN se > 0 THEN se * pow(ln(se), 3) / a ELSE 0.0 END AS score_exact,
  CASE WHEN sc_ > 0 THEN sc_ * pow(ln(sc_), 3) / a ELSE 0.0 END AS score_coded
FROM agg WHERE nd > 0"""
MULTI_WEIGHT_SCORES_SQL = f"""
WITH {_q.POST_TOKENS}, {_q.nearest('capital')},
agg AS (SELECT word, sum({_q.weight_expr(0)}) AS s0, sum({_q.weight_expr(1)}) AS s1,
               sum({_q.weight_expr(2)}) AS s2, count(*) AS a
        FROM dist WHERE word <> 'capital' GROUP BY word)
SELECT word,
  CASE WHEN s0 > 0 THEN s0 * pow(ln(s0), 3) / a ELSE 0.0 END AS score_presence,
  CASE WHEN s1 > 0 THEN s1 * pow(ln(s1), 3) / a ELSE 0.0 END AS score_inverse,
  CASE WHEN s2 > 0 THEN s2 * pow(ln(s2), 3) / a ELSE 0.0 END AS score_sqrt
FROM agg"""
COLLECTION_TOP_WORDS_SQL = f"""
WITH {_q.presence_group_scores('capital', 'collection')}
SELECT g AS collection, rank, word, score FROM (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY score DESC, word) AS rank, word, score
  FROM gsc) WHERE rank <= 100"""
NEWSGROUP_TOP_WORDS_SQL = f"""
WITH {_q.presence_group_scores('capital', "lower(regexp_replace(newsgroup, '^\\s+|\\s+$', '', 'g'))")}
SELECT g AS newsgroup, rank, word, score FROM (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY score DESC, word) AS rank, word, score
  FROM gsc) WHERE rank <= 20"""
MONTH_TOP_WORDS_SQL = f"""
WITH {_q.presence_group_scores('capital', "date_trunc('month', posted_at AT TIME ZONE 'UTC')")}
SELECT g AS month, rank, word, score FROM (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY score DESC, word) AS rank, word, score
  FROM gsc) WHERE rank <= 20"""
COLLECTION_SHIFT_SQL = f"""
WITH {_q.presence_group_scores('capital', 'collection')},
rk AS (SELECT g, word, score, row_number() OVER (PARTITION BY g ORDER BY score DESC, word) AS rank
       FROM gsc)
SELECT a.word, a.score AS score_2005, b.score AS score_2006, a.rank AS rank_2005, b.rank AS rank_2006
FROM rk a JOIN rk b ON a.word = b.word AND a.g = '2005' AND b.g = '2006'"""
DAY_TOP_WORDS_SQL = f"""
WITH {_q.presence_group_scores('capital', "date_trunc('day', posted_at AT TIME ZONE 'UTC')")}
SELECT g AS day, rank, word, score FROM (
  SELECT g, row_number() OVER (PARTITION BY g ORDER BY score DESC, word) AS rank, word, score
  FROM gsc) WHERE rank <= 10"""
