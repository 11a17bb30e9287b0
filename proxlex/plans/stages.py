"""Stored outputs of stage-one runs: interim scores and shard statistics.

Stage one stores each word's score negated, and several runs over corpus
shards deliver partial statistics that must be merged.  Both stores can hold
repeated deliveries (all rows of an output read twice); those count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxlex.functions.scoring import association_score
from proxlex.operators.ranking import cap_ties, rank_all_scalable, top_words_per_group


def true_scores(interim: DataFrame) -> DataFrame:
    """``request_id``, ``word``, ``score`` = -neg_score, one row per (request, word).

    Both 0.0 and -0.0 give 0.0.  Rows delivered twice are copies, so one
    row per (request, word) is kept.
    """
    score = F.negate(F.col("neg_score")) + F.lit(0.0)
    return (interim.select("request_id", "word", score.alias("score"))
            .groupBy("request_id", "word").agg(F.max("score").alias("score")))


def rank_interim_scores(interim: DataFrame, n: int = 100) -> DataFrame:
    """Each request's ``n`` highest-scoring words with ranks from 1."""
    return top_words_per_group(true_scores(interim), ["request_id"], n)


def cap_interim_ties(interim: DataFrame, n: int = 100) -> DataFrame:
    """At most ``n`` alphabetically first words per distinct score of each request."""
    return cap_ties(true_scores(interim), n, group=["request_id"])


def rank_all_interim(interim: DataFrame) -> DataFrame:
    """Every word of every request, ranked by score descending, ties by word."""
    return rank_all_scalable(true_scores(interim), ["request_id"])


def audit_interim_scores(interim: DataFrame) -> DataFrame:
    """Per request: rows, distinct words, repeated rows, zeros, negative zeros, impossible signs."""
    neg = F.col("neg_score")
    is_neg_zero = (neg == 0) & (neg.cast("string") == "-0.0")
    per_row = interim.groupBy("request_id", "word", "neg_score").agg(F.count(F.lit(1)).alias("_c"))
    rows = interim.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(neg == 0).alias("zero_rows"),
        F.count_if(F.coalesce(is_neg_zero, F.lit(False))).alias("negative_zero_rows"),
        F.count_if(neg > 0).alias("positive_rows"))
    distinct = per_row.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct("word").alias("distinct_words"))
    out = rows.join(distinct, "request_id")
    return out.select("request_id", "rows", "distinct_words",
                      (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
                      "zero_rows", "negative_zero_rows", "positive_rows")


def distinct_shard_rows(shards: DataFrame) -> DataFrame:
    """Shard statistics with rows delivered more than once counted once."""
    return shards.select("shard_id", "request_id", "word", "weight_sum", "occurrences").distinct()


def merge_shard_stats(shards: DataFrame) -> DataFrame:
    """Per (request, word): summed ``weight_sum`` and ``occurrences`` over distinct shards, ``shards``."""
    return distinct_shard_rows(shards).groupBy("request_id", "word").agg(
        F.sum("weight_sum").alias("weight_sum"),
        F.sum("occurrences").cast("long").alias("occurrences"),
        F.count_distinct("shard_id").alias("shards"))


def score_shard_stats(shards: DataFrame) -> DataFrame:
    """Per (request, word): the association score of the merged statistics."""
    merged = merge_shard_stats(shards)
    return merged.select("request_id", "word",
                         association_score("weight_sum", "occurrences").alias("score"))


def shard_coverage(shards: DataFrame) -> DataFrame:
    """Per request: shards, redelivered shards, words, occurrences (copies once) and rows."""
    copies = shards.groupBy("shard_id", "request_id", "word", "weight_sum", "occurrences").agg(
        F.count(F.lit(1)).alias("_copies"))
    per_shard = copies.groupBy("request_id", "shard_id").agg(
        F.max("_copies").alias("_max_copies"),
        F.sum("occurrences").alias("_occ"),
        F.sum("_copies").alias("_rows"))
    shard_level = per_shard.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("shards"),
        F.count_if(F.col("_max_copies") > 1).alias("redelivered_shards"),
        F.sum("_occ").cast("long").alias("occurrences"),
        F.sum("_rows").cast("long").alias("rows"))
    words = copies.groupBy("request_id").agg(F.count_distinct("word").alias("words"))
    out = shard_level.join(words, "request_id")
    return out.select("request_id", "shards", "redelivered_shards", "words", "occurrences", "rows")


# SQL restatements (DuckDB, tables as views) used to cross-check these plans.
_TRUE_SCORES = """
ts AS (SELECT request_id, word, max(-neg_score + 0.0) AS score FROM interim_scores
       GROUP BY request_id, word)"""
TOP_STORED_SCORES_SQL = f"""
WITH {_TRUE_SCORES}
SELECT request_id, rank, word, score FROM (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, word) AS rank,
         word, score FROM ts) WHERE rank <= 100"""
CAPPED_STORED_SCORES_SQL = f"""
WITH {_TRUE_SCORES}
SELECT request_id, word, score FROM (
  SELECT request_id, word, score,
         row_number() OVER (PARTITION BY request_id, score ORDER BY word) AS r FROM ts)
WHERE r <= 100"""
ALL_STORED_RANKS_SQL = f"""
WITH {_TRUE_SCORES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, word) AS rank,
       word, score FROM ts"""
STORED_SCORES_AUDIT_SQL = """
SELECT request_id, count(*) AS rows, count(DISTINCT word) AS distinct_words,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interim_scores i2
                                        WHERE i2.request_id = i.request_id)) AS repeated_rows,
       count(*) FILTER (WHERE neg_score = 0) AS zero_rows,
       count(*) FILTER (WHERE neg_score = 0 AND CAST(neg_score AS VARCHAR) LIKE '-%') AS negative_zero_rows,
       count(*) FILTER (WHERE neg_score > 0) AS positive_rows
FROM interim_scores i GROUP BY request_id"""
MERGED_SHARD_STATS_SQL = """
SELECT request_id, word, sum(weight_sum) AS weight_sum, sum(occurrences) AS occurrences,
       count(DISTINCT shard_id) AS shards
FROM (SELECT DISTINCT * FROM stat_shards) GROUP BY request_id, word"""
SHARD_SCORES_SQL = """
SELECT request_id, word,
       CASE WHEN s > 0 THEN s * pow(ln(s), 3) / a ELSE 0.0 END AS score
FROM (SELECT request_id, word, sum(weight_sum) AS s, sum(occurrences) AS a
      FROM (SELECT DISTINCT * FROM stat_shards) GROUP BY request_id, word)"""
SHARD_COVERAGE_SQL = """
WITH c AS (SELECT shard_id, request_id, word, weight_sum, occurrences, count(*) AS copies
           FROM stat_shards GROUP BY ALL)
SELECT request_id, count(DISTINCT shard_id) AS shards,
       count(DISTINCT shard_id) FILTER (WHERE copies > 1) AS redelivered_shards,
       count(DISTINCT word) AS words, sum(occurrences) AS occurrences, sum(copies) AS rows
FROM c GROUP BY request_id"""
STORED_SCORES_ROUNDTRIP_SQL = """
SELECT request_id, -neg_score + 0.0 AS score, word FROM interim_scores"""
