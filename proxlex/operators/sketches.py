"""Approximate summaries: distinct counts, frequent words and length quantiles.

All three merge per-task partial states (HyperLogLog++ sketches, partial
counts, quantile summaries), so they scale with the data without a global
sort or a distinct shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxlex.operators.tokens import explode_nonempty, token_array
from proxlex.plans import sqlparts as _q

# Relative standard deviation of the HyperLogLog++ estimates; three standard
# deviations stay within 3%.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_words(df: DataFrame, group: str, text_col: str = "text",
                          rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group: estimated number of distinct tokens; 0 for a group without any."""
    occ = df.select(group, F.explode_outer(token_array(text_col)).alias("word"))
    return occ.groupBy(group).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_distinct_values(df: DataFrame, group: str, col: str, alias: str,
                           rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group: estimated number of distinct values of ``col``."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias))


def heavy_hitters(df: DataFrame, support: float = 0.001, text_col: str = "text") -> DataFrame:
    """Words occurring more than ``support`` times the total token count, with counts.

    Counts are exact, from a partial aggregate per task, and the cut is taken
    at three quarters of ``support`` so that every word above the support is
    reported and none below half of it.  The token total is a scalar
    subquery over the same per-word counts, whose shuffle Spark reuses.
    """
    occ = explode_nonempty(df, [], token_array(text_col), ["word"])
    counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.agg(F.sum("occurrences").alias("n"))
    cut = F.lit(0.75 * support) * total.scalar()
    return counts.where(F.col("occurrences") > cut).select(
        "word", F.col("occurrences").cast("double"))


def length_quantiles(df: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                     text_col: str = "text", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quantiles of document length in tokens: ``quantile``, ``tokens``."""
    lengths = df.select(F.size(token_array(text_col)).alias("n"))
    qs = [float(q) for q in quantiles]
    est = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    pairs = est.select(F.posexplode("v").alias("i", "tokens"))
    lookup = F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1)
    return pairs.select(lookup.alias("quantile"), F.col("tokens").cast("long"))


# SQL restatement (DuckDB, tables as views) of the frequent-word report: exact
# counts above three quarters of the 0.001 support.
FREQUENT_WORDS_SQL = f"""
WITH {_q.POST_TOKENS},
counts AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT word, n::DOUBLE AS occurrences FROM counts
WHERE n > 0.75 * 0.001 * (SELECT sum(n) FROM counts)"""
