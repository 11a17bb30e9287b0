"""Word frequencies compared: shares of all tokens, and words that mark a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxlex.operators.partitioning import materialize
from proxlex.operators.ranking import rank_all_scalable, top_words_per_group
from proxlex.operators.tokens import explode_nonempty, token_array


def word_counts(docs: DataFrame, group: str, text_col: str = "text") -> DataFrame:
    """``group``, ``word``, ``occurrences``."""
    rows = docs.select(group, token_array(text_col).alias("_a"))
    words = explode_nonempty(rows, [group], F.col("_a"), ["word"])
    return words.groupBy(group, "word").agg(F.count("*").alias("occurrences"))


def word_shares(docs: DataFrame, group: str, text_col: str = "text") -> DataFrame:
    """Every word of each group by frequency, with its share of the group's tokens and the running sum.

    Words of one frequency take equal shares, so the running sum follows from
    the rank and a small table with one row per group and frequency.
    """
    ranked = rank_all_scalable(word_counts(docs, group, text_col).withColumnRenamed(
        "occurrences", "score"), [group])
    levels = ranked.groupBy(group, "score").agg(F.count("*").alias("_words"))
    above = Window.partitionBy(group).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        group, "score", F.coalesce(F.sum("_words").over(above), F.lit(0)).alias("_ranks"),
        F.coalesce(F.sum(F.col("_words") * F.col("score")).over(above), F.lit(0)).alias("_tokens"),
        F.sum(F.col("_words") * F.col("score")).over(Window.partitionBy(group)).alias("_all"))
    summed = F.col("_tokens") + (F.col("rank") - F.col("_ranks")) * F.col("score")
    return ranked.join(levels, [group, "score"]).select(
        group, "rank", "word", F.col("score").alias("occurrences"),
        (F.col("score") / F.col("_all")).alias("share"), (summed / F.col("_all")).alias("cumulative_share"))


def group_keywords(docs: DataFrame, group: str, n: int = 20, text_col: str = "text") -> DataFrame:
    """Per group, the ``n`` words most over-represented against all other rows, by log-likelihood.

    Rows without a group belong to the rest of every group.
    """
    counts = materialize(word_counts(docs, group, text_col), "keywords")
    words = counts.groupBy("word").agg(F.sum("occurrences").alias("_word"))
    sizes = counts.groupBy(group).agg(F.sum("occurrences").alias("n1"))
    total = counts.agg(F.sum("occurrences")).scalar()
    both = (counts.where(F.col(group).isNotNull()).join(words, "word").join(sizes, group)
            .select(group, "word", F.col("occurrences").alias("o1"), "n1", "_word",
                    (F.col("_word") - F.col("occurrences")).alias("o2"), total.alias("_all"))
            .withColumn("n2", F.col("_all") - F.col("n1")))
    part = lambda seen, size: F.when(seen == 0, F.lit(0.0)).otherwise(
        seen * F.ln(seen / (size * F.col("_word") / F.col("_all"))))
    scored = both.where(F.col("o1") * F.col("n2") > F.col("o2") * F.col("n1")).select(
        group, "word", F.col("o1").alias("occurrences"),
        (2 * (part(F.col("o1"), F.col("n1")) + part(F.col("o2"), F.col("n2")))).alias("score"))
    return top_words_per_group(scored, [group], n, ["occurrences"]).select(
        group, "rank", "word", "occurrences", F.col("score").alias("keyness"))
