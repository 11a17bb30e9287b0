"""Ordering and limits over scored words.

Ties are always broken by word ascending, so every result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxlex.operators.partitioning import materialize

SLICES = 64


def score_order() -> tuple:
    """Score descending, then word ascending."""
    return (F.col("score").desc(), F.col("word").asc())


def top_words(scores: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest scores as ``rank``, ``word``, ``score`` (rank from 1).

    Spark plans this as a per-task top-n followed by one merge of at most
    ``n`` rows per task; the whole vocabulary never meets in one task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    best = scores.select("word", "score").orderBy(*score_order()).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*score_order())))
    return ranked.select(F.col("rank").cast("long"), "word", "score")


def first_of_groups(rows: DataFrame, group: Sequence[str], order: Sequence[Column], n: Column,
                    widest: int | None = None) -> DataFrame:
    """Per group, the first ``n`` rows in ``order``, with their ``rank`` from 1.

    ``n`` may differ by row.  Words first compete within slices of their
    group, so no task sorts a whole vocabulary, however large the limits are.
    If ``widest``, the largest limit, is small, tasks also drop rows before
    they are shuffled.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64("word"), F.lit(SLICES)))
    within = Window.partitionBy(*group, "_slice").orderBy(*order)
    best = sliced.withColumn("_place", F.row_number().over(within)).where(F.col("_place") <= n)
    best = best if widest is None else best.where(F.col("_place") <= widest)
    overall = Window.partitionBy(*group).orderBy(*order)
    return best.withColumn("rank", F.row_number().over(overall).cast("long")).where(
        F.col("rank") <= n).drop("_slice", "_place")


def top_words_per_group(scores: DataFrame, group: Sequence[str], n: int | str = 100,
                        extra: Sequence[str] = ()) -> DataFrame:
    """Per group, the ``n`` highest scores with ``rank`` from 1.

    ``n`` is a number or the name of a column holding each group's limit.
    With a number, Spark keeps at most ``n`` rows per group in each task
    before the shuffle (a partial window group limit).
    """
    if isinstance(n, str):
        kept = first_of_groups(scores, group, score_order(), F.col(n))
    else:
        w = Window.partitionBy(*group).orderBy(*score_order())
        kept = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return kept.select(*group, F.col("rank").cast("long"), "word", "score", *extra)


def cap_ties(scores: DataFrame, n: int = 100, group: Sequence[str] = ()) -> DataFrame:
    """At most ``n`` alphabetically first words for each distinct score (per group).

    This is the limit of the compatibility mode of the ranking stage: one
    counter per score value rather than one overall.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group, "score").orderBy("word")
    kept = scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return kept.select(*group, "word", "score")


def rank_rows(rows: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
              buckets: int | None = None) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in the given order (per group), without one big sort task.

    Rows are range-partitioned on group and order into ``buckets`` sorted
    slices.  A rank is the number of rows of the same group in earlier
    slices, taken from a small table of per-slice counts, plus the row's
    place inside its slice.  No task ever holds more than one slice, however
    large a group is.
    """
    n = buckets or rows.sparkSession.sparkContext.defaultParallelism
    # stored once: the bounds of the slices are sampled and would differ in a second run
    sliced = materialize(rows.repartitionByRange(n, *[F.col(g) for g in group], *order)
                         .withColumn("_slice", F.spark_partition_id()), "ranks")
    counts = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_slice",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*group, "_slice").orderBy(*order)
    return (sliced.join(offsets, [*group, "_slice"])
            .withColumn("rank", (F.col("_off") + F.row_number().over(inside)).cast("long"))
            .select(*rows.columns, "rank"))


def rank_all_scalable(scores: DataFrame, group: Sequence[str] = (), buckets: int | None = None
                      ) -> DataFrame:
    """Every word with its rank by score descending, ties by word; see :func:`rank_rows`."""
    ranked = rank_rows(scores.select(*group, "word", "score"), score_order(), group, buckets)
    return ranked.select(*group, "rank", "word", "score")
