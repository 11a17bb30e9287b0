"""Associations in running texts that are too large to hold as one value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxlex.functions.scoring import association_score
from proxlex.functions.text import normalize_target
from proxlex.functions.weights import guarded, resolve
from proxlex.operators.distance import exact_distances
from proxlex.operators.partitioning import materialize
from proxlex.operators.ranking import top_words
from proxlex.operators.tokens import token_array
from proxlex.sources.archives import read_pieces
from proxlex.sources.long_texts import text_segments


def distances_across(segments: DataFrame, target: str) -> DataFrame:
    """``path``, ``pos``, ``word`` and ``distance`` of every token of the texts but ``target``.

    ``segments`` has ``path``, ``segment_no`` and ``text``.  Positions run
    through the whole text, and the nearest target may lie in any segment:
    each learns how far the last target before it and the first one after it
    are.  The distance is NULL where a text has no target.
    """
    t = normalize_target(target)
    found = segments.select("path", "segment_no", token_array("text").alias("_a")).select(
        "path", "segment_no", F.size("_a").cast("long").alias("tokens"),
        F.nullif(F.array_position("_a", t), F.lit(0)).alias("first"),
        F.nullif(F.array_position(F.reverse("_a"), t), F.lit(0)).alias("last"))
    order = Window.partitionBy("path").orderBy("segment_no")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    placed = materialize(found, "long_texts").withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    ends = materialize(placed.select(
        "path", "segment_no", "start",
        (F.col("start") - F.max(F.col("start") + F.col("tokens") - F.col("last")).over(earlier)).alias("before"),
        (F.min(F.col("start") + F.col("first") - 1).over(later) - F.col("start")).alias("after")), "long_texts")
    rows = segments.join(ends, ["path", "segment_no"])
    near = exact_distances(rows, t, keep=["path", "start", "before", "after"])
    return near.select("path", (F.col("start") + F.col("pos")).alias("pos"), "word", F.least(
        F.col("distance"), F.col("pos") + F.col("before"), F.col("after") - F.col("pos")).alias("distance"))


def associate_long(pieces: DataFrame, target: str, weight=1, n: int = 100) -> tuple[DataFrame, DataFrame]:
    """The ``n`` words most associated with ``target`` in whole files, and the state of every file.

    Every selected file of ``pieces`` is one text.  Files that lack a piece or
    are damaged are left out; the second table has their ``reason``.  Scores
    are rounded to 9 decimals before ranking.
    """
    t = normalize_target(target)
    weigh, _ = resolve(weight)
    data, state = read_pieces(pieces)
    segments = materialize(text_segments(data), "long_texts")
    stats = distances_across(segments, t).groupBy("word").agg(
        F.sum(guarded(weigh, F.col("distance"))).alias("weight_sum"), F.count("*").alias("occurrences"))
    scores = stats.select("word", F.round(association_score("weight_sum", "occurrences"), 9).alias("score"))
    return top_words(scores, n), state
