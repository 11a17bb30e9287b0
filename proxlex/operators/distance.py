"""Distance in tokens from each word occurrence to the nearest target.

The exact form never shuffles tokens.  For each document it takes the array
``h`` of target positions and, for every gap ``k`` between consecutive
targets (plus the two ends), slices out the tokens strictly between
``h[k-1]`` and ``h[k]``.  A token at ``pos`` in that gap is
``min(pos - h[k-1], h[k] - pos)`` from the nearest target, where a missing
side is skipped.  Each token is touched once, so the work is linear in the
document, and the targets themselves are never emitted.

The lagged form reproduces a cursor that walks the targets at most one step
per non-target token.  That scan is sequential inside a document, so it runs
as a vectorised pandas UDF over the small array of target positions.
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.types import ArrayType, LongType

from proxlex.operators.tokens import explode_nonempty, target_index_array, token_array
from proxlex.plans import sqlparts as _q


# The cursor UDF ships its code with each task, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _with_target_positions(df: DataFrame, target: str | Column, text_col: str,
                           keep: Sequence[str]) -> DataFrame:
    a = token_array(text_col)
    base = df.select(*keep, a.alias("_a"), (F.lit(target) if isinstance(target, str)
                                             else target).alias("_t"))
    h = F.when(F.array_contains("_a", F.col("_t")),
               target_index_array(F.col("_a"), F.col("_t"))).otherwise(F.array().cast("array<int>"))
    return base.select(*keep, "_a", "_t", h.alias("_h"))


def explode_gaps(base: DataFrame, keep: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Explode each document into its non-target tokens with the exact distance."""
    carry = list(carry)
    gaps = base.select(*keep, "_a", "_h", *carry,
                       F.explode(F.sequence(F.lit(0), F.size("_h"))).alias("_k"))
    left = F.get(F.col("_h"), F.col("_k") - 1)
    right = F.get(F.col("_h"), F.col("_k"))
    lo = F.coalesce(left, F.lit(-1))
    hi = F.coalesce(right, F.size("_a"))
    segment = F.when(F.size("_h") == 0, F.col("_a")).otherwise(
        F.slice("_a", lo + 2, hi - lo - 1))
    bounded = gaps.select(*keep, *carry, left.alias("_l"), right.alias("_r"),
                          lo.alias("_lo"), segment.alias("_seg"))
    toks = explode_nonempty(bounded, [*keep, *carry, "_l", "_r", "_lo"], F.col("_seg"),
                            ["_j", "word"])
    pos = F.col("_lo") + F.lit(1) + F.col("_j")
    dist = F.least(pos - F.col("_l"), F.col("_r") - pos)
    return toks.select(*keep, *carry, pos.cast("long").alias("pos"), "word",
                       dist.cast("long").alias("distance"))


def exact_distances(df: DataFrame, target: str | Column, text_col: str = "text",
                    keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` + ``pos``, ``word``, ``distance`` for every non-target token.

    ``target`` is a normalised word or a column holding one per row (so one
    pass can serve a different target on each row).  ``distance`` is NULL
    when the document holds no target.
    """
    keep = list(keep)
    return explode_gaps(_with_target_positions(df, target, text_col, keep), keep)


def lagged_cursor_distances(targets: np.ndarray, size: int) -> np.ndarray:
    """Cursor distances for every position of a document of ``size`` tokens.

    ``targets`` are the sorted target positions ``t0 < ... < tk``.  Visiting
    the other tokens in order with cursor ``c = 0``, the cursor rises by one
    when ``c < k`` and ``t(c+1)`` is strictly nearer than ``tc``; the
    distance is ``|p - tc|``.  With ``n_j`` the index of the nearest target
    (ties to the left) of the j-th non-target token (j from 1), this is
    ``c_j = min(c_(j-1) + 1, n_j)``, i.e. ``c_j = j + min(0, min_(i<=j)(n_i - i))``.
    Target positions get -1.
    """
    out = np.full(size, -1, dtype=np.int64)
    t = np.asarray(targets, dtype=np.int64)
    if size == 0 or t.size == 0:
        return out
    is_target = np.zeros(size, dtype=bool)
    is_target[t] = True
    p = np.flatnonzero(~is_target)
    if p.size == 0:
        return out
    right = np.searchsorted(t, p)
    left = right - 1
    dl = p - t[np.clip(left, 0, t.size - 1)]
    dr = t[np.clip(right, 0, t.size - 1)] - p
    nearest = np.where(left < 0, right,
                       np.where(right >= t.size, left, np.where(dl <= dr, left, right)))
    j = np.arange(1, p.size + 1, dtype=np.int64)
    lag = np.minimum(np.minimum.accumulate(nearest - j), 0)
    cursor = j + lag
    out[p] = np.abs(p - t[cursor])
    return out


@F.pandas_udf(ArrayType(LongType()))
def _lagged_udf(h: pd.Series, n: pd.Series) -> pd.Series:
    # Documents without a target get an empty array; zipping it with the
    # tokens pads NULL distances.
    empty = np.zeros(0, dtype=np.int64)
    return pd.Series([
        lagged_cursor_distances(np.asarray(t, dtype=np.int64), int(size)) if len(t) else empty
        for t, size in zip(h, n)])


def both_distances(df: DataFrame, target: str | Column, text_col: str = "text",
                   keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` + ``pos``, ``word``, ``distance`` and ``lagged_distance`` in one pass.

    The cursor distances of a document are computed once as an array and
    read by position while its tokens are exploded.
    """
    keep = list(keep)
    base = _with_target_positions(df, target, text_col, keep)
    base = base.withColumn("_d", _lagged_udf(F.col("_h"), F.size("_a")))
    out = explode_gaps(base, keep, carry=["_d"])
    lagged = F.get(F.col("_d"), F.col("pos").cast("int"))
    return out.select(*keep, "pos", "word", "distance",
                      lagged.cast("long").alias("lagged_distance"))


def lagged_distances(df: DataFrame, target: str | Column, text_col: str = "text",
                     keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`exact_distances`, with the distance of the lagging cursor."""
    both = both_distances(df, target, text_col, keep)
    return both.select(*keep, "pos", "word", F.col("lagged_distance").alias("distance"))


def nearest_distance(df: DataFrame, target: str | Column, text_col: str = "text",
                     keep: Sequence[str] = (), mode: str = "exact") -> DataFrame:
    """Distance of every non-target occurrence; ``mode`` is 'exact' or 'lagged'."""
    if mode == "exact":
        return exact_distances(df, target, text_col, keep)
    if mode == "lagged":
        return lagged_distances(df, target, text_col, keep)
    raise ValueError(f"unknown distance mode {mode!r}; use 'exact' or 'lagged'")


# SQL restatements (DuckDB, tables as views) used to cross-check these operators.
NEAREST_DISTANCE_SQL = (f"WITH {_q.POST_TOKENS}, {_q.nearest('capital')} "
                        "SELECT source_file, record_no, pos, word, d AS distance FROM dist "
                        "WHERE word <> 'capital'")
LAGGED_DISTANCE_SQL = (f"WITH {_q.POST_TOKENS}, {_q.lagged('capital')} "
                       "SELECT source_file, record_no, pos, word, d AS distance FROM lag")
DISTANCE_HISTOGRAM_SQL = (f"WITH {_q.POST_TOKENS}, {_q.nearest('capital')} "
                          "SELECT d AS distance, count(*) AS occurrences FROM dist "
                          "WHERE word <> 'capital' GROUP BY d")
NEAR_WORDS_SQL = (f"WITH {_q.POST_TOKENS}, {_q.nearest('capital')} "
                  "SELECT word, count(*) FILTER (WHERE d <= 5) AS near, count(*) AS occurrences "
                  "FROM dist WHERE word <> 'capital' GROUP BY word HAVING count(*) FILTER (WHERE d <= 5) > 0")
