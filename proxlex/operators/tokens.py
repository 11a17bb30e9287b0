"""Token streams of documents: one row per token occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxlex.functions.text import normalize_target, tokens
from proxlex.plans import sqlparts as _q

def empty_tokens() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def token_array(text_col: str | Column = "text") -> Column:
    """Tokens of a text column; NULL text gives an empty array."""
    col = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.coalesce(tokens(col), empty_tokens())


def target_index_array(words: Column, target: str | Column) -> Column:
    """0-based positions of ``target`` in a token array, ascending."""
    t = F.lit(target) if isinstance(target, str) else target
    return F.filter(F.transform(words, lambda w, i: F.when(w == t, i)),
                    lambda x: x.isNotNull())


def explode_nonempty(df: DataFrame, cols, array: Column, names: Sequence[str]) -> DataFrame:
    """``select(*cols, explode(array))`` (``posexplode`` when two names are given).

    ``cols`` should be plain columns: Spark evaluates other expressions of a
    generator's select once per generated row, not once per input row.

    Uses the outer generator and drops its NULL row for empty arrays.  The
    plain generator would make Spark infer a ``size(array) > 0`` filter and
    push it into the scan, evaluating an expensive array expression (such
    as tokenising) twice per row.
    """
    if len(names) == 2:
        out = df.select(*cols, F.posexplode_outer(array).alias(*names))
    else:
        out = df.select(*cols, F.explode_outer(array).alias(names[0]))
    return out.where(F.col(names[-1]).isNotNull())


def tokenize(df: DataFrame, text_col: str = "text",
             keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (from 0) and ``word``."""
    out = explode_nonempty(df, keep, token_array(text_col), ["pos", "word"])
    return out.withColumn("pos", F.col("pos").cast("long"))


def target_positions(df: DataFrame, target: str, text_col: str = "text",
                     keep: Sequence[str] = ()) -> DataFrame:
    """One row per occurrence of ``target``: the ``keep`` columns and ``pos``.

    Documents are first filtered on whether their token array holds the
    target, so only those documents are exploded.
    """
    t = normalize_target(target)
    with_tokens = df.select(*keep, token_array(text_col).alias("_a"))
    holding = with_tokens.where(F.array_contains("_a", t))
    exploded = explode_nonempty(holding, keep, F.col("_a"), ["pos", "_w"])
    return exploded.where(F.col("_w") == t).select(*keep, F.col("pos").cast("long"))


# SQL restatements (DuckDB, tables as views) used to cross-check these operators.
TOKENS_SQL = f"WITH {_q.POST_TOKENS} SELECT source_file, record_no, pos, word FROM tok"
TARGET_POSITIONS_SQL = (f"WITH {_q.POST_TOKENS} SELECT source_file, record_no, pos FROM tok "
                        "WHERE word = 'capital'")
