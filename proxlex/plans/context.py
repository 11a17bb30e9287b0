"""Words in their context: occurrences of a target as written, and words around a phrase."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxlex.functions.scoring import association_score
from proxlex.functions.text import TOKEN_PATTERN, normalize_target
from proxlex.operators.ranking import top_words
from proxlex.operators.stats import vocabulary
from proxlex.operators.tokens import token_array


def concordance(docs: DataFrame, target: str, k: int = 5, text_col: str = "text",
                keep: Sequence[str] = ()) -> DataFrame:
    """Every occurrence of ``target`` as written, with up to ``k`` tokens on either side.

    Returns the ``keep`` columns, ``pos`` (from 0), ``left_context``,
    ``keyword`` and ``right_context``.  White space and punctuation between
    tokens stay as they are; a side without tokens is empty.
    """
    t = normalize_target(target)
    text = F.col(text_col)
    holding = docs.where(F.lower(text).contains(t)).select(
        *keep, F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0).alias("_t"),
        F.split(text, TOKEN_PATTERN).alias("_gaps"))
    # gap i stands before token i, gap i + 1 after it
    hits = holding.select(*keep, "_t", "_gaps", F.explode(F.filter(
        F.transform("_t", lambda w, i: F.when(F.lower(w) == t, i)), lambda i: i.isNotNull())).alias("pos"))
    start = F.greatest(F.col("pos") - k, F.lit(0))
    joined = lambda first, second: F.array_join(F.zip_with(first, second, lambda x, y: F.concat(x, y)), "")
    before = F.col("pos") - start
    after = F.least(F.lit(k), F.size("_t") - F.col("pos") - 1)
    return hits.select(
        *keep, F.col("pos").cast("long"),
        joined(F.slice("_t", start + 1, before), F.slice("_gaps", start + 2, before)).alias("left_context"),
        F.get("_t", F.col("pos")).alias("keyword"),
        joined(F.slice("_gaps", F.col("pos") + 2, after),
               F.slice("_t", F.col("pos") + 2, after)).alias("right_context"))


def phrase_tokens(phrase: str) -> tuple[str, str]:
    """The two tokens of a phrase; ``ValueError`` if it has more or fewer."""
    found = [w.lower() for w in re.findall(TOKEN_PATTERN, phrase or "")]
    if len(found) != 2:
        raise ValueError(f"phrase {phrase!r} is not two tokens")
    return found[0], found[1]


def associate_phrase(docs: DataFrame, phrase: str, k: int = 5, n: int = 100,
                     text_col: str = "text") -> DataFrame:
    """The ``n`` words most associated with a two-word phrase: ``rank``, ``word``, ``score``.

    An occurrence of a word counts towards its weight when it stands at most
    ``k`` tokens from the phrase.  Tokens of the phrase itself are left out;
    the same words elsewhere count.  Scores are rounded to 9 decimals.
    """
    first, second = phrase_tokens(phrase)
    text = F.lower(F.col(text_col))
    rows = docs.where(text.contains(first) & text.contains(second)).select(token_array(text_col).alias("_a"))
    starts = F.filter(F.transform("_a", lambda w, i: F.when(
        (w == first) & (F.get("_a", i + 1) == second), i)), lambda i: i.isNotNull())
    rows = rows.select("_a", starts.alias("_s")).where(F.size("_s") > 0)
    covered = lambda margin: F.array_distinct(F.flatten(F.transform("_s", lambda i: F.sequence(
        F.greatest(i - margin, F.lit(0)), F.least(i + 1 + margin, F.size("_a") - 1)))))
    near = rows.select("_a", covered(0).alias("_in"), F.explode(covered(k)).alias("_p")).select(
        F.get("_a", F.col("_p")).alias("word"), F.array_contains("_in", F.col("_p")).alias("_inside"))
    around = near.groupBy("word").agg(F.count_if("_inside").alias("_inside"),
                                      F.count_if(~F.col("_inside")).alias("_near"))
    counted = vocabulary(docs, text_col).join(around, "word", "left").select(
        "word", F.coalesce("_near", F.lit(0)).cast("double").alias("_near"),
        (F.col("occurrences") - F.coalesce("_inside", F.lit(0))).alias("_all")).where(F.col("_all") > 0)
    return top_words(counted.select("word", F.round(
        association_score(F.col("_near"), F.col("_all")), 9).alias("score")), n)
