"""Association requests: validation and answering many requests in one pass.

A batch of requests is answered with one scan of the corpus.  Weight sums
only come from documents holding a requested target, found by joining each
document's distinct words with the (small, size-checked) set of targets, so
a document without any target is exploded once, for the shared occurrence
counts.  Words that score 0 only fill a request's list when it has fewer
positive words than it asks for; those fillers are the alphabetically first
words of its collection, of which at most ``max(top_n) + 1`` are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxlex.functions.scoring import association_score
from proxlex.functions.text import is_single_token
from proxlex.functions.weights import guarded, inverse, presence, square_root
from proxlex.operators.ranking import first_of_groups, score_order
from proxlex.operators.distance import explode_gaps
from proxlex.operators.partitioning import materialize, spread
from proxlex.operators.tokens import explode_nonempty, target_index_array, token_array
from proxlex.plans import sqlparts as _q

DEFAULT_TOP_N = 100
KNOWN_COLLECTIONS = ("2005", "2006")
ALL_SCOPE = "*"
# Largest target set looked up as a literal set inside the scan; larger sets
# are found with joins.
INLINE_TARGETS = 10_000


def validate_requests(requests: DataFrame,
                      collections: tuple[str, ...] = KNOWN_COLLECTIONS) -> DataFrame:
    """Normalise requests and give the first failing check of each invalid one.

    ``target`` is lower-cased (Unicode rules, not trimmed) and must be one
    token; ``func_num`` is NULL (weight 0) or ASCII digits worth 0, 1 or 2;
    ``top_n`` is NULL (100) or at least 1; ``collection`` is NULL or known.
    """
    target = F.lower(F.col("target"))
    target_ok = is_single_token(target)
    fn = F.col("func_num")
    fn_ok = fn.isNull() | F.coalesce(fn.rlike(r"^0*[0-2]\z"), F.lit(False))
    weight = F.when(fn.isNull(), F.lit(0)).when(fn_ok, F.substring(fn, -1, 1).cast("int"))
    top_ok = F.col("top_n").isNull() | (F.col("top_n") >= 1)
    top_n = F.when(F.col("top_n").isNull(), F.lit(DEFAULT_TOP_N)).when(top_ok, F.col("top_n"))
    coll_ok = F.col("collection").isNull() | F.col("collection").isin(*collections)
    reason = (F.when(~target_ok, "target").when(~fn_ok, "weight")
              .when(~top_ok, "top_n").when(~coll_ok, "collection"))
    return requests.select(
        "request_id", target.alias("target"), weight.cast("int").alias("weight"),
        top_n.cast("int").alias("top_n"), "collection",
        (target_ok & fn_ok & top_ok & coll_ok).alias("valid"), reason.alias("reason"))


def _pair_distances(pairs: DataFrame, keep: Sequence[str] = ("scope", "target")) -> DataFrame:
    """Exact distances for rows holding a token array ``_a`` and a ``target`` (may be NULL)."""
    h = F.when(F.col("target").isNull(), F.array().cast("array<int>")).otherwise(
        target_index_array(F.col("_a"), F.col("target")))
    base = pairs.select(*keep, "_a", h.alias("_h"))
    return explode_gaps(base, list(keep))


def _weighted_sums(dist: DataFrame, group: Sequence[str]) -> DataFrame:
    d = F.col("distance")
    return dist.groupBy(*group).agg(
        F.sum(guarded(presence, d)).alias("s0"),
        F.sum(guarded(inverse, d)).alias("s1"),
        F.sum(guarded(square_root, d)).alias("s2"),
        F.count(F.lit(1)).alias("occurrences"))


def _presence_sums(rows: DataFrame) -> DataFrame:
    """Weight sums when only presence is asked for: no positions are needed.

    ``rows`` have a token array ``_a`` and the targets ``held`` in it.  Words
    are counted per set of held targets first, so each token is read once,
    however many targets stand beside it.
    """
    sets = explode_nonempty(rows, ["scope", "held"], F.col("_a"), ["word"]).groupBy("scope", "held", "word").agg(
        F.count("*").alias("_n"))
    every = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("held")))
    counts = sets.select("scope", "word", "_n", every.alias("target")).where(
        F.col("target").isNull() | (F.col("word") != F.col("target")))
    weight = F.when(F.col("target").isNull(), F.lit(0.0)).otherwise(F.col("_n").cast("double"))
    return counts.groupBy("target", "scope", "word").agg(
        F.sum(weight).alias("s0"), F.lit(None).cast("double").alias("s1"),
        F.lit(None).cast("double").alias("s2"), F.sum("_n").alias("occurrences"))


def corpus_target_stats(docs: DataFrame, targets: list[str], scope_col: str | None,
                        text_col: str = "text", presence_only: bool = False) -> DataFrame:
    """One pass: per (``target``, ``scope``, ``word``) the three weight sums and a count.

    Each document yields one NULL-target pass over all its tokens (whose
    counts are the occurrences of every word) and one pass per requested
    target it holds.  The target list is a literal set with a hashed lookup,
    so finding the targets of a document costs one probe per distinct word.
    With ``presence_only`` no positions are computed and only ``s0`` is set.
    """
    scope = F.col(scope_col) if scope_col else F.lit(ALL_SCOPE)
    base = spread(docs.select(scope.alias("scope"), F.col(text_col).alias("_text"))).select(
        "scope", token_array("_text").alias("_a"))
    held = F.filter(F.array_distinct("_a"), lambda w: w.isin(*targets))
    if presence_only:
        return _presence_sums(base.select("scope", "_a", F.array_sort(held).alias("held")))
    passes = F.concat(F.array(F.lit(None).cast("string")), held)
    rows = base.select("scope", "_a", F.explode(passes).alias("target"))
    return _weighted_sums(_pair_distances(rows), ["target", "scope", "word"])


def joined_target_stats(docs: DataFrame, tset: DataFrame, scope_col: str | None,
                        text_col: str = "text", key_cols: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`corpus_target_stats` for target sets too large to inline, by joins.

    Documents holding a target are found by joining each document's distinct
    words with the targets; with ``key_cols`` only (key, target) pairs are
    shuffled and joined back to the documents.  Occurrence counts come from a
    separate pass (NULL target rows).
    """
    scope = F.col(scope_col) if scope_col else F.lit(ALL_SCOPE)
    docs_a = docs.select(scope.alias("scope"), *key_cols, token_array(text_col).alias("_a"))
    if key_cols:
        words = explode_nonempty(docs_a, key_cols, F.array_distinct("_a"), ["_w"])
        keys = (words.join(tset, words["_w"] == tset["target"])
                .select(*key_cols, "target").distinct())
        pairs = docs_a.join(keys, list(key_cols)).select("scope", "_a", "target")
    else:
        words = explode_nonempty(docs_a, ["scope", "_a"], F.array_distinct("_a"), ["_w"])
        pairs = words.join(tset, words["_w"] == tset["target"]).select("scope", "_a", "target")
    per_target = _weighted_sums(_pair_distances(pairs), ["target", "scope", "word"])
    occ = explode_nonempty(docs_a, ["scope"], F.col("_a"), ["word"])
    counts = occ.groupBy("scope", "word").agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit(None).cast("string").alias("target"), "scope", "word",
        F.lit(0.0).alias("s0"), F.lit(0.0).alias("s1"), F.lit(0.0).alias("s2"), "occurrences")
    return per_target.unionByName(counts)


def answer_requests(docs: DataFrame, requests: DataFrame, scope_col: str | None = "collection",
                    text_col: str = "text", key_cols: tuple[str, ...] = (),
                    inline_targets: int = INLINE_TARGETS) -> DataFrame:
    """Top words of many requests at once: ``request_id``, ``rank``, ``word``, ``score``.

    ``requests`` holds valid, normalised rows with ``request_id``, ``target``,
    ``weight`` (0, 1 or 2), ``top_n`` and ``scope`` (a value of ``scope_col``,
    or ``*`` for all documents).  The per-word statistics of all requests are
    computed in one pass and written to the checkpoint folder, since both
    the weight sums and the occurrence counts are read from them.  Requests
    that ask the same (target, weight and scope) share one ranking, as long as
    the longest of them needs.
    """
    asked = requests.select("request_id", "target", "weight", "top_n", "scope")
    same = ["target", "weight", "scope"]
    # stored once: the numbers of the questions would differ in a second run
    questions = materialize(asked.groupBy(*same).agg(F.max("top_n").alias("top_n")).withColumn(
        "question", F.monotonically_increasing_id()), "questions")
    reqs = questions.withColumnRenamed("question", "request_id")
    sizes = reqs.agg(F.count_distinct("target").alias("n"), F.max("top_n").alias("widest"),
                     F.max("weight").alias("heaviest")).first()
    n, widest = sizes["n"], sizes["widest"]
    presence_only = sizes["heaviest"] == 0
    tset = reqs.select("target").distinct()
    if n <= inline_targets:
        targets = [r[0] for r in tset.collect()]
        raw = corpus_target_stats(docs, targets, scope_col, text_col, presence_only)
    else:
        raw = joined_target_stats(docs, materialize(tset), scope_col, text_col, key_cols)
    stats = materialize(raw)
    if scope_col:
        overall = stats.groupBy("target", "word").agg(
            *[F.sum(c).alias(c) for c in ("s0", "s1", "s2", "occurrences")])
        stats = stats.unionByName(overall.withColumn("scope", F.lit(ALL_SCOPE)))
    vocab = stats.where(F.col("target").isNull()).select("scope", "word", "occurrences")
    sums = stats.where(F.col("target").isNotNull()).select("target", "scope", "word",
                                                           "s0", "s1", "s2")
    s = (F.when(F.col("weight") == 0, F.col("s0")).when(F.col("weight") == 1, F.col("s1"))
         .otherwise(F.col("s2")))
    joined = reqs.join(sums, ["target", "scope"]).where(F.col("word") != F.col("target"))
    with_a = joined.join(vocab, ["scope", "word"])
    scored = with_a.select("request_id", "word", "top_n",
                           association_score(s, F.col("occurrences")).alias("score"))
    positive = scored.where(F.col("score") > 0)
    if widest is None:
        return positive.select("request_id",
                               F.lit(None).cast("long").alias("rank"), "word", "score").limit(0)
    first_words = _first_words(vocab, int(widest) + 1)
    fillers = (reqs.join(first_words, "scope")
               .where((F.col("_r") <= F.col("top_n") + 1) & (F.col("word") != F.col("target")))
               .join(positive.select("request_id", "word"), ["request_id", "word"], "left_anti")
               .select("request_id", "word", "top_n", F.lit(0.0).alias("score")))
    kept = first_of_groups(positive.unionByName(fillers), ["request_id"], score_order(), F.col("top_n"), int(widest))
    lists = kept.select(F.col("request_id").alias("question"), "rank", "word", "score")
    own = asked.join(questions.drop("top_n"), same).join(lists, "question").where(F.col("rank") <= F.col("top_n"))
    place = F.row_number().over(Window.partitionBy("request_id").orderBy(*score_order()))
    return own.withColumn("rank", place.cast("long")).where(F.col("rank") <= F.col("top_n")).select(
        F.col("request_id").cast("long"), "rank", "word", "score")


def _first_words(vocab: DataFrame, m: int) -> DataFrame:
    """The ``m`` alphabetically first words of each scope, with their place ``_r``.

    A request needs at most ``top_n + 1`` of them (``top_n`` fillers, plus the
    target itself), so each request joins only its own prefix.
    """
    return first_of_groups(vocab.select("scope", "word"), ["scope"], [F.col("word")], F.lit(m), m).withColumnRenamed(
        "rank", "_r")


def batch_associate(requests: DataFrame, posts: DataFrame, text_col: str = "text",
                    key_cols: tuple[str, ...] = ("source_file", "record_no")) -> DataFrame:
    """Answer every valid request over the posts of its collection (all when NULL)."""
    checked = validate_requests(requests).where(F.col("valid"))
    reqs = checked.select("request_id", "target", "weight", "top_n",
                          F.coalesce(F.col("collection"), F.lit(ALL_SCOPE)).alias("scope"))
    return answer_requests(posts, reqs, "collection", text_col, key_cols)


# SQL restatements (DuckDB, tables as views) used to cross-check these plans.
VALIDATED_REQUESTS_SQL = """
WITH v AS (
  SELECT request_id, lower(target) AS t, func_num, top_n AS tn, collection,
         coalesce(regexp_full_match(lower(target), '[A-Za-z0-9_]+'), false) AS ok_t,
         func_num IS NULL OR coalesce(regexp_full_match(func_num, '0*[0-2]'), false) AS ok_w,
         top_n IS NULL OR top_n >= 1 AS ok_n,
         collection IS NULL OR collection IN ('2005', '2006') AS ok_c
  FROM requests)
SELECT request_id, t AS target,
       CASE WHEN func_num IS NULL THEN 0 WHEN ok_w THEN CAST(right(func_num, 1) AS INT) END AS weight,
       CASE WHEN tn IS NULL THEN 100 WHEN ok_n THEN tn END AS top_n,
       collection, ok_t AND ok_w AND ok_n AND ok_c AS valid,
       CASE WHEN NOT ok_t THEN 'target' WHEN NOT ok_w THEN 'weight' WHEN NOT ok_n THEN 'top_n'
            WHEN NOT ok_c THEN 'collection' END AS reason
FROM v"""
BATCH_TOP_WORDS_SQL = f"""
WITH req AS (SELECT * FROM ({VALIDATED_REQUESTS_SQL}) WHERE valid),
{_q.POST_TOKENS},
rt AS (SELECT r.request_id, r.target, r.weight, r.top_n, t.rid, t.pos, t.word
       FROM req r JOIN tok t ON r.collection IS NULL OR r.collection = t.collection),
dist AS (SELECT request_id, target, weight, top_n, word, least(
    pos - max(CASE WHEN word = target THEN pos END) OVER (PARTITION BY request_id, rid ORDER BY pos
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    min(CASE WHEN word = target THEN pos END) OVER (PARTITION BY request_id, rid ORDER BY pos
          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - pos) AS d FROM rt),
agg AS (SELECT request_id, top_n, word,
               sum(CASE WHEN d IS NULL THEN 0.0 WHEN weight = 0 THEN 1.0
                        WHEN weight = 1 THEN 1.0 + 1.0 / d ELSE 1.0 + sqrt(d) END) AS s,
               count(*) AS a
        FROM dist WHERE word <> target GROUP BY request_id, top_n, word),
rk AS (SELECT request_id, top_n, word, {_q.SCORE} AS score,
              row_number() OVER (PARTITION BY request_id ORDER BY {_q.SCORE} DESC, word) AS rank
       FROM agg)
SELECT request_id, rank, word, score FROM rk WHERE rank <= top_n"""
TARGET_FREQUENCY_SQL = f"""
WITH targets AS (SELECT DISTINCT lower(target) AS target FROM requests
                 WHERE regexp_full_match(lower(target), '[A-Za-z0-9_]+')),
{_q.POST_TOKENS},
colls AS (SELECT DISTINCT collection FROM posts),
hits AS (SELECT word AS target, collection, count(DISTINCT rid) AS documents, count(*) AS occurrences
         FROM tok WHERE word IN (SELECT target FROM targets) GROUP BY word, collection)
SELECT t.target, c.collection, coalesce(h.documents, 0) AS documents,
       coalesce(h.occurrences, 0) AS occurrences
FROM targets t CROSS JOIN colls c LEFT JOIN hits h ON h.target = t.target AND h.collection = c.collection"""


def ranking_drift(requests: DataFrame, posts: DataFrame, stored: DataFrame, n: int = 100,
                  text_col: str = "text") -> DataFrame:
    """Per request with stored scores: words whose place differs between stored and fresh top lists.

    The stored list is the request's ``n`` best stored scores (sign restored,
    repeats once); the fresh list answers the same request over the corpus
    now.  Both are cut at the request's own ``top_n``, and requests that are not
    valid are left out.  One row per word in either list whose rank or presence differs,
    with both ranks and scores (NULL where a list lacks the word).
    """
    from proxlex.plans.stages import rank_interim_scores

    asked = validate_requests(requests).where("valid").select("request_id", "top_n")
    old = rank_interim_scores(stored, n).join(asked, "request_id").where("rank <= top_n").select(
        "request_id", "word", F.col("rank").alias("stored_rank"),
        F.col("score").alias("stored_score"))
    ids = old.select("request_id").distinct()
    asked = requests.join(ids, "request_id", "left_semi")
    fresh = batch_associate(asked, posts, text_col).where(F.col("rank") <= n).select(
        "request_id", "word", F.col("rank").alias("fresh_rank"),
        F.col("score").alias("fresh_score"))
    both = old.join(fresh, ["request_id", "word"], "full")
    moved = ~F.col("stored_rank").eqNullSafe(F.col("fresh_rank"))
    return both.where(moved).select("request_id", "word", "stored_rank", "fresh_rank",
                                    "stored_score", "fresh_score")
