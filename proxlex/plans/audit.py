"""Profiles and checks of the imported corpus.

Every report here is an aggregate with a partial step in each task, so a
content id or file holding a large share of the rows is collapsed before
it is shuffled.  Texts are compared through their hashes, never shuffled
whole, wherever only equality matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxlex.functions.text import content_id, normalize_target
from proxlex.operators.partitioning import materialize
from proxlex.plans import sqlparts as _q
from proxlex.operators.stats import vocabulary
from proxlex.operators.tokens import explode_nonempty, token_array

ROW_ID = ("source_file", "record_no", "doc_id")
# Largest target set probed as a literal set; larger sets take a join.
BROADCAST_TARGETS = 10_000


def corpus_profile(posts: DataFrame, group: str = "collection") -> DataFrame:
    """Per collection: rows, distinct ids, empty and non-ASCII texts, tokens, vocabulary, bytes."""
    rows = posts.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("doc_id").alias("distinct_doc_ids"),
        F.count_if(F.col("text") == "").alias("empty_texts"),
        F.count_if(F.col("text").rlike(r"[^\x{00}-\x{7F}]")).alias("non_ascii_texts"),
        F.sum(F.octet_length("text")).cast("long").alias("bytes"))
    words = (explode_nonempty(posts, [group], token_array("text"), ["word"])
             .groupBy(group, "word").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(group).agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")))
    out = rows.join(words, group, "left")
    return out.select(group, "rows", "distinct_doc_ids", "empty_texts", "non_ascii_texts",
                      F.coalesce("tokens", F.lit(0)).alias("tokens"),
                      F.coalesce("distinct_words", F.lit(0)).alias("distinct_words"),
                      "bytes")


def vocabulary_counts(posts: DataFrame) -> DataFrame:
    """Per word: all occurrences and the number of rows holding it."""
    return vocabulary(posts)


def documents_with_target(posts: DataFrame, target: str) -> DataFrame:
    """Rows holding the target: id columns, ``target_count`` and ``tokens``."""
    t = normalize_target(target)
    base = posts.select(*ROW_ID, token_array("text").alias("_a"))
    holding = base.where(F.array_contains("_a", t))
    count = F.size(F.filter("_a", lambda w: w == t))
    return holding.select(*ROW_ID, count.cast("long").alias("target_count"),
                          F.size("_a").cast("long").alias("tokens"))


def duplicate_content_report(posts: DataFrame) -> DataFrame:
    """Content ids on more than one row, with the files, texts and collections they span."""
    per_id = posts.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(F.sha2("text", 256)).alias("texts"),
        F.count_distinct("collection").alias("collections"))
    return per_id.where(F.col("rows") > 1)


def collection_overlap(posts: DataFrame, left: str = "2005", right: str = "2006") -> DataFrame:
    """Content ids with rows in both collections, with their row counts in each."""
    per_id = posts.where(F.col("collection").isin(left, right)).groupBy("doc_id").agg(
        F.count_if(F.col("collection") == left).alias(f"rows_{left}"),
        F.count_if(F.col("collection") == right).alias(f"rows_{right}"))
    return per_id.where((F.col(f"rows_{left}") > 0) & (F.col(f"rows_{right}") > 0))


def content_id_audit(posts: DataFrame) -> DataFrame:
    """One row per distinct (doc_id, text): the recomputed id, row count and whether they match.

    Grouping on the recomputed id stands in for grouping on the text, so
    texts are hashed where they are read and never shuffled.
    """
    ids = posts.select("doc_id", content_id("text").alias("computed_id"))
    per_pair = ids.groupBy("doc_id", "computed_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_pair.withColumn("matches", F.col("doc_id") == F.col("computed_id"))


def posted_at_status(posts: DataFrame) -> DataFrame:
    """All rows with ``reason``: 'missing', 'out_of_range' or NULL (accepted).

    A posting time is in range when it falls in the calendar year (UTC) named
    by the row's collection.
    """
    year = F.col("collection").try_cast("int")
    start = F.make_timestamp(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    end = F.make_timestamp(year + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    ts = F.col("posted_at")
    in_range = (ts >= start) & (ts < end)
    reason = (F.when(ts.isNull(), "missing")
              .when(~F.coalesce(in_range, F.lit(False)), "out_of_range"))
    return posts.withColumn("reason", reason)


def posted_at_quarantine(posts: DataFrame) -> DataFrame:
    """Rows set aside for a missing or out-of-year posting time, with the reason."""
    status = posted_at_status(posts)
    return status.where(F.col("reason").isNotNull()).select(
        "source_file", "record_no", "doc_id", "posted_at", "reason")


def write_quarantine(posts: DataFrame, accepted_path: str, quarantined_path: str,
                     mode: str = "errorifexists") -> None:
    """Write accepted rows and quarantined rows (with reasons) to separate tables."""
    status = posted_at_status(posts)
    status.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(accepted_path)
    status.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantined_path)


def corpus_dedup(posts: DataFrame) -> DataFrame:
    """Distinct rows of the corpus: rows equal in every column appear once."""
    return posts.select("doc_id", "text", "collection", "source_file", "record_no",
                        "posted_at", "newsgroup").distinct()


def target_frequency(posts: DataFrame, targets: DataFrame, group: str = "collection") -> DataFrame:
    """Per requested target and collection: rows holding it and its occurrences, zeros included.

    Each row contributes its distinct words with counts (sorted tokens, as in
    the vocabulary).  The target set is written to the checkpoint folder
    first, which keeps the optimizer from copying its validity checks onto
    every token, and its size is checked: a small set is probed as a hashed
    literal set and spelled out per collection for the zero rows; a large one
    is joined, and the grid is then the product of the two one-row-per-value
    tables of targets and collections.
    """
    s = F.array_sort(token_array("text"))
    base = posts.select(group, s.alias("_s"))
    occ = explode_nonempty(base, [group, "_s"], F.col("_s"), ["_i", "word"])
    first = (F.col("_i") == 0) | (F.get(F.col("_s"), F.col("_i") - 1) != F.col("word"))
    occ = occ.select(group, "word", first.alias("_first"))
    tset = materialize(targets.select("target").distinct())
    groups = posts.select(group).distinct()
    if tset.count() <= BROADCAST_TARGETS:
        names = [r[0] for r in tset.collect()]
        matched = occ.where(F.col("word").isin(*names)).withColumnRenamed("word", "target")
        listed = F.array(*[F.lit(x) for x in names]) if names else F.array().cast("array<string>")
        grid = groups.select(group, F.explode(listed).alias("target"))
    else:
        matched = occ.join(tset, occ["word"] == tset["target"]).drop("word")
        grid = tset.crossJoin(F.broadcast(groups))
    hits = matched.groupBy(group, "target").agg(
        F.count_if("_first").alias("documents"), F.count(F.lit(1)).alias("occurrences"))
    out = grid.join(hits, ["target", group], "left")
    return out.select("target", group,
                      F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
                      F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"))


# SQL restatements (DuckDB, tables as views) used to cross-check these reports.
CORPUS_PROFILE_SQL = f"""
WITH {_q.POST_TOKENS},
per_row AS (SELECT collection, count(*) AS rows, count(DISTINCT doc_id) AS distinct_doc_ids,
                   count(*) FILTER (WHERE text = '') AS empty_texts,
                   count(*) FILTER (WHERE regexp_matches(text, '[^\\x00-\\x7F]')) AS non_ascii_texts,
                   sum(len(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS tokens,
                   sum(octet_length(encode(text))) AS bytes
            FROM posts GROUP BY collection),
vocab AS (SELECT collection, count(DISTINCT word) AS distinct_words FROM tok GROUP BY collection)
SELECT p.collection, rows, distinct_doc_ids, empty_texts, non_ascii_texts, tokens,
       coalesce(distinct_words, 0) AS distinct_words, bytes
FROM per_row p LEFT JOIN vocab v USING (collection)"""
DOCUMENTS_WITH_TARGET_SQL = """
SELECT source_file, record_no, doc_id,
       len(list_filter(t, lambda x: x = 'capital')) AS target_count, len(t) AS tokens
FROM (SELECT source_file, record_no, doc_id,
             list_transform(regexp_extract_all(text, '[A-Za-z0-9_]+'), lambda x: lower(x)) AS t
      FROM posts)
WHERE list_contains(t, 'capital')"""
DUPLICATE_CONTENT_SQL = """
SELECT doc_id, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT text) AS texts, count(DISTINCT collection) AS collections
FROM posts GROUP BY doc_id HAVING count(*) > 1"""
COLLECTION_OVERLAP_SQL = """
SELECT doc_id, count(*) FILTER (WHERE collection = '2005') AS rows_2005,
       count(*) FILTER (WHERE collection = '2006') AS rows_2006
FROM posts GROUP BY doc_id
HAVING count(*) FILTER (WHERE collection = '2005') > 0
   AND count(*) FILTER (WHERE collection = '2006') > 0"""
CONTENT_ID_AUDIT_SQL = """
SELECT doc_id, 'post_' || md5(text) AS computed_id, count(*) AS rows,
       doc_id = 'post_' || md5(text) AS matches
FROM posts GROUP BY doc_id, text"""
POSTED_AT_QUARANTINE_SQL = """
SELECT source_file, record_no, doc_id, posted_at AT TIME ZONE 'UTC' AS posted_at,
       CASE WHEN posted_at IS NULL THEN 'missing' ELSE 'out_of_range' END AS reason
FROM posts
WHERE posted_at IS NULL
   OR NOT coalesce(posted_at AT TIME ZONE 'UTC' >= make_timestamp(TRY_CAST(collection AS INT), 1, 1, 0, 0, 0)
          AND posted_at AT TIME ZONE 'UTC' < make_timestamp(TRY_CAST(collection AS INT) + 1, 1, 1, 0, 0, 0), false)"""
CORPUS_DEDUP_SQL = """
SELECT DISTINCT doc_id, text, collection, source_file, record_no,
       posted_at AT TIME ZONE 'UTC' AS posted_at, newsgroup FROM posts"""
