"""Streaming forms of the association and counting jobs.

The per-document work (tokens, presence of the target) is the same
row-local expression as in batch; Structured Streaming keeps the per-word
sums in its state store.  Rows count however late they arrive: no watermark
drops them, so the state holds one entry per word (per day for the windowed
form).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxlex.functions.text import normalize_target
from proxlex.operators.stats import presence_occurrences
from proxlex.operators.tokens import explode_nonempty, token_array
from proxlex.plans.corpus import import_documents


def streaming_word_stats(posts: DataFrame, target: str, text_col: str = "text") -> DataFrame:
    """Running presence ``weight_sum`` and ``occurrences`` per word of a posts stream."""
    occ = presence_occurrences(posts, normalize_target(target), text_col)
    return occ.groupBy("word").agg(F.sum("weight").alias("weight_sum"),
                                   F.count(F.lit(1)).alias("occurrences"))


def streaming_daily_word_stats(posts: DataFrame, target: str, time_col: str = "posted_at",
                               text_col: str = "text") -> DataFrame:
    """Running presence sums per UTC day of ``time_col`` and word; NULL times are left out."""
    dated = posts.where(F.col(time_col).isNotNull())
    occ = presence_occurrences(dated, normalize_target(target), text_col, keep=[time_col])
    return occ.groupBy(F.window(time_col, "1 day").alias("_w"), "word").agg(
        F.sum("weight").alias("weight_sum"), F.count(F.lit(1)).alias("occurrences")
    ).select(F.col("_w.start").alias("day"), "word", "weight_sum", "occurrences")


def streaming_vocabulary(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Running occurrences per word of a posts stream."""
    occ = explode_nonempty(posts, [], token_array(text_col), ["word"])
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def streaming_shard_merge(shards: DataFrame) -> DataFrame:
    """Running merged statistics of a shard stream; a redelivered row counts once."""
    once = shards.dropDuplicates(["shard_id", "request_id", "word", "weight_sum", "occurrences"])
    return once.groupBy("request_id", "word").agg(
        F.sum("weight_sum").alias("weight_sum"),
        F.sum("occurrences").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("shards"))


def import_batch(files: DataFrame) -> DataFrame:
    """Documents of one micro-batch of arriving files (whole files per batch)."""
    return import_documents(files)


def stream_import_tree(spark, root: str, checkpoint: str, corpus_sink: str,
                       files_per_batch: int = 100) -> None:
    """Import the files that have arrived under ``root`` since the last run, then stop.

    Files are listed by Spark's ``binaryFile`` stream source (recursively);
    each micro-batch's documents are written under ``corpus_sink`` by batch
    id, and the checkpoint remembers which files were processed, so a rerun
    imports only new files and a replayed batch overwrites its own output.
    """
    from pyspark.sql import functions as F

    from proxlex.streaming.runner import run_append

    prefix = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    schema = ("path string, modificationTime timestamp, length long, content binary")
    listing = (spark.readStream.format("binaryFile").schema(schema)
               .option("recursiveFileLookup", "true")
               .option("maxFilesPerTrigger", files_per_batch)
               .load(root))
    start = F.instr(F.col("path"), F.lit(prefix)) + F.lit(len(prefix))
    files = listing.select(F.substr(F.col("path"), start).alias("path"),
                           F.col("modificationTime").alias("modified"),
                           F.col("length").alias("size"), "content")
    run_append(files, import_batch, checkpoint, corpus_sink)
