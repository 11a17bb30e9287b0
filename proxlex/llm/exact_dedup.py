"""Exact deduplication by deterministic block naming.

Texts are compared without white space.  Each is cut into blocks of fixed
size, equal blocks get one integer name, and names of neighbours are paired
and named again until every text has a single name.  Names are given to
grouped contents, never to hashes, so two texts share one only if they are
equal.  A SHA-256 digest carries the name of a block back to its places; two
different blocks with one digest would stop the job rather than be merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxlex.operators.partitioning import materialize

BLOCK_CHARS = 8192


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _blocks(normal: Column, size: int) -> Column:
    return F.when(normal == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(normal, F.lit(f"(?s).{{1,{size}}}"), 0))


def _digest(block: Column) -> Column:
    return F.unhex(F.sha2(block.cast("binary"), 256))


def name_texts(docs: DataFrame, key: str = "doc_id", text: str = "text",
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document row: its ``key``, text length and digests, and the name of its text.

    ``name`` is equal for two rows exactly when their texts are equal without
    white space.  ``row`` numbers the rows, so repeated keys stay apart.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    normal = source.select("key", "text", without_spaces(F.col("text")).alias("normal"))
    rows = materialize(normal.select(
        F.monotonically_increasing_id().alias("row"), "key",
        F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.xxhash64("text").alias("raw_hash"),
        F.sha2(F.col("normal").cast("binary"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("normal"), block_chars), _digest).alias("blocks")), "exact")

    # contents are grouped as they are; one task sends each distinct block once
    contents = (normal.select(F.explode(_blocks(F.col("normal"), block_chars)).alias("block"))
                .groupBy("block").agg(F.lit(1).alias("one")))
    named = materialize(contents.select(_digest(F.col("block")).alias("digest"),
                                        F.monotonically_increasing_id().alias("name")), "exact")
    names = named.groupBy("digest").agg(F.min("name").alias("name"), F.count("*").alias("n")).select(
        "digest", F.when(F.col("n") == 1, F.col("name")).otherwise(
            F.raise_error(F.lit("two different blocks have one SHA-256 digest"))
            .cast("long")).alias("name"))
    places = rows.select("row", F.size("blocks").alias("count"), F.posexplode("blocks")
                         .alias("at", "digest"))
    places = places.join(names, "digest").select("row", "count", "at", "name")

    longest = rows.agg(F.max(F.size("blocks"))).first()[0] or 1
    levels, level, width = [], 0, 1
    while True:
        done = places.where(F.col("count") <= width)
        levels.append(done.select("row", F.lit(level).alias("level"), "name"))
        if width >= longest:
            break
        pairs = materialize(
            places.where(F.col("count") > width)
            .groupBy("row", "count", F.shiftright("at", 1).alias("at"))
            .agg(F.min_by("name", "at").alias("left"),
                 F.when(F.count("*") == 2, F.max_by("name", "at")).otherwise(-1).alias("right")),
            "exact")
        pair_names = materialize(pairs.select("left", "right").distinct().withColumn(
            "name", F.monotonically_increasing_id()), "exact")
        places = pairs.join(pair_names, ["left", "right"]).select("row", "count", "at", "name")
        level, width = level + 1, width * 2
    named_rows = reduce(DataFrame.unionAll, levels)
    return rows.drop("blocks").join(named_rows, "row")


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document row, with the row of its group that stays.

    Of equal texts the one with the most characters (white space included)
    stays, then the smallest key; of rows that repeat in full, one stays.
    NULL, empty and blank texts are equal to each other.
    """
    rows = materialize(name_texts(docs, key, text, block_chars), "exact")
    best = rows.groupBy("level", "name").agg(
        F.min(F.struct((-F.col("chars")).alias("c"), "key", "row")).alias("best"),
        F.count("*").alias("group_size"))
    return rows.join(best, ["level", "name"]).select(
        F.col("key").alias(key), F.col("best.key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "raw_hash")


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with their columns as they were."""
    kept = duplicate_groups(docs, key, text).where("kept").select(
        F.col(key).alias("_kept_key"), F.col("raw_hash").alias("_kept_hash"))
    ids = [F.col("_key"), F.col("_hash")]
    own = docs.select(F.struct(*docs.columns).alias("_row"), F.col(key).alias("_key"),
                      F.xxhash64(text).alias("_hash"))
    stays = own.join(kept, ids[0].eqNullSafe(F.col("_kept_key"))
                     & (ids[1] == F.col("_kept_hash")), "left_semi")
    return stays.dropDuplicates(["_key", "_hash"]).select("_row.*")


def duplicates_of_tables(spark, tables: str) -> DataFrame:
    """The group of equal texts of every document of ``tables``."""
    return duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet")).drop("raw_hash")
