"""The raw import tree: file listing, selection, decompression and lines.

A tree is a DataFrame with one row per file, ``path``, ``modified``, ``size``
and ``content`` (bytes as stored), which is what Spark's ``binaryFile``
source yields.  Lines are cut inside the JVM: the bytes are decoded one
character per byte, split at LF, CRLF or lone CR, and exploded with their
line numbers.  Only bzip2 decompression runs in Python, as a vectorised UDF,
because Spark has no built-in for decompressing a binary column.
"""

from __future__ import annotations

import bz2
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from proxlex.operators.tokens import explode_nonempty
from proxlex.functions.text import (
    DOCUMENT_MARKER,
    base_name,
    count_high_chars,
    is_compressed_name,
    is_selected_name,
    latin1_text,
    replace_high_chars,
)

LINE_BREAK = r"\r\n|\r|\n"

# The decompression UDF ships its code with each task, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_import_tree(spark: SparkSession, root: str) -> DataFrame:
    """List a folder tree of raw files as ``path`` (relative), ``modified``, ``size``, ``content``.

    Every file is listed, whatever its name; selection is a separate step.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "true")
               .load(root))
    # Listed paths carry a scheme ('file:/...', 's3a://...'); keep what follows the root.
    root_part = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    start = F.instr(F.col("path"), F.lit(root_part)) + F.lit(len(root_part))
    rel = F.substr(F.col("path"), start)
    return listing.select(rel.alias("path"), F.col("modificationTime").alias("modified"),
                          F.col("length").alias("size"), "content")


def with_file_flags(files: DataFrame) -> DataFrame:
    """Add ``name``, ``selected`` (taken by the importer) and ``compressed`` (bzip2)."""
    name = base_name("path")
    return (files.withColumn("name", name)
            .withColumn("selected", is_selected_name(F.col("name")))
            .withColumn("compressed", is_compressed_name(F.col("name"))))


def selected_files(files: DataFrame) -> DataFrame:
    """Files the importer takes: names ending '.bz2' or containing '.txt'."""
    return with_file_flags(files).where(F.col("selected"))


@F.pandas_udf(BinaryType())
def _bunzip2(content: pd.Series) -> pd.Series:
    def one(raw):
        if raw is None:
            return None
        try:
            return bz2.decompress(raw)
        except (OSError, ValueError, EOFError):
            return None
    return content.map(one)


def bunzip2(content: Column) -> Column:
    """bzip2-decompressed bytes (all streams), NULL when the bytes are not valid bzip2."""
    return _bunzip2(content)


def file_bytes(files: DataFrame) -> DataFrame:
    """Flagged files with ``data``: decompressed bytes for bzip2 names, stored bytes otherwise."""
    flagged = with_file_flags(files) if "compressed" not in files.columns else files
    # Only compressed files' bytes are handed to Python; the others pass NULL.
    unpacked = bunzip2(F.when(F.col("compressed"), F.col("content")))
    data = F.when(F.col("compressed"), unpacked).otherwise(F.col("content"))
    return flagged.withColumn("data", data)


def split_lines(text: Column) -> Column:
    """Lines of a string, breaking at LF, CRLF or lone CR.

    A last line without a terminator counts; nothing follows a final
    terminator; empty text has no lines.
    """
    parts = F.split(text, LINE_BREAK, -1)
    ends_broken = text.endswith("\n") | text.endswith("\r")
    return (F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
            .when(ends_broken, F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def raw_lines(files: DataFrame, only_selected: bool = True) -> DataFrame:
    """One row per line: ``path``, ``line_no`` (from 0), ``raw`` (one char per byte).

    ``raw`` keeps each byte as a character U+0000 to U+00FF, so byte counts
    and marker tests stay exact before cleaning.
    """
    flagged = with_file_flags(files)
    if only_selected:
        flagged = flagged.where(F.col("selected"))
    data = file_bytes(flagged.select("path", "compressed", "content"))
    text = data.select("path", latin1_text(F.col("data")).alias("_s"))
    exploded = explode_nonempty(text, ["path"], split_lines(F.col("_s")), ["line_no", "raw"])
    return exploded.withColumn("line_no", F.col("line_no").cast("long"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``line`` (high bytes as U+FFFD), ``is_marker``, ``high_bytes`` and ``text_bytes``.

    ``text_bytes`` is the UTF-8 length of the cleaned line plus the one space
    the importer appends: each high byte becomes three bytes.
    """
    raw = F.col("raw")
    high = count_high_chars(raw)
    return lines.select(
        *[c for c in lines.columns if c != "raw"],
        replace_high_chars(raw).alias("line"),
        raw.startswith(DOCUMENT_MARKER).alias("is_marker"),
        high.cast("long").alias("high_bytes"),
        (F.length(raw) + F.lit(2) * high + F.lit(1)).cast("long").alias("text_bytes"))


def read_lines(files: DataFrame) -> DataFrame:
    """Cleaned lines of the selected files: ``path``, ``line_no``, ``line``, ``is_marker``."""
    return clean_lines(raw_lines(files)).select("path", "line_no", "line", "is_marker")


# SQL restatements (DuckDB, tables as views) used to cross-check file selection.
FILE_SELECTION_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name,
       regexp_extract(path, '([^/]*)$', 1) LIKE '%.bz2'
         OR contains(regexp_extract(path, '([^/]*)$', 1), '.txt') AS selected,
       regexp_extract(path, '([^/]*)$', 1) LIKE '%.bz2' AS compressed
FROM raw_files"""
NAME_COLLISIONS_SQL = f"""
SELECT name, count(*) AS files, sum(size) AS bytes
FROM (SELECT regexp_extract(path, '([^/]*)$', 1) AS name, size FROM raw_files)
WHERE name LIKE '%.bz2' OR contains(name, '.txt')
GROUP BY name HAVING count(*) >= 2"""
