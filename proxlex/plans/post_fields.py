"""Posts with their header fields, and without the lines they quote from others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxlex.plans.corpus import TAIL_MIN_BYTES, number_documents
from proxlex.sources.import_tree import read_lines

HEADER = r"^[A-Za-z-]+:"
QUOTE = ">"
DAY = r"^(\d{1,2} [A-Z][a-z]{2} \d{4})(?!\d)"


def _field(name: str) -> Column:
    """The trimmed value of the first header called ``name``, NULL without one."""
    own = F.filter("header", lambda line: F.lower(F.substring_index(line, ":", 1)) == name.lower())
    return F.regexp_replace(F.get(own, F.lit(0)), r"^[^:]*:\s*|\s+$", "")


def posts_with_fields(files: DataFrame) -> DataFrame:
    """Every post of the selected files with ``sender``, ``subject``, ``posted_on``, ``own_text`` and ``quoted_lines``.

    The header is the lines at the start of a post that begin with a name and
    a colon.  ``posted_on`` is the day that the date field starts with, NULL
    if it starts with anything else or names no real day.  ``own_text`` has
    the other lines, each followed by a space, but for those that begin with
    ``>``; ``quoted_lines`` counts these.
    """
    numbered = number_documents(read_lines(files))
    posts = numbered.groupBy("path", "doc_no").agg(
        F.array_sort(F.collect_list(F.when(~F.col("is_marker"), F.struct("line_no", "line"))))["line"].alias("lines"),
        F.bool_or("is_marker").alias("closed"))
    size = F.aggregate("lines", F.lit(0), lambda total, line: total + F.octet_length(line) + 1)
    kept = posts.where(F.col("closed") | (size > TAIL_MIN_BYTES))
    after = F.array_position(F.transform("lines", lambda line: line.rlike(HEADER)), False).cast("int")
    placed = kept.withColumn("length", F.when(after > 0, after - 1).otherwise(F.size("lines")))
    parts = placed.select("path", "doc_no", F.slice("lines", F.lit(1), F.col("length")).alias("header"),
                          F.slice("lines", F.col("length") + 1, F.size("lines")).alias("body"))
    own = F.filter("body", lambda line: ~line.startswith(QUOTE))
    return parts.select(
        "path", "doc_no", _field("From").alias("sender"), _field("Subject").alias("subject"),
        F.try_to_date(F.nullif(F.regexp_extract(_field("Date"), DAY, 1), F.lit("")), "d MMM yyyy").alias("posted_on"),
        F.array_join(F.transform(own, lambda line: F.concat(line, F.lit(" "))), "").alias("own_text"),
        (F.size("body") - F.size(own)).cast("long").alias("quoted_lines"))
