"""Running texts of any size as numbered segments.

A text delivered in pieces is never put together.  Every piece becomes a
segment, and a token that crosses from one piece into the next moves to the
later one, so the tokens of all segments in order are those of the whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxlex.functions.text import DOCUMENT_MARKER, TOKEN_PATTERN, latin1_text
from proxlex.operators.partitioning import materialize
from proxlex.sources.import_tree import LINE_BREAK

LEADING_TOKEN = f"^(?:{TOKEN_PATTERN})?"


def _without_markers(data: DataFrame) -> DataFrame:
    """``path``, ``piece_no``, ``text`` of every piece, marker lines blanked.

    A line that crosses pieces is judged by the beginnings of its parts, as
    many characters of each as a marker has.
    """
    parts = F.split(latin1_text(F.col("data")), LINE_BREAK, -1)
    begin = lambda part: F.substring(part, 1, len(DOCUMENT_MARKER))
    ends = data.select("path", "piece_no", parts.alias("_p")).select(
        "path", "piece_no", (F.size("_p") - 1).alias("breaks"), begin(F.element_at("_p", 1)).alias("first"),
        begin(F.element_at("_p", -1)).alias("last"))
    before = Window.partitionBy("path").orderBy("piece_no").rowsBetween(Window.unboundedPreceding, -1)
    ends = materialize(ends.withColumn("line", F.coalesce(F.sum("breaks").over(before), F.lit(0))), "segments")
    sides = ends.select("path", "piece_no", "line", F.col("first").alias("begin")).union(
        ends.where("breaks > 0").select("path", "piece_no", F.col("line") + F.col("breaks"), "last"))
    whole = F.array_join(F.array_sort(F.collect_list(F.struct("piece_no", "begin")))["begin"], "")
    markers = sides.groupBy("path", "line").agg(whole.alias("begin")).where(
        F.col("begin").startswith(DOCUMENT_MARKER)).select("path", "line", F.lit(True).alias("marker"))
    flags = (ends.join(markers.withColumnRenamed("marker", "drop_first"), ["path", "line"], "left")
             .withColumn("line", F.col("line") + F.col("breaks"))
             .join(markers.withColumnRenamed("marker", "drop_last"), ["path", "line"], "left")
             .select("path", "piece_no", "drop_first", "drop_last"))
    kept = lambda part, drop: F.when(F.col(drop), " ").otherwise(part)
    inner = F.filter(F.slice("_p", 2, F.size("_p") - 2), lambda line: ~line.startswith(DOCUMENT_MARKER))
    text = F.when(F.size("_p") == 1, kept(F.element_at("_p", 1), "drop_first")).otherwise(F.array_join(F.concat(
        F.array(kept(F.element_at("_p", 1), "drop_first")), inner,
        F.array(kept(F.element_at("_p", -1), "drop_last"))), "\n"))
    return (data.join(flags, ["path", "piece_no"])
            .select("path", "piece_no", parts.alias("_p"), "drop_first", "drop_last")
            .select("path", "piece_no", text.alias("text")))


def text_segments(data: DataFrame) -> DataFrame:
    """``path``, ``segment_no`` and ``text`` of texts in pieces (``path``, ``piece_no``, ``data``).

    Lines that start with the document marker are left out.  Other characters
    than tokens may differ from the text; segments are about as long as
    pieces.  Only a single token longer than that is held as one value.
    """
    head = F.regexp_extract("text", LEADING_TOKEN, 0)
    tail = F.reverse(F.regexp_extract(F.reverse("text"), LEADING_TOKEN, 0))
    so_far = Window.partitionBy("path").orderBy("piece_no").rowsBetween(Window.unboundedPreceding, 0)
    pieces = materialize(_without_markers(data).withColumns({"head": head, "tail": tail}).withColumn(
        "cut", F.col("head") != F.col("text")), "segments")
    # a crossing token ends in the first later piece that is more than a part of it
    order = pieces.select("path", "piece_no", "cut", "head", "tail").withColumn(
        "number", F.sum(F.col("cut").cast("long")).over(so_far))
    runs = order.select("path", "piece_no", F.explode(F.when(F.col("cut"), F.array(
        F.struct((F.col("number") - 1).alias("segment_no"), F.col("head").alias("run")),
        F.struct(F.col("number").alias("segment_no"), F.col("tail").alias("run")))).otherwise(
        F.array(F.struct(F.col("number").alias("segment_no"), F.col("head").alias("run"))))).alias("r"))
    tokens = runs.groupBy("path", "r.segment_no").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("piece_no", "r.run")))["run"], "").alias("run"))
    rest = F.substr("text", F.length("head") + 1, F.length("text") - F.length("head") - F.length("tail"))
    inner = pieces.where("cut").join(order.select("path", "piece_no", "number"), ["path", "piece_no"]).select(
        "path", (F.col("number") - 1).alias("segment_no"), rest.alias("rest"))
    return tokens.join(inner, ["path", "segment_no"], "left").select(
        "path", "segment_no", F.concat("run", F.coalesce("rest", F.lit(""))).alias("text"))
