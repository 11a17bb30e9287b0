"""Turning a raw import tree into a corpus of documents, with import statistics.

A line starting with the document marker closes the current document (which
may be empty) and is dropped; every other line adds itself plus one space.
Text after a file's last marker is a document only when it is longer than
5 bytes.  Document numbers are running counts of markers per file.  They are
computed in two levels so that one huge file is never one task: marker
counts per block of lines are summed per file over the small block table,
then each block adds its own running count with a window bounded by the
block size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxlex.functions.text import content_id
from proxlex.operators.partitioning import materialize
from proxlex.sources.archives import lines_of_pieces, read_pieces
from proxlex.sources.import_tree import clean_lines, raw_lines, selected_files
from proxlex.sources.raw_folder import read_folder
from proxlex.sources.seqfile import read_corpus_seq_per_file, write_corpus_seq_per_file
from proxlex.sources.sinks import refuse_existing

BLOCK_LINES = 1 << 16
TAIL_MIN_BYTES = 5


def number_documents(lines: DataFrame, block_lines: int = BLOCK_LINES,
                     block: Column | None = None) -> DataFrame:
    """Add ``doc_no``: the number of marker lines before each line in its file.

    ``block`` tells which block of its file a line is in, if not by its number.
    """
    marker = F.col("is_marker").cast("int")
    blocked = lines.withColumn(
        "_block", F.floor(F.col("line_no") / F.lit(block_lines)) if block is None else block)
    per_block = blocked.groupBy("path", "_block").agg(F.sum(marker).alias("_m"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_block.select("path", "_block",
                               F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_off"))
    joined = blocked.join(offsets, ["path", "_block"])
    in_block = Window.partitionBy("path", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    doc_no = F.col("_off") + F.coalesce(F.sum(marker).over(in_block), F.lit(0))
    return joined.withColumn("doc_no", doc_no.cast("long")).drop("_block", "_off")


def assemble_documents(numbered: DataFrame) -> DataFrame:
    """``path``, ``doc_no``, ``text``, ``closed``, ``kept`` from numbered clean lines."""
    body = F.when(~F.col("is_marker"), F.struct("line_no", "line"))
    docs = numbered.groupBy("path", "doc_no").agg(
        F.array_sort(F.collect_list(body)).alias("_parts"),
        F.bool_or("is_marker").alias("closed"))
    parts = F.col("_parts")
    text = F.when(F.size(parts) == 0, F.lit("")).otherwise(
        F.concat(F.array_join(parts.getField("line"), " "), F.lit(" ")))
    out = docs.select("path", "doc_no", text.alias("text"), "closed")
    return out.withColumn("kept", F.col("closed") | (F.octet_length("text") > TAIL_MIN_BYTES))


def split_documents(files: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Candidate documents of the selected files, tails included, flagged ``closed`` and ``kept``."""
    lines = clean_lines(raw_lines(files)).select("path", "line_no", "line", "is_marker")
    return assemble_documents(number_documents(lines, block_lines))


def import_documents(files: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The corpus the importer makes: ``path``, ``doc_no``, ``doc_id``, ``text``.

    Equal texts share ids and are all kept; files with equal names in
    different folders stay apart because documents are keyed by full path.
    """
    docs = split_documents(files, block_lines).where(F.col("kept"))
    return docs.select("path", "doc_no", content_id("text").alias("doc_id"), "text")


def import_archives(pieces: DataFrame, block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """The corpus made from files of any size in ``pieces``, and the state of every file.

    Documents are those of :func:`import_documents`.  Files that lack a piece
    or cannot be unpacked give none; their ``reason`` is in the second table.
    """
    data, state = read_pieces(pieces)
    lines = materialize(clean_lines(lines_of_pieces(data)).select("path", "line_no", "line", "is_marker"),
                        "archive_lines")
    docs = assemble_documents(number_documents(lines, block_lines)).where(F.col("kept"))
    return docs.select("path", "doc_no", content_id("text").alias("doc_id"), "text"), state


def import_folder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The corpus made from a folder of raw files of any size, and a report of its files.

    Documents are those of :func:`import_documents`.  The report has, per
    selected file, its ``path``, ``number``, stored ``size``, the ``reason``
    why it gave nothing, if any, its ``documents`` and the ``bytes`` of their
    texts.  The folder is read once.
    """
    raw, files = read_folder(spark, root)
    lines = clean_lines(raw).select("path", "line_no", "line", "is_marker")
    kept = assemble_documents(number_documents(lines, block=F.col("line_no.part"))).where(F.col("kept"))
    docs = materialize(kept.select("path", "doc_no", content_id("text").alias("doc_id"), "text"), "corpus")
    sums = docs.groupBy("path").agg(F.count("*").alias("documents"), F.sum(F.octet_length("text")).alias("bytes"))
    return docs, files.join(sums, "path", "left").fillna(0, ["documents", "bytes"])


def import_folder_to_seq(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Import a folder of raw files into one SequenceFile of documents per file, and read them back.

    ``out/corpus`` gets the files and ``out/report`` the report of
    :func:`import_folder` as a table.  An ``out`` that exists is refused
    before anything is read.
    """
    refuse_existing(spark, out)
    docs, report = import_folder(spark, root)
    write_corpus_seq_per_file(docs, report, f"{out}/corpus")
    report.write.parquet(f"{out}/report")
    return read_corpus_seq_per_file(spark, f"{out}/corpus")


def import_stats(files: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per selected file: ``records`` imported and text ``bytes`` read (dropped tail included).

    Only byte counts travel: lines are numbered, summed per document, and
    the per-document sums decide which tail is kept.  A selected file with
    no lines reports zeros.
    """
    lines = clean_lines(raw_lines(files)).select("path", "line_no", "is_marker", "text_bytes")
    numbered = number_documents(lines, block_lines)
    per_doc = numbered.groupBy("path", "doc_no").agg(
        F.coalesce(F.sum(F.when(~F.col("is_marker"), F.col("text_bytes"))), F.lit(0))
        .alias("_bytes"),
        F.bool_or("is_marker").alias("_closed"))
    per_file = per_doc.groupBy("path").agg(
        F.count_if(F.col("_closed") | (F.col("_bytes") > TAIL_MIN_BYTES)).alias("records"),
        F.sum("_bytes").alias("bytes"))
    chosen = selected_files(files).select("path")
    return chosen.join(per_file, "path", "left").select(
        "path", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))


def import_totals(files: DataFrame) -> DataFrame:
    """One row: ``files``, ``records``, ``bytes``, ``megabytes``, ``avg_record_bytes``.

    Integer division throughout; the average is NULL when nothing was imported.
    """
    per_file = import_stats(files)
    totals = per_file.agg(F.count(F.lit(1)).alias("files"),
                          F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
                          F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))
    return totals.select(
        "files", "records", "bytes",
        F.expr("bytes div 1048576").cast("long").alias("megabytes"),
        F.when(F.col("records") > 0, F.expr("bytes div records")).cast("long")
        .alias("avg_record_bytes"))


def bzip2_report(files: DataFrame) -> DataFrame:
    """Per '.bz2' file: compressed bytes, decompressed bytes and lines (NULL when not bzip2)."""
    from proxlex.functions.text import latin1_text
    from proxlex.sources.import_tree import file_bytes, split_lines, with_file_flags

    flagged = with_file_flags(files).where(F.col("compressed"))
    data = file_bytes(flagged)
    lines = F.size(split_lines(latin1_text(F.col("data"))))
    return data.select(
        "path", F.octet_length("content").cast("long").alias("compressed_bytes"),
        F.octet_length("data").cast("long").alias("raw_bytes"),
        F.when(F.col("data").isNotNull(), lines).cast("long").alias("lines"))


def marker_anomalies(files: DataFrame) -> DataFrame:
    """Lines holding the marker that are not exactly a marker line, with their kind.

    ``trailing_text``: the line starts with the marker and goes on (it still
    closes a document); ``not_at_start``: the marker sits later in the line,
    which is then ordinary text.
    """
    from proxlex.functions.text import DOCUMENT_MARKER

    lines = clean_lines(raw_lines(files))
    line = F.col("line")
    odd = lines.where(line.contains(DOCUMENT_MARKER) & (line != DOCUMENT_MARKER))
    kind = F.when(line.startswith(DOCUMENT_MARKER), "trailing_text").otherwise("not_at_start")
    return odd.select("path", "line_no", kind.alias("kind"), "line")


def high_byte_report(files: DataFrame) -> DataFrame:
    """Per selected file: lines, lines with bytes above 0x7F, and the number of such bytes."""
    lines = clean_lines(raw_lines(files))
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("high_bytes") > 0).alias("high_lines"),
        F.sum("high_bytes").cast("long").alias("high_bytes"))
    out = selected_files(files).select("path").join(per_file, "path", "left")
    return out.select("path", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("lines", "high_lines", "high_bytes")])


def basename_collisions(files: DataFrame) -> DataFrame:
    """Selected file names shared by two or more paths, with the number of paths and bytes.

    An importer that names its outputs after the file name alone would let
    these overwrite each other; documents here are keyed by full path.
    """
    per_name = selected_files(files).groupBy("name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("long").alias("bytes"))
    return per_name.where(F.col("files") >= 2)


def duplicate_raw_files(files: DataFrame) -> DataFrame:
    """Selected files whose bytes, after decompression, equal another selected file's.

    One row per shared content: its MD5, the number of paths holding it, the
    decompressed size, and the first and last path in name order.  Only
    hashes travel in the shuffle.
    """
    from proxlex.sources.import_tree import file_bytes, selected_files

    data = file_bytes(selected_files(files).select("path", "compressed", "content"))
    hashed = data.where(F.col("data").isNotNull()).select(
        "path", F.md5("data").alias("content_md5"), F.octet_length("data").alias("_n"))
    groups = hashed.groupBy("content_md5").agg(
        F.count(F.lit(1)).alias("files"), F.max("_n").cast("long").alias("raw_bytes"),
        F.min("path").alias("first_path"), F.max("path").alias("last_path"))
    return groups.where(F.col("files") > 1)
