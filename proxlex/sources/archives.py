"""Raw files of any size, delivered as numbered byte ranges.

A plain file is never put together: its pieces are cut into lines where they
are, and only lines that cross from one piece into the next are joined.  A
bzip2 stream has to be read from its start, so one task unpacks it, a piece at
a time, into new pieces that are then handled like those of a plain file.
"""

from __future__ import annotations

import bz2
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxlex.functions.text import latin1_text
from proxlex.operators.partitioning import materialize
from proxlex.sources.import_tree import LINE_BREAK, selected_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNPACKED_BYTES = 8 << 20


class _Bzip2:
    """The unpacked bytes of joined bzip2 streams; bytes after the last stream are left out."""

    def __init__(self):
        self.stream, self.ended, self.over = bz2.BZ2Decompressor(), False, False

    def unpack(self, data: bytes) -> Iterator[bytes]:
        """What comes out after ``data``, in values of bounded size."""
        while data and not self.over:
            if self.stream.eof:
                self.stream = bz2.BZ2Decompressor()
            fresh = self.ended
            while True:
                try:
                    out = self.stream.decompress(data, UNPACKED_BYTES)
                except OSError:
                    if not fresh:
                        raise
                    self.over = True
                    return
                data = b""
                if out:
                    fresh = False
                    yield out
                if self.stream.eof or self.stream.needs_input:
                    break
            self.ended = self.stream.eof
            data = self.stream.unused_data

    def complete(self) -> bool:
        return self.over or self.stream.eof


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpacked pieces of files whose packed ones come in order; a row without data ends each file."""
    path, last, number, stream, sound = None, None, 0, None, True

    def row(data: bytes | None, ok: bool | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([path], pa.string()), pa.array([number], pa.int64()),
             pa.array([data], pa.binary()), pa.array([ok], pa.bool_())],
            names=["path", "piece_no", "data", "sound"])

    for batch in batches:
        for i in range(batch.num_rows):
            name, piece = batch.column("path")[i].as_py(), batch.column("piece_no")[i].as_py()
            if name != path:
                if path is not None:
                    yield row(None, sound and stream.complete())
                path, last, number, stream, sound = name, None, 0, _Bzip2(), True
            if piece == last or not sound:
                continue
            last = piece
            try:
                for data in stream.unpack(batch.column("content")[i].as_py()):
                    yield row(data, None)
                    number += 1
            except OSError:
                sound = False
    if path is not None:
        yield row(None, sound and stream.complete())


def read_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readable bytes of the selected files, and the state of every selected file.

    The first has ``path``, ``piece_no`` and ``data`` of whole, sound files.
    The second has ``path`` and ``reason``: 'incomplete' if a piece is missing,
    'damaged' if a bzip2 stream cannot be read to its end, else NULL.  Repeated
    pieces count once.
    """
    chosen = selected_files(pieces)
    whole = chosen.groupBy("path").agg(
        (F.count_distinct("piece_no") == F.max("pieces")).alias("whole"))
    packed = chosen.where("compressed").select("path", "piece_no", "content")
    unpacked = (packed.repartition("path").sortWithinPartitions("path", "piece_no")
                .mapInArrow(_unpack, "path string, piece_no long, data binary, sound boolean"))
    plain = chosen.where("NOT compressed").dropDuplicates(["path", "piece_no"]).select(
        "path", "piece_no", F.col("content").alias("data"), F.lit(None).cast("boolean").alias("sound"))
    found = materialize(unpacked.union(plain), "pieces")
    damaged = found.where("NOT sound").select("path", F.lit(True).alias("damaged"))
    state = materialize(whole.join(damaged, "path", "left").select(
        "path", F.when(~F.col("whole"), "incomplete").when(F.col("damaged"), "damaged").alias("reason")),
        "pieces")
    good = state.where("reason IS NULL").select("path")
    data = found.where(F.octet_length("data") > 0).join(good, "path", "left_semi")
    return data.select("path", "piece_no", "data"), state


def lines_of_pieces(data: DataFrame) -> DataFrame:
    """``path``, ``line_no`` (from 0) and ``raw`` (one character per byte) of files in pieces.

    Lines end at LF, CRLF or a lone CR, also where a cut parts the CR from
    its LF.  Line numbers come from the number of line ends in each piece.
    """
    order = Window.partitionBy("path").orderBy("piece_no")
    text = latin1_text(F.col("data"))
    breaks = F.size(F.split(text, LINE_BREAK, -1)) - 1
    ends = data.select("path", "piece_no", breaks.alias("breaks"), text.startswith("\n").alias("lf"),
                       text.endswith("\r").alias("cr"))
    joined = F.col("lf") & F.coalesce(F.lag("cr").over(order), F.lit(False))
    counted = ends.withColumn("joined", joined).withColumn("own", F.col("breaks") - F.col("joined").cast("int"))
    places = counted.select("path", "piece_no", "joined", F.coalesce(F.sum("own").over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    rest = F.when(F.col("joined"), F.substr(text, F.lit(2))).otherwise(text)
    cut = data.join(places, ["path", "piece_no"]).select(
        "path", "piece_no", "before", F.split(rest, LINE_BREAK, -1).alias("parts"))
    parts = cut.select("path", "piece_no", "before", (F.size("parts") - 1).alias("last"),
                       F.posexplode("parts").alias("i", "raw")).withColumn(
        "line_no", (F.col("before") + F.col("i")).cast("long"))
    inside = (F.col("i") > 0) & (F.col("i") < F.col("last"))
    crossing = parts.where(~inside).groupBy("path", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("piece_no", "raw"))).alias("all"),
        F.bool_or(F.col("i") < F.col("last")).alias("ended"))
    crossing = crossing.select("path", "line_no", F.array_join(F.col("all.raw"), "").alias("raw"), "ended")
    return parts.where(inside).select("path", "line_no", "raw").union(
        crossing.where(F.col("ended") | (F.col("raw") != "")).select("path", "line_no", "raw"))
