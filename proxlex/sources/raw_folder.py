"""Lines of a folder of raw files of any size, read by many tasks per file.

Spark's text reader cuts large files, also bzip2 ones at their blocks, and
gives every task whole lines.  A line's place is the start of its part of the
file and its order within that part.

The reader passes over names that start with an underscore or a dot, and
unpacks formats that an import takes as stored.  Such files, few as a rule,
are first copied under plain names.  A byte order mark at the start of a file
is not part of its first line.
"""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxlex.functions.text import latin1_text
from proxlex.operators.partitioning import materialize
from proxlex.session import work_dir

FILES = "path string, number long, size long, reason string"
FAILED_FILE = re.compile(r"Encountered error while reading file (\S+?)\.?\s")


def _selected(name: str) -> bool:
    return name.endswith(".bz2") or ".txt" in name


class _Folder:
    """The selected files below ``root``: relative path and size, and where the reader finds each."""

    def __init__(self, spark: SparkSession, root: str):
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        top = jvm.org.apache.hadoop.fs.Path(root)
        fs = top.getFileSystem(conf)
        top = fs.makeQualified(top)
        codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
        self.sizes, self.places, copies = {}, {}, None
        listed = fs.listFiles(top, True)
        while listed.hasNext():
            status = listed.next()
            place = status.getPath()
            path = place.toString()[len(top.toString().rstrip("/")) + 1:]
            name = place.getName()
            if not _selected(name):
                continue
            self.sizes[path] = status.getLen()
            unpacked = codecs.getCodec(place) is not None and not name.endswith(".bz2")
            if name[0] in "_." or unpacked:
                copies = copies or work_dir(spark, "raw_folder")
                ending = ".bz2" if name.endswith(".bz2") else ".txt"
                copy = jvm.org.apache.hadoop.fs.Path(f"{copies}/{len(self.places)}{ending}")
                target = copy.getFileSystem(conf)
                jvm.org.apache.hadoop.fs.FileUtil.copy(fs, place, target, copy, False, conf)
                place = target.makeQualified(copy)
            self.places[path] = place
        self.uris = {path: _plain_uri(jvm.org.apache.spark.paths.SparkPath.fromPath(place).urlEncoded())
                     for path, place in self.places.items()}


def _plain_uri(uri: str) -> str:
    return re.sub(r"^(\w+):/+", r"\1:/", uri)


def read_folder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Raw lines of the selected files below ``root``, and all those files.

    Lines have ``path``, ``line_no`` (start of the part of the file, place in
    it) and ``raw`` (one character per byte).  Files have ``path``, ``number``
    (from 0, in path order), ``size``, and as ``reason`` 'damaged' if they
    cannot be read to their end; those have no lines.
    """
    folder, damaged = _Folder(spark, root), set()
    lines = spark.createDataFrame([], "path string, line_no struct<part: bigint, place: bigint>, raw string")
    while sound := sorted(set(folder.places) - damaged):
        names = [re.sub(r"([\\*?{}\[\]^,])", r"\\\1", folder.places[path].toString()) for path in sound]
        known = spark.createDataFrame([(path, folder.uris[path]) for path in sound], "path string, uri string")
        found = spark.read.text(names).select(
            F.regexp_replace("_metadata.file_path", r"^(\w+):/+", "$1:/").alias("uri"),
            F.struct(F.col("_metadata.file_block_start").alias("part"),
                     F.monotonically_increasing_id().alias("place")).alias("line_no"),
            latin1_text(F.col("value").cast("binary")).alias("raw"))
        try:
            lines = materialize(found.join(F.broadcast(known), "uri").select("path", "line_no", "raw"), "raw_folder")
            break
        except (PySparkException, Py4JJavaError) as error:
            failed = FAILED_FILE.search(str(error))
            broken = {path for path in sound if failed and folder.uris[path] == _plain_uri(failed[1])}
            if not broken:
                raise
            damaged |= broken
    files = [(path, i, folder.sizes[path], "damaged" if path in damaged else None)
             for i, path in enumerate(sorted(folder.places))]
    return lines, spark.createDataFrame(files, FILES)
