"""Hadoop SequenceFile boundary for the corpus and for stage-one scores.

Spark has no DataFrame source for SequenceFiles, so these functions cross
into RDDs of key/value pairs only at the file boundary and return to
DataFrames with explicit schemas right after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from proxlex.operators.partitioning import materialize
from proxlex.sources.sinks import path_exists, refuse_existing

SEQ_INPUT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
SEQ_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
TEXT = "org.apache.hadoop.io.Text"
DOUBLE = "org.apache.hadoop.io.DoubleWritable"
BLOCK_COMPRESSION = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    "mapreduce.output.fileoutputformat.compress.codec":
        "org.apache.hadoop.io.compress.DefaultCodec",
}


def write_corpus_seq(docs: DataFrame, path: str, key: str = "doc_id", value: str = "text") -> None:
    """Write ``(key, value)`` text pairs as block-compressed SequenceFiles under ``path``."""
    refuse_existing(docs.sparkSession, path)
    pairs = docs.select(key, value).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsNewAPIHadoopFile(path, SEQ_OUTPUT, keyClass=TEXT, valueClass=TEXT,
                                 conf=BLOCK_COMPRESSION)


def read_corpus_seq(spark: SparkSession, path: str, key: str = "doc_id",
                    value: str = "text") -> DataFrame:
    """Read ``(Text, Text)`` SequenceFiles back as a two-column DataFrame."""
    schema = StructType([StructField(key, StringType()), StructField(value, StringType())])
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
    return spark.createDataFrame(rdd, schema)


def _write_files(rows: DataFrame, root: str, names: list[str], number: str, order: str, key: str, value: str,
                 key_class: str) -> None:
    """Write one block-compressed SequenceFile ``root/<name>`` per number of ``rows``, all in one job.

    ``number`` says which of ``names`` a row belongs to; rows are stored in
    ``order``.  A name without rows gets an empty file.
    """
    spark = rows.sparkSession
    refuse_existing(spark, root)
    if not names:
        return
    pairs = (rows.repartitionById(len(names), F.col(number).cast("int")).sortWithinPartitions(order)
             .select(key, value).rdd.map(tuple))
    pairs.saveAsNewAPIHadoopFile(root, SEQ_OUTPUT, keyClass=key_class, valueClass=TEXT, conf=BLOCK_COMPRESSION)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for i, name in enumerate(names):
        target = jvm.org.apache.hadoop.fs.Path(folder, name)
        fs.mkdirs(target.getParent())
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(folder, f"part-r-{i:05d}"), target):
            raise OSError(f"could not name {target}")


def _read_files(spark: SparkSession, root: str, key_class: str, schema: StructType) -> DataFrame:
    """All SequenceFiles below ``root``: ``file`` (relative name), ``part``, ``place`` and the pair."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    top = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    pairs = spark.sparkContext.newAPIHadoopFile(
        root, SEQ_INPUT, key_class, TEXT, conf={"mapreduce.input.fileinputformat.input.dir.recursive": "true"})
    plain = lambda name: F.regexp_replace(name, r"^(\w+):/+", "$1:/")
    return spark.createDataFrame(pairs, schema).select(
        F.substr(plain(F.input_file_name()), F.length(plain(F.lit(top))) + 2).alias("file"),
        F.input_file_block_start().alias("part"), F.monotonically_increasing_id().alias("place"), *schema.names)


def _visible(path: str) -> str:
    """``path`` with names that readers would pass over made visible; different paths stay different."""
    hidden = {"_": "%5F", ".": "%2E"}
    return "/".join(hidden.get(p[0], p[0]) + p[1:] for p in path.replace("%", "%25").split("/"))


def _with_file_numbers(rows: DataFrame, column: str, values: list) -> DataFrame:
    """``rows`` with the place of ``column``'s value among ``values`` as ``_file``.

    Only the values are sent to every task: Spark does not know how few they
    are and would collect the rows instead when those compress well.
    """
    kind = StructType([StructField("_file", LongType()), rows.schema[column]])
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(list(enumerate(values)), kind)), column)


def write_corpus_seq_per_file(docs: DataFrame, files: DataFrame, root: str) -> None:
    """Write one SequenceFile of (``doc_id``, ``text``) per input file, named after its path.

    ``files`` lists the input files with their ``path``, ``number`` from 0 and
    ``reason``; those with a reason get none.  Names that start with an
    underscore or a dot are stored with its percent code.
    """
    sound = files.where("reason IS NULL").select("path").orderBy("path")
    paths = [row["path"] for row in sound.toLocalIterator()]
    _write_files(_with_file_numbers(docs, "path", paths), root, [_visible(p) + ".seq" for p in paths], "_file",
                 "doc_no", "doc_id", "text", TEXT)


def read_corpus_seq_per_file(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of the input file, ``record_no`` from 0, ``doc_id`` and ``text`` of every stored document."""
    schema = StructType([StructField("doc_id", StringType()), StructField("text", StringType())])
    rows = materialize(_read_files(spark, root, TEXT, schema), "records")
    # a file's parts are numbered by their sizes, so no task orders a whole file
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("file", "part").agg(F.count("*").alias("n")).select(
        "file", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("file", "part").orderBy("place")) - 1
    name = F.regexp_replace(F.regexp_replace("file", r"\.seq$", ""), r"(^|/)%5F", "$1_")
    path = F.replace(F.regexp_replace(name, r"(^|/)%2E", "$1."), F.lit("%25"), F.lit("%"))
    return rows.join(parts, ["file", "part"]).select(
        path.alias("path"), (F.col("first") + place).alias("record_no"), "doc_id", "text")


def write_scores_seq(scores: DataFrame, root: str, group: str = "request_id") -> list[str]:
    """Write each group's ``(neg_score, word)`` pairs as one SequenceFile ``root/<group>=<id>``.

    Keys are the negated scores as doubles, as stage one stores them.  One
    job writes all files; only the ids, which name them, come to the driver.
    """
    ids = [r[0] for r in scores.select(group).distinct().orderBy(group).toLocalIterator()]
    rows = _with_file_numbers(scores.select(group, F.col("neg_score").cast("double"), "word"), group, ids)
    names = [f"{group}={i}" for i in ids]
    _write_files(rows, root, names, "_file", "neg_score", "neg_score", "word", DOUBLE)
    return [f"{root.rstrip('/')}/{name}" for name in names]


def read_scores_seq(spark: SparkSession, root: str, group: str = "request_id") -> DataFrame:
    """Read ``root/<group>=<id>`` files back as ``group``, ``score`` (true sign), ``word``.

    ``-0.0`` and ``0.0`` both come back as ``0.0``.
    """
    schema = StructType([StructField("neg", DoubleType()), StructField("word", StringType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], f"{group} long, score double, word string")
    rows = _read_files(spark, root, DOUBLE, schema)
    return rows.select(F.substring_index("file", "=", -1).cast("long").alias(group),
                       (F.negate("neg") + F.lit(0.0)).alias("score"), "word")
