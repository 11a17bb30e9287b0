"""Reading the corpus and its companion tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("posts", "raw_files", "import_log", "requests", "stat_shards", "interim_scores")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding ``<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder as a stream of its files, whether it is one file or a folder of them."""
    # a stream takes a single file only when its path is a pattern
    pattern = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(read_table(spark, tables_dir, name).schema).parquet(pattern)
