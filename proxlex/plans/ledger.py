"""The import ledger: reconciling the tree with it, and resuming an import.

The ledger is an append-only table of events (``started``, ``committed``,
``failed``) per file and run.  A file is current when some ``committed``
event saw its present size and modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from proxlex.operators.partitioning import materialize
from proxlex.plans.corpus import import_documents
from proxlex.sources.import_tree import file_bytes, selected_files

LOG_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("path", StringType()),
    StructField("event", StringType()), StructField("size_seen", LongType()),
    StructField("modified_seen", TimestampType()), StructField("logged_at", TimestampType())])


def _committed_current(files: DataFrame, log: DataFrame) -> DataFrame:
    commits = log.where(F.col("event") == "committed").select(
        "path", "size_seen", "modified_seen").distinct()
    cond = ((files["path"] == commits["path"]) & (files["size"] == commits["size_seen"])
            & (files["modified"] == commits["modified_seen"]))
    return files.join(commits, cond, "left_semi")


def due_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """Selected files without a ``committed`` event matching their current size and time."""
    chosen = selected_files(files).select("path", "modified", "size", "content")
    current = _committed_current(chosen.select("path", "size", "modified"), log)
    return chosen.join(current.select("path"), "path", "left_anti")


def incremental_documents(files: DataFrame, log: DataFrame) -> DataFrame:
    """Documents of the due files, exactly as a full import of the tree numbers them."""
    return import_documents(due_files(files, log))


def reconcile(files: DataFrame, log: DataFrame) -> DataFrame:
    """Per selected or logged path: ``status`` and the latest ``logged_at``.

    Status is the first that applies: ``missing_file``, ``current``,
    ``changed``, ``failed``, ``interrupted``, ``never``.
    """
    listed = files.select("path", "size", "modified")
    chosen = selected_files(files).select("path")
    ev = log.join(listed, "path", "left")
    matches = ((F.col("event") == "committed") & (F.col("size_seen") == F.col("size"))
               & (F.col("modified_seen") == F.col("modified")))
    per_path = ev.groupBy("path").agg(
        F.bool_or(F.coalesce(matches, F.lit(False))).alias("_current"),
        F.bool_or(F.col("event") == "committed").alias("_committed"),
        F.bool_or(F.col("event") == "failed").alias("_failed"),
        F.bool_or(F.col("event") == "started").alias("_started"),
        F.max("logged_at").alias("last_logged_at"))
    universe = chosen.unionByName(log.select("path")).distinct()
    present = listed.select("path", F.lit(True).alias("_present"))
    out = universe.join(present, "path", "left").join(per_path, "path", "left")
    status = (F.when(F.col("_present").isNull(), "missing_file")
              .when(F.coalesce("_current", F.lit(False)), "current")
              .when(F.coalesce("_committed", F.lit(False)), "changed")
              .when(F.coalesce("_failed", F.lit(False)), "failed")
              .when(F.coalesce("_started", F.lit(False)), "interrupted")
              .otherwise("never"))
    return out.select("path", status.alias("status"), "last_logged_at")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The ledger table at ``log_path``, empty when it does not exist yet."""
    from proxlex.sources.sinks import path_exists

    if path_exists(spark, log_path):
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return spark.createDataFrame([], LOG_SCHEMA)


def _log_events(spark: SparkSession, files: DataFrame, run_id: int, event: str,
                log_path: str) -> None:
    rows = files.select(F.lit(run_id).cast("long").alias("run_id"), "path",
                        F.lit(event).alias("event"), F.col("size").alias("size_seen"),
                        F.col("modified").alias("modified_seen"),
                        F.current_timestamp().alias("logged_at"))
    rows.write.mode("append").parquet(log_path)


def run_incremental_import(spark: SparkSession, files: DataFrame, log_path: str,
                           corpus_path: str) -> int:
    """Import the due files into the corpus table and record the run in the ledger.

    The corpus table is partitioned by ``run_id``; each run logs ``started``
    for its due files, writes their documents, then logs ``committed``.  A
    rerun after a stop imports only files that no run committed, and
    :func:`current_corpus` shows each path's documents from its latest
    committed run, so a re-imported path replaces its earlier documents.  Files
    that cannot be decompressed are logged as ``failed`` and stay due.
    Returns the run id.
    """
    log = read_log(spark, log_path)
    last = log.agg(F.max("run_id")).first()[0]
    run_id = int(last or 0) + 1
    manifest = f"{corpus_path.rstrip('/')}/_manifests/run_id={run_id}"
    due_files(files, log).select("path", "size", "modified").write.mode("overwrite").parquet(
        manifest)
    listing = spark.read.parquet(manifest)
    due = files.join(listing.select("path"), "path", "left_semi")
    _log_events(spark, listing, run_id, "started", log_path)
    docs = import_documents(due).withColumn("run_id", F.lit(run_id).cast("long"))
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(corpus_path))
    damaged = materialize(file_bytes(due).where("compressed AND data IS NULL").select("path"), "import")
    _log_events(spark, listing.join(damaged, "path", "left_semi"), run_id, "failed", log_path)
    _log_events(spark, listing.join(damaged, "path", "left_anti"), run_id, "committed", log_path)
    return run_id


def current_corpus(spark: SparkSession, corpus_path: str, log_path: str) -> DataFrame:
    """Each path's documents from the latest run that committed it."""
    docs = spark.read.parquet(corpus_path)
    log = read_log(spark, log_path)
    latest = (log.where(F.col("event") == "committed").groupBy("path")
              .agg(F.max("run_id").alias("run_id")))
    return docs.join(latest, ["path", "run_id"]).select("path", "doc_no", "doc_id", "text")


# SQL restatement (DuckDB, tables as views) used to cross-check the reconciliation.
RECONCILE_SQL = """
WITH sel AS (SELECT path FROM raw_files
             WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.bz2'
                OR contains(regexp_extract(path, '([^/]*)$', 1), '.txt')),
paths AS (SELECT path FROM sel UNION SELECT path FROM import_log),
ev AS (SELECT l.path, l.event, l.logged_at,
              l.event = 'committed' AND l.size_seen = r.size AND l.modified_seen = r.modified AS cur
       FROM import_log l LEFT JOIN raw_files r USING (path)),
agg AS (SELECT path, bool_or(coalesce(cur, false)) AS cur,
               bool_or(event = 'committed') AS com, bool_or(event = 'failed') AS fail,
               bool_or(event = 'started') AS st, max(logged_at) AS last_logged_at
        FROM ev GROUP BY path)
SELECT p.path,
  CASE WHEN p.path NOT IN (SELECT path FROM raw_files) THEN 'missing_file'
       WHEN coalesce(a.cur, false) THEN 'current' WHEN coalesce(a.com, false) THEN 'changed'
       WHEN coalesce(a.fail, false) THEN 'failed' WHEN coalesce(a.st, false) THEN 'interrupted'
       ELSE 'never' END AS status,
  a.last_logged_at AT TIME ZONE 'UTC' AS last_logged_at
FROM paths p LEFT JOIN agg a USING (path)"""
