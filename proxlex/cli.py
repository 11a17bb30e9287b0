"""Command-line front end: run a job over a folder of tables and write its outputs.

    python -m proxlex associate --tables DIR --target capital --weight 1 --out OUT
    python -m proxlex scores    --tables DIR --target capital --weight 0 --out OUT
    python -m proxlex batch     --tables DIR --out OUT --invalid OUT2
    python -m proxlex import    --tables DIR --out CORPUS [--tree ROOT]
    python -m proxlex import-archives --tables DIR --out CORPUS --report OUT2
    python -m proxlex quarantine --tables DIR --accepted OUT --quarantined OUT2
    python -m proxlex dedup     --tables DIR --out OUT
    python -m proxlex rank-stored --tables DIR --out OUT

Outputs that must not be overwritten are refused when they exist; per-request
outputs are replaced request by request.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from proxlex.functions.text import normalize_target
from proxlex.functions.weights import resolve
from proxlex.operators.ranking import rank_all_scalable
from proxlex.plans import associate as assoc
from proxlex.plans import audit, corpus, ledger, requests, stages
from proxlex.session import build_session
from proxlex.sources.import_tree import read_import_tree
from proxlex.sources.sinks import refuse_existing, write_ranked, write_ranked_per_group, write_scores
from proxlex.sources.tables import read_table


def run_associate(spark: SparkSession, tables: str, target: str, weight, n: int, out: str,
                  as_coded: bool = False) -> None:
    """Rank a target's associated words and write one ``score<TAB>word`` file."""
    normalize_target(target)
    resolve(weight)
    refuse_existing(spark, out)
    posts = read_table(spark, tables, "posts")
    if as_coded:
        ranked = rank_all_scalable(assoc.associate_as_coded(posts, target, weight, n))
    else:
        ranked = assoc.associate(posts, target, weight, n)
    write_ranked(ranked, out)


def run_scores(spark: SparkSession, tables: str, target: str, weight, out: str) -> None:
    """Score every word against a target and write the unranked scores as text."""
    normalize_target(target)
    refuse_existing(spark, out)
    scores = assoc.association_scores(read_table(spark, tables, "posts"), target, weight)
    write_scores(scores, out)


def run_batch(spark: SparkSession, tables: str, out: str, invalid: str) -> None:
    """Answer every valid request into ``out/request_id=<id>``; set invalid ones aside."""
    reqs = read_table(spark, tables, "requests")
    checked = requests.validate_requests(reqs)
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(invalid)
    ranked = requests.batch_associate(reqs, read_table(spark, tables, "posts"))
    write_ranked_per_group(ranked, out, "request_id")


def run_import(spark: SparkSession, tables: str | None, out: str, tree: str | None = None) -> None:
    """Import a raw tree into a corpus table and print per-file and total statistics."""
    refuse_existing(spark, out)
    if tree:
        docs, report = corpus.import_folder(spark, tree)
        report = report.withColumnRenamed("documents", "records")
    else:
        files = read_table(spark, tables, "raw_files")
        docs, report = corpus.import_documents(files), corpus.import_stats(files)
    docs.write.mode("errorifexists").parquet(out)
    count = records = size = 0
    for row in report.select("path", "records", "bytes").orderBy("path").toLocalIterator():
        print(f"{row.path}\t{row.records} records\t{row.bytes} bytes")
        count, records, size = count + 1, records + row.records, size + row.bytes
    print(f"{count} files, {records} records, {size} bytes ({size >> 20} MB), "
          f"average {size // records if records else None} bytes per record")


def run_import_due(spark: SparkSession, tables: str | None, log: str, corpus_path: str, current: str,
                   tree: str | None = None) -> None:
    """Import new and changed files into a corpus that keeps every run, and write its current documents.

    May be run again at any time, also after a stop: documents count only once
    their run is committed in the ledger ``log``, and those of a changed file
    take the place of its earlier ones.  ``current`` must be a new path.
    """
    refuse_existing(spark, current)
    files = read_import_tree(spark, tree) if tree else read_table(spark, tables, "raw_files")
    run_id = ledger.run_incremental_import(spark, files, log, corpus_path)
    ledger.current_corpus(spark, corpus_path, log).write.mode("errorifexists").parquet(current)
    for row in ledger.read_log(spark, log).where(F.col("run_id") == run_id).groupBy("event").count().orderBy(
            "event").toLocalIterator():
        print(f"run {run_id}\t{row['event']}\t{row['count']} files")


def run_import_archives(spark: SparkSession, tables: str, out: str, report: str) -> None:
    """Import files delivered in pieces; report documents, bytes and any reason for none per file."""
    for path in (out, report):
        refuse_existing(spark, path)
    docs, state = corpus.import_archives(read_table(spark, tables, "archive_pieces"))
    docs.write.mode("errorifexists").parquet(out)
    sizes = spark.read.parquet(out).groupBy("path").agg(
        F.count("*").alias("documents"), F.sum(F.octet_length("text")).alias("bytes"))
    state.join(sizes, "path", "left").fillna(0, ["documents", "bytes"]).write.parquet(report)


def run_quarantine(spark: SparkSession, tables: str, accepted: str, quarantined: str) -> None:
    """Split the corpus by posting-time validity into two tables."""
    audit.write_quarantine(read_table(spark, tables, "posts"), accepted, quarantined)


def run_dedup(spark: SparkSession, tables: str, out: str) -> None:
    """Write the corpus with rows imported twice kept once."""
    refuse_existing(spark, out)
    audit.corpus_dedup(read_table(spark, tables, "posts")).write.mode("errorifexists").parquet(out)


def run_rank_stored(spark: SparkSession, tables: str, out: str, n: int = 100) -> None:
    """Rank stored stage-one scores into one ``score<TAB>word`` file per request."""
    ranked = stages.rank_interim_scores(read_table(spark, tables, "interim_scores"), n)
    write_ranked_per_group(ranked, out, "request_id")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="proxlex", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    p = sub.add_parser("associate")
    p.add_argument("--tables", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--weight", default="0")
    p.add_argument("--n", type=int, default=100)
    p.add_argument("--out", required=True)
    p.add_argument("--as-coded", action="store_true")
    p = sub.add_parser("scores")
    p.add_argument("--tables", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--weight", default="0")
    p.add_argument("--out", required=True)
    p = sub.add_parser("batch")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--invalid", required=True)
    p = sub.add_parser("import")
    p.add_argument("--tables")
    p.add_argument("--tree")
    p.add_argument("--out", required=True)
    p = sub.add_parser("import-due")
    p.add_argument("--tables")
    p.add_argument("--tree")
    p.add_argument("--log", required=True)
    p.add_argument("--corpus", required=True)
    p.add_argument("--current", required=True)
    p = sub.add_parser("import-archives")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--report", required=True)
    p = sub.add_parser("quarantine")
    p.add_argument("--tables", required=True)
    p.add_argument("--accepted", required=True)
    p.add_argument("--quarantined", required=True)
    p = sub.add_parser("dedup")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("rank-stored")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.cmd in ("associate", "scores"):
        normalize_target(args.target)
        resolve(args.weight)
    spark = build_session()
    if args.cmd == "associate":
        run_associate(spark, args.tables, args.target, args.weight, args.n, args.out, args.as_coded)
    elif args.cmd == "scores":
        run_scores(spark, args.tables, args.target, args.weight, args.out)
    elif args.cmd == "batch":
        run_batch(spark, args.tables, args.out, args.invalid)
    elif args.cmd == "import":
        run_import(spark, args.tables, args.out, args.tree)
    elif args.cmd == "import-due":
        run_import_due(spark, args.tables, args.log, args.corpus, args.current, args.tree)
    elif args.cmd == "import-archives":
        run_import_archives(spark, args.tables, args.out, args.report)
    elif args.cmd == "quarantine":
        run_quarantine(spark, args.tables, args.accepted, args.quarantined)
    elif args.cmd == "dedup":
        run_dedup(spark, args.tables, args.out)
    elif args.cmd == "rank-stored":
        run_rank_stored(spark, args.tables, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
