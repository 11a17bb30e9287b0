"""Text sinks, the no-overwrite guard and SequenceFile round trips."""

from __future__ import annotations

import os

import pytest

from conftest import docs
from proxlex.plans.associate import associate
from proxlex.sources import seqfile
from proxlex.sources.seqfile import read_corpus_seq, read_scores_seq, write_corpus_seq, write_scores_seq


def test_corpus_sequence_file_round_trip(spark, scratch):
    # Made-up texts with case, spacing and replacement characters to preserve.
    texts = [("post_1", "Mixed Case  double  space "), ("post_1", "caf�� "), ("post_2", "")]
    df = spark.createDataFrame(texts, "doc_id string, text string")
    path = os.path.join(scratch, "corpus.seq")
    write_corpus_seq(df, path)
    assert sorted(map(tuple, read_corpus_seq(spark, path).collect())) == sorted(texts)
    with pytest.raises(FileExistsError):
        write_corpus_seq(df, path)


def test_score_sequence_files_per_request(spark, scratch):
    rows = [(7, -2.5, "a"), (7, -0.0, "b"), (9, 0.0, "c"), (9, -1.0, "c")]
    df = spark.createDataFrame(rows, "request_id long, neg_score double, word string")
    root = os.path.join(scratch, "scores")
    folders = write_scores_seq(df, root)
    assert len(folders) == 2
    back = sorted(map(tuple, read_scores_seq(spark, root).collect()))
    assert back == [(7, 0.0, "b"), (7, 2.5, "a"), (9, 0.0, "c"), (9, 1.0, "c")]
    assert all(str(s) != "-0.0" for _, s, _ in back)


def test_command_line_runs_write_their_outputs(spark, sf001, scratch):
    from proxlex import cli

    out = os.path.join(scratch, "assoc")
    cli.run_associate(spark, sf001, "capital", 1, 100, out)
    lines = spark.read.text(out).collect()
    assert len(lines) == 100
    with pytest.raises(FileExistsError):
        cli.run_associate(spark, sf001, "capital", 1, 100, out)
    with pytest.raises(ValueError):
        cli.run_associate(spark, sf001, "New York", 1, 100, os.path.join(scratch, "x"))
    coded = os.path.join(scratch, "coded")
    cli.run_associate(spark, sf001, "capital", 1, 100, coded, as_coded=True)
    assert spark.read.text(coded).count() > 100
    batch, invalid = os.path.join(scratch, "batch"), os.path.join(scratch, "invalid")
    cli.run_batch(spark, sf001, batch, invalid)
    cli.run_batch(spark, sf001, batch, invalid)
    per_request = spark.read.text(batch).groupBy("request_id").count().collect()
    assert per_request and all(r["count"] <= 100 for r in per_request)
    corpus_out = os.path.join(scratch, "corpus")
    cli.run_import(spark, sf001, corpus_out)
    assert spark.read.parquet(corpus_out).count() > 0


def test_only_file_names_are_broadcast(spark, scratch):
    # Equal texts take little room in a file, so Spark would take the documents for the smaller side.
    spark.range(1000).selectExpr("'a.txt' AS path", "repeat('x', 1000) AS text").write.parquet(f"{scratch}/docs")
    rows = seqfile._with_file_numbers(spark.read.parquet(f"{scratch}/docs"), "path", ["0.txt", "a.txt"])
    assert "BuildRight" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.select("_file").distinct().collect() == [(1,)]
