"""Contexts, phrases and word frequencies against rows worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from proxlex import jobs
from proxlex.operators.partitioning import sample_by_key
from proxlex.plans.context import associate_phrase, concordance
from proxlex.plans.keywords import group_keywords, word_shares
from proxlex.streaming import runner
from proxlex.streaming.association import streaming_shard_merge, streaming_vocabulary


def test_concordance_keeps_text_as_written(spark):
    df = spark.createDataFrame([(1, "A  fat, old Cat! sat."), (2, "cat"), (3, "concat"), (4, None),
                                (5, "(cat) cat")], "id long, text string")
    got = sorted(tuple(r) for r in concordance(df, "CAT", 2, keep=["id"]).collect())
    assert got == [(1, 3, "fat, old ", "Cat", "! sat"), (2, 0, "", "cat", ""),
                   (5, 0, "", "cat", ") cat"), (5, 1, "cat) ", "cat", "")]


def test_phrase_window(spark):
    df = spark.createDataFrame([("x x Capital-gains x far far x capital",), ("x capital x gains",), (None,)],
                               "text string")
    got = {r["word"]: r["score"] for r in associate_phrase(df, "capital gains", k=2).collect()}
    score = lambda s, a: round(s * math.log(s) ** 3 / a, 9)
    assert got == {"x": score(3, 6), "far": score(1, 2), "capital": 0.0, "gains": 0.0}
    with pytest.raises(ValueError):
        associate_phrase(df, "capital")


def test_word_shares(spark):
    df = spark.createDataFrame([("a", "b B a c"), ("a", "b"), ("z", ""), ("y", "q")], "g string, text string")
    got = sorted(tuple(r) for r in word_shares(df, "g").collect())
    assert got == [("a", 1, "b", 3, 0.6, 0.6), ("a", 2, "a", 1, 0.2, 0.8), ("a", 3, "c", 1, 0.2, 1.0),
                   ("y", 1, "q", 1, 1.0, 1.0)]


def test_group_keywords(spark):
    df = spark.createDataFrame([("a", "b b c"), (None, "c c d")], "g string, text string")
    (row,) = group_keywords(df, "g").collect()
    assert tuple(row)[:4] == ("a", 1, "b", 2)
    assert row["keyness"] == pytest.approx(2 * 2 * math.log(2))


def test_sample_does_not_depend_on_splits(spark):
    df = spark.range(2000)
    few, many = (sample_by_key(df.repartition(n), ["id"], 0.25, 7) for n in (4, 8))
    assert few.exceptAll(many).count() == 0 and 400 < few.count() == many.count() < 600


def test_stream_resumes_from_its_checkpoint(spark, scratch):
    deliver = lambda text: spark.createDataFrame([(text,)], "text string").write.mode("append").parquet(f"{scratch}/in")
    for text in ("a b a", "b c"):
        deliver(text)
        stream = runner.file_stream(spark, f"{scratch}/in", "text string")
        runner.run_updates(streaming_vocabulary(stream), f"{scratch}/checkpoint", f"{scratch}/out")
    got = {r[0]: r[1] for r in runner.latest_values(spark, f"{scratch}/out", ["word"]).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_streamed_shards_equal_a_batch_merge(spark, sf001):
    order = ["request_id", "word"]
    rows = lambda df: [(r["request_id"], r["word"], r["occurrences"], r["shards"], round(r["weight_sum"], 6))
                       for r in df.orderBy(*order).collect()]
    shards = spark.read.parquet(f"{sf001}/stat_shards.parquet")
    assert rows(jobs.streaming_stats_merge(spark, sf001)) == rows(streaming_shard_merge(shards))
