"""Limits, full rankings, merged statistics and the stage-one stores."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest import docs
from proxlex.operators.ranking import cap_ties, rank_all_scalable, top_words, top_words_per_group
from proxlex.operators.sketches import approx_distinct_words
from proxlex.operators.stats import merge_stats, word_stats
from proxlex.plans.associate import association_scores, associate, associate_as_coded
from proxlex.plans.incremental import StatsStore


def _distinct_words(n):
    return " ".join(f"w{i:03d}" for i in range(n))


def test_overall_limit_and_per_score_cap(spark):
    one = docs(spark, [_distinct_words(150)])
    assert associate(one, "cat", 1).count() == 100
    assert cap_ties(association_scores(one, "cat", 1), 100).count() == 100
    two = docs(spark, [_distinct_words(150), "cat hot hot"])
    assert associate(two, "cat", 1).count() == 100
    assert associate_as_coded(two, "cat").count() == 101


def test_top_words_orders_ties_by_word(spark):
    scores = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", 0.0)],
                                   "word string, score double")
    got = [(r["rank"], r.word) for r in top_words(scores, 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_scalable_full_rank_matches_a_sort(spark):
    rng = random.Random(5)
    rows = [(g, f"w{i}", float(rng.randint(0, 20))) for g in (1, 2, 3) for i in range(200)]
    df = spark.createDataFrame(rows, "g long, word string, score double")
    got = sorted((r.g, r["rank"], r.word) for r in
                 rank_all_scalable(df, ["g"], buckets=7).collect())
    want = []
    for g in (1, 2, 3):
        mine = sorted((-s, w) for gg, w, s in rows if gg == g)
        want += [(g, i + 1, w) for i, (_, w) in enumerate(mine)]
    assert got == sorted(want)


def test_full_ranks_do_not_depend_on_reused_exchanges(spark):
    scores = spark.range(20_000).select(F.col("id").cast("string").alias("word"),
                                        (F.xxhash64("id") % 50).cast("double").alias("score"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = sorted(r["rank"] for r in rank_all_scalable(scores).select("rank").collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert ranks == list(range(1, 20_001))


def test_collections_without_words_have_none(spark):
    texts = spark.createDataFrame([("a", ""), ("b", "x y x")], "collection string, text string")
    got = {r[0]: r[1] for r in approx_distinct_words(texts, "collection").collect()}
    assert got == {"a": 0.0, "b": 2.0}


def test_merging_shard_statistics_is_independent_of_grouping(spark):
    texts = [f"{'capital ' if i % 3 == 0 else ''}alpha beta gamma delta {i % 5}" for i in range(40)]
    full = {r.word: (r.weight_sum, r.occurrences)
            for r in word_stats(docs(spark, texts), "capital", 1).collect()}
    parts = [word_stats(docs(spark, texts[i::4]), "capital", 1) for i in range(4)]
    once = merge_stats(*parts)
    nested = merge_stats(merge_stats(parts[0], parts[1]), merge_stats(parts[2], parts[3]))
    for merged in (once, nested):
        got = {r.word: (r.weight_sum, r.occurrences) for r in merged.collect()}
        assert got.keys() == full.keys()
        for w, (s, a) in full.items():
            assert abs(got[w][0] - s) < 1e-9 and got[w][1] == a


def test_occurrences_sum_to_non_target_tokens(spark):
    texts = ["a capital b", "capital capital", "c d e", ""]
    stats = word_stats(docs(spark, texts), "capital", 2).agg(F.sum("occurrences")).first()[0]
    assert stats == 5


def test_stats_store_applies_each_unit_once(spark, scratch):
    store = StatsStore(spark, scratch, ["word"], ["n"], "batch")
    b1 = spark.createDataFrame([("x", 1, "b1"), ("y", 2, "b1")], "word string, n long, batch string")
    b2 = spark.createDataFrame([("x", 5, "b2")], "word string, n long, batch string")
    store.apply(b1)
    store.apply(b2)
    store.apply(b1)
    got = {r.word: r.n for r in store.current().collect()}
    assert got == {"x": 6, "y": 2}
    assert store.version() == 2


def test_limits_of_each_group(spark):
    rows = [(g, f"w{i:04}", float(i % 97), 5000 if g == 1 else g) for g in (1, 2, 3) for i in range(900)]
    df = spark.createDataFrame(rows, "g int, word string, score double, n int")
    got = top_words_per_group(df, ["g"], "n").collect()
    want = {g: sorted((-s, w) for h, w, s, _ in rows if h == g)[:5000 if g == 1 else g] for g in (1, 2, 3)}
    assert {(r["g"], r["rank"], r["word"], r["score"]) for r in got} == {
        (g, i, w, -s) for g, best in want.items() for i, (s, w) in enumerate(best, 1)}


def test_small_batches_write_little(spark, scratch):
    store = StatsStore(spark, scratch, ["word"], ["n"], "batch")
    size = lambda version: spark.read.parquet(f"{scratch}/changes/v={version}").count()
    batch = lambda name, words: spark.createDataFrame([(name, f"w{i}", 1) for i in words], "batch string, word string, n long")
    assert store.current() is None
    for version, (name, words) in enumerate([("a", range(900)), ("b", range(900)), ("c", [1]), ("d", [1, 2000])], 1):
        assert store.apply(batch(name, words)) == version
        assert store.apply(batch(name, words)) == version
        assert size(version) == len(words)
    got = {r["word"]: r["n"] for r in store.current().collect()}
    assert got == {f"w{i}": 2 for i in range(900)} | {"w1": 4, "w2000": 1}
    assert [r["version"] for r in spark.read.parquet(f"{scratch}/merges").collect()] == [2]
