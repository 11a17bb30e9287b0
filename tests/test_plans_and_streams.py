"""Plan shapes of the association query, streaming equivalence and sketch accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from proxlex import jobs
from proxlex.operators import sketches
from proxlex.plans.associate import associate, associate_by_group
from proxlex.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_association_plan_has_one_exchange_reads_only_text_and_no_python(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    for weight in (0, 1, 2):
        plan = _plan(associate(posts, "capital", weight))
        assert plan.count("Exchange hashpartitioning") == 1, plan
        assert "Python" not in plan
        assert "ReadSchema: struct<text:string>" in plan
        assert "DataFilters: []" in plan


def test_streams_and_incremental_jobs_equal_batch(spark, sf001):
    batch = [tuple(r) for r in jobs.associate_presence(spark, sf001).collect()]
    assert [tuple(r) for r in jobs.streaming_association(spark, sf001).collect()] == batch
    inv = [tuple(r) for r in jobs.associate_inverse(spark, sf001).collect()]
    inc = [tuple(r) for r in jobs.incremental_association(spark, sf001).collect()]
    assert [(r, w) for r, w, _ in inc] == [(r, w) for r, w, _ in inv]
    assert all(abs(a[2] - b[2]) <= 1e-9 * max(1.0, abs(b[2])) for a, b in zip(inc, inv))
    vocab = {r.word: r.occurrences for r in jobs.vocabulary_counts(spark, sf001).collect()}
    streamed = {r.word: r.occurrences for r in jobs.streaming_vocabulary_counts(spark, sf001).collect()}
    assert streamed == vocab


def test_streamed_import_equals_batch_import(spark, sf001):
    batch = sorted(map(tuple, jobs.import_text_tree(spark, sf001).collect()))
    assert sorted(map(tuple, jobs.streaming_import(spark, sf001).collect())) == batch


def test_windowed_stream_equals_daily_batch(spark, sf001):
    got = sorted((r.day, r["rank"], r.word) for r in
                 jobs.windowed_association_stream(spark, sf001).collect())
    posts = read_table(spark, sf001, "posts")
    batch = associate_by_group(posts, "capital", F.date_trunc("day", "posted_at"), 10,
                               group_name="day")
    assert got == sorted((r.day, r["rank"], r.word) for r in batch.collect())


def test_sketches_within_their_bounds(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    exact = {r.collection: r.distinct_words for r in jobs.corpus_profile(spark, sf001).collect()}
    for r in sketches.approx_distinct_words(posts, "collection").collect():
        assert abs(r.distinct_words - exact[r.collection]) <= 0.03 * exact[r.collection]
    vocab = {r.word: r.occurrences for r in jobs.vocabulary_counts(spark, sf001).collect()}
    n = sum(vocab.values())
    hits = {r.word: r.occurrences for r in jobs.heavy_hitter_words(spark, sf001).collect()}
    assert {w for w, c in vocab.items() if c > 0.001 * n} <= set(hits)
    assert all(vocab[w] >= 0.0005 * n and abs(c - vocab[w]) <= 0.0001 * n for w, c in hits.items())
    lengths = sorted(len(x) for x in (r.t for r in posts.select(
        F.regexp_extract_all("text", F.lit("[A-Za-z0-9_]+"), 0).alias("t")).collect()))
    for q in jobs.doc_length_quantiles(spark, sf001).collect():
        lo = sum(1 for v in lengths if v < q.tokens)
        hi = sum(1 for v in lengths if v <= q.tokens)
        target = q.quantile * len(lengths)
        assert lo - 0.005 * len(lengths) <= target <= hi + 0.005 * len(lengths)


def test_two_hop_equals_direct_rankings(spark, sf001):
    got = jobs.association_two_hop(spark, sf001).collect()
    posts = read_table(spark, sf001, "posts")
    firsts = sorted({(r.first_rank, r.first_word) for r in got})
    assert len(firsts) == 10
    for rank, word in firsts[:3]:
        want = [(r["rank"], r.word) for r in associate(posts, word, 0, 10).collect()]
        assert sorted((r.second_rank, r.second_word) for r in got if r.first_rank == rank) == want


def test_chain_follows_best_unvisited_words(spark, sf001):
    got = [(r.step, r.source, r.word) for r in jobs.association_chain(spark, sf001).collect()]
    posts = read_table(spark, sf001, "posts")
    visited, current = ["capital"], "capital"
    for step, source, word in got:
        assert source == current
        best = [r for r in associate(posts, current, 0, len(visited) + 1).collect()
                if r.word not in visited][0]
        assert best.word == word and best.score > 0
        visited.append(word)
        current = word
    assert len(got) == 5


def test_distinct_id_estimate(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    exact = {r.collection: r.n for r in posts.groupBy("collection").agg(
        F.count_distinct("doc_id").alias("n")).collect()}
    for r in jobs.distinct_content_approx(spark, sf001).collect():
        assert abs(r.distinct_doc_ids - exact[r.collection]) <= 0.03 * exact[r.collection]
