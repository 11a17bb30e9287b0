"""Request validation and answering many requests in one pass."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from proxlex.plans import requests
from proxlex.plans.associate import associate
from proxlex.plans.requests import batch_associate, validate_requests

T0 = datetime.datetime(2007, 1, 1)
# Made-up requests covering each validation rule.
REQUESTS = [
    (1, "capital", "1", None, None), (2, " capital", "0", None, None),
    (3, "New York", "0", None, None), (4, "CAPITAL", "01", 5, "2005"),
    (5, "Kernel", None, None, "2006"), (6, "capital", " 1", None, None),
    (7, "capital", "x", None, None), (8, "capital", "3", None, None),
    (9, "capital", "2", 0, None), (10, "capital", "2", 3, "1999"),
    (11, None, "0", None, None), (12, "", "0", None, None), (13, "capital", "-1", None, None),
    (14, "capital\n", "1", None, None), (15, "capital", "1\n", None, None),
]


def _requests(spark):
    return spark.createDataFrame([(*r, T0) for r in REQUESTS],
                                 "request_id long, target string, func_num string, top_n int, "
                                 "collection string, submitted_at timestamp")


def test_validation_rules(spark):
    got = {r.request_id: r for r in validate_requests(_requests(spark)).collect()}
    assert got[1].valid and got[1].weight == 1 and got[1].top_n == 100
    assert got[2].reason == "target" and got[3].reason == "target"
    assert got[14].reason == "target"
    assert got[4].valid and got[4].target == "capital" and got[4].weight == 1
    assert got[5].valid and got[5].target == "kernel" and got[5].weight == 0
    assert [got[i].reason for i in (6, 7, 8, 13, 15)] == ["weight"] * 5
    assert got[6].weight is None
    assert got[9].reason == "top_n" and got[9].top_n is None
    assert got[10].reason == "collection"
    assert got[11].reason == "target" and got[11].target is None
    assert got[12].reason == "target"


def test_batch_equals_one_query_per_request(spark):
    texts = ["capital city of the state", "the capital gains tax", "a kernel of truth",
             "kernel panic in the city", "nothing here at all", "", "capital capital x y z"]
    posts = spark.createDataFrame(
        [(t, "2005" if i % 2 else "2006", f"f{i}", i) for i, t in enumerate(texts)],
        "text string, collection string, source_file string, record_no long")
    reqs = _requests(spark)
    got = batch_associate(reqs, posts).collect()
    valid = validate_requests(reqs).where("valid").collect()
    for r in valid:
        scope = posts if r.collection is None else posts.where(F.col("collection") == r.collection)
        want = [(x["rank"], x.word, x.score) for x in associate(scope, r.target, r.weight, r.top_n)
                .collect()]
        mine = sorted((x["rank"], x.word, x.score) for x in got if x.request_id == r.request_id)
        assert mine == want, r.request_id


def test_joined_path_equals_inline_path(spark):
    from proxlex.plans.requests import ALL_SCOPE, answer_requests

    texts = ["capital city of the state", "the capital gains tax", "a kernel of truth",
             "kernel panic in the city", "capital capital x y z", ""]
    posts = spark.createDataFrame(
        [(t, "2005" if i % 2 else "2006", f"f{i}", i) for i, t in enumerate(texts)],
        "text string, collection string, source_file string, record_no long")
    reqs = spark.createDataFrame(
        [(1, "capital", 1, 5, ALL_SCOPE), (2, "kernel", 0, 3, "2005"), (3, "the", 2, 100, "2006")],
        "request_id long, target string, weight int, top_n int, scope string")
    inline = sorted(map(tuple, answer_requests(posts, reqs).collect()))
    for keys in ((), ("source_file", "record_no")):
        joined = answer_requests(posts, reqs, key_cols=keys, inline_targets=0)
        assert sorted(map(tuple, joined.collect())) == inline


def test_ranking_drift_is_empty_for_a_fresh_copy_and_shows_changes(spark):
    from proxlex.plans.requests import ranking_drift

    texts = ["capital city of the state", "the capital gains tax", "kernel of truth",
             "capital capital x y z", "nothing here"]
    posts = spark.createDataFrame(
        [(t, "2005" if i % 2 else "2006", f"f{i}", i) for i, t in enumerate(texts)],
        "text string, collection string, source_file string, record_no long")
    reqs = _requests(spark).where(F.col("request_id").isin(1, 4))
    fresh = batch_associate(reqs, posts)
    stored = fresh.select("request_id", (-F.col("score")).alias("neg_score"), "word")
    assert ranking_drift(reqs, posts, stored).count() == 0
    bumped = stored.withColumn(
        "neg_score", F.when(F.col("word") == "z", F.lit(-99.0)).otherwise(F.col("neg_score")))
    moved = ranking_drift(reqs, posts, bumped).collect()
    assert moved and any(r.word == "z" and r.stored_rank == 1 for r in moved)
    # a request that cannot run, and words stored beyond a request's own limit, are no drift
    more = stored.union(spark.createDataFrame([(9, -5.0, "tax"), (4, -1e-9, "zzz")], stored.schema))
    assert ranking_drift(_requests(spark).where("request_id IN (1, 4, 9)"), posts, more).count() == 0


def test_presence_only_batches_skip_positions_and_agree(spark):
    from proxlex.plans.requests import ALL_SCOPE, answer_requests

    texts = ["capital city of the state", "the capital gains tax", "kernel of the truth",
             "capital capital x y z", ""]
    posts = spark.createDataFrame(
        [(t, "2005" if i % 2 else "2006", f"f{i}", i) for i, t in enumerate(texts)],
        "text string, collection string, source_file string, record_no long")
    only0 = spark.createDataFrame(
        [(1, "capital", 0, 5, ALL_SCOPE), (2, "the", 0, 4, "2005")],
        "request_id long, target string, weight int, top_n int, scope string")
    mixed = only0.unionByName(spark.createDataFrame(
        [(3, "kernel", 1, 3, ALL_SCOPE)],
        "request_id long, target string, weight int, top_n int, scope string"))
    fast = sorted(map(tuple, answer_requests(posts, only0).collect()))
    full = sorted(r for r in map(tuple, answer_requests(posts, mixed).collect()) if r[0] != 3)
    assert fast == full


def test_equal_questions_are_ranked_once(spark, monkeypatch):
    posts = spark.createDataFrame([("2005", "the capital of the land", "f", 1), ("2006", "a capital idea", "f", 2)],
                                  "collection string, text string, source_file string, record_no long")
    # made-up requests: the same question many times, with lists of different lengths
    asked = spark.createDataFrame([(i, "capital", "1", 1 + i % 3, None, T0) for i in range(30)],
                                  _requests(spark).schema)
    ranked, first = [], requests.first_of_groups

    def counted(rows, *args):
        ranked.append(rows.count())
        return first(rows, *args)

    monkeypatch.setattr(requests, "first_of_groups", counted)
    got = batch_associate(asked, posts).collect()
    assert max(ranked) < 20
    lists = {i: [(r["rank"], r["word"]) for r in got if r["request_id"] == i] for i in range(30)}
    for i, own in lists.items():
        assert sorted(own) == sorted(lists[2])[:1 + i % 3] and len(own) == 1 + i % 3


def test_texts_of_one_large_part_are_spread(spark):
    texts = [f"capital word{i} " + "filler " * 300 for i in range(4000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    stats = requests.corpus_target_stats(docs, ["capital"], None)
    assert stats.select("word").distinct().count() == 4002
    assert "REBALANCE_PARTITIONS" in stats._jdf.queryExecution().executedPlan().toString()
