"""Groups of near copies against a comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from proxlex.llm.odd_sketches import most_apart, near_copies, sample


def pair_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()


def plain_groups(texts):
    sets = [pair_set(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = label[a], label[b]
                label = [min(x, y) if v in (x, y) else v for v in label]
    return [(len(s), v) for s, v in zip(sets, label)]


def corpus():
    rng = random.Random(11)
    word = lambda: f"w{rng.randint(0, 300)}"
    texts = [None, "", " \n", "one", "ONE", "one two", "One  two", "one two three", "a b c d e f", "a b c d e g"]
    for _ in range(14):
        copy = [word() for _ in range(rng.choice([5, 40, 120]))]
        for _ in range(rng.randint(1, 14)):  # chains: every copy is made from the one before
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts + texts[12:18]


def test_groups_equal_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r["doc_id"]: r for r in near_copies(docs).collect()}
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == plain_groups(texts)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_missing_and_repeated_keys_lose_no_link(spark):
    base = [f"w{i}" for i in range(60)]
    near = [*base[:-1], "x"]
    rows = [(None, " ".join(base)), ("b", " ".join(near)), ("a", "some other text"), ("a", " ".join(["y", *base])),
            (None, "stands alone"), (None, None)]
    got = near_copies(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"] or "", r["component_id"] or "", r["n_shingles"], r["kept"]) for r in got) == [
        ("", "", 0, True), ("", "", 1, True), ("", "a", 59, False), ("a", "a", 2, True), ("a", "a", 60, True),
        ("b", "a", 59, False)]


def test_large_group_and_long_texts(spark):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(600):
        copy = list(base)
        for _ in range(8):
            copy[rng.randrange(len(copy))] = f"x{rng.random()}"
        rows.append((i, " ".join(copy)))
    long = " ".join(f"v{i}" for i in range(200_000))
    rows += [(1000, long), (1001, long + " end"), (1002, long[:len(long) // 2])]
    got = {r["doc_id"]: r["component_id"] for r in near_copies(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**{i: 0 for i in range(600)}, 1000: 1000, 1001: 1000, 1002: 1002}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r["component_id"] for r in near_copies(docs).orderBy("doc_id").collect()] == [1, 2]
    assert near_copies(docs.limit(0)).count() == 0


def test_sketches_of_similar_sets_stay_within_the_limit(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        size = int(rng.choice([20, 200, 500, 560, 3000]))
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for shared, similar in ((0.89, True), (0.5, False)):
            b = np.concatenate([a[:-(-size * int(100 * shared) // 100)],
                                rng.integers(0, 1 << 63, size - -(-size * int(100 * shared) // 100), dtype=np.uint64)])
            _, (x, y) = sample(np.concatenate([np.sort(a), np.sort(b)]), np.array([0, size, 2 * size]))
            rows.append((similar, size, len(b), sum(int(v).bit_count() for v in (x ^ y).view(np.uint64))))
    judged = spark.createDataFrame(rows, "similar boolean, n int, m int, apart int").withColumn(
        "close", F.col("apart") <= most_apart(F.col("n"), F.col("m"), 80))
    assert judged.where("similar <> close").count() == 0
