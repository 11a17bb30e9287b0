"""The best documents of the search against scores of every document."""

import math
import random
import re

import numpy as np

from proxlex.llm import ranked_search
from proxlex.llm.ranked_search import index_documents, packed, search, unpacked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, results=20):
    words = [(key, terms(text)) for key, text in docs]
    count, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    df = {}
    for _, own in words:
        for term in set(own):
            df[term] = df.get(term, 0) + 1
    out = []
    for item, text in items:
        scores = []
        for key, own in words:
            norm, score = 75 + 25 * len(own) * count // max(1, total), 0
            for term in terms(text):
                tf = own.count(term)
                if tf:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df[term] + 1)))
                    score += weight * (10 ** 9 * tf // (1000 * tf + 12 * norm))
            if score:
                scores.append((-score, key is None, key, score))
        out += [(item, rank, s[2], s[3]) for rank, s in enumerate(sorted(scores)[:results], 1)]
    return out


def corpus(n, seed=1):
    rng = random.Random(seed)
    word = lambda: f"w{int(rng.paretovariate(0.7))}"
    texts = [" ".join(word() for _ in range(rng.choice([1, 5, 40, 200]))) for _ in range(n)]
    return list(enumerate(texts + ["", None, "!?", "W1 w1,w1", "Éa Éa éa w2"] + texts[:9]))


def found(spark, docs, items, kind="long", **more):
    index = index_documents(spark.createDataFrame(docs, f"doc_id {kind}, text string")).persist()
    got = search(index, spark.createDataFrame(items, "item_id string, text string"), **more)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, got.collect()))


def test_results_equal_scores_of_all_documents(spark, monkeypatch):
    docs = corpus(900)
    items = [("a", "w1 w2 w3 w3 w40 w7"), ("b", "W55 w1"), ("c", None), ("d", "no such term"), ("e", "Éa"), ("f", "w1"),
             *[(f"i{i}", docs[i * 7][1]) for i in range(25)]]
    assert found(spark, docs, items) == sorted(plain_search(docs, items))
    # small shards, windows and query parts
    for name, value in (("SHARD_DOCUMENTS", 300), ("FIRST_WINDOW", 16), ("QUERY_TERMS", 100)):
        monkeypatch.setattr(ranked_search, name, value)
    assert found(spark, docs, items, results=5) == sorted(plain_search(docs, items, 5))


def test_missing_and_repeated_keys(spark):
    docs = [(None, "x y"), ("b", "x y"), ("a", "x y"), ("a", "x y"), ("c", "z " * 70_000), ("d", "q")]
    items = [("one", "x z"), ("one", "x z")]
    got = found(spark, docs, items, "string")
    assert [r[2] for r in got if r[1] == 1] == ["c", "c"]
    assert [r[2] for r in got][::2] == ["c", "a", "a", "b", None]


def test_empty_tables(spark):
    assert found(spark, [], [("a", "w1")]) == []
    assert found(spark, [(1, "w1")], []) == []
    assert found(spark, [(1, None)], [("a", "w1")]) == []


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2 ** 21, 2 ** 31], dtype=np.int64)
    assert unpacked(packed(values)[0]).tolist() == values.tolist()
