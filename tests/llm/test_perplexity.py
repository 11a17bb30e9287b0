"""Language-model scores: exact counts, a proper distribution, and held-out texts."""

import os
import re
from collections import Counter
from math import isclose, log10

import numpy as np

from proxlex.llm.perplexity import STRENGTH, learn, score_texts, scores_of_tables


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


def test_counts_and_base_score(spark):
    texts = ["the cat sat", "The dog sat on the mat", None, "", "the the the cat", "é x", "new words the"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r["doc_id"]: r for r in score_texts(docs, docs.where("doc_id < 6"), frequent_words=3).collect()}
    count = Counter(w for t in texts[:6] for w in words(t))
    total = sum(count.values())
    assert set(got) == set(range(7))
    for i, t in enumerate(texts):
        own = words(t)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (
            len(own), sum(count[w] > 0 for w in own), total)
        base = sum(log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["score"] < 0


def test_probabilities_after_every_word_sum_to_one(spark):
    rng = np.random.default_rng(1)
    tokens = (rng.zipf(1.5, 3000) % 40).tolist()
    count = Counter(zip(tokens, tokens[-1:] + tokens[:-1]))
    pairs = spark.createDataFrame([(w, c, n) for (w, c), n in count.items()], "word long, context long, n long")
    words, seated, unseen = learn(pairs)
    words = {r["word"]: r for r in words.collect()}
    more = {(r["word"], r["context"]): r["seated"] for r in seated.collect()}
    assert set(words) == set(tokens) and set(more) == set(count)
    assert {w: r["n"] for w, r in words.items()} == Counter(tokens)
    for c, of in words.items():
        chances = [r["parent"] + more.get((w, c), 0) for w, r in words.items()]
        assert isclose((sum(chances) + unseen) * of["own"] / (STRENGTH + of["n"]), 1, rel_tol=1e-9)


def test_rare_words_are_contexts_of_their_own(spark):
    texts = [f"the left{i} right{i} of" for i in range(30) for _ in range(4)]
    asked = [f"the left{i} right{(i + move) % 30} of" for move in (0, 1) for i in range(30)]
    learn_from = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    few, many = ({r["doc_id"]: r["score"] for r in score_texts(docs, learn_from, frequent_words=n).collect()}
                 for n in (3, 50))
    assert all(few[i] > few[i + 30] + 1 for i in range(30))
    assert all(isclose(few[i], many[i], rel_tol=1e-9) for i in few)


def test_held_out_texts_are_likelier_than_by_counts(spark, data_root):
    got = scores_of_tables(spark, os.path.join(data_root, "sf0.1")).where("held_out").toPandas()
    assert (got["score"] > got["base_score"]).mean() > 0.9


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs.limit(0), docs).count() == 0
    assert score_texts(docs, docs.limit(0)).first()["n_known"] == 0
