"""Nearest and lagged distances: worked examples and brute force on random documents."""

from __future__ import annotations

import random

import pytest

from conftest import docs
from proxlex.operators.distance import both_distances, nearest_distance


def _rows(df):
    return [(r.doc_id, r.pos, r.word, r.distance) for r in
            df.orderBy("doc_id", "pos").collect()]


def test_worked_distance_example(spark):
    df = docs(spark, ["The fat cat did not like the skinny cat."])
    got = _rows(nearest_distance(df, "cat", keep=["doc_id"]))
    assert [g[1] for g in got] == [0, 1, 3, 4, 5, 6, 7]
    assert [g[3] for g in got] == [2, 1, 1, 2, 3, 2, 1]


EDGE = [
    ("cat cat x", [1], [1]),
    ("cat cat cat x y", [1, 2], [2, 2]),
    ("cat x cat cat y", [1, 1], [1, 2]),
    ("cat cat cat cat x y z", [1, 2, 3], [3, 3, 3]),
    ("x y", [None, None], [None, None]),
    ("cat", [], []),
    ("", [], []),
    (None, [], []),
]


@pytest.mark.parametrize("text,exact,lagged", EDGE)
def test_edge_cases_exact_and_lagged(spark, text, exact, lagged):
    df = docs(spark, [text])
    assert [r[3] for r in _rows(nearest_distance(df, "cat", keep=["doc_id"]))] == exact
    assert [r[3] for r in _rows(nearest_distance(df, "cat", keep=["doc_id"],
                                                 mode="lagged"))] == lagged


def brute_exact(tokens, target):
    ts = [i for i, w in enumerate(tokens) if w == target]
    return [(i, w, min(abs(i - t) for t in ts) if ts else None)
            for i, w in enumerate(tokens) if w != target]


def brute_cursor(tokens, target):
    """The cursor walk as specified: one step at most per non-target token."""
    ts = [i for i, w in enumerate(tokens) if w == target]
    out, c = [], 0
    for p, w in enumerate(tokens):
        if w == target:
            continue
        if not ts:
            out.append((p, w, None))
            continue
        if c < len(ts) - 1 and abs(p - ts[c]) > abs(p - ts[c + 1]):
            c += 1
        out.append((p, w, abs(p - ts[c])))
    return out


def test_random_documents_against_brute_force(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(300):
        n = rng.randint(0, 40)
        texts.append(" ".join(rng.choice(["t", "t", "a", "b", "c"]) for _ in range(n)))
    df = docs(spark, texts)
    got = {}
    for r in both_distances(df, "t", keep=["doc_id"]).collect():
        got.setdefault(r.doc_id, []).append((r.pos, r.word, r.distance, r.lagged_distance))
    for i, text in enumerate(texts):
        toks = text.split()
        exact = brute_exact(toks, "t")
        cursor = brute_cursor(toks, "t")
        rows = sorted(got.get(i, []))
        assert [(p, w, d) for p, w, d, _ in rows] == exact
        assert [(p, w, c) for p, w, _, c in rows] == cursor


def test_unknown_mode_fails(spark):
    with pytest.raises(ValueError):
        nearest_distance(docs(spark, ["a"]), "a", mode="fast")
