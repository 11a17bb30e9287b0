"""Tokenising, target checks, weights and the association score."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import docs
from proxlex.functions.text import normalize_target
from proxlex.functions.weights import resolve
from proxlex.operators.tokens import tokenize
from proxlex.plans.associate import association_scores


def test_tokens_are_ascii_word_runs_lowered_after_matching(spark):
    df = docs(spark, ["Don't re-examine café a_b 3.14"])
    words = [r.word for r in tokenize(df).orderBy("pos").collect()]
    assert words == ["don", "t", "re", "examine", "caf", "a_b", "3", "14"]


def test_non_ascii_letters_that_lower_to_ascii_still_separate(spark):
    # U+212A (Kelvin sign) and U+0130 lower-case into ASCII letters, but they
    # are not token characters, so they only split tokens.
    df = docs(spark, ["\u212aelvin x\u0130y ok\ufffdno"])
    words = [r.word for r in tokenize(df).orderBy("pos").collect()]
    assert words == ["elvin", "x", "y", "ok", "no"]


def test_empty_and_null_texts_have_no_tokens(spark):
    df = docs(spark, ["", None, "   ", "a"])
    assert [r.word for r in tokenize(df).collect()] == ["a"]


@pytest.mark.parametrize("raw,norm", [("CAPITAL", "capital"), ("\u212aernel", "kernel"),
                                      ("a_1", "a_1")])
def test_targets_are_lowered(raw, norm):
    assert normalize_target(raw) == norm


@pytest.mark.parametrize("bad", [None, "", " capital", "New York", "don't", "café", "a-b"])
def test_targets_that_are_not_one_token_fail_before_any_job(bad):
    with pytest.raises(ValueError):
        normalize_target(bad)


@pytest.mark.parametrize("bad", [3, -1, "x", "3", True])
def test_unknown_weights_fail(bad):
    with pytest.raises(ValueError):
        resolve(bad)


SCORING = [
    (0, "randy", 3, 5, 0.795581376086344), (0, "krste", 1, 2, 0.0),
    (1, "randy", 5.5, 5, 5.4497091473962005), (1, "krste", 2, 2, 0.33302465198892944),
    (2, "randy", 6.414213562373095, 5, 8.235170640926288),
    (2, "krste", 2, 2, 0.33302465198892944),
]


@pytest.mark.parametrize("weight,word,s,a,score", SCORING)
def test_worked_scoring_example(spark, weight, word, s, a, score):
    df = docs(spark, ["Randy, Krste, Dave", "Randy, Dave, Randy", "Randy, Krste, Randy"])
    got = {r.word: r for r in association_scores(df, "Dave", weight).collect()}
    assert "dave" not in got
    assert math.isclose(got[word].weight_sum, s, rel_tol=1e-12)
    assert got[word].occurrences == a
    assert math.isclose(got[word].score, score, rel_tol=1e-12, abs_tol=1e-15)


def test_absent_target_scores_every_word_zero(spark):
    df = docs(spark, ["alpha beta", "beta gamma"])
    scores = association_scores(df, "delta", 1).collect()
    assert len(scores) == 3 and all(r.score == 0.0 for r in scores)
    assert sum(r.occurrences for r in scores) == 4


def test_custom_weight_callable(spark):
    df = docs(spark, ["a t b c"])
    got = {r.word: r.weight_sum for r in
           association_scores(df, "t", lambda d: F.lit(2.0) * d).collect()}
    assert got == {"a": 2.0, "b": 2.0, "c": 4.0}
