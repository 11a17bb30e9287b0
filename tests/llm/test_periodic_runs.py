"""Runs of repeated words against a search of every start and period."""

import hashlib
import random

import pytest

from proxlex.llm.periodic_runs import find_runs, summarise_runs


def plain_runs(words, least=6, times=4):
    found, n = [], len(words)
    for period in range(1, n // times + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smaller = any(all(stretch[i] == stretch[i - p] for i in range(p, len(stretch)))
                          for p in range(1, period))
            if end - start >= max(least, times * period) and not smaller:
                found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(5)
    out = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "a b a b a b a b c c c c c c",
           "x " * 100, "a\x1fb " * 9, "é é " * 8, "a a a b " * 7 + "a a a"]
    for _ in range(120):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 12))]
        for _ in range(rng.randint(0, 4)):
            cycle = [rng.choice("abcd") for _ in range(rng.randint(1, 9))]
            words += (cycle * rng.randint(1, 7))[:rng.randint(1, 60)]
        out.append("  ".join(words))
    return out


def test_runs_equal_a_search_of_all_periods(spark):
    rows = [(i if i % 7 else None, t, "own") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows + rows[:6], "doc_id long, text string, runs string")
    found = find_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = found.collect()
    assert len(got) == len(rows) + 6
    for row in got:
        words = [w.decode() for w in (row["text"] or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary_takes_the_first_of_the_longest_runs(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "a b"), (3, None)],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r for r in summarise_runs(find_runs(docs)).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(got[1]) == (1, 2, 0, 6, 1, 6000, digest("0,6,1\n7,6,1\n"), digest("a b c"))
    assert tuple(got[2]) == (2, 0, None, None, None, None, digest(""), digest("a b"))
    assert tuple(got[3]) == (3, 0, None, None, None, None, digest(""), digest(""))


def test_very_long_and_missing_texts(spark):
    long = " ".join(f"w{i}" for i in range(150_000)) + " x y z" * 50_000
    docs = spark.createDataFrame([(1, long)], "doc_id long, text string")
    row = find_runs(docs).collect()[0]
    assert [tuple(r) for r in row["runs"]] == [(150_000, 150_000, 3)]
    assert len(row["collapsed"].split()) == 150_003
    assert find_runs(docs.limit(0)).count() == 0


def test_shorter_runs_on_request(spark):
    docs = spark.createDataFrame([(t,) for t in texts()], "text string")
    for row in find_runs(docs, least_words=2, least_times=3).collect():
        words = [w.decode() for w in (row["text"] or "").encode().split()]
        assert [tuple(r) for r in row["runs"]] == plain_runs(words, 2, 3)
    with pytest.raises(ValueError):
        find_runs(docs, least_times=2)
