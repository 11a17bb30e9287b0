"""Associations of all words, concepts and phrases against plain counting."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from proxlex import jobs
from proxlex.plans import thesaurus as th
from proxlex.testing.compare import duckdb_rows, same_rows


def corpus():
    rng = random.Random(8)
    texts = [None, "", "alone", "a a a a", "The the THE cat", "x_1-y"]
    return texts + [" ".join(f"w{int(rng.paretovariate(1))}" for _ in range(rng.randint(1, 60))) for _ in range(80)]


def plain_thesaurus(texts, k, n):
    rows = [(t or "").lower().replace("-", " ").split() for t in texts]
    total, near = Counter(w for r in rows for w in r), Counter()
    for row in rows:
        for i, word in enumerate(row):
            near.update((t, word) for t in set(row[max(0, i - k):i + k + 1]) - {word})
    listed = defaultdict(list)
    for (target, word), s in near.items():
        score = round(s * math.log(s) ** 3 / total[word], 9)
        if score > 0:
            listed[target].append((-score, word))
    return {(t, i, w, -s) for t, found in listed.items() for i, (s, w) in enumerate(sorted(found)[:n], 1)}


@pytest.mark.parametrize("k,n", [(5, 10), (1, 2)])
def test_thesaurus_equals_plain_counting(spark, k, n):
    docs = spark.createDataFrame([(t,) for t in corpus()], "text string")
    got = {tuple(r) for r in th.thesaurus(docs, k, n).collect()}
    want = plain_thesaurus(corpus(), k, n)
    assert {r[:3] for r in got} == {r[:3] for r in want}
    assert {r[:3]: r[3] for r in got} == pytest.approx({r[:3]: r[3] for r in want})


def test_stored_thesaurus_is_looked_up_by_target(spark, scratch):
    listed = spark.createDataFrame([("b", 2, "y", 1.0), ("b", 1, "x", 2.0), ("a", 1, "b", 1.0)],
                                   "target string, rank long, word string, score double")
    th.write_thesaurus(listed, f"{scratch}/t")
    assert [r["word"] for r in th.related_words(spark, f"{scratch}/t", "B").collect()] == ["x", "y"]
    with pytest.raises(ValueError):
        th.related_words(spark, f"{scratch}/t", "two words")


def test_concepts_need_links_in_both_directions(spark):
    listed = spark.createDataFrame(
        [("a", 1, "b", 1.0), ("b", 1, "a", 1.0), ("b", 2, "c", 1.0), ("c", 3, "b", 1.0), ("d", 1, "a", 1.0),
         ("e", 1, "f", 1.0), ("f", 4, "e", 1.0)], "target string, rank long, word string, score double")
    assert sorted(map(tuple, th.word_concepts(listed).collect())) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]
    assert th.word_concepts(listed.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tables_match_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    for job, sql in ((jobs.association_thesaurus, th.THESAURUS_SQL), (jobs.corpus_phrases, th.PHRASES_SQL)):
        df = job(spark, folder)
        columns, want = duckdb_rows(folder, sql)
        assert df.columns == columns
        ok, message = same_rows([tuple(r) for r in df.collect()], want)
        assert ok, message


def test_a_task_merges_equal_pairs_of_all_its_texts():
    texts = pa.array([["a", "b"], [], ["b", "a", "b"]], pa.list_(pa.string()))
    batches = [pa.RecordBatch.from_arrays([texts], ["_a"])] * 2
    rows = [row for batch in th._pair_counts(5)(batches) for row in batch.to_pylist()]
    assert sorted((r["target"], r["word"], r["near"]) for r in rows) == [("a", "b", 6), ("b", "a", 4)]


def test_texts_of_one_part_are_spread_before_pairs_are_counted(spark):
    # Made-up texts in which a word stands on both sides of another, and in the next text.
    docs = spark.createDataFrame([("a b a a",), ("b c",), (None,), ("a b a a",)], "text string").coalesce(1)
    near = th.near_words(docs, 2)
    assert "REBALANCE_PARTITIONS" in near._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, near.collect())) == [("a", "b", 2), ("b", "a", 6), ("b", "c", 1), ("c", "b", 1)]
