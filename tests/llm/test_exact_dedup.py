"""Exact duplicates against texts compared as strings."""

import hashlib
import re
from collections import defaultdict

from proxlex.llm.exact_dedup import drop_exact_duplicates, duplicate_groups


def rows():
    long = "abcdefghij" * 7
    texts = ["a b c", "abc", "a b\tc ", None, "", " \n", long, long + "x", "x" + long,
             long[:35] + " " + long[35:], "é\x0bè", "éè", " ", "abcd" * 2, "abcd" * 3,
             "abcd" * 4, "abcd", "efgh" + "abcd"]
    return [(i, t, "s") for i, t in enumerate(texts)] + [(6, long, "s")]


def test_groups_equal_plain_comparison(spark):
    data = rows()
    groups = defaultdict(list)
    normal = lambda t: re.sub("[\x20\x09-\x0D]", "", t or "")
    for i, t, _ in data:
        groups[normal(t)].append((-len(t or ""), i))
    want = sorted((i, min(groups[normal(t)])[1], len(groups[normal(t)]),
                   hashlib.sha256(normal(t).encode()).hexdigest()) for i, t, _ in data)
    docs = spark.createDataFrame(data, "doc_id long, text string, name string")
    got = duplicate_groups(docs, block_chars=4)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got.collect()) == want
    assert got.where("kept").count() == len(groups)


def test_dropping_keeps_columns_and_one_row_a_group(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, name string")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 7, 8, 9, 10, 12, 13, 14, 15, 16, 17]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert duplicate_groups(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
