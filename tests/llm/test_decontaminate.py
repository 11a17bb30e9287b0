"""Benchmark passages against a plain search, word by word."""

import hashlib
import random
import re

from proxlex.llm.decontaminate import benchmark_overlap, find_passages, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for i in range(max(1, len(w) - 9) if w else 0):
            window = w[i:i + 10]
            for j in range(len(own) - len(window) + 1):
                if own[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return (len(own), len(hit), len(found),
            hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))


def tables(spark):
    rng = random.Random(5)
    vocabulary = ["a", "B", "c", "É1", "dd", "e"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([14, 10, 3, 1, 0, 25, 12])]
    items += [(7, None), (0, items[0][1]), (11, "x-y z"), (100, items[5][1][10:60])]
    docs = [(i, text(rng.randint(0, 60)), "s") for i in range(60)]
    docs += [(60, None, None), (61, "", "s"), (62, "q " * 50 + items[0][1].upper() + "!", "s"),
             (63, items[5][1] + " q " + items[5][1], "s"), (64, "X,y;Z", "s"), (65, "q", "s")]
    return (docs, items, spark.createDataFrame(docs, "doc_id long, text string, _items string"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_overlap_equals_a_plain_search(spark):
    docs, items, d, b = tables(spark)
    got = {r[0]: tuple(r)[1:] for r in benchmark_overlap(d, b).collect()}
    assert got == {i: plain(t, items) for i, t, _ in docs}


def test_blocks_of_the_benchmark_give_the_same_passages(spark):
    _, _, d, b = tables(spark)
    whole = sorted(map(str, find_passages(d, b, keep=["doc_id"]).collect()))
    assert whole == sorted(map(str, find_passages(d, b, keep=["doc_id"], block_items=3).collect()))


def test_removal_keeps_clean_rows_and_columns(spark):
    docs, items, d, b = tables(spark)
    b = b.where("item_id IN (0, 5)")
    items = [x for x in items if x[0] in (0, 5)]
    kept = remove_contaminated(d, b)
    assert kept.columns == d.columns
    assert sorted(r[0] for r in kept.collect()) == [i for i, t, _ in docs if not plain(t, items)[4]]


def test_empty_tables(spark):
    _, _, d, b = tables(spark)
    assert benchmark_overlap(d.limit(0), b).count() == 0
    assert not any(r["contaminated"] for r in benchmark_overlap(d, b.limit(0)).collect())
