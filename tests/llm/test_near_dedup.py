"""Groups of similar documents against a comparison of all pairs."""

import random
import re

from proxlex.operators.components import connected_components
from proxlex.llm.near_dedup import drop_near_duplicates, similar_groups


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_groups(docs):
    sets = {i: shingle_set(t) for i, t in docs}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if (sets[a] and sets[b] and label[a] < label[b]
                        and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])):
                    label[b] = label[a]
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


def corpus():
    rng = random.Random(3)
    word = lambda: f"w{rng.randint(0, 400)}"
    passage = [word() for _ in range(12)]
    texts = [None, "", " \n", "one", "ONE", "one two three", "one two  three", "a b c d e", "a b c d"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([12, 60, 150]))] + passage
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += texts[20:25]
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark):
    docs = corpus()
    got = similar_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == plain_groups(docs)


def test_one_document_of_each_group_stays(spark):
    docs = corpus()
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int")
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r[0] for r in kept.collect()) == sorted(
        {group for _, group in plain_groups(docs).values()})


def test_documents_without_a_key_stay_unless_similar(spark):
    rows = [(None, "one two three four five"), (None, "six seven eight nine ten"), (None, None),
            (3, "ONE two three four five"), (4, "a b c d e"), (4, "f g h i j"), (None, "six seven eight  nine ten")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r[0] or 0, " ".join((r[1] or "").split())) for r in kept) == [
        (0, ""), (0, "six seven eight nine ten"), (3, "ONE two three four five"), (4, "a b c d e"), (4, "f g h i j")]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["label"] for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}
