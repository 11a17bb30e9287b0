"""Topics: distributions over all words, under which the texts are likelier than under the corpus's word shares."""

from collections import Counter

import numpy as np

from proxlex.plans.topics import learn_topics, shares_of_new, write_topics

# made up for the test: two subjects, a word found once, and texts without words
SEA = "ship sail harbour wave anchor captain"
KITCHEN = "oven flour butter sugar spoon recipe"


def likelihood_gain(texts, weights):
    """Mean log probability of a token under each text's best mixture, less that under the words' overall shares.

    ``weights`` has a row for each topic and a column for each word of the sorted vocabulary.
    """
    counts = Counter(word for text in texts for word in text)
    column = {word: i for i, word in enumerate(sorted(counts))}
    total, gain = sum(counts.values()), 0.0
    for text in texts:
        words = Counter(text)
        times = np.array(list(words.values()), dtype=float)
        likely = weights[:, [column[w] for w in words]]
        mixture = np.full(len(weights), 1 / len(weights))
        for _ in range(60 if text else 0):
            mixture = mixture * (likely @ (times / (mixture @ likely))) / times.sum()
        gain += times @ (np.log(mixture @ likely) - np.log([counts[w] / total for w in words])) if text else 0
    return gain / total


def test_topics_tell_subjects_apart(spark, scratch):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice((SEA if i % 2 else KITCHEN).split(), 30)) for i in range(60)]
    rows = list(enumerate([*texts, texts[0] + " Nutmeg", "", None, "!?"]))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = write_topics(df, f"{scratch}/topics", 2).collect()
    words = sorted({r["word"] for r in out})
    assert words == sorted([*SEA.split(), *KITCHEN.split(), "nutmeg"]) and len(out) == 2 * len(words)
    weights = np.zeros((2, len(words)))
    for r in out:
        weights[r["topic"], words.index(r["word"])] = r["weight"]
    assert (weights >= 0).all() and np.allclose(weights.sum(axis=1), 1)
    assert likelihood_gain([(t or "").replace("!?", "").lower().split() for _, t in rows], weights) > 0.4

    shares = {r["doc_id"]: r["shares"] for r in spark.read.parquet(f"{scratch}/topics/shares").collect()}
    assert len(shares) == len(rows) and shares[61] is shares[62] is shares[63] is None
    new = spark.createDataFrame([(1, "the ship and its captain sail", "x"), (2, "butter flour sugar", "y"),
                                 (3, "nothing known", "z")], "doc_id long, text string, shares string")
    got = {r["doc_id"]: np.argmax(r["shares"]) if max(r["shares"]) > 0.6 else None
           for r in shares_of_new(new, f"{scratch}/topics").collect()}
    assert got == {1: np.argmax(shares[1]), 2: np.argmax(shares[0]), 3: None}


def test_a_model_is_a_table_of_the_most_frequent_words(spark):
    df = spark.createDataFrame([(SEA,), (SEA,), (KITCHEN + " Nutmeg",), (KITCHEN,), (None,)], "text string")
    rows = learn_topics(df, 2, words=12).collect()
    assert sorted(r["word"] for r in rows) == sorted([*SEA.split(), *KITCHEN.split()])
    assert np.allclose(np.sum([r["weights"] for r in rows], axis=0), 1)
