"""Near-equal lines against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from proxlex.llm import line_dedup
from proxlex.llm.crowds import links_in_crowds
from proxlex.llm.line_dedup import characters, drop_repeated_lines, repeated_lines, similar_lines, within_edits


def changed(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line))
        line[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "ab"[rng.randint(0, 1)]])
    return "".join(line)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_banded_distance(spark):
    rng = random.Random(8)
    pairs = []
    for _ in range(400):
        a = "".join(rng.choice("abé") for _ in range(rng.randint(6, 14)))
        b = changed(rng, a, rng.randint(0, 4))
        if abs(len(a) - len(b)) <= 1 and len(b) > 5:
            pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        got = df.select("a", "b", within_edits(characters(F.col("a")), characters(F.col("b")), edits)).collect()
        assert [r[2] for r in got] == [distance(r[0], r[1]) <= edits for r in got]


def corpus():
    rng = random.Random(9)
    bases = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(8, 40))) + "." for _ in range(25)]
    text = lambda: "\n".join(changed(rng, rng.choice(bases), rng.choice([0, 0, 1, 2, 3, 5]))
                             for _ in range(rng.randint(1, 8)))
    return [(i, text(), "s") for i in range(40)] + [(40, None, "s"), (41, "", "s"), (42, "\n \n", None),
                                                    (43, "ab\nab\n" + bases[0], "s")]


def test_classes_equal_all_pairs(spark):
    docs = corpus()
    places = [(i, n, line) for i, t, _ in docs for n, line in enumerate((t or "").split("\n")) if line.strip()]
    kinds = sorted({p[2] for p in places})
    label = {k: k for k in kinds}
    links = [(a, b) for a in kinds for b in kinds
             if a < b and min(len(a), len(b)) >= 12 and distance(a, b) <= 2]
    for _ in kinds:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    first = {}
    for i, n, line in places:
        first.setdefault(label[line], (i, n))
    want = {i: [n for j, n, line in places if j == i and first[label[line]] != (j, n)] for i, _, _ in docs}
    df = spark.createDataFrame(docs, "doc_id long, text string, line string")
    got = {r["doc_id"]: r["repeated"] for r in repeated_lines(df, min_chars=12).collect()}
    assert got == want
    kept = {r[0]: r[1] for r in drop_repeated_lines(df, min_chars=12).collect()}
    assert kept == {i: t and "\n".join(x for n, x in enumerate(t.split("\n")) if n not in want[i])
                    for i, t, _ in docs}
    assert repeated_lines(df.limit(0)).count() == 0


def test_classes_equal_all_pairs_where_two_lines_are_a_crowd(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD", 1)
    test_classes_equal_all_pairs(spark)


def joined(links):
    """The least line that links lead to, for every line."""
    label = {}
    for pair in links:
        group = {k for k in label if label[k] in {label.get(i, i) for i in pair}} | set(pair)
        label.update(dict.fromkeys(group, min(group)))
    return label


def test_crowds_are_joined_as_by_all_pairs(spark):
    rng = random.Random(4)
    base = "".join(rng.choice("abé ") for _ in range(16))
    lines = sorted({changed(rng, base, rng.choice([0, 1, 2, 3, 5, 7])) for _ in range(250)})
    for edits in (1, 2, 3):
        limits = [[edits] if len(line) > 16 else [1, edits] if len(line) > 14 else [1] for line in lines]
        want = joined((a, b) for a in range(len(lines)) for b in range(a) if any(
            distance(lines[a], lines[b]) <= n for n in set(limits[a]) & set(limits[b])))
        df = spark.createDataFrame(list(zip(range(len(lines)), lines, limits)), "id long, line string, limits array<int>")
        assert joined(map(tuple, links_in_crowds(df, edits).collect())) == want


def test_near_copies_get_links_in_proportion_to_their_number(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD", 64)
    rng = random.Random(5)
    base = "".join(rng.choice("abcdefgh ") for _ in range(90))
    # one line with a letter changed somewhere, made up for the test: all pairs are within two edits
    lines = sorted({base[:at] + c + base[at + 1:] for at in range(90) for c in "xyzw"})
    df = spark.createDataFrame([(line,) for line in lines], "line string").withColumn("id", F.xxhash64("line"))
    links = similar_lines(df).distinct().collect()
    assert len(set(joined(map(tuple, links)).values())) == 1 and len(links) < 20 * len(lines)


def test_short_lines_are_allowed_fewer_edits(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", 0)  # as with too many candidates to send to every task
    # menu lines with slips, made up for the test
    lines = ["Share this page.", "Share this page", "Shore this pages", "Menu", "Men", "Home, News, Contact",
             "Home News, Contact", "Home News Contacts", "a line of twenty-nine letters", "a line of twenty-nine letters.",
             "a line of twenty-nine letter"]
    kinds = {n: line for n, line in enumerate(lines)}
    want = {n for n, line in kinds.items() if any(
        distance(line, kinds[m]) <= 1 and min(len(line), len(kinds[m])) >= 12 for m in range(n))}
    df = spark.createDataFrame(list(kinds.items()), "doc_id long, text string")
    assert {r["doc_id"] for r in repeated_lines(df).where("n_repeated = 1").collect()} == want == {1, 6, 9, 10}


def test_rows_without_a_key_or_with_the_same_one_are_told_apart(spark):
    # made up for the test: two documents share key 5, one has none, one came twice
    rows = [("5", "a line that only this text has\nthe footer of all our pages"),
            ("5", "another line found nowhere else\nthe footer of all our pages"),
            (None, "the text without a key is kept\nthe footer of all our page"),
            ("7", "delivered twice, word for word"), ("7", "delivered twice, word for word"), ("8", None)]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    found = sorted((r["doc_id"] or "", r["n_lines"], r["repeated"]) for r in repeated_lines(df).collect())
    assert found == [("", 2, [1]), ("5", 2, []), ("5", 2, [1]), ("7", 1, []), ("7", 1, [0]), ("8", 0, [])]
    kept = [r["text"] for r in drop_repeated_lines(df).collect()]
    lines = sorted(line for text in kept if text for line in text.split("\n"))
    assert lines == sorted(["a line that only this text has", "another line found nowhere else",
                            "the text without a key is kept", "the footer of all our pages",
                            "delivered twice, word for word"])
    assert len(kept) == 6
