"""Texts in pieces, cut anywhere, against the same texts as one value."""

import bz2
import math
import random
import re
from collections import Counter

import pytest

from proxlex import jobs
from proxlex.plans.long_texts import associate_long
from proxlex.sources.archives import read_pieces
from proxlex.sources.long_texts import text_segments

MARKER = "---END.OF.DOCUMENT---"


def whole_tokens(raw):
    lines = re.split(r"\r\n|\r|\n", raw.decode("latin-1"))
    return [w.lower() for line in lines if not line.startswith(MARKER) for w in re.findall("[A-Za-z0-9_]+", line)]


def texts():
    rng = random.Random(6)
    word = lambda: rng.choice(["capital", "Capital", "a", "b", "city", "über", "x_1", "longword" * 5])
    out = {}
    for i in range(8):
        parts = []
        for _ in range(rng.randint(0, 120)):
            parts.append(rng.choice([word(), word(), MARKER, " " + MARKER, f"{MARKER} capital", "---END.OF", ""]))
            parts.append(rng.choice([" ", " ", "\n", "\r\n", "\r", ", "]))
        out[f"t{i}.txt"] = "".join(parts).encode("latin-1")
    return out | {"one.txt": b"a" * 50, "line.txt": b"capital " * 3 + b"b " * 40, "none.txt": b"no target",
                  "two.txt.bz2": b"first capital\n" + b"second city " * 30}


def cut(files, size):
    rng = random.Random(size)
    rows = []
    for path, raw in files.items():
        if path.endswith(".bz2"):  # two joined streams and bytes that belong to none
            raw = bz2.compress(raw[:14]) + bz2.compress(raw[14:]) + b"rest"
        at = sorted({0, len(raw), *(rng.randint(0, len(raw)) for _ in range(len(raw) // size))})
        parts = [raw[a:b] for a, b in zip(at, at[1:])] or [b""]
        rows += [(path, i, len(parts), bytearray(p)) for i, p in enumerate(parts)]
    return rows + rows[:5]


@pytest.mark.parametrize("size", [3, 25])
def test_cuts_change_nothing(spark, size):
    files = texts()
    broken = [("cut.txt", 1, 2, bytearray(b"capital")), ("bad.bz2", 0, 1, bytearray(b"BZh9 made up for the test"))]
    pieces = spark.createDataFrame(cut(files, size) + broken, "path string, piece_no long, pieces long, content binary")
    got = {}
    for row in text_segments(read_pieces(pieces)[0]).orderBy("path", "segment_no").collect():
        got.setdefault(row["path"], []).extend(w.lower() for w in re.findall("[A-Za-z0-9_]+", row["text"]))
    assert {p: w for p, w in got.items() if w} == {p: whole_tokens(raw) for p, raw in files.items() if whole_tokens(raw)}

    total, weight = Counter(), Counter()
    for raw in files.values():
        words = whole_tokens(raw)
        at = [i for i, w in enumerate(words) if w == "capital"]
        for i, w in enumerate(words):
            if w != "capital":
                total[w] += 1
                weight[w] += 1 + 1 / min(abs(i - j) for j in at) if at else 0
    want = {w: weight[w] * math.log(weight[w]) ** 3 / n if weight[w] else 0.0 for w, n in total.items()}
    ranked, state = associate_long(pieces, "Capital")
    rows = ranked.collect()
    assert {r["word"]: r["score"] for r in rows} == pytest.approx(want)
    assert [r["rank"] for r in rows] == list(range(1, len(want) + 1))
    assert {(r["path"], r["reason"]) for r in state.where("reason IS NOT NULL").collect()} == {
        ("cut.txt", "incomplete"), ("bad.bz2", "damaged")}


def test_job_checks_its_target_first(spark, odd):
    with pytest.raises(ValueError):
        jobs.associate_long_texts(spark, "/no/such/folder", "two words")
    assert jobs.associate_long_texts(spark, odd).count() == 100
