"""Files in pieces give the documents of whole files, wherever they are cut."""

from __future__ import annotations

import bz2
import datetime

import pytest

from proxlex.plans import corpus

M = b"---END.OF.DOCUMENT---"
# Made-up file with every kind of line end, empty lines, a marker with text after it and a tail.
BODY = b"a b\r\nc\r\r\n\n" + M + b" junk\r\n" + M + b"\r\xe9 x " + M + b"\n" + M + b"\ntail \xff end"
DAY = datetime.datetime(2020, 1, 1)


def _pieces(path, content, size):
    cuts = [content[i:i + size] for i in range(0, len(content), size)] or [b""]
    return [(path, i, len(cuts), bytearray(c)) for i, c in enumerate(cuts)]


def _import(spark, rows):
    docs, state = corpus.import_archives(spark.createDataFrame(
        rows, "path string, piece_no long, pieces long, content binary"), block_lines=3)
    return sorted(map(tuple, docs.collect())), {r.path: r.reason for r in state.collect()}


def test_cuts_do_not_matter(spark):
    packed = bz2.compress(BODY)
    whole = {"end.txt": BODY + b"\n", "packed.bz2": packed}
    whole |= {f"cut{size}.txt": BODY for size in (1, 2, 3, 7, 1000)}
    files = spark.createDataFrame([(p, DAY, len(c), bytearray(c)) for p, c in whole.items()],
                                  "path string, modified timestamp, size long, content binary")
    rows = _pieces("end.txt", whole["end.txt"], 5) + _pieces("packed.bz2", packed, 11)
    for size in (1, 2, 3, 7, 1000):
        rows += _pieces(f"cut{size}.txt", BODY, size)
    got, state = _import(spark, rows + rows[:9] + _pieces("packed.bz2", packed, 11))
    assert got == sorted(map(tuple, corpus.import_documents(files).collect()))
    assert state == dict.fromkeys(whole)


def test_incomplete_and_damaged_files_are_set_aside(spark):
    packed = bz2.compress(BODY)  # cut short or overwritten below: made-up damage
    rows = (_pieces("gap.txt", BODY, 20)[:-1] + _pieces("short.bz2", packed[:-12], 30)
            + _pieces("wrong.bz2", b"no bzip2 at all", 4) + _pieces("good.txt", b"long enough", 4)
            + _pieces("empty.txt", b"", 1) + _pieces("other.md", BODY, 9))
    got, state = _import(spark, rows)
    assert [(path, number, text) for path, number, _, text in got] == [("good.txt", 0, "long enough ")]
    assert state == {"gap.txt": "incomplete", "short.bz2": "damaged", "wrong.bz2": "damaged",
                     "good.txt": None, "empty.txt": None}


@pytest.mark.parametrize("rows", [[], [("a.txt", 0, 1, None)]])
def test_nothing_to_read(spark, rows):
    assert _import(spark, rows)[0] == []


def test_command_writes_corpus_and_report(spark, scratch):
    from proxlex import cli

    spark.createDataFrame(_pieces("gap.txt", BODY, 20)[1:] + _pieces("good.txt", b"long enough", 4),
                          "path string, piece_no long, pieces long, content binary").write.parquet(
        f"{scratch}/archive_pieces.parquet")
    cli.run_import_archives(spark, scratch, f"{scratch}/corpus", f"{scratch}/report")
    report = spark.read.parquet(f"{scratch}/report").orderBy("path").collect()
    assert [(r.path, r.reason, r.documents, r.bytes) for r in report] == [
        ("gap.txt", "incomplete", 0, 0), ("good.txt", None, 1, 12)]
    with pytest.raises(FileExistsError):
        cli.run_import_archives(spark, scratch, f"{scratch}/corpus", f"{scratch}/other")
