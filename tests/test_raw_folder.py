"""Folders of raw files, read in parts, against the same files as single values."""

import bz2
import hashlib
import random
import re

import pytest

from proxlex import cli
from proxlex.plans.corpus import import_folder
from proxlex.sources.raw_folder import read_folder
from proxlex.sources.seqfile import read_corpus_seq_per_file, write_corpus_seq_per_file

MARKER = b"---END.OF.DOCUMENT---"


def plain_documents(raw):
    docs, own = [], []
    lines = re.split(rb"\r\n|\r|\n", raw)
    for line in lines[:-1] if lines[-1] == b"" else lines:
        if line.startswith(MARKER):
            docs.append("".join(own))
            own = []
        else:
            own.append("".join(chr(b) if b < 128 else "�" for b in line) + " ")
    tail = "".join(own)
    return docs + ([tail] if len(tail.encode()) > 5 else [])


def write_folder(root):
    rng = random.Random(3)

    def text(n):
        rows = [rng.choice([MARKER, MARKER + b" more", b" " + MARKER, b"caf\xe9 ", b"", b"words %d" % rng.getrandbits(99)])
                for _ in range(n)]
        return b"".join(row + rng.choice([b"\n", b"\r\n", b"\r"]) for row in rows) + b"tail"
    large = b"".join(b"line %d %d\n" % (i, rng.getrandbits(200)) + (MARKER + b"\n") * (i % 50 == 0) for i in range(60_000))
    files = {"a/one.txt": text(300), "b/one.txt": text(40), "b/_hidden.txt": text(9), "b/.dot.txt.bak": text(9),
             "b/z.txt.gz": b"\x1f\x8b not unpacked\n", "b/two {x} 5%.txt": text(5), "empty.txt": b"", "_c/deep.txt": text(3),
             "large.txt.bz2": large, "joined.bz2": text(20)}
    for path, raw in files.items():
        where = root / path
        where.parent.mkdir(parents=True, exist_ok=True)
        if path == "joined.bz2":
            where.write_bytes(bz2.compress(raw[:100]) + bz2.compress(raw[100:]))
        else:
            where.write_bytes(bz2.compress(raw, 1) if path.endswith(".bz2") else raw)
    (root / "notes.md").write_bytes(b"not selected")
    (root / "bad.txt.bz2").write_bytes(bz2.compress(text(50))[:-30])
    return files


def test_folder_to_one_sequence_file_per_input(spark, tmp_path):
    files = write_folder(tmp_path / "in")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    try:
        lines, _ = read_folder(spark, str(tmp_path / "in"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert lines.where("path = 'large.txt.bz2'").select("line_no.part").distinct().count() > 3
    assert lines.where("path = 'large.txt.bz2'").count() == 61_200

    docs, report = import_folder(spark, str(tmp_path / "in"))
    out = str(tmp_path / "out")
    write_corpus_seq_per_file(docs, report, out)
    assert (tmp_path / "out/a/one.txt.seq").exists() and (tmp_path / "out/b/%5Fhidden.txt.seq").exists()
    got = {(r["path"], r["record_no"]): (r["doc_id"], r["text"]) for r in read_corpus_seq_per_file(spark, out).collect()}
    want = {(path, i): ("post_" + hashlib.md5(t.encode()).hexdigest(), t)
            for path, raw in files.items() for i, t in enumerate(plain_documents(raw))}
    assert got == want
    sums = {r["path"]: (r["reason"], r["documents"], r["bytes"]) for r in report.collect()}
    assert sums == {"bad.txt.bz2": ("damaged", 0, 0)} | {
        path: (None, len(plain_documents(raw)), sum(len(t.encode()) for t in plain_documents(raw)))
        for path, raw in files.items()}
    with pytest.raises(FileExistsError):
        write_corpus_seq_per_file(docs, report, out)


def test_import_command_reads_a_folder(spark, tmp_path, capsys):
    (tmp_path / "in/a").mkdir(parents=True)
    (tmp_path / "in/a/one.txt").write_bytes(b"first\n---END.OF.DOCUMENT---\nsecond text")
    cli.run_import(spark, None, str(tmp_path / "out"), str(tmp_path / "in"))
    assert [r["text"] for r in spark.read.parquet(str(tmp_path / "out")).orderBy("doc_no").collect()] == [
        "first ", "second text "]
    assert capsys.readouterr().out.splitlines() == [
        "a/one.txt\t2 records\t18 bytes", "1 files, 2 records, 18 bytes (0 MB), average 9 bytes per record"]
