"""Cutting raw files into documents, with statistics, on hand-made import trees."""

from __future__ import annotations

import bz2
import datetime
import gzip

import pytest

from proxlex import cli
from proxlex.plans import corpus, ledger
from proxlex.sources import import_tree

M = b"---END.OF.DOCUMENT---"
# Made-up import files covering line endings, markers, tails and names.
A = b"a b\r\nc\n" + M + b" junk\n" + M + b"\nx " + M + b" y\n" + M + b"\ntail\n"
FILES = {
    "a.txt": A,
    "b.txt": M + b"\nhi\n" + M + b"\ntails",
    "c.txt": b"a b\nc\n" + M + b"\na b\rc\n" + M + b"\n",
    "d.txt": b"caf\xc3\xa9\n\nok\n",
    "e.txt": b"",
    "f.bz2": bz2.compress(A),
    "sub/g.txt.bak": A,
    "no.md": b"anything\n",
    "h.txt.gz": gzip.compress(b"zipped\n"),
    "broken.bz2": b"not bzip2 at all",
}
T0 = datetime.datetime(2020, 1, 1)


@pytest.fixture()
def tree(spark):
    rows = [(p, T0, len(c), bytearray(c)) for p, c in FILES.items()]
    return spark.createDataFrame(rows, "path string, modified timestamp, size long, content binary")


def _docs(df):
    return {(r.path, r.doc_no): r for r in df.collect()}


@pytest.mark.parametrize("block", [2, 1 << 16])
def test_documents_follow_markers(tree, block):
    got = _docs(corpus.import_documents(tree, block_lines=block))
    texts = {k: v.text for k, v in got.items()}
    for path in ("a.txt", "f.bz2", "sub/g.txt.bak"):
        assert [texts[(path, i)] for i in range(3)] == ["a b c ", "", f"x {M.decode()} y "]
        assert (path, 3) not in texts
    assert [texts[("b.txt", i)] for i in range(3)] == ["", "hi ", "tails "]
    assert [texts[("c.txt", i)] for i in range(2)] == ["a b c ", "a b c "]
    assert texts[("d.txt", 0)] == "caf��  ok "
    assert len(texts[("d.txt", 0)].encode()) == 14
    assert got[("c.txt", 0)].doc_id == "post_464d626e52135f98e07dc55e5ba1be1b"
    assert got[("b.txt", 0)].doc_id == "post_d41d8cd98f00b204e9800998ecf8427e"
    assert not any(p in ("no.md", "e.txt", "broken.bz2") for p, _ in texts)


def test_split_flags_dropped_tail(tree):
    got = _docs(corpus.split_documents(tree))
    tail = got[("a.txt", 3)]
    assert tail.text == "tail " and not tail.closed and not tail.kept
    assert got[("b.txt", 2)].kept and not got[("b.txt", 2)].closed


def test_import_statistics(tree):
    stats = {r.path: (r.records, r.bytes) for r in corpus.import_stats(tree).collect()}
    assert stats["a.txt"] == (3, 37)
    assert stats["b.txt"] == (3, 9)
    assert stats["d.txt"] == (1, 14)
    assert stats["e.txt"] == (0, 0)
    assert stats["broken.bz2"] == (0, 0)
    assert "no.md" not in stats
    totals = corpus.import_totals(tree).first()
    assert totals.files == len(stats)
    assert totals.records == sum(r for r, _ in stats.values())
    assert totals.megabytes == 0
    assert totals.avg_record_bytes == totals.bytes // totals.records


def test_empty_import_has_null_average(spark):
    empty = spark.createDataFrame([], "path string, modified timestamp, size long, content binary")
    t = corpus.import_totals(empty).first()
    assert (t.files, t.records, t.bytes, t.avg_record_bytes) == (0, 0, 0, None)


def test_file_selection(tree):
    flags = {r.path: (r.selected, r.compressed)
             for r in import_tree.with_file_flags(tree).collect()}
    assert flags["sub/g.txt.bak"] == (True, False)
    assert flags["h.txt.gz"] == (True, False)
    assert flags["no.md"] == (False, False)
    assert flags["f.bz2"] == (True, True)


def test_lines_and_markers(tree):
    lines = [(r.line_no, r.line, r.is_marker) for r in
             import_tree.read_lines(tree).where("path = 'a.txt'").orderBy("line_no").collect()]
    assert lines[0] == (0, "a b", False)
    assert lines[2] == (2, M.decode() + " junk", True)
    assert lines[4] == (4, f"x {M.decode()} y", False)
    assert len(lines) == 7


def test_resuming_imports_only_uncommitted_files(spark, tree, scratch):
    log_path, corpus_path = f"{scratch}/log", f"{scratch}/corpus"
    first = ledger.run_incremental_import(spark, tree, log_path, corpus_path)
    again = ledger.run_incremental_import(spark, tree, log_path, corpus_path)
    assert (first, again) == (1, 2)
    current = ledger.current_corpus(spark, corpus_path, log_path)
    full = corpus.import_documents(tree)
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, full.collect()))
    runs = spark.read.parquet(corpus_path).groupBy("run_id").count().collect()
    assert [r.run_id for r in runs] == [1]


def test_damaged_files_fail_and_stay_due(spark, tree, scratch):
    day = datetime.datetime(2007, 1, 1)
    cut = bz2.compress(b"text\n" * 900)[:-9]  # a made-up damaged file
    damaged = spark.createDataFrame([("cut.bz2", day, len(cut), bytearray(cut))], tree.schema)
    log_path, corpus_path = f"{scratch}/log", f"{scratch}/corpus"
    ledger.run_incremental_import(spark, tree.union(damaged), log_path, corpus_path)
    log = spark.read.parquet(log_path)
    bad = ["broken.bz2", "cut.bz2"]
    assert sorted(r.path for r in log.where("event = 'failed'").collect()) == bad
    due = ledger.due_files(tree.union(damaged), log)
    assert sorted(r.path for r in due.collect()) == bad


def test_folder_tree_reads_like_the_table(spark, tree, scratch):
    import os

    root = os.path.join(scratch, "tree (copy)+1")
    for path, content in FILES.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(content)
    listed = import_tree.read_import_tree(spark, root)
    # A file scan makes no split for a zero-byte file, so it is not listed.
    assert sorted(r.path for r in listed.collect()) == sorted(p for p, c in FILES.items() if c)
    got = sorted(map(tuple, corpus.import_documents(listed).collect()))
    assert got == sorted(map(tuple, corpus.import_documents(tree).collect()))


def test_bzip2_report(tree):
    got = {r.path: r for r in corpus.bzip2_report(tree).collect()}
    assert set(got) == {"f.bz2", "broken.bz2"}
    assert got["f.bz2"].raw_bytes == len(A) and got["f.bz2"].lines == 7
    assert got["f.bz2"].compressed_bytes == len(FILES["f.bz2"])
    assert got["broken.bz2"].raw_bytes is None and got["broken.bz2"].lines is None


def test_marker_anomalies_and_high_bytes(tree):
    odd = {(r.path, r.line_no): r.kind for r in corpus.marker_anomalies(tree).collect()}
    assert odd[("a.txt", 2)] == "trailing_text" and odd[("a.txt", 4)] == "not_at_start"
    assert ("a.txt", 3) not in odd
    high = {r.path: (r.lines, r.high_lines, r.high_bytes)
            for r in corpus.high_byte_report(tree).collect()}
    assert high["d.txt"] == (3, 1, 2)
    assert high["e.txt"] == (0, 0, 0)
    assert "no.md" not in high


def test_name_collisions(spark):
    rows = [("x/a.txt", T0, 3, bytearray(b"abc")), ("y/a.txt", T0, 4, bytearray(b"abcd")),
            ("z/a.TXT", T0, 1, bytearray(b"a")), ("z/b.txt", T0, 1, bytearray(b"b"))]
    files = spark.createDataFrame(rows, "path string, modified timestamp, size long, content binary")
    got = [(r.name, r.files, r.bytes) for r in corpus.basename_collisions(files).collect()]
    assert got == [("a.txt", 2, 7)]


def test_due_files_follow_committed_events(spark, tree):
    t1 = datetime.datetime(2020, 6, 1)
    # Made-up ledger: a current commit, a stale commit, a start without commit, a failure.
    log = spark.createDataFrame([
        (1, "a.txt", "committed", len(FILES["a.txt"]), T0, t1),
        (1, "a.txt", "committed", len(FILES["a.txt"]), T0, t1),
        (1, "b.txt", "committed", 999, T0, t1),
        (2, "c.txt", "started", len(FILES["c.txt"]), T0, t1),
        (2, "d.txt", "failed", len(FILES["d.txt"]), T0, t1),
        (3, "gone.txt", "committed", 5, T0, t1),
    ], "run_id long, path string, event string, size_seen long, modified_seen timestamp, "
       "logged_at timestamp")
    due = {r.path for r in ledger.due_files(tree, log).collect()}
    assert "a.txt" not in due and {"b.txt", "c.txt", "d.txt", "f.bz2"} <= due
    assert "no.md" not in due
    status = {r.path: r.status for r in ledger.reconcile(tree, log).collect()}
    assert status["a.txt"] == "current" and status["b.txt"] == "changed"
    assert status["c.txt"] == "interrupted" and status["d.txt"] == "failed"
    assert status["gone.txt"] == "missing_file" and status["f.bz2"] == "never"
    docs = ledger.incremental_documents(tree, log)
    full = corpus.import_documents(tree).where("path != 'a.txt'")
    assert sorted(map(tuple, docs.collect())) == sorted(map(tuple, full.collect()))


def test_streaming_a_folder_imports_each_file_once(spark, scratch):
    import os

    from proxlex.streaming.association import stream_import_tree
    from proxlex.streaming.runner import appended

    root = os.path.join(scratch, "incoming")
    os.makedirs(root)
    first = {"a.txt": FILES["a.txt"], "f.bz2": FILES["f.bz2"]}
    second = {"sub/b.txt": FILES["b.txt"], "no.md": FILES["no.md"]}

    def drop(files):
        for path, content in files.items():
            full = os.path.join(root, path)
            os.makedirs(os.path.dirname(full), exist_ok=True)
            with open(full, "wb") as fh:
                fh.write(content)

    ckpt, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "corpus")
    drop(first)
    stream_import_tree(spark, root, ckpt, sink)
    drop(second)
    stream_import_tree(spark, root, ckpt, sink)
    stream_import_tree(spark, root, ckpt, sink)
    schema = "path string, doc_no long, doc_id string, text string"
    got = sorted((r.path, r.doc_no, r.text) for r in appended(spark, sink, schema).collect())
    want = {("a.txt", 0, "a b c "), ("a.txt", 1, ""), ("sub/b.txt", 2, "tails ")}
    assert want <= set(got)
    assert len(got) == len(set(got)) == 3 + 3 + 3
    assert not any(p == "no.md" for p, _, _ in got)


def test_duplicate_raw_files(tree):
    got = [(r.files, r.raw_bytes, r.first_path, r.last_path)
           for r in corpus.duplicate_raw_files(tree).collect()]
    assert got == [(3, len(A), "a.txt", "sub/g.txt.bak")]


def test_changed_files_replace_their_documents(spark, tmp_path, capsys, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_bytes(b"first text\n")
    (tmp_path / "in/b.txt").write_bytes(b"other text\n")
    run = lambda name: cli.run_import_due(spark, None, f"{tmp_path}/log", f"{tmp_path}/corpus", f"{tmp_path}/{name}",
                                          str(tmp_path / "in"))
    texts = lambda name: sorted(r["text"] for r in spark.read.parquet(f"{tmp_path}/{name}").collect())
    run("one")
    assert texts("one") == ["first text ", "other text "]

    (tmp_path / "in/a.txt").write_bytes(b"first text, longer\n")
    log_events = ledger._log_events

    def stop_before_commit(spark, files, run_id, event, path):
        if event == "committed":
            raise KeyboardInterrupt
        log_events(spark, files, run_id, event, path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ledger, "_log_events", stop_before_commit)
        run("stopped")
    current = ledger.current_corpus(spark, f"{tmp_path}/corpus", f"{tmp_path}/log")
    assert sorted(r["text"] for r in current.collect()) == ["first text ", "other text "]

    capsys.readouterr()
    run("two")
    assert texts("two") == ["first text, longer ", "other text "]
    assert capsys.readouterr().out.splitlines() == ["run 3\tcommitted\t1 files", "run 3\tstarted\t1 files"]
