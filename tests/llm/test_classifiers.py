"""Quality and language classifiers: held-out accuracy and odd rows."""

import os

import numpy as np
import pyarrow as pa

from proxlex.llm import language, quality


def test_quality_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    got = quality.quality_of_tables(spark, tables).join(labels, "doc_id").where("held_out")
    share = {r["quality"]: r[1] for r in got.groupBy("quality").agg({"predicted": "avg"}).collect()}
    assert share[1] > 0.98 and share[0] < 0.2


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (3, "word " * 9, 5.0), (3, "word", 5.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (3, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels, "quality")
    got = quality.score(docs, model)
    assert got.columns == docs.columns
    assert all(0 <= r["score"] <= 1 for r in got.collect())
    assert quality.drop_low_quality(docs, labels).columns == docs.columns
    nothing = quality.train(docs, labels.limit(0), "quality")
    assert {r["score"] for r in quality.score(docs, nothing).collect()} == {0.5}
    assert quality.score(docs.limit(0), model).count() == 0


def test_language_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    got = language.languages_of_tables(spark, tables).join(docs, "doc_id").where("held_out").toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.95


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the hat", "en"), (2, "der Hund und die Katze", "de"), (3, None, "de"),
         (4, "12 !", "en"), (5, "", None), (6, "THE CAT", None), (7, "д", "en"), (8, "a", None)],
        "doc_id long, text string, lang string")
    got = {r[0]: (r[1], r[2]) for r in language.predict(docs, language.train(docs)).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5, 6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= score <= 1 for _, score in got.values())
    untaught = language.predict(docs, language.train(docs.limit(0))).collect()
    assert {r["lang_pred"] for r in untaught} == {"und"}
    assert language.predict(docs.limit(0), language.train(docs)).count() == 0


def test_learnt_texts_take_eight_bytes_an_ngram():
    index, count, size = quality.features(np.array([7, 3, 7, 7], dtype=np.int64))
    assert (index.tolist(), count.tolist(), size) == ([3, 7], [1, 3], 4)
    assert index.nbytes + count.nbytes == 8 * 2


def test_the_learning_task_gets_five_bytes_an_ngram():
    texts = ["one two one", None, "a " * 300]
    batch = pa.record_batch([pa.array([3, 1, 2]), pa.array([1.0, 0.0, 0.0]), pa.array(texts)],
                            names=["order", "label", "text"])
    sent = list(quality._features_task(10)(iter([batch])))
    rows = pa.Table.from_batches(sent).to_pylist()
    assert [r["size"] for r in rows] == [6, 0, 600]
    assert len(rows[0]["ngrams"]) == 4 * len(rows[0]["counts"])  # counts up to 255 take one byte
    grams, bounds = quality.ngrams(batch.column("text"), 10)
    whole = [(quality.features(grams[bounds[i]:bounds[i + 1]]), label) for i, label in ((1, 0.0), (2, 0.0), (0, 1.0))]
    learnt = next(quality._train_task(10, 2)(iter(sent))).column(0)[0].as_py()
    assert learnt == quality.train_ftrl(whole, 10, 2).weights.tobytes()
