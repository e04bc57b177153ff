import numpy as np

from tally.llm import quality


def test_held_out_accuracy(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality_at(spark, base).collect() if r.held_out and r.doc_id in labels]
    good = [r.predicted for r in rows if labels[r.doc_id] == 1]
    bad = [r.predicted for r in rows if labels[r.doc_id] == 0]
    assert np.mean(good) >= 0.97 and np.mean(bad) <= 0.15


def test_defined_for_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "!" * 200_000, "c"), (3, "word " * 3, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = [(1, "", 0), (2, "fine text", 1), (3, None, None)]
    model = quality.fit(spark.createDataFrame(labels, "doc_id long, text string, label int"), steps=5)
    got = quality.scored(docs, model)
    assert got.columns == ["doc_id", "text", "score"]
    assert all(0 <= r.score <= 1 for r in got.collect()) and got.count() == 4


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, label int")
    model = quality.fit(empty)
    assert quality.scored(empty, model).collect() == []
    one = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert quality.scored(one, model).first().score == 0.5
