"""Nearest-example search against all examples, and accuracy on held-out
documents. Texts in the small tests are made up."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trailmix.llm import toxicity as tox
from trailmix.llm.words import word_slices


def test_search_equals_a_scan_of_all_examples():
    r = np.random.default_rng(2)
    words = [f"w{k}" for k in range(30)]
    hashes = np.sort(np.concatenate([x[2] for x in word_slices(pa.array(words))]))
    texts = [" ".join(r.choice(words, r.integers(0, 12))) for _ in range(3000)]
    idf = r.uniform(1, 5, 30)
    rows = [(t, w, int(r.integers(0, 2)), k) for k, (t, w) in enumerate(tox._vectors(pa.array(texts), hashes, idf))]
    index = tox.ExampleIndex(hashes, idf, rows)
    dense = np.zeros((len(index.ids), 30))
    for row, text in enumerate(index.ids):
        for t, w in tox._vectors(pa.array([texts[text]]), hashes, index.idf):
            dense[row, t] = w
    for t, w in list(tox._vectors(pa.array(texts[:200]), hashes, index.idf)):
        if len(t):
            _, cosines = index.nearest(t, w)
            assert np.allclose(cosines, np.sort(dense[:, t] @ w)[::-1][: tox.NEIGHBOURS])


def test_accuracy_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = tox.document_toxicity(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    hit, missed, false, n = got.agg(*[F.count_if(c) for c in (F.expr("predicted = 1 and toxic = 1"), F.expr("predicted = 0 and toxic = 1"), F.expr("predicted = 1 and toxic = 0"))], F.count("*")).first()
    assert n > 500 and hit >= 0.8 * (hit + missed) and false <= 0.01 * n


def test_rarer_toxic_words_count_beside_very_common_ones(spark):
    common = [f"bad{k:03} {k:03}bad awful" for k in range(300)]
    texts = [(c, 1) for c in common * 15] + [("rotten", 1)] * 60 + [("a fine day", 0)] * 12_000
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] + [(None, "rotten")] * 40, "doc_id long, text string")
    index = tox.learn(docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, toxic int"))
    (hashes,) = (x[2] for x in word_slices(pa.array(["rotten bad007"])))
    at = np.searchsorted(index.words, hashes)
    assert np.array_equal(index.words[at], hashes)
    assert np.allclose(index.idf[at], np.log((len(texts) + 40) / np.array([100, 15])) + 1)
    (row,) = tox.with_toxicity(spark.createDataFrame([("so rotten",)], "text string"), index).collect()
    assert row.toxicity.score > 0.9 and len(row.toxicity.examples) == tox.NEIGHBOURS


@pytest.mark.parametrize("toxic", [[1, 0, None, 0, 1], [None] * 5])
def test_odd_rows(spark, toxic):
    texts = ["You bad bad!", "fine day", None, "", "BAD. thing"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)] + [(None, "bad", 0.5), (0, texts[0], 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    out = tox.with_toxicity(docs, tox.learn(docs, labels)).select("doc_id", "score", "toxicity.*").toDF("doc_id", "own", "score", "examples", "cosines")
    rows = out.collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 and r.own == 0.5 for r in rows)
    assert tox.with_toxicity(docs.limit(0), tox.learn(docs.limit(0), labels.limit(0))).collect() == []
