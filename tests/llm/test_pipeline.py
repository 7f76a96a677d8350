"""Every stage of the corpus pipeline on small tables with odd rows. All texts, names and
labels are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, toxicity string, row string, n_chars long"
PASSAGE = "which river flows through seven old harbour towns before it meets the northern sea"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("tables")
    r = random.Random(1)
    plain = [" ".join(r.choices("sun sea river hill town boat bread stone lamp cloud".split(), k=12)) for _ in range(60)]
    rows = [(k, t if k % 3 else f"{t} vile scum", k % 3 == 0) for k, t in enumerate(plain)]
    texts = [(k, t, "en", "x", "y", len(t)) for k, t, _ in rows]
    texts += [(None, None, None, None, None, None), (70, "", "en", "x", "y", 0), (71, f"We ask {PASSAGE} today", "en", "x", "y", 90), (None, f"We ask {PASSAGE} now", "en", "x", "y", 88)]
    texts += [(72, "write to ann@example.com about the boat and the lamp", "en", "x", "y", 52)] * 2
    texts += [(72, "another text with the same number as one before it", "en", "x", "y", 50), (80, "long " * 30_000, "en", "x", "y", 150_000)]
    spark.createDataFrame(texts, SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(k, 1, int(bad)) for k, _, bad in rows], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (None, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return str(out)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(df):
    return sorted(str(r.text) for r in df.collect())


def test_toxic_documents_go(spark, docs, folder):
    out = cp.drop_toxic(spark, docs, folder)
    assert out.schema == docs.schema
    assert texts(out) == texts(docs.filter("text is null or text not like '%vile scum'"))


def test_one_document_of_each_group_stays(spark, docs, folder):
    out = cp.drop_near_duplicates(spark, docs, folder)
    assert out.schema == docs.schema
    # The repeated row goes, and of two similar texts the one without an id; an equal id alone is no reason.
    assert texts(out) == sorted(set(texts(docs.filter("text is null or text not like '% sea now'"))))
    assert out.filter("doc_id = 72").count() == 2


def test_documents_with_benchmark_passages_go(spark, docs, folder):
    out = cp.drop_contaminated(spark, docs, folder)
    assert out.schema == docs.schema
    assert texts(out) == texts(docs.filter("text is null or text not like 'We ask%'"))


def test_identifiers_are_masked(spark, docs, folder):
    out = cp.mask_identifiers(spark, docs, folder)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert {(r.text, r.n_chars) for r in out.filter("text like 'write to%'").collect()} == {("write to <email> about the boat and the lamp", 44)}
    assert cp.mask_identifiers(spark, docs.drop("n_chars"), folder).columns == docs.drop("n_chars").columns


def test_the_whole_run_and_empty_tables(spark, docs, folder, tmp_path):
    packed = cp.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {1, 2, 70, 72, 80, None} <= ids and not {0, 3, 71} & ids
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert cp.run(spark, str(tmp_path)).count() == 0
