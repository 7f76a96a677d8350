"""Token files and packed sequences against the tokenizer itself. All texts are made up for the tests."""

import gc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trailmix.llm import packing, token_files, tokens

TEXTS = ["", None, "one", "It's  two\n\n lines,\tno?  ", " <|endoftext|> x", "a\x1cb c　 d é", "word " * 3000, "ba ba ba" * 400, "same", "same"]


def plain(texts, end):
    t = Tokenizer.from_file(tokens.vocabulary())
    t.encode_special_tokens = True
    return [t.encode(x or "", add_special_tokens=False).ids + [end] for x in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def write(spark, folder, texts=TEXTS, ids=None):
    rows = [(i, x, "extra") for i, x in zip(ids or range(len(texts)), texts, strict=True)]
    spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_words_encoded_apart_equal_whole_texts(data_dir, monkeypatch):
    import duckdb

    texts = TEXTS + [r[0] for r in duckdb.sql(f"SELECT text FROM '{data_dir}/sf0.001/documents.parquet'").fetchall()]
    monkeypatch.setattr(tokens, "REMEMBERED", 20_000)
    monkeypatch.setattr(tokens, "TOGETHER", 5000)
    encode = tokens.Encoder(open(tokens.vocabulary()).read())
    assert [np.frombuffer(ids, "<u4").tolist() + [7] for ids in encode(texts * 2)] == plain(texts, 7) * 2


@pytest.mark.parametrize("n", [0, 1, 65536, 150001])
def test_planes_give_ids_back(n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert np.array_equal(token_files.unpack_planes(*token_files.pack_planes(ids)), ids)


def test_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 1000)
    got = token_files.document_token_files(spark, write(spark, tmp_path)).orderBy("doc_id").collect()
    want = plain(TEXTS, 2)
    starts = np.cumsum([0] + [len(w) for w in want]).tolist()
    assert [tuple(r) for r in got] == [(i, starts[i], len(w), crc(w)) for i, w in enumerate(want)]


def test_files_with_repeated_and_missing_ids(spark, tmp_path):
    got = token_files.document_token_files(spark, write(spark, tmp_path / "a", ["b", "a", "c d"], [5, 5, None])).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.ids_crc32) for r in got] == [(i, s, crc(w)) for i, s, w in zip([None, 5, 5], [0, 3, 5], plain(["c d", "a", "b"], 2), strict=True)]
    assert token_files.document_token_files(spark, write(spark, tmp_path / "b", [])).collect() == []


def test_pieces_fill_sequences_without_gaps(spark, tmp_path):
    got = packing.packed_documents(spark, write(spark, tmp_path)).toPandas()
    want = plain(TEXTS, 0)
    for doc, pieces in got.sort_values("start").groupby("doc_id"):
        assert pieces.doc_tokens.eq(len(want[doc])).all() and pieces.length.sum() == len(want[doc])
        assert [crc(want[doc][s : s + n]) for s, n in zip(pieces.start, pieces.length, strict=True)] == pieces.ids_crc32.tolist()
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 1024
    assert packing.packed_documents(spark, write(spark, tmp_path / "none", [])).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_patterns_hold_every_length_once(seed):
    r = np.random.default_rng(seed)
    lengths, n = np.unique(r.integers(1, 1025, 2000) if seed else np.full(999, 100), return_counts=True)
    patterns = packing.shortest_pack_first(dict(zip(lengths.tolist(), n.tolist(), strict=True)), 1024)
    back = dict.fromkeys(lengths.tolist(), 0)
    for packs, own in patterns:
        assert packs > 0 and sum(own) <= 1024
        for x in own:
            back[x] += packs
    assert list(back.values()) == n.tolist()
    assert sum(p for p, _ in patterns) * 1024 <= 1.05 * (lengths @ n) + 1024 * (1 if seed else 10)


def test_remembered_words_are_freed_when_other_tasks_run(spark):
    """Workers that encoded texts keep no encoder once they run tasks without one."""
    def kept(batches):
        for _ in batches:
            gc.collect()
            yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(o, tokens.Encoder) for o in gc.get_objects())]})

    docs = spark.range(40, numPartitions=4).selectExpr("id as doc_id", "concat('word ', id) as text")
    assert packing.token_pieces(docs, tokens.vocabulary()).count() == 40
    assert {r["n"] for r in spark.range(40, numPartitions=8).mapInArrow(kept, "n long").collect()} == {0}
