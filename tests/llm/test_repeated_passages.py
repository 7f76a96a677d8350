"""Removed bytes against a table of all 200-byte strings. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from trailmix.llm import repeated_passages as rp


def brute(texts, n=200):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + n] for t in raw for i in range(len(t) - n + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - n + 1):
            if seen[t[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        out.append((bytes(b for b, g in zip(t, gone, strict=True) if not g), sum(g > p for p, g in zip(b"\0" + gone, gone, strict=False))))
    return out


def texts():
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdeé ", k=r.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (25, 40, 41, 60, 200)]
    out = [None, "", "short", "x" * 199, "x" * 199, "y" * 200, "z" * 201, "ab" * 300, prose(3000)]
    out += [prose(r.randint(0, 60)) + r.choice(shared) + prose(r.randint(0, 60)) + r.choice(shared) for _ in range(60)]
    exact = prose(500).encode()[:900].decode(errors="ignore")
    out += [exact[:199] + "1", exact[:199] + "2", exact[300:499] + "3", exact[300:500] + "4", "5" + exact[300:500], exact[600:], exact[600:]]
    return out + [out[20], out[-9]]


@pytest.mark.parametrize("setting", [{}, {"GROUP": 3}, {"BROADCAST_PLACES": 0}])
def test_removed_bytes_equal_those_of_a_full_table(spark, monkeypatch, setting):
    for name, value in setting.items():
        monkeypatch.setattr(rp, name, value)
    rows = texts()
    docs = spark.createDataFrame([(k if k % 9 else None, t, k) for k, t in enumerate(rows)], "doc_id long, text string, spans int").repartition(4)
    got = {r.spans: r for r in rp.without_repeats(docs).collect()}
    want = brute(rows)
    assert len(got) == len(rows)
    for k, (kept, runs) in enumerate(want):
        assert (bytes(got[k].kept), len(got[k].removed)) == (kept, runs), k


def test_long_texts_have_the_same_anchors_in_pieces(monkeypatch):
    text = np.frombuffer(" ".join(t or "" for t in texts()).encode(), np.uint8)
    ((place, key, around),) = rp.anchors(text)
    monkeypatch.setattr(rp, "PIECE", 1000)
    parts = [np.concatenate(c) for c in zip(*rp.anchors(text), strict=True)]
    assert np.array_equal(parts[0], place) and np.array_equal(parts[1], key) and len(np.unique(parts[2])) == len(np.unique(around))


def test_texts_that_end_near_a_piece_keep_their_last_anchors(monkeypatch):
    text = np.random.default_rng(5).integers(97, 123, 2400).astype(np.uint8)
    whole = {n: next(rp.anchors(text[:n])) for n in range(900, 2400)}
    monkeypatch.setattr(rp, "PIECE", 1000)
    for n, (place, key, _) in whole.items():
        parts = [np.concatenate(c) for c in zip(*rp.anchors(text[:n]), strict=True)]
        assert np.array_equal(parts[0], place) and np.array_equal(parts[1], key), n


def test_strings_ordered_in_several_blocks(monkeypatch):
    r = np.random.default_rng(1)
    rows = [(k // 5, k, bool(r.integers(0, 2)), 100, bytes(r.integers(97, 99, 60).astype(np.uint8)) * 5) for k in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["key", "around", "copies", "before", "string"])
    run = lambda: [r for b in rp._covers(iter([batch.slice(k, 11) for k in range(0, 300, 11)])) for r in zip(*[c.to_pylist() for c in b.columns], strict=True)]
    want = run()
    monkeypatch.setattr(rp, "TOGETHER", 7)
    assert run() == want and want


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert rp.documents_without_repeats(spark, str(tmp_path)).collect() == []


def test_only_the_table_that_the_result_reads_stays_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("trailmix.llm.tables.work_path", lambda spark, *parts: str(tmp_path.joinpath(*parts)))
    monkeypatch.setattr(rp, "GROUP", 3)
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    found = rp.without_repeats(docs)
    assert [p.name.split("-")[0] for p in (tmp_path / "llm").iterdir()] == ["spans"]
    assert found.count() == len(texts())
