"""Likelihoods against a plain forward recursion and counts in Python. Texts are made up, or documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailmix.llm import language_model as lm


def a_model(k, n, seed=0):
    r = np.random.default_rng(seed)
    part = lambda *shape: (x := r.gamma(0.5, size=shape) + 1e-3) / x.sum(-1, keepdims=True)
    return lm.Model(part(k), part(k, k), part(k, n).T)


def plain_likelihood(text, m):
    state, total = m.start, 0.0
    for t, s in enumerate(text):
        state = (state @ m.moves if t else state) * m.words[s]
        total += math.log(state.sum())
        state = state / state.sum()
    return total


def test_likelihood_of_short_and_long_texts(monkeypatch):
    monkeypatch.setattr(lm, "STRETCH", 10)
    m, r = a_model(3, 6), np.random.default_rng(1)
    texts = [r.integers(0, 6, n) for n in (1, 9, 10, 11, 35, 2)]
    got = lm.log_likelihoods(np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts]), m)
    assert np.allclose(got, [plain_likelihood(t, m) for t in texts])


def test_expected_counts_equal_those_over_all_paths():
    """Every sequence of states of short spans, weighted by its probability."""
    from itertools import product

    m, end = a_model(2, 4), 3
    spans = np.array([[0, 3, 1, 2], [1, 2, 0, 3]])
    want = np.zeros((1 + 2 + 4, 2))
    for span in spans:
        paths = {}
        for path in product(range(2), repeat=4):
            p = 1.0
            for t, s in enumerate(path):
                p *= (m.start[s] if t == 0 or span[t - 1] == end else m.moves[path[t - 1], s]) * m.words[span[t], s]
            paths[path] = p
        for path, p in paths.items():
            for t, s in enumerate(path):
                own = p / sum(paths.values())
                want[3 + span[t], s] += own
                if t == 0 or span[t - 1] == end:
                    want[0, s] += own
                else:
                    want[1 + path[t - 1], s] += own
    assert np.allclose(lm.expected(spans.T, end, m), want, atol=1e-5)


def test_only_texts_count_as_starts():
    """A stream cut in two gives the starts of its texts, not that of the second part."""
    m, end = a_model(2, 4), 3
    parts = np.array([[0, 3, 1, 2], [1, 2, 0, 3], [0, 1, 2, 0]])
    got = lm.expected(parts.T, end, m, np.array([True, False, True]))
    assert np.allclose([got[0].sum(), got[1:3].sum(), got[3:].sum()], [3, 8, 12])
    settled = np.linalg.matrix_power(m.moves, 1000)[0]
    after = lm.Model(settled, m.moves, m.words)
    want = lm.expected(parts[1:2].T, end, after)
    assert np.allclose(lm.expected(parts[1:2].T, end, m, False)[1:], want[1:], atol=1e-5)


def test_scores_of_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = {r.doc_id: r for r in lm.document_likelihoods(spark, f"{data_dir}/sf0.01").collect()}
    import zlib

    tokens = {r.doc_id: re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda c: c[0].lower(), r.text or "")) + [None] for r in docs.collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    c = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    n, v = c.total(), len(c)
    assert got.keys() == tokens.keys()
    for i, t in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(t), sum(w in c for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((c[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
    out = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in out) > 0.97 * sum(r.base_score for r in out)


@pytest.mark.parametrize("texts", [[], [None], [None, "", "a b a", "a b a", "C " * 5000]])
def test_odd_rows(spark, texts):
    docs = spark.createDataFrame([(None if k % 2 else k, t, 1.5) for k, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = lm.text_likelihoods(docs, F.col("doc_id") % 7 != 2, passes=2).collect()
    assert len(rows) == len(texts) and all(-math.inf < r.score < 0.0001 for r in rows)
