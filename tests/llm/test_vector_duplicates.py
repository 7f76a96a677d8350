"""Vector links against a comparison of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from trailmix.llm import vector_duplicates as vd

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def brute(rows, least=0.93):
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, v, a, _) in enumerate(rows):
        for j, w, b, _ in rows[:k]:
            if a is None or a != b or not v or not w or None in v or None in w or len(v) != len(w):
                continue
            x, y = np.float32(v).astype(float), np.float32(w).astype(float)
            if np.isfinite([*x, *y]).all() and x.any() and y.any() and x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                links[i] += 1
                links[j] += 1
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: (links[i], find(i)) for i in links}


@pytest.mark.parametrize("block", [1024, 7])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vd, "BLOCK", block)
    r = np.random.default_rng(3)
    rows = []
    for c in range(40):
        centre = r.normal(size=16)
        for _ in range(int(r.choice([1, 2, 5, 30]))):
            rows.append((len(rows), (centre + r.normal(size=16) * 0.1).tolist(), int(r.choice([0, 0, 0, 1])), "x"))
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3, [2.0] * 3]
    rows += [(1000 + k, v, 0, "x") for k, v in enumerate(odd)] + [(2000, rows[0][1], None, "x")]
    got = {x.vec_id: x for x in vd.similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    want = brute(rows)
    assert got.keys() == want.keys() and all(x.kept == (x.vec_id == x.component_id) for x in got.values())
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    assert sum(x.n_links for x in got.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert np.mean([got[i].component_id == c for i, (_, c) in want.items()]) > 0.98


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1, "x")] * 2 + [(None, [1.0, 0.0], 1, "x")], SCHEMA)
    got = sorted(map(tuple, vd.similar_vectors(df).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True)]
    assert vd.similar_vectors(df.limit(0)).collect() == []


def test_equal_vectors_count_as_links(spark):
    """700 rows of three different vectors, two of them alike: links count every copy."""
    near = {0: [1.0, 0.0, 0.0], 1: [1.0, 0.01, 0.0], 2: [0.0, 0.0, 1.0]}
    kind = lambda k: 0 if k < 400 else 1 if k < 600 else 2
    df = spark.createDataFrame([(700 - k, near[kind(k)], 1, "x") for k in range(700)], SCHEMA)
    got = {700 - x.vec_id: (x.n_links, x.component_id) for x in vd.similar_vectors(df).collect()}
    assert got == {k: (599, 101) if k < 600 else (99, 1) for k in range(700)}
