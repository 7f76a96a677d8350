"""Graph operators against plain-Python reference computations on small
invented graphs, including isolated nodes, hubs and dangling nodes."""

import numpy as np

from trailmix.operators.graph import connected_components, link_components, pagerank


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, g in pairs:
        find(node)
        groups.setdefault(g, []).append(node)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    out = {}
    for x in parent:
        root = find(x)
        out[x] = root
    comp_min = {}
    for x, r in out.items():
        comp_min[r] = min(comp_min.get(r, x), x)
    return {x: comp_min[r] for x, r in out.items()}


def test_components_match_union_find(spark):
    rng = np.random.default_rng(5)
    pairs = [(int(u), int(g)) for u, g in zip(rng.integers(0, 300, 600), rng.integers(0, 400, 600))]
    pairs += [(1000, 9999)] + [(u, 7777) for u in range(2000, 2050)] + [(5, 7777)]
    df = spark.createDataFrame(pairs, "node long, g long")
    got = dict(connected_components(df, "node", ["g"]).collect())
    assert got == _union_find(pairs)


def test_long_path_is_one_component_in_few_rounds(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    rounds = []
    plain = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a, **k: rounds.append(1) or plain(self, *a, **k))
    order = np.random.default_rng(3).permutation(1000)
    pairs = [(int(a), int(b)) for a, b in zip(order, order[1:])]
    got = link_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}
    assert len(rounds) < 20


def test_links_may_be_empty_null_or_repeated(spark):
    rows = [(1, 1), (None, 2), (3, None), (5, 4), (4, 5), (5, 4)]
    got = link_components(spark.createDataFrame(rows, "a long, b long"), "a", "b")
    assert sorted(map(tuple, got.collect())) == [(4, 4), (5, 4)]
    assert link_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


def test_pagerank_matches_power_iteration(spark):
    rng = np.random.default_rng(11)
    n = 40
    edges = {(int(a), int(b)): float(w) for a, b, w in zip(rng.integers(0, n, 150), rng.integers(0, n, 150), rng.integers(1, 9, 150)) if a != b}
    edges[(50, 0)] = 2.0
    edges[(0, 51)] = 1.0
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    m = len(nodes)
    w = np.zeros((m, m))
    for (a, b), x in edges.items():
        w[idx[a], idx[b]] += x
    out = w.sum(1)
    r = np.full(m, 1.0 / m)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(m), where=out > 0)
        r = 0.15 / m + 0.85 * (share @ w + dangling / m)
    df = spark.createDataFrame([(a, b, x) for (a, b), x in edges.items()], "src long, dst long, weight double")
    got = dict(pagerank(df).collect())
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9
