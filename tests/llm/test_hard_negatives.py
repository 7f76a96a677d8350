"""Hard negatives against a brute-force search over all pairs; vectors are drawn for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailmix.llm import hard_negatives as hn

SCHEMA = "id long, label string, vector array<double>, anchor boolean"


def brute(rows, positives=5, negatives=5, percent=80, scale=256.0):
    ok = []
    for k, (i, label, v, anchor) in enumerate(rows):
        if i is None or label is None or not v or any(x is None or not np.isfinite(x) for x in v):
            continue
        ok.append((k, i, label, [int(np.floor(scale * x)) for x in v], anchor))
    out = []
    for k, i, label, a, anchor in ok:
        if not anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), j, other) for m, j, other, b, _ in ok if m != k and len(a) == len(b))
        for p, j in [(-s, j) for s, j, other in scored if other == label][:positives]:
            hard = [(-s, m) for s, m, other in scored if other != label and percent * p <= -100 * s <= 100 * p][:negatives]
            out += [(i, j, r + 1, m, p, s) for r, (s, m) in enumerate(hard)]
    return sorted(out)


def mined(spark, rows, **kw):
    return sorted(map(tuple, hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), **kw).collect()))


def test_scores_are_inner_products():
    r = np.random.default_rng(1)
    for top, size in [(1, 3), (127, 64), (40_000, 17), (2**29, 8)]:
        a, b = r.integers(-top, top + 1, (5, size)), r.integers(-top, top + 1, (7, size))
        groups = -(-size // 8)
        planes = [hn.bit_planes(x) for x in b]
        sums = hn.subset_sums(np.pad(a, ((0, 0), (0, 8 * groups - size))))
        got = [hn.scores(sums, np.frombuffer(p, np.uint8).reshape(1, -1, groups))[0] for p in planes]
        assert (np.array(got) == b @ a.T).all()


@pytest.mark.parametrize("blocks", [(4096, 1 << 16), (7, 31)])
def test_same_as_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "ANCHORS", blocks[0])
    monkeypatch.setattr(hn, "ROWS", blocks[1] // 2)
    r = np.random.default_rng(2)
    centres = r.normal(size=(6, 12))
    rows = []
    for k in range(600):
        v = (centres[k % 6] + 0.4 * r.normal(size=12)) / 4
        rows.append((k, str(r.integers(4)) if k % 3 else "most", [round(x, 2) for x in v.tolist()], k % 10 == 0))
    rows += [(k + 600, "copies", [0.5, 0.25] * 6, k < 5) for k in range(40)]  # ties without end
    rows += [(k + 700, "other", [0.5, 0.25] * 6, k < 5) for k in range(9)]
    got = mined(spark, rows)
    assert len(got) > 500 and got == brute(rows)
    assert mined(spark, rows, positives=2, negatives=3, least_percent=95) == brute(rows, 2, 3, 95)


def test_odd_rows(spark):
    v, w = [0.5, 0.5, -0.25], [0.5, 0.5, -0.2]
    rows = [
        (1, "a", v, True), (1, "a", v, True), (2, "a", w, None), (2, "b", w, False), (3, "b", v, True), (3, "b", v, False),
        (None, "b", v, True), (4, None, v, True), (5, "b", None, True), (6, "b", [], True), (7, "b", [0.5, None, 1.0], True),
        (8, "b", [0.5, float("nan"), 1.0], True), (9, "b", [0.5, float("inf"), 1.0], True), (10, "b", [0.5, 0.5], True), (11, "a", [0.5, 0.5], False),
        (12, "c", [-0.5, -0.5, 0.0], True), (13, "c", [0.5, 0.5, 0.0], False), (14, "c", [0.0, 0.0, 0.0], True),
    ]
    got = mined(spark, rows)
    assert got == brute(rows) and len(got) > 20
    assert mined(spark, rows[6:9]) == []
    assert mined(spark, []) == []
    assert mined(spark, [*rows, (20, "b", [1e300, 0.0, 0.0], True), (21, "b", [1e8, 0.0, 0.0], True)]) == got
    extra = spark.createDataFrame(rows, SCHEMA).select("*", F.lit(1).alias("row"), F.lit("x").alias("size"))
    assert sorted(map(tuple, hn.hard_negatives(extra).collect())) == got
