"""The next-category model against a brute-force version that scores every
category, and the polarity classifier against textbook Naive Bayes and on a
corpus where the right answer is known."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trailmix.operators import checkins as ck
from trailmix.operators import next_category as nc
from trailmix.operators import polarity_model as pm
from trailmix.operators import sentiment as se
from trailmix.sources.tables import read_table

from . import builders as b

SMOOTHING = 5.0


def _brute_force(rows, smoothing=SMOOTHING):
    """session_id -> (predicted_category, probability, basis), from plain Python."""
    by_session = defaultdict(list)
    for r in rows:
        by_session[r["session_id"]].append(r)
    glob, user = defaultdict(Counter), defaultdict(Counter)
    for sess in by_session.values():
        known = sorted((r for r in sess if r["category"]), key=lambda r: (r["utc_time"], r["checkin_id"], r["category"]))
        for a, c in zip(known, known[1:]):
            glob[a["category"]][c["category"]] += 1
            user[(c["user_id"], a["category"])][c["category"]] += 1
    to_totals = Counter()
    for f in glob:
        to_totals.update(glob[f])
    prior = min(to_totals, key=lambda t: (-to_totals[t], t)) if to_totals else None
    prior_p = to_totals[prior] / sum(to_totals.values()) if prior else None
    cats = sorted(to_totals)

    def nullable(v):
        return (v is not None, v if v is not None else 0)

    out = {}
    for sid, sess in by_session.items():
        last = max(sess, key=lambda r: (r["utc_time"], r["checkin_id"], nullable(r["category"]), nullable(r["user_id"])))
        f = last["category"]
        if f not in glob:
            out[sid] = (prior, prior_p, "prior" if prior else None)
            continue
        tot = sum(glob[f].values())
        own = user[(last["user_id"], f)]
        n_f = sum(own.values())
        scores = {t: (own[t] + smoothing * (glob[f][t] / tot)) / (n_f + smoothing) for t in cats}
        best = min(scores, key=lambda t: (-scores[t], t))
        out[sid] = (best, scores[best], "user" if n_f > 0 else "global")
    return out


def _model_predictions(rows_df, smoothing=SMOOTHING):
    model = nc.fit(nc.category_steps(rows_df), smoothing)
    ends = nc.session_ends(rows_df)
    preds = model.predict(ends.select("user_id", F.col("last_category").alias("from_category")))
    joined = nc.join_null_safe(ends, preds.withColumnRenamed("from_category", "last_category"), ["user_id", "last_category"], how="left")
    return {r["session_id"]: (r["predicted_category"], r["probability"], r["basis"]) for r in joined.collect()}


def _assert_same(got, want):
    assert set(got) == set(want)
    for sid, (cat, p, basis) in want.items():
        g = got[sid]
        assert (g[0], g[2]) == (cat, basis), sid
        assert (p is None and g[1] is None) or math.isclose(g[1], p, rel_tol=1e-12), sid


def _built_rows(spark):
    # Made-up sessions: ties on time, a missing category, a session of one row,
    # a session spanning several hours and a row without a user.
    rows = [
        (1, 7, "7_A_1", "2012-05-01 10:00:00", 0, 1.0, 1.0, "Food"),
        (2, 7, "7_A_1", "2012-05-01 10:05:00", 0, 1.0, 1.0, "Shop"),
        (3, 7, "7_A_1", "2012-05-01 12:05:00", 0, 1.0, 1.0, "Food"),
        (4, 7, "7_A_1", "2012-05-01 15:00:00", 0, 1.0, 1.0, "Shop"),
        (5, 7, "7_A_1", "2012-05-01 18:00:00", 0, 1.0, 1.0, "Food"),
        (6, 7, "7_A_2", "2012-05-02 09:00:00", 0, 1.0, 1.0, "Food"),
        (7, 8, "8_A_1", "2012-05-01 10:00:00", 0, 1.0, 1.0, "Food"),
        (8, 8, "8_A_1", "2012-05-01 10:00:00", 0, 1.0, 1.0, "Park"),
        (8, 8, "8_A_1", "2012-05-01 10:00:00", 0, 1.0, 1.0, "Bar"),
        (9, 8, "8_A_1", "2012-05-01 11:30:00", 0, 1.0, 1.0, None),
        (10, 8, "8_A_1", "2012-05-01 11:40:00", 0, 1.0, 1.0, "Park"),
        (11, 9, "9_A_1", "2012-05-01 10:00:00", 0, 1.0, 1.0, "Bar"),
        (12, 9, "9_A_1", "2012-05-01 10:10:00", 0, 1.0, 1.0, None),
        (13, None, "x_A_1", "2012-05-03 10:00:00", 0, 1.0, 1.0, "Food"),
        (14, None, "x_A_1", "2012-05-03 10:20:00", 0, 1.0, 1.0, "Shop"),
        (15, 10, "10_A_1", "2012-05-03 10:20:00", 0, 1.0, 1.0, "Museum"),
    ]
    return ck.clean_checkins(b.checkins(spark, rows))


def test_next_category_equals_brute_force_on_built_rows(spark):
    rows = _built_rows(spark)
    _assert_same(_model_predictions(rows), _brute_force([r.asDict() for r in rows.collect()]))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_next_category_equals_brute_force_on_tables(spark, data_dir, folder):
    rows = ck.clean_checkins(read_table(spark, f"{data_dir}/{folder}", "checkins"))
    want = _brute_force([r.asDict() for r in rows.collect()])
    _assert_same(_model_predictions(rows), want)


def test_next_category_without_user_counts_is_global_markov(spark):
    rows = _built_rows(spark)
    model = nc.fit(nc.category_steps(rows))
    best = {r["from_category"]: r["to_category"] for r in model.global_best().collect()}
    q = spark.createDataFrame([(7, "Food"), (8, "Park"), (None, "Shop"), (9, "Museum")], "user_id long, from_category string")
    got = {(r["user_id"], r["from_category"]): (r["predicted_category"], r["basis"]) for r in model.predict(q, personal=False).collect()}
    assert got[(7, "Food")] == (best["Food"], "global")
    assert got[(8, "Park")] == (best["Park"], "global")
    assert got[(None, "Shop")] == (best["Shop"], "global")
    assert got[(9, "Museum")] == (model.prior_category, "prior")


def test_holdout_split_keeps_sessions_whole(spark, data_dir):
    steps = nc.category_steps(ck.clean_checkins(read_table(spark, f"{data_dir}/sf0.001", "checkins")))
    train, test = nc.holdout_split(steps)
    assert train.count() + test.count() == steps.count()
    assert train.select("session_id").intersect(test.select("session_id")).count() == 0


# --- polarity classifier --------------------------------------------------------


def _corpus(spark):
    # Made-up posts: "sunny" and "cake" go with listed positive words, "rainy"
    # and "traffic" with listed negative ones; the last four hit no list entry.
    texts = [
        "good sunny day", "great sunny cake", "good cake again", "sunny and great",
        "bad rainy day", "awful traffic again", "bad traffic rainy", "rainy and awful",
        "good bad day",
        "sunny cake", "cake", "rainy traffic", "traffic jam",
    ]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "post_id long, text string")
    lex = se.lexicon_entries(b.words(spark, ["good", "great"]), b.words(spark, ["bad", "awful"]))
    return se.with_polarity(se.with_tokens(df), lex), lex


def test_without_entries(spark):
    scored, lex = _corpus(spark)
    a = {r.post_id: r.words for r in pm.without_entries(scored, lex).collect()}
    assert a[1] == ["sunny", "day"] and a[9] == ["day"]


def test_classifier_learns_words_next_to_listed_ones(spark):
    scored, lex = _corpus(spark)
    scored = pm.without_entries(scored, lex)
    train = pm.labelled(scored)
    assert train.count() == 8
    model = pm.fit(train, num_features=1 << 18)
    got = {r.post_id: r.predicted_polarity for r in pm.predict(model, pm.missed(scored)).collect()}
    assert got == {10: 1, 11: 1, 12: -1, 13: -1}


def test_classifier_equals_textbook_naive_bayes(spark):
    scored, lex = _corpus(spark)
    scored = pm.without_entries(scored, lex)
    train = pm.labelled(scored).collect()
    n_feat, lam = 1 << 18, 1.0
    counts = {0.0: Counter(), 1.0: Counter()}
    docs = Counter()
    for r in train:
        counts[r.label].update(r.words)
        docs[r.label] += 1

    def log_score(words, c):
        total = sum(counts[c].values())
        s = math.log(docs[c] + lam) - math.log(len(train) + 2 * lam)
        return s + sum(math.log((counts[c][w] + lam) / (total + lam * n_feat)) for w in words)

    model = pm.fit(pm.labelled(scored), num_features=n_feat, smoothing=lam)
    for r in pm.predict(model, pm.missed(scored), num_features=n_feat).collect():
        s0, s1 = log_score(r.words, 0.0), log_score(r.words, 1.0)
        want = 1.0 / (1.0 + math.exp(s0 - s1))
        assert math.isclose(r.p_positive, want, rel_tol=1e-9)
