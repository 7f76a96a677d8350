"""Learned models over the check-ins and posts, each with a held-out check.

- ``next_category_model``: a smoothed Markov model of the next venue category
  in a session, applied to each session's last check-in.
- ``post_polarity_classifier``: Naive Bayes on hashed words, trained on the
  word-list polarity of English posts and applied to the posts the lists miss.

The held-out jobs fit the same models on about 80% of the sessions or posts
(a stable hash split) and report accuracy on the rest next to simple
baselines, so a change to a model can be judged by its numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.operators import next_category as nc
from trailmix.operators import polarity_model as pm
from trailmix.operators import sentiment as se
from trailmix.plans.checkin_jobs import valid_rows
from trailmix.plans.post_jobs import lexicon, posts
from trailmix.session import write_table


def _keeper(spark: SparkSession, job: str):
    """``keep(df, name)``: write ``df`` as a table under the work folder and read
    it back. Inputs used by several branches are then computed once, and a
    lost executor never forces the chain before them to be recomputed."""

    def keep(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, job, name)

    return keep


def _accuracy(df: DataFrame, method: str, correct: F.Column) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(F.when(correct, 1).otherwise(0)).cast("long").alias("n_correct"),
    ).select(
        F.lit(method).alias("method"),
        "n_test",
        F.coalesce("n_correct", F.lit(0)).alias("n_correct"),
        F.when(F.col("n_test") > 0, F.coalesce("n_correct", F.lit(0)) / F.col("n_test")).alias("accuracy"),
    )


# --- next venue category ----------------------------------------------------


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid check-ins reduced to the columns the model uses, once each.

    Versions of a check-in that differ only in other columns (such as the
    position) are one visit here; deduplicating on these columns is the only
    shuffle before the sequence step.
    """
    return valid_rows(spark, folder).select("session_id", "user_id", "utc_time", "checkin_id", "category").distinct()


def next_category_model(spark: SparkSession, folder: str, smoothing: float = nc.DEFAULT_SMOOTHING) -> DataFrame:
    """For every session: its last check-in and the predicted next category,
    with the model's probability for it and the basis of the guess (the
    user's own steps, the global steps, or the prior)."""
    keep = _keeper(spark, "next_category_model")
    rows = _visits(spark, folder)
    steps = keep(nc.category_steps(rows), "steps")
    ends = keep(nc.session_ends(rows), "session_ends")
    model = nc.fit(steps, smoothing, keep)
    preds = model.predict(ends.select("user_id", F.col("last_category").alias("from_category")))
    return nc.join_null_safe(ends, preds.withColumnRenamed("from_category", "last_category"), ["user_id", "last_category"], how="left")


def next_category_holdout_accuracy(spark: SparkSession, folder: str, smoothing: float = nc.DEFAULT_SMOOTHING) -> DataFrame:
    """Share of held-out steps whose next category is guessed right by the
    personalised model, by the global Markov model alone, and by always
    guessing the most common category."""
    keep = _keeper(spark, "next_category_holdout")
    rows = _visits(spark, folder)
    train, test = nc.holdout_split(keep(nc.category_steps(rows), "steps"))
    model = nc.fit(train, smoothing, keep)
    out = None
    for method, personal in (("user_markov", True), ("global_markov", False)):
        preds = model.predict(test, personal=personal)
        judged = nc.join_null_safe(test, preds, ["user_id", "from_category"], how="left")
        acc = _accuracy(judged, method, F.col("predicted_category") == F.col("to_category"))
        out = acc if out is None else out.unionByName(acc)
    prior = _accuracy(test, "most_frequent", F.col("to_category") == F.lit(model.prior_category))
    return out.unionByName(prior)


# --- post polarity ------------------------------------------------------------


def _scored_posts(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Distinct posts of all languages with word-list hits, polarity and the tokens left
    after removing word-list entries (``words``), written once: training and
    prediction both read this table."""
    p = posts(spark, folder).select("post_id", "text").distinct()
    lex = lexicon(spark, folder)
    scored = pm.without_entries(se.with_polarity(se.with_tokens(p), lex), lex)
    cols = ["post_id", "n_tokens", "n_pos", "n_neg", "polarity", "words"]
    return _keeper(spark, job)(scored.select(*cols), "scored_posts")


def post_polarity_classifier(
    spark: SparkSession, folder: str, num_features: int = pm.DEFAULT_FEATURES, smoothing: float = pm.DEFAULT_SMOOTHING
) -> DataFrame:
    """Predicted polarity of every post with no word-list hit:
    ``post_id, n_tokens, predicted_polarity, p_positive``."""
    scored = _scored_posts(spark, folder, "post_polarity_classifier")
    train = pm.labelled(scored)
    if train.select("label").distinct().count() < 2:
        raise ValueError("the word lists label posts of only one polarity; nothing to learn from")
    model = pm.fit(train, num_features, smoothing)
    target = pm.missed(scored).select("post_id", "n_tokens", "words")
    return pm.predict(model, target, num_features).select("post_id", "n_tokens", "predicted_polarity", "p_positive")


def post_polarity_holdout_accuracy(
    spark: SparkSession, folder: str, num_features: int = pm.DEFAULT_FEATURES, smoothing: float = pm.DEFAULT_SMOOTHING
) -> DataFrame:
    """Accuracy on held-out labelled posts, with word-list entries removed from
    their words as in the missed posts, next to always guessing the most
    common training label."""
    scored = _scored_posts(spark, folder, "post_polarity_holdout")
    labelled = pm.labelled(scored).select("post_id", "words", "label")
    train, test = pm.holdout_split(labelled)
    model = pm.fit(train, num_features, smoothing)
    judged = pm.predict(model, test, num_features)
    nb = _accuracy(judged, "naive_bayes", (F.col("predicted_polarity") > 0) == (F.col("label") > 0.5))
    majority = train.agg(F.avg("label")).first()[0]
    guess = 1.0 if majority is not None and majority >= 0.5 else 0.0
    base = _accuracy(test, "majority_label", F.col("label") == F.lit(guess))
    return nb.unionByName(base)
