"""Next venue category from session sequences: a smoothed Markov model.

Within a session, check-ins with a known category are ordered by
``(utc_time, checkin_id, category)``; every pair of consecutive rows is one
step ``from_category -> to_category``. The model keeps two count tables:

- global: steps per ``(from_category, to_category)``, giving
  ``p_global(to | from)``;
- per user: steps per ``(user_id, from_category, to_category)``.

A user's score of a next category is their own step count blended with the
global probability, ``(n_user(from, to) + smoothing * p_global(to | from)) /
(n_user(from) + smoothing)``; with no own steps from ``from`` it is the global
probability. A category never seen as ``from`` falls back to the prior: the
most common ``to_category`` overall. Ties go to the smaller category name.

Exact argmax without listing every category for every user: a category the
user never took from ``from`` scores ``smoothing * p_global / (...)``, which is
largest for the global best. So the user's own next categories plus the global
best are the only candidates. Both count tables are built with map-side
combining, so a user or session holding a large share of all rows never
reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmix.operators.ordered import with_previous

DEFAULT_SMOOTHING = 5.0


def category_steps(rows: DataFrame) -> DataFrame:
    """``session_id, user_id, from_category, to_category`` for each pair of
    consecutive check-ins with a known category in a session."""
    known = rows.filter(F.col("category") != "")
    prev = with_previous(known, "session_id", ["utc_time", "checkin_id", "category"], ["category"])
    return prev.filter(F.col("_prev").isNotNull()).select(
        "session_id",
        "user_id",
        F.col("_prev.category").alias("from_category"),
        F.col("category").alias("to_category"),
    )


def session_ends(rows: DataFrame) -> DataFrame:
    """The last check-in of every session in ``(utc_time, checkin_id, category)``
    order: ``session_id, user_id, last_checkin_id, last_utc_time, last_category``."""
    last = F.max(F.struct("utc_time", "checkin_id", "category", "user_id")).alias("_l")
    return rows.groupBy("session_id").agg(last).select(
        "session_id",
        F.col("_l.user_id").alias("user_id"),
        F.col("_l.checkin_id").alias("last_checkin_id"),
        F.col("_l.utc_time").alias("last_utc_time"),
        F.col("_l.category").alias("last_category"),
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key, keeping one copy of
    each key column. Spark still plans it as a hash or sort-merge equi-join."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def _best(scored: DataFrame, keys: list[str], score: str, label: str) -> DataFrame:
    """Per ``keys``, the ``label`` of highest ``score``, the smaller label on ties."""
    pick = F.min(F.struct((-F.col(score)).alias("_s"), F.col(label).alias("_c"))).alias("_b")
    return scored.groupBy(*keys).agg(pick).select(*keys, F.col("_b._c").alias(label), (-F.col("_b._s")).alias(score))


@dataclass
class NextCategoryModel:
    """Fitted count tables; see the module docstring for the scoring rule."""

    global_probs: DataFrame  # from_category, to_category, n_steps, p_global
    user_counts: DataFrame  # user_id, from_category, to_category, n_user
    prior_category: str | None
    prior_probability: float | None
    smoothing: float

    def global_best(self) -> DataFrame:
        """``from_category, to_category, p_global``: the global best next category."""
        return _best(self.global_probs, ["from_category"], "p_global", "to_category")

    def predict(self, queries: DataFrame, personal: bool = True) -> DataFrame:
        """Best next category for every distinct ``(user_id, from_category)`` of
        ``queries``: adds ``predicted_category, probability, basis`` where basis
        is ``user``, ``global`` or ``prior``. ``personal=False`` ignores the
        user counts."""
        q = queries.select("user_id", "from_category").distinct()
        best = self.global_best()
        from_global = q.join(best, on="from_category").select(
            "user_id", "from_category", "to_category", F.lit(0).cast("long").alias("n_user")
        )
        if personal:
            own = join_null_safe(q, self.user_counts, ["user_id", "from_category"])
            cands = own.select("user_id", "from_category", "to_category", "n_user").unionByName(from_global)
        else:
            cands = from_global
        cands = cands.groupBy("user_id", "from_category", "to_category").agg(F.sum("n_user").alias("n_user"))
        cands = cands.join(self.global_probs.select("from_category", "to_category", "p_global"), on=["from_category", "to_category"])
        n_from = F.sum("n_user").over(Window.partitionBy("user_id", "from_category"))
        a = F.lit(float(self.smoothing))
        scored = cands.withColumn("_n_from", n_from).withColumn(
            "probability", (F.col("n_user") + a * F.col("p_global")) / (F.col("_n_from") + a)
        )
        picked = scored.groupBy("user_id", "from_category").agg(
            F.min(F.struct((-F.col("probability")).alias("_s"), F.col("to_category").alias("_c"), F.col("_n_from").alias("_n"))).alias("_b")
        )
        picked = picked.select(
            "user_id",
            "from_category",
            F.col("_b._c").alias("_pred"),
            (-F.col("_b._s")).alias("_prob"),
            F.when(F.col("_b._n") > 0, F.lit("user")).otherwise(F.lit("global")).alias("_basis"),
        )
        out = join_null_safe(q, picked, ["user_id", "from_category"], how="left")
        found = F.col("_pred").isNotNull()
        return out.select(
            "user_id",
            "from_category",
            F.when(found, F.col("_pred")).otherwise(F.lit(self.prior_category)).alias("predicted_category"),
            F.when(found, F.col("_prob")).otherwise(F.lit(self.prior_probability)).cast("double").alias("probability"),
            F.when(found, F.col("_basis")).when(F.lit(self.prior_category).isNotNull(), F.lit("prior")).alias("basis"),
        )


def fit(steps: DataFrame, smoothing: float = DEFAULT_SMOOTHING, keep: Callable[[DataFrame, str], DataFrame] | None = None) -> NextCategoryModel:
    """Count the steps into a model.

    ``keep(df, name)``, if given, stores each count table (for example as a
    written table read back) before it is used, so the steps are aggregated
    once however often the model is queried. The prior is one category and its
    share of all steps, read back as a single aggregate row.
    """
    counts = steps.groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("n_steps"))
    total = F.sum("n_steps").over(Window.partitionBy("from_category"))
    global_probs = counts.withColumn("p_global", F.col("n_steps") / total)
    user_counts = steps.groupBy("user_id", "from_category", "to_category").agg(F.count(F.lit(1)).alias("n_user"))
    if keep is not None:
        global_probs = keep(global_probs, "global_probs")
        user_counts = keep(user_counts, "user_counts")
    per_to = global_probs.groupBy("to_category").agg(F.sum("n_steps").alias("n"))
    top = per_to.agg(
        F.min(F.struct((-F.col("n")).alias("_s"), F.col("to_category").alias("_c"))).alias("_b"), F.sum("n").alias("_all")
    ).first()
    if top is None or top["_b"] is None:
        prior, share = None, None
    else:
        prior, share = top["_b"]["_c"], -top["_b"]["_s"] / top["_all"]
    return NextCategoryModel(global_probs, user_counts, prior, share, smoothing)


def holdout_split(steps: DataFrame, test_percent: int = 20, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Train and test steps, split by a hash of the session id, so a session's
    steps stay on one side and a retried task draws the same split."""
    draw = F.pmod(F.xxhash64(F.col("session_id"), F.lit(seed)), F.lit(100))
    return steps.filter(draw >= test_percent), steps.filter(draw < test_percent)
