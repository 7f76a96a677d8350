"""A text classifier trained on word-list polarity, for posts the lists miss.

Posts whose tokens hit the word lists and lean one way (polarity +1 or -1)
are the labelled examples. Posts with no hit at all are the ones the lists
miss; the classifier gives them a polarity from their other words.

The word-list entries are removed from every post's tokens before training.
Missed posts hold none of them, so a model that leaned on them would learn
little that carries over; without them it has to learn from the words that
appear next to the listed ones, which is what a missed post offers.

Features are hashed term counts (``HashingTF``) into a fixed number of
buckets, so the model's size does not grow with the vocabulary. The model is
multinomial Naive Bayes: training is one aggregation pass over the labelled
posts, and prediction runs inside the scan tasks with no shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmix.operators.sentiment import listed, word_sets

DEFAULT_FEATURES = 1 << 18
DEFAULT_SMOOTHING = 1.0


def without_entries(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``words``: ``tokens`` without any matchable word-list entry."""
    positive, negative = word_sets(lexicon)
    return posts.withColumn("words", F.expr(f"filter(tokens, t -> not ({listed(sorted({*positive, *negative}))}))"))


def labelled(scored: DataFrame) -> DataFrame:
    """Posts with word-list hits that lean one way, with ``label`` 1.0 for
    positive and 0.0 for negative."""
    return scored.filter(F.col("polarity") != 0).withColumn("label", (F.col("polarity") > 0).cast("double"))


def missed(scored: DataFrame) -> DataFrame:
    """Posts with no word-list hit."""
    return scored.filter((F.col("n_pos") + F.col("n_neg")) == 0)


def featurize(posts: DataFrame, num_features: int = DEFAULT_FEATURES) -> DataFrame:
    return HashingTF(inputCol="words", outputCol="features", numFeatures=num_features).transform(posts)


def fit(train: DataFrame, num_features: int = DEFAULT_FEATURES, smoothing: float = DEFAULT_SMOOTHING) -> NaiveBayesModel:
    """Train on posts carrying ``words`` and ``label``."""
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return nb.fit(featurize(train.select("words", "label"), num_features))


def predict(model: NaiveBayesModel, posts: DataFrame, num_features: int = DEFAULT_FEATURES) -> DataFrame:
    """Adds ``predicted_polarity`` (1 or -1) and ``p_positive``; drops the
    feature columns."""
    out = model.transform(featurize(posts, num_features))
    # Null when training saw only negative labels (a one-class model).
    p_pos = F.try_element_at(vector_to_array("probability"), F.lit(2))
    return out.withColumn("p_positive", p_pos).withColumn(
        "predicted_polarity", F.when(F.col("prediction") > 0.5, F.lit(1)).otherwise(F.lit(-1))
    ).drop("features", "rawPrediction", "probability", "prediction")


def holdout_split(posts: DataFrame, key: str = "post_id", test_percent: int = 20, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Train and test posts by a hash of the post id (stable under retries)."""
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(100))
    return posts.filter(draw >= test_percent), posts.filter(draw < test_percent)
