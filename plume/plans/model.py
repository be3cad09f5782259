"""Feature, model, sampling and SQL-surface jobs."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plume.functions.sql import register_text_functions
from plume.functions.time import utc_date
from plume.operators.model import (
    DEFAULT_NUM_FEATURES,
    DEFAULT_SMOOTHING,
    class_parameters,
    compare_classifiers,
    daily_class_statistics,
    fit_and_score,
    fit_sentiment_model,
    models_of_earlier_days,
    most_probable_class,
    prediction_quality,
    predictions,
    prepared_posts,
)
from plume.operators.sampling import key_hash, sample_by_key, split_by_key
from plume.operators.sentiment import drop_missing
from plume.operators.tuning import tune_sentiment_model as tune
from plume.operators.word_vectors import WordVectorModel
from plume.plans.common import labelled, lexicons, table, tweets
from plume.schema import POST_COLUMNS
from plume.session import new_work_path
from plume.tables import materialize

log = logging.getLogger(__name__)


def _raw_features(spark: SparkSession, data_dir: str, width: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    tf = HashingTF(inputCol="lemmas", outputCol="raw_features", numFeatures=width)
    return tf.transform(labelled(spark, data_dir))


def hashing_tf(spark: SparkSession, data_dir: str, width: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Lemma counts of each usable post in ``width`` hashed buckets."""
    return _raw_features(spark, data_dir, width).select("tweet_id", vector_to_array("raw_features").alias("tf"))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF features with document frequencies fitted over all usable posts."""
    raw = materialize(_raw_features(spark, data_dir).select("tweet_id", "raw_features"), "term-counts")
    model = IDF(inputCol="raw_features", outputCol="features", minDocFreq=0).fit(raw)
    return model.transform(raw).select("tweet_id", vector_to_array("features").alias("features"))


def _fitted(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    posts = tweets(spark, data_dir)
    return fit_sentiment_model(posts, lexicons(spark, data_dir)), posts


def _fit_and_score(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The model fitted on all usable posts and those posts scored by it, from one text pass."""
    return fit_and_score(tweets(spark, data_dir), lexicons(spark, data_dir), keep=["tweet_id"])


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment classes numbered by descending frequency, ties by name, as the model's label index does.

    The window runs over the per-class counts: one row per class present.
    """
    counts = labelled(spark, data_dir).groupBy("sentiment").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.col("rows").desc(), F.col("sentiment").asc())
    return counts.select("sentiment", "rows", (F.row_number().over(order) - 1).cast("double").alias("label"))


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted class priors and bucket log-probabilities of the Naive Bayes model."""
    model, _ = _fitted(spark, data_dir)
    return class_parameters(spark, model)


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities, index and name predicted for every usable post."""
    _, scored = _fit_and_score(spark, data_dir)
    return scored.select("tweet_id", "probability", "prediction", "predicted_sentiment")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of posts whose predicted class equals their lexicon class."""
    _, scored = _fit_and_score(spark, data_dir)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predicted_sentiment") == F.col("sentiment")).cast("long").alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("rows")).cast("double"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts counted by lexicon class and predicted class."""
    _, scored = _fit_and_score(spark, data_dir)
    return scored.groupBy("sentiment", "predicted_sentiment").agg(F.count(F.lit(1)).alias("rows"))


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save the whole chain, reload it in a fresh session and score the complete posts there."""
    model, _ = _fitted(spark, data_dir)
    path = new_work_path(spark, "sentiment-model")
    model.write().save(path)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    return predictions(reloaded, drop_missing(tweets(fresh, data_dir)))


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 3) -> DataFrame:
    """A repeatable sample of posts chosen by a hash of the post id."""
    return sample_by_key(tweets(spark, data_dir), fraction, seed)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete posts labelled 'train' or 'test' (70/30) by a hash of the post id."""
    return split_by_key(drop_missing(tweets(spark, data_dir)))


def split_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete posts of the 10% sample, each marked 'train' or 'test'."""
    return split_by_key(drop_missing(sample_by_key(tweets(spark, data_dir))))


def _both_splits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("train",), ("test",)], "split string")


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the sampled train and test parts."""
    counts = split_sample(spark, data_dir).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return _both_splits(spark).join(counts, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.lit(len(POST_COLUMNS)).alias("columns")
    )


def train_and_save(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Sample and split the posts, then ``train_on_split``.

    The split sample is written once to the shared work folder, so fitting,
    counting and scoring read it instead of sampling all posts again.
    """
    return train_on_split(spark, data_dir, materialize(split_sample(spark, data_dir), "split-sample"), model_path)


def train_on_split(spark: SparkSession, data_dir: str, split: DataFrame, model_path: str) -> DataFrame:
    """Fit on the 'train' posts of ``split``, save the model to ``model_path`` and report both parts.

    Returns one row per part: rows (before the empty-text filter),
    scored_rows and accuracy against the lexicon classes; the number of
    columns, the same for both, is logged.  The text stages run once
    (``fit_and_score``).
    """
    log.info("training and test posts have %d columns", len(POST_COLUMNS))
    model, scored = fit_and_score(
        split.select("split", *POST_COLUMNS), lexicons(spark, data_dir), keep=["split"], train=F.col("split") == "train"
    )
    model.write().save(model_path)
    sizes = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    scored = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(F.col("predicted_sentiment") == F.col("sentiment")).alias("correct"),
    )
    report = _both_splits(spark).join(sizes, "split", "left").join(scored, "split", "left")
    return report.select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("scored_rows", F.lit(0)).cast("long").alias("scored_rows"),
        F.try_divide(F.col("correct"), F.col("scored_rows")).cast("double").alias("accuracy"),
    )


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 70% part of the 10% sample; split sizes and accuracy on both parts."""
    return train_and_save(spark, data_dir, new_work_path(spark, "sentiment-model"))


def logistic_regression() -> LogisticRegression:
    return LogisticRegression(
        family="multinomial", regParam=0.01, elasticNetParam=0.0, standardization=False, maxIter=300, tol=1e-9
    )


def compare_sentiment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes beside logistic regression on the same features, labels and 70/30 split."""
    posts = prepared_posts(train_test_split(spark, data_dir), lexicons(spark, data_dir), keep=["split"])
    classifiers = {
        "naive_bayes": NaiveBayes(smoothing=DEFAULT_SMOOTHING, modelType="multinomial"),
        "logistic_regression": logistic_regression(),
    }
    found = compare_classifiers(posts, F.col("split") == "train", "split", classifiers)
    every = _both_splits(spark).select(F.explode(F.array(*[F.lit(m) for m in classifiers])).alias("model"), "split")
    return every.join(found, ["model", "split"], "left").select(
        "model", "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "accuracy", "log_loss"
    )


def tune_sentiment_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Width and smoothing of the sentiment model chosen by three-fold cross-validation, and tested on held-out posts."""
    return tune(
        train_test_split(spark, data_dir),
        lexicons(spark, data_dir),
        train=F.col("split") == "train",
        fold=key_hash("7", "tweet_id") % 3,
        widths=[20, 1000, 10_000],
        smoothings=[0.1, 1.0, 10.0],
        model_path=model_path or new_work_path(spark, "tuned-sentiment-model"),
    )


def word_vector_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Word vectors learned from the training posts, and how well their means predict sentiment on both splits."""
    rows = labelled(spark, data_dir, train_test_split(spark, data_dir)).select("split", "lemmas", "sentiment")
    rows = materialize(rows, "split-lemmas")
    model = WordVectorModel.fit(rows.where("split = 'train'"), logistic_regression())
    model.save(model_path or new_work_path(spark, "word-vector-model"))
    covered = F.count_if(F.col("covered") > 0).alias("covered_rows")
    found = model.score(rows).groupBy("split").agg(*prediction_quality(model.labels), covered)
    return _both_splits(spark).join(found, "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.lit(model.vectors.count()).cast("long").alias("vocabulary"),
        F.coalesce("covered_rows", F.lit(0)).cast("long").alias("covered_rows"),
        "accuracy",
        "log_loss",
    )


def backtest_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's posts scored by the model of all earlier days, beside always guessing their commonest class.

    The models are one short row per day, so they are broadcast.
    """
    posts = tweets(spark, data_dir).where(F.col("tweet_created_at").isNotNull()).withColumn("day", utc_date("tweet_created_at"))
    rows = prepared_posts(posts, lexicons(spark, data_dir), keep=["day"])
    models = models_of_earlier_days(daily_class_statistics(rows))
    scored = rows.join(F.broadcast(models), "day").select(
        "day",
        "train_rows",
        "sentiment",
        most_probable_class(vector_to_array("raw_features"), F.col("classes")).alias("predicted"),
        F.get("classes", F.lit(0))["name"].alias("majority"),
    )
    return scored.groupBy("day", "train_rows").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("sentiment")).cast("double")).alias("accuracy"),
        F.avg((F.col("majority") == F.col("sentiment")).cast("double")).alias("majority_accuracy"),
    )


def bucket_collisions(spark: SparkSession, data_dir: str, width: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Distinct corpus lemmas grouped by their hashed feature bucket."""
    vocab = labelled(spark, data_dir).select(F.explode("lemmas").alias("lemma")).distinct()
    tf = HashingTF(inputCol="one", outputCol="v", numFeatures=width)
    hashed = tf.transform(vocab.withColumn("one", F.array("lemma")))
    bucket = (F.array_position(vector_to_array("v"), F.lit(1.0)) - 1).cast("int")
    return hashed.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_terms"), F.sort_array(F.collect_list("lemma")).alias("terms")
    )


def sql_stage(spark: SparkSession, data_dir: str, statement: str | None = None) -> DataFrame:
    """Apply a SQL statement over ``__THIS__`` as a model stage; defaults to adding the cleaned text."""
    register_text_functions(spark, table(spark, data_dir, "lemma_bases"), table(spark, data_dir, "lemma_exceptions"))
    stage = SQLTransformer(statement=statement or "SELECT *, clean_text(tweet_text) AS cleansed FROM __THIS__")
    return stage.transform(tweets(spark, data_dir))


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning, tokenizing and lemmatizing called by name from SQL over the post table."""
    register_text_functions(spark, table(spark, data_dir, "lemma_bases"), table(spark, data_dir, "lemma_exceptions"))
    tweets(spark, data_dir).createOrReplaceTempView("plume_posts")
    return spark.sql(
        "SELECT tweet_id, clean_text(tweet_text) AS cleansed, "
        "lemmatize(remove_stop_words(tokenize(clean_text(tweet_text)))) AS lemmas FROM plume_posts"
    )


# Reference results in DuckDB SQL over the same tables, for tests.
SAMPLE_POSTS_SQL = """
SELECT * FROM tweets
WHERE tweet_id IS NOT NULL
  AND ('0x' || substr(md5('3:' || CAST(tweet_id AS VARCHAR)), 1, 8))::BIGINT < 0.1 * 4294967296
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT *, CASE WHEN ('0x' || substr(md5('42:' || CAST(tweet_id AS VARCHAR)), 1, 8))::BIGINT < 0.7 * 4294967296
               THEN 'train' ELSE 'test' END AS split
FROM tweets WHERE tweet_id IS NOT NULL AND tweet_text IS NOT NULL
"""

SPLIT_SHAPES_SQL = """
WITH s AS (
  SELECT CASE WHEN ('0x' || substr(md5('42:' || CAST(tweet_id AS VARCHAR)), 1, 8))::BIGINT < 0.7 * 4294967296
              THEN 'train' ELSE 'test' END AS split
  FROM tweets
  WHERE tweet_id IS NOT NULL AND tweet_text IS NOT NULL
    AND ('0x' || substr(md5('3:' || CAST(tweet_id AS VARCHAR)), 1, 8))::BIGINT < 0.1 * 4294967296)
SELECT p.split, CAST(count(s.split) AS BIGINT) AS rows, 4 AS columns
FROM (VALUES ('train'), ('test')) p(split) LEFT JOIN s ON s.split = p.split GROUP BY p.split
"""
