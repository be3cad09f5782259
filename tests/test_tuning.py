import math
import os
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from plume.operators.lexicon import Lexicons
from plume.operators.model import fit_sentiment_model, predictions
from plume.operators.sentiment import label_posts
from plume.operators.tuning import cross_validate, hashed_posts, tune_sentiment_model
from plume.session import new_work_path
from plume.tables import read_table

WIDTHS, SMOOTHINGS = [7, 50], [0.5, 5.0]


@pytest.fixture(scope="module")
def lex(spark, sf001):
    return Lexicons.build(*[read_table(spark, sf001, t) for t in ("lemma_bases", "lemma_exceptions", "polarity_lexicon")])


@pytest.fixture(scope="module")
def posts(spark, sf001):
    found = read_table(spark, sf001, "tweets").where("tweet_id IS NOT NULL")
    return found.withColumn("train", F.crc32(F.col("tweet_id").cast("string")) % 4 != 0).withColumn("fold", F.crc32(F.col("tweet_id").cast("string")) % 3).cache()


def accuracy(model, posts, lex):
    right = predictions(model, label_posts(posts, lex).select(*posts.columns, F.col("sentiment").alias("truth")), keep=["truth"])
    return right.agg(F.avg((F.col("truth") == F.col("predicted_sentiment")).cast("double"))).first()[0]


def test_equals_separate_fits(spark, lex, posts):
    path = new_work_path(spark, "tuned")
    found = tune_sentiment_model(posts, lex, F.col("train"), F.col("fold"), WIDTHS, SMOOTHINGS, path).collect()
    train = posts.where("train")
    want = {}
    for width in WIDTHS:
        for smoothing in SMOOTHINGS:
            folds = []
            for fold in range(3):
                model = fit_sentiment_model(train.where(F.col("fold") != fold), lex, num_features=width, smoothing=smoothing)
                folds.append(accuracy(model, train.where(F.col("fold") == fold), lex))
            want[width, smoothing] = sum(folds) / 3
    assert {(r.width, r.smoothing): r.cv_accuracy for r in found} == pytest.approx(want, abs=1e-6)
    chosen = [r for r in found if r.chosen]
    best = min(want, key=lambda k: (-round(want[k], 6), k))
    assert [(r.width, r.smoothing) for r in chosen] == [best]
    assert os.path.isdir(path)
    assert chosen[0].test_accuracy == pytest.approx(accuracy(PipelineModel.load(path), posts.where("NOT train"), lex))
    assert all(r.test_accuracy is None for r in found if not r.chosen)


def test_classes_missing_from_a_fold_and_no_rows(spark, lex, posts):
    # Only the first fold has a negative post, so a model without that fold never predicts one.
    rows = hashed_posts(posts, lex, ["fold"], [7]).where("sentiment != 'negative' OR fold = 0")
    counts = Counter((r.fold, r.sentiment) for r in rows.select("fold", "sentiment").collect())
    found = cross_validate(rows, "fold", [7], [1.0])[7, 1.0]
    most = sum(1 - counts[f, "negative"] / sum(n for (g, _), n in counts.items() if g == f) for f in range(3)) / 3
    assert 0 < found <= most + 1e-9 and math.isfinite(found)
    empty = tune_sentiment_model(posts.limit(0), lex, F.col("train"), F.col("fold"), [7], [1.0], new_work_path(spark, "tuned"))
    assert [tuple(r) for r in empty.collect()] == [(7, 1.0, None, False, None)]
