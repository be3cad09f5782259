"""Comparing and backtesting sentiment models, the label index and SQL stages."""

import collections

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from plume.functions.text import clean_text
from plume.operators.model import fit_and_score, fit_sentiment_model
from plume.plans import model as M
from plume.plans.common import labelled, lexicons, tweets


def logistic_fit(x: np.ndarray, y: np.ndarray, classes: int, penalty: float = 0.005) -> np.ndarray:
    """Weights and intercepts (last column) that minimise mean log loss + penalty * squared weights, by Newton's method."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    d = x1.shape[1]
    shrink = np.diag(np.tile(np.r_[np.full(d - 1, 2 * penalty), 0.0], classes))
    w, onehot = np.zeros(classes * d), np.eye(classes)[y]
    for _ in range(30):
        p = softmax(x1 @ w.reshape(classes, d).T)
        gradient = ((p - onehot).T @ x1 / len(x)).ravel() + shrink @ w
        curvature = np.block(
            [[(x1 * (p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x1 / len(x) for b in range(classes)] for a in range(classes)]
        )
        w = w - np.linalg.pinv(curvature + shrink) @ gradient
    return w.reshape(classes, d)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def test_compared_models(spark, sf001):
    got = {(r["model"], r["split"]): r for r in M.compare_sentiment_models(spark, sf001).collect()}
    split, lex = M.train_test_split(spark, sf001), lexicons(spark, sf001)
    fitted = fit_sentiment_model(split.where("split = 'train'"), lex)
    scored = fitted.transform(split).select("split", vector_to_array("features"), vector_to_array("probability"), "label").collect()
    parts = {s: [r for r in scored if r["split"] == s] for s in ("train", "test")}
    x = {s: np.array([r[1] for r in rows]) for s, rows in parts.items()}
    y = {s: np.array([int(r["label"]) for r in rows]) for s, rows in parts.items()}
    w = logistic_fit(x["train"], y["train"], 3)
    for s, rows in parts.items():
        chances = {"naive_bayes": np.array([r[2] for r in rows]), "logistic_regression": softmax(np.c_[x[s], np.ones(len(rows))] @ w.T)}
        for name, p in chances.items():
            r = got[name, s]
            assert r["rows"] == len(rows)
            assert r["accuracy"] == pytest.approx((p.argmax(1) == y[s]).mean(), rel=0.01)
            assert r["log_loss"] == pytest.approx(-np.log(np.maximum(p[np.arange(len(rows)), y[s]], 1e-15)).mean(), rel=0.01)


def test_backtest_equals_a_fit_per_day(spark, sf001):
    got = {str(r["day"]): r for r in M.backtest_sentiment_model(spark, sf001).collect()}
    posts = tweets(spark, sf001).where("tweet_created_at IS NOT NULL").withColumn("day", F.to_date("tweet_created_at").cast("string"))
    days = sorted(r["day"] for r in posts.select("day").distinct().collect())
    assert sorted(got) == days[1:]
    for day in (days[1], days[-1]):
        past = posts.where(F.col("day") <= day)
        _, scored = fit_and_score(past, lexicons(spark, sf001), keep=["day"], train=F.col("day") < day)
        rows = scored.where(F.col("day") == day).collect()
        assert got[day]["rows"] == len(rows)
        assert got[day]["train_rows"] == scored.where(F.col("day") < day).count()
        assert got[day]["accuracy"] == pytest.approx(sum(r["sentiment"] == r["predicted_sentiment"] for r in rows) / len(rows))


def test_label_index_counts_down(spark, sf001):
    counts = collections.Counter(r["sentiment"] for r in labelled(spark, sf001).select("sentiment").collect())
    want = [(c, n, float(i)) for i, (c, n) in enumerate(sorted(counts.items(), key=lambda e: (-e[1], e[0])))]
    assert [tuple(r) for r in M.label_index(spark, sf001).orderBy("label").collect()] == want


def test_sql_stage_appends_a_column(spark, sf001):
    posts = tweets(spark, sf001)
    want = posts.withColumn("cleansed", clean_text("tweet_text"))
    got = M.sql_stage(spark, sf001)
    assert got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    lengths = M.sql_stage(spark, sf001, "SELECT *, length(tweet_text) AS n FROM __THIS__")
    assert lengths.columns == [*posts.columns, "n"] and lengths.count() == posts.count()
