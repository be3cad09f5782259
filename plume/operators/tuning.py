"""Choosing the sentiment model's feature width and smoothing by cross-validation.

A Naive Bayes model depends on its training rows only through sums per
class.  Those sums are taken once per fold, for all widths in one pass; the
training rows of a fold are then all rows but its own, which is a
subtraction.  Every setting is fitted from a few summed rows, and only
scoring reads the posts again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.operators.lexicon import Lexicons
from plume.operators.model import fit_estimators, text_stages
from plume.tables import materialize

FITTED_AT_ONCE = 8


@dataclass(frozen=True)
class ClassSums:
    """What a class's rows add up to: their number, summed term counts and rows per bucket."""

    rows: int
    counts: np.ndarray
    documents: np.ndarray

    def __add__(self, other: "ClassSums") -> "ClassSums":
        return ClassSums(self.rows + other.rows, self.counts + other.counts, self.documents + other.documents)


def _features(width: int) -> str:
    return f"counts_{width}"


def hashed_posts(posts: DataFrame, lex: Lexicons, keep: list[str], widths: list[int]) -> DataFrame:
    """Every usable post's ``keep`` columns, lexicon class and term counts at each width, from one text pass."""
    cleaner, lemmatizer, _, scorer = text_stages(lex)
    hashers = [HashingTF(inputCol="lemmas", outputCol=_features(w), numFeatures=w) for w in widths]
    prepared = PipelineModel(stages=[cleaner, lemmatizer, scorer, *hashers]).transform(posts)
    return materialize(prepared.select(*keep, "sentiment", *map(_features, widths)), "hashed-posts")


def class_sums(rows: DataFrame, fold: str, widths: list[int]) -> dict[int, dict[int, dict[str, ClassSums]]]:
    """The sums of each width, fold and class; the driver gets one row per fold and class."""
    sums = [Summarizer.metrics("sum", "numNonZeros").summary(F.col(_features(w))).alias(_features(w)) for w in widths]
    found: dict = {w: {} for w in widths}
    for r in rows.groupBy(fold, "sentiment").agg(F.count(F.lit(1)).alias("rows"), *sums).collect():
        for w in widths:
            s = r[_features(w)]
            found[w].setdefault(r[fold], {})[r["sentiment"]] = ClassSums(r["rows"], s["sum"].toArray(), s["numNonZeros"].toArray())
    return found


def _merged(parts: list[dict[str, ClassSums]]) -> dict[str, ClassSums]:
    total: dict[str, ClassSums] = {}
    for part in parts:
        for name, sums in part.items():
            total[name] = total[name] + sums if name in total else sums
    return total


def correct_predictions(rows: DataFrame, width: int, train: dict[str, ClassSums], smoothings: list[float]) -> DataFrame:
    """One row: how many ``rows`` there are, and how many a model of each smoothing predicts right.

    The models are fitted to the sums ``train``: one row per class, its mean
    features weighted by its rows, stands for all of them.  A class that
    ``train`` lacks is never predicted.
    """
    spark = rows.sparkSession
    n = sum(s.rows for s in train.values())
    weights = np.log((n + 1.0) / (sum(s.documents for s in train.values()) + 1.0))
    labels = sorted(train, key=lambda name: (-train[name].rows, name))
    summed = [(float(i), float(train[c].rows), Vectors.dense(train[c].counts * weights / train[c].rows)) for i, c in enumerate(labels)]
    summed = spark.createDataFrame(summed, ["label", "rows", "features"]).coalesce(1)
    scored = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol=_features(width), outputCol="features").transform(rows)
    for i, smoothing in enumerate(smoothings):
        bayes = NaiveBayes(smoothing=smoothing, modelType="multinomial", weightCol="rows", predictionCol=f"predicted_{i}")
        scored = bayes.setRawPredictionCol("").setProbabilityCol("").fit(summed).transform(scored)
    name = F.array(*map(F.lit, labels))
    right = [F.count_if(F.get(name, F.col(f"predicted_{i}").cast("int")) == F.col("sentiment")) for i in range(len(smoothings))]
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.array(*right).alias("right"))


def cross_validate(
    rows: DataFrame, fold: str, widths: list[int], smoothings: list[float]
) -> dict[tuple[int, float], float | None]:
    """The mean accuracy over all folds of each width and smoothing.

    ``rows`` come from ``hashed_posts``.  A fold whose rows are all there are
    can't be scored and is left out; without any other, accuracies are None.
    """
    sums = class_sums(rows, fold, widths)

    def report(width: int, held) -> DataFrame | None:
        train = _merged([s for other, s in sums[width].items() if other != held])
        if not train:
            return None
        found = correct_predictions(rows.where(F.col(fold) == held), width, train, smoothings)
        return found.select(F.lit(width).alias("width"), "*")

    with ThreadPool(FITTED_AT_ONCE) as pool:  # each fit is a few tiny jobs
        reports = pool.starmap(inheritable_thread_target(rows.sparkSession)(report), [(w, held) for w in widths for held in sums[w]])
    reports = [r for r in reports if r is not None]
    found: dict[int, list[list[float]]] = {w: [] for w in widths}
    for r in reduce(DataFrame.union, reports).collect() if reports else []:
        found[r["width"]].append([right / r["rows"] for right in r["right"]])
    return {(w, s): float(np.mean([a[i] for a in found[w]])) if found[w] else None for w in widths for i, s in enumerate(smoothings)}


def tune_sentiment_model(
    posts: DataFrame, lex: Lexicons, train: Column, fold: Column, widths: list[int], smoothings: list[float], model_path: str
) -> DataFrame:
    """Search widths and smoothings, refit the best setting on all ``train`` posts and save it to ``model_path``.

    Settings are compared by ``cross_validate`` over the ``fold`` values of
    the training posts; ties go to the smaller width, then the smaller
    smoothing.  One row per setting: width, smoothing, cv_accuracy, chosen
    and, for the chosen one, test_accuracy on the other posts.  Without
    training posts nothing is chosen or saved.
    """
    spark = posts.sparkSession
    rows = hashed_posts(posts.select("*", train.alias("__train"), fold.alias("__fold")), lex, ["__train", "__fold"], widths)
    fit_rows = rows.where("__train")
    found = {k: None if v is None else round(v, 6) for k, v in cross_validate(fit_rows, "__fold", widths, smoothings).items()}
    schema = "width int, smoothing double, cv_accuracy double, chosen boolean, test_accuracy double"
    if fit_rows.isEmpty():
        return spark.createDataFrame([(w, s, None, False, None) for w, s in found], schema)
    best = min(found, key=lambda k: (-(found[k] or 0.0), k))

    def features(df: DataFrame) -> DataFrame:
        return df.select(F.col(_features(best[0])).alias("raw_features"), "sentiment")

    estimators, decoder = fit_estimators(features(fit_rows), best[1])
    stages = text_stages(lex, num_features=best[0])
    PipelineModel(stages=[*stages, *estimators.stages, decoder]).write().save(model_path)
    idf, _, bayes = estimators.stages
    scored = PipelineModel(stages=[idf, bayes, decoder]).transform(features(rows.where(~F.col("__train"))))
    accuracy = scored.agg(F.avg((F.col("predicted_sentiment") == F.col("sentiment")).cast("double"))).first()[0]
    report = [(w, s, cv, (w, s) == best, accuracy if (w, s) == best else None) for (w, s), cv in found.items()]
    return spark.createDataFrame(report, schema)
