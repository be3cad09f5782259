"""The text-to-sentiment model: text stages plus MLlib HashingTF, IDF, StringIndexer and NaiveBayes.

The text stages are pipeline ``Transformer``s whose work is built-in
column expressions, so a fitted ``PipelineModel`` scores batch tables
and streams alike and saves to storage with its dictionaries.  Fitting
materializes the prepared training table once (memory and disk, spilled
as needed) instead of rerunning the text work for each of the three
estimator passes.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import reduce

import numpy as np
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.functions.text import default_stop_words, remove_stop_words, tokenize
from plume.operators.dictionaries import inline_lookup
from plume.operators.lexicon import Lexicons, lemmatize, lemmatize_by_join, polarity, polarity_by_join
from plume.operators.sentiment import drop_empty_text, drop_missing, sentiment_label
from plume.tables import materialize, write_table

DEFAULT_NUM_FEATURES = 20
DEFAULT_SMOOTHING = 1.0


LEMMA_DDL = "k string, v string"
WEIGHT_DDL = "k string, v double"


def _seed_lookup(stage: Transformer, pairs: list, ddl: str, lookup) -> None:
    stage._plume_lookup = ((ddl, tuple(pairs)), lookup)


def _cached_lookup(stage: Transformer, spark: SparkSession, pairs: list, ddl: str):
    """The stage's dictionary as an inline lookup, built once per stage and dictionary."""
    key = (ddl, tuple(pairs))
    cached = getattr(stage, "_plume_lookup", None)
    if cached is None or cached[0] != key:
        table = spark.createDataFrame(pairs, ddl)
        cached = (key, inline_lookup(table, "k", "v", max_entries=len(pairs)))
        stage._plume_lookup = cached
    return cached[1]


class _TableWriter(DefaultParamsWriter):
    """Saves a stage together with its dictionary table."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.isSet(self.instance.table):
            source = self.sparkSession.read.parquet(self.instance.getOrDefault(self.instance.table))
            source.write.parquet(os.path.join(path, "table"))


class _TableReader(DefaultParamsReader):
    """Loads a stage, which then reads the table saved with it."""

    def load(self, path: str) -> "DictionaryStage":
        stage = super().load(path)
        if stage.isSet(stage.table):
            stage._set(table=os.path.join(path, "table"))
        return stage


class DictionaryStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that looks tokens up in a dictionary: a short one in its parameters, or any other in a table."""

    table = Param(Params._dummy(), "table", "folder of a dictionary table", typeConverter=TypeConverters.toString)

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)

    def _table(self, spark: SparkSession) -> DataFrame | None:
        return spark.read.parquet(self.getOrDefault(self.table)) if self.isSet(self.table) else None


class PostTextCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drops rows without id or text, cleans the text, drops empty results, tokenizes and removes stop words.

    Adds ``cleansed``, ``tokens`` and ``stops_removed``.
    """

    idCol = Param(Params._dummy(), "idCol", "post id column", typeConverter=TypeConverters.toString)
    textCol = Param(Params._dummy(), "textCol", "raw text column", typeConverter=TypeConverters.toString)
    stopWords = Param(Params._dummy(), "stopWords", "stop words", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, idCol: str = "tweet_id", textCol: str = "tweet_text", stopWords: list[str] | None = None):
        super().__init__()
        self._setDefault(idCol="tweet_id", textCol="tweet_text", stopWords=list(default_stop_words()))
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        id_col, text_col = self.getOrDefault(self.idCol), self.getOrDefault(self.textCol)
        cleaned = drop_empty_text(drop_missing(dataset, id_col, text_col), text_col)
        tokens = cleaned.withColumn("tokens", tokenize("cleansed"))
        return tokens.withColumn("stops_removed", remove_stop_words("tokens", self.getOrDefault(self.stopWords)))


class DictionaryLemmatizer(DictionaryStage):
    """Maps each token through a dictionary: ``forms`` and ``lemmas``, or a ``table`` with columns form and lemma."""

    forms = Param(Params._dummy(), "forms", "inflected forms", typeConverter=TypeConverters.toListString)
    lemmas = Param(Params._dummy(), "lemmas", "base form of each form", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "stops_removed", outputCol: str = "lemmas", forms=None, lemmas=None, table=None):
        super().__init__()
        self._setDefault(inputCol="stops_removed", outputCol="lemmas", forms=[], lemmas=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        table = self._table(dataset.sparkSession)
        if table is not None:
            return lemmatize_by_join(dataset, self.getInputCol(), self.getOutputCol(), table)
        pairs = list(zip(self.getOrDefault(self.forms), self.getOrDefault(self.lemmas)))
        lookup = _cached_lookup(self, dataset.sparkSession, pairs, LEMMA_DDL)
        return dataset.withColumn(self.getOutputCol(), lemmatize(self.getInputCol(), lookup))


class SentimentTransformer(DictionaryStage):
    """Scores lemmas with a lexicon; adds polarity and the sentiment class.

    The lexicon is ``terms`` and ``weights``, or a ``table`` with columns term and weight.
    Raises ``ValueError`` when no input column is set.
    """

    polarityCol = Param(Params._dummy(), "polarityCol", "polarity output column", typeConverter=TypeConverters.toString)
    terms = Param(Params._dummy(), "terms", "lexicon terms", typeConverter=TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "weight of each term", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol: str = "sentiment", polarityCol: str = "polarity", terms=None, weights=None, table=None):
        super().__init__()
        self._setDefault(outputCol="sentiment", polarityCol="polarity", terms=[], weights=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.isSet(self.inputCol):
            raise ValueError("SentimentTransformer needs inputCol")
        pol, table = self.getOrDefault(self.polarityCol), self._table(dataset.sparkSession)
        if table is not None:
            scored = polarity_by_join(dataset, self.getInputCol(), pol, table)
        else:
            pairs = list(zip(self.getOrDefault(self.terms), self.getOrDefault(self.weights)))
            lookup = _cached_lookup(self, dataset.sparkSession, pairs, WEIGHT_DDL)
            scored = dataset.withColumn(pol, polarity(self.getInputCol(), lookup))
        return scored.withColumn(self.getOutputCol(), sentiment_label(pol))


def text_stages(lex: Lexicons, stop_words: list[str] | None = None, num_features: int = DEFAULT_NUM_FEATURES) -> list:
    """Stages from raw posts to ``raw_features`` and the lexicon ``sentiment``.

    A saved model is self-contained: short dictionaries travel in the
    stages' parameters (and the lookups built for ``lex`` are reused), larger
    ones in tables that are saved with the stages and joined.
    """
    cleaner = PostTextCleaner(stopWords=stop_words) if stop_words is not None else PostTextCleaner()
    if lex.forms_inline is not None:
        forms = list(zip(lex.forms_inline.keys, lex.forms_inline.values))
        lemmatizer = DictionaryLemmatizer(forms=[f for f, _ in forms], lemmas=[v for _, v in forms])
        _seed_lookup(lemmatizer, forms, LEMMA_DDL, lex.forms_inline)
    else:
        lemmatizer = DictionaryLemmatizer(table=write_table(lex.forms, "verb-forms"))
    if lex.weights_inline is not None:
        weights = list(zip(lex.weights_inline.keys, [float(w) for w in lex.weights_inline.values]))
        scorer = SentimentTransformer(inputCol="lemmas", terms=[t for t, _ in weights], weights=[w for _, w in weights])
        _seed_lookup(scorer, weights, WEIGHT_DDL, lex.weights_inline)
    else:
        scorer = SentimentTransformer(inputCol="lemmas", table=write_table(lex.weights, "term-weights"))
    return [cleaner, lemmatizer, HashingTF(inputCol="lemmas", outputCol="raw_features", numFeatures=num_features), scorer]


def fit_estimators(prepared: DataFrame, smoothing: float) -> tuple[PipelineModel, IndexToString]:
    """IDF, label index and Naive Bayes fitted on a prepared table, plus the class-name decoder."""
    estimators = Pipeline(
        stages=[
            IDF(inputCol="raw_features", outputCol="features", minDocFreq=0),
            StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="frequencyDesc"),
            NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="label"),
        ]
    ).fit(prepared)
    indexer: StringIndexerModel = estimators.stages[1]
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=indexer.labels)
    return estimators, decoder


def fit_sentiment_model(
    train_posts: DataFrame,
    lex: Lexicons,
    stop_words: list[str] | None = None,
    num_features: int = DEFAULT_NUM_FEATURES,
    smoothing: float = DEFAULT_SMOOTHING,
) -> PipelineModel:
    """Fit the whole chain on raw training posts.

    The returned model maps raw posts to ``features``, ``label``,
    ``probability``, ``prediction`` and ``predicted_sentiment`` (the class
    name decoded through the fitted label index).
    """
    stages = text_stages(lex, stop_words, num_features)
    prepared = PipelineModel(stages=stages).transform(train_posts).select("raw_features", "sentiment")
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        estimators, decoder = fit_estimators(prepared, smoothing)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=stages + list(estimators.stages) + [decoder])


def fit_and_score(
    posts: DataFrame,
    lex: Lexicons,
    keep: list[str],
    train: Column | None = None,
    stop_words: list[str] | None = None,
    num_features: int = DEFAULT_NUM_FEATURES,
    smoothing: float = DEFAULT_SMOOTHING,
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the ``train`` rows of ``posts`` (all when ``None``) and score every usable row, with one text pass.

    The text stages run once; their output (the ``keep`` columns, hashed
    term counts and the lexicon class) is written to the shared work
    folder, and fitting and scoring read that compact table.  Returns the
    full model (as ``fit_sentiment_model`` would) and the scored rows:
    ``keep`` columns, sentiment, probability (array by label), prediction
    and predicted_sentiment.
    """
    stages = text_stages(lex, stop_words, num_features)
    prepared = PipelineModel(stages=stages).transform(posts).select(*keep, "raw_features", "sentiment")
    prepared = materialize(prepared, "prepared-posts")
    fit_rows = prepared if train is None else prepared.where(train)
    estimators, decoder = fit_estimators(fit_rows.select("raw_features", "sentiment"), smoothing)
    tail = [estimators.stages[0], estimators.stages[2], decoder]
    scored = PipelineModel(stages=tail).transform(prepared).select(
        *keep,
        "sentiment",
        vector_to_array("probability").alias("probability"),
        "prediction",
        "predicted_sentiment",
    )
    return PipelineModel(stages=stages + list(estimators.stages) + [decoder]), scored


def prepared_posts(posts: DataFrame, lex: Lexicons, keep: list[str], num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Every usable post's ``keep`` columns, hashed term counts and lexicon class, written once for several fits."""
    prepared = PipelineModel(stages=text_stages(lex, num_features=num_features)).transform(posts)
    return materialize(prepared.select(*keep, "raw_features", "sentiment"), "prepared-posts")


def compare_classifiers(prepared: DataFrame, train: Column, by: str, classifiers: dict[str, Estimator]) -> DataFrame:
    """Fit each classifier on the ``train`` rows and score all rows: model, ``by``, rows, accuracy, log_loss.

    All share the document frequencies and the label index of the
    ``train`` rows.  A class that those lack has probability 0; the log
    loss takes at least 1e-15.
    """
    fit_rows = prepared.where(train)
    shared = Pipeline(
        stages=[
            IDF(inputCol="raw_features", outputCol="features", minDocFreq=0),
            StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="keep"),
        ]
    ).fit(fit_rows)
    labels = shared.stages[1].labels
    # Class metadata would count the place that the index keeps for unseen classes.
    rows = materialize(shared.transform(prepared).withColumn("label", F.col("label") + F.lit(0.0)), "class-features")
    reports = []
    for name, classifier in classifiers.items():
        scored = classifier.fit(rows.where(train)).transform(rows)
        report = scored.groupBy(by).agg(*prediction_quality(labels))
        reports.append(report.select(F.lit(name).alias("model"), "*"))
    return reduce(DataFrame.union, reports)


def prediction_quality(labels: list[str]) -> list[Column]:
    """Rows, accuracy and log loss of ``prediction`` and ``probability`` against ``label`` and ``sentiment``."""
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("sentiment")).cast("int")
    given = F.when(place > 0, F.get(vector_to_array("probability"), place - 1)).otherwise(0.0)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(given, F.lit(1e-15)))).alias("log_loss"),
    ]


def daily_class_statistics(prepared: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Per day and class: rows, and for each bucket the summed term counts (tf) and rows that hold it (df)."""
    counts = vector_to_array("raw_features")
    rows = prepared.select("day", "sentiment", counts.alias("tf"))
    buckets = [F.get("tf", F.lit(j)) for j in range(num_features)]
    return rows.groupBy("day", "sentiment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.sum(b) for b in buckets]).alias("tf"),
        F.array(*[F.count_if(b > 0).cast("double") for b in buckets]).alias("df"),
    )


def models_of_earlier_days(statistics: DataFrame, smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
    """For each day after the first, the Naive Bayes model fitted on all days before it.

    The model's parameters follow from sums over its rows, so running
    totals of the daily ones give every day's model without fitting any
    anew.  Returns day, train_rows and classes by label, each with its
    name, log prior and a weight per bucket for plain term counts.
    """
    by_day: dict = {}
    for r in statistics.collect():
        by_day.setdefault(r["day"], []).append(r)
    rows, tf, df, models = Counter(), {}, 0.0, []
    for day in sorted(by_day):
        if rows:
            n = sum(rows.values())
            idf = np.log((n + 1.0) / (df + 1.0))
            classes = []
            for name in sorted(rows, key=lambda c: (-rows[c], c)):
                mass = tf[name] * idf
                theta = np.log(mass + smoothing) - np.log(mass.sum() + smoothing * len(mass))
                prior = np.log(rows[name] + smoothing) - np.log(n + smoothing * len(rows))
                classes.append((name, float(prior), (theta * idf).tolist()))
            models.append((day, n, classes))
        for r in by_day[day]:
            name = r["sentiment"]
            rows[name] += r["rows"]
            tf[name] = tf.get(name, 0.0) + np.array(r["tf"])
            df = df + np.array(r["df"])
    schema = "day date, train_rows long, classes array<struct<name: string, prior: double, weights: array<double>>>"
    return statistics.sparkSession.createDataFrame(models, schema)


def most_probable_class(counts: Column, classes: Column) -> Column:
    """The name of the class with the highest score for an array of term counts; ties go to the smaller label."""

    def score(c: Column, label: Column) -> Column:
        products = F.zip_with(counts, c["weights"], lambda n, w: n * w)
        total = F.aggregate(products, c["prior"], lambda a, b: a + b)
        return F.struct((-total).alias("loss"), label.alias("label"), c["name"].alias("name"))

    return F.array_min(F.transform(classes, score))["name"]


def joins_dictionaries(model: PipelineModel) -> bool:
    """Whether a stage joins a dictionary table, which a stream can only do within a micro-batch."""
    return any(isinstance(s, DictionaryStage) and s.isSet(s.table) for s in model.stages)


def model_parts(model: PipelineModel) -> tuple[StringIndexerModel, NaiveBayesModel]:
    """The fitted label index and classifier of a sentiment model."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    nb = next(s for s in model.stages if isinstance(s, NaiveBayesModel))
    return indexer, nb


def predictions(model: PipelineModel, posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score raw posts: ``keep`` columns, probability (array by label), prediction, predicted_sentiment."""
    scored = model.transform(posts)
    return scored.select(
        *[F.col(c) for c in (keep or ["tweet_id"])],
        vector_to_array("probability").alias("probability"),
        F.col("prediction"),
        F.col("predicted_sentiment"),
    )


def class_parameters(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Fitted class priors and per-bucket log probabilities: sentiment, label, prior, theta."""
    indexer, nb = model_parts(model)
    theta = nb.theta.toArray().tolist()
    rows = [(name, float(i), float(nb.pi[i]), [float(v) for v in theta[i]]) for i, name in enumerate(indexer.labels)]
    return spark.createDataFrame(rows, "sentiment string, label double, prior double, theta array<double>")
