"""Lexicon sentiment labelling of posts and its summaries.

``label_posts`` is the shared front half of every sentiment job: it
drops unusable rows, cleans, tokenizes, removes stop words, lemmatizes
and scores each post.  All of it is one narrow projection over the
post table, so it pipelines in a single stage with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plume.functions.expr import with_computed
from plume.functions.text import clean_text, remove_stop_words, tokenize
from plume.operators.lexicon import Lexicons, with_lemmas, with_polarity
from plume.schema import SENTIMENT_CLASSES


def sentiment_label(polarity: Column | str) -> Column:
    """'negative' below zero, 'neutral' at exactly zero, 'positive' above; null stays null."""
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return F.when(p < 0, "negative").when(p == 0, "neutral").when(p > 0, "positive")


def drop_missing(posts: DataFrame, id_col: str = "tweet_id", text_col: str = "tweet_text") -> DataFrame:
    """Keep rows with both an id and a text."""
    return posts.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())


def drop_empty_text(posts: DataFrame, text_col: str = "tweet_text", out: str = "cleansed") -> DataFrame:
    """Add the cleaned text and keep rows where it is not empty.

    The cleaned text is computed once per row (``with_computed``), not
    once for the filter and again for the output.
    """
    return with_computed(posts, out, clean_text(text_col)).where(F.col(out) != "")


def label_posts(
    posts: DataFrame,
    lex: Lexicons,
    id_col: str = "tweet_id",
    text_col: str = "tweet_text",
    stop_words: list[str] | None = None,
) -> DataFrame:
    """Label every usable post; adds cleansed, tokens, stops_removed, lemmas, polarity, sentiment.

    Rows without id or text, and rows whose cleaned text is empty, are
    dropped.  Repeated rows stay repeated.
    """
    usable = drop_empty_text(drop_missing(posts, id_col, text_col), text_col)
    tokens = usable.withColumn("tokens", tokenize("cleansed")).withColumn(
        "stops_removed", remove_stop_words("tokens", stop_words)
    )
    lemmas = with_lemmas(tokens, "stops_removed", "lemmas", lex)
    scored = with_polarity(lemmas, "lemmas", "polarity", lex)
    return scored.withColumn("sentiment", sentiment_label("polarity"))


def sentiment_counts(labelled: DataFrame, *group_cols: str | Column, more: Sequence[Column] = ()) -> DataFrame:
    """Posts, class counts, mean polarity and ``more`` aggregates per group; partial aggregation before the shuffle."""
    s = F.col("sentiment")
    return labelled.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(s == "positive").cast("long").alias("positive"),
        F.count_if(s == "neutral").cast("long").alias("neutral"),
        F.count_if(s == "negative").cast("long").alias("negative"),
        F.avg("polarity").alias("mean_polarity"),
        *more,
    )


def class_tally(df: DataFrame, class_col: str = "sentiment") -> DataFrame:
    """One row of positive, neutral and negative counts; zeros (never null) when empty."""
    c = F.col(class_col)
    return df.agg(*[F.count_if(c == k).cast("long").alias(k) for k in SENTIMENT_CLASSES])


def sentiment_shifts(scored: DataFrame, group: str, hours: int = 24, least_before: int = 30, alert_at: float = 3.0) -> DataFrame:
    """Each group's polarity per hour against its ``hours`` hours before: score and alert.

    ``scored`` has ``group``, ``window_start`` (an hour's start) and
    ``polarity``.  Posts are added up per hour first, so a busy group is a
    row per hour when its hours are compared.  Sums are exact decimals and
    don't depend on the order of rows.
    """
    p = F.col("polarity").cast("decimal(10,9)")
    hourly = scored.groupBy(group, "window_start").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(p).alias("total"), F.sum((p * p).cast("decimal(20,18)")).alias("squares")
    )
    hour = F.floor(F.unix_seconds("window_start") / 3600)
    before = Window.partitionBy(group).orderBy(hour).rangeBetween(-hours, -1)
    compared = hourly.select(
        group,
        "window_start",
        "posts",
        (F.col("total").cast("double") / F.col("posts")).alias("mean_polarity"),
        F.sum("posts").over(before).alias("posts_before"),
        F.sum("total").over(before).cast("double").alias("total"),
        F.sum("squares").over(before).cast("double").alias("squares"),
    ).where(F.col("posts_before") >= least_before)
    n = F.col("posts_before")
    variance = F.greatest(F.lit(0.0), F.col("squares") - F.col("total") * F.col("total") / n) / (n - 1)
    spread = F.round(F.sqrt(variance), 6)
    error = F.nullif(spread, F.lit(0.0)) * F.sqrt(1 / F.col("posts") + 1 / n)
    mean_before = F.col("total") / n
    return compared.select(
        group,
        "window_start",
        "posts",
        "mean_polarity",
        "posts_before",
        mean_before.alias("mean_before"),
        F.round((F.col("mean_polarity") - mean_before) / error, 6).alias("score"),
    ).withColumn("alert", F.coalesce(F.abs("score") >= alert_at, F.lit(False)))
