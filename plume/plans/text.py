"""Per-post text jobs: one output row per stored post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plume.functions import text as T
from plume.functions.time import hour_of_day as utc_hour
from plume.operators.lexicon import lemmatize as lemmatize_tokens
from plume.operators.lexicon import polarity as polarity_of
from plume.operators.lexicon import with_lemmas, with_polarity
from plume.operators.sentiment import drop_empty_text as keep_non_empty
from plume.operators.sentiment import drop_missing as keep_complete
from plume.operators.sentiment import sentiment_label as label_of
from plume.plans.common import lexicons, tweets


def _per_post(spark: SparkSession, data_dir: str, name: str, value) -> DataFrame:
    return tweets(spark, data_dir).select("tweet_id", value.alias(name))


def is_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each post starts with the retweet marker 'RT '."""
    return _per_post(spark, data_dir, "is_retweet", T.is_retweet("tweet_text"))


def mention_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of @mentions in each post."""
    return _per_post(spark, data_dir, "mentions", T.mention_count("tweet_text"))


def link_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of links in each post."""
    return _per_post(spark, data_dir, "links", T.link_count("tweet_text"))


def uppercase_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ASCII capitals among the characters of each post."""
    return _per_post(spark, data_dir, "uppercase_ratio", T.uppercase_ratio("tweet_text"))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour of day of each post's creation time."""
    return _per_post(spark, data_dir, "hour", utc_hour("tweet_created_at"))


def strip_markup(spark: SparkSession, data_dir: str, max_matches: int | None = T.DEFAULT_MAX_MATCHES) -> DataFrame:
    """Post text with markup deleted, first ``max_matches`` matches only."""
    return _per_post(spark, data_dir, "stripped", T.strip_markup("tweet_text", max_matches))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ASCII cleaned text all later text steps use."""
    return _per_post(spark, data_dir, "cleansed", T.clean_text("tweet_text"))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweets(spark, data_dir).select("tweet_id", T.tokenize(T.clean_text("tweet_text")).alias("tokens"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case white-space tokens of the cleaned text."""
    return _tokens(spark, data_dir)


def _stops_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir).select("tweet_id", T.remove_stop_words("tokens").alias("stops_removed"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words, order and repeats kept."""
    return _stops_removed(spark, data_dir)


def _lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = lexicons(spark, data_dir)
    if lex.forms_inline is None:
        return with_lemmas(_stops_removed(spark, data_dir), "stops_removed", "lemmas", lex).select("tweet_id", "lemmas")
    return _stops_removed(spark, data_dir).select("tweet_id", lemmatize_tokens("stops_removed", lex.forms_inline).alias("lemmas"))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token replaced by its verb base form."""
    return _lemmas(spark, data_dir)


def _polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = lexicons(spark, data_dir)
    if lex.weights_inline is None:
        return with_polarity(_lemmas(spark, data_dir), "lemmas", "polarity", lex).select("tweet_id", "polarity")
    return _lemmas(spark, data_dir).select("tweet_id", polarity_of("lemmas", lex.weights_inline).alias("polarity"))


def polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity of each post's lemmas."""
    return _polarity(spark, data_dir)


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment class of each post from its polarity."""
    return _polarity(spark, data_dir).select("tweet_id", label_of("polarity").alias("sentiment"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with both an id and a text."""
    return keep_complete(tweets(spark, data_dir))


def drop_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete posts whose cleaned text is not empty, with that text."""
    return keep_non_empty(keep_complete(tweets(spark, data_dir)))


# Reference results in DuckDB SQL over the same tables, for tests.
IS_RETWEET_SQL = "SELECT tweet_id, starts_with(tweet_text, 'RT ') AS is_retweet FROM tweets"
HOUR_OF_DAY_SQL = "SELECT tweet_id, CAST(extract('hour' FROM tweet_created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour FROM tweets"
DROP_MISSING_SQL = "SELECT * FROM tweets WHERE tweet_id IS NOT NULL AND tweet_text IS NOT NULL"
UPPERCASE_RATIO_SQL = (
    "SELECT tweet_id, CASE WHEN length(tweet_text) = 0 THEN NULL ELSE "
    "length(regexp_replace(tweet_text, '[^A-Z]', '', 'g')) / length(tweet_text) END AS uppercase_ratio FROM tweets"
)
LINK_COUNT_SQL = (
    "SELECT tweet_id, CAST(len(regexp_extract_all(tweet_text, 'https?://[!$-_a-z]+')) AS INTEGER) AS links FROM tweets"
)
MENTION_COUNT_SQL = (
    "SELECT tweet_id, CAST(len(regexp_extract_all(tweet_text, '@[\\pL\\pN_]+')) AS INTEGER) AS mentions FROM tweets"
)
