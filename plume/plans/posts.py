"""Post- and author-level jobs: duplicates, profiles, posting style and text length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.operators.posts import (
    author_signals,
    dedupe_posts as dedupe,
    duplicate_deliveries,
    influence,
    latest_profiles,
    retweet_edges,
)
from plume.plans.common import table, tweets

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id, keeping the earliest, then smallest-text, then smallest-author copy."""
    return dedupe(table(spark, data_dir, "tweets"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids stored more than once, with copies and distinct versions."""
    return duplicate_deliveries(table(spark, data_dir, "tweets"))


def latest_author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile of each author."""
    return latest_profiles(table(spark, data_dir, "authors"))


def author_text_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author retweet, mention, link and capitals profile."""
    return author_signals(tweets(spark, data_dir))


def retweet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors by how widely they are retweeted; retweets by influential authors weigh more."""
    return influence(retweet_edges(tweets(spark, data_dir), table(spark, data_dir, "authors")))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of text length in code points (rank error about 1/``accuracy``)."""
    lengths = tweets(spark, data_dir).where(F.col("tweet_text").isNotNull()).select(F.char_length("tweet_text").alias("n"))
    q = lengths.agg(F.percentile_approx("n", QUANTILES, accuracy).alias("q"))
    none = F.array_repeat(F.lit(None).cast("int"), len(QUANTILES))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.coalesce("q", none).alias("length"))
    return q.select(F.explode(pairs).alias("x")).select(F.col("x.p").alias("p"), F.col("x.length").cast("int").alias("length"))


DEDUPE_POSTS_SQL = """
SELECT tweet_id, author_id, tweet_created_at, tweet_text FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id
      ORDER BY tweet_created_at ASC NULLS LAST, tweet_text ASC NULLS LAST, author_id ASC NULLS LAST) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT tweet_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions FROM (
  SELECT author_id, tweet_created_at, tweet_id, tweet_text, count(*) AS n FROM tweets
  WHERE tweet_id IS NOT NULL GROUP BY ALL) GROUP BY tweet_id HAVING sum(n) >= 2
"""

LATEST_AUTHOR_PROFILE_SQL = """
SELECT author_id, username, display_name, created_at, description, location, home_woeid, followers_count,
       verified, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id
      ORDER BY updated_at DESC, followers_count DESC, username ASC) AS rn FROM authors) WHERE rn = 1
"""

AUTHOR_TEXT_SIGNALS_SQL = """
SELECT author_id, count(*) AS posts,
       CAST(count(*) FILTER (WHERE starts_with(tweet_text, 'RT ')) AS BIGINT) AS retweets,
       avg(len(regexp_extract_all(tweet_text, '@[\\pL\\pN_]+'))) AS mean_mentions,
       avg(len(regexp_extract_all(tweet_text, 'https?://[!$-_a-z]+'))) AS mean_links,
       avg(CASE WHEN length(tweet_text) = 0 THEN NULL
                ELSE length(regexp_replace(tweet_text, '[^A-Z]', '', 'g')) / length(tweet_text) END) AS mean_uppercase
FROM tweets WHERE tweet_text IS NOT NULL GROUP BY author_id
"""
