"""Hashtag, mention, trend-list and topic-rule jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.functions.text import hashtags, is_retweet
from plume.functions.time import utc_date
from plume.operators.topics import active_at, hashtag_posts, top_mentioned, trending_hashtags, with_matched_rules
from plume.plans.common import table, tweets
from plume.plans.ingest import stream_rule_terms
from plume.sources.trends import latest_trends, trend_rows
from plume.tables import materialize

DEFAULT_RULES_AT = datetime(2026, 3, 5, 12, 0, 0, tzinfo=timezone.utc)
DEFAULT_INSTALL_AT = datetime(2026, 3, 9, tzinfo=timezone.utc)

#: Hashtags that a frequent-items sketch keeps counts of, and those it reports.
SKETCH_TRACKED, SKETCH_REPORTED = 100_000, 10_000


def trending_topics(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` hashtags used by the most posts: rank, hashtag, posts."""
    return trending_hashtags(tweets(spark, data_dir), k)


def _top_topic_posts(spark: SparkSession, data_dir: str, keep: list[str], k: int = 50) -> tuple[DataFrame, DataFrame]:
    """The top ``k`` hashtags and the (post, hashtag) rows restricted to them.

    The top list has at most ``k`` rows, so broadcasting it is safe.
    """
    posts = tweets(spark, data_dir)
    top = trending_hashtags(posts, k)
    tagged = hashtag_posts(posts, keep=keep).join(F.broadcast(top.select("hashtag", "rank")), "hashtag")
    return top, tagged


def retweet_share_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of retweets among the posts of each top-50 hashtag."""
    top, tagged = _top_topic_posts(spark, data_dir, ["tweet_text"])
    counts = tagged.groupBy("rank").agg(F.count_if(is_retweet("tweet_text")).cast("long").alias("retweets"))
    return top.join(counts, "rank", "left").select(
        "rank",
        "hashtag",
        "posts",
        F.coalesce("retweets", F.lit(0)).cast("long").alias("retweets"),
        (F.coalesce("retweets", F.lit(0)) / F.col("posts")).alias("retweet_share"),
    )


def approx_distinct_authors_by_topic(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors (HyperLogLog++) of each top-50 hashtag."""
    top, tagged = _top_topic_posts(spark, data_dir, ["author_id"])
    est = tagged.groupBy("rank").agg(F.approx_count_distinct("author_id", rsd).cast("double").alias("authors_estimate"))
    return top.join(est, "rank", "left").select(
        "rank", "hashtag", "posts", F.coalesce("authors_estimate", F.lit(0.0)).alias("authors_estimate")
    )


def approx_top_hashtags(spark: SparkSession, data_dir: str, support: float = 0.0075) -> DataFrame:
    """Heavy-hitter hashtags: those used by about ``support`` of all posts or more, with estimated post counts.

    A frequent-items sketch of fixed size counts them, whatever the number
    of distinct hashtags.  An estimate is off by at most a few hundred
    thousandths of all hashtag uses.
    """
    posts = tweets(spark, data_dir)
    n = posts.count()
    top = hashtag_posts(posts).agg(F.expr(f"approx_top_k(hashtag, {SKETCH_REPORTED}, {SKETCH_TRACKED})").alias("top"))
    found = top.select(F.inline("top").alias("hashtag", "posts_estimate"))
    return found.where(F.col("posts_estimate") >= F.lit(n * support))


def top_mentioned_users(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` handles mentioned by the most posts."""
    return top_mentioned(tweets(spark, data_dir), k)


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts holding both hashtags, for every co-occurring pair (tag_a < tag_b).

    Posts are first counted per distinct sorted tag set, so a set repeated
    across many posts (a campaign, a spam burst) is expanded into pairs
    once, weighted by its count.
    """
    sets = tweets(spark, data_dir).select(F.array_sort(hashtags("tweet_text")).alias("tags"))
    sets = sets.where(F.size("tags") >= 2).groupBy("tags").agg(F.count(F.lit(1)).alias("n"))
    n = F.size("tags")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, n), lambda j: F.struct(F.element_at("tags", i).alias("tag_a"), F.element_at("tags", j).alias("tag_b"))
            ),
        )
    )
    exploded = sets.select(F.explode(pairs).alias("p"), "n").select("p.tag_a", "p.tag_b", "n")
    return exploded.groupBy("tag_a", "tag_b").agg(F.sum("n").cast("long").alias("posts"))


def topic_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful trend response as ordered rule values '<name> lang:en'."""
    return trend_rows(table(spark, data_dir, "trend_payloads")).select("fetched_at", "woeid", "rank", "name", "value")


def refresh_topic_rules(spark: SparkSession, data_dir: str, woeid: int = 1, n: int = 24) -> DataFrame:
    """The next rule set: the first ``n`` trends of the newest list for ``woeid``."""
    return latest_trends(table(spark, data_dir, "trend_payloads"), woeid, n).select("rank", "name", "value")


def install_topic_rules(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_INSTALL_AT) -> DataFrame:
    """Replace the rules in force at ``t`` by the newest trends and write the whole history as a new rule table.

    Rules in force end at ``t``, others stay, and the first trends fetched
    by then are added under new ids.  ``change`` says which: ended, kept or
    added.  An empty trend list leaves no rule in force.
    """
    rules = table(spark, data_dir, "stream_rules")
    at = F.lit(t)
    ends = F.coalesce(active_at("created_at", "deleted_at", at), F.lit(False))
    old = rules.select(
        "rule_id",
        "value",
        "tag",
        "created_at",
        F.when(ends, at).otherwise(F.col("deleted_at")).alias("deleted_at"),
        F.when(ends, "ended").otherwise("kept").alias("change"),
    )
    last_id = rules.agg(F.max("rule_id")).first()[0] or 0
    trends = latest_trends(table(spark, data_dir, "trend_payloads").where(F.col("fetched_at") <= at))
    added = trends.select(
        (F.lit(last_id) + F.col("rank")).cast("long").alias("rule_id"),
        "value",
        F.lit(None).cast("string").alias("tag"),
        at.alias("created_at"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
        F.lit("added").alias("change"),
    )
    return materialize(old.union(added), "stream-rules")


def topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts matching a term of the newest rule set, with the number of distinct terms matched."""
    rules = latest_trends(table(spark, data_dir, "trend_payloads")).withColumn("term", F.col("name"))
    return with_matched_rules(tweets(spark, data_dir), rules, id_col="name")


def active_rules_at(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_RULES_AT) -> DataFrame:
    """Stream rules in force at ``t`` with their term and language."""
    rules = stream_rule_terms(spark, data_dir)
    return rules.where(active_at("created_at", "deleted_at", F.lit(t))).select("rule_id", "term", "lang", "tag")


def trend_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and trend name: appearances, best rank, first and last seen."""
    return topic_rules(spark, data_dir).groupBy("woeid", "name").agg(
        F.count_distinct("fetched_at").alias("appearances"),
        F.min("rank").alias("best_rank"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def trend_vs_post_volume(spark: SparkSession, data_dir: str, woeid: int = 1, n: int = 50) -> DataFrame:
    """Reported trend volume beside the number of stored posts carrying each trending hashtag."""
    trends = latest_trends(table(spark, data_dir, "trend_payloads"), woeid, n)
    tags = trends.where(F.col("name").startswith("#")).select(F.lower("name").alias("hashtag")).distinct()
    counts = hashtag_posts(tweets(spark, data_dir)).join(F.broadcast(tags), "hashtag").groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts")
    )
    joined = trends.join(counts, F.lower(trends["name"]) == counts["hashtag"], "left")
    posts = F.when(F.col("name").startswith("#"), F.coalesce("posts", F.lit(0))).cast("long")
    return joined.select("rank", "name", "tweet_volume", posts.alias("posts"))


def trend_fetch_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and UTC day: fetches, failed fetches and distinct trend names."""
    payloads = table(spark, data_dir, "trend_payloads").distinct()
    day = utc_date("fetched_at").alias("day")
    fetches = payloads.groupBy("woeid", day).agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.count_distinct(F.when(F.col("status") != 200, F.col("fetched_at"))).alias("failed"),
    )
    names = trend_rows(payloads).groupBy("woeid", utc_date("fetched_at").alias("day")).agg(
        F.count_distinct("name").alias("distinct_trends")
    )
    places = table(spark, data_dir, "places").select("woeid", F.col("name").alias("place_name"))
    out = fetches.join(names, ["woeid", "day"], "left").join(places, "woeid", "left")
    return out.select(
        "woeid", "day", "place_name", "fetches", "failed", F.coalesce("distinct_trends", F.lit(0)).alias("distinct_trends")
    )


TRENDING_TOPICS_SQL = """
WITH tags AS (
  SELECT DISTINCT rowid AS r, lower(unnest(regexp_extract_all(tweet_text, '#[\\pL\\pN_]+'))) AS hashtag
  FROM (SELECT row_number() OVER () AS rowid, tweet_text FROM tweets)
), counts AS (SELECT hashtag, count(*) AS posts FROM tags GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, hashtag) AS INTEGER) AS rank, hashtag, posts
FROM counts ORDER BY posts DESC, hashtag LIMIT 50
"""

ACTIVE_RULES_AT_SQL = """
SELECT rule_id,
       trim(regexp_replace(trim(value), ' lang:\\S*$', '')) AS term,
       CASE WHEN contains(trim(value), 'lang:') THEN split_part(trim(value), 'lang:', -1) END AS lang,
       tag
FROM stream_rules
WHERE created_at <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
  AND (deleted_at IS NULL OR TIMESTAMPTZ '2026-03-05 12:00:00+00' < deleted_at)
"""

TOPIC_RULES_SQL = """
WITH ok AS (SELECT DISTINCT fetched_at, woeid, payload FROM trend_payloads WHERE status = 200),
     n AS (SELECT *, CAST(coalesce(json_array_length(payload, '$[0].trends'), 0) AS BIGINT) AS k FROM ok)
SELECT fetched_at, woeid, CAST(i + 1 AS INTEGER) AS rank,
       json_extract_string(payload, '$[0].trends[' || i || '].name') AS name,
       json_extract_string(payload, '$[0].trends[' || i || '].name') || ' lang:en' AS value
FROM n, range(k) r(i)
"""

REFRESH_TOPIC_RULES_SQL = """
WITH latest AS (SELECT payload FROM trend_payloads WHERE woeid = 1 AND status = 200 ORDER BY fetched_at DESC LIMIT 1),
     n AS (SELECT payload, CAST(coalesce(json_array_length(payload, '$[0].trends'), 0) AS BIGINT) AS k FROM latest)
SELECT CAST(i + 1 AS INTEGER) AS rank,
       json_extract_string(payload, '$[0].trends[' || i || '].name') AS name,
       json_extract_string(payload, '$[0].trends[' || i || '].name') || ' lang:en' AS value
FROM n, range(least(k, 24)) r(i)
"""

TREND_RANK_HISTORY_SQL = """
SELECT woeid, name, count(DISTINCT fetched_at) AS appearances, CAST(min(rank) AS INTEGER) AS best_rank,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (""" + TOPIC_RULES_SQL + """) GROUP BY woeid, name
"""

TOP_MENTIONED_USERS_SQL = """
WITH m AS (
  SELECT DISTINCT rowid AS r, lower(substr(unnest(regexp_extract_all(tweet_text, '@[\\pL\\pN_]+')), 2)) AS handle
  FROM (SELECT row_number() OVER () AS rowid, tweet_text FROM tweets)
), counts AS (SELECT handle, count(*) AS posts FROM m GROUP BY handle)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, handle) AS INTEGER) AS rank, handle, posts
FROM counts ORDER BY posts DESC, handle LIMIT 100
"""

TOPIC_COOCCURRENCE_SQL = """
WITH t AS (
  SELECT DISTINCT rowid AS r, lower(unnest(regexp_extract_all(tweet_text, '#[\\pL\\pN_]+'))) AS tag
  FROM (SELECT row_number() OVER () AS rowid, tweet_text FROM tweets)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM t a JOIN t b ON a.r = b.r AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""

TREND_FETCH_DAILY_SQL = """
WITH p AS (SELECT DISTINCT fetched_at, woeid, status, payload FROM trend_payloads),
     f AS (SELECT woeid, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT fetched_at) AS fetches,
                  count(DISTINCT CASE WHEN status <> 200 THEN fetched_at END) AS failed
           FROM p GROUP BY ALL),
     t AS (SELECT woeid, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT name) AS distinct_trends
           FROM (""" + TOPIC_RULES_SQL + """) GROUP BY ALL)
SELECT f.woeid, f.day, pl.name AS place_name, f.fetches, f.failed, coalesce(t.distinct_trends, 0) AS distinct_trends
FROM f LEFT JOIN t ON f.woeid = t.woeid AND f.day = t.day LEFT JOIN places pl ON pl.woeid = f.woeid
"""

RETWEET_SHARE_BY_TOPIC_SQL = """
WITH tags AS (
  SELECT DISTINCT rowid AS r, starts_with(tweet_text, 'RT ') AS rt,
         lower(unnest(regexp_extract_all(tweet_text, '#[\\pL\\pN_]+'))) AS hashtag
  FROM (SELECT row_number() OVER () AS rowid, tweet_text FROM tweets)
), counts AS (SELECT hashtag, count(*) AS posts, count(*) FILTER (WHERE rt) AS retweets FROM tags GROUP BY hashtag),
top AS (SELECT *, row_number() OVER (ORDER BY posts DESC, hashtag) AS rank FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, hashtag, posts, CAST(retweets AS BIGINT) AS retweets, retweets / posts AS retweet_share
FROM top WHERE rank <= 50
"""
