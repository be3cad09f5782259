"""Lexicon sentiment jobs: labelled posts and their summaries.

All summaries aggregate with partial (map-side) aggregation, so skewed
groups such as one very active author are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.functions.text import hashtags
from plume.functions.time import hour_of_day, hour_start
from plume.operators.lexicon import lexicon_matches, map_tokens_by_join
from plume.operators.context import score_in_context
from plume.operators.posts import dedupe_posts, latest_profiles, with_followers
from plume.operators.sampling import sample_by_key
from plume.operators.sentiment import class_tally, drop_missing, sentiment_counts, sentiment_shifts
from plume.operators.topics import ranked, top_k_per_group
from plume.plans.common import labelled, lexicons, table, tweets
from plume.schema import SENTIMENT_CLASSES
from plume.tables import materialize


def label_posts_by_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable post with cleaned text, lemmas, polarity and sentiment."""
    return labelled(spark, data_dir).select("tweet_id", "cleansed", "lemmas", "polarity", "sentiment")


def sentiment_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many usable posts the lexicon labels positive, neutral and negative."""
    return class_tally(labelled(spark, data_dir))


def sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts by UTC hour of day (null times form one group)."""
    rows = labelled(spark, data_dir).withColumn("hour", hour_of_day("tweet_created_at"))
    return sentiment_counts(rows, "hour")


def hourly_sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts per calendar hour of creation; late posts count in their own hour."""
    rows = labelled(spark, data_dir).where(F.col("tweet_created_at").isNotNull())
    return sentiment_counts(rows.withColumn("window_start", hour_start("tweet_created_at")), "window_start")


def sentiment_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts per hashtag; a post counts once per distinct hashtag it holds."""
    rows = labelled(spark, data_dir).select("sentiment", "polarity", F.explode(hashtags("tweet_text")).alias("hashtag"))
    return sentiment_counts(rows, "hashtag")


def _tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post once, labelled, with its distinct ``hashtags``; posts without any are left out."""
    posts = labelled(spark, data_dir, dedupe_posts(tweets(spark, data_dir)))
    kept = posts.select("author_id", "tweet_created_at", "polarity", "sentiment", hashtags("tweet_text").alias("hashtags"))
    return kept.where(F.size("hashtags") > 0)


def detect_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which feeling about a hashtag turned, compared with the 24 hours before."""
    posts = _tagged_posts(spark, data_dir).where(F.col("tweet_created_at").isNotNull())
    hours = posts.select("polarity", hour_start("tweet_created_at").alias("window_start"), F.explode("hashtags").alias("hashtag"))
    return sentiment_shifts(hours, "hashtag")


def topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers whom each hashtag's posts could reach, by the counts at posting time, and with which sentiment.

    Added up per hashtag and author first, so that an author's greatest
    count enters the audience once.
    """
    posts = with_followers(_tagged_posts(spark, data_dir), table(spark, data_dir, "authors"))
    n = F.coalesce("followers", F.lit(0))
    classes = [f"{c}_impressions" for c in SENTIMENT_CLASSES]
    per_author = (
        posts.withColumn("hashtag", F.explode("hashtags"))
        .groupBy("hashtag", "author_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("followers").isNull()).alias("unknown_posts"),
            F.max(n).alias("audience"),
            F.sum(n).alias("impressions"),
            *[F.sum(F.when(F.col("sentiment") == c, n).otherwise(0)).alias(name) for c, name in zip(SENTIMENT_CLASSES, classes, strict=True)],
        )
    )
    measures = ["posts", "unknown_posts", "audience", "impressions", *classes]
    return per_author.groupBy("hashtag").agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def score_posts_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw post text scored with negation, intensifiers, capitals and exclamation marks."""
    posts = drop_missing(tweets(spark, data_dir)).select("tweet_id", "tweet_text")
    return score_in_context(posts, table(spark, data_dir, "polarity_lexicon")).select("tweet_id", "compound", "sentiment")


def sentiment_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts per author."""
    return sentiment_counts(labelled(spark, data_dir), "author_id")


def _country_of_place(places: DataFrame) -> DataFrame:
    """(woeid, country_woeid): the place itself when a country, else its nearest country ancestor.

    Walks up ``parent_woeid`` one level per step on the place table, which
    is small and does not grow with the posts, until no place has further
    to go.  Places that contain each other are an error.
    """
    levels = places.count()
    p = places.select("woeid", "parent_woeid", "place_type")
    kinds = p.select(F.col("woeid").alias("a_woeid"), F.col("parent_woeid").alias("a_parent"), F.col("place_type").alias("a_type"))
    state = p.select(
        "woeid",
        F.when(F.col("place_type") == "Country", F.col("woeid")).alias("country_woeid"),
        F.when(F.col("place_type") != "Country", F.col("parent_woeid")).alias("next"),
    )
    while not state.where(F.col("next").isNotNull()).isEmpty():
        if levels < 0:
            raise ValueError("places contain each other: parent_woeid has a cycle")
        levels -= 1
        stepped = state.join(kinds, state["next"] == kinds["a_woeid"], "left")
        state = stepped.select(
            "woeid",
            F.coalesce("country_woeid", F.when(F.col("a_type") == "Country", F.col("a_woeid"))).alias("country_woeid"),
            F.when(F.col("country_woeid").isNull() & (F.col("a_type") != "Country"), F.col("a_parent")).alias("next"),
        )
        state = state.cache()
    return state.select("woeid", "country_woeid")


def sentiment_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts per country of the author's home place (null is one group).

    Posts are first reduced to one row per author, so the join to the
    profiles moves one row per author however skewed posting is.
    """
    per_author = labelled(spark, data_dir).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_if(F.col("sentiment") == k).cast("long").alias(k) for k in SENTIMENT_CLASSES],
    )
    homes = latest_profiles(table(spark, data_dir, "authors")).select("author_id", "home_woeid")
    places = table(spark, data_dir, "places")
    countries = _country_of_place(places).join(
        places.select(F.col("woeid").alias("country_woeid"), F.col("name").alias("country_name")), "country_woeid", "left"
    )
    located = per_author.join(homes, "author_id", "left").join(
        countries, F.col("home_woeid") == countries["woeid"], "left"
    )
    return located.groupBy("country_woeid", "country_name").agg(
        F.sum("posts").cast("long").alias("posts"), *[F.sum(k).cast("long").alias(k) for k in SENTIMENT_CLASSES]
    )


def top_terms_by_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Most frequent lemmas within each sentiment class.

    Ranked with a two-round top-k, so no task sorts a whole class's
    vocabulary.
    """
    occ = labelled(spark, data_dir).select("sentiment", F.explode("lemmas").alias("lemma"))
    counts = occ.groupBy("sentiment", "lemma").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k_per_group(counts, "sentiment", "lemma", "occurrences", k).select("sentiment", "rank", "lemma", "occurrences")


def _known_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = lexicons(spark, data_dir)
    return lex.weights.select(F.col("term").alias("lemma"), F.lit(True).alias("known"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the corpus the lexicon can score: posts matched and distinct lemmas known."""
    lex = lexicons(spark, data_dir)
    rows = labelled(spark, data_dir)
    if lex.weights_inline is not None:
        matched = lexicon_matches("lemmas", lex.weights_inline) > 0
    else:
        rows = map_tokens_by_join(rows, "lemmas", "weights", lex.weights, "term", "weight", keep_unmatched=False)
        matched = F.exists("weights", lambda w: w.isNotNull())
    rows = materialize(rows.select("lemmas", matched.alias("matched")), "matched-posts")
    lemmas = rows.select(F.explode("lemmas").alias("lemma")).distinct().join(_known_terms(spark, data_dir), "lemma", "left")
    vocab = lemmas.agg(
        F.count(F.lit(1)).alias("distinct_lemmas"), F.count_if(F.col("known").isNotNull()).cast("long").alias("distinct_matched")
    ).first()
    posts = rows.agg(F.count(F.lit(1)).alias("posts"), F.count_if("matched").cast("long").alias("matched_posts"))
    return posts.select(
        "posts",
        "matched_posts",
        F.try_divide("matched_posts", "posts").cast("double").alias("matched_share"),
        F.lit(vocab["distinct_lemmas"]).cast("long").alias("distinct_lemmas"),
        F.lit(vocab["distinct_matched"]).cast("long").alias("distinct_matched"),
    )


def unknown_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Most frequent lemmas the lexicon cannot score: rank, lemma, occurrences, posts.

    Each post contributes one row per distinct lemma with its count in
    the post, so posts and occurrences come from one aggregation.
    """
    distinct = labelled(spark, data_dir).select(F.col("lemmas"), F.explode(F.array_distinct("lemmas")).alias("lemma"))
    counted = distinct.select("lemma", F.size(F.filter("lemmas", lambda x: x == F.col("lemma"))).alias("n"))
    unknown = counted.join(_known_terms(spark, data_dir), "lemma", "left").where(F.col("known").isNull())
    counts = unknown.groupBy("lemma").agg(F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("posts"))
    return ranked(counts, "lemma", "occurrences", k).select("rank", "lemma", "occurrences", "posts")


def sampled_sentiment_shares(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 3) -> DataFrame:
    """Sentiment shares in the repeatable 10% sample, with 95% confidence half-widths."""
    sample = sample_by_key(tweets(spark, data_dir), fraction, seed)
    tally = class_tally(labelled(spark, data_dir, sample))
    n = sum(F.col(k) for k in SENTIMENT_CLASSES)
    rows = tally.select(F.explode(F.array(*[F.struct(F.lit(k).alias("sentiment"), F.col(k).alias("sample_rows"), n.alias("n")) for k in SENTIMENT_CLASSES])).alias("r")).select("r.*")
    share = F.try_divide(F.col("sample_rows"), F.col("n")).cast("double")
    return rows.select(
        "sentiment",
        "sample_rows",
        share.alias("share"),
        (F.lit(1.96) * F.sqrt(share * (1 - share) / F.col("n"))).alias("half_width"),
    )


def approx_distinct_lemmas(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++, about 1% error) and the exact post count."""
    rows = materialize(labelled(spark, data_dir).select("lemmas"), "lemmas")
    estimate = rows.select(F.explode("lemmas").alias("lemma")).agg(F.approx_count_distinct("lemma", rsd)).first()[0]
    return rows.agg(F.lit(float(estimate)).alias("lemmas_estimate"), F.count(F.lit(1)).alias("posts"))
