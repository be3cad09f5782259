"""Declared schemas of the post tables and raw stream events."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POST_COLUMNS = ["author_id", "tweet_created_at", "tweet_id", "tweet_text"]

# The four-column post table as stored after collection.  Ids are declared
# non-null upstream, but file sources read every column as nullable, so
# the cleaning steps still filter nulls.
POST_SCHEMA = StructType(
    [
        StructField("author_id", LongType(), True),
        StructField("tweet_created_at", TimestampType(), True),
        StructField("tweet_id", LongType(), True),
        StructField("tweet_text", StringType(), True),
    ]
)

# Posts written one directory per hour of day carry the hour from the path.
HOURLY_POST_SCHEMA = StructType(POST_SCHEMA.fields + [StructField("hour", IntegerType(), True)])

# One landed stream event.  Every scalar is read as text: a JSON string
# yields its decoded value, a JSON number its digits, so ids stay exact.
EVENT_SCHEMA = (
    "data struct<author_id: string, created_at: string, id: string, text: string>, "
    "includes struct<users: array<struct<id: string, name: string, username: string>>>, "
    "matching_rules array<struct<id: string, tag: string>>"
)

# One trend in a trend-list response body.
TREND_PAYLOAD_SCHEMA = (
    "array<struct<trends: array<struct<name: string, url: string, "
    "promoted_content: string, query: string, tweet_volume: string>>>>"
)

SENTIMENT_CLASSES = ["positive", "neutral", "negative"]
