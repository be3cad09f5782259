"""Trend-list responses: ranked trend names per place and fetch time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.schema import TREND_PAYLOAD_SCHEMA

RULE_LANGUAGE = "en"


def trend_rows(payloads: DataFrame) -> DataFrame:
    """One row per trend of every successful response: fetched_at, woeid, rank, name, value, tweet_volume.

    Only status 200 bodies count; repeated response rows give one set.
    The first element of the JSON array holds the trends in rank order.
    """
    ok = payloads.where(F.col("status") == 200).select("fetched_at", "woeid", "payload").distinct()
    trends = F.get(F.from_json("payload", TREND_PAYLOAD_SCHEMA), 0)["trends"]
    exploded = ok.select("fetched_at", "woeid", F.posexplode(trends).alias("pos", "trend"))
    return exploded.select(
        "fetched_at",
        "woeid",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("trend.name").alias("name"),
        F.concat(F.col("trend.name"), F.lit(f" lang:{RULE_LANGUAGE}")).alias("value"),
        F.col("trend.tweet_volume").try_cast("long").alias("tweet_volume"),
    )


def latest_trends(payloads: DataFrame, woeid: int = 1, n: int | None = 24) -> DataFrame:
    """Trends of the newest successful response for a place, first ``n`` in rank order."""
    ok = payloads.where((F.col("woeid") == woeid) & (F.col("status") == 200))
    newest = ok.orderBy(F.col("fetched_at").desc()).limit(1)
    rows = trend_rows(newest)
    if n is not None:
        rows = rows.where(F.col("rank") <= n)
    return rows.select("rank", "name", "value", "tweet_volume")
