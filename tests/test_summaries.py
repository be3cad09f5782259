"""Remaining summaries restated in plain Python over the collected tables."""

import collections
import json
import statistics

import pytest
import regex
from pyspark.sql import functions as F

from plume.operators.lexicon import Lexicons
from plume.operators.sentiment import label_posts
from plume.plans import ingest, posts, sentiment, topics
from plume.plans.common import labelled
from plume.sources.events import classify_events
from plume.tables import read_table

HASHTAG = regex.compile(r"#[\p{L}\p{N}_]+")
MENTION = regex.compile(r"@[\p{L}\p{N}_]+")
LINK = regex.compile(r"https?://[!$-_a-z]+")


@pytest.fixture(scope="module")
def kept(spark, sf01):
    return classify_events(read_table(spark, sf01, "tweet_events")).where(F.col("reason").isNull())


def test_trend_fetch_daily(spark, sf01):
    rows = set(tuple(r) for r in read_table(spark, sf01, "trend_payloads").collect())
    places = {r["woeid"]: r["name"] for r in read_table(spark, sf01, "places").collect()}
    groups = collections.defaultdict(lambda: {"fetches": set(), "failed": set(), "names": set()})
    for fetched_at, woeid, status, payload in rows:
        g = groups[(woeid, fetched_at.date())]
        g["fetches"].add(fetched_at)
        if status != 200:
            g["failed"].add(fetched_at)
            continue
        try:
            trends = json.loads(payload)[0].get("trends") or []
        except (ValueError, IndexError, AttributeError, TypeError):
            trends = []
        g["names"].update(t["name"] for t in trends)
    want = {k: (places.get(k[0]), len(v["fetches"]), len(v["failed"]), len(v["names"])) for k, v in groups.items()}
    got = {(r["woeid"], r["day"]): (r["place_name"], r["fetches"], r["failed"], r["distinct_trends"]) for r in topics.trend_fetch_daily(spark, sf01).collect()}
    assert got == want


def test_trend_vs_post_volume(spark, sf01):
    payloads = read_table(spark, sf01, "trend_payloads").where("woeid = 1 AND status = 200").orderBy(F.col("fetched_at").desc()).first()
    trends = json.loads(payloads["payload"])[0]["trends"][:50]
    tag_posts = collections.Counter()
    for r in read_table(spark, sf01, "tweets").collect():
        if r["tweet_text"] is not None:
            tag_posts.update({t.lower() for t in HASHTAG.findall(r["tweet_text"])})
    want = [
        (i + 1, t["name"], t.get("tweet_volume"), tag_posts[t["name"].lower()] if t["name"].startswith("#") else None)
        for i, t in enumerate(trends)
    ]
    assert [tuple(r) for r in topics.trend_vs_post_volume(spark, sf01).orderBy("rank").collect()] == want


def test_ingest_lag(spark, sf01, kept):
    groups = collections.defaultdict(list)
    for r in kept.select("landed_at", "tweet_created_at").collect():
        lag = (r["landed_at"] - r["tweet_created_at"]).total_seconds()
        groups[r["landed_at"].replace(minute=0, second=0, microsecond=0)].append(lag)
    got = {r["hour"]: r for r in ingest.ingest_lag(spark, sf01).collect()}
    assert set(got) == set(groups)
    for h, v in groups.items():
        g = got[h]
        assert (g["events"], g["late_events"]) == (len(v), sum(1 for x in v if x > 3600))
        assert g["mean_lag_s"] == pytest.approx(statistics.fmean(v), rel=1e-9)
        assert g["max_lag_s"] == pytest.approx(max(v), rel=1e-12)


def _rule_ids(matching):
    return {x["id"] for x in (matching or []) if x["id"] is not None}


def test_rule_match_counts_and_sentiment_by_rule(spark, sf01, kept):
    rules = {r["rule_id"]: r["value"] for r in read_table(spark, sf01, "stream_rules").collect()}
    counts = collections.Counter()
    for r in kept.select(F.col("event.matching_rules").alias("m")).collect():
        counts.update(int(i) for i in _rule_ids(r["m"]) if i.isdigit())
    want = {rid: (rules.get(rid), counts.get(rid, 0)) for rid in set(rules) | set(counts)}
    assert {r["rule_id"]: (r["value"], r["events"]) for r in ingest.rule_match_counts(spark, sf01).collect()} == want
    lex = Lexicons.build(read_table(spark, sf01, "lemma_bases"), read_table(spark, sf01, "lemma_exceptions"), read_table(spark, sf01, "polarity_lexicon"))
    labelled = label_posts(kept.select("author_id", "tweet_created_at", "tweet_id", "tweet_text", F.col("event.matching_rules").alias("m")), lex)
    per_rule = collections.defaultdict(list)
    for r in labelled.select("m", "sentiment", "polarity").collect():
        for i in _rule_ids(r["m"]):
            if i.isdigit():
                per_rule[int(i)].append(r)
    want = {
        k: (rules.get(k), len(v), *[sum(1 for x in v if x["sentiment"] == c) for c in ("positive", "neutral", "negative")], round(statistics.fmean(x["polarity"] for x in v), 7))
        for k, v in per_rule.items()
    }
    got = {
        r["rule_id"]: (r["value"], r["posts"], r["positive"], r["neutral"], r["negative"], round(r["mean_polarity"], 7))
        for r in ingest.sentiment_by_rule(spark, sf01).collect()
    }
    assert got == want


def test_sentiment_by_place(spark, sf01):
    places = {r["woeid"]: r for r in read_table(spark, sf01, "places").collect()}

    def country(w):
        seen = 0
        while w is not None and w in places and seen < 32:
            if places[w]["place_type"] == "Country":
                return w
            w, seen = places[w]["parent_woeid"], seen + 1
        return None

    homes = {r["author_id"]: r["home_woeid"] for r in posts.latest_author_profile(spark, sf01).collect()}
    want = collections.defaultdict(collections.Counter)
    for r in labelled(spark, sf01).select("author_id", "sentiment").collect():
        c = country(homes.get(r["author_id"]))
        want[c]["posts"] += 1
        want[c][r["sentiment"]] += 1
    got = {r["country_woeid"]: (r["country_name"], r["posts"], r["positive"], r["neutral"], r["negative"]) for r in sentiment.sentiment_by_place(spark, sf01).collect()}
    assert got == {
        c: (places[c]["name"] if c is not None else None, v["posts"], v["positive"], v["neutral"], v["negative"]) for c, v in want.items()
    }


def test_retweet_share_and_author_signals(spark, sf01):
    raw = [r for r in read_table(spark, sf01, "tweets").collect()]
    top = {r["hashtag"]: r for r in topics.trending_topics(spark, sf01).collect()}
    rts = collections.Counter()
    for r in raw:
        if r["tweet_text"] is None:
            continue
        for t in {x.lower() for x in HASHTAG.findall(r["tweet_text"])}:
            if t in top and r["tweet_text"].startswith("RT "):
                rts[t] += 1
    for r in topics.retweet_share_by_topic(spark, sf01).collect():
        assert r["retweets"] == rts[r["hashtag"]] and r["retweet_share"] == pytest.approx(rts[r["hashtag"]] / r["posts"])
    by_author = collections.defaultdict(list)
    for r in raw:
        if r["tweet_text"] is not None:
            by_author[r["author_id"]].append(r["tweet_text"])
    got = {r["author_id"]: r for r in posts.author_text_signals(spark, sf01).collect()}
    assert set(got) == set(by_author)
    for a, texts in by_author.items():
        g = got[a]
        ratios = [sum(1 for ch in t if "A" <= ch <= "Z") / len(t) for t in texts if t]
        assert g["posts"] == len(texts) and g["retweets"] == sum(t.startswith("RT ") for t in texts)
        assert g["mean_mentions"] == pytest.approx(statistics.fmean(len(MENTION.findall(t)) for t in texts))
        assert g["mean_links"] == pytest.approx(statistics.fmean(len(LINK.findall(t)) for t in texts))
        assert (g["mean_uppercase"] is None) if not ratios else g["mean_uppercase"] == pytest.approx(statistics.fmean(ratios))


def test_sampled_shares(spark, sf01):
    got = {r["sentiment"]: r for r in sentiment.sampled_sentiment_shares(spark, sf01).collect()}
    n = sum(r["sample_rows"] for r in got.values())
    assert set(got) == {"positive", "neutral", "negative"}
    for r in got.values():
        share = r["sample_rows"] / n
        assert r["share"] == pytest.approx(share)
        assert r["half_width"] == pytest.approx(1.96 * (share * (1 - share) / n) ** 0.5)
