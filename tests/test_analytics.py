"""Summaries checked against plain-Python computations over the same rows."""

import collections
import datetime as dt
import statistics

import pytest
import regex
from pyspark.sql import functions as F

from plume.plans import ingest, posts, sentiment, topics
from plume.sources.events import event_posts
from plume.plans.common import labelled
from plume.tables import read_table

HASHTAG = regex.compile(r"#[\p{L}\p{N}_]+")
MENTION = regex.compile(r"@[\p{L}\p{N}_]+")


@pytest.fixture(scope="module")
def rows(spark, sf01):
    return labelled(spark, sf01).select("author_id", "tweet_created_at", "tweet_text", "lemmas", "polarity", "sentiment").collect()


@pytest.fixture(scope="module")
def raw(spark, sf01):
    return read_table(spark, sf01, "tweets").collect()


def summary(group_rows):
    c = collections.Counter(r["sentiment"] for r in group_rows)
    return (len(group_rows), c["positive"], c["neutral"], c["negative"], round(statistics.fmean(r["polarity"] for r in group_rows), 7))


def as_map(df, key):
    return {r[key]: (r["posts"], r["positive"], r["neutral"], r["negative"], round(r["mean_polarity"], 7)) for r in df.collect()}


def test_by_hour_and_series(spark, sf01, rows):
    by_hour = collections.defaultdict(list)
    series = collections.defaultdict(list)
    for r in rows:
        ts = r["tweet_created_at"]
        by_hour[None if ts is None else ts.hour].append(r)
        if ts is not None:
            series[ts.replace(minute=0, second=0, microsecond=0)].append(r)
    assert as_map(sentiment.sentiment_by_hour(spark, sf01), "hour") == {k: summary(v) for k, v in by_hour.items()}
    assert as_map(sentiment.hourly_sentiment_series(spark, sf01), "window_start") == {k: summary(v) for k, v in series.items()}


def test_by_topic_and_author(spark, sf01, rows):
    by_tag = collections.defaultdict(list)
    by_author = collections.defaultdict(list)
    for r in rows:
        for tag in {t.lower() for t in HASHTAG.findall(r["tweet_text"])}:
            by_tag[tag].append(r)
        by_author[r["author_id"]].append(r)
    assert as_map(sentiment.sentiment_by_topic(spark, sf01), "hashtag") == {k: summary(v) for k, v in by_tag.items()}
    assert as_map(sentiment.sentiment_by_author(spark, sf01), "author_id") == {k: summary(v) for k, v in by_author.items()}


def test_top_terms_by_class(spark, sf01, rows):
    counts = collections.defaultdict(collections.Counter)
    for r in rows:
        counts[r["sentiment"]].update(r["lemmas"])
    want = set()
    for c, cnt in counts.items():
        for rank, (lemma, n) in enumerate(sorted(cnt.items(), key=lambda x: (-x[1], x[0]))[:20], 1):
            want.add((c, rank, lemma, n))
    assert {tuple(r) for r in sentiment.top_terms_by_class(spark, sf01).collect()} == want


def test_lexicon_coverage_and_unknown_terms(spark, sf01, rows):
    lexicon = read_table(spark, sf01, "polarity_lexicon")
    known = {r["term"] for r in lexicon.select(F.lower(F.trim("term")).alias("term")).collect()}
    cov = sentiment.lexicon_coverage(spark, sf01).first()
    vocab = {x for r in rows for x in r["lemmas"]}
    assert cov["posts"] == len(rows)
    assert cov["matched_posts"] == sum(1 for r in rows if any(x in known for x in r["lemmas"]))
    assert cov["distinct_lemmas"] == len(vocab)
    assert cov["distinct_matched"] == len(vocab & known)
    occ, posts_with = collections.Counter(), collections.Counter()
    for r in rows:
        unknown = [x for x in r["lemmas"] if x not in known]
        occ.update(unknown)
        posts_with.update(set(unknown))
    top = sorted(occ, key=lambda x: (-occ[x], x))[:100]
    want = [(i + 1, x, occ[x], posts_with[x]) for i, x in enumerate(top)]
    assert sorted(tuple(r) for r in sentiment.unknown_terms(spark, sf01).collect()) == want


def test_mentions_retweets_and_cooccurrence(spark, sf01, raw):
    handles, pairs = collections.Counter(), collections.Counter()
    for r in raw:
        t = r["tweet_text"]
        if t is None:
            continue
        handles.update({m[1:].lower() for m in MENTION.findall(t)})
        tags = sorted({x.lower() for x in HASHTAG.findall(t)})
        pairs.update((a, b) for i, a in enumerate(tags) for b in tags[i + 1 :])
    top = sorted(handles, key=lambda h: (-handles[h], h))[:100]
    assert [tuple(r) for r in topics.top_mentioned_users(spark, sf01).orderBy("rank").collect()] == [
        (i + 1, h, handles[h]) for i, h in enumerate(top)
    ]
    assert {(r["tag_a"], r["tag_b"]): r["posts"] for r in topics.topic_cooccurrence(spark, sf01).collect()} == dict(pairs)


def test_approximations_within_bounds(spark, sf01, raw):
    texts = [r["tweet_text"] for r in raw if r["tweet_text"] is not None]
    lengths = sorted(len(t) for t in texts)
    n = len(lengths)
    for r in posts.approx_text_length_quantiles(spark, sf01).collect():
        lo = lengths.index(r["length"])
        hi = n - 1 - lengths[::-1].index(r["length"])
        assert lo - 0.01 * n <= r["p"] * n <= hi + 1 + 0.01 * n
    tag_posts, tag_authors = collections.Counter(), collections.defaultdict(set)
    for r in raw:
        if r["tweet_text"] is None:
            continue
        for tag in {x.lower() for x in HASHTAG.findall(r["tweet_text"])}:
            tag_posts[tag] += 1
            tag_authors[tag].add(r["author_id"])
    total = len(raw)
    heavy = {r["hashtag"]: r["posts_estimate"] for r in topics.approx_top_hashtags(spark, sf01).collect()}
    assert {t for t, c in tag_posts.items() if c >= 0.01 * total} <= set(heavy)
    assert all(tag_posts[t] >= 0.005 * total and abs(heavy[t] - tag_posts[t]) <= 0.001 * total for t in heavy)
    for r in topics.approx_distinct_authors_by_topic(spark, sf01).collect():
        exact = len(tag_authors[r["hashtag"]])
        assert abs(r["authors_estimate"] - exact) <= 0.05 * exact


def test_bounded_ingest_is_the_arrival_order_prefix(spark, sf01):
    everything = event_posts(read_table(spark, sf01, "tweet_events"), keep=["landed_at"]).collect()
    def key(r):
        text = r["tweet_text"]
        return (r["landed_at"] or dt.datetime.min, r["tweet_id"], text is not None, text or "")

    ordered = sorted(everything, key=key)[:1000]
    got = ingest.bounded_ingest(spark, sf01, n=1000).collect()
    assert collections.Counter(tuple(r) for r in got) == collections.Counter(
        (r["author_id"], r["tweet_created_at"], r["tweet_id"], r["tweet_text"]) for r in ordered
    )
