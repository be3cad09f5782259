"""Rule matching, trend parsing and profile merging against plain-Python restatements."""

import collections
import json

import pytest
import regex
from pyspark.sql import functions as F

from plume.operators.topics import with_matched_rules
from plume.plans import ingest, posts, topics
from plume.sources.events import event_posts
from plume.tables import read_table


def phrase_in(term: str, text: str) -> bool:
    return regex.search(r"(?:^|\s)" + regex.escape(term.lower()) + r"(?:\s|$)", text.lower()) is not None


def rule_term(value: str) -> str:
    v = value.strip()
    v = regex.sub(r" lang:\S*$", "", v)
    return v.strip()


@pytest.fixture(scope="module")
def rules(spark, sf01):
    return read_table(spark, sf01, "stream_rules").collect()


def test_collect_topic_posts_brute_force(spark, sf01, rules):
    events = event_posts(read_table(spark, sf01, "tweet_events")).collect()
    want = collections.Counter()
    for p in events:
        t, at = p["tweet_text"], p["tweet_created_at"]
        if t is None or at is None:
            continue
        hits = {
            r["rule_id"]
            for r in rules
            if rule_term(r["value"])
            and r["created_at"] <= at
            and (r["deleted_at"] is None or at < r["deleted_at"])
            and phrase_in(rule_term(r["value"]), t)
        }
        if hits:
            want[tuple(p) + (len(hits),)] += 1
    got = collections.Counter(tuple(r) for r in ingest.collect_topic_posts(spark, sf01).collect())
    assert got == want


def test_topic_filter_brute_force(spark, sf01):
    names = [r["name"] for r in topics.refresh_topic_rules(spark, sf01).collect()]
    want = collections.Counter()
    for p in read_table(spark, sf01, "tweets").collect():
        if p["tweet_text"] is None:
            continue
        hit = {n for n in names if n.strip() and phrase_in(n, p["tweet_text"])}
        if hit:
            want[tuple(p) + (len(hit),)] += 1
    assert collections.Counter(tuple(r) for r in topics.topic_filter(spark, sf01).collect()) == want


def test_phrase_boundaries(spark):
    from plume.operators.topics import PhraseRules

    rules = spark.createDataFrame([("#topic1", 1), ("blue fest", 2)], "term string, rule_id long")
    pr = PhraseRules.from_table(rules)
    df = spark.createDataFrame([("a #topic12 b",), ("#TOPIC1",), ("blue fest!",), ("x\tBlue fest",), ("bluefest",)], "t string")
    assert [sorted(r[0]) for r in df.select(pr.matched_ids("t")).collect()] == [[], [1], [], [2], []]


def _trend_lists(spark, sf01):
    out = {}
    for r in read_table(spark, sf01, "trend_payloads").where("status = 200").collect():
        try:
            body = json.loads(r["payload"])
            trends = body[0].get("trends") or []
        except (ValueError, IndexError, AttributeError, TypeError):
            trends = []
        out[(r["fetched_at"], r["woeid"])] = [(t["name"], t.get("tweet_volume")) for t in trends]
    return out


def test_topic_rules_and_history(spark, sf01):
    lists = _trend_lists(spark, sf01)
    want = {(k[0], k[1], i + 1, n, n + " lang:en") for k, ts in lists.items() for i, (n, _) in enumerate(ts)}
    got = [tuple(r) for r in topics.topic_rules(spark, sf01).collect()]
    assert len(got) == len(want) and set(got) == want
    hist = collections.defaultdict(list)
    for (at, woeid), ts in lists.items():
        for i, (n, _) in enumerate(ts):
            hist[(woeid, n)].append((at, i + 1))
    want_hist = {k: (len({a for a, _ in v}), min(r for _, r in v), min(a for a, _ in v), max(a for a, _ in v)) for k, v in hist.items()}
    got_hist = {(r["woeid"], r["name"]): (r["appearances"], r["best_rank"], r["first_seen"], r["last_seen"]) for r in topics.trend_rank_history(spark, sf01).collect()}
    assert got_hist == want_hist


def test_refresh_rules_take_latest_list(spark, sf01):
    lists = _trend_lists(spark, sf01)
    latest = max(k for k in lists if k[1] == 1)
    want = [(i + 1, n, n + " lang:en") for i, (n, _) in enumerate(lists[latest][:24])]
    assert [tuple(r) for r in topics.refresh_topic_rules(spark, sf01).orderBy("rank").collect()] == want


def test_author_upsert_brute_force(spark, sf01):
    state = {r["author_id"]: r.asDict() for r in posts.latest_author_profile(spark, sf01).collect()}
    kept = ingest.classify_events(read_table(spark, sf01, "tweet_events")).where(F.col("reason").isNull())
    updates = {}
    for r in kept.select("landed_at", F.explode_outer("event.includes.users").alias("u")).collect():
        u = r["u"]
        if u is None or u["id"] is None or not u["id"].isdigit():
            continue
        cand = (r["landed_at"], u["username"], u["name"])
        key = int(u["id"])
        best = updates.get(key)
        if best is None or (-cand[0].timestamp(), cand[1], cand[2]) < (-best[0].timestamp(), best[1], best[2]):
            updates[key] = cand
    got = {r["author_id"]: r.asDict() for r in ingest.author_profile_upsert(spark, sf01).collect()}
    assert set(got) == set(state) | set(updates)
    for a, row in got.items():
        s, u = state.get(a), updates.get(a)
        if u is not None and (s is None or u[0] > s["updated_at"]):
            assert (row["username"], row["display_name"], row["updated_at"], row["source"]) == (u[1], u[2], u[0], "event")
        else:
            assert row["source"] == "snapshot" and row["username"] == s["username"] and row["updated_at"] == s["updated_at"]


def test_author_merge_is_idempotent(spark, sf001):
    from plume.session import new_work_path

    path = new_work_path(spark, "t-authors")
    first = collections.Counter(tuple(r) for r in ingest.merge_author_table(spark, sf001, path).collect())
    second = collections.Counter(tuple(r) for r in ingest.merge_author_table(spark, sf001, path).collect())
    assert first == second


def test_sentiment_by_rule_language(spark, sf01):
    from plume.operators.lexicon import Lexicons
    from plume.operators.sentiment import label_posts

    lang_of = {r["rule_id"]: (r["value"].strip().split("lang:")[-1] if "lang:" in r["value"] else None) for r in read_table(spark, sf01, "stream_rules").collect()}
    kept = ingest.classify_events(read_table(spark, sf01, "tweet_events")).where(F.col("reason").isNull())
    posts_df = kept.select("author_id", "tweet_created_at", "tweet_id", "tweet_text", F.col("event.matching_rules").alias("m"))
    lex = Lexicons.build(read_table(spark, sf01, "lemma_bases"), read_table(spark, sf01, "lemma_exceptions"), read_table(spark, sf01, "polarity_lexicon"))
    want = collections.Counter()
    for r in label_posts(posts_df, lex).select("m", "sentiment").collect():
        ids = {int(x["id"]) for x in (r["m"] or []) if x["id"] is not None and x["id"].isdigit()}
        for lang in {lang_of.get(i) for i in ids}:
            want[(lang, r["sentiment"])] += 1
    got = collections.Counter()
    for r in ingest.sentiment_by_rule_language(spark, sf01).collect():
        for k in ("positive", "neutral", "negative"):
            if r[k]:
                got[(r["lang"], k)] += r[k]
    assert got == want


def test_join_path_equals_inline_rule_matching(spark, sf001):
    from plume.plans.ingest import stream_rule_terms

    posts = event_posts(read_table(spark, sf001, "tweet_events"))
    rules = stream_rule_terms(spark, sf001)
    cols = dict(at_col="tweet_created_at", start_col="created_at", end_col="deleted_at")
    inline = with_matched_rules(posts, rules, **cols)
    joined = with_matched_rules(posts, rules, max_inline_rules=10, **cols)
    assert collections.Counter(tuple(r) for r in inline.collect()) == collections.Counter(tuple(r) for r in joined.collect())


def test_long_and_short_rules_match_alike_inline_and_joined(spark):
    long = " ".join(f"w{i}" for i in range(30))
    terms = ["w0", "w0 w1", long, "#a", "b  c", "w29 #a"]
    rules = spark.createDataFrame(list(enumerate(terms)), "rule_id int, term string")
    texts = [f"X {long} #A", long, long[:-1], " b  c", "b c", "w0", "", None, "  ", "w0 w1 w0 w1"]
    posts = spark.createDataFrame([(t,) for t in texts], "tweet_text string")

    def words(text):
        return f" {text.lower()} "

    want = {t: sum(words(term) in words(t) for term in terms) for t in texts if t}
    for most in (100, 0):
        found = {r.tweet_text: r.matched_rules for r in with_matched_rules(posts, rules, max_inline_rules=most).collect()}
        assert found == {t: n for t, n in want.items() if n}
