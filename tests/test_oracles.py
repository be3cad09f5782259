"""Jobs with a DuckDB statement of their result, compared over whole sf0.01 tables."""

import pytest

from plume.plans import model, posts, text, topics
from tests.oracle import assert_same, duck

CASES = [
    (text.is_retweet, text.IS_RETWEET_SQL),
    (text.hour_of_day, text.HOUR_OF_DAY_SQL),
    (text.drop_missing, text.DROP_MISSING_SQL),
    (text.uppercase_ratio, text.UPPERCASE_RATIO_SQL),
    (text.link_count, text.LINK_COUNT_SQL),
    (text.mention_count, text.MENTION_COUNT_SQL),
    (posts.dedupe_posts, posts.DEDUPE_POSTS_SQL),
    (posts.duplicate_delivery_report, posts.DUPLICATE_DELIVERY_REPORT_SQL),
    (posts.latest_author_profile, posts.LATEST_AUTHOR_PROFILE_SQL),
    (topics.trending_topics, topics.TRENDING_TOPICS_SQL),
    (topics.active_rules_at, topics.ACTIVE_RULES_AT_SQL),
    (model.sample_posts, model.SAMPLE_POSTS_SQL),
    (model.train_test_split, model.TRAIN_TEST_SPLIT_SQL),
    (model.split_shapes, model.SPLIT_SHAPES_SQL),
    (topics.topic_rules, topics.TOPIC_RULES_SQL),
    (topics.refresh_topic_rules, topics.REFRESH_TOPIC_RULES_SQL),
    (topics.trend_rank_history, topics.TREND_RANK_HISTORY_SQL),
    (topics.top_mentioned_users, topics.TOP_MENTIONED_USERS_SQL),
    (topics.topic_cooccurrence, topics.TOPIC_COOCCURRENCE_SQL),
    (topics.trend_fetch_daily, topics.TREND_FETCH_DAILY_SQL),
    (posts.author_text_signals, posts.AUTHOR_TEXT_SIGNALS_SQL),
    (topics.retweet_share_by_topic, topics.RETWEET_SHARE_BY_TOPIC_SQL),
]


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf01, con, job, sql):
    assert_same(job(spark, sf01), con, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
