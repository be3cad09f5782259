"""Physical plan shapes: no Python workers, dictionaries broadcast on the join path, filters at the scan."""

import pytest

from plume.operators.lexicon import Lexicons, with_lemmas
from plume.plans import ingest, model, sentiment, text, topics
from plume.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        sentiment.label_posts_by_lexicon,
        sentiment.sentiment_by_author,
        topics.topic_filter,
        ingest.collect_topic_posts,
        ingest.ingest_lag,
        model.hashing_tf,
        text.clean_text,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_of(text.drop_missing(spark, sf001).select("tweet_id"))
    assert "PushedFilters: [IsNotNull(tweet_id), IsNotNull(tweet_text)]" in plan
    labelled = plan_of(sentiment.sentiment_by_author(spark, sf001))
    assert "ReadSchema: struct<author_id:bigint,tweet_id:bigint,tweet_text:string>" in labelled


def test_join_path_broadcasts_small_dictionary(spark, sf001):
    lex = Lexicons.build(
        read_table(spark, sf001, "lemma_bases"), read_table(spark, sf001, "lemma_exceptions"), read_table(spark, sf001, "polarity_lexicon")
    )
    joined = Lexicons(lex.forms, lex.weights, None, None)
    df = spark.createDataFrame([(1, ["went", "x"])], "id int, toks array<string>")
    plan = plan_of(with_lemmas(df, "toks", "lemmas", joined))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
