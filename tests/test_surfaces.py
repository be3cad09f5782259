"""SQL functions, streamed scoring and the remaining model summaries."""

import collections

import pytest
from pyspark.sql import functions as F

from plume.functions import text as T
from plume.functions.sql import register_text_functions
from plume.operators.dictionaries import verb_forms
from plume.operators.lexicon import Lexicons, lemmatize
from plume.operators.sentiment import drop_missing
from plume.plans import model as M
from plume.plans import sentiment
from plume.tables import read_table


def test_sql_functions_equal_column_functions(spark, sf01):
    lex = Lexicons.build(read_table(spark, sf01, "lemma_bases"), read_table(spark, sf01, "lemma_exceptions"), read_table(spark, sf01, "polarity_lexicon"))
    register_text_functions(spark, read_table(spark, sf01, "lemma_bases"), read_table(spark, sf01, "lemma_exceptions"))
    posts = read_table(spark, sf01, "tweets")
    both = posts.select(
        T.clean_text("tweet_text").alias("c1"),
        F.expr("clean_text(tweet_text)").alias("c2"),
        lemmatize(T.remove_stop_words(T.tokenize(T.clean_text("tweet_text"))), lex.forms_inline).alias("l1"),
        F.expr("lemmatize(remove_stop_words(tokenize(clean_text(tweet_text))))").alias("l2"),
    )
    assert both.where(~F.col("c1").eqNullSafe(F.col("c2")) | ~F.col("l1").eqNullSafe(F.col("l2"))).count() == 0


def test_sql_lemmatize_knows_every_form(spark, sf01):
    bases, exceptions = read_table(spark, sf01, "lemma_bases"), read_table(spark, sf01, "lemma_exceptions")
    register_text_functions(spark, bases, exceptions)
    more = ["d", "s", "ing", "ies", "es", "", "unknownd", "xyzing"]
    forms = verb_forms(bases, exceptions)
    assert forms.where(F.expr("lemmatize(array(form))[0] != lemma")).count() == 0
    # endings on top of every form, most of which are no forms themselves
    longer = forms.select(F.explode(F.transform(F.array(*map(F.lit, more)), lambda e: F.concat("form", e))).alias("token"))
    both = longer.join(forms, longer["token"] == forms["form"], "left")
    assert both.where(F.expr("lemmatize(array(token))[0] != coalesce(lemma, token)")).count() == 0


def test_bucket_collisions(spark, sf01):
    buckets = {r["bucket"]: r for r in M.bucket_collisions(spark, sf01).collect()}
    vocab = {x for r in sentiment.label_posts_by_lexicon(spark, sf01).select("lemmas").collect() for x in r["lemmas"]}
    assert sum(r["n_terms"] for r in buckets.values()) == len(vocab)
    for word, bucket in {"good": 8, "team": 8, "love": 0, "bad": 16, "great": 10}.items():
        if word in vocab:
            assert word in buckets[bucket]["terms"]
    assert all(r["terms"] == sorted(r["terms"]) and r["n_terms"] == len(r["terms"]) for r in buckets.values())


def test_distinct_lemma_estimate(spark, sf01):
    rows = sentiment.label_posts_by_lexicon(spark, sf01)
    exact = rows.select(F.explode("lemmas")).distinct().count()
    est = sentiment.approx_distinct_lemmas(spark, sf01).first()
    assert est["posts"] == rows.count()
    assert est["lemmas_estimate"] == pytest.approx(exact, rel=0.05)


def test_accuracy_and_confusion_agree(spark, sf001):
    acc = M.accuracy(spark, sf001).first()
    cm = M.confusion_matrix(spark, sf001).collect()
    assert sum(r["rows"] for r in cm) == acc["rows"]
    assert sum(r["rows"] for r in cm if r["sentiment"] == r["predicted_sentiment"]) == acc["correct"]
    assert acc["accuracy"] == pytest.approx(acc["correct"] / acc["rows"])
