"""Golden cases for the text functions, derived by hand from the cleaning rules."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plume.functions import text as T
from plume.functions.time import hour_of_day, parse_iso_utc

# (input, cleansed, tokens after stop words, retweet, mentions, links, uppercase ratio)
GOLDEN = [
    ("RT @ann: Loving the new phone!!! https://t.example/Ab1 #tech", "Loving the new phone", ["loving", "new", "phone"], True, 1, 1, 4 / 60),
    ("I don't like it", "I dont like it", ["dont", "like"], False, 0, 0, 1 / 15),
    ("good\nday", "goodday", ["goodday"], False, 0, 0, 0.0),
    ("@josé café 😀", "caf", ["caf"], False, 1, 0, 0.0),
    ("@a #b 123 !!!", "", [], False, 1, 0, 0.0),
    ("mail a@b.com", "mail acom", ["mail", "acom"], False, 1, 0, 0.0),
    ("x &amp; y", "x amp y", ["x", "amp", "y"], False, 0, 0, 0.0),
    ("a_b [c] {d} ~e", "a_b [c] {d} ~e", ["a_b", "[c]", "{d}", "~e"], False, 0, 0, 0.0),
    ("http://a.b/c#frag ok", "ok", ["ok"], False, 0, 1, 0.0),
    ("http://a.b/~me", "~me", ["~me"], False, 0, 1, 0.0),
    ("http://a.b,http://c.d", "", [], False, 0, 1, 0.0),
    (" RT hi", "RT hi", ["rt", "hi"], False, 0, 0, 2 / 6),
    ("rt @a hi", "rt  hi", ["rt", "hi"], False, 1, 0, 0.0),
    ("!" * 100 + "a", "!a", ["!a"], False, 0, 0, 0.0),
    ("\tnot good\r", "not good", ["good"], False, 0, 0, 0.0),
    ("", "", [], False, 0, 0, None),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(i, g[0]) for i, g in enumerate(GOLDEN)] + [(len(GOLDEN), None)]
    df = spark.createDataFrame(rows, "i int, t string")
    out = df.select(
        "i",
        T.clean_text("t").alias("cleansed"),
        T.remove_stop_words(T.tokenize(T.clean_text("t"))).alias("stops"),
        T.is_retweet("t").alias("rt"),
        T.mention_count("t").alias("mentions"),
        T.link_count("t").alias("links"),
        T.uppercase_ratio("t").alias("upper"),
    )
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(GOLDEN)))
def test_golden_case(golden, i):
    text, cleansed, stops, rt, mentions, links, upper = GOLDEN[i]
    r = golden[i]
    assert r["cleansed"] == cleansed
    assert r["stops"] == stops
    assert r["rt"] == rt
    assert r["mentions"] == mentions
    assert r["links"] == links
    assert r["upper"] == pytest.approx(upper) if upper is not None else r["upper"] is None


def test_null_text_gives_null(golden):
    r = golden[len(GOLDEN)]
    assert all(r[c] is None for c in ["cleansed", "stops", "rt", "mentions", "links", "upper"])


def test_uncapped_strip_removes_every_match(spark):
    df = spark.createDataFrame([("!" * 100 + "a",)], "t string")
    assert df.select(T.strip_markup("t", None)).first()[0] == "a"


def test_hashtags_and_handles(spark):
    df = spark.createDataFrame([("#SolarFest and #solarfest, @Ann_1 mail x@Ann_1.org #Café2",)], "t string")
    r = df.select(T.hashtags("t").alias("h"), T.mentioned_handles("t").alias("m")).first()
    assert sorted(r["h"]) == ["#café2", "#solarfest"]
    assert r["m"] == ["ann_1"]


def test_hour_of_day_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-02T23:30:00Z",)], "s string").select(parse_iso_utc("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(hour_of_day("ts")).first()[0] == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_iso_variants(spark):
    cases = ["2026-03-02T00:04:10.486Z", "2026-03-06 12:17:45", "2026-03-06T12:17:45+01:00", "2026", "yesterday", "2026-02-30 10:00:00"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_iso_utc("s"))).collect()]
    assert got[0] == 1772409850486000
    assert got[1] == 1772799465000000
    assert got[2] == 1772795865000000
    assert got[3:] == [None, None, None]


# Arbitrary text, including controls, surrogates and separators, made up for the test.
@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_cleaning_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(T.clean_text("t").alias("c"), T.tokenize(T.clean_text("t")).alias("k")).collect()
    ws = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ")
    for r in rows:
        assert all(ord(ch) < 128 for ch in r["c"])
        assert r["c"] == "" or (r["c"][0] not in ws and r["c"][-1] not in ws)
        assert all(tok and not (set(tok) & ws) for tok in r["k"])
        assert "".join(r["k"]) == "".join(ch for ch in r["c"].lower() if ch not in ws)
