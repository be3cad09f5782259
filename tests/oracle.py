"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb

TABLES = [
    "tweets",
    "tweet_events",
    "authors",
    "trend_payloads",
    "stream_rules",
    "places",
    "lemma_bases",
    "lemma_exceptions",
    "polarity_lexicon",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same(spark_df, con, sql: str) -> None:
    cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.select(*cols).collect())
    want = rows_of(con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
