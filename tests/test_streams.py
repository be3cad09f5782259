"""Streams end where the batch jobs do, also when run again from their checkpoints."""

import collections

import pytest
from pyspark.sql import functions as F
from plume.plans import posts, sentiment
from plume.streaming import jobs
from plume.tables import read_table


def bag(df, cols=None):
    return collections.Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


DICTIONARIES = ["lemma_bases", "lemma_exceptions", "polarity_lexicon"]
HOURLY = ["window_start", "posts", "positive", "neutral", "negative"]


def grow(spark, table, source, target, parts=3):
    """Yields after each further part of a table has landed in a folder of its own."""
    stored = read_table(spark, source, table)
    for part in range(parts):
        rows = stored.where(F.pmod(F.xxhash64(stored.columns[-1]), F.lit(parts)) == part)
        rows.coalesce(1).write.mode("append").parquet(f"{target}/{table}.parquet")
        yield part


def test_ingest_progress_marks():
    progress = jobs.IngestProgress(every=5)
    for rows in [3, 4, 0, 9]:
        progress.add(rows)
    assert progress.reports == [5, 10, 15] and progress.total == 16
