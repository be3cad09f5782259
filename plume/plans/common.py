"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plume.operators.lexicon import Lexicons
from plume.operators.sentiment import label_posts
from plume.session import configure
from plume.tables import read_table, spread


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored posts, spread over the cores for text work."""
    configure(spark)
    return spread(read_table(spark, data_dir, "tweets"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


DICTIONARIES = ["lemma_bases", "lemma_exceptions", "polarity_lexicon"]


def _version(dictionary: DataFrame) -> frozenset:
    """The files a table consists of now, with their sizes and times."""
    files = dictionary.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return frozenset(tuple(f) for f in files.distinct().collect())


def lexicons(spark: SparkSession, data_dir: str) -> Lexicons:
    """Verb forms and term weights resolved from the dictionary tables of ``data_dir``.

    The resolved form is kept on the session and reused by later jobs over
    the same folder for as long as the tables' files stay the same.
    """
    cache = spark.__dict__.setdefault("_plume_lexicons", {})
    tables = [table(spark, data_dir, name) for name in DICTIONARIES]
    version = [_version(t) for t in tables]
    if data_dir not in cache or cache[data_dir][0] != version:
        cache[data_dir] = version, Lexicons.build(*tables)
    return cache[data_dir][1]


def labelled(spark: SparkSession, data_dir: str, posts: DataFrame | None = None) -> DataFrame:
    """Every usable post labelled by the lexicon (see ``operators.sentiment.label_posts``)."""
    source = posts if posts is not None else tweets(spark, data_dir)
    return label_posts(source, lexicons(spark, data_dir))
