"""Deleting runs of lines that repeat across a corpus, found through a distributed suffix array.

The corpus is read as sequences of line ids.  Prefix doubling ranks, for
k = 0, 1, 2, ..., the runs of 2**k lines that begin at each line: a run's
rank comes from the ranks of its two halves.  Ranks follow the sort order
of the runs, so they are the suffix array's order up to that depth, and
runs that occur once drop out at once since nothing longer that begins
there can repeat.  Suffixes that share at least n lines form an interval
of that order, which two overlapping ranks identify for any n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plume.functions.expr import with_computed
from plume.llm.text import WORD
from plume.tables import materialize

#: Shorter repeated runs stay: greetings, headings and short sentences recur in honest text.
MIN_WORDS = 25

ROW = ["doc", "hash"]


def _ranked(runs: DataFrame, keys: list[str]) -> DataFrame:
    """``runs`` that occur at least twice, with the rank of their ``keys`` instead of the keys."""
    repeated = runs.groupBy(*keys).count().where("count > 1").drop("count")
    ranks = materialize(repeated.sort(*keys).withColumn("rank", F.monotonically_increasing_id()), "run-ranks")
    return runs.join(ranks, keys).drop(*keys)


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of at least ``min_words`` words within unbroken stretches of repeated lines.

    One run begins at each line and one ends at each line; together they
    cover every longer run.
    """
    line = Window.partitionBy(*ROW).orderBy("pos")
    stretch = lines.withColumn("stretch", F.col("pos") - F.row_number().over(line))
    before = Window.partitionBy(*ROW, "stretch").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    borders = stretch.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    closing = borders.groupBy(*ROW, "stretch").agg(
        (F.max("pos") + 1).alias("pos"), F.sum("words").cast("long").alias("before")
    )
    borders = borders.select(*ROW, "stretch", "pos", "before").unionByName(closing)
    earlier = Window.partitionBy(*ROW, "stretch").orderBy("before").rangeBetween(Window.unboundedPreceding, -min_words)
    later = Window.partitionBy(*ROW, "stretch").orderBy(F.desc("before")).rangeBetween(Window.unboundedPreceding, -min_words)
    found = borders.select(*ROW, "pos", F.max("pos").over(earlier).alias("start"), F.min("pos").over(later).alias("end"))
    ending = found.where("start is not null").select(*ROW, "start", F.col("pos").alias("end"))
    beginning = found.where("end is not null").select(*ROW, F.col("pos").alias("start"), "end")
    return ending.union(beginning).distinct()


def repeated_lines(
    documents: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Line numbers to delete per document: ``doc, hash, lines`` (``hash`` is ``xxhash64`` of the text).

    A line goes when it lies in a run of at least ``min_words`` words whose
    lines, in order, already occur further up: in a document with a smaller
    id (null first) or earlier in the same one.
    """
    lines = documents.select(
        F.col(id_col).alias("doc"),
        F.xxhash64(text_col).alias("hash"),
        F.posexplode(F.split(text_col, "\n")).alias("pos", "line"),
    ).select(
        *ROW,
        "pos",
        F.regexp_count("line", F.lit(WORD)).alias("words"),
        F.xxhash64("line").alias("a"),
        F.xxhash64(F.lit(1), "line").alias("b"),
    )
    lines = materialize(lines, "line-ids")
    ranks = materialize(_ranked(lines, ["a", "b"]).distinct(), "repeated-lines")
    windows = materialize(
        _windows(ranks, min_words).withColumn("level", F.floor(F.log2(F.col("end") - F.col("start"))).cast("int")), "line-runs"
    )
    deepest = windows.agg(F.max("level")).first()[0]
    if deepest is None:
        deepest = -1

    found = None
    for level in range(deepest + 1):
        if level:
            step = 2 ** (level - 1)
            half = Window.partitionBy(*ROW).orderBy("pos").rangeBetween(step, step)
            pairs = ranks.select(*ROW, "pos", F.col("rank").alias("a"), F.max("rank").over(half).alias("b")).where("b is not null")
            ranks = materialize(_ranked(pairs, ["a", "b"]), "repeated-runs")
        own = ranks.select(*ROW, "pos", "rank")
        here = (
            windows.where(F.col("level") == level)
            .join(own.withColumnsRenamed({"pos": "start", "rank": "first"}), [*ROW, "start"])
            .withColumn("pos", F.col("end") - 2**level)
            .join(own.withColumnRenamed("rank", "last"), [*ROW, "pos"])
            .select(*ROW, "start", "end", "level", "first", "last")
        )
        found = here if found is None else found.unionByName(here)
    if found is None:
        return windows.select(*ROW, F.array("start").alias("lines")).limit(0)

    interval = ["level", "first", "last", "size"]
    found = found.withColumn("size", F.col("end") - F.col("start")).withColumn("at", F.struct(*ROW, "start"))
    found = materialize(found, "placed-runs")
    origin = found.groupBy(*interval).agg(F.min("at").alias("origin"), F.count("*").alias("n")).where("n > 1")
    origin = materialize(origin, "first-runs")  # read apart, so that the join can split a run found in very many documents
    copies = found.join(origin, interval).where(F.col("at") > F.col("origin"))
    gone = copies.select(*ROW, F.explode(F.sequence("start", F.col("end") - 1)).alias("line")).distinct()
    return gone.groupBy(*ROW).agg(F.collect_list("line").alias("lines"))


def drop_repeated_lines(
    documents: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``documents`` without later copies of repeated line runs, plus ``deleted_lines`` (their numbers from 0, in order).

    The first copy of every run stays.  A document whose lines all go keeps
    its row with an empty text.  Null texts stay null.  Rows that repeat an
    id and a text count as one document.  Columns already called
    ``deleted_lines`` are replaced; all others pass through.
    """
    gone = repeated_lines(documents, min_words, id_col, text_col).withColumnsRenamed(
        {"doc": "__doc", "hash": "__hash", "lines": "__lines"}
    )
    text = F.col(text_col)
    same = F.col(id_col).eqNullSafe(F.col("__doc")) & (F.xxhash64(text) == F.col("__hash"))
    joined = documents.drop("deleted_lines").join(gone, same, "left")
    split = with_computed(joined, "__split", F.when(F.col("__lines").isNotNull(), F.split(text, "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("__split") - 1), "__lines")
    kept = F.array_join(F.transform(left, lambda i: F.get("__split", i)), "\n")
    return split.withColumns(
        {
            text_col: F.when(F.col("__lines").isNull(), text).otherwise(kept),
            "deleted_lines": F.coalesce(F.array_sort("__lines"), F.array().cast("array<int>")),
        }
    ).drop("__doc", "__hash", "__lines", "__split")
