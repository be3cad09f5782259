"""Exact deduplication by a tree of merges over runs of text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.llm.text import ascii_lower
from plume.tables import materialize


def exact_duplicates(
    documents: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every document the row that stays for its text, and how many rows share the text.

    Texts are equal when they are identical after lower-casing A-Z; null
    counts as empty.  Returns ``doc_id, keep_id, group_size, kept,
    text_sha256`` with one row per row of ``documents``, whose ids are
    expected to be unique: rows that repeat an id and a text count towards
    the group and are all kept or all dropped.  A null id never stays where
    the text also has another id.  ``keep`` is ``smallest`` or ``largest``.
    No rows give none, and other columns are ignored.

    Each input partition first makes its own run: one row per digest with
    the id that stays and the number of copies, so a text that fills a
    third of the table is at most one row per partition from then on.
    The runs are cut into slices of digests, and each slice goes to one
    task once.  There, sorted by digest, runs merge in pairs, round by
    round, until one is left; further rounds move no rows between tasks.
    Digests only count as equal together with the texts' byte lengths and
    a second, independent hash.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    hashed = documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.struct(F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("hash")).alias("check"),
    )
    digests = materialize(hashed, "text-digests")

    own = digests.select("digest", "check", F.spark_partition_id().alias("run"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    runs = _merged(own, keep).repartition("digest")
    for _ in range((digests.rdd.getNumPartitions() - 1).bit_length()):
        runs = _merged(runs.withColumn("run", F.shiftright("run", 1)), keep)

    shared = runs.where("copies > 1").select("digest", "check", "keep_id", "copies")
    return digests.join(shared, ["digest", "check"], "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("copies").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _merged(runs: DataFrame, keep: str) -> DataFrame:
    """One row per digest and run, with the id that stays and all copies.

    The id is compared inside a struct, for which Spark sorts rows and
    merges neighbours instead of filling a hash table.
    """
    best = F.min if keep == "smallest" else F.max
    merged = runs.groupBy("digest", "check", "run").agg(best(F.when(F.col("keep_id").isNotNull(), F.struct("keep_id"))).alias("best"), F.sum("copies").alias("copies"))
    return merged.select("digest", "check", "run", F.col("best.keep_id").alias("keep_id"), "copies")
