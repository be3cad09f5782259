"""Stream jobs.  Each returns a configured ``DataStreamWriter``; start it with ``runner.run_available``
for a bounded run, or ``.start()`` for a continuous one.

Outputs are either Parquet file sinks (exactly-once through the sink's
commit log) or ``foreachBatch`` writers that write each micro-batch to
a folder named by its batch id, so a batch replayed after a failure
overwrites its own earlier attempt and nothing is written twice.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plume.functions.time import hour_start
from plume.operators.lexicon import Lexicons
from plume.operators.model import joins_dictionaries, predictions
from plume.operators.sentiment import label_posts, sentiment_counts
from plume.operators.topics import hashtag_posts, ranked, with_matched_rules, with_rule_ids
from plume.schema import POST_COLUMNS, SENTIMENT_CLASSES
from plume.sources.events import classify_events, event_posts
from plume.streaming.runner import StreamPaths

BATCH = "batch"

log = logging.getLogger(__name__)


def write_batch_folder(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``path/batch=<id>``, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH}={batch_id}"))


def read_batch_folders(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch_folder`` under ``path``."""
    return spark.read.schema(f"{schema}, {BATCH} long").parquet(path).drop(BATCH)


def read_latest_batch(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of the newest batch folder, or of the newest one older than ``before``: the state of a running result."""
    df = spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    df = df if before is None else df.where(F.col(BATCH) < before)
    newest = df.agg(F.max(BATCH)).first()[0]
    return df.where(F.col(BATCH) == newest).drop(BATCH)


def _each_batch(stream: DataFrame, paths: StreamPaths, name: str, result: Callable[[DataFrame], DataFrame]) -> DataStreamWriter:
    """A stream that writes ``result`` of every micro-batch to a folder of its own.

    Within a micro-batch a dictionary or rule table of any size can be
    joined, so the stream and its output are the same whatever that size.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(result(batch), paths.table(), batch_id)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint).queryName(name)


class IngestProgress:
    """Running count of ingested posts, reported each time it passes a multiple of ``every``.

    Counts come from metrics observed while each micro-batch is written,
    so reporting costs no extra pass over the data.  A stream that resumes
    counts on from the posts it has stored.
    """

    def __init__(self, every: int = 5_000):
        self.every = every
        self.total = 0
        self.counting = False
        self.reports: list[int] = []

    def resume(self, stored: Callable[[], int]) -> None:
        """Count on from what earlier runs ``stored``, unless this run has counted already."""
        if not self.counting:
            self.total, self.counting = stored(), True

    def add(self, rows: int) -> None:
        before, self.total = self.total, self.total + rows
        for mark in range((before // self.every + 1) * self.every, self.total + 1, self.every):
            self.reports.append(mark)
            log.info("ingested %d posts", mark)


class LimitReached(Exception):
    """Ends an ingest whose limit left no room for all posts of a micro-batch."""


def ingest_events(lines: DataFrame, paths: StreamPaths, progress: IngestProgress | None = None, limit: int | None = None) -> DataStreamWriter:
    """Landed lines to a durable post table (``posts``) and a quarantine table (``quarantine``).

    With ``limit``, the post table never holds more than ``limit`` posts,
    restarts included.  Of the micro-batch that reaches it only the first
    posts in arrival order (landed_at, id, text) are written.  The batch then
    fails with ``LimitReached`` and stays uncommitted, so a later run with a
    higher limit reads its lines again and replaces what it wrote.
    """

    def stored_before(spark: SparkSession, batch_id: int) -> int:
        if batch_id == 0:
            return 0
        stored = spark.read.schema(f"tweet_id long, {BATCH} long").parquet(paths.table("posts"))
        return stored.where(F.col(BATCH) < batch_id).count()

    def write(batch: DataFrame, batch_id: int) -> None:
        rejected = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        classified = classify_events(batch).select("landed_at", rejected, "reason", *POST_COLUMNS).persist()
        try:
            posts = classified.where(F.col("reason").isNull())
            full = False
            if limit is not None:
                room = max(limit - stored_before(batch.sparkSession, batch_id), 0)
                full = posts.count() > room
                order = [F.col("landed_at").asc_nulls_first(), F.col("tweet_id").asc_nulls_first(), F.col("tweet_text").asc_nulls_first()]
                posts = posts.orderBy(*order).limit(room) if full else posts
            observed = Observation(f"ingest-{batch_id}")
            posts = posts.select(*POST_COLUMNS).observe(observed, F.count(F.lit(1)).alias("rows"))
            write_batch_folder(posts, paths.table("posts"), batch_id)
            rows = observed.get["rows"]
            log.info("ingest batch %d: %d posts", batch_id, rows)
            if progress is not None:
                progress.resume(lambda: stored_before(batch.sparkSession, batch_id))
                progress.add(rows)
            rejects = classified.where(F.col("reason").isNotNull()).select("landed_at", "line", "reason")
            write_batch_folder(rejects, paths.table("quarantine"), batch_id)
        finally:
            classified.unpersist()
        if full:
            raise LimitReached(f"{limit} posts are stored")

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint).queryName(
        "ingest_events"
    )


def _file_sink(df: DataFrame, paths: StreamPaths, name: str) -> DataStreamWriter:
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.table())
        .option("checkpointLocation", paths.checkpoint)
        .queryName(name)
    )


def topic_filter(posts: DataFrame, rules: DataFrame, paths: StreamPaths) -> DataStreamWriter:
    """Arriving posts matching a rule in force at their creation time, with matched_rules, one folder per micro-batch.

    ``rules`` holds term, rule_id, created_at and deleted_at, and may grow
    between runs and while the stream runs.
    """

    def matching(batch: DataFrame) -> DataFrame:
        return with_matched_rules(batch, rules, at_col="tweet_created_at", start_col="created_at", end_col="deleted_at")

    return _each_batch(posts, paths, "topic_filter", matching)


def dedupe(posts: DataFrame, paths: StreamPaths) -> DataStreamWriter:
    """Each non-null post id emitted once, however far apart its copies arrive (state per id)."""
    out = posts.where(F.col("tweet_id").isNotNull()).dropDuplicates(["tweet_id"])
    return _file_sink(out.select("tweet_id", "author_id", "tweet_created_at", "tweet_text"), paths, "dedupe_posts")


def hourly_counts(posts: DataFrame, lex: Lexicons, paths: StreamPaths) -> DataStreamWriter:
    """Arriving posts labelled and counted per creation hour, one folder of counts per micro-batch.

    ``hourly_totals`` adds the counts up, and ``final_hours`` does so for
    hours that are over.
    """

    def counts(batch: DataFrame) -> DataFrame:
        labelled = label_posts(batch.where(F.col("tweet_created_at").isNotNull()), lex)
        hourly = labelled.withColumn("window_start", hour_start("tweet_created_at"))
        more = [F.sum("polarity").alias("total_polarity"), F.max("tweet_created_at").alias("latest")]
        return sentiment_counts(hourly, "window_start", more=more).drop("mean_polarity")

    return _each_batch(posts, paths, "hourly_counts", counts)


HOURLY_DDL = "window_start timestamp, posts long, positive long, neutral long, negative long, total_polarity double, latest timestamp"


def _read_hourly(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(f"{HOURLY_DDL}, {BATCH} long").parquet(paths.table())


def _added_up(counts: DataFrame) -> DataFrame:
    whole = [F.sum(c).alias(c) for c in ("posts", *SENTIMENT_CLASSES)]
    return counts.groupBy("window_start").agg(*whole, (F.sum("total_polarity") / F.sum("posts")).alias("mean_polarity"))


def hourly_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Sentiment counts per creation hour over all that ``hourly_counts`` has stored, late posts included."""
    return _added_up(_read_hourly(spark, paths))


def final_hours(spark: SparkSession, paths: StreamPaths, lateness: str = "2 hours") -> DataFrame:
    """Counts of the hours that ended at least ``lateness`` before the latest post; these never change again.

    A post counts unless its hour was final before its micro-batch arrived.
    The windows below run over one row per micro-batch.
    """
    counts = _read_hourly(spark, paths).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    batches = counts.groupBy(BATCH).agg(F.max("latest").alias("latest"))
    earlier = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    allowed = F.expr(f"INTERVAL {lateness}")
    marks = batches.select(
        BATCH, (F.max("latest").over(earlier) - allowed).alias("before"), (F.max("latest").over(Window.partitionBy()) - allowed).alias("now")
    )
    known = counts.join(marks, BATCH)
    in_time = known.where((F.col("before").isNull() | (F.col("window_end") > F.col("before"))) & (F.col("window_end") <= F.col("now")))
    return _added_up(in_time).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))


RANKING_DDL = "rank int, hashtag string, posts long"


def trending_topics(posts: DataFrame, paths: StreamPaths, k: int = 50) -> DataStreamWriter:
    """A running top-``k`` hashtag ranking, one folder per micro-batch; ``read_latest_batch`` gives the current one.

    The counts of all hashtags are the stream's state.  A micro-batch hands
    on only those that it changed.  As counts never fall, the new ranking
    needs just these and the ranking before.  Runs over the same ``paths``
    keep their ``k``.
    """
    counts = hashtag_posts(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"))

    def write(changed: DataFrame, batch_id: int) -> None:
        known = changed.select("hashtag", "posts")
        if batch_id:
            before = read_latest_batch(changed.sparkSession, paths.table(), f"{RANKING_DDL}, k int", before=batch_id)
            if not before.where(F.col("k") != k).isEmpty():
                raise ValueError(f"the stream at {paths.root} ranks another number of hashtags than {k}")
            known = known.union(before.select("hashtag", "posts")).groupBy("hashtag").agg(F.max("posts").alias("posts"))
        write_batch_folder(ranked(known, "hashtag", "posts", k).withColumn("k", F.lit(k)), paths.table(), batch_id)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint)
        .queryName("trending_topics")
    )


def score_posts(posts: DataFrame, model: PipelineModel, paths: StreamPaths, name: str = "scored_posts") -> DataStreamWriter:
    """Arriving raw posts scored by a fitted sentiment model, one folder per micro-batch.

    Unless the model joins its dictionaries, its plan is made once for the whole stream.
    """

    def scored(df: DataFrame) -> DataFrame:
        return predictions(model, df, ["tweet_id", "hour"])

    if joins_dictionaries(model):
        return _each_batch(posts, paths, name, scored)
    return _each_batch(scored(posts), paths, name, lambda batch: batch)


def topic_sentiment(lines: DataFrame, rules: DataFrame, model: PipelineModel, paths: StreamPaths) -> DataStreamWriter:
    """Landed posts scored by a fitted model and counted per topic and class, one folder per micro-batch.

    ``rules`` holds term, created_at and deleted_at; a topic is a
    lower-cased term in force when the post was created.  The rules are
    read again for each micro-batch, so later changes to them take effect.
    """
    topics = rules.withColumn("topic", F.lower("term"))

    def write(batch: DataFrame, batch_id: int) -> None:
        posts = with_rule_ids(
            event_posts(batch), topics, at_col="tweet_created_at", out="topics", id_col="topic", start_col="created_at", end_col="deleted_at"
        )
        scored = predictions(model, posts, keep=["topics"]).select(F.explode("topics").alias("topic"), "predicted_sentiment")
        counts = scored.groupBy("topic").agg(
            F.count(F.lit(1)).alias("posts"),
            *[F.count_if(F.col("predicted_sentiment") == k).cast("long").alias(k) for k in SENTIMENT_CLASSES],
        )
        write_batch_folder(counts, paths.table(), batch_id)

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint).queryName("topic_sentiment")


def score_posts_to_memory(posts: DataFrame, model: PipelineModel, name: str, every: str | None = "5 seconds") -> DataStreamWriter:
    """Scored posts appended to the in-memory table ``name``, one trigger every ``every``.

    The table lives in the driver's memory and grows with every batch, so
    this sink suits interactive monitoring of small streams; use
    ``score_posts`` (a Parquet sink) for anything large.  ``every=None``
    leaves the trigger to the caller.
    """
    writer = predictions(model, posts, keep=["tweet_id", "hour"]).writeStream.outputMode("append").format("memory").queryName(name)
    return writer.trigger(processingTime=every) if every else writer
