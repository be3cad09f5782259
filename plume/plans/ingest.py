"""Jobs over the landed stream lines: parsing, rejects, CSV export, rules and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from plume.functions.time import hour_start
from plume.operators.dictionaries import inline_lookup
from plume.operators.posts import dedupe_posts, latest_profiles, merge_profiles, profile_updates
from plume.operators.sentiment import label_posts
from plume.operators.topics import split_rule_value, with_matched_rules
from plume.plans.common import lexicons, table
from plume.schema import POST_COLUMNS, SENTIMENT_CLASSES
from plume.session import new_work_path
from plume.sources.csv import read_posts_csv, write_posts_csv
from plume.sources.events import classify_events, event_posts, rejected_lines, scan_events
from plume.sources.versioned import VersionedTable
from plume.streaming.jobs import IngestProgress
from plume.tables import materialize, spread

PROGRESS_EVERY = 5_000


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "tweet_events"))


def ndjson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank landed lines as JSON events with data's fields as text."""
    return scan_events(_lines(spark, data_dir), keep=["landed_at"])


def quarantine_bad_events(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every rejected non-blank line with its reason to a quarantine table and return it."""
    out = path or new_work_path(spark, "quarantine")
    rejected_lines(_lines(spark, data_dir), keep=["landed_at"]).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def export_events_csv(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the posts of the good lines as headered CSV at ``path`` and read them back.

    The running count is logged for every 5,000 posts once they are written.
    """
    written = Observation("exported-posts")
    posts = event_posts(_lines(spark, data_dir)).observe(written, F.count(F.lit(1)).alias("rows"))
    write_posts_csv(posts, path)
    IngestProgress(PROGRESS_EVERY).add(written.get["rows"])
    return read_posts_csv(spark, path)


def ingest_events_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines turned into the four-column post CSV, read back with the post schema."""
    return export_events_csv(spark, data_dir, new_work_path(spark, "events-csv"))


def _landing_minute(ts: str = "landed_at"):
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(60_000_000)))


def bounded_ingest(spark: SparkSession, data_dir: str, n: int = 50_000) -> DataFrame:
    """The first ``n`` posts in arrival order (landed_at, then id, then text, nulls first).

    Lines are parsed a stretch of landing minutes at a time until ``n``
    posts are written, and later lines never are.  The first stretch would
    do if every line were a post; any further one at least doubles what has
    been read.  The running count is logged for every 5,000 posts.
    """
    minute = F.coalesce(F.unix_micros(_landing_minute()), F.lit(-(2**63)))
    lines = _lines(spark, data_dir).withColumn("minute", minute)
    per_minute = lines.groupBy("minute").agg(F.count(F.lit(1)).alias("c"))
    totals = materialize(per_minute.select("minute", F.sum("c").over(Window.orderBy("minute")).alias("total")), "landing-minutes")
    order = [F.col("landed_at").asc_nulls_first(), F.col("tweet_id").asc_nulls_first(), F.col("tweet_text").asc_nulls_first()]
    progress, out, parts, read = IngestProgress(PROGRESS_EVERY), new_work_path(spark, "bounded-ingest"), [], 0
    while True:
        room = n - progress.total
        last = totals.where(F.col("total") >= read + max(room, read)).orderBy("total").first()
        stretch = lines if last is None else lines.where(F.col("minute") <= last["minute"])
        parts.append(f"{out}/part-{len(parts)}")
        event_posts(stretch, keep=["landed_at"]).orderBy(*order).limit(room).select(*POST_COLUMNS).write.parquet(parts[-1])
        progress.add(spark.read.parquet(parts[-1]).count())
        if last is None or progress.total >= n:
            return spark.read.parquet(*parts)
        read, lines = last["total"], lines.where(F.col("minute") > last["minute"])


def ingest_progress(spark: SparkSession, data_dir: str, every: int = PROGRESS_EVERY) -> DataFrame:
    """The running post count at each multiple of ``every`` and at the end: rows_ingested, landed_minute.

    Posts are counted per landing minute first; the running total is then
    taken over those minute counts, which number at most one per minute
    of collection however many posts there are.
    """
    posts = event_posts(_lines(spark, data_dir), keep=["landed_at"])
    per_minute = posts.groupBy(_landing_minute().alias("landed_minute")).agg(F.count(F.lit(1)).alias("n"))
    running = per_minute.withColumn("total", F.sum("n").over(Window.orderBy("landed_minute")))
    first_mark = (F.floor((F.col("total") - F.col("n")) / every) + 1) * every
    last_mark = F.floor(F.col("total") / every) * every
    crossed = running.where(last_mark >= first_mark)
    marks = F.sequence(first_mark.cast("long"), last_mark.cast("long"), F.lit(every).cast("long"))
    now = running.agg(F.max("total").alias("rows_ingested"), F.max("landed_minute").alias("landed_minute"))
    unmarked = now.where(F.col("rows_ingested") % every != 0)
    return crossed.select(F.explode(marks).alias("rows_ingested"), "landed_minute").union(unmarked)


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation-to-arrival delay per landing hour: events, mean and max lag, events over an hour late."""
    posts = event_posts(_lines(spark, data_dir), keep=["landed_at"])
    lag = (F.unix_micros("landed_at") - F.unix_micros("tweet_created_at")) / F.lit(1_000_000.0)
    return posts.withColumn("lag", lag).groupBy(hour_start("landed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > 3600).cast("long").alias("late_events"),
    )


def stream_rule_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rules with their term, language and period in force."""
    rules = table(spark, data_dir, "stream_rules")
    term, lang = split_rule_value("value")
    return rules.select("rule_id", term.alias("term"), lang.alias("lang"), "tag", "created_at", "deleted_at")


def collect_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested posts matching a rule in force at their creation time, with the number of rules matched."""
    rules = stream_rule_terms(spark, data_dir)
    posts = event_posts(_lines(spark, data_dir))
    return with_matched_rules(posts, rules, at_col="tweet_created_at", start_col="created_at", end_col="deleted_at")


def _event_rule_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines with their post columns and the distinct rule ids they list."""
    ev = classify_events(_lines(spark, data_dir)).where(F.col("reason").isNull())
    ids = F.array_distinct(F.transform(F.col("event.matching_rules"), lambda r: r["id"]))
    return ev.select(*POST_COLUMNS, F.filter(ids, lambda i: i.isNotNull()).alias("rule_ids"), F.col("event"))


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested events per stream rule, including rules that matched nothing."""
    listed = _event_rule_ids(spark, data_dir).select(F.explode("rule_ids").alias("rid"))
    counts = listed.groupBy(F.col("rid").try_cast("long").alias("rule_id")).agg(F.count(F.lit(1)).alias("events"))
    counts = counts.where(F.col("rule_id").isNotNull())
    rules = table(spark, data_dir, "stream_rules").select("rule_id", "value")
    joined = rules.join(counts, "rule_id", "full_outer")
    return joined.select("rule_id", "value", F.coalesce("events", F.lit(0)).cast("long").alias("events"))


def sentiment_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of ingested posts per stream rule they matched."""
    posts = _event_rule_ids(spark, data_dir).drop("event")
    labelled = label_posts(posts, lexicons(spark, data_dir))
    per_rule = labelled.select(F.explode("rule_ids").alias("rid"), "sentiment", "polarity").select(
        F.col("rid").try_cast("long").alias("rule_id"), "sentiment", "polarity"
    )
    counts = per_rule.where(F.col("rule_id").isNotNull()).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_if(F.col("sentiment") == k).cast("long").alias(k) for k in SENTIMENT_CLASSES],
        F.avg("polarity").alias("mean_polarity"),
    )
    rules = table(spark, data_dir, "stream_rules").select("rule_id", "value")
    return counts.join(rules, "rule_id", "left").select(
        "rule_id", "value", "posts", *SENTIMENT_CLASSES, "mean_polarity"
    )


def sentiment_by_rule_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of ingested posts per language code of the stream rules they matched.

    Posts carry no language of their own; the 'lang:' part of the rules
    that delivered them is the only language signal.  A post counts once
    per distinct language among its matched rules; rules without a
    language, or unknown to the rule table, form the null group.  Each
    post's languages are looked up in-row in the rule table when it is
    within the inline bound, and by a join otherwise.
    """
    rules = stream_rule_terms(spark, data_dir).select("rule_id", "lang")
    lookup = inline_lookup(rules, "rule_id", "lang")
    posts = _event_rule_ids(spark, data_dir).drop("event")
    labelled = label_posts(posts, lexicons(spark, data_dir))
    ids = F.transform("rule_ids", lambda r: r.try_cast("long"))
    if lookup is not None:
        langs = F.array_distinct(F.transform(ids, lambda i: F.when(i.isNotNull(), lookup.get(i))))
        per_lang = labelled.select(F.explode(langs).alias("lang"), "sentiment", "polarity")
    else:
        keyed = labelled.select(F.monotonically_increasing_id().alias("row"), F.explode(ids).alias("rid"), "sentiment", "polarity")
        joined = keyed.join(rules, F.col("rid") == F.col("rule_id"), "left")
        per_lang = joined.dropDuplicates(["row", "lang"]).select("lang", "sentiment", "polarity")
    return per_lang.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_if(F.col("sentiment") == k).cast("long").alias(k) for k in SENTIMENT_CLASSES],
        F.avg("polarity").alias("mean_polarity"),
    )


def _observed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = classify_events(_lines(spark, data_dir)).where(F.col("reason").isNull())
    users = ev.select("landed_at", F.explode_outer("event.includes.users").alias("u"))
    valid = F.col("u.id").rlike(r"^[0-9]+\z") & F.col("u.id").try_cast("long").isNotNull()
    return users.where(valid).select(
        F.col("u.id").cast("long").alias("author_id"),
        F.col("u.username").alias("username"),
        F.col("u.name").alias("display_name"),
        F.col("landed_at").alias("time"),
    )


def merge_author_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Merge observed handles into the author table stored at ``path`` and return the merged table.

    The table is created from the latest profile snapshots when ``path``
    holds none.  Readers see a merge once it is complete, so one that fails
    leaves the table as it was.  Merging the same events again yields the
    same rows.
    """
    store = VersionedTable(spark, path)
    state = store.read()
    if state is None:
        state = latest_profiles(table(spark, data_dir, "authors"))
    merged = merge_profiles(state, profile_updates(_observed_users(spark, data_dir)))
    return store.replace(merged)


def author_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author profiles with the newest handles seen in stream events merged in."""
    return merge_author_table(spark, data_dir, new_work_path(spark, "authors"))


def merge_post_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Add the landed posts whose id is new to the post table stored at ``path`` and return the table.

    The table starts from the stored posts when ``path`` holds none.  A post
    that is there never changes, so a merge writes the new ones alone;
    merging the same lines again adds none.
    """
    store = VersionedTable(spark, path)
    stored = store.read()
    if stored is None:
        stored = store.replace(dedupe_posts(table(spark, data_dir, "tweets")).withColumn("source", F.lit("stored")))
    landed = dedupe_posts(event_posts(_lines(spark, data_dir))).withColumn("source", F.lit("landed"))
    return store.append(landed.join(stored.select("tweet_id"), "tweet_id", "left_anti"))


def merge_collected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored posts and every newly landed one, each post id once, with its source."""
    return merge_post_table(spark, data_dir, new_work_path(spark, "posts"))
