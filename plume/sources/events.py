"""Landed lines of the filtered post stream (newline-delimited JSON events).

Each line is parsed once with ``from_json`` into a declared schema whose
scalars are all strings, so ids stay exact whether they arrive quoted or
as bare numbers.  A line is then either a post row or a rejected line
with the first reason it failed.  Everything is a per-row projection:
it runs the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.functions import patterns as P
from plume.functions.expr import let, with_computed
from plume.functions.text import trim_unicode_right
from plume.functions.time import parse_iso_utc
from plume.schema import EVENT_SCHEMA

REASONS = ["not_json", "no_data", "bad_id", "bad_author_id", "bad_created_at"]


def is_blank(line: Column | str) -> Column:
    """True for an empty or white-space-only line (a keep-alive)."""
    c = F.col(line) if isinstance(line, str) else line
    return c.isNull() | c.rlike("^[" + P.UNICODE_WS_CLASS + "]*$")


def _valid_id(s: Column) -> Column:
    """Decimal digits that fit a signed 64-bit integer."""
    return s.isNotNull() & s.rlike(r"^[0-9]+\z") & s.try_cast("long").isNotNull()


def parse_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse non-blank lines once; adds ``event`` (null unless the line is one JSON object) and ``is_event``.

    The line is read as the only element of an array, so that text after
    the object or a second object makes the whole line invalid.
    """
    one = F.concat(F.lit("["), F.col(line_col), F.lit("]"))
    found = F.from_json(one, f"array<struct<{EVENT_SCHEMA}>>", {"allowSingleQuotes": "false"})
    event = let(found, lambda x: F.when(F.size(x) == 1, F.get(x, F.lit(0))))
    out = with_computed(lines.where(~is_blank(line_col)), "event", event)
    return out.withColumn("is_event", F.col("event.data").isNotNull())


def scan_events(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per non-blank line: ``keep`` columns, is_event and data's four fields as text."""
    ev = parse_events(lines, line_col)
    fields = [F.when(F.col("is_event"), F.col(f"event.data.{f}")).alias(f) for f in ("author_id", "created_at", "id", "text")]
    return ev.select(*[F.col(c) for c in (keep or [])], "is_event", *fields)


def reject_reason(event: Column) -> Column:
    """The first failed check of a parsed line, or null when it yields a post."""
    data = event["data"]
    return (
        F.when(event.isNull(), "not_json")
        .when(data.isNull(), "no_data")
        .when(~_valid_id(data["id"]), "bad_id")
        .when(~_valid_id(data["author_id"]), "bad_author_id")
        .when(parse_iso_utc(data["created_at"]).isNull(), "bad_created_at")
    )


def classify_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parsed non-blank lines with ``reason`` (null for good lines) and the post columns."""
    ev = parse_events(lines, line_col).withColumn("reason", reject_reason(F.col("event")))
    data = F.col("event.data")
    good = F.col("reason").isNull()
    return ev.select(
        "*",
        F.when(good, data["author_id"].cast("long")).alias("author_id"),
        F.when(good, parse_iso_utc(data["created_at"])).alias("tweet_created_at"),
        F.when(good, data["id"].cast("long")).alias("tweet_id"),
        F.when(good, trim_unicode_right(data["text"])).alias("tweet_text"),
    )


def event_posts(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Post rows of the good lines: ``keep`` columns then the four post columns."""
    ev = classify_events(lines, line_col).where(F.col("reason").isNull())
    return ev.select(*[F.col(c) for c in (keep or [])], "author_id", "tweet_created_at", "tweet_id", "tweet_text")


def rejected_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Non-blank lines that yield no post, exactly as landed, with the reason."""
    ev = classify_events(lines, line_col).where(F.col("reason").isNotNull())
    return ev.select(*[F.col(c) for c in (keep or [])], F.col(line_col), "reason")
