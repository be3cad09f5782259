"""Scalar and array functions over post columns (``Column -> Column``)."""

from plume.functions.text import (
    clean_text,
    default_stop_words,
    hashtags,
    is_retweet,
    link_count,
    mention_count,
    mentioned_handles,
    remove_stop_words,
    strip_markup,
    tokenize,
    trim_unicode_right,
    uppercase_ratio,
)
from plume.functions.time import hour_of_day, hour_start, parse_iso_utc, utc_date

__all__ = [
    "clean_text",
    "default_stop_words",
    "hashtags",
    "hour_of_day",
    "hour_start",
    "is_retweet",
    "link_count",
    "mention_count",
    "mentioned_handles",
    "parse_iso_utc",
    "remove_stop_words",
    "strip_markup",
    "tokenize",
    "trim_unicode_right",
    "uppercase_ratio",
    "utc_date",
]
