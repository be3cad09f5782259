"""Post text functions, each a ``Column -> Column`` built from Spark built-ins.

They run inside whole-stage code generation and work unchanged on batch
and streaming DataFrames.  Null text gives null throughout.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from plume.functions import patterns as P

DEFAULT_MAX_MATCHES = 99


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_retweet(text: Column | str) -> Column:
    """True when the text starts with exactly 'RT ' (case-sensitive)."""
    return _col(text).startswith(P.RETWEET_PREFIX)


def mention_count(text: Column | str) -> Column:
    """Number of @mentions, including those inside e-mail addresses."""
    return F.regexp_count(_col(text), F.lit(P.MENTION))


def link_count(text: Column | str) -> Column:
    """Number of http and https links."""
    return F.regexp_count(_col(text), F.lit(P.URL))


def uppercase_ratio(text: Column | str) -> Column:
    """ASCII capitals over the length in code points; null for null or empty text."""
    t = _col(text)
    return F.try_divide(F.regexp_count(t, F.lit(P.ASCII_UPPER)), F.char_length(t)).cast("double")


def strip_markup(text: Column | str, max_matches: int | None = DEFAULT_MAX_MATCHES) -> Column:
    """Delete mentions, hashtags, links, a leading 'RT ', punctuation, newlines and digit runs.

    Matches are deleted without inserting a space.  With ``max_matches``
    only the first that many matches go: splitting on the pattern into at
    most ``max_matches + 1`` pieces and joining them back removes exactly
    the first ``max_matches`` separators.  ``None`` removes all matches.
    """
    t = _col(text)
    if max_matches is None:
        return F.regexp_replace(t, P.NOISE, "")
    if max_matches < 1:
        return t
    return F.array_join(F.split(t, P.NOISE, max_matches + 1), "")


def clean_text(text: Column | str, max_matches: int | None = DEFAULT_MAX_MATCHES) -> Column:
    """ASCII text used by all later text steps: markup stripped, non-ASCII deleted, ends trimmed."""
    ascii_only = F.regexp_replace(strip_markup(text, max_matches), P.NON_ASCII, "")
    return F.btrim(ascii_only, F.lit(P.ASCII_WS_CHARS))


def tokenize(text: Column | str) -> Column:
    """Lower-case runs of non-white-space characters, in order; never an empty token."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[^" + P.ASCII_WS_CLASS + "]+"), 0)


@lru_cache(maxsize=4)
def default_stop_words(language: str = "english") -> tuple[str, ...]:
    """Spark ML's built-in stop-word list for a language."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def remove_stop_words(tokens: Column | str, stop_words: list[str] | tuple[str, ...] | None = None) -> Column:
    """Drop tokens equal to a stop word ignoring case, keeping order and repeats.

    The membership test is an ``IN`` over literals, which the optimizer
    turns into a hash-set lookup, so the cost per token does not grow
    with the list.
    """
    words = sorted({w.lower() for w in (stop_words if stop_words is not None else default_stop_words())})
    if not words:
        return _col(tokens)
    stop = [F.lit(w) for w in words]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(*stop))


def trim_unicode_right(text: Column | str) -> Column:
    """Remove trailing Unicode white space (as Python's str.rstrip does) and nothing else."""
    return F.regexp_replace(_col(text), "[" + P.UNICODE_WS_CLASS + r"]+\z", "")


def hashtags(text: Column | str) -> Column:
    """Distinct lower-cased hashtags of a text, with their '#'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(_col(text), F.lit(P.HASHTAG), 0), F.lower))


def mentioned_handles(text: Column | str) -> Column:
    """Distinct lower-cased handles mentioned in a text, without the '@'."""
    found = F.regexp_extract_all(_col(text), F.lit(P.MENTION), 0)
    return F.array_distinct(F.transform(found, lambda m: F.lower(F.substring(m, 2, 1 << 30))))
