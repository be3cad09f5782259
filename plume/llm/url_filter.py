"""Accepting or blocking URLs by rules and, where none fits, by character language models."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.tables import materialize

#: Letters and digits are read as themselves, since paths can differ in one of them, and characters that aren't listed as one more symbol.
SYMBOLS = "^/.-_?=&%:" + string.digits + string.ascii_lowercase
UNLISTED = len(SYMBOLS)
N_SYMBOLS = UNLISTED + 1
#: Characters that a model looks back at most.
ORDER = 3
#: One in this many URLs with a rule is kept from the models and sets the threshold.
HELD_OUT = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case and the path; both empty for null or a URL without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits the host or a parent domain, and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _codes(urls: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """A number for every character together with the ``ORDER`` before it, and the row it belongs to."""
    table = np.full(256, UNLISTED, np.int64)
    for symbol, letter in enumerate(SYMBOLS):
        table[ord(letter)] = symbol
    start = "^" * ORDER
    rows = [(start + u).lower().encode("latin-1", "replace") for u in urls]
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    symbols = table[np.frombuffer(b"".join(rows), np.uint8)]
    codes = symbols.copy()
    for back in range(1, ORDER + 1):
        codes[back:] += symbols[:-back] * N_SYMBOLS**back
    row = np.repeat(np.arange(len(rows)), sizes)
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return codes[place >= ORDER], row[place >= ORDER]


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log probability of a symbol after its context, for every run of ``ORDER + 1`` symbols.

    Each order is interpolated with the next shorter one as far as its
    context was followed by many different symbols (Witten-Bell); the
    shortest one is interpolated with equal chances.
    """
    found = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order in range(ORDER + 1):
        seen = counts.reshape((-1, *[N_SYMBOLS] * (order + 1))).sum(axis=0)
        total, kinds = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        shorter = np.broadcast_to(found, seen.shape)
        found = np.where(total > 0, (seen + kinds * shorter) / np.maximum(total + kinds, 1), shorter)
    return np.log(found).ravel()


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict for every URL: ``page_id, host, path, rule, verdict, score``.

    The longest fitting rule decides.  Most URLs that a rule accepts or
    blocks also teach two character models of variable order, one of
    accepted and one of blocked URLs; a fifth of them, by a hash, doesn't.  ``score`` is the mean difference of
    the models' log probabilities per character of ``host`` and ``path``.
    URLs without a rule are accepted from the score up that makes the two
    error rates on that fifth smallest together, or from 0 up where it
    lacks one of the two kinds.

    The models are tables of ``N_SYMBOLS ** (ORDER + 1)`` numbers whatever
    the number of pages, so they may be broadcast.  Null and empty URLs
    score 0.  Without any URL of one of the two kinds both models are equal
    and URLs without a rule are accepted.  Repeated rows are judged alike,
    other columns are ignored and no rows give none.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map().cast("map<string,string>")
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("ruled", F.try_element_at(verdicts, "rule"))
    ruled = materialize(ruled, "ruled-urls")
    spark = pages.sparkSession

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, N_SYMBOLS ** (ORDER + 1)), np.int64)
        for frame in frames:
            codes, row = _codes(frame["host"] + frame["path"])
            blocked = (frame["ruled"] == "block").to_numpy(np.int64)[row]
            np.add.at(totals, (blocked, codes), 1)
        kind, code = np.nonzero(totals)
        yield pd.DataFrame({"kind": kind, "code": code, "n": totals[kind, code]})

    unseen = F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0
    taught = ruled.where(F.col("ruled").isNotNull() & ~unseen).select("host", "path", "ruled")
    counted = taught.mapInPandas(count, "kind int, code int, n long").groupBy("kind", "code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, N_SYMBOLS ** (ORDER + 1)))
    counts[counted["kind"].to_numpy(), counted["code"].to_numpy()] = counted["n"].to_numpy()
    both = counts.sum(axis=1).all()
    ratio = log_probabilities(counts[0]) - log_probabilities(counts[1]) if both else np.zeros(counts.shape[1])
    model = spark.sparkContext.broadcast(ratio.astype(np.float32))

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        codes, row = _codes(hosts + paths)
        n = np.bincount(row, minlength=len(hosts))
        return pd.Series(np.bincount(row, model.value[codes], minlength=len(hosts)) / np.maximum(n, 1))

    scored = materialize(ruled.withColumn("score", score("host", "path")), "scored-urls")
    step = F.round(F.col("score") * 100).cast("int")
    histogram = scored.where(F.col("ruled").isNotNull() & unseen).groupBy(step.alias("step"), (F.col("ruled") == "allow").alias("allowed")).count()
    threshold = calibrated([tuple(r) for r in histogram.collect()])
    by_score = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_score).alias("verdict"), "score")


def calibrated(histogram: list[tuple[int, bool, int]]) -> float:
    """The score from which on URLs are accepted, given counts of accepted and blocked ones by hundredths.

    0 where one of the two kinds is missing.  Of equally good scores it is the one nearest to 0, where both models are equally sure.
    """
    allowed = sum(n for _, a, n in histogram if a)
    blocked = sum(n for _, a, n in histogram if not a)
    if not allowed or not blocked:
        return 0.0
    change = {step: 0.0 for step, _, _ in histogram}
    for step, accepted, n in histogram:
        change[step] += n / allowed if accepted else -n / blocked
    lowest = min(change)
    errors, best = 1.0, (1.0, abs(lowest), lowest)
    for step in range(lowest, max(change) + 1):
        errors += change.get(step, 0.0)  # this step's URLs are now blocked
        best = min(best, (round(errors, 9), abs(step + 1), step + 1))
    return (best[2] - 0.5) / 100
