"""Hashtags, mentions and topic-rule matching over post text.

Counting hashtags explodes each post's distinct tags and aggregates them;
Spark combines counts map-side before the shuffle, so one very popular
tag costs no more than a small one.  Rule matching is done inside each
row: a post's candidate phrases are looked up in a hash-bucketed inline
dictionary of rule terms, with no join and no shuffle, so the same code
serves batch and streaming.  Rule tables beyond the inline bound are
matched by joining the candidate phrases to the terms instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plume.functions import patterns as P
from plume.functions.expr import let, with_computed
from plume.functions.text import hashtags, mentioned_handles
from plume.operators.dictionaries import InlineLookup, inline_lookup, literal_array
from plume.tables import materialize

# Largest rule set matched inline; rule tables hold a few hundred rows.
MAX_INLINE_RULES = 20_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hashtag_posts(posts: DataFrame, text_col: str = "tweet_text", keep: list[str] | None = None) -> DataFrame:
    """One row per (post, distinct lower-cased hashtag): ``hashtag`` plus the ``keep`` columns."""
    cols = [F.col(c) for c in (keep or [])]
    return posts.select(*cols, F.explode(hashtags(text_col)).alias("hashtag"))


def ranked(counts: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """Top ``k`` rows by ``measure`` descending then ``key`` ascending, with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a bounded top-k: each partition keeps
    only its best ``k`` rows before they are merged.
    """
    top = counts.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "*")


def top_k_per_group(df: DataFrame, group: str, key: str, measure: str, k: int, buckets: int = 64) -> DataFrame:
    """Top ``k`` rows per ``group`` by ``measure`` descending then ``key`` ascending, with ``rank``.

    Ranked in two rounds so that no task sorts a whole large group: first
    within (group, hash bucket of key), keeping ``k`` rows per bucket, then
    within each group over at most ``k * buckets`` survivors.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    first = df.withColumn("__b", bucket).withColumn("__r", F.row_number().over(Window.partitionBy(group, "__b").orderBy(*order)))
    survivors = first.where(F.col("__r") <= k).drop("__b", "__r")
    final = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return final.where(F.col("rank") <= k)


def trending_hashtags(posts: DataFrame, k: int = 50, text_col: str = "tweet_text") -> DataFrame:
    """Hashtags ranked by the number of posts using them: rank, hashtag, posts."""
    counts = hashtag_posts(posts, text_col).groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"))
    return ranked(counts, "hashtag", "posts", k)


def top_mentioned(posts: DataFrame, k: int = 100, text_col: str = "tweet_text") -> DataFrame:
    """Handles ranked by the number of posts mentioning them: rank, handle, posts."""
    handles = posts.select(F.explode(mentioned_handles(text_col)).alias("handle"))
    return ranked(handles.groupBy("handle").agg(F.count(F.lit(1)).alias("posts")), "handle", "posts", k)


def trim_unicode(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    ws = P.UNICODE_WS_CLASS
    return F.regexp_replace(_col(text), f"^[{ws}]+|[{ws}]+$", "")


def split_rule_value(value: Column | str) -> tuple[Column, Column]:
    """Term and language of a rule value '<term> lang:<code>'.

    The term is the trimmed value with a final ' lang:<code>' removed and
    trimmed again, case kept; the language is the code after the last
    'lang:', or null when there is none.
    """
    v = trim_unicode(value)
    term = trim_unicode(F.regexp_replace(v, r" lang:\S*$", ""))
    code = F.when(v.contains("lang:"), F.substring_index(v, "lang:", -1))
    return term, code


def active_at(created: Column | str, deleted: Column | str, t: Column) -> Column:
    """True when a rule installed at ``created`` and removed at ``deleted`` is in force at ``t``."""
    return (_col(created) <= t) & (_col(deleted).isNull() | (t < _col(deleted)))


def candidate_phrases(text: Column | str, lengths: Callable[[Column], Column]) -> Column:
    """Runs of consecutive words of the lower-cased text, exactly as written.

    ``lengths`` gives, for a word, how many words the phrases that begin with
    it may have (an array, or null for none).  So one long rule costs time
    only where a text has its first word.

    The text is cut into alternating runs of white space and non-white
    space; a phrase of k words starting at a word is the concatenation of
    the next 2k - 1 runs, so it keeps the original separators and a rule
    term matches only where it occurs literally, bounded by white space or
    the ends of the text.  Words sit at every second run, starting at the
    first or the second.
    """
    ws = P.UNICODE_WS_CLASS
    runs = F.regexp_extract_all(F.lower(_col(text)), F.lit(f"[{ws}]+|[^{ws}]+"), 0)
    none = F.array().cast("array<int>")

    def phrases(parts: Column) -> Column:
        n = F.size(parts)
        first_word = F.when(F.element_at(parts, 1).rlike(f"^[{ws}]"), F.lit(2)).otherwise(F.lit(1))
        starts = F.when(n >= first_word, F.sequence(first_word, n, F.lit(2))).otherwise(none)

        def beginning_at(i: Column) -> Column:
            fitting = F.filter(F.coalesce(lengths(F.element_at(parts, i)), none), lambda k: i + 2 * k - 2 <= n)
            return F.transform(fitting, lambda k: F.array_join(F.slice(parts, i, 2 * k - 1), ""))

        return F.flatten(F.transform(starts, beginning_at))

    return F.when(F.size(runs) > 0, let(runs, phrases)).otherwise(F.array().cast("array<string>"))


def term_words(term: Column | str) -> Column:
    """The words of a rule term."""
    return F.regexp_extract_all(_col(term), F.lit(f"[^{P.UNICODE_WS_CLASS}]+"), 0)


def rule_table(rules: DataFrame, term_col: str = "term", id_col: str = "rule_id", start_col: str | None = None, end_col: str | None = None) -> DataFrame:
    """Rules as (term, id, start, end) with lower-cased, non-empty terms; bounds in epoch microseconds."""
    return rules.select(
        F.lower(F.col(term_col)).alias("term"),
        F.col(id_col).alias("id"),
        (F.unix_micros(start_col) if start_col else F.lit(None).cast("long")).alias("start"),
        (F.unix_micros(end_col) if end_col else F.lit(None).cast("long")).alias("end"),
    ).where(F.col("term").isNotNull() & (F.col("term") != ""))


class PhraseRules:
    """Rule terms prepared for in-row matching.

    ``lookup`` maps a lower-cased term to the positions of the rules that
    use it, ``lengths`` the first word of terms to their numbers of words;
    ``ids``, ``starts`` and ``ends`` give each rule's id and the
    period it is in force, in epoch microseconds (null bounds mean always).
    """

    def __init__(self, lookup: InlineLookup, lengths: InlineLookup, ids: list, starts: list, ends: list, id_type: str):
        self.lookup = lookup
        self.lengths = lengths
        self.id_type = id_type
        self.ids = ids
        self.starts = starts
        self.ends = ends

    @classmethod
    def from_table(
        cls,
        rules: DataFrame,
        term_col: str = "term",
        id_col: str = "rule_id",
        start_col: str | None = None,
        end_col: str | None = None,
        max_rules: int = MAX_INLINE_RULES,
    ) -> "PhraseRules":
        """Bring a bounded rule table into the plan; raises when it exceeds ``max_rules``."""
        table = rule_table(rules, term_col, id_col, start_col, end_col)
        rows = table.withColumn("words", term_words("term")).limit(max_rules + 1).collect()
        if len(rows) > max_rules:
            raise ValueError(f"more than {max_rules} rules; match them with a join instead")
        rows.sort(key=lambda r: (r["term"], str(r["id"]), str(r["start"])))
        spark = rules.sparkSession
        by_term: dict[str, list[int]] = {}
        by_first: dict[str, set[int]] = {}
        for i, r in enumerate(rows):
            by_term.setdefault(r["term"], []).append(i)
            by_first.setdefault(r["words"][0] if r["words"] else "", set()).add(len(r["words"]))
        pairs = spark.createDataFrame([(t, ix) for t, ix in by_term.items()], "k string, v array<int>")
        lookup = inline_lookup(pairs, "k", "v", max_rules)
        firsts = spark.createDataFrame([(w, sorted(n)) for w, n in by_first.items()], "k string, v array<int>")
        lengths = inline_lookup(firsts, "k", "v", max_rules)
        id_type = table.schema["id"].dataType.simpleString()
        return cls(lookup, lengths, [r["id"] for r in rows], [r["start"] for r in rows], [r["end"] for r in rows], id_type)

    def matched_ids(self, text: Column | str, at: Column | None = None) -> Column:
        """Distinct ids of the rules whose term occurs in ``text`` and that are in force at ``at``.

        Text and time are bound once per row (``let``): referenced inside the
        lambdas, their defining expressions would otherwise run per element.
        """
        timed = at is not None and any(s is not None or e is not None for s, e in zip(self.starts, self.ends))
        row = F.struct(_col(text).alias("text"), (at if timed else F.lit(None).cast("timestamp")).alias("at"))
        return let(row, lambda r: self._matched(r["text"], r["at"] if timed else None))

    def _matched(self, text: Column, at: Column | None) -> Column:
        empty = F.array().cast("array<int>")
        hits = F.flatten(F.transform(candidate_phrases(text, self.lengths.get), lambda c: F.coalesce(self.lookup.get(c), empty)))
        if at is not None:
            starts = literal_array(self.starts, "bigint")
            ends = literal_array(self.ends, "bigint")
            t = F.unix_micros(at)
            hits = F.filter(
                hits,
                lambda i: t.isNotNull()
                & F.coalesce(F.element_at(starts, i + 1) <= t, F.lit(True))
                & F.coalesce(t < F.element_at(ends, i + 1), F.lit(True)),
            )
        ids = literal_array(self.ids, self.id_type)
        return F.when(text.isNotNull(), F.array_distinct(F.transform(hits, lambda i: F.element_at(ids, i + 1))))


def with_rule_ids(
    posts: DataFrame,
    rules: DataFrame,
    text_col: str = "tweet_text",
    at_col: str | None = None,
    out: str = "rule_ids",
    max_inline_rules: int = MAX_INLINE_RULES,
    **rule_cols,
) -> DataFrame:
    """Keep posts whose text contains a rule term (in force at ``at_col``), adding ``out``: the distinct ids matched.

    A rule table within ``max_inline_rules`` is matched inside each row
    (no shuffle; also used on streams).  A larger one is matched by
    joining every post's candidate phrases to the rule terms and gathering
    the rules of each post, which needs a row key and two shuffles but no
    bound on the rules.  The keyed posts are written once, so both uses of
    the key see the same rows even if a task is recomputed.
    """
    table = rule_table(rules, **rule_cols)
    timed = at_col is not None and bool(rule_cols.get("start_col") or rule_cols.get("end_col"))
    at = F.col(at_col) if timed else None
    if table.limit(max_inline_rules + 1).count() <= max_inline_rules:
        phrases = PhraseRules.from_table(rules, max_rules=max_inline_rules, **rule_cols)
        return with_computed(posts, out, phrases.matched_ids(text_col, at)).where(F.size(out) > 0)
    used = table.agg(F.sort_array(F.collect_set(F.size(term_words("term"))))).first()[0]
    lengths = literal_array(used, "int")
    keyed = materialize(posts.withColumn("__row", F.monotonically_increasing_id()), "keyed-posts")
    at_micros = F.unix_micros(at_col) if timed else F.lit(None).cast("long")
    cands = keyed.where(F.col(text_col).isNotNull()).select(
        "__row", at_micros.alias("__at"), F.explode(F.array_distinct(candidate_phrases(text_col, lambda word: lengths))).alias("term")
    )
    hits = cands.join(table, "term")
    if timed:
        t = F.col("__at")
        hits = hits.where(t.isNotNull() & F.coalesce(F.col("start") <= t, F.lit(True)) & F.coalesce(t < F.col("end"), F.lit(True)))
    return keyed.join(hits.groupBy("__row").agg(F.collect_set("id").alias(out)), "__row").drop("__row")


def with_matched_rules(posts: DataFrame, rules: DataFrame, out: str = "matched_rules", **options) -> DataFrame:
    """``with_rule_ids`` with the number of distinct rules in place of their ids."""
    return with_rule_ids(posts, rules, out=out, **options).withColumn(out, F.size(out).cast("int"))
