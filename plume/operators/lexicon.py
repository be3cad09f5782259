"""Lemmatizing token lists and scoring them with a polarity lexicon.

Both steps look every token up in a dictionary.  Small dictionaries are
embedded in the plan (``InlineLookup``) and applied with ``transform``:
a narrow, stateless projection that needs no shuffle and also runs on
streams.  A dictionary too large to embed is applied by exploding the
token lists with their positions, joining to the dictionary (Spark
broadcasts it or shuffles both sides, by its size) and regrouping the
tokens by a row key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.operators.dictionaries import (
    DEFAULT_MAX_INLINE_ENTRIES,
    InlineLookup,
    inline_lookup,
    term_weights,
    verb_forms,
)

POLARITY_DECIMALS = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lemmatize(tokens: Column | str, forms: InlineLookup) -> Column:
    """Replace each token by its base form; unknown tokens pass through; order and length kept."""
    return F.transform(_col(tokens), lambda t: F.coalesce(forms.get(t), t))


def _mean_of_known(weights: Column) -> Column:
    """Mean of the non-null elements in one pass; 0.0 when there are none, null for a null array."""
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n"))

    def step(acc: Column, w: Column) -> Column:
        return F.when(w.isNull(), acc).otherwise(F.struct((acc["total"] + w).alias("total"), (acc["n"] + 1).alias("n")))

    def finish(acc: Column) -> Column:
        return F.when(acc["n"] == 0, F.lit(0.0)).otherwise(acc["total"] / acc["n"])

    return F.round(F.aggregate(weights, start, step, finish), POLARITY_DECIMALS)


def polarity(lemmas: Column | str, weights: InlineLookup) -> Column:
    """Mean weight of the lemmas the lexicon knows (repeats count), 0.0 when none, rounded."""
    return _mean_of_known(F.transform(_col(lemmas), lambda t: weights.get(t)))


def lexicon_matches(lemmas: Column | str, weights: InlineLookup) -> Column:
    """Number of lemmas the lexicon knows (repeats count)."""
    return F.size(F.filter(_col(lemmas), lambda t: weights.contains(t)))


@dataclass
class Lexicons:
    """Resolved verb forms and term weights, inline when small enough."""

    forms: DataFrame
    weights: DataFrame
    forms_inline: InlineLookup | None
    weights_inline: InlineLookup | None

    @classmethod
    def build(
        cls,
        lemma_bases: DataFrame,
        lemma_exceptions: DataFrame,
        polarity_lexicon: DataFrame,
        max_inline_entries: int = DEFAULT_MAX_INLINE_ENTRIES,
    ) -> "Lexicons":
        forms = verb_forms(lemma_bases, lemma_exceptions)
        weights = term_weights(polarity_lexicon)
        return cls(
            forms,
            weights,
            inline_lookup(forms, "form", "lemma", max_inline_entries),
            inline_lookup(weights, "term", "weight", max_inline_entries),
        )

    @property
    def inline(self) -> bool:
        return self.forms_inline is not None and self.weights_inline is not None


def with_lemmas(df: DataFrame, tokens: str, out: str, lex: Lexicons) -> DataFrame:
    """Add ``out``: the lemmatized ``tokens``."""
    if lex.forms_inline is not None:
        return df.withColumn(out, lemmatize(tokens, lex.forms_inline))
    return lemmatize_by_join(df, tokens, out, lex.forms)


def with_polarity(df: DataFrame, lemmas: str, out: str, lex: Lexicons) -> DataFrame:
    """Add ``out``: the lexicon polarity of ``lemmas``."""
    if lex.weights_inline is not None:
        return df.withColumn(out, polarity(lemmas, lex.weights_inline))
    return polarity_by_join(df, lemmas, out, lex.weights)


def lemmatize_by_join(df: DataFrame, tokens: str, out: str, forms: DataFrame) -> DataFrame:
    """``with_lemmas`` for a table of forms of any size."""
    return map_tokens_by_join(df, tokens, out, forms, "form", "lemma", keep_unmatched=True)


def polarity_by_join(df: DataFrame, lemmas: str, out: str, weights: DataFrame) -> DataFrame:
    """``with_polarity`` for a table of weights of any size."""
    weights_col = "__plume_weights"
    mapped = map_tokens_by_join(df, lemmas, weights_col, weights, "term", "weight", keep_unmatched=False)
    return mapped.withColumn(out, _mean_of_known(F.col(weights_col))).drop(weights_col)


def map_tokens_by_join(
    df: DataFrame, tokens: str, out: str, table: DataFrame, key: str, value: str, keep_unmatched: bool
) -> DataFrame:
    """Map every element of an array column through a dictionary table by a join.

    Each row gets a key, its tokens are exploded with their positions,
    joined to the dictionary and collected back in position order.  Other
    columns ride along and are restored with ``any_value`` (they are equal
    within a row key).  Null arrays stay null and empty arrays stay empty.
    """
    row_key, pos, tok, mapped = "__plume_row", "__plume_pos", "__plume_tok", "__plume_val"
    others = [c for c in df.columns if c != out]
    keyed = df.withColumn(row_key, F.monotonically_increasing_id())
    exploded = keyed.select(
        *others, row_key, F.col(tokens).isNull().alias("__plume_null"), F.posexplode_outer(tokens).alias(pos, tok)
    )
    side = table.select(F.col(key).alias("__plume_key"), F.col(value).alias(mapped))
    joined = exploded.join(side, exploded[tok] == side["__plume_key"], "left")
    element = F.coalesce(F.col(mapped), F.col(tok)) if keep_unmatched else F.col(mapped)
    pieces = F.collect_list(F.when(F.col(pos).isNotNull(), F.struct(F.col(pos).alias("p"), element.alias("v"))))
    grouped = joined.groupBy(row_key).agg(
        *[F.any_value(c).alias(c) for c in others],
        F.any_value("__plume_null").alias("__plume_null"),
        F.array_sort(pieces).alias("__plume_pieces"),
    )
    values = F.transform(F.col("__plume_pieces"), lambda s: s["v"])
    return grouped.select(*others, F.when(~F.col("__plume_null"), values).alias(out))
