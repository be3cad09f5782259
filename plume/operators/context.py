"""Scoring raw post text in context: negation, intensifiers, capitals and exclamation marks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.functions import patterns as P
from plume.functions.expr import with_computed
from plume.operators.dictionaries import inline_lookup, normalised, term_weights
from plume.operators.lexicon import POLARITY_DECIMALS, map_tokens_by_join

NEGATIONS = ["not", "no", "never"]
#: Words before a scored word that change its strength or sign.
REACH = 3
CAPITALS, INTENSIFIER, NEGATION = 0.733, 0.293, -0.74
EXCLAMATION, MOST_EXCLAMATIONS = 0.292, 4
#: The summed strength is squeezed into -1 to 1 by s / sqrt(s * s + SQUEEZE).
SQUEEZE = 15
LEAST_COMPOUND = 0.05


def context_terms(polarity_lexicon: DataFrame) -> DataFrame:
    """``term, weight, intensifies``: weight 0 for terms that only intensify."""
    strong = (F.col("pos") == "r") & (F.col("intensity") > 1)
    intensifiers = polarity_lexicon.groupBy(normalised("term").alias("term")).agg(F.coalesce(F.bool_or(strong), F.lit(False)).alias("intensifies"))
    weights = term_weights(polarity_lexicon)
    weight = F.round(F.coalesce("weight", F.lit(0.0)), POLARITY_DECIMALS)
    return weights.join(intensifiers, "term").select("term", F.when(F.col("intensifies"), 0.0).otherwise(weight).alias("weight"), "intensifies")


def score_in_context(posts: DataFrame, polarity_lexicon: DataFrame, text_col: str = "tweet_text") -> DataFrame:
    """Add ``compound`` (-1 to 1) and ``sentiment`` to posts whose text is not null.

    A word with a weight counts more in capitals (where other words are not)
    and after intensifiers; each negation among the ``REACH`` words before
    turns and weakens it.  Exclamation marks strengthen the whole post.
    """
    spaces, marks = P.UNICODE_WS_CLASS, r"!-/:-@\[-`{-~"
    pieces = F.transform(F.split(text_col, f"[{spaces}]+"), lambda x: F.regexp_replace(x, f"^[{marks}]+|[{marks}]+$", ""))
    df = with_computed(posts, "__pieces", F.filter(pieces, lambda x: x != ""))
    df = with_computed(df, "__words", F.transform("__pieces", F.lower))

    # one number per word: its weight, or 2 for an intensifier, as weights lie in -1 to 1
    terms = context_terms(polarity_lexicon).select("term", F.when(F.col("intensifies"), 2.0).otherwise(F.col("weight")).alias("value"))
    inline = inline_lookup(terms, "term", "value")
    if inline is None:
        df = map_tokens_by_join(df, "__words", "__values", terms, "term", "value", keep_unmatched=False)
    elif len(inline):
        df = with_computed(df, "__values", F.transform("__words", lambda w: inline.get(w)))
    else:
        df = df.withColumn("__values", F.transform("__words", lambda w: F.lit(None).cast("double")))

    def has_lower(x: Column) -> Column:
        return x.rlike(r"\p{Ll}")

    def described(word: Column, i: Column) -> Column:
        value = F.coalesce(F.get("__values", i), F.lit(0.0))
        negates = word.isin(NEGATIONS) | word.endswith("n't")
        return F.struct(
            F.when(negates | (value == 2), 0.0).otherwise(value).alias("weight"),
            (~has_lower(F.get("__pieces", i))).alias("capitals"),
            negates.alias("negates"),
            (~negates & (value == 2)).alias("intensifies"),
        )

    df = with_computed(df, "__mixed", F.exists("__pieces", has_lower))
    df = with_computed(df, "__described", F.transform("__words", described))

    def valence(word: Column, i: Column) -> Column:
        earlier = F.slice("__described", F.greatest(i - REACH + 1, F.lit(1)), F.least(i, F.lit(REACH)))
        strength = (
            4 * F.abs(word["weight"])
            + F.when(word["capitals"] & F.col("__mixed"), CAPITALS).otherwise(0.0)
            + INTENSIFIER * F.size(F.filter(earlier, lambda e: e["intensifies"]))
        )
        turned = F.pow(F.lit(NEGATION), F.size(F.filter(earlier, lambda e: e["negates"])))
        return F.when(word["weight"] == 0, 0.0).otherwise(strength * F.signum(word["weight"]) * turned)

    total = F.round(F.aggregate(F.transform("__described", valence), F.lit(0.0), lambda a, v: a + v), POLARITY_DECIMALS)
    df = with_computed(df, "__sum", total)
    shouts = F.least(F.char_length(F.regexp_replace(text_col, "[^!]", "")), F.lit(MOST_EXCLAMATIONS))
    df = with_computed(df, "__s", F.col("__sum") + F.signum("__sum") * EXCLAMATION * shouts)
    df = df.withColumn("compound", F.col("__s") / F.sqrt(F.col("__s") * F.col("__s") + SQUEEZE))
    c = F.col("compound")
    label = F.when(c >= LEAST_COMPOUND, "positive").when(c <= -LEAST_COMPOUND, "negative").otherwise("neutral")
    return df.select(*posts.columns, "compound", label.alias("sentiment"))
