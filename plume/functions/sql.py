"""Text functions callable by name from Spark SQL.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN <expr>``)
whose bodies are built-in expressions, so the analyzer inlines them into
the plan: they run in the JVM, on tables and on streams, with no Python
worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plume.functions import patterns as P
from plume.functions.text import DEFAULT_MAX_MATCHES, default_stop_words
from plume.operators.dictionaries import InlineLookup, base_forms, inline_lookup, irregular_forms


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _raw(pattern: str) -> str:
    return "r'" + pattern + "'"


def lookup_sql(lookup: InlineLookup, key: str) -> str:
    """SQL for ``lookup.get(key)``: the key's bucket map, then the key within it."""
    maps = []
    for entries in lookup.buckets:
        pairs = ", ".join(f"{sql_string(lookup.keys[i])}, {sql_string(str(lookup.values[i]))}" for i in entries)
        maps.append(f"map({pairs})" if pairs else "map()")
    if len(maps) == 1:
        return f"try_element_at({maps[0]}, {key})"
    return f"try_element_at(try_element_at(array({', '.join(maps)}), pmod(hash({key}), {len(maps)}) + 1), {key})"


#: What the regular endings of a verb form leave as possible base forms: an ending, and what takes its place.
ENDINGS = {"": [""], "s": [""], "es": [""], "ed": ["", "e"], "ing": ["", "e"], "ies": ["y"]}


def base_form_sql(bases: list[str], irregular: InlineLookup, token: str) -> str:
    """SQL for the base form of ``token``, null when unknown.

    An irregular form gives its own base.  Otherwise every regular ending
    is taken off, and the shortest, then alphabetically first result that
    is a known base form wins.  Only base forms and irregular forms are
    stored, not the regular forms.
    """
    candidates = []
    for ending, replacements in ENDINGS.items():
        stem = f"left({token}, char_length({token}) - {len(ending)})"
        for new in replacements:
            base = f"concat({stem}, '{new}')" if new else stem
            candidates.append(f"if(endswith({token}, '{ending}'), {base}, null)" if ending else token)
    known = ", ".join(sql_string(b) for b in bases) or "null"
    found = f"filter(array({', '.join(candidates)}), b -> b IN ({known}))"
    regular = f"array_min(transform({found}, b -> struct(char_length(b) AS len, b AS base))).base"
    return f"coalesce({lookup_sql(irregular, token)}, {regular})" if len(irregular) else regular


def register_text_functions(
    spark: SparkSession,
    lemma_bases: DataFrame | None = None,
    lemma_exceptions: DataFrame | None = None,
    max_matches: int = DEFAULT_MAX_MATCHES,
) -> list[str]:
    """Register strip_markup, clean_text, tokenize, remove_stop_words and, given the dictionary tables, lemmatize.

    A function cannot join, so ``lemmatize`` holds the base forms and the
    irregular forms of verbs; regular endings are taken off by rule.
    Returns the registered names.
    """
    strip = f"array_join(split(s, {_raw(P.NOISE)}, {max_matches + 1}), '')"
    ws = P.ASCII_WS_CLASS
    clean = f"regexp_replace(regexp_replace({strip}, {_raw(P.NON_ASCII)}, ''), {_raw(f'^[{ws}]+|[{ws}]+\\z')}, '')"
    stops = ", ".join(sql_string(w) for w in sorted({w.lower() for w in default_stop_words()}))
    bodies = {
        "strip_markup": ("s STRING", "STRING", strip),
        "clean_text": ("s STRING", "STRING", clean),
        "tokenize": ("s STRING", "ARRAY<STRING>", f"regexp_extract_all(lower(s), {_raw(f'[^{ws}]+')}, 0)"),
        "remove_stop_words": ("a ARRAY<STRING>", "ARRAY<STRING>", f"filter(a, t -> NOT lower(t) IN ({stops}))"),
    }
    if lemma_bases is not None and lemma_exceptions is not None:
        bases = sorted(r["base"] for r in base_forms(lemma_bases).collect())
        forms = irregular_forms(lemma_exceptions)
        irregular = inline_lookup(forms, "form", "lemma", max_entries=forms.count())
        bodies["lemmatize"] = (
            "a ARRAY<STRING>",
            "ARRAY<STRING>",
            f"transform(a, t -> coalesce({base_form_sql(bases, irregular, 't')}, t))",
        )
    for name, (params, returns, body) in bodies.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(bodies)
