"""Word dictionaries: verb forms for lemmatizing and term weights for scoring.

The dictionary tables are small and do not grow with the corpus.  They
are resolved with Spark into one value per key and then used in one of
two ways:

* ``InlineLookup`` - a map literal embedded in the plan, looked up per
  token inside ``transform``.  Stateless, no shuffle, works on streams
  and inside SQL functions.  Used only when the dictionary has at most
  ``max_entries`` keys, checked when the lookup is built.
* a broadcast or shuffle join (``operators.lexicon``), for dictionaries
  beyond that bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.functions import patterns as P

# Largest dictionary embedded as a map literal.  Beyond this the join path
# is used, so the plan size stays bounded whatever the dictionary holds.
DEFAULT_MAX_INLINE_ENTRIES = 20_000


def sql_literal(value) -> str:
    """Spark SQL literal text for a Python value (string, number, bool, None or list of these)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}L" if not -(2**31) <= value < 2**31 else str(value)
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(sql_literal(v) for v in value)})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literal_array(values, element_type: str) -> Column:
    """A literal array built with one parse on the JVM side."""
    items = ", ".join(f"CAST({sql_literal(v)} AS {element_type})" for v in values)
    return F.expr(f"array({items})") if values else F.array().cast(f"array<{element_type}>")


def normalised(c: Column | str) -> Column:
    """Lower-cased, with leading and trailing white space (any Unicode space) removed."""
    col = F.col(c) if isinstance(c, str) else c
    ws = P.UNICODE_WS_CLASS
    return F.lower(F.regexp_replace(col, f"^[{ws}]+|[{ws}]+$", ""))


def base_forms(lemma_bases: DataFrame, pos: str = "v") -> DataFrame:
    """The distinct base forms of a word class, trimmed and lower-cased: ``(base)``."""
    return (
        lemma_bases.where(F.col("pos") == pos)
        .select(normalised("base").alias("base"))
        .where(F.col("base") != "")
        .distinct()
    )


def _irregular_candidates(lemma_exceptions: DataFrame, pos: str) -> DataFrame:
    return (
        lemma_exceptions.where(F.col("pos") == pos)
        .select(normalised("form").alias("form"), normalised("base").alias("lemma"))
        .where((F.col("form") != "") & (F.col("lemma") != ""))
    )


def irregular_forms(lemma_exceptions: DataFrame, pos: str = "v") -> DataFrame:
    """One base form per irregular form, the shortest, then the alphabetically first: ``(form, lemma)``."""
    best = F.min(F.struct(F.char_length("lemma").alias("len"), "lemma"))
    return _irregular_candidates(lemma_exceptions, pos).groupBy("form").agg(best["lemma"].alias("lemma"))


def verb_forms(lemma_bases: DataFrame, lemma_exceptions: DataFrame, pos: str = "v") -> DataFrame:
    """Resolve every known inflected form to one base form: ``(form, lemma)``.

    Forms of a base ``b`` follow suffix-rule morphology: ``b``; ``b+s``,
    ``b+es``, ``b+ed``, ``b+ing``; for a final ``e`` also ``b+d`` and
    ``b[:-1]+ing``; for a final ``y`` also ``b[:-1]+ies``.  Irregular
    forms from the exception table win over generated ones.  Among
    several candidates the shortest base wins, then the alphabetically
    first.  Form, base and the word class are compared after trimming and
    lower-casing form and base.
    """
    b = F.col("base")
    stem = F.expr("substr(base, 1, char_length(base) - 1)")
    generated = F.concat(
        F.array(b, F.concat(b, F.lit("s")), F.concat(b, F.lit("es")), F.concat(b, F.lit("ed")), F.concat(b, F.lit("ing"))),
        F.when(b.endswith("e"), F.array(F.concat(b, F.lit("d")), F.concat(stem, F.lit("ing")))).otherwise(F.array()),
        F.when(b.endswith("y"), F.array(F.concat(stem, F.lit("ies")))).otherwise(F.array()),
    )
    regular = base_forms(lemma_bases, pos).select(F.explode(generated).alias("form"), b.alias("lemma"), F.lit(1).alias("priority"))
    irregular = _irregular_candidates(lemma_exceptions, pos).withColumn("priority", F.lit(0))
    best = F.min(F.struct("priority", F.char_length("lemma").alias("len"), "lemma"))
    return irregular.unionByName(regular).groupBy("form").agg(best["lemma"].alias("lemma"))


def term_weights(polarity_lexicon: DataFrame) -> DataFrame:
    """One polarity weight per lexicon term: ``(term, weight)``.

    Terms are trimmed and lower-cased.  Rows equal in every column after
    that count once; a term's weight is the mean polarity of its rows,
    whatever their word class.
    """
    distinct = polarity_lexicon.withColumn("term", normalised("term")).dropDuplicates()
    return distinct.groupBy("term").agg(F.avg("polarity").alias("weight"))


# Target number of keys per hash bucket of an inline dictionary.  Spark
# scans a map's keys linearly, so a large dictionary is split by the hash
# of its keys into small maps and a lookup scans only one of them.
KEYS_PER_BUCKET = 8


@dataclass(frozen=True)
class InlineLookup:
    """A small key-to-value dictionary held as literals in the plan.

    ``buckets[i]`` holds the entries whose key satisfies
    ``pmod(hash(key), len(buckets)) == i``, with Spark's own ``hash``, so a
    lookup touches about ``KEYS_PER_BUCKET`` keys however large the
    dictionary is.
    """

    keys: tuple
    values: tuple
    buckets: tuple

    def _bucket_maps(self) -> Column:
        maps = []
        for entries in self.buckets:
            pairs = ", ".join(f"{sql_literal(self.keys[i])}, {sql_literal(self.values[i])}" for i in entries)
            maps.append(f"map({pairs})")
        return F.expr(f"array({', '.join(maps)})")

    def get(self, key: Column) -> Column:
        """Value for ``key``, null when absent."""
        n = len(self.buckets)
        bucket = F.try_element_at(self._bucket_maps(), (F.pmod(F.hash(key), F.lit(n)) + 1).cast("int"))
        return F.try_element_at(bucket, key)

    def contains(self, key: Column) -> Column:
        """True when ``key`` is a dictionary key (a hash-set test)."""
        return key.isin(*self.keys)

    def __len__(self) -> int:
        return len(self.keys)


def inline_lookup(
    table: DataFrame, key: str, value: str, max_entries: int = DEFAULT_MAX_INLINE_ENTRIES
) -> InlineLookup | None:
    """Bring a resolved dictionary into the plan as literals, or ``None`` when it is too large.

    At most ``max_entries + 1`` rows reach the driver, so the size check
    itself is bounded.  Spark computes each key's hash, so the buckets
    agree with the lookup expression.  Keys are sorted so that the same
    dictionary always gives the same plan.
    """
    rows = (
        table.where(F.col(key).isNotNull())
        .select(key, value, F.hash(key).alias("h"))
        .limit(max_entries + 1)
        .collect()
    )
    if len(rows) > max_entries:
        return None
    rows.sort(key=lambda r: r[0])
    n_buckets = max(1, len(rows) // KEYS_PER_BUCKET)
    buckets: list[list[int]] = [[] for _ in range(n_buckets)]
    for i, r in enumerate(rows):
        buckets[r["h"] % n_buckets].append(i)
    return InlineLookup(
        tuple(r[0] for r in rows), tuple(r[1] for r in rows), tuple(tuple(b) for b in buckets)
    )
