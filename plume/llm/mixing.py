"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plume.llm.text import WORD
from plume.tables import materialize

#: Documents of a source whose order one task works out.
CELL_DOCUMENTS = 2_000


def repeating_weights(documents: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """``source, weight``: ``weights`` dealt in turn to the sources in code-point order, null last.

    There is one row per source, and only those rows are numbered in one task.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    values = F.array(*(F.lit(float(w)) for w in weights))
    sources = documents.select(F.col(source_col).alias("source")).distinct()
    return sources.select("source", F.get(values, number % len(weights)).alias("weight"))


def water_level(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """The level L at which the targets ``min(weight * L, max_epochs * size)`` add up to ``budget``.

    Each round clamps the sources that the last level overfills and shares
    what is left among the others by weight.  Only two sums reach the
    driver.  Where the budget exceeds all caps the level is infinite.
    """
    level, cap = 0.0, F.col("source_size") * max_epochs
    while True:
        full = (F.col("weight") * F.lit(level) >= cap) & (F.lit(level) > 0) | (cap == 0)
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        if not weight:
            return float("inf")
        if (higher := (budget - taken) / weight) <= level * (1 + 1e-12):
            return level
        level = higher


def _order(id_col: str, seed: int) -> Column:
    """A document's place in its source's seeded order, which depends on its id alone."""
    return F.struct(F.xxhash64(F.lit(seed), id_col).alias("draw"), F.col(id_col).alias("id"))


def mixing_plan(
    sized: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int
) -> DataFrame:
    """Per source its target and which documents it repeats.

    Returns ``source, source_size, target, whole, last, extra``.

    ``sized`` has ``doc_id, source, size``.  Every document of a source is
    taken ``whole`` times, and once more if it comes no later than ``last``
    in the source's seeded order, up to which the running size fits the
    target, or if it is ``extra``, the later one that best fills the gap.
    Running sizes are summed within cells of bounded size and over cells, so
    a source of any size is spread out.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    budget = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    sources = materialize(
        totals.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named"), "mix-sources"
    )
    level = water_level(sources, budget, max_epochs)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    target = F.when(F.col("weight") > 0, F.least(F.col("weight") * F.lit(level), cap)).otherwise(0.0)
    plan = sources.withColumn("target", F.when(cap > 0, target).otherwise(0.0))
    plan = plan.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).drop("weight")

    named = plan.select(F.col("source").alias("named"), F.ceil(F.col("n") / CELL_DOCUMENTS).alias("cells"), "rest")
    placed = sized.withColumn("place", _order("doc_id", seed)).join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    part = F.col("place.draw") / F.lit(2.0**64) + 0.5
    placed = placed.withColumn("cell", F.least(F.floor(part * F.col("cells")), F.col("cells") - 1))
    cells = placed.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(F.col("source").alias("named"), F.col("cell").alias("at"), F.coalesce(F.sum("cell_size").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "cell").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    running = placed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        cells, F.col("source").eqNullSafe(F.col("named")) & (F.col("cell") == F.col("at"))
    )
    running = running.select("source", "size", "place", "rest", (F.col("before") + F.col("within") + F.col("size")).alias("sum"))
    running = materialize(running, "mixing-order")
    fits = (F.col("rest") > 0) & (F.col("sum") <= F.col("rest"))  # else empty documents fit a source at its cap
    taken = running.groupBy(F.col("source").alias("named")).agg(
        F.max(F.when(fits, F.col("place"))).alias("last"), F.coalesce(F.max(F.when(fits, F.col("sum"))), F.lit(0)).alias("taken")
    )
    taken = materialize(taken, "mixing-takes")
    left = running.where(~fits).join(taken, F.col("source").eqNullSafe(F.col("named"))).withColumn("gap", F.col("rest") - F.col("taken"))
    nearest = left.where(F.abs(F.col("gap") - F.col("size")) < F.col("gap")).groupBy(F.col("source").alias("nearest_to"))
    nearest = nearest.agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "place"))["place"].alias("extra"))
    return (
        plan.join(taken, F.col("source").eqNullSafe(F.col("named")), "left")
        .join(nearest, F.col("source").eqNullSafe(F.col("nearest_to")), "left")
        .select("source", "source_size", "target", "whole", "last", "extra")
    )


def mix_sources(
    documents: DataFrame,
    weights: list[float],
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``documents`` plus ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each one.

    A document's size is its number of words.  The mix holds ``share`` times
    all sizes, divided by ``repeating_weights``; no source is taken more than
    ``max_epochs`` times, and what that leaves over goes to the others by
    weight.  Sources are repeated whole, and the fraction that remains is a
    seeded choice of whole documents that comes as near to the target as one
    more or less allows.

    Null texts have size 0.  A null source is a source of its own.  Rows
    that repeat an id are taken equally often, null ids included.  Columns that already have
    one of the new names are replaced.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    columns = [F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")]
    sized = materialize(documents.select(*columns), "document-sizes")
    plan = mixing_plan(sized, repeating_weights(sized, weights), share, max_epochs, seed)
    plan = materialize(plan.withColumnsRenamed({c: f"__{c}" for c in plan.columns}), "mixing-plan")
    kept = documents.drop("size", "source_size", "target", "copies")
    place = _order(id_col, seed)
    again = F.coalesce(place <= F.col("__last"), F.lit(False)) | F.coalesce(place == F.col("__extra"), F.lit(False))
    return kept.join(plan, F.col(source_col).eqNullSafe(F.col("__source"))).select(
        *(kept[c] for c in kept.columns),
        size.alias("size"),
        F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"),
        (F.col("__whole") + again.cast("int")).alias("copies"),
    )
