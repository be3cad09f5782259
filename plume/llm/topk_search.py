"""Exact top-k inner-product search with block-at-a-time pruning."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plume.tables import materialize

#: Queries and candidates that meet in one task, and candidates per block.
CELL_QUERIES = 4096
CELL_CANDIDATES = 8192
BLOCK = 64

#: Sums of products below this are exact in double precision.
EXACT = float(1 << 53)


def usable(vector: Column) -> Column:
    """Whether a vector and all of its components are there and finite."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~wrong


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer components as doubles; shorter vectors end in zeros."""
    found = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        found[row, : len(vector)] = vector
    return found


def _blocks(matrix: np.ndarray) -> np.ndarray:
    """An order of the rows that puts similar ones next to each other, so that blocks have low maxima."""
    seeds = matrix[np.random.default_rng(0).integers(len(matrix), size=64)]
    return np.argsort((matrix @ seeds.T).argmax(axis=1), kind="stable")


def search_cell(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best candidates of one cell, never itself.

    Candidates lie in blocks with the least and greatest value of every
    component.  A query adds up, over its components, the greatest product
    that a block could hold, visits the blocks from the highest sum down,
    and stops once a block's sum is below its k-th best score.
    """
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or candidates.empty:
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
    width = max(queries["vector"].map(len).max(), candidates["vector"].map(len).max())
    matrix = _matrix(candidates["vector"], width)
    asked = _matrix(queries["vector"], width)
    order = _blocks(matrix)
    matrix, ids = matrix[order], candidates["id"].to_numpy()[order]
    if width and np.abs(asked).max() * np.abs(matrix).max() * width >= EXACT:
        matrix, asked = matrix.astype(object), asked.astype(object)  # whole numbers of any size
        matrix, asked = np.vectorize(int)(matrix), np.vectorize(int)(asked)
    starts = np.arange(0, len(matrix), BLOCK)
    low, high = np.minimum.reduceat(matrix, starts), np.maximum.reduceat(matrix, starts)
    bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    found = []
    for query, own, bound in zip(queries["id"].tolist(), asked, bounds, strict=True):
        best: list[tuple[int, int]] = []  # score and minus id, best first
        for b in np.argsort(-bound, kind="stable").tolist():
            if len(best) == k and bound[b] < best[-1][0]:
                break
            at = slice(b * BLOCK, (b + 1) * BLOCK)
            scores = matrix[at] @ own
            if len(best) == k:
                near = np.flatnonzero(scores >= best[-1][0])
            else:
                near = np.arange(len(scores))
            rows = [(int(scores[i]), -int(ids[at][i])) for i in near.tolist() if ids[at][i] != query]
            if rows:
                best = sorted(best + rows, reverse=True)[:k]
        found += [(query, -minus, score) for score, minus in best]
    return pd.DataFrame(found, columns=columns, dtype="int64")


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Vectors hold whole numbers; shorter ones count as ending in zeros.  A
    query never finds its own id.  Ties go to the smaller id, and a query
    with fewer than ``k`` candidates gets them all.  Vectors that are null
    or hold null, NaN or infinite components, and rows without an id, take
    no part.  Repeated rows count as one.  Other columns are ignored.

    Queries and candidates are dealt to a grid of cells, each of bounded
    size.  A cell searches its candidates through blocks, and only its best
    ``k`` per query are merged.
    """

    def vectors(df: DataFrame) -> DataFrame:
        held = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return materialize(held.where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id"]), "search-vectors")

    asked, held = vectors(queries), vectors(candidates)
    rows = max(1, math.ceil(asked.count() / CELL_QUERIES))
    columns = max(1, math.ceil(held.count() / CELL_CANDIDATES))

    def side(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    def cell(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return search_cell(left, right, k)

    found = (
        side(asked, "row", rows, "column", columns)
        .groupBy("row", "column")
        .cogroup(side(held, "column", columns, "row", rows).groupBy("row", "column"))
        .applyInPandas(cell, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
