"""Connected components, within a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.tables import materialize


def union(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (each entry's smallest known partner) after also joining ``a[i]`` with ``b[i]`` for every i."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return label
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        label = label.copy()
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(label, further := label[label]):
            label = further


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of the pairs ``a, b`` of longs; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then ties its smaller neighbours and
    itself to it.  Each round is one written table, so a lost executor costs
    no more than the current round.
    """
    a, b = F.col("a"), F.col("b")
    edges = pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a != b).distinct()
    edges = materialize(edges, "component-edges")
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(low, "a")
        small = tied.select(b.alias("a"), F.col("least").alias("b")).union(tied.select("a", F.col("least").alias("b")))
        edges = materialize(small.where(a != b).distinct(), "component-edges")
    return edges.select(a.alias("node"), b.alias("component")).union(edges.select(b, b).distinct())
