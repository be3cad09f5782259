"""Small expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    Inside a higher-order function's lambda, a reference to an outer
    expression is evaluated again for every element.  Passing the value
    through a one-element ``transform`` binds it to a lambda variable, so
    ``body`` can use it any number of times at the cost of one evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column ``name`` holding ``value``, evaluated once per row.

    Catalyst pushes a filter below the projection that defines the column
    it tests, copying the column's whole expression into the filter, so an
    expensive value would be computed twice.  A one-element generator
    yields the same rows, but filters on its output stay above it.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
