"""Helpers for handling columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return a `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown so an expensive value is computed once per row.

    Spark inlines a projected expression into every filter pushed below it, once per reference. Filters on a
    generator's output cannot be pushed through it, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` as one expression that evaluates `value` once, however often `func` references it."""
    return F.transform(F.array(value), func)[0]
