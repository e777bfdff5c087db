"""Skew-resistant running sums, lags, row numbers and exact quantiles within groups.

A window function sorts each group in a single Spark task, which does not scale to hot keys such as a
shared login or a catch-all task. Instead, rows are range-partitioned by group and sort columns into
slices of roughly equal size, so a large group spans many slices. Windows are evaluated per slice, and
the partial results of groups that span slices are merged using one summary row per slice.

`order_by` must uniquely identify each row within its group. Slices are materialized eagerly, at call time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourloom.functions.columns import ColumnOrName
from hourloom.operators.joins import skew_join
from hourloom.scratch import materialize

_SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """A window function that can be evaluated slice by slice.

    `over` applies the function to a value over a window. `condense` aggregates a slice's values, given
    their sort keys, into a summary for the other slices. `merge` combines the within-slice result with
    the cross-slice result, either of which may be null.
    """

    value: ColumnOrName
    over: Callable[[ColumnOrName, WindowSpec], Column]
    condense: Callable[[ColumnOrName, Column], Column]
    merge: Callable[[Column, Column], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` over the group's preceding rows. The first row gets 0."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.sum(column).over(_before(window)),
        condense=lambda column, _: F.sum(column),
        merge=lambda partial, carry: F.coalesce(partial, F.lit(0))
        + F.coalesce(carry, F.lit(0)),
    )


def running_count_before() -> RunningAggregate:
    """Count the group's preceding rows, giving a 0-based row index."""
    return running_sum_before(F.lit(1))


def group_total(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` over the whole group."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.sum(column).over(_with_unbounded_frame(window)),
        condense=lambda column, _: F.sum(column),
        merge=lambda partial, total: F.coalesce(total, partial),
    )


def running_max_before(value: ColumnOrName) -> RunningAggregate:
    """Compute the maximum `value` over the group's preceding rows. The first row gets null."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.max(column).over(_before(window)),
        condense=lambda column, _: F.max(column),
        merge=F.greatest,
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Lag `columns` by one row, as a struct. The group's first row gets null."""
    return RunningAggregate(
        F.struct(*columns),
        lambda column, window: F.lag(column).over(window),
        F.max_by,
        F.coalesce,
    )


@dataclass(frozen=True)
class _OrderedScan:
    """A three-phase prefix scan over rows grouped by `keys` and sorted ascending by `order`."""

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` into numbered slices.

        Range boundaries are sampled, so the result is materialized before two query plans read it.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )

    def within_slices(
        self, sliced: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute partial `aggregates` for each group within each slice."""
        window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)
        return sliced.withColumns(
            {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
        )

    def across_slices(
        self, partials: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Merge the partial results of `within_slices` with the summaries of the group's other slices."""
        slice_keys = [*self.keys, _SLICE_COLUMN]
        carry = {name: f"_far_{name}" for name in aggregates}
        summaries = partials.groupBy(*slice_keys).agg(
            *[
                agg.condense(agg.value, F.struct(*self.order)).alias(carry[name])
                for name, agg in aggregates.items()
            ]
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_values = summaries.select(
            *slice_keys,
            *[
                agg.over(carry[name], window).alias(carry[name])
                for name, agg in aggregates.items()
            ],
            F.count("*").over(_with_unbounded_frame(window)).alias("_slices"),
        )
        # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most
        # two rows per shuffle partition.
        spanning_groups = F.broadcast(
            carry_values.filter(F.col("_slices") > 1).drop("_slices")
        )
        return (
            skew_join(partials, spanning_groups, slice_keys, nulls_match=True)
            .withColumns(
                {
                    name: agg.merge(F.col(name), F.col(carry[name]))
                    for name, agg in aggregates.items()
                }
            )
            .drop(*carry.values())
        )

    def scan(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Partition `df` into slices, compute partial aggregates and merge them across slices."""
        return self.across_slices(
            self.within_slices(self.cut(df), aggregates), aggregates
        )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, grouping by `keys` and sorting ascending by `order_by`."""
    return _OrderedScan(keys, order_by).scan(df, aggregates).drop(_SLICE_COLUMN)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `first`, sorted ascending by `order_by`. Rows are shuffled only once."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # These ids are consecutive within a slice, so a per-slice offset makes them consecutive globally.
    sliced = materialize(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    sizes = sliced.groupBy(_SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.min(name).alias("lowest")
    )
    preceding_count = F.sum("size").over(
        _before(Window.partitionBy(F.lit(True)).orderBy(_SLICE_COLUMN))
    )
    offsets = sizes.select(
        _SLICE_COLUMN,
        (F.coalesce(preceding_count, F.lit(0)) - F.col("lowest")).alias("_shift"),
    )
    with_offsets = skew_join(sliced, F.broadcast(offsets), [_SLICE_COLUMN])
    return with_offsets.withColumn(name, F.col(name) + F.col("_shift") + first).drop(
        _SLICE_COLUMN, "_shift"
    )


def assign_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_start: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add `segment_no`, the group's running count of rows where `is_start` is true, including the current row.

    `is_start` may reference the columns defined by `aggregates`. Both scans share one partitioning and one sort.
    """
    scanner = _OrderedScan(keys, order_by)
    counter = {"_opened": running_sum_before("_opens")}
    flagged = (
        scanner.scan(df, aggregates)
        .withColumn("_opens", is_start.cast("int"))
        .drop(*aggregates)
    )
    counted = scanner.across_slices(
        materialize(scanner.within_slices(flagged, counter)), counter
    )
    return counted.select(
        *df.columns, (F.col("_opened") + F.col("_opens")).alias("segment_no")
    )


def assign_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    label_cols: Sequence[str],
) -> DataFrame:
    """Add a 1-based `segment_no` for each run of consecutive rows with equal `label_cols` (null-safe)."""
    label_changed = ~F.col("_previous").eqNullSafe(F.struct(*label_cols))
    return assign_segments(
        df, keys, order_by, label_changed, _previous=previous_row(*label_cols)
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value of `value_col`.

    Each row has the value's frequency (`copies`), the number of rows with a smaller value (`below`) and
    the group size (`population`).
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    return scan(
        counts,
        keys,
        [value_col],
        below=running_sum_before("copies"),
        population=group_total("copies"),
    )


def exact_quantile(value_col: str, percent: int) -> Column:
    """Aggregate `compute_value_ranks` output to the value at ascending rank ceil(percent * population / 100)."""
    reaches_rank = (F.col("below") + F.col("copies")) * 100 >= F.col(
        "population"
    ) * percent
    return F.min(F.when(reaches_rank, F.col(value_col)))
