"""Joins and per-key aggregations that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.columns import ColumnOrName
from hourloom.functions.numbers import DAY_MS, MAX_INTEGER
from hourloom.scratch import materialize


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    grouped by the join key needs no shuffle, so a plain join to it leaves a hot key in one task. Null-safe
    equality hashes the keys differently, which forces a separate shuffle of that (smaller) side.
    Spark still broadcasts `right` when it is below the broadcast threshold.

    `how` must be `inner` or a left join type. The result keeps the key columns of `left`.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    right = (
        right if nulls_match else right.dropna(subset=list(keys))
    ).withColumnsRenamed(aliases)
    on = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right, on if condition is None else [*on, condition], how).drop(
        *aliases.values()
    )


def range_join(
    df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join `df` to `ranges` on `keys` where `start_ms` is between `from_ms` and `to_ms`, inclusive.

    Each range is exploded into the time bins it overlaps, and the bin is added to the join key. A row is thus
    compared only with nearby ranges, once each, and a hot key is spread across bins. The bin size is the mean
    range length (computed eagerly, at least a day), so `ranges` grows at most threefold even if some are very long.
    """
    lower = F.greatest("from_ms", F.lit(-MAX_INTEGER))
    upper = F.least("to_ms", F.lit(MAX_INTEGER))
    ranges = ranges.filter(lower <= upper)
    bin_ms = ranges.agg(
        F.greatest(F.avg((upper - lower).cast("double")), F.lit(DAY_MS))
    ).first()[0]
    bins = F.explode(F.sequence(F.floor(lower / bin_ms), F.floor(upper / bin_ms)))
    in_range = F.col("start_ms").between(F.col("from_ms"), F.col("to_ms"))
    return skew_join(
        df.withColumn("_bin", F.floor(F.col("start_ms") / bin_ms)),
        ranges.withColumn("_bin", bins),
        [*keys, "_bin"],
        how,
        in_range if condition is None else in_range & condition,
    ).drop("_bin")


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable, order_by: ColumnOrName
) -> DataFrame:
    # Aggregate each column separately rather than as a struct, so unused columns are still pruned from the scan.
    agg_exprs = [
        agg_func(column, order_by).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return each key's row with the highest `order_by` (must be unique per key), using map-side aggregation."""
    return _pick_per_key(df, keys, F.max_by, order_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return each key's row with the lowest `order_by` (must be unique per key), using map-side aggregation."""
    return _pick_per_key(df, keys, F.min_by, order_by)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """The first `count` rows of each key, numbered from 1 in the column `rank`.

    Spark applies a limit on `row_number` before the shuffle too, so each task sends at most `count` rows
    of a key, for counts up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group-level aggregates onto each row. Unlike a window, this does not send a whole group to one task."""
    df = materialize(df)
    aggregated = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return skew_join(df, aggregated, keys, nulls_match=True)
