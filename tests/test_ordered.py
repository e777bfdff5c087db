"""Test that sliced scans match standard window functions regardless of slice boundaries."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourloom.operators import ordered
from tests.builders import collect_sorted, session_settings


@pytest.fixture(params=[1, 7, 60])
def rows(request, cluster_like):
    rng = random.Random(request.param)
    keys = ["hot"] * 6 + [None, "", "a", "b"]
    data = [
        (rng.choice(keys), n, rng.choice([None, -2, 1, 1, 1, 5]))
        for n in rng.sample(range(1, 999), 200)
    ]
    with session_settings(
        cluster_like, {"spark.sql.shuffle.partitions": str(request.param)}
    ):
        yield cluster_like.createDataFrame(
            [*data, ("single", 0, 3)], "key STRING, n INT, value BIGINT"
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_window_functions(rows, keys):
    actual_df = ordered.scan(
        rows,
        keys,
        ["n"],
        position=ordered.running_count_before(),
        so_far=ordered.running_sum_before("value"),
        highest=ordered.running_max_before("value"),
        previous=ordered.previous_row("value"),
        total=ordered.group_total("value"),
    )
    window = Window.partitionBy(*keys).orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.row_number().over(window) - 1,
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.max("value").over(preceding_window),
        F.lag(F.struct("value")).over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_assign_streaks(rows):
    expected = []
    for _, group in groupby(collect_sorted(rows), key=lambda row: row[0]):
        for streak_id, (_, streak) in enumerate(
            groupby(group, key=lambda row: row[2]), start=1
        ):
            expected += [(*row, streak_id) for row in streak]
    assert (
        collect_sorted(ordered.assign_streaks(rows, ["key"], ["n"], ["value"]))
        == expected
    )


def test_exact_quantiles(rows):
    percentiles = (1, 25, 50, 95, 100)
    values_df = rows.select("key", (F.col("n") % 37).alias("value"))
    ranks_df = ordered.compute_value_ranks(values_df, ["key"], "value")
    actual_df = ranks_df.groupBy("key").agg(
        *[ordered.exact_quantile("value", p) for p in percentiles]
    )
    expected = []
    for key, group in groupby(collect_sorted(values_df), key=lambda row: row[0]):
        sorted_values = [value for _, value in group]
        expected.append(
            (
                key,
                *[
                    sorted_values[math.ceil(p * len(sorted_values) / 100) - 1]
                    for p in percentiles
                ],
            )
        )
    assert collect_sorted(actual_df) == expected
