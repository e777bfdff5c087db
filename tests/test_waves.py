"""Tests that API calls are split into batches that each scan only their own part of the input."""

from pyspark.sql import functions as F

from hourloom.sources.service import iter_call_batches
from tests.builders import collect_sorted


def create_task_requests_df(spark, count):
    return spark.range(count).select(F.format_string("task/%d", "id").alias("path"))


def get_scanned_row_count(df):
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_every_call_is_in_exactly_one_batch(spark):
    calls_df = create_task_requests_df(spark, 700)
    batches = [collect_sorted(batch) for batch in iter_call_batches(calls_df, 100)]
    assert len(batches) == 7 and all(50 < len(batch) < 150 for batch in batches)
    assert sorted(call for batch in batches for call in batch) == sorted(
        collect_sorted(calls_df)
    )


def test_empty_input_yields_one_empty_batch(spark):
    assert [
        batch.collect()
        for batch in iter_call_batches(create_task_requests_df(spark, 0), 100)
    ] == [[]]


def test_reading_one_batch_avoids_full_scan(spark):
    first_batch = next(
        iter_call_batches(create_task_requests_df(spark, 1_000_000), 1000)
    )
    assert 0 < first_batch.count() <= get_scanned_row_count(first_batch) <= 40_000


def test_fast_batches_grow_and_preserve_call_order(spark):
    calls_df = create_task_requests_df(spark, 700)
    batches = [
        collect_sorted(batch)
        for batch in iter_call_batches(calls_df, 10, wave_seconds=3600)
    ]
    assert [len(batch) for batch in batches] == [10, 80, 610]
    assert [call for batch in batches for call in batch] == collect_sorted(calls_df)


def test_slow_batches_keep_initial_size(spark):
    assert [
        batch.count()
        for batch in iter_call_batches(
            create_task_requests_df(spark, 30), 10, wave_seconds=1e-6
        )
    ] == [10, 10, 10]
