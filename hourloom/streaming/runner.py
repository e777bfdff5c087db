"""Shared helpers for running `foreachBatch` queries and maintaining running totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.joins import skew_join
from hourloom.scratch import scratch_scope
from hourloom.session import default_settings
from hourloom.sinks.commit_table import CommitTable
from hourloom.sinks.output import Output

# State is never evicted, so it must be stored on disk instead of the executors' heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    out: Output,
    name: str,
    trigger_interval: str | None = None,
) -> None:
    """Pass each micro-batch and its id to `handle_batch`, resuming from the checkpoint `name` under `out`."""

    def handle_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(out.spark):
            handle_batch(batch, batch_id)

    writer = df.writeStream.foreachBatch(handle_batch_with_cleanup)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        query = writer.start(checkpointLocation=out.path(f"checkpoints/{name}"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_affected_rows(
    table: CommitTable, batch: DataFrame, batch_id: int, keys: list[str] | None = None
) -> DataFrame:
    """Return rows of the pre-batch snapshot whose keys occur in the batch, reading only those keys' partitions."""
    keys = keys or table.keys
    snapshot = table.read(batch_id, table.parts_of(batch) if batch_id else ())
    return skew_join(
        snapshot, batch.select(*keys).distinct(), keys, "left_semi", nulls_match=True
    )


def compute_updated_totals(
    table: CommitTable, increments: DataFrame, batch_id: int
) -> DataFrame:
    """Return the table's pre-batch totals plus the increments, for each key in `increments`."""
    sums = [
        F.sum(column).alias(column)
        for column in table.columns
        if column not in table.keys
    ]
    return (
        increments.unionByName(read_affected_rows(table, increments, batch_id))
        .groupBy(*table.keys)
        .agg(*sums)
    )
