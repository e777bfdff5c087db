"""Streaming jobs that maintain entry-level tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.entries import flatten_entries
from hourloom.operators.tasks import with_project
from hourloom.scratch import materialize
from hourloom.sinks.commit_table import TableSpec, partition_by_hash
from hourloom.sinks.output import Output
from hourloom.sources.payloads import (
    check_entry_responses,
    filter_rejected,
    response_entries,
)
from hourloom.sources.schemas import table_ddl
from hourloom.streaming.runner import run_stream, read_affected_rows

INGESTED_ENTRIES = TableSpec(
    "ingested_entries",
    "run_id BIGINT, item_pos INT, time_id STRING, user_id BIGINT, task_id STRING, start_ms BIGINT, "
    "duration_ms BIGINT, project STRING",
)
REJECTED_RESPONSES = TableSpec(
    "rejected_responses", f"{table_ddl('entry_payloads')}, reason STRING"
)
LATEST_ENTRIES = TableSpec(
    "latest_entries",
    "time_id STRING, entry_pos BIGINT, team_id STRING, user_id BIGINT, task_id STRING, start_ms BIGINT, "
    "duration_ms BIGINT, running BOOLEAN, deliveries BIGINT",
    keys=["time_id"],
    part=partition_by_hash("time_id"),
)


def ingest_responses(
    responses: DataFrame,
    tasks: DataFrame,
    out: Output,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append reportable entries from incoming responses, enriched with their project; quarantine invalid responses."""
    ingested_table = out.commit_table(INGESTED_ENTRIES)
    quarantine_table = out.commit_table(REJECTED_RESPONSES)
    projects = materialize(tasks.select("task_id", "list_name"))

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        validated = check_entry_responses(batch)
        valid_entries = response_entries(validated, "run_id").dropna(
            subset=["task_id", "start_ms", "duration_ms"]
        )
        ingested_table.append(with_project(valid_entries, projects), batch_id)
        quarantine_table.append(filter_rejected(validated), batch_id)

    run_stream(responses, handle_batch, out, "ingested_entries", trigger_interval)
    return ingested_table.read()


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    version = F.struct(
        "entry_pos", "team_id", "user_id", "task_id", "start_ms", "duration_ms"
    )
    return (
        deliveries.groupBy("time_id")
        .agg(
            F.max_by(version, "entry_pos").alias("version"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select("time_id", "version.*", "deliveries")
        .withColumn("running", F.coalesce(F.col("duration_ms") < 0, F.lit(False)))
    )


def upsert_latest_entries(
    raw: DataFrame, out: Output, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert each entry's latest version by `entry_pos`, regardless of arrival order, and count its deliveries."""
    table = out.commit_table(LATEST_ENTRIES)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            _deduplicate_deliveries(
                flatten_entries(batch).withColumn("deliveries", F.lit(1))
            )
        )
        table.merge(
            _deduplicate_deliveries(
                incoming.unionByName(read_affected_rows(table, incoming, batch_id))
            ),
            version=batch_id,
        )

    run_stream(
        raw.drop("time_description"),
        handle_batch,
        out,
        "latest_entries",
        trigger_interval,
    )
    return table.read()
