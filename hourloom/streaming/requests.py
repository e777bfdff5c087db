"""Serve report requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourloom.operators.requests import (
    refused_requests,
    compute_request_totals,
    filter_valid_requests,
    validate_requests,
)
from hourloom.scratch import materialize
from hourloom.sinks.commit_table import TableSpec
from hourloom.sinks.output import Output
from hourloom.sources.schemas import table_ddl
from hourloom.streaming.runner import run_stream

REQUEST_ANSWERS = TableSpec(
    "request_answers",
    "request_id BIGINT, user_name STRING, entries BIGINT, hours DOUBLE",
)
REFUSED_REQUESTS = TableSpec(
    "refused_request_log", f"{table_ddl('report_requests')}, verdict STRING"
)


def serve_requests(
    requests: DataFrame,
    rosters: DataFrame,
    raw: DataFrame,
    out: Output,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Deduplicate requests and compute their per-user totals from the stored entries; quarantine invalid requests."""
    results_table = out.commit_table(REQUEST_ANSWERS)
    quarantine_table = out.commit_table(REFUSED_REQUESTS)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session, so re-read the batch outside it.
        validated = materialize(
            validate_requests(materialize(batch, out.spark), rosters)
        )
        quarantine_table.append(refused_requests(validated), batch_id)
        results_table.append(
            compute_request_totals(filter_valid_requests(validated), rosters, raw),
            batch_id,
        )

    run_stream(
        requests.dropDuplicates(["request_id"]),
        handle_batch,
        out,
        "request_answers",
        trigger_interval,
    )
    return results_table.read()
