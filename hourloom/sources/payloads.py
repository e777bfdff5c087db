"""Validate raw API responses and parse their bodies into rows.

Each response type is processed in two steps. A validation function parses the body and adds `reason`,
which is null for valid responses. The extraction functions then read only the valid responses, so a
truncated body produces no rows, even if it starts with well-formed records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.columns import with_column_no_pushdown
from hourloom.functions.json_values import (
    as_text,
    decode,
    get_array,
    as_map,
    may_exceed_variant_limit,
    deduplicate_map_entries,
    parse_large_json,
    with_json_object,
)
from hourloom.functions.numbers import parse_integer
from hourloom.scratch import materialize
from hourloom.sources.schemas import (
    BLOCKED_TASK,
    ENTRY_DOCUMENT,
    ID_AND_NAME,
    TASK_DOCUMENT,
    TEAM_DOCUMENT,
)


def _parse_body(responses: DataFrame, body: Column, schema: str) -> DataFrame:
    """Parse `body` into the variant `document`, or into `parts` using `schema` if it may exceed the variant limit."""
    parsed_large_body = F.when(
        may_exceed_variant_limit(body), parse_large_json(body, schema)
    )
    return with_column_no_pushdown(
        with_json_object(
            responses, "document", F.when(~may_exceed_variant_limit(body), body)
        ),
        "parts",
        parsed_large_body,
    )


def _validate_listing(responses: DataFrame, array_name: str) -> DataFrame:
    body = F.when(F.col("http_status") == 200, F.col("body"))
    parsed_df = _parse_body(responses, body, f"struct<{array_name}: array<variant>>")
    reason = (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.col("document").isNull() & F.col("parts").isNull(), "malformed")
        .when(F.col("items").isNull(), "no_data")
    )
    items = F.coalesce(
        get_array("document", f"$.{array_name}"), F.col("parts")[array_name]
    )
    return (
        with_column_no_pushdown(parsed_df, "items", items)
        .withColumn("reason", reason)
        .drop("document", "parts")
    )


def check_entry_responses(responses: DataFrame) -> DataFrame:
    """Validate that entry responses have status 200 and a JSON object with a (possibly empty) `data` array."""
    return _validate_listing(responses, "data")


def check_team_responses(responses: DataFrame) -> DataFrame:
    """Validate that roster responses have status 200 and a JSON object with a (possibly empty) `teams` array."""
    return _validate_listing(responses, "teams")


def validate_task_snapshots(snapshots: DataFrame) -> DataFrame:
    """Validate that each task snapshot is a JSON object, read as a map of requested task ID to document."""
    parsed_df = _parse_body(snapshots, F.col("body"), "map<string, variant>")
    items_df = with_column_no_pushdown(
        parsed_df,
        "items",
        F.coalesce(F.map_entries(as_map("document")), deduplicate_map_entries("parts")),
    )
    return items_df.withColumn(
        "reason", F.when(F.col("items").isNull(), "malformed")
    ).drop("document", "parts")


def materialize_responses(validated_df: DataFrame) -> DataFrame:
    """Materialize validated responses for reuse, retaining `body` only for rejected responses."""
    return materialize(
        validated_df.withColumn(
            "body", F.when(F.col("reason").isNotNull(), F.col("body"))
        )
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return validated_df.filter(F.col("reason").isNull())


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their original columns and rejection `reason`."""
    return validated_df.filter(F.col("reason").isNotNull()).drop("items")


def _explode_entry_items(
    validated_df: DataFrame, keep_cols: tuple[str, ...]
) -> DataFrame:
    items_df = filter_valid(validated_df).select(
        *keep_cols, F.posexplode("items").alias("item_pos", "item")
    )
    return with_column_no_pushdown(items_df, "entry", decode("item", ENTRY_DOCUMENT))


def response_entries(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one typed row per time entry in each valid response, with the response's `keep_cols` first."""
    task = decode("entry.task", ID_AND_NAME)
    return _explode_entry_items(validated_df, keep_cols).select(
        *keep_cols,
        "item_pos",
        F.col("entry.id").alias("time_id"),
        as_text("entry.task").eqNullSafe(BLOCKED_TASK).alias("blocked"),
        task["id"].alias("task_id"),
        task["name"].alias("task_name"),
        F.col("entry.description").alias("description"),
        parse_integer("entry.start").alias("start_ms"),
        parse_integer("entry.end").alias("end_ms"),
        parse_integer("entry.duration").alias("duration_ms"),
        F.col("entry.user.id").alias("user_id"),
        F.col("entry.user.username").alias("user_name"),
    )


def extract_raw_entries(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Like `response_entries`, but return the string columns of `time_entries` and the full element as `item`."""
    return _explode_entry_items(validated_df, keep_cols).select(
        *keep_cols,
        "item_pos",
        "item",
        F.col("entry.id").alias("time_id"),
        F.col("entry.task").cast("string").alias("task"),
        F.col("entry.description").alias("time_description"),
        F.col("entry.start").alias("time_start"),
        F.col("entry.end").alias("time_end"),
        F.col("entry.duration").alias("time_duration"),
        F.col("entry.user").alias("assignee"),
    )


def decode_task_documents(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten the variant column `document` into the `task_docs` columns, with `keep_cols` first."""
    return documents_df.withColumn(
        "document", decode("document", TASK_DOCUMENT)
    ).select(
        *keep_cols,
        F.col("document.id").alias("task_id"),
        F.col("document.name").alias("task_name"),
        F.col("document.parent").alias("parent_id"),
        F.col("document.space").alias("task_space"),
        F.col("document.folder").alias("task_folder"),
        F.col("document.list").alias("task_list"),
        F.col("document.err").alias("err"),
    )


def extract_task_docs(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per key (`task_key`) in each valid task snapshot. Failed lookups have a null `task_id`."""
    documents_df = filter_valid(validated_df).select(
        *keep_cols, F.inline("items").alias("task_key", "document")
    )
    return decode_task_documents(documents_df, *keep_cols, "task_key")


def extract_rosters(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per valid roster response, with `teams` matching the `rosters` schema."""
    teams = F.transform("items", lambda team: decode(team, TEAM_DOCUMENT))
    return filter_valid(validated_df).select(*keep_cols, teams.alias("teams"))
