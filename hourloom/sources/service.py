"""Fetch rosters, entries and task documents from the time-tracking service.

Requests are DataFrame rows that executors send in batches of short tasks. Each batch's responses are
checkpointed to a journal before the next batch starts. Losing an executor therefore repeats at most one short
task per connection, and a fetch restarted with the same journal sends only the outstanding requests.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourloom.filesystem import exists
from hourloom.functions.json_values import with_json_object
from hourloom.functions.numbers import DAY_MS, parse_integer
from hourloom.operators.joins import latest_per_key, with_group_aggregates
from hourloom.operators.ordered import add_row_numbers
from hourloom.scratch import materialize, new_scratch_dir
from hourloom.sources import payloads
from hourloom.sources.transport import NOT_FOUND, OK, TOO_LARGE, Service

# API endpoints for the account's teams, a team's entries and a single task.
TEAMS_PATH = "team"
ENTRIES_PATH = "team/%s/time_entries?start_date=%d&end_date=%d&assignee=%s"
TASK_PATH = "task/%s"

# Task document fields kept from an error response. `id` is excluded so that the task is not treated as found.
_ERROR_DOCUMENT_FIELDS = ("name", "parent", "space", "folder", "list", "err")

_SPLIT_FACTOR = 16
_MAX_BATCH_GROWTH = 8


class ServiceError(RuntimeError):
    """Raised when the service returns no usable response, even after retries."""


def _encode_path_segment(column: str) -> Column:
    return F.replace(F.url_encode(column), F.lit("+"), F.lit("%20"))


def _is_usable() -> Column:
    return F.col("is_final") & F.col("http_status").eqNullSafe(OK)


def iter_call_batches(
    requests_df: DataFrame, min_batch_size: int, wave_seconds: float = 0
) -> Iterator[DataFrame]:
    """Yield one or more batches of requests in `path` order, starting at `min_batch_size` requests per batch.

    If the caller processes a batch in less than `wave_seconds`, the next batch grows to fill that time, so Spark
    job overhead does not limit throughput against a fast service. Requests are materialized in order and each
    batch is a contiguous range, so its scan skips the other batches' data pages.
    """
    numbered_df = materialize(add_row_numbers(requests_df, ["path"], "_turn"))
    total = numbered_df.count()
    offset = 0
    batch_size = min_batch_size
    while offset < max(total, 1):
        start_time = time.monotonic()
        yield numbered_df.filter(
            F.col("_turn").between(offset, offset + batch_size - 1)
        ).drop("_turn")
        offset += batch_size
        growth_factor = wave_seconds / max(time.monotonic() - start_time, 1e-3)
        batch_size = max(
            min_batch_size, int(batch_size * min(growth_factor, _MAX_BATCH_GROWTH))
        )


@dataclass(frozen=True)
class _Journal:
    """Checkpoints the responses to a set of requests. If `array_name` is set, responses must contain that array."""

    service: Service
    folder: str
    array_name: str | None = None

    def complete(self, requests_df: DataFrame, is_complete: Column) -> DataFrame:
        """Return each request (`path`, `can_split`) with its `http_status`, `body`, `is_final` and `fetched_at`.

        A request is sent only if the journal has no response for it that satisfies `is_complete`. If `array_name`
        is set, a request that remains incomplete raises ServiceError.
        """
        spark = requests_df.sparkSession
        schema = (
            StructType(list(requests_df.schema))
            .add("http_status", "integer")
            .add("body", "string")
        )
        schema = schema.add("is_final", "boolean").add("fetched_at", "timestamp")
        is_resumed = exists(spark, self.folder)
        if is_resumed:
            completed_df = _read_saved_responses(spark, self.folder, schema).filter(
                is_complete
            )
            requests_df = requests_df.join(completed_df, "path", "left_anti").select(
                *requests_df.columns
            )
        batch_size = self.service.connections * self.service.requests_per_task
        for batch_df in iter_call_batches(
            requests_df, batch_size, self.service.task_seconds
        ):
            responses_df = self._send(batch_df, schema)
            if self.array_name and (
                failure := responses_df.filter(~is_complete)
                .select("path", "http_status")
                .first()
            ):
                raise ServiceError(
                    f"no usable answer to {failure.path}; the last status was {failure.http_status}"
                )
        responses_df = _read_saved_responses(spark, self.folder, schema)
        if not is_resumed:
            return responses_df
        incomplete_df = responses_df.filter(~is_complete).join(
            responses_df.filter(is_complete), "path", "left_anti"
        )
        return responses_df.filter(is_complete).unionByName(
            latest_per_key(incomplete_df, ["path"], "fetched_at")
        )

    def _send(self, requests_df: DataFrame, schema: StructType) -> DataFrame:
        partitioned_df = requests_df.repartitionByRange(
            self.service.connections, "path"
        ).sortWithinPartitions("path")
        send_requests = partial(self.service.answer_batches, array_name=self.array_name)
        responses_df = partitioned_df.mapInArrow(send_requests, schema[:-1]).withColumn(
            "fetched_at", F.current_timestamp()
        )
        batch_dir = f"{self.folder}/{uuid.uuid4().hex}"
        responses_df.write.parquet(batch_dir)
        return _read_saved_responses(requests_df.sparkSession, batch_dir, schema)


def _read_saved_responses(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def get_current_account(spark: SparkSession) -> DataFrame:
    """Return one row for the access key's account, with `account_id` 0 and the teams endpoint as `path`."""
    return spark.range(1).toDF("account_id").withColumn("path", F.lit(TEAMS_PATH))


def team_responses(
    accounts_df: DataFrame, service: Service, journal: str | None = None
) -> DataFrame:
    """Fetch each account's `path`. A failure raises ServiceError rather than being treated as an empty roster."""
    response_journal = _Journal(
        service,
        journal or new_scratch_dir(accounts_df.sparkSession, "journal"),
        "teams",
    )
    return response_journal.complete(
        accounts_df.select("account_id", "path", F.lit(False).alias("can_split")),
        _is_usable(),
    )


def parse_roster_responses(responses_df: DataFrame) -> DataFrame:
    """Parse `team_responses` output into `rosters`. Raise ServiceError if there are responses but none has a team."""
    rosters_df = payloads.extract_rosters(
        payloads.check_team_responses(responses_df), "account_id", "fetched_at"
    )
    if (
        rosters_df.filter(F.get("teams", 0)["id"].isNotNull()).isEmpty()
        and not responses_df.isEmpty()
    ):
        raise ServiceError("the account has no team")
    return rosters_df


def _slice_ranges(requests_df: DataFrame, width_ms: Column) -> DataFrame:
    """Split each request's start-time range into contiguous slices of at most `width_ms`."""
    with_width_df = requests_df.withColumn("width_ms", width_ms.cast("long"))
    sliced_df = with_width_df.withColumn(
        "from_ms", F.explode(F.sequence("from_ms", "to_ms", "width_ms"))
    )
    return sliced_df.withColumn(
        "to_ms", F.least("to_ms", F.col("from_ms") + F.col("width_ms") - 1)
    ).drop("width_ms")


def plan_entry_requests(
    users_df: DataFrame, from_ms: int, to_ms: int, batch_users: int, slice_ms: int
) -> DataFrame:
    """Build requests that cover the start-time range exactly once for each distinct (`team_id`, `user_id`)."""
    with_team_size_df = with_group_aggregates(
        users_df.select("team_id", "user_id").dropna().distinct(),
        ["team_id"],
        size=F.count("*"),
    )
    # Hash users into buckets of about `batch_users` to avoid sorting a large team in a single task.
    bucket = F.pmod(F.xxhash64("user_id"), F.ceil(F.col("size") / batch_users))
    batches_df = with_team_size_df.groupBy("team_id", bucket).agg(
        F.array_sort(F.collect_list("user_id")).alias("user_ids")
    )
    bounds = [
        F.lit(from_ms).cast("long").alias("from_ms"),
        F.lit(to_ms).cast("long").alias("to_ms"),
    ]
    return _slice_ranges(
        batches_df.select("team_id", "user_ids", *bounds), F.lit(slice_ms)
    )


def _split_requests(requests_df: DataFrame) -> DataFrame:
    """Split multi-user requests by user and single-user requests into shorter time ranges, preserving coverage."""
    span_ms = F.col("to_ms") - F.col("from_ms") + 1
    is_single_user = F.array_size("user_ids") == 1
    sliced_df = _slice_ranges(
        requests_df,
        F.when(is_single_user, F.ceil(span_ms / _SPLIT_FACTOR)).otherwise(span_ms),
    )
    return sliced_df.withColumn("user_ids", F.explode("user_ids")).withColumn(
        "user_ids", F.array("user_ids")
    )


def entry_responses(
    users_df: DataFrame,
    from_ms: int,
    to_ms: int,
    service: Service,
    journal: str | None = None,
    batch_users: int = 50,
    slice_ms: int = 31 * DAY_MS,
) -> DataFrame:
    """Fetch one response per `team_id`, `user_ids` and time slice, covering `users_df` and the range exactly once.

    Requests with oversized responses are split and retried across the cluster, so a shared login's entries need
    not fit in one response. If a request cannot be split, its response is read in full. Any other failure raises
    ServiceError rather than being treated as an empty period.
    """
    journal = journal or new_scratch_dir(users_df.sparkSession, "journal")
    requests_df = plan_entry_requests(users_df, from_ms, to_ms, batch_users, slice_ms)
    # Pad the range by 1 ms on each side so it is covered whether the service's bounds are inclusive or exclusive.
    assignees = F.array_join(F.col("user_ids").cast("array<string>"), ",")
    path = F.format_string(
        ENTRIES_PATH,
        _encode_path_segment("team_id"),
        F.col("from_ms") - 1,
        F.col("to_ms") + 1,
        assignees,
    )
    can_split = (F.array_size("user_ids") > 1) | (F.col("from_ms") < F.col("to_ms"))
    is_complete = _is_usable() | (
        F.col("can_split") & F.col("http_status").eqNullSafe(TOO_LARGE)
    )
    successful_dfs = []
    for depth in count():
        prepared_df = requests_df.withColumns({"path": path, "can_split": can_split})
        responses_df = _Journal(service, f"{journal}/{depth}", "data").complete(
            prepared_df, is_complete
        )
        successful_dfs.append(responses_df.filter(_is_usable()))
        oversized_df = responses_df.filter(~_is_usable()).select(*requests_df.columns)
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, successful_dfs)
        requests_df = _split_requests(oversized_df)


def parse_entry_responses(responses_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Apply `payloads.extract_raw_entries` to `entry_responses` output, keeping `team_id` and `fetched_at`.

    Entries are filtered to their request's time range to avoid duplicates at slice boundaries.
    """
    validated_df = payloads.check_entry_responses(responses_df)
    # The HTTP client accepted these bodies. If Spark rejects one, fail rather than silently drop its entries.
    decode_error = F.raise_error(
        F.format_string("cannot decode the answer to %s", "path")
    )
    validated_df = validated_df.withColumn(
        "reason", F.when(F.col("reason").isNotNull(), decode_error.cast("string"))
    )
    entries_df = payloads.extract_raw_entries(
        validated_df, *passthrough_cols, "team_id", "fetched_at", "from_ms", "to_ms"
    )
    return entries_df.filter(
        parse_integer("time_start").between(F.col("from_ms"), F.col("to_ms"))
    ).drop("from_ms", "to_ms")


def extract_time_entries(
    users_df: DataFrame, from_ms: int, to_ms: int, service: Service, **options: object
) -> DataFrame:
    """Fetch raw entries in the time range for each team and user in `users_df`, passing `options` to `entry_responses`."""
    return parse_entry_responses(
        entry_responses(users_df, from_ms, to_ms, service, **options)
    )


def fetch_task_responses(
    task_ids_df: DataFrame, service: Service, journal: str | None = None
) -> DataFrame:
    """Fetch each distinct `task_id` once, keyed by `task_key`. Failed lookups keep their row and do not raise.

    `member` holds the response as a `"key":document` JSON fragment for use in a task snapshot.
    """
    keys_df = task_ids_df.select(F.col("task_id").alias("task_key")).dropna().distinct()
    requests_df = keys_df.withColumns(
        {
            "path": F.format_string(TASK_PATH, _encode_path_segment("task_key")),
            "can_split": F.lit(False),
        }
    )
    responses_df = _Journal(
        service, journal or new_scratch_dir(keys_df.sparkSession, "journal")
    ).complete(requests_df, F.col("is_final"))
    # An error body can be arbitrary text, so use it only if it is a JSON object.
    responses_df = with_json_object(
        responses_df, "refusal", F.when(~_is_usable(), F.col("body"))
    )
    error_fields = [
        F.try_variant_get("refusal", f"$.{name}", "variant").alias(name)
        for name in _ERROR_DOCUMENT_FIELDS
    ]
    error_document = F.to_json(F.struct(*error_fields, "http_status"))
    quoted_key = F.btrim(F.to_json(F.array("task_key")), F.lit("[]"))
    document = F.when(_is_usable(), F.col("body")).otherwise(error_document)
    return responses_df.withColumn(
        "member", F.concat(quoted_key, F.lit(":"), document)
    ).drop("refusal")


def parse_task_responses(responses_df: DataFrame) -> DataFrame:
    """Parse `fetch_task_responses` output into the `task_docs` columns.

    The result also includes `http_status` and `outcome` (found, unknown or failed).
    """
    snapshots_df = responses_df.withColumn(
        "body", F.concat(F.lit("{"), "member", F.lit("}"))
    )
    docs_df = payloads.extract_task_docs(
        payloads.validate_task_snapshots(snapshots_df), "fetched_at", "http_status"
    )
    outcome = (
        F.when(F.col("http_status") == NOT_FOUND, "unknown")
        .when(F.col("task_id").isNotNull(), "found")
        .otherwise("failed")
    )
    return docs_df.withColumn("outcome", outcome)


def lookup_tasks(
    task_ids_df: DataFrame, service: Service, journal: str | None = None
) -> DataFrame:
    """Fetch and parse the task document for each distinct `task_id`."""
    return parse_task_responses(fetch_task_responses(task_ids_df, service, journal))
