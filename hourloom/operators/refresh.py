"""Compute incremental updates to the stored tables from refetched data.

`runs` are validated entry responses (see `hourloom.sources.payloads`); failed runs never change stored data.
The functions return only the changes, so write cost scales with the refetch rather than the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import local_week
from hourloom.functions.numbers import DAY_MS, MAX_INTEGER, hours
from hourloom.operators.entries import flatten_entries, with_times
from hourloom.operators.joins import (
    earliest_per_key,
    latest_per_key,
    range_join,
    skew_join,
)
from hourloom.operators.ordered import running_max_before, add_row_numbers, scan
from hourloom.operators.tasks import HIERARCHY_COLUMNS, get_successful_lookups
from hourloom.scratch import materialize
from hourloom.sources.payloads import (
    filter_valid,
    response_entries,
    extract_raw_entries,
)

ENTRY_COLUMNS = (
    "time_id",
    "team_id",
    "user_id",
    "task_id",
    "description",
    "start_ms",
    "duration_ms",
)
TASK_COLUMNS = ("task_name", *HIERARCHY_COLUMNS)

# Starting load position for response rows, so that they sort after all stored rows.
NOT_LOADED_RUN_ID = 2**62


def get_latest_stored_entries(raw: DataFrame) -> DataFrame:
    """Return the latest ingested version of each entry, including blocked and malformed entries."""
    typed = flatten_entries(raw).withColumnRenamed("time_description", "description")
    latest = latest_per_key(
        typed.select("entry_pos", *ENTRY_COLUMNS), ["time_id"], "entry_pos"
    )
    return latest.select(*ENTRY_COLUMNS, F.lit(None).cast("long").alias("last_run_id"))


def _extract_entries_with_ids(runs: DataFrame) -> DataFrame:
    entries = response_entries(runs, "run_id", "team_id").filter(
        F.col("time_id").isNotNull()
    )
    return entries.select("run_id", "item_pos", *ENTRY_COLUMNS)


def get_latest_refetched_entries(runs: DataFrame) -> DataFrame:
    """Return the latest version of each entry in `runs`, by highest `run_id` and then highest `item_pos`."""
    latest = latest_per_key(
        _extract_entries_with_ids(runs), ["time_id"], F.struct("run_id", "item_pos")
    )
    return latest.select(*ENTRY_COLUMNS, F.col("run_id").alias("last_run_id"))


def find_entry_updates(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Return refetched entries that are not already in `stored` from the same or a later run."""
    applied = stored.select(
        "time_id", F.col("last_run_id").alias("applied_run_id")
    ).dropna()
    is_stale = F.col("applied_run_id") >= F.col("last_run_id")
    return skew_join(
        get_latest_refetched_entries(runs), applied, ["time_id"], "left_anti", is_stale
    )


def get_run_scopes(runs: DataFrame) -> DataFrame:
    """Return one row per successful run and distinct requested user, with the team and start time range."""
    user_ids = F.array_distinct(
        F.transform(F.split("assignees", ","), lambda raw_id: raw_id.try_cast("long"))
    )
    scopes = filter_valid(runs).select(
        "run_id", "team_id", "from_ms", "to_ms", F.explode(user_ids).alias("user_id")
    )
    return materialize(scopes)


def prepare_stored_entries(raw: DataFrame) -> DataFrame:
    """Convert all raw rows to the typed baseline for period refreshes, marked by a null `run_id`."""
    return with_times(raw).withColumns(
        {"run_id": F.lit(None).cast("long"), "source_pos": F.col("entry_pos")}
    )


def get_scope_days(scopes: DataFrame) -> DataFrame:
    """Return one `start_ms` per UTC day overlapping the run `scopes`, to identify the partitions to refresh."""
    start = F.greatest("from_ms", F.lit(-MAX_INTEGER))
    end = F.least("to_ms", F.lit(MAX_INTEGER))
    ranges = (
        scopes.filter(start <= end)
        .select(F.floor(start / DAY_MS), F.floor(end / DAY_MS))
        .toDF("first", "last")
    )
    days = ranges.distinct().select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.select((F.col("day") * DAY_MS).alias("start_ms"))


def _get_latest_run_per_scope(scopes: DataFrame) -> DataFrame:
    return scopes.groupBy("team_id", "user_id", "from_ms", "to_ms").agg(
        F.max("run_id").alias("last_run")
    )


def filter_by_run_scopes(
    stored: DataFrame, scopes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return stored rows within any of the run `scopes`, or outside all of them if `how` is `left_anti`."""
    return range_join(
        stored, _get_latest_run_per_scope(scopes), ["user_id", "team_id"], how
    )


def drop_superseded_entries(entries: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return the refetched entries that remain after each run, in order, overwrites its scope.

    No sequential replay is needed: an entry is kept if it is in its own run's scope and in no later run's.
    """
    in_range = F.col("start_ms").between(F.col("from_ms"), F.col("to_ms"))
    in_scope = skew_join(
        entries, scopes.drop("team_id"), ["run_id", "user_id"], "left_semi", in_range
    )
    is_replaced = F.col("last_run") > F.col("run_id")
    retained = range_join(
        in_scope,
        _get_latest_run_per_scope(scopes),
        ["user_id", "team_id"],
        "left_anti",
        is_replaced,
    )
    return retained.withColumnRenamed("item_pos", "source_pos")


def refresh_raw_entries(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return `time_entries` with each run's scope overwritten by that run's entries."""
    scopes = get_run_scopes(runs)
    refetched = with_times(
        extract_raw_entries(runs, "run_id", "team_id", "fetched_at").drop("item")
    )
    retained = materialize(drop_superseded_entries(refetched, scopes))
    added = add_row_numbers(
        retained, ["run_id", "source_pos"], "entry_pos", NOT_LOADED_RUN_ID
    )
    return (
        filter_by_run_scopes(with_times(raw), scopes, "left_anti")
        .select(*raw.columns)
        .union(added.select(*raw.columns))
    )


def refetch_differences(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the entries that each run adds, edits or removes.

    Each run is compared independently with `stored`, the output of `get_latest_stored_entries`.
    """
    content = F.struct("task_id", "start_ms", "duration_ms", "description")
    old = range_join(stored, get_run_scopes(runs), ["user_id", "team_id"])
    new = latest_per_key(
        _extract_entries_with_ids(runs), ["run_id", "time_id"], "item_pos"
    )
    keys = ["run_id", "time_id"]
    joined = old.select(*keys, content.alias("old")).join(
        new.select(*keys, content.alias("new")), keys, "full"
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("edited")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys,
        change_kind.alias("change_kind"),
        F.col("old.duration_ms").alias("old_duration_ms"),
        F.col("new.duration_ms").alias("new_duration_ms"),
    )


def weekly_totals(entries: DataFrame, timezone: str) -> DataFrame:
    """Compute `total_ms` per user and week, excluding entries with a null task, user, start or duration."""
    valid_entries = entries.dropna(
        subset=["task_id", "user_id", "start_ms", "duration_ms"]
    )
    week_start = local_week("start_ms", timezone).alias("week_start")
    return valid_entries.groupBy("user_id", week_start).agg(
        F.sum("duration_ms").alias("total_ms")
    )


def compute_restated_totals(
    published: DataFrame, stored: DataFrame, updates: DataFrame, timezone: str
) -> DataFrame:
    """Return `old_ms` and the new `total_ms` for each user and week affected by `updates`.

    `published` is the `weekly_totals` of `stored`. Totals are updated incrementally, by adding the new
    duration of each updated entry and subtracting its old duration.
    """
    replaced = skew_join(stored, updates.select("time_id"), ["time_id"], "left_semi")
    adjustments = updates.unionByName(
        replaced.withColumn("duration_ms", -F.col("duration_ms"))
    )
    deltas = weekly_totals(adjustments, timezone).withColumnRenamed(
        "total_ms", "delta_ms"
    )
    old_ms = F.coalesce("total_ms", F.lit(0))
    return deltas.join(published, ["user_id", "week_start"], "left").select(
        "user_id",
        "week_start",
        old_ms.alias("old_ms"),
        (old_ms + F.col("delta_ms")).alias("total_ms"),
    )


def build_restatement_notice(restated: DataFrame) -> DataFrame:
    """Build the client notice: the changed totals from `compute_restated_totals`, converted to hours."""
    return restated.filter(F.col("total_ms") != F.col("old_ms")).select(
        "user_id",
        "week_start",
        hours("old_ms").alias("old_hours"),
        hours("total_ms").alias("new_hours"),
        hours(F.col("total_ms") - F.col("old_ms")).alias("delta_hours"),
    )


def detect_task_changes(stored: DataFrame, snapshot_docs: DataFrame) -> DataFrame:
    """Return the tasks that snapshots insert or update, labelled by `change_kind`.

    Documents are deduplicated per task, keeping the highest `run_id` and then the smallest `task_key`.
    """
    precedence = F.struct(F.bitwise_not("run_id"), "task_key")
    latest = earliest_per_key(
        get_successful_lookups(snapshot_docs), ["task_id"], precedence
    )
    joined = latest.join(
        stored.select("task_id", F.struct(*TASK_COLUMNS).alias("old")),
        "task_id",
        "left",
    )
    return joined.filter(~F.col("old").eqNullSafe(F.struct(*TASK_COLUMNS))).select(
        "task_id",
        *TASK_COLUMNS,
        F.when(F.isnull("old"), "inserted").otherwise("updated").alias("change_kind"),
    )


def find_failed_fetches(runs: DataFrame) -> DataFrame:
    """Return failed runs, each with the next successful run of the same request (`recovered_by`), if any."""
    keys = ["team_id", "from_ms", "to_ms", "assignees"]
    # Bitwise-negated ids sort newest first, so the running max over preceding successes is the next successful run.
    attempts = runs.select(
        "run_id", *keys, "reason", F.bitwise_not("run_id").alias("age")
    )
    with_recovery = scan(
        attempts,
        keys,
        ["age"],
        next_good=running_max_before(F.when(F.isnull("reason"), F.col("age"))),
    )
    return with_recovery.filter(F.col("reason").isNotNull()).select(
        "run_id",
        "team_id",
        "from_ms",
        "to_ms",
        "reason",
        F.bitwise_not("next_good").alias("recovered_by"),
    )
