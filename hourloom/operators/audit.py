"""Data quality checks on time entries before their hours are reported to the client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import day_eod_ms, local_date, local_month
from hourloom.functions.columns import with_column_no_pushdown
from hourloom.functions.numbers import WEEK_MS, hours, hours_or_zero, parse_integer
from hourloom.operators.entries import (
    flatten_entries,
    convert_to_hours,
    sum_time,
    with_times,
)
from hourloom.operators.joins import (
    earliest_per_key,
    skew_join,
    top_per_key,
    with_group_aggregates,
)
from hourloom.operators.members import distinct_team_users
from hourloom.operators.ordered import exact_quantile, compute_value_ranks
from hourloom.operators.tasks import enrich_entries
from hourloom.sources.schemas import BLOCKED_TASK


def reconcile_time(raw: DataFrame, tasks: DataFrame, members: DataFrame) -> DataFrame:
    """Total all fetched entries and hours by team and `outcome`: reported, or the first exclusion reason."""
    invalid_reason = (
        F.when(F.col("task") == BLOCKED_TASK, "blocked")
        .when(F.isnull("task_id"), "no_task")
        .when(F.isnull("start_ms") | F.isnull("duration_ms"), "bad_number")
    )
    flagged = flatten_entries(raw).withColumns(
        {"flaw": invalid_reason, "unnamed": F.isnull("user_name")}
    )
    totals = sum_time(flagged, "team_id", "user_id", "task_id", "flaw", "unnamed")
    team_users = distinct_team_users(members).withColumn("listed", F.lit(True))
    task_docs = tasks.select("task_id", "doc_pos", "list_name")
    enriched = skew_join(
        skew_join(totals, team_users, ["user_id", "team_id"]), task_docs, ["task_id"]
    )
    exclusion_reason = (
        F.when(F.isnull("listed"), "not_member")
        .when(F.col("unnamed"), "no_name")
        .when(F.isnull("doc_pos"), "no_document")
        .when(F.isnull("list_name"), "no_project")
    )
    outcomes = sum_time(
        enriched,
        "team_id",
        F.coalesce("flaw", exclusion_reason, F.lit("reported")).alias("outcome"),
    )
    return outcomes.withColumn("hours", hours_or_zero("duration_ms")).drop(
        "duration_ms"
    )


def entries_after_eod(entries: DataFrame, timezone: str) -> DataFrame:
    """Find entries that start after their day's first 23:59:59.000, including a last hour repeated by DST.

    They fall in the gap between a period that ends on that day and the next period, so neither counts them.
    """
    dated = with_column_no_pushdown(
        entries, "work_date", local_date("start_ms", timezone)
    )
    return dated.filter(F.col("start_ms") > day_eod_ms("work_date", timezone)).select(
        "entry_pos",
        "team_id",
        "user_id",
        "work_date",
        "start_ms",
        hours("duration_ms").alias("hours"),
    )


def find_tasks_without_docs(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Find tasks with logged time but no document (so no project), with their hours and last lookup result."""
    unmatched = sum_time(entries, "task_id").join(
        docs.select("task_id").distinct(), "task_id", "left_anti"
    )
    lookup_stats = docs.groupBy("task_key").agg(
        F.count("*").alias("lookups"),
        F.max_by("task_id", "doc_pos").alias("merged_into"),
        F.max_by("err", "doc_pos").alias("last_error"),
    )
    reason = (
        F.when(F.isnull("lookups"), "never_asked")
        .when(F.isnull("merged_into"), "failed")
        .otherwise("merged")
    )
    joined = unmatched.join(
        lookup_stats.withColumnRenamed("task_key", "task_id"), "task_id", "left"
    )
    return convert_to_hours(joined.withColumn("reason", reason)).fillna({"lookups": 0})


def namesake_collisions(entries: DataFrame, tasks: DataFrame) -> DataFrame:
    """Find users or lists that share a name, and therefore a report row, with the hours of each."""
    enriched = enrich_entries(
        sum_time(entries, "user_id", "user_name", "task_id"), tasks
    )
    user_cols = (F.lit("person"), "user_name", F.col("user_id").cast("string"))
    list_cols = (F.lit("project"), "list_name", "list_id")
    keys = ["kind", "shared_name", "owner_id"]
    stacked = enriched.select(
        F.stack(F.lit(2), *user_cols, *list_cols).alias(*keys), "duration_ms"
    ).dropna(subset=keys)
    totals = with_group_aggregates(
        sum_time(stacked, *keys), ["kind", "shared_name"], owners=F.count("*")
    )
    return totals.filter(F.col("owners") > 1).select(
        *keys, "owners", hours("duration_ms").alias("hours")
    )


def duplicate_entries(raw: DataFrame) -> DataFrame:
    """Find entries delivered more than once, with the excess hours from all but the latest delivery."""
    versions = raw.groupBy(
        "time_id", "task", "time_description", "time_start", "time_end", "time_duration"
    ).agg(
        F.count("*").alias("copies"),
        F.min("entry_pos").alias("first_pos"),
        F.max("entry_pos").alias("last_pos"),
    )
    duration_ms = F.coalesce(parse_integer("time_duration"), F.lit(0))
    excess_ms = F.sum(duration_ms * F.col("copies")) - F.max_by(duration_ms, "last_pos")
    entries = versions.groupBy("time_id").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min("first_pos").alias("first_pos"),
        F.max("last_pos").alias("last_pos"),
        hours(excess_ms).alias("excess_hours"),
    )
    return entries.filter(F.col("deliveries") > 1)


def duration_mismatches(entries: DataFrame) -> DataFrame:
    """Find entries whose duration is negative or differs from end minus start, classified in `finding`."""
    duration = F.col("duration_ms")
    span = F.col("end_ms") - F.col("start_ms")
    finding = (
        F.when(duration < 0, "running")
        .when(span.isNull(), "no_end")
        .when(span < 0, "ends_before_start")
        .when(duration > span, "over_span")
        .otherwise("under_span")
    )
    return entries.filter((duration < 0) | ~duration.eqNullSafe(span)).select(
        "entry_pos",
        "time_id",
        "user_id",
        finding.alias("finding"),
        "duration_ms",
        span.alias("span_ms"),
    )


def late_entry_profile(
    raw: DataFrame, timezone: str, late_after_ms: int = WEEK_MS
) -> DataFrame:
    """Compute exact quantiles of the delay from an entry's start to its first fetch, per team and month."""
    deliveries = with_times(raw).select(
        "time_id", "team_id", "fetched_at", "entry_pos", "start_ms"
    )
    first_deliveries = earliest_per_key(
        deliveries, ["time_id"], F.struct("fetched_at", "entry_pos")
    )
    delays = first_deliveries.filter(F.col("start_ms").isNotNull()).select(
        "team_id",
        local_month("start_ms", timezone).alias("month_start"),
        (F.unix_millis("fetched_at") - F.col("start_ms")).alias("delay_ms"),
    )
    late_count = F.when(F.col("delay_ms") > late_after_ms, F.col("copies")).otherwise(0)
    return (
        compute_value_ranks(delays, ["team_id", "month_start"], "delay_ms")
        .groupBy("team_id", "month_start")
        .agg(
            F.sum("copies").alias("entries"),
            F.sum(late_count).alias("late_entries"),
            exact_quantile("delay_ms", 50).alias("p50_ms"),
            exact_quantile("delay_ms", 95).alias("p95_ms"),
            F.max("delay_ms").alias("max_ms"),
        )
    )


def duration_outliers(
    entries: DataFrame, min_entries: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find timed entries more than `iqr_multiplier` interquartile ranges above the user's exact upper quartile."""
    quartiles = (
        compute_value_ranks(entries, ["user_id"], "duration_ms")
        .filter(F.col("population") >= min_entries)
        .groupBy("user_id")
        .agg(
            exact_quantile("duration_ms", 25).alias("q1_ms"),
            exact_quantile("duration_ms", 75).alias("q3_ms"),
        )
    )
    joined = skew_join(
        entries.select("entry_pos", "user_id", "duration_ms"),
        quartiles,
        ["user_id"],
        "inner",
    )
    return joined.filter(
        F.col("duration_ms")
        > F.col("q3_ms") + iqr_multiplier * (F.col("q3_ms") - F.col("q1_ms"))
    )


def audit_sample(
    entries: DataFrame, timezone: str, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a uniform stratified sample of `sample_size` entries per team and month, with sampling weights.

    Entries are ranked by a hash of their load position, so the sample is deterministic for a given input and
    seed, regardless of partitioning or task retries.
    """
    strata_cols = ["team_id", "month_start"]
    df = entries.select(
        "team_id",
        local_month("start_ms", timezone).alias("month_start"),
        "entry_pos",
        "duration_ms",
    )
    sample = top_per_key(
        df,
        strata_cols,
        [F.xxhash64(F.lit(seed), "entry_pos"), "entry_pos"],
        sample_size,
        "draw_no",
    )
    strata_sizes = df.groupBy(*strata_cols).agg(F.count("*").alias("population"))
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return sample.join(strata_sizes, strata_cols).select(
        *strata_cols,
        "draw_no",
        "entry_pos",
        "duration_ms",
        "population",
        weight.alias("weight"),
    )
