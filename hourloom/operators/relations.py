"""Relationships between tasks, lists and users: hierarchy rollups, entity resolution and collaboration.

`entries` are reportable entries, `docs` has the `task_docs` schema, and `tasks` is the output of `current_tasks`.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.numbers import hours, hours_or_zero
from hourloom.operators.entries import convert_to_hours, sum_time
from hourloom.operators.graph import (
    resolve_pointer_chains,
    connected_components,
    subtree_totals,
)
from hourloom.operators.joins import latest_per_key, skew_join, with_group_aggregates
from hourloom.operators.members import flatten_members
from hourloom.operators.near_names import find_similar_names
from hourloom.operators.tasks import (
    get_successful_lookups,
    current_tasks,
    enrich_entries,
    flatten_task_hierarchy,
)
from hourloom.scratch import materialize
from hourloom.session import get_shuffle_partitions


def roll_up_subtask_hours(entries: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each task's own hours, its descendant count at any depth, and its total hours including descendants."""
    task_time = tasks.select("task_id", "parent_id").join(
        sum_time(entries, "task_id"), "task_id", "left"
    )
    weight = F.coalesce("duration_ms", F.lit(0)).alias("weight")
    nodes = materialize(
        task_time.select(F.col("task_id").alias("node"), "parent_id", weight)
    )
    parent_lookup = nodes.select(
        F.col("node").alias("parent_id"), F.col("node").alias("parent")
    )
    totals = subtree_totals(
        skew_join(nodes, parent_lookup, ["parent_id"]).drop("parent_id")
    )
    return totals.join(
        nodes.select("node", hours("weight").alias("own_hours")), "node"
    ).select(
        F.col("node").alias("task_id"),
        (F.col("nodes") - 1).alias("descendants"),
        "own_hours",
        hours("weight").alias("total_hours"),
    )


def resolve_merged_tasks(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Resolve each task with entries to its final merge target and that target's project.

    A lookup that returns another task's document is a redirect. Chains that lead into a cycle resolve to null.
    """
    latest_lookups = latest_per_key(
        get_successful_lookups(docs), ["task_key"], "doc_pos"
    )
    redirects = latest_lookups.filter(F.col("task_key") != F.col("task_id")).select(
        "task_key", "task_id"
    )
    final_targets = resolve_pointer_chains(
        materialize(redirects.toDF("node", "target"))
    )
    task_time = sum_time(entries, "task_id").join(
        final_targets, F.col("task_id") == F.col("node"), "left"
    )
    is_unmerged = F.isnull("node")
    resolved = task_time.select(
        "task_id",
        F.when(is_unmerged, F.col("task_id"))
        .otherwise(F.col("end"))
        .alias("final_task_id"),
        F.when(is_unmerged, 0).otherwise(F.col("hops")).alias("hops"),
        "duration_ms",
    )
    projects = (
        current_tasks(docs)
        .select("task_id", "list_name")
        .toDF("final_task_id", "project")
    )
    return convert_to_hours(skew_join(resolved, projects, ["final_task_id"]))


def _assign_user_components(links: DataFrame) -> DataFrame:
    """Label distinct (`user_id`, `tie`) rows with their connected `component`, identified by its smallest user id.

    Users are connected when they share a non-null `tie`.
    """
    # Linking each user to the smallest user id per `tie` (a star graph) takes one edge per user, not per pair.
    hubs = links.groupBy("tie").agg(F.min("user_id").alias("hub"))
    edges = (
        skew_join(links, hubs, ["tie"], "inner").select("user_id", "hub").toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    return skew_join(links, components, ["user_id"]).withColumn(
        "component", F.coalesce("component", "user_id")
    )


def find_collaboration_groups(entries: DataFrame, tasks: DataFrame) -> DataFrame:
    """Group users who are connected, directly or transitively, by logging time on the same lists."""
    user_tasks = (
        entries.filter(F.col("user_id").isNotNull())
        .select("user_id", "task_id")
        .distinct()
    )
    links = materialize(
        enrich_entries(user_tasks, tasks)
        .select("user_id", F.col("list_id").alias("tie"))
        .distinct()
    )
    aggregates = {
        "group_people": F.count_distinct("user_id"),
        "group_lists": F.count_distinct("tie"),
    }
    groups = with_group_aggregates(
        _assign_user_components(links), ["component"], **aggregates
    )
    return groups.select(
        "user_id", F.col("component").alias("group_id"), "group_people", "group_lists"
    ).distinct()


def resolve_identities(rosters: DataFrame, entries: DataFrame) -> DataFrame:
    """Map logins transitively linked by email address to one `person_id`, with that person's total hours.

    Email matching ignores ASCII case and leading or trailing spaces. Names are never used for matching.
    """
    normalized_email = F.nullif(
        F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase), F.lit("")
    )
    members = flatten_members(rosters).filter(F.col("user_id").isNotNull())
    links = materialize(
        members.select("user_id", normalized_email.alias("tie")).distinct()
    )
    logins = (
        _assign_user_components(links)
        .select("user_id", F.col("component").alias("person_id"))
        .distinct()
    )
    identities = with_group_aggregates(
        logins.join(sum_time(entries, "user_id"), "user_id", "left"),
        ["person_id"],
        logins=F.count("*"),
        person_hours=hours_or_zero(F.sum("duration_ms")),
    )
    return identities.select("user_id", "person_id", "logins", "person_hours")


def find_collaborator_pairs(entries: DataFrame, tile_people: int = 128) -> DataFrame:
    """Return the user pairs in each team that share tasks, with the Jaccard `similarity` of their task sets.

    Every pair that shares a task is part of the result, so none can be pruned. To mitigate skew, a popular
    task's users are hashed into buckets of about `tile_people`. Each pair of buckets (a tile) has its own
    join key, which distributes the task's pairs evenly across the cluster.
    """
    task_keys = ["team_id", "task_id"]
    user_tasks = (
        entries.filter(F.col("user_id").isNotNull())
        .select(*task_keys, "user_id")
        .distinct()
    )
    user_tasks = with_group_aggregates(user_tasks, task_keys, people=F.count("*"))
    num_buckets = F.ceil(F.col("people") / tile_people)
    salted = user_tasks.filter(F.col("people") > 1).select(
        *task_keys,
        "user_id",
        F.pmod(F.xxhash64("user_id"), num_buckets).alias("own_band"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("other_band"),
    )
    join_keys = [*task_keys, "band_a", "band_b"]
    # The join outputs far more rows than it reads, so fix the partition count and prevent a broadcast join.
    left = salted.toDF(*task_keys, "user_a", "band_a", "band_b").repartition(
        get_shuffle_partitions(salted.sparkSession), *join_keys
    )
    right = salted.toDF(*task_keys, "user_b", "band_b", "band_a").hint("merge")
    pairs = (
        left.join(right, join_keys)
        .filter(F.col("user_a") < F.col("user_b"))
        .groupBy("team_id", "user_a", "user_b")
        .agg(F.count("*").alias("shared_tasks"))
    )
    counts = user_tasks.groupBy("team_id", "user_id").count()
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            counts.toDF("team_id", f"user_{side}", f"tasks_{side}"),
            ["team_id", f"user_{side}"],
        )
    union_size = F.col("tasks_a") + F.col("tasks_b") - F.col("shared_tasks")
    return pairs.withColumn("similarity", F.col("shared_tasks") / union_size).drop(
        "tasks_a", "tasks_b"
    )


def _expand_pairs(
    pairs: DataFrame, lists: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Add `<value_col>_1` and `<value_col>_2` by joining each side to its distinct values on space and `key_col`."""
    lookup = lists.select("space_id", key_col, value_col).distinct()
    for side in (1, 2):
        renamed = lookup.toDF("space_id", f"{key_col}_{side}", f"{value_col}_{side}")
        pairs = skew_join(pairs, renamed, ["space_id", f"{key_col}_{side}"], "inner")
    return pairs


def find_name_variants(docs: DataFrame) -> DataFrame:
    """Find pairs of differently named lists in a space within edit distance 2, after normalizing case and spacing."""
    hierarchy = flatten_task_hierarchy(docs).filter(F.col("list_id").isNotNull())
    lists = latest_per_key(hierarchy, ["list_id"], "doc_pos").dropna(
        subset=["space_id", "list_name"]
    )
    normalized = F.regexp_replace(F.trim(F.lower("list_name")), " +", " ")
    lists = materialize(
        lists.select("space_id", normalized, "list_name", "list_id").toDF(
            "space_id", "form", "name", "id"
        )
    )

    names = lists.select("space_id", "form").distinct()
    self_pairs = names.select("space_id", "form", "form", F.lit(0))
    pairs = (
        find_similar_names(names.toDF("scope", "name"))
        .union(self_pairs)
        .toDF("space_id", "form_1", "form_2", "edits")
    )
    # Pair the original names before expanding to list ids, to avoid a cross product of identically named lists.
    name_pairs = _expand_pairs(pairs, lists, "form", "name")
    variant_pairs = name_pairs.filter(
        (F.col("edits") > 0) | (F.col("name_1") < F.col("name_2"))
    )
    pairs = _expand_pairs(variant_pairs, lists, "name", "id")

    sides = [
        F.struct(F.col(f"id_{n}").alias("id"), F.col(f"name_{n}").alias("name"))
        for n in (1, 2)
    ]
    list_a = F.least(*sides)
    list_b = F.greatest(*sides)
    return pairs.select(
        "space_id",
        list_a["id"].alias("list_a"),
        list_b["id"].alias("list_b"),
        list_a["name"].alias("name_a"),
        list_b["name"].alias("name_b"),
        "edits",
    )
