"""Team roster transformations. Order matters: reports use an account's first team and number its members from 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.operators.joins import earliest_per_key, latest_per_key, skew_join

# Sentinel member number that selects the whole team.
ALL_MEMBERS = 0


def _user_columns() -> list[Column]:
    user = F.col("member.user")
    return [
        user["id"].alias("user_id"),
        user["username"].alias("user_name"),
        user["email"].alias("email"),
    ]


def flatten_members(rosters: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode rosters to one row per member of each team, with 0-based `team_pos` and `member_pos`."""
    teams = rosters.select(*keep_cols, F.posexplode("teams").alias("team_pos", "team"))
    members = teams.select(
        *keep_cols,
        "team_pos",
        F.col("team.id").alias("team_id"),
        F.posexplode("team.members").alias("member_pos", "member"),
    )
    return members.select(
        *keep_cols, "team_pos", "team_id", "member_pos", *_user_columns()
    )


def select_first_team(rosters: DataFrame) -> DataFrame:
    """Return the `team_id` and `members` of each account's first team, or nulls if it has no teams."""
    team = F.get("teams", 0)
    return rosters.select(
        "account_id", team["id"].alias("team_id"), team["members"].alias("members")
    )


def number_members(rosters: DataFrame) -> DataFrame:
    """The members of each account's first team, numbered from 1. A null member keeps its number."""
    members = select_first_team(rosters).select(
        "account_id", "team_id", F.posexplode("members").alias("pos", "member")
    )
    return members.select(
        "account_id", "team_id", (F.col("pos") + 1).alias("member_no"), *_user_columns()
    )


def select_members(rosters: DataFrame, member_no: int | None = None) -> DataFrame:
    """Return each account's member with the given `member_no`, or all members if it is None."""
    if member_no is None:
        return number_members(rosters)
    if member_no < 1:
        raise ValueError(
            f"members are numbered from 1, so there is no member {member_no}"
        )
    return number_members(rosters).filter(F.col("member_no") == member_no)


def select_members_or_raise(rosters: DataFrame, member_no: int | None) -> DataFrame:
    """Like `select_members`, but raise ValueError if no account's first team has the given `member_no`."""
    members = select_members(rosters, member_no)
    if member_no is not None and members.isEmpty():
        raise ValueError(f"no first team has a member number {member_no}")
    return members


def find_accounts_missing_member(rosters: DataFrame, member_no: int) -> DataFrame:
    """Return accounts whose first team has no team id, or no user id at `member_no`."""
    user_id = F.get("members", member_no - 1)["user"]["id"]
    return (
        select_first_team(rosters)
        .filter(F.col("team_id").isNull() | user_id.isNull())
        .drop("members")
    )


def distinct_team_users(members: DataFrame) -> DataFrame:
    """Return the distinct, non-null (`team_id`, `user_id`) pairs in `members`."""
    return members.select("team_id", "user_id").dropna().distinct()


def filter_assignees(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Keep entries that match `members` on user and team. Duplicate members do not duplicate entries."""
    # Avoid a semi-join: Spark may push it below an aggregation of the entries and shuffle unaggregated rows.
    return skew_join(
        entries, distinct_team_users(members), ["user_id", "team_id"], "inner"
    )


def values_by_member_no(rosters: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a user `column` per account and `member_no`, including `ALL_MEMBERS`."""
    member_no = F.explode(F.array("member_no", F.lit(ALL_MEMBERS))).alias("member_no")
    return (
        number_members(rosters)
        .dropna(subset=[column])
        .select("account_id", member_no, column)
        .distinct()
    )


def build_assignee_lists(rosters: DataFrame) -> DataFrame:
    """Build comma-separated user ids, in roster order, per account and `member_no`, including `ALL_MEMBERS`."""
    user_ids = F.col("members.user.id")
    selections = F.concat(
        F.array(user_ids), F.transform(user_ids, lambda user_id: F.array(user_id))
    )
    non_null_ids = F.array_compact("ids")
    return (
        select_first_team(rosters)
        .select("account_id", F.posexplode(selections).alias("member_no", "ids"))
        .select(
            "account_id",
            "member_no",
            F.array_join(non_null_ids.cast("array<string>"), ",").alias("assignees"),
            F.size(non_null_ids).alias("assignee_count"),
        )
    )


def newest_rosters(responses: DataFrame) -> DataFrame:
    """Return each account's roster from its latest valid response."""
    return latest_per_key(responses, ["account_id"], "response_id").select(
        "account_id", "teams"
    )


def upsert_rosters(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `stored` by account. Accounts without a valid response keep their stored roster."""
    return (
        stored.select("account_id", "teams")
        .join(updates, "account_id", "left_anti")
        .unionByName(updates)
    )


def diff_rosters(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the users who joined, left or were renamed in the first team of each account in `updates`."""

    def select_prefixed_members(rosters: DataFrame, prefix: str) -> DataFrame:
        members = number_members(rosters).dropna(subset=["user_id"])
        return earliest_per_key(members, ["account_id", "user_id"], "member_no").select(
            "account_id",
            "user_id",
            F.col("member_no").alias(f"{prefix}_no"),
            F.col("user_name").alias(f"{prefix}_name"),
        )

    old_members = select_prefixed_members(
        stored.join(updates, "account_id", "left_semi"), "old"
    )
    change_kind = (
        F.when(F.col("old_no").isNull(), "joined")
        .when(F.col("new_no").isNull(), "left")
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed")
    )
    return (
        old_members.join(
            select_prefixed_members(updates, "new"), ["account_id", "user_id"], "full"
        )
        .select(
            "account_id",
            "user_id",
            change_kind.alias("change_kind"),
            "old_name",
            "new_name",
        )
        .dropna(subset=["change_kind"])
    )
