"""Predict the list of a time entry from its user and description.

Every team has its own lists, so there is one label per list, too many for a dense model. Instead, each feature
(a description token, the user, or the team itself; column `clue`) votes for the lists it co-occurred with in
that team. The model is a sparse table of vote weights, and prediction is a join against it.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.models.features import words
from hourloom.operators.joins import skew_join, top_per_key, with_group_aggregates
from hourloom.scratch import materialize

# Bias feature present on every entry. Its votes act as the team's prior, and its top list is the baseline.
TEAM_FEATURE = "#team"
# Pseudo-count added to each feature's total, so that rare features do not get overconfident votes.
SMOOTHING = 2.0
# Number of votes per feature in the first iteration, and the factor by which each iteration increases it.
_TOP_K_VOTES = 8


def _extract_features() -> Column:
    user_feature = F.concat(
        F.lit("@"), F.coalesce(F.col("user_id").cast("string"), F.lit(""))
    )
    return F.concat(
        F.array(F.lit(TEAM_FEATURE), user_feature),
        F.sort_array(words("time_description")),
    )


def train(labelled_entries: DataFrame) -> DataFrame:
    """Fit the vote table (`team_id`, `clue`, `list_id`, `vote`, `is_favourite`) on entries with a `list_id`."""
    occurrences = labelled_entries.select(
        "team_id", "list_id", F.explode(_extract_features()).alias("clue")
    )
    counts = occurrences.groupBy("team_id", "clue", "list_id").agg(
        F.count("*").alias("together")
    )
    feature_stats = with_group_aggregates(
        counts,
        ["team_id", "clue"],
        sightings=F.sum("together"),
        favourite=F.min_by("list_id", F.struct(-F.col("together"), "list_id")),
    )
    prob = F.col("together") / (F.col("sightings") + SMOOTHING)
    is_most_frequent = F.col("list_id") == F.col("favourite")
    # Use odds rather than probabilities, so one highly predictive feature outweighs several weaker ones.
    return feature_stats.select(
        "team_id",
        "clue",
        "list_id",
        (prob / (1 - prob)).alias("vote"),
        is_most_frequent.alias("is_favourite"),
    )


def _top_votes_per_feature(model: DataFrame, features: DataFrame, k: int) -> DataFrame:
    """Return the top `k` `votes` per feature, plus the next with a null list as an upper bound on the rest."""
    keys = ["team_id", "clue"]
    matched = skew_join(model, features.select(*keys).distinct(), keys, "left_semi")
    # Fixed-point sums are order-independent, which keeps tie-breaking deterministic.
    votes = matched.select(
        *keys,
        "list_id",
        "is_favourite",
        (F.col("vote") * 1e6).cast("long").alias("points"),
    )
    ranked = top_per_key(
        votes,
        keys,
        [F.desc("points"), F.desc("is_favourite"), "list_id"],
        k + 1,
        "rank",
    )
    is_baseline = F.col("is_favourite") & (F.col("clue") == TEAM_FEATURE)
    top_k_list_id = F.when(F.col("rank") <= k, F.col("list_id"))
    vote = F.struct(
        top_k_list_id.alias("list_id"), "points", is_baseline.alias("is_usual")
    )
    return ranked.groupBy(*keys).agg(F.collect_list(vote).alias("votes"))


def _pick_winners(model: DataFrame, cases: DataFrame, k: int) -> DataFrame:
    """Pick each case's best list from the top `k` votes per feature. `is_open` means the rest could change it."""
    features = cases.select("case_no", "team_id", F.explode("clues").alias("clue"))
    joined = skew_join(
        features,
        _top_votes_per_feature(model, features, k),
        ["team_id", "clue"],
        "inner",
    )
    # Repartition before exploding the vote arrays, so (case, list) pairs are never shuffled.
    votes = (
        joined.select("case_no", "votes")
        .repartition("case_no")
        .select("case_no", F.inline("votes"))
    )
    scores = votes.groupBy("case_no", "list_id").agg(
        F.sum("points").alias("score"), F.max("is_usual").alias("usual")
    )
    has_list = F.col("list_id").isNotNull()
    candidate = F.when(
        has_list, F.struct((-F.col("score")).alias("deficit"), "list_id")
    )
    rankings = scores.groupBy("case_no").agg(
        F.sort_array(F.collect_list(candidate)).alias("standings"),
        F.max(F.when(~has_list, F.col("score"))).alias("uncounted"),
        F.max(F.when(F.col("usual"), F.col("list_id"))).alias("usual_list_id"),
    )
    winner = F.get("standings", 0)
    runner_up = F.get("standings", 1)
    is_unresolved = runner_up["deficit"] - winner["deficit"] <= F.col("uncounted")
    suggested = winner["list_id"].alias("suggested_list_id")
    return rankings.select(
        "case_no", suggested, "usual_list_id", is_unresolved.alias("is_open")
    )


def predict(model: DataFrame, entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `suggested_list_id` and the team's most frequent list, `usual_list_id`, for each `entry_pos`.

    Both are null for teams not seen in training. Entries with the same team and features are deduplicated into
    one case. A common word votes for nearly every list of a large team, so each case is scored on the top k votes
    per feature, increasing k until the remaining votes cannot change the winner. The result matches a full count.
    """
    df = entries.select(
        "entry_pos", *extra_cols, "team_id", _extract_features().alias("clues")
    )
    df = materialize(
        df.withColumn(
            "case", F.unhex(F.sha2(F.to_json(F.struct("team_id", "clues")), 256))
        )
    )
    distinct_cases = df.select("case", "team_id", "clues").distinct()
    cases = materialize(
        distinct_cases.withColumn("case_no", F.monotonically_increasing_id())
    )
    unresolved, resolved = cases, []
    for iteration in count(1):
        scored = materialize(
            _pick_winners(model, unresolved, _TOP_K_VOTES**iteration).fillna(
                {"is_open": False}
            )
        )
        resolved.append(scored.filter(~F.col("is_open")).drop("is_open"))
        if scored.filter("is_open").isEmpty():
            break
        unresolved = materialize(
            unresolved.join(scored.filter("is_open"), "case_no", "left_semi")
        )
    predictions = (
        cases.select("case", "case_no")
        .join(reduce(DataFrame.union, resolved), "case_no")
        .drop("case_no")
    )
    return skew_join(
        df.select("entry_pos", *extra_cols, "case"), predictions, ["case"]
    ).drop("case")


def evaluate(predictions: DataFrame, label_col: str) -> DataFrame:
    """Compute model and baseline accuracy over the predictions with a non-null `label_col`."""
    return predictions.filter(F.col(label_col).isNotNull()).agg(
        F.count("*").alias("entries"),
        F.avg(
            F.col(label_col).eqNullSafe(F.col("suggested_list_id")).cast("int")
        ).alias("accuracy"),
        F.avg(F.col(label_col).eqNullSafe(F.col("usual_list_id")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
