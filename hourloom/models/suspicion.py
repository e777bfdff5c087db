"""Compute anomaly scores for time entries relative to each user's history.

The score sums the surprisal, in nats, of four features, each measured against the user's other entries:

- hour, project: the negative log of the fraction of their entries with the same time-of-day band, or project;
- description: the same measure averaged over its distinct words, treating a blank description as its own token;
- length: log(1 + z^2), where z is the per-user z-score of the log duration. Running timers and zero-duration
  entries are scored by the fraction of the user's entries in the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.models.features import day_band, words
from hourloom.operators.joins import skew_join, with_group_aggregates
from hourloom.operators.ordered import add_row_numbers
from hourloom.scratch import materialize

FEATURES = ("hour", "length", "project", "description")
# Prior variance of log durations, weighted as one entry, for users with few entries or identical durations.
PRIOR_VARIANCE = 0.5
# An incorrect duration costs the client more than an incorrect label.
LENGTH_WEIGHT = 2.0


def _mean_log_word_frequency(df: DataFrame) -> DataFrame:
    """Return the mean log document frequency of each entry's words, counted over the same user's entries."""
    tokens = df.select("entry_pos", "user_id", F.explode_outer("words").alias("word"))
    token_counts = with_group_aggregates(tokens, ["user_id", "word"], uses=F.count("*"))
    return token_counts.groupBy("entry_pos").agg(F.avg(F.log("uses")).alias("log_uses"))


def compute_anomaly_scores(entries: DataFrame, timezone: str) -> DataFrame:
    """Return each entry's scores, top contributing feature (`reason`) and 1-based `review_rank`.

    `entries` must have a `project` column. Entries with a null user id are scored as one group.
    """
    categories = {
        "hour": day_band(timezone),
        "project": F.col("project"),
        "state": F.signum("duration_ms"),
    }
    feature_cols = [expr.alias(name) for name, expr in categories.items()]
    df = entries.select(
        "entry_pos",
        "user_id",
        "duration_ms",
        words("time_description").alias("words"),
        *feature_cols,
    )
    df = materialize(df)

    # Compute statistics per feature combination, so the entries are joined to them only once.
    log_ms = F.when(F.col("duration_ms") > 0, F.log("duration_ms"))
    aggs = {
        "n": F.count("*"),
        "timed": F.count(log_ms),
        "total": F.sum(log_ms),
        "squares": F.sum(log_ms**2),
    }
    groups = materialize(
        df.groupBy("user_id", *categories).agg(
            *[expr.alias(name) for name, expr in aggs.items()]
        )
    )
    timed_count = F.nullif(F.sum("timed"), F.lit(0))
    mean = F.sum("total") / timed_count
    variance = (F.sum("squares") - timed_count * mean**2 + PRIOR_VARIANCE) / timed_count
    stats = groups.groupBy("user_id").agg(
        F.sum("n").alias("entries"), mean.alias("mean"), variance.alias("variance")
    )
    profile = skew_join(
        groups.select("user_id", *categories), stats, ["user_id"], nulls_match=True
    )
    for name in categories:
        value_counts = groups.groupBy("user_id", name).agg(
            F.sum("n").alias(f"same_{name}")
        )
        profile = skew_join(profile, value_counts, ["user_id", name], nulls_match=True)

    surprisals = {
        name: F.log(F.col("entries") / F.col(f"same_{name}")) for name in categories
    }
    surprisals["description"] = F.greatest(
        F.log("entries") - F.col("log_uses"), F.lit(0.0)
    )
    deviation = F.log1p(
        (log_ms - F.col("mean")) ** 2 / F.greatest("variance", F.lit(1e-6))
    )
    surprisals["length"] = LENGTH_WEIGHT * F.coalesce(deviation, surprisals["state"])
    df = df.drop("words").join(_mean_log_word_frequency(df), "entry_pos")
    # Round so that floating-point error, which depends on summation order, does not affect the ranking.
    scores = {name: F.rint(surprisals[name] * 1e6) / 1e6 for name in FEATURES}
    top_feature = F.greatest(
        *[
            F.struct(scores[name].alias("part"), F.lit(name).alias("name"))
            for name in FEATURES
        ]
    )
    scored = skew_join(df, profile, ["user_id", *categories], nulls_match=True).select(
        "entry_pos",
        "user_id",
        "project",
        "duration_ms",
        *[score.alias(f"{name}_score") for name, score in scores.items()],
        top_feature["name"].alias("reason"),
        sum(scores.values()).alias("score"),
    )
    ranked = add_row_numbers(
        scored.withColumn("ease", -F.col("score")),
        ["ease", "entry_pos"],
        "review_rank",
        first=1,
    )
    return ranked.drop("ease")
