"""Estimate the duration of entries whose timers are still running.

Log duration is modelled as the overall median plus effects for the team, the user, the words in the task name,
the task, the words in the description, and the time of week. Each effect is the mean residual after the preceding
factors, shrunk towards 0 for levels with few entries. A text's effect is the mean over its known words, and
unseen levels have no effect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import local_date
from hourloom.models.features import day_band, words
from hourloom.operators.joins import skew_join
from hourloom.scratch import materialize

# Factors in fitting order, each mapped to the entry count at which a level's effect is shrunk by half.
SHRINKAGE = {
    "team": 20.0,
    "person": 3.0,
    "task_word": 5.0,
    "task": 2.0,
    "description_word": 50.0,
    "start": 50.0,
}
INTERCEPT = "overall"
# Default estimate when there is no training data.
FALLBACK_MS = 3_600_000


def _factor_levels(timezone: str) -> list[Column]:
    """Return one array column per factor, holding the entry's levels."""
    start_bucket = F.concat_ws(
        "/", F.weekday(local_date("start_ms", timezone)), day_band(timezone)
    )
    return [
        F.array("team_id").alias("team"),
        F.array(F.col("user_id").cast("string")).alias("person"),
        words("task_name").alias("task_word"),
        F.array("task_id").alias("task"),
        words("time_description").alias("description_word"),
        F.array(start_bucket).alias("start"),
    ]


def _add_effect(
    df: DataFrame, features: DataFrame, model: DataFrame, factor: str
) -> DataFrame:
    """Add a factor's effect to `fitted`, computing it once per distinct array of levels in `features`."""
    levels = (
        features.select(factor)
        .distinct()
        .select(F.xxhash64(factor).alias("case"), F.explode(factor).alias("level"))
    )
    matched_levels = skew_join(
        levels, model.filter(F.col("factor") == factor), ["level"], "inner"
    )
    effects = matched_levels.groupBy("case").agg(F.avg("effect").alias("effect"))
    joined = skew_join(
        df.withColumn("case", F.xxhash64(factor)).drop(factor), effects, ["case"]
    )
    return joined.withColumn(
        "fitted", F.col("fitted") + F.coalesce("effect", F.lit(0.0))
    ).drop("case", "effect")


def train(entries: DataFrame, timezone: str) -> DataFrame:
    """Fit the effects table (`factor`, `level`, `effect`) on entries with a positive duration."""
    examples = materialize(
        entries.select(
            *_factor_levels(timezone), F.log("duration_ms").alias("observed")
        )
    )
    median = F.coalesce(F.percentile_approx("observed", 0.5), F.log(F.lit(FALLBACK_MS)))
    intercept = examples.agg(median).first()[0]
    effect_tables = [
        entries.sparkSession.range(1).select(
            F.lit(INTERCEPT).alias("factor"),
            F.lit("").alias("level"),
            F.lit(intercept).alias("effect"),
        )
    ]
    df = examples.withColumn("fitted", F.lit(intercept))
    for factor, shrinkage in SHRINKAGE.items():
        df = materialize(df) if effect_tables[1:] else df
        effect = F.sum(F.col("observed") - F.col("fitted")) / (F.count("*") + shrinkage)
        effects = (
            df.withColumn("level", F.explode(factor))
            .groupBy("level")
            .agg(effect.alias("effect"))
            .dropna()
        )
        effect_tables.append(materialize(effects.withColumn("factor", F.lit(factor))))
        df = _add_effect(df, examples, effect_tables[-1], factor)
    return reduce(DataFrame.unionByName, effect_tables)


def predict(
    model: DataFrame, entries: DataFrame, timezone: str, *keep_cols: str
) -> DataFrame:
    """Return `keep_cols` with the prediction `estimated_ms` and the baseline `median_ms`."""
    intercept = model.filter(F.col("factor") == INTERCEPT).first()["effect"]
    df = features = materialize(
        entries.select(
            *keep_cols, *_factor_levels(timezone), F.lit(intercept).alias("fitted")
        )
    )
    for factor in SHRINKAGE:
        df = _add_effect(df, features, model, factor)
    return df.select(
        *keep_cols,
        F.exp("fitted").alias("estimated_ms"),
        F.exp(F.lit(intercept)).alias("median_ms"),
    )


def evaluate(predictions: DataFrame, actual_col: str) -> DataFrame:
    """Compute the mean absolute log error of the model and the baseline over rows where `actual_col` is not null."""
    return predictions.agg(
        F.count(actual_col).alias("entries"),
        F.avg(F.abs(F.log(F.col("estimated_ms") / F.col(actual_col)))).alias(
            "log_error"
        ),
        F.avg(F.abs(F.log(F.col("median_ms") / F.col(actual_col)))).alias(
            "baseline_log_error"
        ),
    )
