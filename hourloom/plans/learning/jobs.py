"""Jobs that train a model, save it with evaluation metrics against a baseline, and run inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.models import duration, forecast, patterns, suggestion, suspicion
from hourloom.operators.entries import (
    filter_complete_entries,
    flatten_entries,
    with_task,
)
from hourloom.operators.tasks import enrich_entries, with_project
from hourloom.period import Period
from hourloom.plans.defaults import FORECAST_HISTORY, TRAINING_CUTOFF_MS, ZONE
from hourloom.plans.inputs import Inputs
from hourloom.scratch import materialize
from hourloom.sinks.output import Output


def project_suggestion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff_ms: int = TRAINING_CUTOFF_MS,
) -> DataFrame:
    """Predict a list for each entry outside the training set, so blocked and taskless entries get a likely project."""
    inputs = Inputs(spark, data_dir)
    out = Output(spark, out_dir).folder("project_suggestion")
    entries_with_start = flatten_entries(inputs.raw_entries()).filter(
        F.col("start_ms").isNotNull()
    )
    is_training_example = F.col("list_id").isNotNull() & (F.col("start_ms") < cutoff_ms)
    dataset = materialize(
        enrich_entries(entries_with_start, inputs.tasks()).select(
            "entry_pos",
            "team_id",
            "user_id",
            "time_description",
            "list_id",
            is_training_example.alias("is_example"),
        )
    )
    model = out.write_table("model", suggestion.train(dataset.filter("is_example")))
    inference_entries = dataset.filter(~F.col("is_example")).withColumnRenamed(
        "list_id", "actual_list_id"
    )
    predictions = out.write_table(
        "predictions", suggestion.predict(model, inference_entries, "actual_list_id")
    )
    out.write_table("quality", suggestion.evaluate(predictions, "actual_list_id"))
    return predictions.drop("usual_list_id")


def weekly_hours_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = FORECAST_HISTORY,
) -> DataFrame:
    """Forecast each user's hours for the four weeks after `period`, for capacity planning."""
    out = Output(spark, out_dir).folder("weekly_forecast")
    forecasts = out.write_table(
        "predictions",
        forecast.forecast_weeks(Inputs(spark, data_dir).timed_entries(), period),
    )
    out.write_table("quality", forecast.evaluate(forecasts))
    return forecasts.drop("last_hours")


def entry_duration_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff_ms: int = TRAINING_CUTOFF_MS,
    zone: str = ZONE,
) -> DataFrame:
    """Predict the duration of running timers, using finished entries from the cutoff onward as a holdout set."""
    entries = Inputs(spark, data_dir).entries()
    out = Output(spark, out_dir).folder("duration_estimate")
    is_finished = F.col("duration_ms") > 0
    is_before_cutoff = F.col("start_ms") < cutoff_ms
    model = out.write_table(
        "model", duration.train(entries.filter(is_finished & is_before_cutoff), zone)
    )
    inference_entries = entries.filter(
        (is_finished & ~is_before_cutoff) | (F.col("duration_ms") < 0)
    )
    inference_entries = inference_entries.withColumn(
        "actual_ms", F.when(is_finished, F.col("duration_ms"))
    )
    predictions = out.write_table(
        "predictions",
        duration.predict(model, inference_entries, zone, "entry_pos", "actual_ms"),
    )
    out.write_table("quality", duration.evaluate(predictions, "actual_ms"))
    return predictions.drop("median_ms")


def work_pattern_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Group users into four clusters by their time-of-day work profile, and save the centroids."""
    profiles = materialize(
        patterns.build_day_profiles(Inputs(spark, data_dir).timed_entries(), zone)
    )
    centroids = patterns.fit_centres(profiles)
    Output(spark, out_dir).write_table(
        "work_patterns/centres", patterns.centres_to_df(spark, centroids)
    )
    return patterns.assign_clusters(profiles, centroids)


def suspicious_entry_scores(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Rank entries by a per-user anomaly score based on hour, duration, project and description."""
    inputs = Inputs(spark, data_dir)
    entries = with_task(filter_complete_entries(inputs.raw_entries()))
    return suspicion.compute_anomaly_scores(with_project(entries, inputs.tasks()), zone)
