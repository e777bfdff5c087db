"""Check that approximations stay within their error bounds and models beat their baselines on held-out weeks."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from hourloom.models import patterns
from hourloom.plans.audit.jobs import audit_sample
from hourloom.plans.catalog import with_shared_views
from hourloom.plans.dashboard import jobs as dashboard
from hourloom.plans.defaults import FORECAST_HISTORY, TRAINING_CUTOFF_MS
from hourloom.plans.learning import jobs as learning
from tests.builders import (
    CLUSTER_LIKE_SETTINGS,
    DAY,
    HOUR,
    MINUTE,
    at,
    doc,
    entry,
    collect_sorted,
    session_settings,
    task_json,
    write_tables,
)
from tests.comparison import connect


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(with_shared_views(sql)).fetchall()


def quality(out_dir):
    (metrics_dir,) = out_dir.glob("*/quality")
    return pq.read_table(metrics_dir).to_pylist()[0]


def test_approx_active_counts_are_within_tolerance(spark, data_dir):
    expected = query(
        data_dir,
        """
        SELECT ['day', 'month', 'all'][grouping(work_date, month_start)], coalesce(work_date, month_start),
            count(*), count(DISTINCT user_id), count(DISTINCT task_id)
        FROM entries GROUP BY GROUPING SETS (work_date, month_start, ()) ORDER BY ALL
        """,
    )
    actual = collect_sorted(dashboard.approx_active_counts(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for row, expected_row in zip(actual, expected):
        assert row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)


def test_approx_duration_quantiles_are_within_rank_error(spark, data_dir):
    durations = dict(
        query(
            data_dir,
            "SELECT project, list(ms ORDER BY ms) FROM facts WHERE ms > 0 GROUP BY ALL",
        )
    )
    durations.pop(None)
    actual = dashboard.approx_duration_quantiles(spark, data_dir).collect()
    assert {row.project: row.entries for row in actual} == {
        project: len(values) for project, values in durations.items()
    }
    for project, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(durations[project], estimate) + 1
            max_rank = bisect_right(durations[project], estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )


def test_audit_sample_is_stratified_unbiased_and_deterministic(spark, data_dir):
    strata = query(
        data_dir,
        "SELECT team_id, month_start, list_sort(list(entry_pos)) FROM entries GROUP BY ALL",
    )
    sample = collect_sorted(audit_sample(spark, data_dir))
    draws_by_stratum = defaultdict(list)
    for team_id, month, *draw in sample:
        draws_by_stratum[team_id, month].append(draw)
    ranks = []
    for team_id, month, positions in strata:
        sample_size = min(10, len(positions))
        draw_numbers, sampled_positions, _, populations, weights = zip(
            *draws_by_stratum[team_id, month]
        )
        assert (
            draw_numbers == tuple(range(1, sample_size + 1))
            and len(set(sampled_positions)) == sample_size
        )
        assert set(populations) == {len(positions)} and set(weights) == {
            len(positions) / sample_size
        }
        ranks += [
            (positions.index(pos) + 0.5) / len(positions) for pos in sampled_positions
        ]
    assert abs(np.mean(ranks) - 0.5) <= 1.5 / math.sqrt(len(sample))
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        assert collect_sorted(audit_sample(spark, data_dir)) == sample


def labelled_entries(data_dir):
    return query(
        data_dir,
        f"""
        SELECT entry_pos, team_id, list_id, list_id IS NOT NULL AND start_ms < {TRAINING_CUTOFF_MS}
        FROM typed_entries LEFT JOIN current_tasks USING (task_id) WHERE start_ms IS NOT NULL ORDER BY entry_pos
        """,
    )


def test_suggestions_cover_non_training_entries_with_lists_from_same_team(
    spark, data_dir
):
    rows = labelled_entries(data_dir)
    lists_by_team = defaultdict(set)
    for _, team_id, list_id, _ in filter(lambda row: row[3], rows):
        lists_by_team[team_id].add(list_id)
    scoring_rows = [row for row in rows if not row[3]]
    predictions = collect_sorted(learning.project_suggestion(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (pos, list_id) for pos, _, list_id, _ in scoring_rows
    ]
    assert all(
        row[2] in (lists_by_team[input_row[1]] or {None})
        for row, input_row in zip(predictions, scoring_rows)
    )


def test_suggestions_beat_most_frequent_list_baseline(spark, sample_dir, tmp_path):
    rows = labelled_entries(sample_dir)
    lists_by_team = defaultdict(list)
    for _, team_id, list_id, _ in filter(lambda row: row[3], rows):
        lists_by_team[team_id].append(list_id)
    most_frequent = {
        team_id: max(sorted(set(lists)), key=lists.count)
        for team_id, lists in lists_by_team.items()
    }
    held_out = [
        (team_id, list_id)
        for _, team_id, list_id, is_training in rows
        if list_id and not is_training
    ]
    baseline = np.mean(
        [most_frequent.get(team_id) == list_id for team_id, list_id in held_out]
    )
    predictions = learning.project_suggestion(
        spark, sample_dir, str(tmp_path)
    ).collect()
    accuracy = np.mean(
        [actual == suggested for _, actual, suggested in predictions if actual]
    )
    assert accuracy >= baseline + 0.10
    metrics = quality(tmp_path)
    assert (metrics["accuracy"], metrics["baseline_accuracy"]) == pytest.approx(
        (accuracy, baseline)
    )


def test_suggestion_uses_description_and_ignores_task(spark, tmp_path):
    history = [("t1", "budget")] * 5 + [("t2", "Cable check")] * 4
    rows = [
        entry(n, "2019-01-07 09:00", task_id=task, time_description=text)
        for n, (task, text) in enumerate(history)
    ]
    rows.append(
        entry(
            20,
            "2019-02-04 09:00",
            task_id="t1",
            time_description="word " * 4000 + "CABLE",
        )
    )
    rows.append(entry(21, "2019-01-07 09:00", task="0", time_description=None))
    rows.append(entry(22, "2019-02-04 09:00", team_id="new"))
    input_dir = write_tables(
        tmp_path,
        time_entries=rows,
        task_docs=[doc(1, "t1", list_id="l1"), doc(2, "t2", list_id="l2")],
    )
    assert collect_sorted(learning.project_suggestion(spark, input_dir)) == [
        (20, "l1", "l2"),
        (21, None, "l1"),
        (22, "l1", None),
    ]


def test_list_that_is_rare_for_every_feature_can_be_suggested(spark, tmp_path):
    tokens = [f"word{n}" for n in range(200)]
    history = [
        (f"t{n}-{candidate}", token)
        for n, token in enumerate(tokens)
        for candidate in range(3)
        for _ in range(8)
    ]
    history.append(("rare", " ".join(tokens)))
    rows = [
        entry(n, "2019-01-07 09:00", task_id=task, time_description=text)
        for n, (task, text) in enumerate(history)
    ]
    rows.append(
        entry(-1, "2019-02-04 09:00", task="0", time_description=" ".join(tokens))
    )
    docs = [doc(n, task, list_id=task) for n, task in enumerate(dict(history))]
    input_dir = write_tables(tmp_path, time_entries=rows, task_docs=docs)
    assert collect_sorted(learning.project_suggestion(spark, input_dir)) == [
        (-1, None, "rare")
    ]


def test_forecasts_cover_four_weeks_per_active_user(spark, data_dir):
    expected = query(
        data_dir,
        """
        SELECT user_id, week_start, coalesce(sum(ms), 0) / 3600000
        FROM (
            SELECT DISTINCT user_id, DATE '2019-02-04' + unnest([0, 7, 14, 21]) AS week_start
            FROM timed_entries WHERE work_date BETWEEN '2018-10-01' AND '2019-02-03'
        ) LEFT JOIN timed_entries USING (user_id, week_start)
        GROUP BY ALL ORDER BY ALL
        """,
    )
    forecasts = collect_sorted(learning.weekly_hours_forecast(spark, data_dir))
    assert [row[:3] for row in forecasts] == expected
    assert all(0 <= row[3] < math.inf for row in forecasts)


def test_forecasts_beat_last_week_baseline(spark, sample_dir, tmp_path):
    last_week_sql = "SELECT user_id, sum(ms) / 3600000 FROM timed_entries WHERE week_start = '2019-01-28' GROUP BY ALL"
    last_week_hours = dict(query(sample_dir, last_week_sql))
    forecasts = learning.weekly_hours_forecast(
        spark, sample_dir, str(tmp_path)
    ).collect()
    mae = np.mean([abs(row.forecast_hours - row.actual_hours) for row in forecasts])
    baseline_mae = np.mean(
        [
            abs(last_week_hours.get(row.user_id, 0) - row.actual_hours)
            for row in forecasts
        ]
    )
    assert mae < baseline_mae
    metrics = quality(tmp_path)
    assert (metrics["error_hours"], metrics["baseline_error_hours"]) == pytest.approx(
        (mae, baseline_mae)
    )


def test_forecast_ignores_entries_outside_history_window(spark, tmp_path):
    rows = [
        entry(n, FORECAST_HISTORY.start_ms + 7 * n * DAY, 5 * HOUR)
        for n in range(12, 18)
    ]
    rows += [
        entry(30, FORECAST_HISTORY.start_ms - 1, 99 * HOUR),
        entry(31, FORECAST_HISTORY.last_ms + 1, 30 * HOUR),
    ]
    forecasts_df = learning.weekly_hours_forecast(
        spark, write_tables(tmp_path, time_entries=rows)
    )
    assert collect_sorted(forecasts_df, "actual_hours", "forecast_hours") == [
        (0.0, 5.0)
    ] * 3 + [(30.0, 5.0)]


@pytest.mark.parametrize(
    ("booked_weeks", "forecast"),
    [(range(10), 0.0), ([n for n in range(18) if n != 9], 5.0)],
)
def test_forecast_after_inactive_week_is_learned_from_other_users(
    spark, tmp_path, booked_weeks, forecast
):
    user_weeks = [(1, week) for week in range(17)] + [
        (user, week) for user in (2, 3) for week in booked_weeks
    ]
    start_ms = FORECAST_HISTORY.start_ms
    rows = [
        entry(n, start_ms + 7 * week * DAY, 5 * HOUR, (user, ""))
        for n, (user, week) in enumerate(user_weeks)
    ]
    forecasts_df = learning.weekly_hours_forecast(
        spark, write_tables(tmp_path, time_entries=rows)
    )
    assert (
        collect_sorted(forecasts_df.where("user_id = 1"), "forecast_hours")
        == [(forecast,)] * 4
    )


def test_duration_estimate_depends_on_text_team_and_start_time(spark, tmp_path):
    base_case = {
        "start": "2019-01-07 09:00",
        "name": "fix typo",
        "time_description": "quick note",
        "team_id": "T1",
    }
    long_overrides = {
        "start": "2019-01-05 22:00",
        "name": "fix roof",
        "time_description": "quick retreat",
        "team_id": "T2",
    }
    cases = [base_case] + [
        base_case | {name: value} for name, value in long_overrides.items()
    ]

    def make_entry(pos, duration, name, **columns):
        return entry(pos, duration=duration, task=task_json(f"t{pos}", name), **columns)

    history = cases * 50 + [base_case] * 900
    rows = [
        make_entry(100 + n, HOUR if case is base_case else 9 * HOUR, **case)
        for n, case in enumerate(history)
    ]
    rows += [make_entry(n, -1, **case) for n, case in enumerate(cases)]
    baseline, *variants = collect_sorted(
        learning.entry_duration_estimate(
            spark, write_tables(tmp_path, time_entries=rows)
        )
    )
    assert len(variants) == 4 and all(
        variant[2] > 1.1 * baseline[2] for variant in variants
    )


def test_durations_are_estimated_for_held_out_entries_and_running_timers(
    spark, data_dir
):
    expected = query(
        data_dir,
        f"""
        SELECT entry_pos, CASE WHEN ms > 0 THEN ms END FROM entries
        WHERE ms < 0 OR ms > 0 AND start_ms >= {TRAINING_CUTOFF_MS} ORDER BY ALL
        """,
    )
    predictions = collect_sorted(learning.entry_duration_estimate(spark, data_dir))
    assert [row[:2] for row in predictions] == expected
    assert all(0 < row[2] < math.inf for row in predictions)


def test_duration_estimates_beat_median_baseline(spark, sample_dir, tmp_path):
    ((median,),) = query(
        sample_dir,
        f"SELECT median(ms) FROM entries WHERE ms > 0 AND start_ms < {TRAINING_CUTOFF_MS}",
    )
    predictions_df = learning.entry_duration_estimate(spark, sample_dir, str(tmp_path))
    _, actual, estimated = np.array(predictions_df.dropna().collect()).T
    log_error = np.abs(np.log(estimated / actual)).mean()
    assert log_error <= 0.8 * np.abs(np.log(median / actual)).mean()
    assert quality(tmp_path)["log_error"] == pytest.approx(log_error)


def test_time_of_day_profiles_match_sql(spark, data_dir):
    band_exprs = ", ".join(
        f"count(*) FILTER (hour(local_start) // 4 = {n}) / count(*)" for n in range(6)
    )
    sql = f"SELECT user_id, count(*), {band_exprs} FROM timed_entries GROUP BY ALL HAVING count(*) >= 20 ORDER BY ALL"
    assert collect_sorted(
        learning.work_pattern_clusters(spark, data_dir).drop("cluster_id")
    ) == query(data_dir, sql)


def test_within_cluster_variance_is_low(spark, sample_dir, tmp_path):
    clustered_pdf = learning.work_pattern_clusters(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    points = clustered_pdf[patterns.BAND_COLUMNS].to_numpy()
    labels = clustered_pdf.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert pq.read_table(tmp_path / "work_patterns" / "centres").num_rows == 4


@pytest.mark.parametrize("kinds", [1, 4, 5])
def test_clustering_handles_mostly_duplicate_profiles(spark, kinds):
    bands = [0] * 300 + list(range(kinds))
    profiles_df = spark.createDataFrame(
        [[float(n == band) for n in range(6)] for band in bands], patterns.BAND_COLUMNS
    )
    clustered_rows = (
        patterns.assign_clusters(profiles_df, patterns.fit_centres(profiles_df))
        .distinct()
        .collect()
    )
    assert len(clustered_rows) == kinds
    assert {row.cluster_id for row in clustered_rows} == set(range(min(kinds, 4)))


def test_empty_kmeans_cluster_is_reseeded_with_farthest_profile(spark, monkeypatch):
    one_hot_vectors = [[float(n == band) for n in range(6)] for band in range(5)]
    mock_model = Mock(
        **{
            "clusterCenters.return_value": one_hot_vectors[:4],
            "summary.clusterSizes": [3, 1, 1, 0],
        }
    )
    monkeypatch.setattr(patterns.KMeans, "fit", lambda *_: mock_model)
    profiles_df = spark.createDataFrame(one_hot_vectors, patterns.BAND_COLUMNS)
    clustered_df = patterns.assign_clusters(
        profiles_df, patterns.fit_centres(profiles_df, starts=1)
    )
    assert {row.cluster_id for row in clustered_df.collect()} == {0, 1, 2, 3}


def test_injected_anomalies_rank_first(cluster_like, tmp_path):
    monday = at("2019-01-07 09:00")
    night_shift_user = (2, "Bo")
    rows = [
        entry(
            n,
            monday + n % 30 * DAY,
            HOUR + n % 7 * 5 * MINUTE,
            time_description="daily work",
        )
        for n in range(90)
    ]
    rows += [
        entry(100 + n, monday + n * DAY - 7 * HOUR, user=night_shift_user)
        for n in range(30)
    ]
    rows += [entry(150, monday, 0, user=None)]
    rows += [
        entry(201, monday - 7 * HOUR, time_description="daily work"),
        entry(202, monday, 60 * HOUR, time_description="daily work"),
        entry(203, monday, task_id="t2", time_description="daily work"),
        entry(204, monday, time_description="pasted log " * 900),
        entry(205, monday, time_description="beach trip"),
        entry(206, monday, -monday, time_description="daily work"),
    ]
    input_dir = write_tables(
        tmp_path,
        time_entries=rows,
        task_docs=[doc(1, "t1", "Alpha"), doc(2, "t2", "Beta")],
    )
    ranked = collect_sorted(
        learning.suspicious_entry_scores(cluster_like, input_dir),
        "review_rank",
        "entry_pos",
        "reason",
    )
    assert [row[0] for row in ranked] == list(range(1, len(rows) + 1))
    reasons = ["hour", "length", "project", "description", "description", "length"]
    assert dict(row[1:] for row in ranked[:6]) == dict(enumerate(reasons, 201))
