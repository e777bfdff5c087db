"""Check that jobs do not join or shuffle more rows than necessary."""

import pytest
from pyspark.sql import DataFrameWriter

from hourloom.models import suggestion
from hourloom.operators.sheet_text import format_instant_sheet_lines
from hourloom.operators.timesheet import instant_cells
from hourloom.plans.defaults import BILLING_PERIOD
from hourloom.plans.refresh.jobs import incremental_report_run
from hourloom.plans.reports.period_run import save_snapshots
from hourloom.scratch import materialize
from hourloom.sinks.output import Output
from hourloom.sources.saved_files import scan_time_entries
from tests import builders


def _sum_plan_metric(plan, node_name, metric):
    node_value = (
        plan.metrics().apply(metric).value() if plan.nodeName() == node_name else 0
    )
    return node_value + sum(
        _sum_plan_metric(plan.children().apply(n), node_name, metric)
        for n in range(plan.children().size())
    )


@pytest.fixture
def measured(spark, monkeypatch):
    """Provide a function that runs `build_df` and returns its sorted rows and a metric total.

    The metric is summed over the physical plans of the result and of every DataFrame written while building it.
    """

    def measure(build_df, node_name="Exchange", metric="shuffleRecordsWritten"):
        written_dfs = []
        original_init = DataFrameWriter.__init__

        def record_write(writer, df):
            written_dfs.append(df)
            original_init(writer, df)

        monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
        with builders.session_settings(
            spark,
            {**builders.CLUSTER_LIKE_SETTINGS, "spark.sql.adaptive.enabled": "false"},
        ):
            result_df = build_df()
            plans = [
                df._jdf.queryExecution().executedPlan()
                for df in [*written_dfs, result_df]
            ]
            for plan in plans:
                plan.execute().count()
            total = sum(_sum_plan_metric(plan, node_name, metric) for plan in plans)
            return builders.collect_sorted(result_df), total

    return measure


def test_timesheet_header_and_totals_require_no_join(spark, measured):
    entries = [
        ("Ana", "Alpha", BILLING_PERIOD.start_ms + n, builders.HOUR) for n in (1, 2)
    ]
    entries_df = spark.createDataFrame(
        entries, "user_name STRING, project STRING, start_ms BIGINT, duration_ms BIGINT"
    )
    cells_df = materialize(instant_cells(entries_df, BILLING_PERIOD))
    lines, joined_count = measured(
        lambda: format_instant_sheet_lines(cells_df, BILLING_PERIOD.zone),
        "SortMergeJoin",
        "numOutputRows",
    )
    assert lines[1][-1] == '"Alpha",false,,1.0,1.0' + "," * 119 + ",2.0"
    assert lines[2][-1] == "Total,true,0.0,1.0,1.0" + ",0.0" * 119 + ",2.0"
    assert joined_count == cells_df.dropna(subset=["project"]).count() == 3


def test_predict_avoids_cross_join_of_entries_and_team_lists(spark, measured):
    columns = [
        "id AS entry_pos",
        "'T1' AS team_id",
        "1L AS user_id",
        "concat('l', id % 200) AS list_id",
    ]
    training_df = spark.range(600).selectExpr(
        *columns, "concat('meeting about topic', id % 200) AS time_description"
    )
    model_df = materialize(suggestion.train(training_df))
    predictions, shuffled_count = measured(
        lambda: suggestion.predict(model_df, training_df.filter("entry_pos < 200"))
    )
    assert predictions == [(n, f"l{n}", "l0") for n in range(200)]
    assert shuffled_count < 200 * 200 / 4


def test_predict_selects_highest_total_vote_even_if_ranked_last_per_feature(spark):
    votes = [
        ("T1", feature, f"{feature}{n}", 0.5, n == 0)
        for feature in "abc"
        for n in range(70)
    ]
    votes += [("T1", feature, "last", 0.2, False) for feature in "abc"] + [
        ("T1", suggestion.TEAM_FEATURE, "usual", 0.1, True)
    ]
    model_df = spark.createDataFrame(
        votes, ["team_id", "clue", "list_id", "vote", "is_favourite"]
    )
    entries = [(1, "T1", 1, "a b c"), (2, "T1", 1, "b c"), (3, "T1", 1, "")]
    entries_df = spark.createDataFrame(
        entries, ["entry_pos", "team_id", "user_id", "time_description"]
    )
    predictions = builders.collect_sorted(suggestion.predict(model_df, entries_df))
    assert predictions == [
        (1, "last", "usual"),
        (2, "b0", "usual"),
        (3, "usual", "usual"),
    ]


def test_snapshot_is_compressed_and_restored_in_order_with_one_shuffle(
    spark, measured, tmp_path
):
    entries = [builders.entry(3 * n, "2019-01-07 09:00") for n in reversed(range(1000))]
    raw_df = builders.frame(spark, "time_entries", entries).repartition(3)
    save_snapshots(
        Output(spark, str(tmp_path)), raw_df, builders.frame(spark, "task_docs", [])
    )
    snapshot_dir = tmp_path / "snapshots" / "time_entries"
    actual, shuffled_count = measured(
        lambda: scan_time_entries(spark, str(snapshot_dir), "").select(
            "entry_pos", "time_id"
        )
    )
    assert actual == [(n, f"e{3 * n}") for n in range(1000)]
    assert shuffled_count < 1.2 * len(entries)
    assert {path.suffix for path in snapshot_dir.glob("part-*")} == {".gz"}


def test_reissuing_reports_does_not_shuffle_history_per_change_type(
    spark, measured, tmp_path
):
    unchanged_entries = [
        builders.entry(n, "2019-01-07 09:00", assignee={"id": 2, "username": "Bia"})
        for n in range(1, 2001)
    ]
    input_dir = builders.write_tables(
        tmp_path / "data",
        time_entries=[builders.entry(0, "2019-01-07 09:00"), *unchanged_entries],
        entry_payloads=[
            builders.response(
                1,
                "2019-01-07",
                [builders.entry(0, "2019-01-07 09:00", 2 * builders.HOUR)],
            )
        ],
        task_docs=[builders.doc(1, "t1")],
        rosters=[builders.roster(1, builders.team("T1", (1, "Ana"), (2, "Bia")))],
    )
    actual, shuffled_count = measured(
        lambda: incremental_report_run(spark, input_dir, str(tmp_path))
    )
    assert [row[2:] for row in actual] == [
        ("Ana", "Alpha", 2.0, True),
        ("Bia", "Alpha", 2000.0, True),
    ]
    assert shuffled_count < 3 * len(unchanged_entries)
