"""Test that physical plans retain the optimizations needed at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hourloom.operators import ordered
from hourloom.operators.joins import latest_per_key, skew_join
from hourloom.plans.catalog import get_all_jobs
from hourloom.plans.inputs import Inputs
from tests.builders import CLUSTER_LIKE_SETTINGS, session_settings

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_share_report_prunes_columns_pushes_down_filters_and_parses_json_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["project_share_report"](spark, sample_dir))
    assert "GreaterThanOrEqual(time_start,1541041200000)" in plan
    schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not [
        name
        for name in ("time_description", "time_end", "task_space", "parent_id")
        if name in schemas
    ]
    assert plan.count("parseJson") == plan.count("time_entries.parquet")


def test_entries_are_aggregated_before_joins(spark, sample_dir, plan_of):
    plan_tree = plan_of(Inputs(spark, sample_dir).member_time(None)).split(
        "Scan parquet"
    )[0]
    assert plan_tree.rindex("Join") < plan_tree.index("HashAggregate")


def test_time_only_jobs_prune_task_column(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["booking_gaps"](spark, sample_dir))
    assert (
        "ReadSchema: struct<time_start:string,time_duration:string,assignee:struct<id:bigint>>"
        in plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(JOBS["audit_sample"](spark, sample_dir))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_right_side_is_aggregated(
    cluster_like, plan_of, how
):
    left_df = cluster_like.range(0, 90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    right_df = latest_per_key(
        cluster_like.range(500).selectExpr("id % 100 AS key", "id AS pos"),
        ["key"],
        "pos",
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(cluster_like, skew_settings):
        joined_df = skew_join(left_df, right_df, ["key"], how)
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


def test_skewed_group_is_split_into_balanced_slices(cluster_like):
    skewed_df = cluster_like.range(80_000).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id)")
    )
    slice_sizes = (
        ordered._OrderedScan(["key"], ["id"])
        .cut(skewed_df)
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert max(size for _, size in slice_sizes) < 80_000 / 4


@pytest.mark.parametrize("settings", [{}, CLUSTER_LIKE_SETTINGS])
def test_shares_and_totals_reuse_one_exchange(spark, sample_dir, plan_of, settings):
    with session_settings(spark, settings):
        shares_df = JOBS["project_share_report"](spark, sample_dir)
        shares_df.collect()
    executed_plan = plan_of(shares_df).split("== Initial Plan ==")[0]
    assert (
        executed_plan.count("ReusedExchange"),
        executed_plan.count("Scan parquet"),
    ) == (1, 3)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_without_cross_joins_or_python_udfs(
    spark, empty_dir, monkeypatch, name
):
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    result_df = JOBS[name](spark, empty_dir)
    for df in [*written_dfs, result_df]:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
        )
    assert result_df.collect() == []
