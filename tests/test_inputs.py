"""Test the input views that apply later fetches on top of the stored tables."""

from pyspark.sql import functions as F

from hourloom.operators.entries import filter_period, filter_entries_with_task
from hourloom.operators.refresh import NOT_LOADED_RUN_ID
from hourloom.plans.defaults import REPORT_WEEK
from hourloom.plans.inputs import Inputs
from hourloom.sources.payloads import extract_task_docs


def collect_latest_documents(sorted_df):
    return {
        row.task_id: (row.task_key, row.fetched_at, row.task_list)
        for row in sorted_df.collect()
    }


def test_refreshed_tables_add_latest_snapshot_docs_only_for_tasks_in_period(
    spark, sample_dir
):
    inputs = Inputs(spark, sample_dir)
    raw_df, docs_df, _ = inputs.refreshed_tables(REPORT_WEEK)
    period_task_ids = {
        row.task_id
        for row in filter_entries_with_task(
            filter_period(raw_df, REPORT_WEEK.start_ms, REPORT_WEEK.eod_ms)
        ).collect()
    }
    snapshot_docs_df = extract_task_docs(
        inputs.task_snapshots(), "run_id", "fetched_at"
    )
    latest_docs = collect_latest_documents(
        snapshot_docs_df.orderBy("run_id", F.desc("task_key"))
    )
    added_docs = collect_latest_documents(
        docs_df.filter(F.col("doc_pos") >= NOT_LOADED_RUN_ID).orderBy("doc_pos")
    )
    assert added_docs == {
        task_id: latest_docs[task_id] for task_id in period_task_ids & set(latest_docs)
    }
    assert 0 < len(added_docs) < len(latest_docs)
