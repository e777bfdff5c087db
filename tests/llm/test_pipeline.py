"""Integration tests for the corpus pipeline and parity tests for queries with a SQL equivalent."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from hourloom.llm import queries
from hourloom.scratch import materialize
from tests.builders import collect_sorted
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    benchmark,
    labelled_documents,
    generate_text,
)


def write_data_dir(spark, data_dir, rows, items):
    labelled_documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark(spark, items).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rows = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 30, 100)
    ]
    rows += [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS if doc_id != 8]
    rows += [
        (200, generate_text(100, 120).upper(), "aa"),
        (201, generate_text(102, 120).replace(" ", "\n"), "aa"),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows, [(1, generate_text(104, 20))])
    expected_dropped_ids = {
        "language_id": [None, 1, 2, 3, 4],
        "exact_dedup": [None, -(2**63), 6, 100],
        "near_dedup": [201],
        "decontamination": [104],
    }
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df, dropped_rows = materialize(
            stage(spark, docs, data_dir)
        ), collect_sorted(docs)
        assert output_df.dtypes == docs.dtypes
        for row in collect_sorted(output_df):
            dropped_rows.remove(row)
        assert [row[0] for row in dropped_rows] == expected_dropped_ids[name]
        docs = output_df
    assert collect_sorted(
        corpus_pipeline.run(spark, data_dir).where("start = 0"), "doc_id"
    ) == collect_sorted(docs, "doc_id")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_tokens,
        queries.document_languages,
        queries.repeated_passages,
        queries.document_likelihoods,
        queries.near_copy_groups,
        queries.document_toxicity,
        queries.packed_pieces,
        queries.exact_copy_groups,
        queries.benchmark_overlap,
    ],
)
def test_queries_preserve_rows_when_all_texts_are_null_or_blank(spark, tmp_path, query):
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [(1, None, "aa"), (2, "", None), (None, " ", "aa")],
        [(None, None)],
    )
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    assert collect_sorted(materialize(query(spark, data_dir)), "doc_id") == [
        (None,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "query", [queries.stored_tokens, queries.repeated_passages, queries.packed_pieces]
)
def test_task_retries_do_not_change_results(spark, tmp_path, monkeypatch, query):
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [(n, generate_text(n % 40, 300 + n), "aa") for n in range(60)],
        [],
    )
    expected = collect_sorted(query(spark, data_dir))
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_after_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("ended by the test")

        return original_map_in_arrow(df, fail_after_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    assert collect_sorted(query(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.exact_copy_groups, queries.benchmark_overlap],
)
def test_queries_match_reference_sql(cluster_like, sample_dir, query):
    assert (
        assert_matches_sql(
            query(cluster_like, sample_dir), queries.query_sql(query), sample_dir
        )
        > 0
    )


def test_exact_dedup_and_decontamination_run_in_jvm_without_shuffling_text(
    spark, sample_dir, monkeypatch
):
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    def flatten_plan(plan):
        children = plan.children()
        return [
            plan,
            *[
                node
                for i in range(children.size())
                for node in flatten_plan(children.apply(i))
            ],
        ]

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    stages = (corpus_pipeline.exact_dedup, corpus_pipeline.decontamination)
    result_dfs = [stage(spark, docs, sample_dir) for stage in stages]
    for df in [*written_dfs, *result_dfs]:
        plan = df._jdf.queryExecution().executedPlan().initialPlan()
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", plan.toString()
        )
        assert not [
            node
            for node in flatten_plan(plan)
            if node.nodeName() == "Exchange" and "text#" in str(node.output())
        ]
