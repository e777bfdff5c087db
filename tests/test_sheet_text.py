"""Test that timesheets with one column per timestamp round-trip their cells regardless of pagination."""

import csv
from datetime import datetime
from itertools import groupby

import pytest

from hourloom.operators.sheet_text import format_instant_sheet_lines
from hourloom.operators.timesheet import instant_cells
from hourloom.plans.defaults import BILLING_PERIOD, REPORT_WEEK
from hourloom.plans.inputs import Inputs
from hourloom.plans.loading import acquire
from hourloom.plans.reports.jobs import instant_sheet_export
from hourloom.scratch import materialize
from hourloom.sinks import person_files
from hourloom.sinks.output import Output
from tests.builders import (
    MINUTE,
    doc,
    entry,
    roster,
    collect_sorted,
    team,
    write_tables,
)


@pytest.mark.parametrize("page_columns", [7, None])
def test_cells_round_trip_through_csv(
    cluster_like, awkward_dir, tmp_path, page_columns
):
    entries_df = Inputs(cluster_like, awkward_dir).member_entries(BILLING_PERIOD)
    cells_df = materialize(instant_cells(entries_df, BILLING_PERIOD))
    lines_df = materialize(
        format_instant_sheet_lines(cells_df, BILLING_PERIOD.zone, page_columns)
    )
    lines = collect_sorted(lines_df)
    parsed = {}
    for (user_name, _), page in groupby(lines, key=lambda line: line[:2]):
        (_, _, *headers), *data_rows = [next(csv.reader([line[4]])) for line in page]
        timestamps = [
            round(datetime.fromisoformat(text).timestamp() * 1000)
            for text in headers
            if text != "Total"
        ]
        assert timestamps == sorted(timestamps) and len(headers) <= (
            page_columns or len(headers)
        )
        timestamps += [None] * (headers[-1] == "Total")
        for label, is_total, *values in data_rows:
            project = label if is_total == "false" else None
            parsed |= {
                (user_name, project, ms): float(text)
                for ms, text in zip(timestamps, values, strict=True)
                if text
            }
    assert parsed == {row[:3]: row[3] for row in collect_sorted(cells_df)}

    out = Output(cluster_like, str(tmp_path))
    person_files.write_people_index(out, lines_df, BILLING_PERIOD)
    person_files.write_instant_sheets(out, lines_df)
    assert len(list(tmp_path.glob("instant_sheets/*/*/*.csv"))) == len(
        {line[:2] for line in lines}
    )
    assert collect_sorted(person_files.read_instant_sheets(out)) == collect_sorted(
        cells_df.dropna()
    )


@pytest.mark.parametrize("folder", ["instant_timesheets", "periods"])
def test_high_volume_user_timesheet_is_paginated_without_data_loss(
    spark, tmp_path, monkeypatch, folder
):
    starts = [REPORT_WEEK.start_ms + n * MINUTE for n in range(4500)]
    data_dir = write_tables(
        tmp_path / "data",
        time_entries=[entry(n, start) for n, start in enumerate(starts)],
        task_docs=[doc(1, "t1")],
        rosters=[roster(1, team("T1", (1, "Ana")))],
    )
    inputs = Inputs(spark, data_dir)
    out = Output(spark, str(tmp_path / "out"))
    if folder == "periods":
        fetched_dfs = [
            inputs.read(name) for name in ("rosters", "time_entries", "task_docs")
        ]
        monkeypatch.setattr(acquire, "fetch_range", lambda *_: fetched_dfs)
        acquire.fetch_and_report(None, inputs, out.folder(folder), REPORT_WEEK)
    else:
        instant_sheet_export(spark, data_dir, out.root, REPORT_WEEK)

    files = sorted(tmp_path.glob(f"out/{folder}/*/instant_sheets/*/*/*.csv"))
    headers = [next(csv.reader(file.read_text().splitlines()))[2:] for file in files]
    assert [len(page) for page in headers] == [2000, 2000, 504] and headers[-1][
        -1
    ] == "Total"
    cells_df = person_files.read_instant_sheets(out.folder(f"{folder}/{REPORT_WEEK}"))
    assert collect_sorted(cells_df) == [
        ("Ana", "Alpha", start, 1.0) for start in starts
    ]
