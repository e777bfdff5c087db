"""Property-based test that long- and wide-format timesheets match totals computed in plain Python."""

from collections import Counter
from datetime import timedelta
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from hourloom import Period
from hourloom.operators.timesheet import build_daily_cells, build_period_timesheets
from tests.builders import HOUR, collect_sorted

PERIOD = Period.parse("2020-02-27", "2020-03-01")
TIME_ENTRIES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["Ana", "", None]),
        st.sampled_from(["Alpha", "Total", "", None]),
        st.integers(0, 3).map(lambda n: PERIOD.start + timedelta(days=n)),
        st.integers(-HOUR, 10**13),
    ),
    max_size=30,
)


@settings(max_examples=15, deadline=None, database=None)
@given(TIME_ENTRIES_STRATEGY, st.integers(1, 5))
def test_cells_totals_and_zero_filled_days_match_reference(
    spark, entries, num_partitions
):
    totals_ms = Counter()
    for name, project, day, ms in entries:
        totals_ms.update(
            {(name, None, period_day): 0 for period_day in [*PERIOD.days, None]}
        )
        if project is not None:
            totals_ms.update(
                {(name, *cell): ms for cell in product((project, None), (day, None))}
            )
    expected = {
        cell: ms / HOUR for cell, ms in totals_ms.items() if cell[0] is not None
    }

    schema = "user_name STRING, project STRING, work_date DATE, duration_ms BIGINT"
    entries_df = spark.createDataFrame(entries, schema).repartition(num_partitions)
    long_form = collect_sorted(build_daily_cells(entries_df, PERIOD))
    wide_form = [
        (name, None if is_total else project, day, hours)
        for name, project, is_total, *cells in collect_sorted(
            build_period_timesheets(entries_df, PERIOD)
        )
        for day, hours in zip([*PERIOD.days, None], cells, strict=True)
        if hours is not None
    ]
    for actual in (long_form, wide_form):
        assert len(actual) == len(expected)
        assert {row[:3]: row[3] for row in actual} == expected
