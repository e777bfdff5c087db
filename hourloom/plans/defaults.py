"""The zone and periods that jobs use unless they are given others."""

from hourloom.period import DEFAULT_ZONE, Period

ZONE = DEFAULT_ZONE

REPORT_WEEK = Period.parse("2018-10-29", "2018-11-04")
BILLING_PERIOD = Period.parse("2018-11-01", "2019-02-28")
TRACKED_WEEKS = Period.parse("2018-10-01", "2019-03-03")
FORECAST_HISTORY = Period.parse("2018-10-01", "2019-02-03")

# The columns of a page of a sheet by instant. Pages spread a shared login's sheet over many tasks.
PAGE_COLUMNS = 2000

# Models learn from entries that start before this instant and are evaluated on the rest.
TRAINING_CUTOFF_MS = Period.parse("2019-02-01", "2019-02-01", "UTC").start_ms
