"""Timesheet reports and time-tracking analytics on Apache Spark."""

from hourloom.period import Period
from hourloom.session import build_session
from hourloom.sources.tables import Tables

__all__ = ["Period", "Tables", "build_session"]
