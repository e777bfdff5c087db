"""Reporting periods, defined as ranges of local dates."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from hourloom.functions.clock import DAY_PATTERN, zone_names

DEFAULT_ZONE = "America/Sao_Paulo"


def _parse_day(text: str) -> date:
    if not re.fullmatch(DAY_PATTERN, text):
        raise ValueError(
            f"{text!r} is not a year-month-day date of the years 2000 to 2099"
        )
    return date(*map(int, text.split("-")))


def validate_zone(zone: str) -> str:
    """Return `zone` if it exactly matches an IANA time zone name, otherwise raise `ValueError`."""
    if zone not in zone_names():
        raise ValueError(f"{zone!r} is not an IANA time zone name")
    return zone


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end` in the time zone `zone`."""

    start: date
    end: date
    zone: str = DEFAULT_ZONE

    def __post_init__(self) -> None:
        validate_zone(self.zone)
        if self.start > self.end:
            raise ValueError(
                f"the period is reversed: {self.start} is after {self.end}"
            )

    @classmethod
    def parse(
        cls, start: str, end: str | None = None, zone: str = DEFAULT_ZONE
    ) -> Period:
        """Parse a period from dates such as `2018-11-05` or `2018-11-5`. `end` defaults to today in `zone`."""
        end_date = (
            _parse_day(end)
            if end
            else datetime.now(ZoneInfo(validate_zone(zone))).date()
        )
        return cls(_parse_day(start), end_date, zone)

    @property
    def days(self) -> list[date]:
        """Every day of the period, in order."""
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    @property
    def start_ms(self) -> int:
        """The start of the first day in epoch milliseconds; 01:00 if a DST transition skips midnight."""
        return self._instant(self.start, time.min)

    @property
    def eod_ms(self) -> int:
        """The latest entry start time included in reports: the first occurrence of 23:59:59.000 on the last day."""
        return self._instant(self.end, time(23, 59, 59))

    @property
    def last_ms(self) -> int:
        """The last millisecond of the last day. As an upper bound, it leaves no gap between consecutive periods."""
        return self._instant(self.end + timedelta(days=1), time.min) - 1

    def _instant(self, day: date, time_of_day: time) -> int:
        return (
            int(datetime.combine(day, time_of_day, ZoneInfo(self.zone)).timestamp())
            * 1000
        )

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"
