"""Conversions between epoch milliseconds and local dates.

A `zone` is a time zone name, or a column of names for per-row time zones. Results do not depend on the
time zone or locale of the session or the machine.
"""

from __future__ import annotations

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.columns import ColumnOrName, as_column
from hourloom.functions.numbers import DAY_MS, HOUR_MS, MINUTE_MS

Zone = Column | str

# A user-entered date: year 2000 to 2099, then month and day with optional leading zeros.
DAY_PATTERN = r"20[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}"


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zone names, excluding the two placeholders that time zone databases ship."""
    return frozenset(zoneinfo.available_timezones() - {"Factory", "localtime"})


def parse_zone(text: ColumnOrName) -> Column:
    """Return a Spark-compatible time zone if `text` exactly matches an IANA name, otherwise null.

    Spark itself also accepts offsets and abbreviations such as `+03:00` and `PST`. A name newer than
    the JVM's time zone rules also returns null, so that it cannot fail the job later.
    """
    text = as_column(text)
    is_iana_name = F.array_contains(
        F.split(F.lit(" ".join(sorted(zone_names()))), " "), text
    )
    # This alias is missing from the JVM's time zone database.
    zone_name = F.when(text == "ROC", "Asia/Taipei").otherwise(text)
    probe_ts = F.try_make_timestamp(*map(F.lit, (2000, 1, 1, 0, 0, 0)), zone_name)
    return F.when(is_iana_name & probe_ts.isNotNull(), zone_name)


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date like `2018-11-05` or `2018-11-5`, returning null if it is invalid or outside 2000 to 2099."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{DAY_PATTERN}\z"), text.try_cast("date"))


def _to_wall_clock_ms(epoch_ms: ColumnOrName, zone: Zone) -> Column:
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone))


def _to_epoch_ms(day: ColumnOrName, ms_of_day: int, zone: Zone) -> Column:
    wall_clock_ms = F.unix_date(day).cast("long") * DAY_MS + ms_of_day
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(wall_clock_ms), zone))


def local_time(epoch_ms: ColumnOrName, zone: Zone) -> Column:
    """Return the wall-clock time of an instant as a TIMESTAMP_NTZ."""
    return F.timestamp_add(
        "MILLISECOND",
        _to_wall_clock_ms(epoch_ms, zone),
        F.expr("TIMESTAMP_NTZ '1970-01-01'"),
    )


def local_date(epoch_ms: ColumnOrName, zone: Zone) -> Column:
    """Return the local date of an instant."""
    return F.date_from_unix_date(
        F.floor(_to_wall_clock_ms(epoch_ms, zone) / DAY_MS).cast("int")
    )


def local_hour(epoch_ms: ColumnOrName, zone: Zone) -> Column:
    """Return the wall-clock hour of an instant, 0 to 23."""
    return (F.pmod(_to_wall_clock_ms(epoch_ms, zone), F.lit(DAY_MS)) / HOUR_MS).cast(
        "int"
    )


def local_week(epoch_ms: ColumnOrName, zone: Zone) -> Column:
    """Return the Monday of an instant's local week."""
    return F.trunc(local_date(epoch_ms, zone), "week")


def local_month(epoch_ms: ColumnOrName, zone: Zone) -> Column:
    """Return the first day of an instant's local month."""
    return F.trunc(local_date(epoch_ms, zone), "month")


def day_start_ms(day: ColumnOrName, zone: Zone) -> Column:
    """Return the start of a local day in epoch milliseconds; 01:00 if a DST transition skips midnight."""
    return _to_epoch_ms(day, 0, zone)


def day_eod_ms(day: ColumnOrName, zone: Zone) -> Column:
    """Return 23:59:59.000 of a local day in epoch milliseconds, using the earlier instant if DST repeats that hour."""
    return _to_epoch_ms(day, DAY_MS - 1000, zone)


def day_last_ms(day: ColumnOrName, zone: Zone) -> Column:
    """Return the last epoch millisecond of a local day, regardless of the day's length."""
    return _to_epoch_ms(day, DAY_MS, zone) - 1


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of all dates from `start` to `end`, inclusive. A reversed range raises an error."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def day_label(day: ColumnOrName) -> Column:
    """Format a date as an abbreviated English month and a two-digit day, like `Nov 04`."""
    return F.format_string("%s %02d", F.monthname(day), F.dayofmonth(day))


def instant_label(epoch_ms: ColumnOrName, zone: Zone) -> Column:
    """Format an instant with its UTC offset, like `2019-02-16 23:30:00-02:00`. Unique even in a repeated DST hour."""
    offset_minutes = (
        (_to_wall_clock_ms(epoch_ms, zone) - as_column(epoch_ms)) / MINUTE_MS
    ).cast("int")
    sign = F.when(offset_minutes < 0, "-").otherwise("+")
    offset = F.format_string(
        "%02d:%02d",
        (F.abs(offset_minutes) / 60).cast("int"),
        F.abs(offset_minutes) % 60,
    )
    return F.concat(local_time(epoch_ms, zone).cast("string"), sign, offset)
