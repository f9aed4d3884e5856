"""Date utilities. All dates are in UTC, regardless of the session time zone."""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    date_from_unix_date,
    lit,
    pmod,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_DAY = 86_400_000_000
EPOCH = date(1970, 1, 1)


def as_day(day: date | str) -> date:
    """Coerce a date or a ``yyyyMMdd`` or ``yyyy-MM-dd`` string to a date. Raise ``ValueError`` if invalid."""
    text = day.isoformat() if isinstance(day, date) else day
    if not re.fullmatch(r"[0-9]{4}(-?)[0-9]{2}\1[0-9]{2}", text):
        raise ValueError(f"{day!r} is not a day of the form yyyyMMdd or yyyy-MM-dd")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a real day: {error}") from None


def day_to_string(day: date) -> str:
    """Format a date as ``yyyyMMdd``, the format used in text files and directory names."""
    return day.isoformat().replace("-", "")


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def add_days_clamped(day: date, days: int) -> date:
    """Add ``days`` to a date, clamping the result between ``date.min`` and ``date.max``."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def get_window_days(run_day: date | str, lookback_days: int) -> list[date]:
    """Return the dates in a run's lookback window in ascending order, up to and including ``run_day``."""
    end_date = as_day(run_day)
    return day_range(add_days_clamped(end_date, -lookback_days), end_date)


def day_literal(day: date | str) -> Column:
    """Return ``day`` as a literal ``date`` column."""
    return date_from_unix_date(lit((as_day(day) - EPOCH).days))


def day_start_timestamp(day: date | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_micros(lit((as_day(day) - EPOCH).days * MICROS_PER_DAY))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    epoch_days = call_function(
        "div", micros - pmod(micros, MICROS_PER_DAY), lit(MICROS_PER_DAY)
    )
    return date_from_unix_date(epoch_days.cast("int"))


def parse_day(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date of exactly eight ASCII digits. Return null for any other input."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def format_day(day: str) -> Column:
    """Format a date column as ``yyyyMMdd``."""
    return replace(col(day).cast("string"), lit("-"))


def format_month(day: str) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return col(day).cast("string").substr(1, 7)
