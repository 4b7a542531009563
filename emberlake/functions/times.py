"""Date, period and timestamp functions. Source timestamps are local and naive, so no time zone is ever applied."""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    length,
    lit,
    pmod,
    regexp_like,
    substring,
    to_date,
    trunc,
    when,
)

GRAINS = ("day", "week", "month", "quarter", "year")
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

_DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = rf"{_DAY_PATTERN}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_day(day: str | date) -> date:
    """Parse a job's date argument, which must be a valid date in ``yyyy-MM-dd`` format."""
    if not re.fullmatch(_DAY_PATTERN, str(day)):
        raise ValueError(f"{day!r} is not a yyyy-MM-dd date")
    return date.fromisoformat(str(day))


def parse_day_range(start_date: str | date, end_date: str | date) -> tuple[date, date]:
    """Parse the bounds of a date range. The start must not be after the end."""
    start_date = parse_day(start_date)
    end_date = parse_day(end_date)
    if start_date > end_date:
        raise ValueError(f"the first day, {start_date}, is after the last, {end_date}")
    return start_date, end_date


def days_in_range(start_date: str | date, end_date: str | date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    start_date, end_date = parse_day_range(start_date, end_date)
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def day_of(text: Column | str = "incident_date") -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, or return null if invalid."""
    return when(
        regexp_like(text, lit(f"^{_DAY_PATTERN}")),
        substring(text, 1, 10).try_cast("date"),
    )


def parse_exact_day(text: Column | str) -> Column:
    """Parse a date like :func:`day_of`, but return null if there are trailing characters."""
    return when(length(text) == 10, day_of(text))


def period_start(day: Column | str, grain: str) -> Column:
    """Truncate ``day`` to the start of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return to_date(day) if grain == "day" else trunc(day, grain)


def time_of(text: Column | str) -> Column:
    """Parse the first 19 characters as a ``yyyy-MM-ddTHH:mm:ss`` timestamp, or return null if invalid."""
    return when(
        regexp_like(text, lit(f"^{_TIME_PATTERN}")),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def to_seconds(timestamp: Column) -> Column:
    """Convert a naive timestamp to wall-clock seconds since the 1970 epoch."""
    return (timestamp - expr(_EPOCH)).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a naive timestamp. Inverse of :func:`to_seconds`."""
    return expr(_EPOCH) + seconds * expr("INTERVAL 1 SECOND")


def parse_epoch_seconds(text: Column | str) -> Column:
    """Parse a timestamp string into epoch seconds, as defined by :func:`to_seconds`."""
    return to_seconds(time_of(text))


def floor_to(seconds: Column, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return seconds - pmod(seconds, lit(step))


def response_seconds() -> Column:
    """Return the seconds from alarm to first arrival. Negative if the source timestamps are out of order."""
    return parse_epoch_seconds("arrival_dttm") - parse_epoch_seconds("alarm_dttm")
