"""Date and time expressions for wall-clock timestamps without a time zone (``timestamp_ntz``).

Several Spark functions (``date_trunc``, ``date_format``, ``timestamp_diff``) first convert these
values to the session time zone, which shifts timestamps that fall in a daylight-saving gap. The
expressions here avoid those functions.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.columns import ColumnOrName, as_column

# Order timestamp format: an ISO date with an optional time. A UTC offset may follow the seconds.
ORDER_TIME_PATTERN = (
    r"^(?!0000)\d\d\d\d-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?+(?:Z|[+-]\d\d:\d\d)?+)?+)?+\z"
)
OFFSET_PATTERN = r"[+-]\d\d:\d\d\z"
# Inclusive range of plausible order years. Dates outside it are typos or clock errors.
PLAUSIBLE_YEARS = (2000, 2099)


def parse_timestamp(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse an ISO string as ``timestamp_ntz``, ignoring any offset. A bare date is midnight.

    Malformed input fails the query if ``strict`` is set and returns null otherwise.
    """
    text = as_column(text)
    # Spark's cast also ignores offsets, but only those within the valid time zone range.
    candidates = (text, F.regexp_replace(text, OFFSET_PATTERN, ""))
    timestamp = F.coalesce(
        *(candidate.try_cast("timestamp_ntz") for candidate in candidates)
    )
    parsed = F.when(text.rlike(ORDER_TIME_PATTERN), timestamp)
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("unreadable order time: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def event_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def written_date(text: ColumnOrName) -> Column:
    """Extract the date from an order timestamp string, or return null if it is malformed."""
    return event_date(parse_timestamp(text, strict=False))


def format_iso_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:00``; seconds are truncated, not rounded."""
    text = as_column(timestamp).cast("string")
    return F.concat(text.substr(1, 10), F.lit("T"), text.substr(12, 5), F.lit(":00"))


def load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return a UTC timestamp literal for all rows of a load, defaulting to the current time."""
    loaded_at = loaded_at or datetime.now(UTC)
    if loaded_at.tzinfo:
        loaded_at = loaded_at.astimezone(UTC).replace(tzinfo=None)
    return F.lit(loaded_at.isoformat()).cast("timestamp_ntz")


def next_morning(day: ColumnOrName, hour: int) -> Column:
    """Return the timestamp at the start of ``hour`` on the day after ``day``."""
    return _at_hour(F.date_add(day, 1), F.lit(hour))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return _at_hour(event_date(timestamp), F.hour(timestamp))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def filing_date(
    day: ColumnOrName, period: Literal["day", "month", "year"] = "day"
) -> Column:
    """Derive a partition value by truncating an unvalidated date to the start of its ``period``.

    Dates outside ``PLAUSIBLE_YEARS`` map to null, so they all share a single partition.
    """
    period_start = as_column(day) if period == "day" else F.trunc(day, period)
    return F.when(F.year(day).between(*PLAUSIBLE_YEARS), period_start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end`` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def is_any_day(column: str, days: Iterable[date | None]) -> Column:
    """Check whether a date column is in ``days``. Never returns null: a null date matches ``None``.

    The IN list is built as a single SQL string, since Column literals cost several JVM calls each.
    """
    days = set(days)
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(days - {None}))
    in_days = F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)
    return F.isnull(column) | in_days if None in days else F.isnotnull(column) & in_days


def _at_hour(day: Column, hour: Column) -> Column:
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
