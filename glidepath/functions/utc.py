"""UTC date and time helpers that are independent of the session time zone."""

from collections.abc import Collection, Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH_DATE = date(1970, 1, 1)

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside years 1 to 9999, where a cast would fail the job."""
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds))


def date_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def hour_of(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(timestamp), DAY) / HOUR)


def weekday_of(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(date_of(timestamp)).cast("bigint")


def floor_to(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of `seconds` since the Unix epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def periods_between(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Return the number of complete intervals of length `seconds` from `start` to `end`."""
    return F.floor(micros_between(start, end) / (seconds * MICROS_PER_SECOND))


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with seconds and a UTC offset, or return null for any other string."""
    parsed = text.try_cast("timestamp")
    # An offset can only push the timestamp out of the supported range in years 1 and 9999.
    is_in_range = text.between("0002", "9999") | F.unix_seconds(parsed).between(
        *_EPOCH_SECONDS_RANGE
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN) & is_in_range, parsed)


def format_iso(timestamp: Column | str) -> Column:
    """Text like 2025-01-02T03:04:05.000060+00:00, without the fraction at a whole second."""
    micros = F.unix_micros(timestamp)
    utc_string = F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")
    padded = F.rpad(
        utc_string, F.when(micros % MICROS_PER_SECOND == 0, 19).otherwise(26), "0"
    )
    return F.concat(F.replace(padded, F.lit(" "), F.lit("T")), F.lit("+00:00"))


def isin_periods(column: str, periods: Collection[date | int | None]) -> Column:
    """Return whether a column matches any of the given dates or integers. `None` in `periods` matches null.

    Uses a SQL IN expression because `Column.isin` fails on dates before the year 1000.
    """
    non_null_periods = sorted(period for period in periods if period is not None)
    literals = ", ".join(
        f"DATE '{period}'" if isinstance(period, date) else f"{period}L"
        for period in non_null_periods
    )
    is_match = F.expr(f"{column} IN ({literals})" if literals else "false")
    return is_match | F.isnull(column) if None in periods else is_match


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / HOUR)


def epoch_hours_to_dates(hours: Iterable[int | None]) -> set[date | None]:
    """Convert epoch hours to their distinct UTC dates, preserving None."""
    return {
        None if hour is None else _EPOCH_DATE + timedelta(days=hour // 24)
        for hour in hours
    }


def dates_to_epoch_hours(days: Iterable[date]) -> set[int]:
    """Return all epoch hours within the given dates."""
    return {(day - _EPOCH_DATE).days * 24 + hour for day in days for hour in range(24)}


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    return [
        date.fromordinal(ordinal)
        for ordinal in range(start.toordinal(), end.toordinal() + 1)
    ]


def with_adjacent_days(days: Iterable[date]) -> set[date]:
    """Return the given dates plus the day before and the day after each."""
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
