"""Date and time helpers.

Payment times are naive local timestamps in the business time zone; fetch times are absolute
instants. Nothing here depends on the session time zone, so a timestamp that falls in a daylight
saving time (DST) gap is never shifted.
"""

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanebook.schemas import DATE, LONG, TIMESTAMP_NTZ

BUSINESS_ZONE = "Europe/Riga"
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
FRIDAY = WEEKDAYS.index("Friday")
HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR

OptionalDay = dt.date | str | None

_YEAR_PATTERN = r"^(?!0000)\d{4}"
_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d\z"
_PADDED_TIMESTAMP_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d \d\d:\d\d:\d\d\z"
_UNPADDED_TIMESTAMP_PATTERN = _YEAR_PATTERN + r"-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast(DATE))


def parse_local_timestamp(text: Column, *, padded: bool) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, returning null if invalid. Single-digit fields are allowed unless ``padded``."""
    return F.when(
        text.rlike(
            _PADDED_TIMESTAMP_PATTERN if padded else _UNPADDED_TIMESTAMP_PATTERN
        ),
        text.try_cast(TIMESTAMP_NTZ),
    )


def to_local_timestamp(instant: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Convert ``instant`` to a naive local timestamp in ``zone``."""
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


def business_date(instant: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Return the local date of ``instant`` in ``zone``."""
    return to_local_timestamp(instant, zone).cast(DATE)


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def weekday_name(date: Column | str) -> Column:
    """Return the full English name of the date's weekday."""
    return F.get(F.lit(WEEKDAYS), F.weekday(date))


def is_weekend(date: Column | str) -> Column:
    """Return whether the date falls in the Friday-to-Sunday peak period."""
    return F.weekday(date) >= FRIDAY


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Derive the order book's calendar columns from a payment timestamp."""
    date = timestamp.cast(DATE)
    return {
        "order_date": date,
        "hour": F.hour(timestamp),
        "weekday": weekday_name(date),
    }


def date_spine(start_date: Column, end_date: Column) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date`` inclusive, or null if the range is empty."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two local timestamps, ignoring DST transitions."""
    return (end - start).cast(LONG)


def seconds_elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two instants, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a local timestamp or date."""
    return F.floor(
        (timestamp.cast(TIMESTAMP_NTZ) - _epoch()).cast("decimal(18,6)")
        / bucket_seconds
    )


def _epoch() -> Column:
    return F.lit("1970-01-01").cast(TIMESTAMP_NTZ)


def as_date(value: dt.date | str) -> dt.date:
    """Convert ``value`` to a date. Raise ``ValueError`` for a string that is not exactly ``YYYY-MM-DD``."""
    if isinstance(value, dt.date):
        return value
    parsed = dt.date.fromisoformat(value)
    if parsed.isoformat() != value:
        raise ValueError(f"expected a date written as YYYY-MM-DD, got {value!r}")
    return parsed


def to_aware_datetime(value: dt.datetime | None = None) -> dt.datetime:
    """Return a timezone-aware datetime, treating a naive ``value`` as UTC. Defaults to the current time."""
    if value is None:
        return dt.datetime.now(dt.UTC)
    return value if value.tzinfo else value.replace(tzinfo=dt.UTC)


def business_today(
    now: dt.datetime | None = None, zone: str = BUSINESS_ZONE
) -> dt.date:
    """Return the local date in ``zone`` at ``now``, which defaults to the current time."""
    return to_aware_datetime(now).astimezone(ZoneInfo(zone)).date()
