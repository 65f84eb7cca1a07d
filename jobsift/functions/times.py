"""Helpers for timestamps, dates and extraction periods, all in UTC."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    pmod,
    struct,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from jobsift.vocabulary import PERIOD_HOURS

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_POST_TIME_PATTERN = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) \w{3} \d\d \d\d:\d\d:[0-5]\d \+0000 (?!0000)\d{4}\z"


def as_utc(value: str | date | datetime) -> datetime:
    """Read a job parameter such as ``2018-04-29 00:00:00``, with or without a fraction.

    A datetime without a zone is taken as UTC, and a date as its midnight.
    """
    if isinstance(value, str):
        time_format = "%Y-%m-%d %H:%M:%S" + (".%f" if "." in value else "")
        try:
            value = datetime.strptime(value, time_format)
        except ValueError:
            raise ValueError(
                f"{value!r} is not a time like 'YYYY-MM-DD HH:MM:SS[.f]'"
            ) from None
    elif not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def get_lookback_start(run_time: str | datetime, hours: float) -> datetime:
    """Return the first whole second strictly after ``run_time`` minus ``hours``.

    Comparing post timestamps with this bound is equivalent to truncating them to seconds first,
    but allows predicate pushdown into the Parquet scan.
    """
    cutoff = as_utc(run_time) - timedelta(hours=hours)
    return cutoff.replace(microsecond=0) + timedelta(seconds=1)


def parse_post_time(value: Column) -> Column:
    """Parse ``Wed Apr 25 22:38:00 +0000 2018``; other forms and impossible dates give null."""

    def parse_int(start: int, length: int = 2) -> Column:
        return substring(value, start, length).try_cast("int")

    month = find_in_set(substring(value, 5, 3), lit(_MONTHS))
    fields = (
        parse_int(27, 4),
        month,
        parse_int(9),
        parse_int(12),
        parse_int(15),
        parse_int(18),
    )
    return when(
        value.rlike(_POST_TIME_PATTERN), try_make_timestamp(*fields, lit("UTC"))
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``2018-04-21 00:17:00.000000``."""
    csv_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return to_csv(struct(timestamp), csv_options)


def add_hours(timestamp: Column | str, hours: float) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions in the session time zone."""
    micros = timedelta(hours=hours) // timedelta(microseconds=1)
    return timestamp_micros(unix_micros(timestamp) + micros)


def period_end(timestamp: Column | str, hours: int = PERIOD_HOURS) -> Column:
    """Truncate a timestamp to seconds, then round up to a multiple of ``hours`` since the epoch."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds + pmod(-seconds, lit(hours * SECONDS_PER_HOUR)))
