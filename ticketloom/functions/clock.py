"""Date and time arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Values are never converted to timezone-aware timestamps, so results do not depend on the
session time zone or its DST gaps.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
EPOCH = datetime(1970, 1, 1)

_REFERENCE_MONDAY = datetime(2001, 1, 1)
_WORKING_DAYS = 5

# ISO-8601: the wall-clock time in group 1 and the optional offset in group 2.
_ISO_8601 = (
    r"\A(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)"
    r"(Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?|[+-]18(?::?00)?)?\z"
)


def format_timestamp(moment: datetime) -> str:
    """Format a datetime the way Spark prints timestamps, dropping any time zone."""
    text = moment.replace(tzinfo=None).isoformat(sep=" ")
    return text.rstrip("0") if moment.microsecond else text


def instant(moment: datetime | Column) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal; return a column unchanged."""
    if isinstance(moment, Column):
        return moment
    return F.lit(format_timestamp(moment)).cast("timestamp_ntz")


def parse_wall_clock(text: Column, strict: bool = False) -> Column:
    """Parse an ISO-8601 string, ignoring its offset: `10:00+02:00` becomes 10:00.

    Empty strings return null. Invalid strings return null, or fail the job if `strict` is set.
    """
    parsed = F.regexp_extract(text, _ISO_8601, 1).try_cast("timestamp_ntz")
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("unreadable timestamp: "), text))
    return F.coalesce(parsed, F.when(text != "", parse_error))


def parse_utc(text: Column) -> Column:
    """Parse an ISO-8601 string to UTC: `10:00+02:00` becomes 08:00. Return null if invalid."""
    offset = F.concat(F.lit("UTC"), F.regexp_extract(text, _ISO_8601, 2))
    local_time = parse_wall_clock(text)
    return F.when(text.endswith("Z"), local_time).otherwise(
        F.convert_timezone(offset, F.lit("UTC"), local_time)
    )


def window_bounds(as_of: datetime | Column, days: int = 7) -> tuple[Column, Column]:
    """Return the start and end of the rolling period ending at `as_of`, not aligned to midnight."""
    end = instant(as_of)
    return end - F.lit(timedelta(days=days)), end


def in_window(moment: Column, as_of: datetime | Column, days: int = 7) -> Column:
    """Check whether `moment` is in the rolling period, bounds inclusive; false for null."""
    return F.coalesce(moment.between(*window_bounds(as_of, days)), F.lit(False))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_bucket_index(moment: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket of size `width` containing `moment`."""
    return F.floor(seconds_between(instant(EPOCH), moment) / width.total_seconds())


def hour_start(moment: Column) -> Column:
    """Truncate `moment` to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(moment))


def week_start(moment: Column) -> Column:
    """Return the date of the Monday on or before `moment`."""
    day = moment.cast("date")
    return F.date_sub(day, F.weekday(day))


def date_range(start: date, end: date) -> Column:
    """Return an array of every date from `start` to `end`, inclusive."""
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    return F.sequence(F.lit(start), F.lit(end))


def business_seconds_between(
    start: Column, end: Column, open_hour: int = 9, close_hour: int = 17
) -> Column:
    """Return the seconds from `start` to `end` within business hours, Monday to Friday."""
    workday_seconds = (close_hour - open_hour) * HOUR

    def business_seconds_until(moment: Column) -> Column:
        day = moment.cast("date")
        weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY.date())) / 7)
        full_days = weeks * _WORKING_DAYS + F.least(
            F.weekday(day), F.lit(_WORKING_DAYS)
        )
        seconds_since_open = (
            seconds_between(day.cast("timestamp_ntz"), moment) - open_hour * HOUR
        )
        partial_day_seconds = F.least(
            F.greatest(seconds_since_open, F.lit(0)), F.lit(workday_seconds)
        )
        return full_days * workday_seconds + F.when(
            F.weekday(day) < _WORKING_DAYS, partial_day_seconds
        ).otherwise(0)

    return business_seconds_until(end) - business_seconds_until(start)
