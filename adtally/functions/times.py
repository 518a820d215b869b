"""Column expressions for parsing and bucketing log timestamps, which are in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
HOURS_PER_DAY = 24
DAY = HOURS_PER_DAY * HOUR

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def compact_timestamp(requestdate: Column) -> Column:
    """Remove hyphens and spaces from a timestamp, giving `yyyyMMddHH...`; null if it is missing."""
    return when(requestdate != "", replace(replace(requestdate, lit("-")), lit(" ")))


def epoch_seconds(requestdate: Column) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` timestamp to epoch seconds; null if invalid."""
    utc_timestamp = concat(requestdate, lit("Z")).try_cast("timestamp_ltz")
    return when(requestdate.rlike(_TIMESTAMP_PATTERN), unix_seconds(utc_timestamp))


def period_number(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing `seconds`; negative before 1970."""
    return floor(seconds / period_seconds)


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period containing `seconds`."""
    return timestamp_seconds(period_number(seconds, period_seconds) * period_seconds)


def day_of(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_number(seconds, DAY).cast("int"))


def hour_of_day(seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return pmod(period_number(seconds, HOUR), HOURS_PER_DAY).cast("int")


def format_minute(timestamp: Column) -> Column:
    """Format a timestamp as `yyyyMMddHHmm` in UTC, regardless of the session time zone."""
    seconds = unix_seconds(timestamp)
    day = replace(day_of(seconds).cast("string"), lit("-"))
    minute = pmod(period_number(seconds, MINUTE), HOUR // MINUTE)
    return concat(
        day, lpad((100 * hour_of_day(seconds) + minute).cast("string"), 4, "0")
    )


def report_day(reqdate: Column) -> Column:
    """Parse a `yyyyMMdd` string as a date; null if missing or invalid."""
    iso_date = concat_ws(
        "-", reqdate.substr(1, 4), reqdate.substr(5, 2), reqdate.substr(7, 2)
    )
    return when(reqdate.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def report_hour(reqhour: Column) -> Column:
    """Parse an hour string (`00` to `23`) as an int; null if missing or invalid."""
    is_valid = reqhour.isin([f"{hour:02d}" for hour in range(HOURS_PER_DAY)])
    return when(is_valid, reqhour.try_cast("int"))
