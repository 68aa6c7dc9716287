"""UTC time arithmetic with microsecond precision, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# ISO 8601 timestamps: the format Spark can cast directly, and all formats with a calendar date.
# The latter may omit separators, end after the hour or minute, and use a decimal comma.
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"^(?!0000)\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_OFFSET})\z"
)
_ISO_DATE_PATTERN = (
    r"(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
)
_ISO_TIME_PATTERN = r"(?<hour>\d\d)(?::?(?<minute>\d\d)(?::?(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
_ISO_TIMESTAMP_PATTERN = (
    rf"^{_ISO_DATE_PATTERN}T{_ISO_TIME_PATTERN}(?<offset>{_OFFSET})?\z"
)
_EXTENDED_FORM = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0${offset}"
)

JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if it is invalid."""
    extended = F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, _EXTENDED_FORM)
    with_seconds = F.regexp_replace(extended, ":(?=[:.])", ":00")
    normalized = F.regexp_replace(with_seconds, r"T[\d:.]+\z", "$0Z")
    return (
        F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return week_start(utc_date(timestamp))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in minutes, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def total_micros(start: Column | str, end: Column | str) -> Column:
    """Sum ``end - start`` in microseconds, as an exact decimal to avoid overflow."""
    return F.sum(micros_between(start, end).cast("decimal(19,0)"))


def local_time_of_day(timestamp: Column | str, time_zone: str) -> Column:
    """Format a timestamp as HH:mm:ss in the given time zone."""
    seconds = F.pmod(
        F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone)), SECONDS_PER_DAY
    )
    parts = (
        F.floor(seconds / SECONDS_PER_HOUR),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))
