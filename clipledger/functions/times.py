"""UTC date and time arithmetic on epoch time, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipledger.functions.values import floor_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_OFFSET = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return floor_divide(F.unix_seconds(timestamp), period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the fixed-length period containing a timestamp."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Write an instant as in ``2024-05-06T07:08:09Z``, cut to whole seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.translate(utc_string, " ", "T"), F.lit("Z"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference between two timestamps in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference between two timestamps in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit UTC offset. Any other input returns null."""
    return F.when(
        text.rlike(rf"\A{_DATE}T{_TIME}{_OFFSET}\z"), text.try_cast("timestamp")
    )


def parse_utc_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional time into a timestamp, assuming UTC if it has no offset."""
    with_offset = (
        F.when(text.rlike(rf"\A{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(rf"\A{_DATE}[T ]{_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"\A{_DATE}[T ]{_TIME}{_OFFSET}\z"), text)
    )
    return with_offset.try_cast("timestamp")


def parse_leading_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` date before the first ``T``, without time zone conversion."""
    date_part = F.substring_index(text, "T", 1)
    return F.when(date_part.rlike(rf"\A{_DATE}\z"), date_part.try_cast("date"))
