"""Timestamp parsing, truncation and formatting. All functions use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.columns import ColumnLike, column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d[ T]{_TIME_PATTERN}(\.\d{{1,6}})?\z"
)
_US_TIMESTAMP_PATTERN = rf"\A(\d\d)/(\d\d)/((?!0000)\d{{4}}) ({_TIME_PATTERN})\z"


def parse_time(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (optionally with a ``T`` or fractional seconds) or ``MM/dd/yyyy HH:mm:ss``.

    Returns null for any other format and for invalid dates or times.
    """
    text = column(text)
    iso_text = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_US_TIMESTAMP_PATTERN),
        F.regexp_replace(text, _US_TIMESTAMP_PATTERN, "$3-$1-$2 $4"),
    )
    return F.concat(iso_text, F.lit("Z")).try_cast("timestamp")


def floor_time(timestamp: ColumnLike, seconds: int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned interval of length ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)))


def interval_number(timestamp: ColumnLike, seconds: int) -> Column:
    """Return the number of whole intervals of length ``seconds`` between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def add_seconds(timestamp: ColumnLike, seconds: int | Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS
    )


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def utc_date(timestamp: ColumnLike) -> Column:
    return F.date_from_unix_date(interval_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnLike) -> Column:
    return F.pmod(interval_number(timestamp, HOUR), F.lit(24)).cast("int")


def is_high_risk_hour(timestamp: ColumnLike) -> Column:
    """Return true from 01:00 to 05:59 UTC, when shopping activity is low."""
    return utc_hour(timestamp).between(1, 5)


def time_label(timestamp: ColumnLike) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_iso_time(timestamp: ColumnLike) -> Column:
    """Format the timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``."""
    fraction = F.lpad(
        F.pmod(F.unix_micros(timestamp), F.lit(MICROS)).cast("string"), 6, "0"
    )
    return F.concat(F.translate(time_label(timestamp), " ", "T"), F.lit("."), fraction)
