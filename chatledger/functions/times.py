"""UTC calendar arithmetic, computed from epoch time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in milliseconds.
SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel period for rows with a null timestamp.
UNDATED = "none"

_MONTH_SUFFIXES = "-01 -02 -03 -04 -05 -06 -07 -08 -09 -10 -11 -12"


def utc_timestamp(text: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss[.SSS]`` string as a UTC timestamp."""
    return F.lit(f"{text}Z").cast("timestamp")


def slot(timestamp: Column | str, interval_ms: int) -> Column:
    """Return the time bucket index: the number of whole ``interval_ms`` intervals since the epoch."""
    return F.floor(F.unix_millis(timestamp) / interval_ms)


def truncate_timestamp(timestamp: Column | str, interval_ms: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``interval_ms`` milliseconds."""
    millis = (
        F.unix_millis(timestamp)
        if interval_ms == 1
        else slot(timestamp, interval_ms) * interval_ms
    )
    return F.timestamp_millis(millis)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(timestamp, DAY).cast("int"))


def to_period(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as yyyy-MM."""
    day = utc_date(timestamp)
    # Looking the month up is faster than formatting the date.
    month_suffix = F.element_at(F.split(F.lit(_MONTH_SUFFIXES), " "), F.month(day))
    return F.concat(F.lpad(F.year(day).cast("string"), 4, "0"), month_suffix)


def to_period_or_undated(timestamp: Column | str) -> Column:
    """Return the UTC month, or ``UNDATED`` if the timestamp is null."""
    return F.coalesce(to_period(timestamp), F.lit(UNDATED))


def to_month_index(period: Column | str) -> Column:
    """Convert a yyyy-MM period to a sequential month index."""
    return (
        F.substring(period, 1, 4).cast("int") * 12
        + F.substring(period, 6, 2).cast("int")
        - 1
    )


def object_id_to_timestamp(object_id: Column) -> Column:
    """Extract the creation time from an ObjectId, whose first eight hex digits are epoch seconds."""
    seconds = F.conv(F.substring(object_id, 1, 8), 16, 10).cast("bigint")
    return F.when(object_id.rlike("^[0-9a-fA-F]{8}"), F.timestamp_seconds(seconds))
