"""Date and time expressions for GMT values stored as `timestamp_ntz`.

Many Spark time functions implicitly cast to a time zone-aware timestamp, which shifts values that fall in a
daylight saving gap or overlap in the session time zone. These expressions avoid those functions.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_HOUR = timedelta(minutes=30)
HALF_HOUR_SECONDS = 1800

# Timestamp and date string formats used by the source systems.
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
DAY_MONTH_YEAR = "dd-MM-yyyy"

_EPOCH = datetime(1970, 1, 1)


def gmt_literal(value: datetime | date) -> Column:
    """Create a `timestamp_ntz` literal that is unaffected by the system or session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def text_timestamp(text: Column) -> Column:
    """Parse a string in strict `yyyy-MM-dd HH:mm:ss` format. Returns null for other formats or invalid timestamps."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def text_date(text: Column, pattern: str = DAY_MONTH_YEAR) -> Column:
    """Parse a date string, day first by default. Returns null if parsing fails."""
    return F.try_to_date(text, pattern)


def parse_packed_date(packed_date: Column) -> Column:
    """Parse an eight-digit YYYYMMDD integer. Returns null for invalid dates."""
    year = (packed_date / 10000).cast("int")
    month = (packed_date / 100).cast("int") % 100
    day_of_month = packed_date % 100
    is_valid_month = packed_date.between(10000101, 99991231) & month.between(1, 12)
    candidate_date = F.date_add(
        F.when(is_valid_month, F.make_date(year, month, F.lit(1))), day_of_month - 1
    )
    return F.when(F.dayofmonth(candidate_date) == day_of_month, candidate_date)


def parse_packed_minutes(time: Column) -> Column:
    """Parse an HHMM integer into minutes since midnight. Accepts 2400 and returns null for invalid values."""
    return F.when(
        time.between(0, 2400) & (time % 100 < 60),
        (time / 100).cast("int") * 60 + time % 100,
    )


def parse_packed_timestamp(packed_date: Column, time: Column) -> Column:
    """Combine YYYYMMDD and HHMM integers into a timestamp, treating 2400 as 00:00 on the next day."""
    return parse_packed_date(packed_date).cast("timestamp_ntz") + parse_packed_minutes(
        time
    ) * F.lit(timedelta(minutes=1))


def shift_time(time: Column, delta: timedelta) -> Column:
    """Shift a timestamp by a fixed duration."""
    return time + F.lit(delta)


def zoned_to_gmt(time: Column) -> Column:
    """Convert a time zone-aware timestamp to a `timestamp_ntz` in GMT."""
    return gmt_literal(_EPOCH) + F.unix_micros(time) * F.lit(timedelta(microseconds=1))


def gmt_date(time: str) -> Column:
    """Return the GMT date of the named timestamp column."""
    return F.col(time).cast("date")


def month_number(time: str) -> Column:
    """Return the GMT month of the named timestamp column as a YYYYMM integer."""
    return F.year(gmt_date(time)) * 100 + F.month(gmt_date(time))


def day_number(time: str) -> Column:
    """Return the GMT date of the named timestamp column as a YYYYMMDD integer."""
    return month_number(time) * 100 + F.dayofmonth(gmt_date(time))


def date_label(time: str) -> Column:
    """Return the GMT date of the named timestamp column as a YYYYMMDD string, the snapshot label format."""
    return F.lpad(day_number(time).cast("string"), 8, "0")


def epoch_seconds(time: Column) -> Column:
    """Return the number of whole seconds since 1970-01-01 00:00 GMT."""
    return (time - gmt_literal(_EPOCH)).cast("long")


def floor_half_hour_index(time: Column) -> Column:
    """Return the index of the latest half-hour boundary (minute 00 or 30) at or before `time`."""
    return F.floor(epoch_seconds(time) / HALF_HOUR_SECONDS)


def ceil_half_hour_index(time: Column) -> Column:
    """Return the index of the earliest half-hour boundary at or after `time`. Assumes whole seconds."""
    return F.ceil(epoch_seconds(time) / HALF_HOUR_SECONDS)


def half_hour_index_to_time(index: Column) -> Column:
    """Convert a half-hour boundary index to its timestamp."""
    return gmt_literal(_EPOCH) + index * F.lit(HALF_HOUR)


def on_half_hour(time: Column) -> Column:
    """Check whether `time` falls on a half-hour boundary. Assumes whole seconds."""
    return epoch_seconds(time) % HALF_HOUR_SECONDS == 0


def is_whole_second(time: Column) -> Column:
    """Check whether `time` has no fractional seconds."""
    return time == gmt_literal(_EPOCH) + epoch_seconds(time) * F.lit(
        timedelta(seconds=1)
    )


def is_whole_minute(time: Column) -> Column:
    """Check whether `time` falls on a minute boundary. Assumes whole seconds."""
    return epoch_seconds(time) % 60 == 0
