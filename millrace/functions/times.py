"""Timestamp arithmetic in integer microseconds. Results are in UTC regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
END_OF_YEAR_9999 = 253_402_300_800 * SECOND

TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss[.ffffff]`, with `T` or a space as the separator. Return null for other input."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def floor_timestamp(ts: Column | str, interval_micros: int) -> Column:
    """Round `ts` down to the start of its epoch-aligned interval of length `interval_micros`."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(interval_micros))
    )


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), DAY).cast("int"))


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / SECOND
