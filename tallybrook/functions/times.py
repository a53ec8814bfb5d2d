"""Timestamp expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, timestamp_add, unix_micros


def to_utc_time(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
