"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, when

SECONDS_PER_DAY = 86_400
# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def utc_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    epoch_day = floor(epoch_seconds / SECONDS_PER_DAY).cast("int")
    return when(
        epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        date_from_unix_date(epoch_day),
    )
