"""Date parsing and age calculation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9].*)?\z"


def parse_date(text: Column) -> Column:
    """Parse an ISO date or timestamp string to a date, returning null if it is invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz").cast("date")
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def age_at(date: Column | str, dob: Column | str = "dob") -> Column:
    """Return whole days since birth / 365.25. This is not calendar age, and can be negative."""
    return F.datediff(date, dob) / F.lit(DAYS_PER_YEAR)
