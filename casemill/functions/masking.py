"""Small-cell suppression for published counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PUBLISHED_COUNT = 20


def mask_small_count(count: Column) -> Column:
    """Return the count as a string, masking 0 to 19 as `<20`."""
    masked = F.when(count < MIN_PUBLISHED_COUNT, f"<{MIN_PUBLISHED_COUNT}")
    return masked.otherwise(count.cast("string"))
