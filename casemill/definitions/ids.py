"""Phenotype id validation. Ids become column names, so they must be unique and not `person_id`."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from casemill.functions.text import ascii_lower

RESERVED_ID = "person_id"


def is_reserved_or_duplicate(
    phenotype_id: Column, partition_col: str, order_col: str
) -> Column:
    """Check whether the id is reserved or duplicates an earlier id in its partition.

    The comparison ignores ASCII case. Null ids are never flagged and never conflict with others.
    """
    lowercase_id = ascii_lower(phenotype_id)
    first_position = F.min(order_col).over(
        Window.partitionBy(partition_col, lowercase_id)
    )
    return phenotype_id.isNotNull() & (
        (lowercase_id == RESERVED_ID) | (F.col(order_col) > first_position)
    )
