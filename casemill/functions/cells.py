"""Parsing of definition sheet cells into lists and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.text import missing_to_null, normalize, strip

# Spark's casts also accept signed ids, `30d` and `nan`, so validate the format before casting.
_DIGITS_PATTERN = r"\A[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def clean_cell_text(cell: Column) -> Column:
    """Trim a list or age cell, returning null if it is blank or a missing-value token."""
    return normalize(missing_to_null(cell))


def split_list_items(cell: Column) -> Column:
    """Split a cell on commas into trimmed, non-empty items, preserving order and duplicates."""
    items = F.split(F.coalesce(missing_to_null(cell), F.lit("")), ",")
    return F.array_remove(F.transform(items, strip), "")


def concept_id(item: Column) -> Column:
    """Parse a concept id, returning null unless it is ASCII digits that fit in a BIGINT."""
    return F.when(item.rlike(_DIGITS_PATTERN), item.try_cast("bigint"))


def first_invalid_concept_id(items: Column) -> Column:
    """Return the first item that is not a valid concept id, or null if all are valid."""
    return F.get(F.filter(items, lambda item: concept_id(item).isNull()), 0)


def parse_age_bound(text: Column) -> Column:
    """Parse already trimmed text as an age, returning null unless it is an ASCII decimal number."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
