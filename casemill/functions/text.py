"""String trimming, normalization and missing-value handling."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (the highest code point is U+3000) and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Cell values that spreadsheet and DataFrame tools write for missing data.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FOLDER_NAME_LENGTH = 64


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; Spark's `trim` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize(text: Column) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def missing_to_null(text: Column) -> Column:
    """Replace exact missing-value tokens with null. Padded tokens are left unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_safe_folder_name(text: Column) -> Column:
    """Convert `text` to a path segment that is safe on any file system.

    Valid lowercase slugs are unchanged. Other names are slugified and given a hash suffix, so that
    names which differ only in case or punctuation do not collide.
    """
    slug = F.regexp_replace(ascii_lower(text), r"^[^a-z0-9]+|[^a-z0-9_.]+", "")
    slug = F.substring(slug, 1, _FOLDER_NAME_LENGTH)
    digest = F.substring(F.sha2(text, 256), 1, 16)
    return F.when((slug == text) & (text != ""), text).otherwise(
        F.concat(slug, F.lit("-"), digest)
    )
