"""Validation queries that help definition authors check the sheets and files in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.definitions import json_lines, sheets
from casemill.functions import cells
from casemill.functions.reshaping import stack
from casemill.functions.text import normalize
from casemill.schemas import DEFINITION_FIELDS
from casemill.sources.omop import Source


def _load_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Source.from_folder(spark, data_dir)["definition_sheets"]


def _unpivot_cells(
    spark: SparkSession, data_dir: str, data_type: str | None = None
) -> DataFrame:
    """Unpivot to (`row_id`, `field_name`, `cell`) rows, optionally only fields of `data_type`."""
    fields = [
        field
        for field, field_type in DEFINITION_FIELDS.items()
        if data_type in (None, field_type)
    ]
    unpivot_sql = stack(
        [(f"'{field}'", field) for field in fields], "field_name", "cell"
    )
    return sheet_cells(spark, data_dir).selectExpr("row_id", unpivot_sql)


def sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and return the sheets with all 19 fields as strings."""
    return sheets.validate_header(_load_sheets(spark, data_dir))


def filled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows treated as definitions: those with an id or a name."""
    return sheets.drop_spacer_rows(sheet_cells(spark, data_dir))


def normalized_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every cell and convert blank cells to null."""
    return _unpivot_cells(spark, data_dir).withColumn("cell", normalize(F.col("cell")))


def concept_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each concept id list, returning its ids or the first invalid item."""
    items = cells.split_list_items(F.col("cell"))
    invalid_item = cells.first_invalid_concept_id(items)
    return _unpivot_cells(spark, data_dir, "array<bigint>").select(
        "row_id",
        "field_name",
        F.when(invalid_item.isNull(), F.transform(items, cells.concept_id)).alias(
            "concept_ids"
        ),
        invalid_item.alias("bad_item"),
    )


def icd_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ICD code list, preserving order, case and zeros."""
    codes = cells.split_list_items(F.col("cell")).alias("icd_codes")
    return _unpivot_cells(spark, data_dir, "array<string>").select(
        "row_id", "field_name", codes
    )


def age_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each age bound, returning its number or the non-blank text that failed to parse."""
    text = cells.clean_cell_text(F.col("cell"))
    age = cells.parse_age_bound(text)
    return _unpivot_cells(spark, data_dir, "double").select(
        "row_id",
        "field_name",
        age.alias("age"),
        F.when(age.isNull(), text).alias("bad_text"),
    )


def definition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every violation in every sheet, so that an author can fix them all at once."""
    return sheets.explode_violations(
        sheets.validate_rows(_load_sheets(spark, data_dir))
    )


def rejected_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected sheet with its first violation."""
    return sheets.get_first_violations(
        sheets.validate_rows(_load_sheets(spark, data_dir))
    )


def definition_file_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that causes its JSON Lines file to be rejected."""
    lines_df = Source.from_folder(spark, data_dir)["definition_lines"]
    return json_lines.get_file_errors(json_lines.validate_lines(lines_df))
