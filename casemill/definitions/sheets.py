"""Validation of manually edited definition sheets, with one row of text cells per phenotype.

Input DataFrames have `sheet_name`, a `row_id` that increases within each sheet, and the definition
fields, named with either dots or underscores. Windows are partitioned by sheet, so the spreadsheet
row limit bounds each partition at about a million rows.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from casemill.definitions.ids import is_reserved_or_duplicate
from casemill.errors import DefinitionError
from casemill.functions import cells
from casemill.functions.text import normalize
from casemill.schemas import (
    AGE_FIELDS,
    DEFINITION_FIELDS,
    LIST_FIELDS,
    NAME_FIELDS,
    file_key,
)

LOCATION_COLUMNS = ("sheet_name", "row_id")

_VIOLATION_MESSAGES = {
    "bad_concept_id": "'{value}' in {field} is not a concept id",
    "bad_age": "'{value}' in {field} is not a number",
    "missing_id": "Missing phenotype_id",
    "missing_name": "Missing phenotype_name",
    "missing_case": "Missing case.cond or case.cond.icd",
    "taken_id": "The phenotype_id is reserved or already used in this sheet",
}


def validate_header(df: DataFrame) -> DataFrame:
    """Validate column names and return all 19 fields as strings, filling absent ones with null.

    Raises `DefinitionError` if a required column is missing, or a column is unknown or duplicated.
    """
    field_by_alias = {
        alias: field
        for field in DEFINITION_FIELDS
        for alias in (field, file_key(field))
    }
    input_dtypes = [
        (name, data_type)
        for name, data_type in df.dtypes
        if name not in LOCATION_COLUMNS
    ]
    if missing := [
        name for name in (*NAME_FIELDS, *LOCATION_COLUMNS) if name not in df.columns
    ]:
        raise DefinitionError(f"Missing required columns: {', '.join(missing)}")
    if unknown := [name for name, _ in input_dtypes if name not in field_by_alias]:
        raise DefinitionError(f"Unknown columns: {', '.join(unknown)}")
    field_exprs = {
        field_by_alias[name]: (
            f"nanvl(`{name}`, NULL)"
            if data_type in ("float", "double")
            else f"`{name}`"
        )
        for name, data_type in input_dtypes
    }
    if len(field_exprs) < len(input_dtypes):
        raise DefinitionError("A field has more than one column")
    cast_exprs = (
        f"string({field_exprs.get(field, 'NULL')}) AS {field}"
        for field in DEFINITION_FIELDS
    )
    return df.selectExpr(*LOCATION_COLUMNS, *cast_exprs)


def drop_spacer_rows(df: DataFrame) -> DataFrame:
    """Drop rows that have neither an id nor a name, regardless of their other fields.

    A whitespace-only cell is not empty, so such a row is kept and reported as invalid.
    """
    return df.where("phenotype_id != '' OR phenotype_name != ''")


def _normalize_field(field: str) -> Column:
    if field in LIST_FIELDS:
        return cells.split_list_items(F.col(field))
    return (
        cells.clean_cell_text(F.col(field))
        if field in AGE_FIELDS
        else normalize(F.col(field))
    )


def _build_violation(
    field: str, error_code: str, condition: Column, bad_value: Column | None = None
) -> Column:
    value = F.lit(None).cast("string") if bad_value is None else bad_value
    return F.when(condition, F.array(F.lit(field), F.lit(error_code), value))


def validate_rows(df: DataFrame) -> DataFrame:
    """Return non-spacer rows with typed fields and violations in `faults`, in reporting order."""
    rows_df = drop_spacer_rows(validate_header(df))
    rows_df = rows_df.withColumns(
        {field: _normalize_field(field) for field in DEFINITION_FIELDS}
    )

    typed_cols, violations = {}, []
    for field, data_type in DEFINITION_FIELDS.items():
        value = F.col(field)
        if data_type == "array<bigint>":
            typed_cols[field] = F.transform(value, cells.concept_id)
            invalid_item = cells.first_invalid_concept_id(value)
            violations.append(
                _build_violation(
                    field, "bad_concept_id", invalid_item.isNotNull(), invalid_item
                )
            )
        elif field in AGE_FIELDS:
            typed_cols[field] = cells.parse_age_bound(value)
            violations.append(
                _build_violation(
                    field,
                    "bad_age",
                    value.isNotNull() & typed_cols[field].isNull(),
                    value,
                )
            )
    violations += [
        _build_violation("phenotype_id", "missing_id", F.isnull("phenotype_id")),
        _build_violation("phenotype_name", "missing_name", F.isnull("phenotype_name")),
        _build_violation(
            "case_cond",
            "missing_case",
            F.size(F.concat("case_cond", "case_cond_icd")) == 0,
        ),
        _build_violation(
            "phenotype_id",
            "taken_id",
            is_reserved_or_duplicate(F.col("phenotype_id"), *LOCATION_COLUMNS),
        ),
    ]
    return rows_df.withColumns(
        typed_cols | {"faults": F.array_compact(F.array(*violations))}
    )


def explode_violations(validated_df: DataFrame) -> DataFrame:
    """Explode the output of `validate_rows` to one row per violation, numbered per sheet."""
    sheet_window = Window.partitionBy("sheet_name").orderBy("row_id", "place")
    return validated_df.selectExpr(
        *LOCATION_COLUMNS, "posexplode(faults) AS (place, fault)"
    ).select(
        "sheet_name",
        F.row_number().over(sheet_window).cast("bigint").alias("fault_no"),
        "row_id",
        F.get("fault", 0).alias("field_name"),
        F.get("fault", 1).alias("problem"),
        F.get("fault", 2).alias("bad_value"),
    )


def get_first_violations(validated_df: DataFrame) -> DataFrame:
    """Return the first violation of each rejected sheet."""
    return explode_violations(validated_df).where("fault_no = 1").drop("fault_no")


def format_violation(violation: Row) -> str:
    """Format a row from `explode_violations` as an error message for the sheet's author."""
    message = _VIOLATION_MESSAGES[violation.problem].format(
        field=file_key(violation.field_name), value=violation.bad_value
    )
    return f"Sheet '{violation.sheet_name}', row {violation.row_id}: {message}"


def get_valid_definitions(validated_df: DataFrame) -> DataFrame:
    """Return definitions from fully valid sheets, with a 1-based `definition_no` per sheet."""
    sheet_window = Window.partitionBy("sheet_name")
    return (
        validated_df.withColumns(
            {
                "n_faults": F.sum(F.size("faults")).over(sheet_window),
                "definition_no": F.row_number()
                .over(sheet_window.orderBy("row_id"))
                .cast("bigint"),
            }
        )
        .where("n_faults = 0")
        .select(*LOCATION_COLUMNS, "definition_no", *DEFINITION_FIELDS)
    )
