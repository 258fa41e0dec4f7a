"""Definitions as JSON Lines: one object per line, with the fields as flat, dotted keys.

Input DataFrames have `file_name`, a `line_id` that increases within each file, and `line_text`.
Spark's JSON reader turns a value of the wrong type into null, which would silently drop a
criterion, so each value's JSON type is validated before casting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.definitions.ids import is_reserved_or_duplicate
from casemill.functions.text import strip
from casemill.schemas import (
    AGE_FIELDS,
    DEFINITION_FIELDS,
    LIST_FIELDS,
    NAME_FIELDS,
    ddl,
    file_key,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}


def _parse_json_line(data_type: str, **extra_fields: str) -> Column:
    field_types = {file_key(field): data_type for field in DEFINITION_FIELDS}
    return F.from_json(
        "line_text", ddl(field_types | extra_fields), _STRICT_JSON_OPTIONS
    )


def _text_field_sql(field: str) -> str:
    return f"texts.`{file_key(field)}`"


def _typed_field_sql(field: str) -> str:
    return f"typed.`{file_key(field)}`"


def _cast_field_sql(field: str) -> str:
    """Return SQL that casts the field to its declared type."""
    data_type = DEFINITION_FIELDS[field]
    if data_type == "string":
        return _text_field_sql(field)
    cast_sql = f"try_variant_get({_typed_field_sql(field)}, '$', '{data_type}')"
    return f"coalesce({cast_sql}, array())" if field in LIST_FIELDS else cast_sql


def _type_check_sql(field: str) -> str:
    """Return a null-safe SQL predicate that checks the field's JSON value has an allowed type.

    With duplicate keys, a value that cannot be stored as a variant leaves the earlier value in
    place, so the text must also be consistent with the variant.
    """
    text = _text_field_sql(field)
    variant = _typed_field_sql(field)
    actual_type = f"schema_of_variant({variant})"
    if field in NAME_FIELDS:
        is_string = f"{actual_type} = 'STRING' AND string({variant}) = {text}"
        return f"(({is_string}) OR {text} RLIKE '^-?[0-9]+$') <=> true"
    if field in LIST_FIELDS:
        allowed_types = f"'ARRAY<VOID>', '{DEFINITION_FIELDS[field].upper()}'"
        has_valid_type = f"{actual_type} IN ({allowed_types}) AND forall({field}, item -> item IS NOT NULL)"
    else:
        has_valid_type = f"{actual_type} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"({text} IS NULL OR ({has_valid_type} AND try_parse_json({text}) IS NOT NULL)) <=> true"


def _is_single_json_object() -> Column:
    """Check whether the line is exactly one strict JSON object.

    The parser stops at the end of the first value. To detect trailing content, the line is wrapped
    in an array, once alone and once with an extra element.
    """
    return F.expr(r"""(
            line_text RLIKE '^[ \t\r\n]*[{]' AND texts IS NOT NULL AND texts._unreadable IS NULL
            AND json_array_length(concat('[', line_text, ']')) = 1
            AND json_array_length(concat('[', line_text, ', 0]')) = 2
        ) <=> true""")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return every line with `is_blank`, typed fields, and its first `problem` (null if valid)."""

    def has_invalid_type(*fields: str) -> Column:
        return ~F.expr(" AND ".join(map(_type_check_sql, fields)))

    line_error = (
        F.when(F.col("is_blank"), None)
        .when(~_is_single_json_object(), "not_object")
        .when(has_invalid_type("phenotype_id"), "missing_id")
        .when(has_invalid_type("phenotype_name"), "missing_name")
        .when(has_invalid_type(*LIST_FIELDS), "bad_list")
        .when(has_invalid_type(*AGE_FIELDS), "bad_age")
    )
    parsed_df = lines_df.withColumns(
        {
            "is_blank": strip(F.col("line_text")) == "",
            "texts": _parse_json_line("string", _unreadable="string"),
            "typed": _parse_json_line("variant"),
        }
    )
    typed_df = parsed_df.selectExpr(
        "*", *(f"{_cast_field_sql(f)} AS {f}" for f in DEFINITION_FIELDS)
    )
    validated_df = typed_df.select(
        "file_name",
        "line_id",
        "is_blank",
        line_error.alias("problem"),
        *DEFINITION_FIELDS,
    )

    file_window = Window.partitionBy("file_name")
    valid_id = F.when(F.isnull("problem"), F.col("phenotype_id"))
    is_first_line = F.col("line_id") == F.min("line_id").over(file_window)
    return validated_df.withColumn(
        "problem",
        F.when(is_reserved_or_duplicate(valid_id, "file_name", "line_id"), "taken_id")
        .when(
            F.bool_and("is_blank").over(file_window) & is_first_line, "no_definitions"
        )
        .otherwise(F.col("problem")),
    )


def get_file_errors(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines from the output of `validate_lines`."""
    return validated_df.where("problem IS NOT NULL").select(
        "file_name", "line_id", "problem"
    )


def get_first_errors(validated_df: DataFrame) -> DataFrame:
    """Return the first invalid line of each rejected file."""
    agg_exprs = [
        F.min("line_id").alias("line_id"),
        F.min_by("problem", "line_id").alias("problem"),
    ]
    return get_file_errors(validated_df).groupBy("file_name").agg(*agg_exprs)


def get_valid_definitions(validated_df: DataFrame) -> DataFrame:
    """Return definitions from files with no errors, with a 1-based `definition_no` per file."""
    file_window = Window.partitionBy("file_name")
    return (
        validated_df.withColumn("n_faults", F.count("problem").over(file_window))
        .where("n_faults = 0 AND NOT is_blank")
        .withColumn(
            "definition_no",
            F.row_number().over(file_window.orderBy("line_id")).cast("bigint"),
        )
        .select("file_name", "definition_no", *DEFINITION_FIELDS)
    )


def to_json_line() -> Column:
    """Serialize a typed definition as one line of ASCII JSON with all 19 keys."""
    fields_sql = ", ".join(
        f"{field} AS `{file_key(field)}`" for field in DEFINITION_FIELDS
    )
    options = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
    line = F.to_json(F.expr(f"struct({fields_sql})"), options)
    # JSON has no infinity, so Spark writes it as a string. Use 1e999, which parses as infinity.
    return F.regexp_replace(line, r'(\.age":)"(-?)Infinity"', "$1$2" + r"\1e999")
