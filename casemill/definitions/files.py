"""Readers for definition files."""

from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemill.definitions import json_lines
from casemill.errors import DefinitionError, SourceError
from casemill.plans.checkpoints import checkpoint_with_metrics
from casemill.plans.numbering import number_across_runs
from casemill.sources import files
from casemill.sources.delimited import (
    number_in_file_order,
    parse_record,
    with_file_position,
    write_report,
)
from casemill.sources.omop import read_file, infer_separator


def _read_numbered_rows(
    spark: SparkSession, path: str, separator: str, schema: StructType
) -> DataFrame:
    """Read a delimited file with a `row_id` that counts blank lines, which the CSV reader skips."""
    field_pattern = rf'(?:"(?:[^"]++|"")*+")?+[^{separator}\r\n]*+'
    record_pattern = (
        rf"(?!\z)({field_pattern}(?:{separator}{field_pattern})*+)(?:\r\n?|\n|\z)"
    )
    records_df = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.posexplode(F.regexp_extract_all("value", F.lit(record_pattern))).alias(
            "row_id", "text"
        ),
    )
    csv_options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_ragged"}
    parse_schema = StructType(list(schema)).add("_ragged", "string")
    parsed_df, metrics = checkpoint_with_metrics(
        number_across_runs(records_df.where("row_id > 0"), "row_id", ["file"])
        .where("text != ''")
        .withColumn(
            "cells", parse_record("text", separator, parse_schema, **csv_options)
        )
        .selectExpr("cells.*", "row_id + 1 AS row_id"),
        ragged=F.expr("min_by(_ragged, nvl2(_ragged, row_id, NULL))"),
    )
    if metrics["ragged"]:
        raise DefinitionError(f"{path}: not one cell per column in {metrics['ragged']}")
    return parsed_df.drop("_ragged")


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read definition sheets from a file into a DataFrame of cells.

    A CSV or TSV export of one sheet may omit `sheet_name` and `row_id`. The sheet is then named
    after the file, and its rows are numbered as in the spreadsheet, where the header is row 1.
    """
    cells_df = read_file(spark, path)
    if "row_id" not in cells_df.columns:
        if separator := infer_separator(path):
            cells_df = _read_numbered_rows(spark, path, separator, cells_df.schema)
        else:
            cells_df = number_in_file_order(with_file_position(cells_df), "row_id")
            cells_df = cells_df.withColumn("row_id", F.col("row_id") + 1)
    if "sheet_name" not in cells_df.columns:
        cells_df = cells_df.withColumn("sheet_name", F.lit(PurePosixPath(path).stem))
    return cells_df


def _read_lines(
    spark: SparkSession, path: str, file_name: Column, file_names: list[str]
) -> DataFrame:
    """Read numbered lines, appending a blank line per file so that empty files still get a row."""
    if not files.exists(spark, path):
        raise SourceError(f"Definitions not found: {path}")
    lines_df = with_file_position(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )
    sentinels_df = files.text_table(
        spark, file_name=file_names, value=[""] * len(file_names)
    )
    file_window = Window.partitionBy("file_name").orderBy(
        F.asc_nulls_last("file"), "split", "position"
    )
    return (
        lines_df.withColumn("file_name", file_name)
        .unionByName(sentinels_df, allowMissingColumns=True)
        .select(
            "file_name",
            F.row_number().over(file_window).cast("bigint").alias("line_id"),
            F.col("value").alias("line_text"),
        )
    )


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read numbered lines from `folder`, treating a subfolder of ordered part files as one file."""
    file_name = files.entry_name(spark, folder, "file")
    return _read_lines(spark, folder, file_name, files.list_names(spark, folder))


def _validate_definitions(lines_df: DataFrame, rejected_path: str | None) -> DataFrame:
    validated_df, metrics = checkpoint_with_metrics(
        json_lines.validate_lines(lines_df), n_faults=F.count("problem")
    )
    if rejected_path:
        write_report(
            json_lines.get_first_errors(validated_df),
            rejected_path,
            "rejected definition files",
        )
    elif metrics["n_faults"]:
        error = json_lines.get_first_errors(validated_df).first()
        raise DefinitionError(
            f"{error.file_name}, line {error.line_id}: {error.problem}"
        )
    return json_lines.get_valid_definitions(validated_df)


def read_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Read definitions from one JSON Lines file or one folder of part files.

    Raises `DefinitionError` for the first invalid line, or if there are no definitions.
    """
    name = PurePosixPath(path).name
    return _validate_definitions(
        _read_lines(spark, path, F.lit(name), [name]), rejected_path=None
    )


def read_definition_folder(
    spark: SparkSession, folder: str, rejected_path: str | None = None
) -> DataFrame:
    """Read definitions from every valid file in `folder`, tagged with their `file_name`.

    Invalid files are reported at `rejected_path` if given, and raise `DefinitionError` otherwise.
    """
    return _validate_definitions(read_folder_lines(spark, folder), rejected_path)
