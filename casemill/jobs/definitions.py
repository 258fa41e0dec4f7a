"""Conversion of definition sheets to validated JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.definitions import sheets
from casemill.definitions.files import read_definition_folder
from casemill.definitions.json_lines import to_json_line
from casemill.errors import DefinitionError
from casemill.functions.text import to_safe_folder_name
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import run_concurrently
from casemill.sources.delimited import write_report
from casemill.sources.files import safe_overwrite_writer
from casemill.sources.tables import Table


def _select_sheet(cells_df: DataFrame, sheet: str | int) -> DataFrame:
    if isinstance(sheet, int):
        ordered_sheets_df = (
            cells_df.groupBy("sheet_name")
            .agg(F.min("row_id").alias("top"))
            .orderBy("top")
        )
        matched_row = ordered_sheets_df.offset(sheet).first()
    else:
        matched_row = cells_df.where(F.col("sheet_name") == sheet).first()
    if matched_row is None:
        raise DefinitionError(f"No such sheet: {sheet}")
    return cells_df.where(F.col("sheet_name") == matched_row.sheet_name)


def convert_sheet(cells_df: DataFrame, sheet: str | int, output: str) -> None:
    """Write one sheet, selected by name or 0-based index, as ordered JSON Lines part files.

    Raises `DefinitionError` with the first violation, in which case nothing is written.
    """
    validated_df = checkpoint(
        sheets.validate_rows(_select_sheet(sheets.validate_header(cells_df), sheet))
    )
    if violation := sheets.get_first_violations(validated_df).first():
        raise DefinitionError(sheets.format_violation(violation))
    safe_overwrite_writer(
        validated_df.orderBy("row_id").select(to_json_line()), output
    ).text(output)


class ConvertedSheets:
    """An output folder of sheets converted to JSON Lines.

    `jsonl` holds one partition per valid sheet and `rejected` lists the invalid sheets. The
    `sheets` table, which is written last, maps each `sheet_name` to its `file_name` in `jsonl`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.jsonl_path = f"{path}/jsonl"
        self.rejected_path = f"{path}/rejected"
        self.names = Table(spark, f"{path}/sheets")

    def write(self, cells_df: DataFrame, **note) -> None:
        """Convert every valid sheet in `cells_df`, then record `note` as commit metadata."""
        validated_df = checkpoint(sheets.validate_rows(cells_df))
        accepted_df = sheets.get_valid_definitions(validated_df)
        accepted_df = accepted_df.withColumn(
            "sheet", to_safe_folder_name(F.col("sheet_name"))
        )
        names_df = accepted_df.selectExpr(
            "sheet_name", "concat('sheet=', sheet) AS file_name"
        )
        if self.names.exists():
            self.names.replace(names_df.limit(0))
        lines_df = accepted_df.sortWithinPartitions("sheet", "row_id").select(
            "sheet", to_json_line()
        )
        rejected_df = sheets.get_first_violations(validated_df)
        run_concurrently(
            self.spark,
            lambda: safe_overwrite_writer(
                lines_df, self.jsonl_path, partition_by="sheet"
            ).text(self.jsonl_path),
            lambda: write_report(rejected_df, self.rejected_path, "rejected sheets"),
        )
        self.names.replace(names_df.distinct(), **note)

    def read(self) -> DataFrame:
        """Read the converted definitions with their `sheet_name` and `file_name`."""
        definitions_df = read_definition_folder(self.spark, self.jsonl_path)
        return self.names.read().join(definitions_df, "file_name")
