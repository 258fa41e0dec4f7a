"""Read and write CSV and TSV files with a header row and quotes escaped by doubling."""

import csv
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemill.plans.checkpoints import (
    checkpoint,
    checkpoint_as_table,
    checkpoint_with_metrics,
)
from casemill.plans.numbering import number_across_runs
from casemill.sources import files

log = logging.getLogger(__name__)

TAB = "\t"

# The missing-value placeholder that association tools expect.
NOT_AVAILABLE = "NA"

_MAX_LOGGED_ROWS = 20

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1


def _csv_options(separator: str) -> dict[str, str]:
    return {"sep": separator, "escape": '"', "mode": "FAILFAST"}


def parse_record(
    record: Column | str, separator: str, schema: StructType, **options
) -> Column:
    """Parse a delimited record into a struct."""
    return F.from_csv(record, schema.toDDL(), _csv_options(separator) | options)


def read_whole_files(
    spark: SparkSession,
    path: str | list[str],
    separator: str,
    schema: StructType | str | None = None,
    line_sep: str | None = "\n",
) -> DataFrame:
    """Read files with a header, one task per file. If `line_sep` is None, detect it per file."""
    reader = spark.read.options(
        **_csv_options(separator), header=True, enforceSchema=False
    )
    return reader.csv(path, schema=schema, multiLine=True, lineSep=line_sep)


def _ends_in_quotes(line: Column, separator: str) -> Column:
    """Check if a record's first line ends inside a quoted field. Only a leading quote opens one."""
    sep_re = rf"\x{{{ord(separator):x}}}"
    quoted_re = '"(?:[^"]++|"")*+'
    return line.rlike(
        rf'\A(?:(?:{quoted_re}"|(?!"))[^{sep_re}]*+{sep_re})*+{quoted_re}\z'
    )


def _with_quote_state(lines: DataFrame, separator: str) -> DataFrame:
    """Add the record flags `starts`, `ends` and `is_header` to lines from `with_file_position`.

    Each line either inherits the previous quote state or resets it (`resets`), then toggles it if
    `opens` is true. A sequence of lines behaves the same way, so each split is scanned
    independently and the state is propagated across splits using one summary row per split.
    """

    def prefix_scan(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        preceding = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
        at_reset = F.max(F.when(F.col("resets"), F.col("n_flips"))).over(preceding)
        return (
            df.withColumn("n_flips", F.count_if("opens").over(preceding))
            .withColumns(
                {"at_reset": at_reset, "is_first": F.count("*").over(preceding) == 0}
            )
            .withColumn("flipped", F.expr("(n_flips - coalesce(at_reset, 0)) % 2 = 1"))
        )

    lines = lines.withColumn("opens", _ends_in_quotes(F.col("value"), separator))
    stays_open = _ends_in_quotes(F.concat(F.lit('"'), "value"), separator)
    lines = lines.withColumn("resets", F.col("opens") == stays_open)
    lines = checkpoint_as_table(prefix_scan(lines, ["file", "split"], "position"))
    splits = lines.groupBy("file", "split").agg(
        F.expr("max_by(flipped != opens, position) AS opens"),
        F.bool_or("resets").alias("resets"),
    )
    initial_states = prefix_scan(splits, ["file"], "split").selectExpr(
        "file", "split", "flipped AS carried"
    )
    return (
        lines.join(initial_states, ["file", "split"])
        .withColumn("starts", F.expr("flipped = (carried AND at_reset IS NULL)"))
        .withColumn("ends", F.expr("opens != (starts OR resets)"))
        .withColumn("is_header", F.expr("is_first AND split = 0"))
    )


def _merge_multiline_records(lines: DataFrame, separator: str) -> DataFrame:
    """Return each non-header record as `value`. Only multiline records are aggregated."""

    def merge_fragments(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("split", "position")
        fragments = F.sort_array(F.collect_list(F.struct("split", "position", "value")))
        return (
            df.where("NOT (starts AND ends)")
            .withColumn(
                "record", F.struct(*partition_cols, F.count_if("starts").over(window))
            )
            .groupBy("file", "record")
            .agg(
                F.array_join(fragments["value"], "\n").alias("value"),
                *(F.min(name).alias(name) for name in ("split", "position")),
                *(
                    F.bool_or(name).alias(name)
                    for name in ("starts", "ends", "is_header")
                ),
            )
        )

    lines = _with_quote_state(with_file_position(lines), separator)
    per_split = merge_fragments(lines, "file", "split")
    columns = ["value", "is_header"]
    single_line, multiline = (
        df.where("starts AND ends").select(columns) for df in (lines, per_split)
    )
    records = single_line.union(multiline).union(
        merge_fragments(per_split, "file").select(columns)
    )
    return records.where("NOT is_header")


def _parse_header(header: str, separator: str) -> tuple[str, ...] | None:
    """Return the lowercase column names, or None if the line is not a standalone header."""
    if not header.strip() or "\r" in header[:-1] or header.count('"') % 2:
        return None
    return tuple(
        next(csv.reader([header.removeprefix("\ufeff").lower()], delimiter=separator))
    )


def read_delimited(
    spark: SparkSession, path: str, separator: str, schema: StructType | None = None
) -> DataFrame:
    """Read files with a header, as strings unless a schema is given. Empty fields become null.

    Files of any size are split across tasks. A first pass checks for multiline records; if there
    are any, their lines are merged, preserving line breaks within fields. Falls back to one task
    per file only if the files' first lines do not all list the same columns.
    """
    lines = spark.read.text(path, lineSep="\n")
    is_multiline = F.col("value").contains('"') & _ends_in_quotes(
        F.col("value"), separator
    )
    per_file = (
        with_file_position(lines)
        .groupBy("file")
        .agg(
            F.min_by("value", F.struct("split", "position")).alias("header"),
            F.bool_or(is_multiline).alias("spans"),
        )
    )
    multiline_by_header = dict(
        per_file.groupBy("header").agg(F.bool_or("spans")).collect()
    )
    header = min(multiline_by_header, default="")
    line_sep = None
    if len(multiline_by_header) == 1 and "\r" not in header[:-1]:
        line_sep = "\r\n" if header.endswith("\r") else "\n"
    whole_file_df = read_whole_files(spark, path, separator, schema, line_sep)
    parsed_headers = {_parse_header(line, separator) for line in multiline_by_header}
    if len(parsed_headers) != 1 or None in parsed_headers:
        return whole_file_df
    if len(multiline_by_header) > 1 or multiline_by_header[header]:
        records = _merge_multiline_records(lines, separator)
    else:
        records = lines.where(F.col("value") != header)
    records = records.where(~F.col("value").isin("", "\r"))
    record = F.rtrim("value", F.lit("\r"))
    return records.select(
        F.inline(F.array(parse_record(record, separator, whole_file_df.schema)))
    )


def write_tsv(df: DataFrame, path: str, null: str = "") -> None:
    """Overwrite `path` with UTF-8 part files, each with a header, even if `df` is empty.

    Sort order is preserved when the part files are read in file name order.
    """
    files.safe_overwrite_writer(df, path).csv(
        path,
        sep=TAB,
        header=True,
        escape='"',
        nullValue=null,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def write_lines(lines: DataFrame, header: str, path: str) -> None:
    """Overwrite `path` with the `line` column, one part file per partition, each with the header.

    A null line writes only the header and must be the first row of its partition.
    """
    is_first_row = (
        F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK) == 0
    )
    text = F.concat_ws("\n", F.when(is_first_row, header), "line")
    files.safe_overwrite_writer(lines.select(text.alias("value")), path).text(path)


def read_header(spark: SparkSession, folder: str) -> str:
    """Read the header record from the first part file in an output folder."""
    header = ""
    for line in files.read_lines(
        spark, f"{folder}/{files.list_names(spark, folder)[0]}"
    ):
        header += line
        if header.count('"') % 2 == 0:
            break
    return header.removesuffix("\n")


def write_report(df: DataFrame, path: str, description: str) -> None:
    """Write rows that need review as TSV, and log their count and the first few rows."""
    df, metrics = checkpoint_with_metrics(df, n_rows=F.count("*"))
    write_tsv(df, path)
    if metrics["n_rows"]:
        log.warning("%d %s, all listed in %s", metrics["n_rows"], description, path)
        for row in df.take(_MAX_LOGGED_ROWS):
            log.warning("  %s", row.asDict())


def format_tsv_record(fields: Sequence[str]) -> str:
    """Format a TSV record, quoting only fields that contain a tab, double quote or line break."""

    def quote_if_needed(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set('\t"\r\n')
            else field
        )

    return TAB.join(map(quote_if_needed, fields))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add each row's source `file`, input `split` and increasing `position` within the split."""
    return df.withColumns(
        {
            "file": F.col("_metadata.file_path"),
            "split": F.col("_metadata.file_block_start"),
            "position": F.monotonically_increasing_id(),
        }
    )


def number_in_file_order(
    df: DataFrame, output_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers to `with_file_position` output, ordered by file name and position."""
    numbered = number_across_runs(
        checkpoint(df), "position", ["file", "split"], partition_cols
    )
    return numbered.withColumnRenamed("position", output_col).drop("file", "split")


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read unparsed TSV records as `file`, `record_no` (1-based within the file) and `text`.

    A line continues the previous record if an odd number of quotes precedes it in the file.
    """
    lines = with_file_position(spark.read.text(path, lineSep="\n"))
    file_window = (
        Window.partitionBy("file")
        .orderBy("split", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    n_quotes = F.regexp_count("value", F.lit('"'))
    starts_record = (F.sum(n_quotes).over(file_window) - n_quotes) % 2 == 0
    fragments = F.sort_array(F.collect_list(F.struct("split", "position", "value")))
    return (
        lines.withColumn("starts_record", starts_record)
        .withColumn("record_no", F.count_if("starts_record").over(file_window))
        .groupBy("file", "record_no")
        .agg(F.array_join(fragments["value"], "\n").alias("text"))
    )
