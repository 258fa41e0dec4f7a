"""Read and write the wide person-by-phenotype matrix used by association tools."""

import csv
import io
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from casemill.functions.bitsets import BLOCK_SIZE
from casemill.operators.cohorts import CASE, CONTROL, aggregate_per_person
from casemill.plans.checkpoints import checkpoint
from casemill.sources.delimited import (
    NOT_AVAILABLE,
    TAB,
    format_tsv_record,
    write_lines,
)
from casemill.sources.person_files import PersonFile


def collect_matrix_columns(definitions: DataFrame, *extra_cols: str) -> list[Row]:
    """Collect each definition's `slot`, `phenotype_id` and `extra_cols`, in matrix header order."""
    columns = definitions.select(
        "definition_no", "phenotype_id", "slot", *extra_cols
    ).collect()
    return sorted(
        columns, key=lambda column: (column.definition_no, column.phenotype_id)
    )


def collect_columns_by_matrix(
    definitions: DataFrame, group_col: str, *extra_cols: str
) -> dict[str, list[Row]]:
    """Group the result of `collect_matrix_columns` by `group_col`, with one group per matrix."""
    grouped: dict[str, list[Row]] = {}
    for column in collect_matrix_columns(definitions, group_col, *extra_cols):
        grouped.setdefault(column[group_col], []).append(column)
    return grouped


def _build_label_array(columns: Sequence[Row]) -> Column:
    """Build a string array expression holding a person's label for each of `columns`."""
    bit_positions = (divmod(column.slot, BLOCK_SIZE) for column in columns)
    structs_sql = ", ".join(
        f"struct({block}, shiftleft(1L, {bit}))" for block, bit in bit_positions
    )
    return F.expr(f"""transform(
        cast(array({structs_sql}) AS array<struct<block: int, bit: bigint>>),
        place -> CASE
            WHEN controls[place.block] & place.bit = place.bit THEN '{CONTROL}'
            WHEN cases[place.block] & place.bit = place.bit THEN '{CASE}'
            ELSE '{NOT_AVAILABLE}'
        END
    )""")


class LabelMatrix:
    """Labels aggregated to one row per person and sorted by `person_id`.

    The rows are sorted once and checkpointed, so matrices for different subsets of columns or
    people can be written without another shuffle. Only two bits per label are shuffled.
    """

    def __init__(self, cohorts: DataFrame, *attribute_cols: str):
        # A null person_id row sorts first and ensures that even an empty matrix gets a header.
        header_df = cohorts.sparkSession.sql("SELECT bigint(NULL) AS person_id")
        df = aggregate_per_person(cohorts, *attribute_cols).unionByName(
            header_df, allowMissingColumns=True
        )
        self._rows = checkpoint(df.orderBy("person_id"))

    def frame(self, columns: Sequence[Row]) -> DataFrame:
        """Return a DataFrame with `person_id` and a nullable status for each of `columns`."""
        status_cols = (
            F.get("cells", index).try_cast("int").alias(column.phenotype_id)
            for index, column in enumerate(columns)
        )
        people_df = self._rows.where("person_id IS NOT NULL").withColumn(
            "cells", _build_label_array(columns)
        )
        return people_df.select("person_id", *status_cols)

    def write(
        self,
        columns: Sequence[Row],
        path: str,
        people: Column | None = None,
        single_file: bool = False,
    ) -> None:
        """Overwrite `path` with sorted TSV part files, each starting with the header.

        `people` is a filter predicate on the attribute columns. Lines are formatted manually
        because the CSV writer rejects column names that differ only in case.
        """
        is_header = F.isnull("person_id")
        df = self._rows if people is None else self._rows.where(people | is_header)
        if single_file:
            df = df.repartition(1).sortWithinPartitions("person_id")
        record = F.concat_ws(TAB, "person_id", _build_label_array(columns))
        header = format_tsv_record(
            ["person_id", *(column.phenotype_id for column in columns)]
        )
        write_lines(df.select(F.when(~is_header, record).alias("line")), header, path)


def read_matrix_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a matrix as `line_no` and `line_text`, with a single header at line 1."""
    matrix_file = PersonFile(spark, path)
    header_df = spark.sql("SELECT 1L AS line_no").withColumn(
        "line_text", F.lit(matrix_file.header())
    )
    return header_df.union(
        matrix_file.numbered_lines().selectExpr("row_no + 1", "line")
    )


def read_matrix_ids(spark: SparkSession, path: str) -> list[str]:
    """Read the phenotype IDs from a matrix header, in column order."""
    header = io.StringIO(PersonFile(spark, path).header(), newline="")
    return next(csv.reader(header, delimiter=TAB))[1:]


def explode_matrix_cells(
    lines: DataFrame, phenotype_ids: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Explode matrix `lines` into one (`phenotype_id`, `person_id`, `status`) row per cell.

    `extra_cols` may reference `cell` (the raw text) and `at` (its 1-based position).
    """
    id_array = F.from_json(F.lit(json.dumps(phenotype_ids)), "array<string>")
    cells = lines.select("*", F.posexplode(F.split("line", TAB)).alias("at", "cell"))
    return cells.where("at > 0").select(
        F.element_at(id_array, F.col("at")).alias("phenotype_id"),
        "person_id",
        F.nullif("cell", F.lit(NOT_AVAILABLE)).cast("int").alias("status"),
        *extra_cols,
    )


def read_matrix_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a matrix in long format (`phenotype_id`, `person_id`, `status`) without a shuffle."""
    return explode_matrix_cells(
        PersonFile(spark, path).read(), read_matrix_ids(spark, path)
    )
