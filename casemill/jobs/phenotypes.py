"""Build the label matrix and the masked counts report from a persisted store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.definitions.files import read_definition_folder, read_definitions
from casemill.jobs.matrix import LabelMatrix, collect_columns_by_matrix
from casemill.jobs.store import StoreFolder
from casemill.operators.counts import REPORT_COLUMNS, REPORT_ORDER, build_counts_report
from casemill.operators.study import Study
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import map_concurrently, run_concurrently
from casemill.schemas import ddl
from casemill.sources import delimited


@dataclass(frozen=True)
class Outputs:
    """Output paths for one definition file."""

    matrix: str
    counts: str

    @classmethod
    def under(cls, folder: str) -> "Outputs":
        """Return the matrix and counts paths under `folder`."""
        return cls(f"{folder}/matrix", f"{folder}/counts")


def write_counts(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the result of `build_counts_report` as TSV, sorted by definition and then ancestry."""
    partitioned_df = (
        report.repartition(1)
        if single_file
        else report.repartitionByRange(*REPORT_ORDER)
    )
    delimited.write_tsv(
        partitioned_df.sortWithinPartitions(*REPORT_ORDER).select(*REPORT_COLUMNS), path
    )


def truncate_results(spark: SparkSession, outputs: Outputs) -> None:
    """Overwrite both outputs with headers only, so stale results are not mistaken for current."""
    placeholder_df = spark.sql("SELECT string(NULL) AS line")
    delimited.write_lines(
        placeholder_df, delimited.format_tsv_record(REPORT_COLUMNS), outputs.counts
    )
    delimited.write_lines(placeholder_df, "person_id", outputs.matrix)


def read_counts(
    spark: SparkSession, paths: str | list[str], **report_keys: Column
) -> DataFrame:
    """Read counts reports and add `row_no` in file order.

    `report_keys` adds leading columns that identify each report, derived from the URI in the
    `file` column.
    """
    schema = ddl(dict.fromkeys(REPORT_COLUMNS, "string"))
    positioned_df = delimited.with_file_position(
        delimited.read_whole_files(spark, paths, delimited.TAB, schema)
    )
    numbered_df = delimited.number_in_file_order(
        positioned_df.withColumns(report_keys), "row_no", list(report_keys)
    )
    return numbered_df.select(*report_keys, "row_no", *REPORT_COLUMNS).fillna(
        "", "phenotype_id"
    )


def write_results(
    study: Study,
    get_outputs: Callable[[str], Outputs],
    single_file: bool = False,
    finished: Callable[[Outputs], None] = lambda outputs: None,
) -> dict[str, Outputs]:
    """Write a matrix and a counts report for each `file_name` in the study's definitions.

    All files are labelled in one pass over the events. The `finished` callback runs for each file
    after both of its outputs are written.
    """
    cohorts = study.kept_labels("ancestry")
    matrix, report, columns_by_file = run_concurrently(
        study.spark,
        lambda: LabelMatrix(cohorts),
        lambda: checkpoint(build_counts_report(cohorts, study.panel, "file_name")),
        lambda: collect_columns_by_matrix(study.panel.definitions, "file_name"),
    )

    def write_outputs(file_name: str) -> tuple[str, Outputs]:
        outputs = get_outputs(file_name)
        write_counts(
            report.where(F.col("file_name") == file_name), outputs.counts, single_file
        )
        matrix.write(
            columns_by_file[file_name], outputs.matrix, single_file=single_file
        )
        finished(outputs)
        return file_name, outputs

    return dict(map_concurrently(study.spark, write_outputs, columns_by_file))


def build_phenotypes(
    spark: SparkSession,
    definitions_path: str,
    store_path: str,
    matrix_path: str,
    counts_path: str,
    single_file: bool = False,
) -> None:
    """Label the people in a store using one JSON Lines definition file, overwriting both outputs.

    Raises `DefinitionError` if the file is invalid or empty, and `IncompleteStoreError` if the
    store is incomplete. Nothing is written in either case.
    """
    store = StoreFolder(spark, store_path).open()
    study = Study(store, read_definitions(spark, definitions_path))
    write_results(
        study, lambda file_name: Outputs(matrix_path, counts_path), single_file
    )


def build_phenotype_folder(
    spark: SparkSession, definitions_folder: str, store_path: str, output: str
) -> dict[str, Outputs]:
    """Build phenotypes for every file in a folder, writing to `output/results/<file>`.

    Invalid files are listed in `output/rejected` and do not block the others.
    """
    store = StoreFolder(spark, store_path).open()
    study = Study(
        store, read_definition_folder(spark, definitions_folder, f"{output}/rejected")
    )
    return write_results(
        study, lambda file_name: Outputs.under(f"{output}/results/{file_name}")
    )
