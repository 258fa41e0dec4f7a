"""Resumable end-to-end study pipeline, from raw tables and sheets to matrices and counts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.definitions.sheets import validate_header
from casemill.errors import StaleResultsError
from casemill.jobs.definitions import ConvertedSheets
from casemill.jobs.matrix import read_matrix_cells
from casemill.jobs.phenotypes import Outputs, truncate_results, write_results
from casemill.jobs.store import StoreFolder, build_store
from casemill.operators.store import Store
from casemill.operators.study import Study
from casemill.plans.parallel import map_concurrently, run_concurrently
from casemill.sources import files
from casemill.sources.blocklist import Blocklist
from casemill.sources.omop import qualified_dataset
from casemill.sources.tables import Table

_RETIRED_MARKER = {"retired": True}


class StudyFolder:
    """A study's output folder: `store`, `definitions`, and `results` with one folder per sheet.

    Each stage reads only the output of upstream stages and records its inputs on completion. A
    stage is skipped if its recorded inputs match the current ones, and rerun otherwise. The
    `current` table is written last and lists the sheets whose results are up to date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = StoreFolder(spark, f"{path}/store")
        self.sheets = ConvertedSheets(spark, f"{path}/definitions")
        self.results_path = f"{path}/results"
        self.current = Table(spark, f"{path}/current")
        self.blocklist = Blocklist(spark, path)

    def outputs(self, file_name: str) -> Outputs:
        """Return the matrix and counts paths for a converted sheet."""
        return Outputs.under(f"{self.results_path}/{file_name}")

    def _file_names(self) -> list[str]:
        return files.list_names(self.spark, self.sheets.jsonl_path)

    def ensure_store(
        self, catalog: str, dataset: str, ancestry_path: str, tsv: bool
    ) -> None:
        """Build the store unless it is complete and was built from the same source locations."""
        provenance = self.store.provenance()
        expected_sources = (qualified_dataset(catalog, dataset), ancestry_path)
        if (
            provenance.get("source_dataset"),
            provenance.get("ancestry_source"),
        ) != expected_sources:
            build_store(
                self.spark, catalog, dataset, ancestry_path, self.store.path, tsv
            )

    def ensure_definitions(self, cells: DataFrame) -> None:
        """Convert the sheets unless the content hash of `cells` matches the last conversion."""
        hashes = validate_header(cells).selectExpr(
            "xxhash64(to_json(struct(*))) AS hash"
        )
        (digest,) = hashes.selectExpr("string(sum(cast(hash AS decimal(38))))").first()
        if self.sheets.names.note() != {"digest": digest}:
            self.sheets.write(cells, digest=digest)

    def _inputs(self) -> dict:
        return {
            "store": self.store.provenance(),
            "tables": self.store.versions(),
            "sheets": self.sheets.names.note(),
        }

    def unlist_results(self) -> None:
        """Mark all results as stale until `ensure_results` next completes."""
        if (run_metadata := self.current.note()).get("inputs"):
            self.current.replace(
                self.current.read().limit(0), **run_metadata | {"inputs": None}
            )

    def ensure_results(self, single_file: bool | None = None) -> None:
        """Label the sheets that have no results for the current store and definitions.

        Results of rejected or removed sheets are truncated. `single_file` defaults to the value
        used by the previous run.
        """
        persisted_store = self.store.open()
        inputs = self._inputs()
        run_metadata = self.current.note()
        if run_metadata.get("inputs") == inputs:
            return
        single_file = (
            run_metadata.get("single_file", False)
            if single_file is None
            else single_file
        )
        self.unlist_results()

        def get_marker_path(outputs: Outputs) -> str:
            # The counts folder is overwritten first, so a marker in it never outlives its results.
            return f"{outputs.counts}/_inputs.json"

        def marker_differs(name: str, expected: dict) -> bool:
            return (
                files.read_marker(self.spark, get_marker_path(self.outputs(name)))
                != expected
            )

        accepted_files = self._file_names()
        for name in files.list_names(self.spark, self.results_path):
            if (
                name.startswith("sheet=")
                and name not in accepted_files
                and marker_differs(name, _RETIRED_MARKER)
            ):
                truncate_results(self.spark, self.outputs(name))
                files.write_marker(
                    self.spark, get_marker_path(self.outputs(name)), _RETIRED_MARKER
                )
        if pending_files := [
            name for name in accepted_files if marker_differs(name, inputs)
        ]:
            allowed_people = self.blocklist.admitted(persisted_store["demographics"])
            filtered_store = Store(
                lambda name: (
                    allowed_people if name == "demographics" else persisted_store[name]
                )
            )
            write_results(
                Study(
                    filtered_store,
                    self.sheets.read().where(F.col("file_name").isin(pending_files)),
                ),
                self.outputs,
                single_file,
                finished=lambda outputs: files.write_marker(
                    self.spark, get_marker_path(outputs), inputs
                ),
            )
        self.current.replace(
            self.sheets.names.read(), inputs=inputs, single_file=single_file
        )

    def matrices(self) -> dict[str, str]:
        """Return each sheet's matrix path. Raises `StaleResultsError` if the results are stale."""
        if self.current.note().get("inputs") != self._inputs():
            raise StaleResultsError(
                f"The results in {self.results_path} are not up to date"
            )
        sheets = self.current.read().collect()
        return {
            sheet.sheet_name: self.outputs(sheet.file_name).matrix for sheet in sheets
        }

    def read_labels(self) -> DataFrame:
        """Read the current matrices in long format, with a `sheet_name` column."""
        matrix_paths = self.matrices()

        def read_sheet_labels(sheet_name: str) -> DataFrame:
            return read_matrix_cells(self.spark, matrix_paths[sheet_name]).select(
                F.lit(sheet_name), "*"
            )

        columns_sql = (
            "'' AS sheet_name, '' AS phenotype_id, 0L AS person_id, 0 AS status"
        )
        empty_df = self.spark.sql(f"SELECT {columns_sql} LIMIT 0")
        return reduce(
            DataFrame.union,
            map_concurrently(self.spark, read_sheet_labels, matrix_paths),
            empty_df,
        )


def run_study(
    cells: DataFrame,
    catalog: str,
    dataset: str,
    ancestry_path: str,
    output: str,
    tsv: bool = False,
    single_file: bool = False,
) -> StudyFolder:
    """Build the store, convert the sheets in `cells`, and label each accepted sheet.

    Rejected sheets are reported and skipped. Sources are specified as in `build_store` and treated
    as an immutable release. Use `refresh_study` to load new data from the same locations.
    """
    study = StudyFolder(cells.sparkSession, output)
    validate_header(cells)
    run_concurrently(
        study.spark,
        lambda: study.ensure_store(catalog, dataset, ancestry_path, tsv),
        lambda: study.ensure_definitions(cells),
    )
    study.ensure_results(single_file)
    return study
