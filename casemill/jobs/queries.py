"""Entry points that run a job on a folder of tables and read back its output.

`output` is the destination folder. It defaults to a new folder under the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.definitions import json_lines
from casemill.definitions.files import read_folder_lines
from casemill.jobs import matrix, phenotypes, store, strata, workflow
from casemill.jobs.definitions import ConvertedSheets
from casemill.operators import counts
from casemill.operators.lookup import find_case_events
from casemill.operators.people import covariates
from casemill.operators.store import STORE_KEYS, SourceStore
from casemill.operators.study import Study
from casemill.plans.checkpoints import checkpoint, resolve_output_folder
from casemill.plans.parallel import map_concurrently
from casemill.schemas import DEFINITION_FIELDS, OMOP_TABLES
from casemill.sources.delimited import NOT_AVAILABLE, TAB, write_tsv
from casemill.sources.omop import Source, find_table
from casemill.sources.person_files import PersonFile
from casemill.sources.tables import Table


def store_from_folder(
    spark: SparkSession, data_dir: str, output: str | None = None, tsv: bool = False
) -> store.StoreFolder:
    """Build a store from a folder containing the source tables and the `ancestry_preds` file."""
    ancestry_path = find_table(spark, data_dir, "ancestry_preds")
    path = resolve_output_folder(spark, output, "store")
    catalog = spark.catalog.currentCatalog()
    return store.build_store(
        spark, catalog, _to_explicit_path(data_dir), ancestry_path, path, tsv
    )


def _to_explicit_path(folder: str) -> str:
    """Prefix a bare folder name with `./` so it is not interpreted as a catalog namespace."""
    return folder if "/" in folder else f"./{folder}"


def build_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the store with TSV copies and provenance, and return per-table statistics."""
    return store.compute_store_stats(
        store_from_folder(spark, data_dir, output, tsv=True)
    )


def stored_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the store without TSV copies and return per-table statistics."""
    return store.compute_store_stats(store_from_folder(spark, data_dir, output)).drop(
        "n_tsv_rows"
    )


def stored_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the store and return the events used for labelling."""
    return store_from_folder(spark, data_dir, output).open().events()


def store_concept_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the store and look up the events matching each definition file's case concepts."""
    persisted_store = store_from_folder(spark, data_dir, output).open()
    lines = Source.from_folder(spark, data_dir)["definition_lines"]
    valid_definitions = json_lines.get_valid_definitions(
        checkpoint(json_lines.validate_lines(lines))
    )
    return find_case_events(persisted_store, valid_definitions, "file_name")


def store_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the store and return its provenance metadata (build time and sources)."""
    return store_from_folder(spark, data_dir, output).metadata.read()


def store_tsv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the six analysis tables as TSV for external tools and return the written records."""
    folder = resolve_output_folder(spark, output, "tsv")
    source_store = SourceStore(
        Source.from_folder(spark, data_dir).open(*OMOP_TABLES, "ancestry_preds")
    )
    tables = {name: source_store[name] for name in STORE_KEYS}
    map_concurrently(
        spark, lambda name: write_tsv(tables[name], f"{folder}/{name}"), tables
    )
    return store.read_tsv_records(spark, folder, tables)


def demographics_with_ancestry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every enrolled person with their ancestry, writing ancestry conflicts to `output`."""
    source_store = SourceStore.from_folder(spark, data_dir)
    path = resolve_output_folder(spark, output, "ancestry-conflicts")
    store.report_ancestry_conflicts(source_store.ancestry(), Table(spark, path))
    return source_store["demographics"]


def _convert_sheets(
    spark: SparkSession, data_dir: str, output: str | None
) -> ConvertedSheets:
    converted_sheets = ConvertedSheets(
        spark, resolve_output_folder(spark, output, "definitions")
    )
    converted_sheets.write(Source.from_folder(spark, data_dir)["definition_sheets"])
    return converted_sheets


def prepare_definitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert every valid sheet to JSON Lines and return the typed definitions."""
    definitions = _convert_sheets(spark, data_dir, output).read()
    return definitions.select("sheet_name", "definition_no", *DEFINITION_FIELDS)


def definition_json_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert every valid sheet to JSON Lines and return the raw lines."""
    converted_sheets = _convert_sheets(spark, data_dir, output)
    lines = read_folder_lines(spark, converted_sheets.jsonl_path).where(
        "line_text != ''"
    )
    return converted_sheets.names.read().join(lines, "file_name").drop("file_name")


def phenotype_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a label of 1 (case), 0 (control) or null for every phenotype and eligible person."""
    table = Table(spark, resolve_output_folder(spark, output, "labels"))
    table.replace(Study.from_folder(spark, data_dir).labels())
    return table.read()


def _write_matrix(
    spark: SparkSession, data_dir: str, output: str | None, single_file: bool
) -> str:
    study = Study.from_folder(spark, data_dir)
    path = resolve_output_folder(spark, output, "matrix")
    label_matrix = matrix.LabelMatrix(study.cohorts())
    label_matrix.write(
        matrix.collect_matrix_columns(study.panel.definitions),
        path,
        single_file=single_file,
    )
    return path


def phenotype_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the person-by-phenotype matrix as TSV and return its numbered lines."""
    return matrix.read_matrix_lines(
        spark, _write_matrix(spark, data_dir, output, single_file)
    )


def matrix_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the matrix as TSV and read its labels back in long format."""
    return matrix.read_matrix_cells(
        spark, _write_matrix(spark, data_dir, output, False)
    )


def matrix_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the matrix and return each person's row number, for aligning other files with it."""
    lines = PersonFile(
        spark, _write_matrix(spark, data_dir, output, False)
    ).numbered_lines()
    person_id = F.substring_index("line", TAB, 1).cast("bigint")
    return lines.select("row_no", person_id.alias("person_id"))


def phenotype_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write masked case and control counts per phenotype and ancestry as TSV."""
    study = Study.from_folder(spark, data_dir)
    path = resolve_output_folder(spark, output, "counts")
    phenotypes.write_counts(
        counts.build_counts_report(study.cohorts(), study.panel), path
    )
    return phenotypes.read_counts(spark, path)


def counts_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the counts report and return only the four columns stored in the file."""
    return phenotype_counts(spark, data_dir, output).select(*counts.REPORT_COLUMNS)


def counts_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the counts report and return the row number of each (phenotype, ancestry) pair."""
    return phenotype_counts(spark, data_dir, output).select(
        "row_no", "phenotype_id", "ancestry"
    )


def covariate_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export sex, age, ancestry and principal components as TSV for each person in the matrix."""
    source = Source.from_folder(spark, data_dir)
    covariates_df = checkpoint(
        covariates(SourceStore(source).people(), source["ancestry_preds"])
    )
    path = resolve_output_folder(spark, output, "covariates")
    write_tsv(covariates_df.orderBy("person_id"), path, null=NOT_AVAILABLE)
    return covariates_df


def analysable_strata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the (phenotype, ancestry) pairs with no masked counts and write one matrix per ancestry.

    Each matrix contains the people of one ancestry and only the phenotypes analysable for it.
    """
    study = Study.from_folder(spark, data_dir)
    return strata.write_strata(study, resolve_output_folder(spark, output, "strata"))


def run_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the store build, sheet conversion and labelling, and return every sheet's labels."""
    return workflow.run_study(
        Source.from_folder(spark, data_dir)["definition_sheets"],
        spark.catalog.currentCatalog(),
        _to_explicit_path(data_dir),
        find_table(spark, data_dir, "ancestry_preds"),
        resolve_output_folder(spark, output, "study"),
    ).read_labels()
