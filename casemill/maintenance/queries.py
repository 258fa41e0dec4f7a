"""Entry points for running maintenance jobs on a folder of tables.

`output` is the folder of tables to maintain. It defaults to a new folder under the cluster's
shared folder. Missing tables are first initialised from the source.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casemill.jobs import queries as jobs
from casemill.jobs.store import StoreFolder
from casemill.jobs.workflow import StudyFolder
from casemill.maintenance import library, people, withdrawals
from casemill.operators.store import SourceStore
from casemill.operators.study import Study
from casemill.plans.checkpoints import resolve_output_folder
from casemill.plans.parallel import map_concurrently, run_concurrently
from casemill.schemas import DOMAINS
from casemill.sources import files
from casemill.sources.omop import Source
from casemill.sources.tables import Table
from casemill.streaming import queries as streaming


def _create_table_if_missing(table: Table, build_df: Callable[[], DataFrame]) -> Table:
    if not table.exists():
        table.replace(build_df())
    return table


def _write_missing_extracts(
    store: StoreFolder, extracts: SourceStore, *table_names: str
) -> None:
    missing = {
        name: extracts[name] for name in table_names if not store.table(name).exists()
    }
    map_concurrently(
        store.spark, lambda name: store.write(name, missing[name]), missing
    )


def _upsert_library(source: Source, folder: str) -> DataFrame:
    table = Table(source.spark, f"{folder}/phenotype_library")
    _create_table_if_missing(table, lambda: source["phenotype_library"])
    library.upsert_library(
        table, source["definition_sheets"], f"{folder}/rejected_sheets"
    )
    return table.read()


def demographics_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge enrolments, updates and withdrawals into the demographics table and return it."""
    extracts = SourceStore.from_folder(spark, data_dir)
    store = StoreFolder(spark, resolve_output_folder(spark, output, "store"))
    _write_missing_extracts(store, extracts, "demographics")
    people.merge_people(store, extracts.source["person_updates"], extracts.ancestry())
    return store.table("demographics").read()


def withdrawal_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge withdrawn people from stored demographics, events and labels, and return a report."""
    source = Source.from_folder(spark, data_dir)
    study = Study.from_source(source)
    store = StoreFolder(spark, resolve_output_folder(spark, output, "store"))
    run_concurrently(
        spark,
        lambda: _write_missing_extracts(
            store, study.store, "demographics", *(d.events for d in DOMAINS)
        ),
        lambda: _create_table_if_missing(store.table("phenotype_labels"), study.labels),
    )
    report = withdrawals.purge_withdrawn(
        source["person_updates"], withdrawals.store_purge_targets(store)
    )
    return report.withColumnRenamed("name", "table_name")


def withdrawal_purge_outputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge withdrawn people from matrices, covariates, study outputs and streaming tables."""
    folder = resolve_output_folder(spark, output, "outputs")
    writers = (
        jobs.run_study,
        streaming.stream_store_ingest,
        streaming.stream_occurrence_summary,
        streaming.stream_phenotype_labels,
        jobs.phenotype_matrix,
        jobs.covariate_export,
    )
    paths = {writer.__name__: f"{folder}/{writer.__name__}" for writer in writers}
    if not files.exists(spark, marker_path := f"{folder}/_written.json"):
        map_concurrently(
            spark,
            lambda writer: writer(spark, data_dir, paths[writer.__name__]),
            writers,
        )
        files.write_marker(spark, marker_path, paths)

    accepted, rejected = withdrawals.ingest_purge_targets(
        spark, paths["stream_store_ingest"]
    )
    target_factories = {
        "stream_occurrence_summary": withdrawals.live_summaries,
        "stream_phenotype_labels": withdrawals.live_labels,
        "phenotype_matrix": withdrawals.person_file,
        "covariate_export": withdrawals.person_file,
    }
    targets = {
        "run_study": withdrawals.study_purge_target(
            StudyFolder(spark, paths["run_study"])
        ),
        "stream_store_ingest": accepted,
        "rejected_events": rejected,
    } | {
        name: factory(spark, paths[name]) for name, factory in target_factories.items()
    }
    updates = Source.from_folder(spark, data_dir)["person_updates"]
    return withdrawals.purge_withdrawn(updates, targets).withColumnRenamed(
        "name", "output_name"
    )


def library_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the valid sheets into the stored phenotype library and return it."""
    source = Source.from_folder(spark, data_dir)
    return _upsert_library(source, resolve_output_folder(spark, output, "library"))


def revision_label_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert sheets into the library, relabel the affected definitions and return label changes."""
    source = Source.from_folder(spark, data_dir)
    study = Study.from_source(source)
    folder = resolve_output_folder(spark, output, "revision")
    labels, merged_library = run_concurrently(
        spark,
        lambda: _create_table_if_missing(
            Table(spark, f"{folder}/phenotype_labels"), study.labels
        ),
        lambda: _upsert_library(source, folder),
    )
    return library.relabel_changed_definitions(labels, study, merged_library)
