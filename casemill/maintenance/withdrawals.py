"""Purge withdrawn participants' records from all stored tables and outputs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.errors import SourceError
from casemill.jobs.store import StoreFolder
from casemill.jobs.workflow import StudyFolder
from casemill.maintenance.people import WITHDRAW, deciding_changes
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import map_concurrently
from casemill.sources import files
from casemill.sources.blocklist import Blocklist, without_people
from casemill.sources.person_files import PersonFile
from casemill.sources.tables import Filter
from casemill.streaming.ingest import EventIngest
from casemill.streaming.labels import open_labels_table
from casemill.streaming.summaries import open_summaries_table

PERSON_LEVEL_TABLES = (
    "demographics",
    "condition_occurrence",
    "procedure_occurrence",
    "phenotype_labels",
    "ancestry_conflicts",
    "changes_set_aside",
)


@dataclass(frozen=True)
class PurgeTarget:
    """A stored dataset containing person-level records.

    `records` returns one row with a `person_id` per record, and `retain` rewrites the dataset
    through a filter. Any job that continues writing to it must respect the `blocklist`.
    """

    records: Callable[[], DataFrame]
    retain: Callable[[Filter], None]
    blocklist: Blocklist | None = None


def person_file(spark: SparkSession, path: str) -> PurgeTarget:
    """Return a purge target for a matrix or covariate file, preserving header, columns and order."""
    file = PersonFile(spark, path, quoted=True)
    return PurgeTarget(file.read, file.retain)


def store_purge_targets(store: StoreFolder) -> dict[str, PurgeTarget]:
    """Return purge targets for a store's person-level tables.

    Purging preserves their sort order and updates their TSV exports.
    """
    existing_tables = [
        name for name in PERSON_LEVEL_TABLES if store.table(name).exists()
    ]
    if not existing_tables:
        raise SourceError(f"There is no store at {store.path}")
    return {
        name: PurgeTarget(store.table(name).read, partial(store.retain, name))
        for name in existing_tables
    }


def study_purge_target(study: StudyFolder) -> PurgeTarget:
    """Return a purge target for a study's matrices.

    Purging filters the study's store, then rebuilds its matrices and counts.
    """

    def read_records() -> DataFrame:
        names = files.list_names(study.spark, study.results_path)
        matrices = [
            PersonFile(study.spark, study.outputs(name).matrix) for name in names
        ]
        matrix_dfs = [
            file.read() for file in matrices if files.list_names(study.spark, file.path)
        ]
        empty_df = study.spark.sql("SELECT 0L AS person_id, '' AS line LIMIT 0")
        return reduce(DataFrame.union, matrix_dfs, empty_df)

    def retain(row_filter: Filter) -> None:
        study.unlist_results()
        targets = store_purge_targets(study.store).values()
        map_concurrently(study.spark, lambda target: target.retain(row_filter), targets)
        study.ensure_results()

    return PurgeTarget(read_records, retain, study.blocklist)


def ingest_purge_targets(
    spark: SparkSession, folder: str
) -> tuple[PurgeTarget, PurgeTarget]:
    """Return purge targets for an ingest stream's accepted and rejected events."""
    ingest = EventIngest(spark, folder)
    logs = ingest.accepted, ingest.rejected
    return tuple(PurgeTarget(log.read, log.retain, ingest.blocklist) for log in logs)


def live_summaries(spark: SparkSession, folder: str) -> PurgeTarget:
    """Return a purge target for a case summary stream's output table."""
    table = open_summaries_table(spark, folder)
    return PurgeTarget(table.read, table.retain, Blocklist(spark, folder))


def live_labels(spark: SparkSession, folder: str) -> PurgeTarget:
    """Return a purge target for a label stream's output table.

    No blocklist is needed, as the stream only updates people already in the table.
    """
    table = open_labels_table(spark, folder)
    row_per_label_sql = (
        "explode(array_repeat(person_id, bit_count(eligible))) AS person_id"
    )
    return PurgeTarget(lambda: table.read().selectExpr(row_per_label_sql), table.retain)


def _union_target_records(
    spark: SparkSession, targets: Mapping[str, PurgeTarget]
) -> DataFrame:
    def read_person_ids(name: str) -> DataFrame:
        return targets[name].records().select(F.lit(name).alias("name"), "person_id")

    empty_df = spark.sql("SELECT '' AS name, 0L AS person_id LIMIT 0")
    return reduce(
        DataFrame.union, map_concurrently(spark, read_person_ids, targets), empty_df
    )


def _count_records_per_person(
    spark: SparkSession, targets: Mapping[str, PurgeTarget]
) -> DataFrame:
    return _union_target_records(spark, targets).groupBy("name", "person_id").count()


def purge_withdrawn(
    updates: DataFrame, targets: Mapping[str, PurgeTarget]
) -> DataFrame:
    """Purge people whose latest change is a withdrawal from the named `targets`.

    Their records are deleted from all files, including older versions, and excluded from later
    runs. Stop the streams first. An interrupted purge causes no data loss and can be completed by
    rerunning it. Returns the record counts before and after, and the number of people removed,
    for each target `name`.
    """
    spark = updates.sparkSession
    changes = deciding_changes(updates).withColumn(
        "is_out", F.col("change_type") == WITHDRAW
    )
    changes = checkpoint(
        changes.select("person_id", "changed_at", "update_id", "is_out")
    )
    withdrawn = changes.where("is_out").select("person_id", "is_out")
    counts_before = checkpoint(
        _count_records_per_person(spark, targets)
        .join(withdrawn, "person_id", "left")
        .groupBy("name")
        .agg(
            F.sum("count").alias("n_before"),
            F.count("is_out").alias("n_people_removed"),
        )
    )
    blocklists = {target.blocklist for target in targets.values() if target.blocklist}
    map_concurrently(spark, lambda blocklist: blocklist.update(changes), blocklists)
    exclude_withdrawn = partial(without_people, people=withdrawn)
    map_concurrently(
        spark, lambda target: target.retain(exclude_withdrawn), targets.values()
    )

    counts_after = (
        _union_target_records(spark, targets)
        .groupBy("name")
        .agg(F.count("*").alias("n_after"))
    )
    return (
        files.text_table(spark, name=list(targets))
        .join(counts_before, "name", "left")
        .join(counts_after, "name", "left")
        .select("name", "n_before", "n_after", "n_people_removed")
        .fillna(0)
    )
