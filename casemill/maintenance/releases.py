"""Incrementally refresh a completed study with a new data release."""

import json
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.definitions.sheets import validate_header
from casemill.errors import IncompleteStoreError
from casemill.jobs.matrix import read_matrix_ids, explode_matrix_cells
from casemill.jobs.store import UNFINISHED_RELEASE
from casemill.jobs.workflow import StudyFolder
from casemill.maintenance.people import merge_people
from casemill.operators.store import SourceStore
from casemill.plans.checkpoints import checkpoint_as_table, computed_once
from casemill.plans.parallel import map_concurrently, run_concurrently
from casemill.schemas import DOMAINS
from casemill.sources.delimited import TAB
from casemill.sources.person_files import PersonFile


def _merge_events(
    study: StudyFolder, table: str, events: DataFrame, release: str
) -> None:
    """Append a release's events idempotently, committing rows and release names atomically."""
    target_table = study.store.table(table)
    applied_releases = target_table.note().get("releases", [])
    if release not in applied_releases:
        # The sort scans its input twice, so materialise the raw events to avoid rereading them.
        with computed_once(study.blocklist.admitted(events)) as new_events:
            study.store.write(
                table,
                target_table.read().unionByName(new_events),
                releases=[*applied_releases, release],
            )
    elif study.store.has_tsv(table):
        study.store.export_tsv(table)


def refresh_study(
    study: StudyFolder,
    release: str,
    delivery: SourceStore,
    updates: DataFrame,
    cells: DataFrame,
) -> None:
    """Merge a release into the study's store and recompute labels for the sheets in `cells`.

    `delivery` contains only the new events, plus the vocabulary and the ancestry file. `updates`
    contains the participant changes. Earlier raw events are not read. `release` is the idempotency
    key, so repeating the call resumes an interrupted refresh. Neither the store nor the results
    can be opened until the refresh completes.
    """
    store = study.store
    provenance = study.store.provenance()
    if not provenance or provenance.pop(UNFINISHED_RELEASE, release) != release:
        raise IncompleteStoreError(
            f"The store at {store.path} has an unfinished build or release"
        )
    validate_header(cells)
    events = {domain.events: delivery[domain.events] for domain in DOMAINS}
    ancestry = delivery.ancestry()

    study.unlist_results()
    store.record_provenance(provenance | {UNFINISHED_RELEASE: release})
    run_concurrently(
        study.spark,
        *(
            partial(_merge_events, study, table, df, release)
            for table, df in events.items()
        ),
        lambda: merge_people(store, study.blocklist.admitted(updates), ancestry),
        lambda: study.ensure_definitions(cells),
    )
    store.record_provenance(provenance | {"latest_release": release})
    study.ensure_results()


class MatrixSnapshot:
    """A snapshot of the matrices at `matrix_paths` (a folder per sheet), for diffing a refresh."""

    def __init__(self, spark: SparkSession, matrix_paths: Mapping[str, str]):
        def snapshot_matrix(path: str) -> tuple[list[str], DataFrame]:
            return read_matrix_ids(spark, path), checkpoint_as_table(
                PersonFile(spark, path).read()
            )

        self._spark = spark
        self._kept = dict(
            zip(
                matrix_paths,
                map_concurrently(spark, snapshot_matrix, matrix_paths.values()),
                strict=True,
            )
        )

    def _compared(self, sheet: str, path: str) -> DataFrame:
        ids = read_matrix_ids(self._spark, path)
        lines = PersonFile(self._spark, path).read()
        old_ids, old_lines = self._kept.get(sheet, ([], lines.limit(0)))
        # Force a sort-merge join: labels compress so well that Spark would broadcast a large matrix.
        old_lines = old_lines.withColumnRenamed("line", "old").hint("merge")
        joined = lines.join(old_lines, "person_id", "left").withColumn(
            "old", F.split("old", TAB)
        )

        old_index_by_id = {
            phenotype_id: index for index, phenotype_id in enumerate(old_ids, start=1)
        }
        old_indices = F.from_json(
            F.lit(
                json.dumps([old_index_by_id.get(phenotype_id) for phenotype_id in ids])
            ),
            "array<int>",
        )
        old_value = F.get("old", F.element_at(old_indices, F.col("at")))
        change_type = F.when(old_value.isNull(), "added").when(
            old_value == F.col("cell"), "same"
        )
        cells = explode_matrix_cells(
            joined, ids, change_type.otherwise("changed").alias("cell_change")
        )
        return cells.select(F.lit(sheet).alias("sheet_name"), "*")

    def compared_with(self, matrix_paths: Mapping[str, str]) -> DataFrame:
        """Return every cell of the newer matrices with its `cell_change`: added, changed or same.

        Lines are joined before being exploded, so the shuffle has one row per sheet and person.
        """
        columns_sql = (
            "'' sheet_name, '' phenotype_id, 0L person_id, 0 status, '' cell_change"
        )
        empty_df = self._spark.sql(f"SELECT {columns_sql} LIMIT 0")
        sheet_diffs = map_concurrently(
            self._spark, lambda item: self._compared(*item), matrix_paths.items()
        )
        return reduce(DataFrame.union, sheet_diffs, empty_df)
