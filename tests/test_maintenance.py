"""Tests that merges and purges match a clean run after reruns, late data and interruptions."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casemill import Source, SourceStore, Study
from casemill.errors import IncompleteStoreError, StaleResultsError
from casemill.jobs import queries as jobs
from casemill.jobs.matrix import read_matrix_lines
from casemill.jobs.store import StoreFolder
from casemill.jobs.workflow import StudyFolder
from casemill.maintenance import queries
from casemill.maintenance.history import ConceptHistory
from casemill.maintenance.people import merge_people
from casemill.maintenance.releases import refresh_study
from casemill.maintenance.withdrawals import purge_withdrawn, store_purge_targets
from casemill.sources import files
from casemill.sources.tables import Table
from tests.building import as_set, write_folder
from tests.comparing import assert_matches_sql, assert_same_table, run_reference_sql


class SimulatedInterruption(Exception):
    """Raised to simulate an interrupted job."""


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that fails the next commit to a folder, after its files are written."""
    original_write_marker = files.write_marker

    def inject_failure(folder: str) -> None:
        def write_or_interrupt(spark, path, content):
            if folder in path:
                monkeypatch.undo()
                raise SimulatedInterruption
            original_write_marker(spark, path, content)

        monkeypatch.setattr(files, "write_marker", write_or_interrupt)

    return inject_failure


def test_merge_handles_late_updates_replays_and_interruption(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    extracts = SourceStore.from_folder(spark, awkward_dir)
    store = StoreFolder(spark, str(tmp_path))
    updates = extracts.source["person_updates"]
    store.write("demographics", extracts["demographics"])

    stop_before_commit("/demographics/")
    with pytest.raises(SimulatedInterruption):
        merge_people(store, updates.where("update_id % 2 = 0"), extracts.ancestry())
    assert_matches_sql(
        store.table("demographics").read(), "demographics_with_ancestry", awkward_dir
    )

    for remainder in (0, 1, 0):
        merge_people(
            store, updates.where(f"update_id % 2 = {remainder}"), extracts.ancestry()
        )
    assert_matches_sql(
        store.table("demographics").read(), "demographics_merge", awkward_dir
    )
    invalid_updates = updates.where("change_type IN ('Upsert', 'note')").distinct()
    assert_same_table(
        store.table("changes_set_aside").read().toArrow(), invalid_updates.toArrow()
    )


def get_withdrawn_person_ids(folder: str) -> set[int]:
    changes = run_reference_sql("deciding_changes", folder)
    return set(changes.person_id[changes.change_type == "withdraw"])


def assert_people_purged(folder: Path, people: set[int]) -> None:
    tsv_options = pyarrow.csv.ParseOptions(delimiter="\t", newlines_in_values=True)
    for part in folder.rglob("part-*"):
        if "jsonl" not in part.parts:
            is_tsv = part.suffix != ".parquet"
            table = (
                pyarrow.csv.read_csv(part, parse_options=tsv_options)
                if is_tsv
                else pq.read_table(part)
            )
            assert not people & set(table.to_pydict().get("person_id", [])), part
    assert not list(folder.rglob("state"))


def test_resumed_purge_removes_withdrawn_people_from_all_files(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    jobs.store_from_folder(spark, awkward_dir, str(tmp_path), tsv=True)
    stop_before_commit("/condition_occurrence/0/")
    with pytest.raises(SimulatedInterruption):
        queries.withdrawal_purge(spark, awkward_dir, str(tmp_path))

    report = queries.withdrawal_purge(spark, awkward_dir, str(tmp_path))

    expected = run_reference_sql("withdrawal_purge", awkward_dir).itertuples()
    assert {
        (row.table_name, row.n_after, row.n_after, 0) for row in expected
    } <= as_set(report)
    assert_people_purged(tmp_path, get_withdrawn_person_ids(awkward_dir))


def test_purge_preserves_event_order_and_invalidates_results_until_rerun(
    spark, awkward_dir, tmp_path, request
):
    labels_before = jobs.run_study(spark, awkward_dir, str(tmp_path)).collect()
    study = StudyFolder(spark, str(tmp_path))
    withdrawn_ids = get_withdrawn_person_ids(awkward_dir)
    request.getfixturevalue("as_if_large")

    updates = Source.from_folder(spark, awkward_dir)["person_updates"]
    purge_withdrawn(updates, store_purge_targets(study.store))

    parts = sorted(
        Path(study.store.table("condition_occurrence").folder()).glob("part-*")
    )
    concept_ids = [
        c for p in parts for c in pq.read_table(p)["condition_concept_id"].to_pylist()
    ]
    assert len(parts) > 1 and concept_ids == sorted(concept_ids)
    with pytest.raises(StaleResultsError):
        study.read_labels()
    labels_after = jobs.run_study(spark, awkward_dir, str(tmp_path))
    assert as_set(labels_after) == {
        row for row in labels_before if row.person_id not in withdrawn_ids
    }


def test_refresh_matches_clean_run_after_interruption_and_rerun(
    spark, awkward, awkward_dir, tmp_path, stop_before_commit
):
    def write_release(index: int) -> str:
        events = {
            t: awkward[t][index::2]
            for t in ("condition_occurrence", "procedure_occurrence")
        }
        return write_folder(tmp_path / f"release {index}", awkward | events)

    jobs.run_study(spark, write_release(0), str(tmp_path / "study"))
    study = StudyFolder(spark, str(tmp_path / "study"))
    source = Source.from_folder(spark, write_release(1))
    inputs = SourceStore(source), source["person_updates"], source["definition_sheets"]

    stop_before_commit("/procedure_occurrence/")
    with pytest.raises(SimulatedInterruption):
        refresh_study(study, "second", *inputs)
    with pytest.raises(StaleResultsError):
        study.read_labels()
    with pytest.raises(IncompleteStoreError):
        refresh_study(study, "third", *inputs)
    for _ in range(2):
        refresh_study(study, "second", *inputs)

    assert_matches_sql(study.read_labels(), "refreshed_labels", awkward_dir)
    assert_matches_sql(
        study.store.open()["condition_occurrence"], "condition_extract", awkward_dir
    )
    assert_matches_sql(
        study.store.open()["procedure_occurrence"], "procedure_extract", awkward_dir
    )


def test_label_revision_is_idempotent_and_matches_full_relabelling(
    spark, awkward_dir, tmp_path
):
    library = Table(spark, str(tmp_path / "phenotype_library"))
    assert queries.revision_label_changes(spark, awkward_dir, str(tmp_path)).count() > 0
    merged_library = library.read().drop("merge_action").toArrow()

    assert (
        queries.revision_label_changes(spark, awkward_dir, str(tmp_path)).count() == 0
    )

    assert_same_table(library.read().drop("merge_action").toArrow(), merged_library)
    expected_labels = Study(
        SourceStore.from_folder(spark, awkward_dir), library.read()
    ).labels()
    stored_labels = Table(spark, str(tmp_path / "phenotype_labels")).read()
    assert_same_table(stored_labels.toArrow(), expected_labels.toArrow())


def test_incremental_history_matches_full_load(spark, awkward_dir, tmp_path):
    events = SourceStore.from_folder(spark, awkward_dir).usable_events()
    events = events.withColumn("delivery", F.expr("int(occurrence_id % 4)"))
    history = ConceptHistory(spark, str(tmp_path))
    failing_df = events.where("assert_true(person_id > 5) IS NULL")

    for delivery in (2, 0, 3):
        history.apply(events.where(f"delivery = {delivery}"), delivery)
    history.apply(failing_df, 0)
    history_before = as_set(history.read())
    with pytest.raises(PySparkException):
        history.apply(failing_df, 1)
    assert (as_set(history.read()), history.deliveries()) == (history_before, [2, 0, 3])
    history.apply(events.where("delivery = 1"), 1)

    full_load_df = events.groupBy("domain_id", "person_id", "concept_id").agg(
        F.min("event_date").alias("min_date"),
        F.max("event_date").alias("max_date"),
        F.count_distinct("event_date").alias("n_dates"),
        F.min("delivery").alias("first_delivery"),
        F.max("delivery").alias("last_delivery"),
    )
    assert_same_table(history.read().toArrow(), full_load_df.toArrow())
