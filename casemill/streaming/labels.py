"""Incrementally update labels and counts from streams of events or participant changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casemill.jobs.phenotypes import read_counts, write_counts
from casemill.maintenance.people import deciding_changes, build_demographics_upserts
from casemill.operators.cohorts import with_cohorts
from casemill.operators.counts import (
    build_masked_report,
    update_status_counts,
    status_counts,
)
from casemill.operators.events import first_events
from casemill.operators.evidence import (
    EvidenceSpec,
    combine_evidence,
    aggregate_evidence,
    empty_evidence,
)
from casemill.operators.store import Store
from casemill.operators.study import BLOCK_KEY, LABEL_SETS, Study
from casemill.plans.broadcasts import materialize_with_size
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import run_concurrently
from casemill.plans.pruning import build_range_predicate
from casemill.sources.tables import Table, UpsertTable
from casemill.streaming.running import start_stream


def _pinned_study(store: Store, definitions: DataFrame, folder: str) -> Study:
    """Build the study from the definitions saved on the first run, keeping slots stable."""
    snapshot = Table(definitions.sparkSession, f"{folder}/definitions")
    study = Study(
        store, snapshot.read() if snapshot.exists() else definitions
    ).prepare()
    if not snapshot.exists():
        snapshot.replace(study.panel.definitions)
    return study


def open_labels_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the table of label sets that a stream maintains in `folder`."""
    return UpsertTable(spark, f"{folder}/labels", BLOCK_KEY)


class LiveLabels:
    """Maintains labels incrementally for a `store` with streaming event sources.

    Evidence is stored with the labels and merged with each micro-batch by set union, so duplicate
    and out-of-order events do not affect the result and past events are never reread. Only rows
    whose evidence changed are upserted. People and definitions are fixed on the first run.
    """

    def __init__(self, store: Store, definitions: DataFrame, folder: str):
        self._folder = folder
        self._study = _pinned_study(store, definitions, folder)
        self._table = open_labels_table(self._study.spark, folder)

    def _labelled(self, evidence: DataFrame) -> DataFrame:
        cohorts = with_cohorts(self._study.with_requirements(evidence))
        return cohorts.select(*BLOCK_KEY, "evidence", *LABEL_SETS)

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Upsert labels for people with new evidence in `events`."""
        if batch_id <= self._table.last_batch():
            return
        batch_evidence = aggregate_evidence(
            self._study.matches(events), arrived=EvidenceSpec()
        )
        merged = self._table.beside_stored(batch_evidence)
        merged = merged.withColumn(
            "evidence", combine_evidence("stored.evidence", "arrived")
        )
        self._table.upsert(
            self._labelled(merged.where("evidence != stored.evidence")), batch_id
        )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Initialize all labels from empty evidence, then start or resume the stream."""
        self._table.create(
            self._labelled(self._study.grid().withColumn("evidence", empty_evidence()))
        )
        return start_stream(
            self._study.events, self._folder, self.write_batch, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the stored labels as `phenotype_id`, `person_id` and `status`."""
        return self._study.labels(self._table.read())


class LiveCounts:
    """Maintains the masked counts report from a stream of participant changes.

    Events and definitions are fixed on the first run, which saves each person's first events.
    Spark's state store holds the change in effect for each person. Each micro-batch relabels only
    the affected people and applies the delta between old and new labels to the stored totals. The
    report alternates between two folders, so `report.folder()` always holds a complete version.
    """

    def __init__(
        self, store: Store, definitions: DataFrame, ancestry: DataFrame, folder: str
    ):
        self._folder = folder
        self._ancestry = ancestry
        self._study = _pinned_study(store, definitions, folder)
        self._history = Table(self._study.spark, f"{folder}/first_events")
        self._latest = Table(self._study.spark, f"{folder}/latest_changes")
        self._labels = open_labels_table(self._study.spark, folder)
        self._totals = Table(self._study.spark, f"{folder}/unmasked_totals")
        self.report = Table(self._study.spark, f"{folder}/counts")

    def _publish(self) -> None:
        report = build_masked_report(self._totals.read(), self._study.panel)
        self.report.replace(report, write=write_counts)

    def _history_of(self, people: DataFrame) -> DataFrame:
        """Read stored events for `people`. They are sorted by person, so small reads skip pages."""
        lookup = materialize_with_size(people)
        history = self._history.read()
        if lookup.is_small:
            person_ids = lookup.rows.toArrow()["person_id"].drop_null().to_numpy()
            history = history.where(build_range_predicate("person_id", person_ids))
        return history.join(lookup.hinted, "person_id", "left_semi")

    def _relabelled(self, changes: DataFrame) -> DataFrame:
        changed_ids = changes.select("person_id")
        people = build_demographics_upserts(changes, self._ancestry)
        study = self._study.restricted_to(people, self._history_of(changed_ids))
        labels = study.cohorts().select(*BLOCK_KEY, "ancestry", *LABEL_SETS)
        # Withdrawn or newly ineligible people get empty label sets to overwrite their old ones.
        return (
            study.panel.per_block(changed_ids).join(labels, BLOCK_KEY, "left").fillna(0)
        )

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Relabel people from their effective `changes` and republish the report."""
        # Write and reread the batch so it is computed once and its joins can use AQE.
        self._latest.replace(changes)
        if batch_id > self._labels.last_batch():
            rows = checkpoint(
                self._labels.beside_stored(self._relabelled(self._latest.read()))
            )
            before = rows.where("stored IS NOT NULL").select("stored.*")
            after = rows.drop("stored")
            # Write the totals first: the delta cannot be recomputed after the labels are upserted.
            if batch_id > self._totals.note()["batch"]:
                totals = update_status_counts(
                    self._totals.read(), before, after, "ancestry"
                )
                self._totals.replace(totals, batch=batch_id)
            self._labels.upsert(after, batch_id)
        self._publish()

    def start(
        self, updates: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Label the initially enrolled people, then start or resume the `updates` stream."""
        study = self._study
        if not self._labels.exists():
            history = first_events(study.events_in_use()).sortWithinPartitions(
                "person_id"
            )
            labels, _ = run_concurrently(
                study.spark,
                lambda: study.kept_labels("ancestry"),
                lambda: self._history.replace(history),
            )
            self._labels.create(labels)
        if not self._totals.exists():
            totals = status_counts(self._labels.read(), "ancestry")
            self._totals.replace(totals, batch=self._labels.last_batch())
        if not self.report.exists():
            self._publish()
        return start_stream(
            deciding_changes(updates), self._folder, self.write_batch, trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the published counts report."""
        return read_counts(self._study.spark, self.report.folder()).drop("row_no")
