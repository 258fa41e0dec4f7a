"""Test that streams match batch results regardless of order, batching, duplicates and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from casemill.sources.tables import UpsertTable
from casemill.streaming import queries
from casemill.streaming.ingest import EventIngest
from tests.comparing import assert_matches_sql, run_reference_sql

EVENT_TABLES = ("condition_occurrence", "procedure_occurrence")
STREAM_INPUT_TABLES = {
    "stream_store_ingest": EVENT_TABLES,
    "stream_feed_monitor": EVENT_TABLES,
    "stream_occurrence_summary": EVENT_TABLES,
    "stream_phenotype_labels": EVENT_TABLES,
    "stream_enrolment_counts": ("person_updates",),
}


def interrupt_before_batch_commit(monkeypatch):
    """Fail the stream after a batch's output is written but before its progress is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("made-up stop")

        return original_foreach_batch(writer, write_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch)


def test_failure_between_totals_and_labels_does_not_double_count(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_upsert(table, updates_df, batch_id):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(UpsertTable, "upsert", fail_upsert)
        queries.stream_enrolment_counts(spark, awkward_dir, str(tmp_path))

    resumed_df = queries.stream_enrolment_counts(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df, "stream_enrolment_counts", awkward_dir)


def test_batch_reads_only_its_own_month_partitions(spark, tmp_path):
    def make_events(*ids_and_months):
        df = spark.createDataFrame(
            ids_and_months, "occurrence_id long, received_month int"
        )
        constants = (
            "'Condition' domain_id, 1L person_id, 1L concept_id, true is_standard"
        )
        return df.selectExpr("*", "date(NULL) AS event_date", *constants.split(", "))

    ingest = EventIngest(spark, str(tmp_path))
    ingest.write_batch(make_events((1, 202001), (2, 202002)), 0)
    (january_file,) = (tmp_path / "accepted" / "received_month=202001").rglob("part-*")
    original_bytes = january_file.read_bytes()

    january_file.write_bytes(b"made-up damage, which would fail any read")
    ingest.write_batch(make_events((2, 202002), (3, 202002)), 1)

    january_file.write_bytes(original_bytes)
    assert sorted(row.occurrence_id for row in ingest.accepted.read().collect()) == [
        1,
        2,
        3,
    ]


def test_every_event_is_either_accepted_or_rejected(spark, awkward_dir, tmp_path):
    accepted_df = queries.stream_store_ingest(
        spark, awkward_dir, str(tmp_path), maxFilesPerTrigger=1
    )

    stored_df = accepted_df.union(EventIngest(spark, str(tmp_path)).rejected.read())
    raw_events = run_reference_sql("raw_events", awkward_dir)
    assert sorted(
        map(tuple, stored_df.select("domain_id", "occurrence_id").collect())
    ) == sorted(set(zip(raw_events.domain_id, raw_events.occurrence_id)))
