"""Tests that purges and the streaming tables they clean avoid redundant scans."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casemill.jobs.store import StoreFolder
from casemill.maintenance.withdrawals import (
    PurgeTarget,
    purge_withdrawn,
    store_purge_targets,
)
from casemill.plans.broadcasts import materialize_with_size
from casemill.streaming.summaries import CaseSummaries, open_summaries_table
from tests.building import as_set, frame
from tests.comparing import get_physical_plan


def make_withdrawal_updates(spark, person_id: int):
    change = {
        "update_id": 1,
        "change_type": "withdraw",
        "changed_at": datetime(2024, 1, 1),
    }
    return frame(spark, "person_updates", [change | {"person_id": person_id}] * 2)


@pytest.mark.parametrize("condition", ["true", "person_id = 1", "false"])
def test_stored_events_are_filtered_in_one_pass_and_stay_sorted(
    spark, tmp_path, configure, counted, condition
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events = spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS person_id",
        "if(id < 200, id % 20, 7) AS condition_concept_id",
    )
    store = StoreFolder(spark, str(tmp_path))
    events = events.where(condition)
    store.write("condition_occurrence", events, releases=["first"])
    table = store.table("condition_occurrence")
    row_counters = []

    def drop_withdrawn(df):
        df, n_computed = counted(df)
        row_counters.append(n_computed)
        return df.where("NOT person_id <=> 1")

    for _ in range(2):
        store_purge_targets(store)["condition_occurrence"].retain(drop_withdrawn)

    expected_rows = events.where("NOT person_id <=> 1").collect()
    assert [n_computed.value for n_computed in row_counters] == [
        events.count(),
        len(expected_rows),
    ]
    assert Counter(table.read().collect()) == Counter(expected_rows)
    part_files = sorted(Path(table.folder()).glob("part-*"))
    concept_ids = [
        c
        for p in part_files
        for c in pq.read_table(p)["condition_concept_id"].to_pylist()
    ]
    assert concept_ids == sorted(concept_ids) and (
        len(part_files) > 1 or not expected_rows
    )
    assert table.note() == {"releases": ["first"]}


def test_remaining_rows_are_counted_without_shuffling_by_person(spark):
    versions = [
        spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "person_id bigint")
    ]
    targets = {
        "some": PurgeTarget(
            lambda: versions[-1],
            lambda filter_fn: versions.append(filter_fn(versions[-1])),
        ),
        "none": PurgeTarget(lambda: versions[0].limit(0), lambda filter_fn: None),
    }

    report = purge_withdrawn(make_withdrawal_updates(spark, 1), targets)

    shuffles = [
        line
        for line in get_physical_plan(report).splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any("person_id" in line for line in shuffles)
    assert as_set(report) == {("some", 5, 3, 1), ("none", 0, 0, 0)}


def test_first_summary_batch_is_read_in_one_scan(spark, tmp_path):
    def make_events(*days: int):
        return spark.createDataFrame(
            [
                (1, "Condition", 5, date(2020, 1, day), datetime(2021, 1, day))
                for day in days
            ],
            "person_id long, domain_id string, concept_id long, event_date date, "
            "received_at timestamp_ntz",
        )

    concept_sets = spark.sql(
        "SELECT 'a' AS phenotype_id, 'Condition' AS domain_id, 5L AS concept_id"
    )
    summaries = CaseSummaries(materialize_with_size(concept_sets), str(tmp_path))
    table = open_summaries_table(spark, str(tmp_path))
    table.create(summaries._summarised(make_events()))

    for _ in range(2):
        summaries.write_batch(make_events(2, 2, 3), 0)

    assert get_physical_plan(table.read()).count("FileScan") == 1
    summaries.write_batch(make_events(1, 3), 1)
    date_range = date(2020, 1, 1), date(2020, 1, 3)
    assert as_set(summaries.read()) == {("a", 1, *date_range, 3, date(2021, 1, 1))}
