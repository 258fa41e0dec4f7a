"""Tests that store builds and refreshes read each raw event once and leave nothing cached."""

from collections import Counter
from datetime import date

import pytest
from pyspark import StorageLevel

from casemill.jobs import store
from casemill.jobs.workflow import StudyFolder
from casemill.maintenance.releases import _merge_events
from casemill.plans.checkpoints import computed_once
from casemill.sources.omop import Source
from tests.comparing import assert_matches_sql


def count_persisted_rdds(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_build_store_reads_each_raw_event_once(
    spark, awkward_dir, tmp_path, counted, monkeypatch
):
    source = Source.from_folder(spark, awkward_dir)
    n_persisted = count_persisted_rdds(spark)
    events, n_computed = counted(source["condition_occurrence"])
    instrumented_source = Source(
        spark, lambda name: events if name == "condition_occurrence" else source[name]
    )
    monkeypatch.setattr(store, "open_source", lambda *args: instrumented_source)
    ancestry_path = f"{awkward_dir}/ancestry_preds.parquet"

    built_store = store.build_store(
        spark, "", awkward_dir, ancestry_path, str(tmp_path), tsv=False
    )

    assert n_computed.value == source["condition_occurrence"].count()
    assert_matches_sql(
        built_store.open()["condition_occurrence"], "condition_extract", awkward_dir
    )
    assert count_persisted_rdds(spark) == n_persisted


@pytest.mark.parametrize("n_repeats", [0, 2])
def test_merge_reads_release_once_and_preserves_duplicates_and_nulls(
    spark, tmp_path, counted, n_repeats
):
    schema = "person_id bigint, condition_concept_id bigint, condition_start_date date"
    rows = [(1, 5, date(2020, 1, 1)), (None, 5, None), (2, 4, None)]
    study = StudyFolder(spark, str(tmp_path))
    study.store.write("condition_occurrence", spark.createDataFrame(rows, schema))
    release_df, n_computed = counted(spark.createDataFrame(rows * n_repeats, schema))

    for _ in range(2):
        _merge_events(study, "condition_occurrence", release_df, "second")

    assert n_computed.value == len(rows) * n_repeats
    stored_rows = study.store.table("condition_occurrence").read().collect()
    assert Counter(map(tuple, stored_rows)) == Counter(rows * (n_repeats + 1))


def test_computed_once_unpersists_on_failure_unless_cached_by_caller(spark):
    uncached_df = spark.range(7)
    cached_df = spark.range(8).cache()

    for df in (uncached_df, cached_df):
        with pytest.raises(RuntimeError), computed_once(df):
            raise RuntimeError

    assert uncached_df.storageLevel == StorageLevel.NONE != cached_df.storageLevel
    cached_df.unpersist()
