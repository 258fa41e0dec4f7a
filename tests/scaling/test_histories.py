"""Tests that case histories are partitioned by person and date and handle duplicates and nulls."""

import re
from datetime import date

import pytest

from casemill.reports import queries
from tests.building import as_set, build_tables, write_folder
from tests.comparing import assert_matches_sql, get_physical_plan


def test_onset_age_profile_partitions_scale_with_input(assert_tasks_follow_input):
    assert_tasks_follow_input(queries.onset_age_profile)


def test_events_are_repartitioned_by_person_and_date_before_grouping(
    spark, awkward_dir, configure, monkeypatch
):
    n_tasks = spark.sparkContext.defaultParallelism + 9
    configure({"spark.casemill.taskInputBytes": "1000"})
    monkeypatch.setattr(
        "casemill.plans.parallel.scanned_bytes", lambda df: n_tasks * 1000
    )

    result_df = queries.case_cohort(spark, awkward_dir)

    shuffles = re.findall(
        r"Exchange hashpartitioning\((person_id.*)\)", get_physical_plan(result_df)
    )
    partition_specs = [re.sub(r"#\w+", "", shuffle) for shuffle in shuffles]
    assert partition_specs == [
        f"person_id, {n_tasks}",
        f"person_id, event_date, {n_tasks}",
    ]
    assert_matches_sql(result_df, "case_cohort", awkward_dir)


@pytest.mark.parametrize("is_large", [False, True])
def test_duplicates_and_nulls_do_not_add_dates_or_cases(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    tables = build_tables(
        {1: [5, 5, 6], 2: [5], 3: [5, 7]},
        anyone={"case_cond": [5, 6], "case_excl_cond": [7]},
        older={"case_cond": [5], "case_min_age": 60.0},
    )
    tables["cb_search_person"][1]["dob"] = None
    event = tables["condition_occurrence"][0]
    future_date = date(2035, 1, 1)
    tables["condition_occurrence"] += [
        event | {"condition_start_date": future_date},
        event | {"condition_start_date": None},
        event | {"person_id": None},
    ]

    cases = queries.case_cohort(spark, write_folder(tmp_path, tables))

    columns = "phenotype_id", "person_id", "first_date", "n_dates"
    assert as_set(cases, *columns) == {("anyone", 1, date(2020, 1, 1), 2)}
