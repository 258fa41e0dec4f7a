import re

from casemill.operators import queries
from tests.comparing import assert_matches_sql, get_physical_plan


def test_occurrence_summary_partitions_scale_with_input(assert_tasks_follow_input):
    assert_tasks_follow_input(queries.occurrence_summary)


def test_occurrence_with_dob_partitions_scale_with_input(assert_tasks_follow_input):
    assert_tasks_follow_input(queries.occurrence_with_dob)


def test_occurrence_with_dob_uses_shuffled_hash_join(spark, awkward_dir, as_if_large):
    result_df = queries.occurrence_with_dob(spark, awkward_dir)

    assert re.findall(r"(\w+Join) \[person_id#", get_physical_plan(result_df)) == [
        "ShuffledHashJoin"
    ]
    assert_matches_sql(result_df, "occurrence_with_dob", awkward_dir)


def test_partitions_scale_with_person_table_size(
    spark, awkward_dir, configure, monkeypatch
):
    n_tasks = spark.sparkContext.defaultParallelism + 9
    configure({"spark.casemill.taskInputBytes": "1000"})
    monkeypatch.setattr(
        "casemill.plans.parallel.scanned_bytes",
        lambda df: n_tasks * 1000 if "dob" in df.columns else 1000,
    )

    result_df = queries.occurrence_with_dob(spark, awkward_dir)

    partition_counts = re.findall(
        r"hashpartitioning\(person_id#\w+, (\d+)\)", get_physical_plan(result_df)
    )
    assert partition_counts == [str(n_tasks)] * 2
    assert_matches_sql(result_df, "occurrence_with_dob", awkward_dir)
