import re

import pytest

from tests.comparing import assert_matches_sql, get_physical_plan


@pytest.fixture
def counted(spark):
    """Wrap a DataFrame with an accumulator that counts each row every time it is computed."""

    def with_row_counter(df):
        n_computed = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                n_computed.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), n_computed

    return with_row_counter


@pytest.fixture
def assert_tasks_follow_input(spark, awkward_dir, configure, monkeypatch):
    """Assert that the person_id partition count scales with input size and results stay correct."""
    n_tasks = spark.sparkContext.defaultParallelism + 9
    configure({"spark.casemill.taskInputBytes": "1000"})
    monkeypatch.setattr(
        "casemill.plans.parallel.scanned_bytes", lambda df: n_tasks * 1000
    )

    def check(query, is_exact: bool = True) -> None:
        result_df = query(spark, awkward_dir)
        assert re.search(
            rf"hashpartitioning\(person_id#\w+, {n_tasks}\)",
            get_physical_plan(result_df),
        )
        if is_exact:
            assert_matches_sql(result_df, query.__name__, awkward_dir)

    return check


@pytest.fixture
def assert_reduction_follows_input(spark, awkward_dir, configure, monkeypatch):
    """Assert that the partition count of the person/concept aggregation scales with input size."""
    n_tasks = spark.sparkContext.defaultParallelism + 9
    configure({"spark.casemill.taskInputBytes": "1000"})
    monkeypatch.setattr(
        "casemill.plans.parallel.scanned_bytes", lambda df: n_tasks * 1000
    )

    def check(query) -> None:
        result_df = query(spark, awkward_dir)
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\)", get_physical_plan(result_df)
        )
        partition_counts = [
            int(n)
            for keys, n in shuffles
            if "person_id" in keys and "concept_id" in keys
        ]
        assert partition_counts == [n_tasks]
        assert_matches_sql(result_df, query.__name__, awkward_dir)

    return check
