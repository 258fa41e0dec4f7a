"""Test sketch estimates against exact, brute-force counts."""

import random
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from casemill.sketches import cooccurrence, queries
from tests.building import write_folder
from tests.comparing import run_reference_sql


@pytest.fixture(params=["awkward_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close(estimates: pd.Series, exact: pd.Series) -> None:
    assert sorted(estimates.index) == sorted(exact.index)
    error = (estimates - exact).abs()[exact.index]
    assert (error <= np.maximum(0.05 * exact, 1)).all()
    assert ((estimates[exact.index] == 0) == (exact == 0)).all()


def test_concept_reach(spark, folder):
    estimates = queries.approx_concept_reach(spark, folder).toPandas()

    rollup_events = run_reference_sql("eligible_events", folder).merge(
        run_reference_sql("rollup_pairs", folder)
    )
    exact = rollup_events.groupby(
        ["ancestor_id", "ancestry", "domain_id"]
    ).person_id.nunique()
    key_cols = ["concept_id", "ancestry", "domain_id"]
    assert_close(estimates.set_index(key_cols).est_people, exact.rename_axis(key_cols))


def test_feasibility_uses_stored_sketches(
    spark, awkward, awkward_dir, tmp_path, as_if_large
):
    sketch_dir = str(tmp_path / "sketches")
    queries.approx_cohort_feasibility(spark, awkward_dir, sketch_dir)
    non_event_tables = {
        table: rows for table, rows in awkward.items() if "occurrence" not in table
    }

    result = queries.approx_cohort_feasibility(
        spark, write_folder(tmp_path, non_event_tables), sketch_dir
    )

    estimates = result.toPandas().set_index(["phenotype_id", "role"]).sort_index()
    concept_sets = run_reference_sql("concept_sets", awkward_dir)
    matched = concept_sets.merge(
        run_reference_sql("eligible_events", awkward_dir), "left"
    )
    assert_close(
        estimates.est_people,
        matched.groupby(["phenotype_id", "role"]).person_id.nunique(),
    )
    assert (
        estimates.n_concepts.to_dict()
        == concept_sets.groupby(["phenotype_id", "role"]).size().to_dict()
    )


def test_onset_quantiles(spark, folder):
    estimates = queries.approx_onset_quantiles(spark, folder).collect()

    events = run_reference_sql("eligible_events", folder).merge(
        run_reference_sql("rollup_pairs", folder)
    )
    events = events[events.domain_id == "Condition"]
    age_days = (pd.to_datetime(events.event_date) - pd.to_datetime(events.dob)).dt.days
    onsets = (age_days / 365.25).groupby([events.ancestor_id, events.person_id]).min()
    ages = {
        concept: np.sort(group)
        for concept, group in onsets[onsets >= 0].groupby(level=0)
    }
    assert {row.concept_id: row.n_people for row in estimates} == {
        c: len(a) for c, a in ages.items()
    }
    for concept, n_people, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, age in zip((0.05, 0.5, 0.95), quantiles):
            ranks = np.flatnonzero(np.abs(ages[concept] - age) < 1e-9) + 1
            assert np.abs(ranks - probability * n_people).min() <= 0.002 * n_people + 1


def get_qualifying_pairs(
    events: pd.DataFrame,
) -> dict[tuple[int, int], tuple[int, float]]:
    people_by_concept = {
        c: set(group)
        for c, group in events.groupby("concept_id").person_id
        if group.nunique() >= 5
    }
    pair_stats = {}
    for concept_a, concept_b in combinations(sorted(people_by_concept), 2):
        n_shared = len(people_by_concept[concept_a] & people_by_concept[concept_b])
        n_union = (
            len(people_by_concept[concept_a])
            + len(people_by_concept[concept_b])
            - n_shared
        )
        if 4 * n_shared >= n_union:
            pair_stats[concept_a, concept_b] = n_shared, n_shared / n_union
    return pair_stats


def assert_pair_recall(spark, folder: str) -> None:
    rows = queries.approx_cooccurring_concepts(spark, folder).collect()

    actual = {
        (row.concept_a, row.concept_b): (row.n_shared, row.jaccard) for row in rows
    }
    exact = get_qualifying_pairs(run_reference_sql("dated_events", folder))
    assert actual.items() <= exact.items()
    assert len(rows) == len(actual) >= 0.98 * len(exact) > 0


def test_cooccurring_concepts(spark, data_dir):
    assert_pair_recall(spark, data_dir)


def test_cooccurrence_near_threshold_when_one_person_has_every_concept(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "_TILE_SIZE", 4)
    rng = random.Random(5)
    people_by_concept = {
        c: [-1, *rng.sample(range(c % 10 * 30, c % 10 * 30 + 25), rng.randint(3, 12))]
        for c in range(200)
    }
    tables = {
        "concept": [
            {"concept_id": c, "domain_id": "Condition", "standard_concept": "S"}
            for c in people_by_concept
        ],
        "condition_occurrence": [
            {
                "person_id": person,
                "condition_concept_id": concept,
                "condition_start_date": start_date,
            }
            for concept, group in people_by_concept.items()
            for person in [*group, None]
            for start_date in (date(2020, 1, 1), date(2021, 1, 1), None)
        ],
    }

    assert_pair_recall(spark, write_folder(tmp_path, tables))
