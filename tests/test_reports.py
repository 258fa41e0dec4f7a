"""Test the invariants of reports that cannot be expressed in SQL."""

from collections import Counter
from collections.abc import Iterator
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from casemill import Study
from casemill.reports import queries
from casemill.reports.sampling import match_controls
from casemill.reports.stratified import HIDDEN
from tests.building import as_set, build_tables, write_folder
from tests.comparing import assert_matches_sql, get_physical_plan, run_reference_sql


@pytest.fixture(scope="module")
def matches(spark, awkward_dir):
    return queries.matched_controls(spark, awkward_dir).collect()


def test_controls_are_assigned_round_robin_within_strata(awkward_dir, matches):
    labels = run_reference_sql("statuses", awkward_dir).merge(
        run_reference_sql("base_universe", awkward_dir)
    )
    labels = labels.dropna(subset=["status", "dob"])
    labels["period"] = [dob.year // 5 for dob in labels.dob]
    expected, stratum_by_control = {}, {}
    for stratum, people in labels.groupby(
        ["phenotype_id", "ancestry", "sex_at_birth", "period"]
    ):
        cases, controls = (
            sorted(people.person_id[people.status == status]) for status in (1, 0)
        )
        slots = [
            (stratum[0], case, round_no) for round_no in range(1, 5) for case in cases
        ]
        expected |= dict.fromkeys(slots[: len(controls)], stratum)
        stratum_by_control |= {(stratum[0], control): stratum for control in controls}

    actual = {
        row[:3]: stratum_by_control[row.phenotype_id, row.control_id] for row in matches
    }
    assert actual == expected
    assigned_controls = {(row.phenotype_id, row.control_id) for row in matches}
    assert len(assigned_controls) == len(matches) == len(expected)


def test_matching_does_not_depend_on_row_order(
    spark, awkward, matches, tmp_path, as_if_large
):
    reversed_dir = write_folder(
        tmp_path, {table: rows[::-1] for table, rows in awkward.items()}
    )

    assert as_set(match_controls(Study.from_folder(spark, reversed_dir))) == set(
        map(tuple, matches)
    )


@pytest.mark.parametrize(
    "name",
    ["phenotype_overlap", "phenotype_clusters", "chart_review_sample", "case_evidence"],
)
def test_partial_results_merge_correctly_across_tasks(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(getattr(queries, name)(spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "case_cohort",
        "case_evidence",
        "control_cohort",
        "case_control_balance",
        "site_case_rates",
    ],
)
def test_cohort_report_scans_each_event_table_once(
    spark, awkward_dir, monkeypatch, name
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)

    plans.append(get_physical_plan(getattr(queries, name)(spark, awkward_dir)))

    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    for column in ("condition_concept_id", "procedure_concept_id"):
        assert sum(column in scan for scan in scans) == 1


# Synthetic population sizes and per-phenotype case counts by ancestry and sex. Cases are always the
# first people in a stratum, so a cohort with fewer cases in every stratum is nested in the larger.
STRATA = [
    (ancestry, sex)
    for ancestry in ("big", "mid", "low", "few")
    for sex in ("Female", "Male")
]
STRATUM_SIZES = [400, 400, 300, 300, 200, 200, 45, 45]
CASE_COUNTS = {
    "roomy": [200, 200, 150, 150, 100, 100, 22, 23],
    "one small cell": [210, 100, 60, 60, 30, 4, 0, 0],
    "nearly roomy": [170, 170, 145, 140, 70, 70, 22, 21],
    "same as nearly roomy": [170, 170, 145, 140, 70, 70, 22, 21],
    "three short": [200, 197, 150, 150, 100, 100, 22, 23],
    "one sex": [300, 0, 200, 0, 120, 0, 25, 0],
    "rare": [5, 5, 0, 0, 0, 0, 0, 0],
}


def make_nested_tables():
    people = [
        (s, n, 1000 * s + n)
        for s, size in enumerate(STRATUM_SIZES)
        for n in range(size)
    ]
    person_defaults = {
        "has_whole_genome_variant": 1,
        "has_ehr_data": 1,
        "dob": date(1970, 1, 1),
    }
    concept_defaults = {"domain_id": "Condition", "standard_concept": "S"}
    return {
        "cb_search_person": [
            person_defaults | {"person_id": p, "sex_at_birth": STRATA[s][1]}
            for s, _, p in people
        ],
        "ancestry_preds": [
            {"research_id": p, "ancestry_pred": STRATA[s][0]} for s, _, p in people
        ],
        "concept": [
            concept_defaults | {"concept_id": concept}
            for concept in range(len(CASE_COUNTS))
        ],
        "condition_occurrence": [
            {
                "person_id": p,
                "condition_concept_id": concept,
                "condition_start_date": date(2020, 1, 1),
            }
            for concept, case_counts in enumerate(CASE_COUNTS.values())
            for s, n, p in people
            if n < case_counts[s]
        ],
        "phenotype_library": [
            {"phenotype_id": name, "definition_no": concept, "case_cond": [concept]}
            for concept, name in enumerate(CASE_COUNTS)
        ],
    }


def find_derivable_strata(published_masks: list[list[bool]]) -> set[tuple[int, ...]]:
    """Return all non-empty sets of strata whose count is a linear combination of published rows."""
    subsets = (np.arange(1, 2 ** len(STRATA))[:, None] >> np.arange(len(STRATA))) & 1
    matrix = np.array([[False] * len(STRATA), *published_masks], dtype=float)
    residuals = subsets - subsets @ np.linalg.pinv(matrix) @ matrix
    return set(map(tuple, subsets[np.abs(residuals).max(axis=1) < 1e-9]))


def test_small_counts_are_not_derivable_from_totals_or_nested_cohorts(spark, tmp_path):
    folder = write_folder(tmp_path, make_nested_tables())

    report = queries.disclosure_safe_counts(spark, folder).collect()

    assert Counter(row.phenotype_id for row in report) == dict.fromkeys(CASE_COUNTS, 15)
    published_masks = {name: [] for name in CASE_COUNTS}
    for row in report:
        assert (row.ncases == HIDDEN) == (row.ncontrols == HIDDEN)
        if row.ncases != HIDDEN:
            mask = [
                row.ancestry in (a, "ALL") and row.sex_at_birth in (s, "ALL")
                for a, s in STRATA
            ]
            assert int(row.ncases) == np.dot(mask, CASE_COUNTS[row.phenotype_id])
            assert int(row.ncases) + int(row.ncontrols) == np.dot(mask, STRATUM_SIZES)
            published_masks[row.phenotype_id].append(mask)

    derivable = {
        name: find_derivable_strata(masks) for name, masks in published_masks.items()
    }
    for name, case_counts in CASE_COUNTS.items():
        for strata in derivable[name]:
            assert (
                20 <= np.dot(strata, case_counts) <= np.dot(strata, STRATUM_SIZES) - 20
            ), name
    for inner, outer in permutations(CASE_COUNTS, 2):
        count_diff = np.subtract(CASE_COUNTS[outer], CASE_COUNTS[inner])
        if count_diff.min() >= 0 and count_diff.any():
            for strata in derivable[inner] & derivable[outer]:
                assert np.dot(strata, count_diff) >= 20, (inner, outer)

    assert {name: len(masks) for name, masks in published_masks.items()} == {
        "roomy": 15,
        "one small cell": 7,
        "nearly roomy": 6,
        "same as nearly roomy": 6,
        "three short": 0,
        "one sex": 5,
        "rare": 0,
    }


def iter_residual_counts(cohort: frozenset, groups: list[frozenset]) -> Iterator[int]:
    """Yield the size of `cohort` after subtracting each combination of disjoint subgroups."""
    for index, group in enumerate(groups):
        if group <= cohort:
            yield len(cohort - group)
            yield from iter_residual_counts(cohort - group, groups[index + 1 :])


def test_small_counts_are_not_derivable_from_parent_and_subtypes(spark, tmp_path):
    sizes = {
        1: 50,
        2: 50,
        3: 3,
        11: 90,
        12: 60,
        13: 40,
        14: 7,
        21: 45,
        22: 35,
        23: 25,
        99: 500,
    }
    histories = [[concept] for concept, size in sizes.items() for _ in range(size)]
    case_sets = {
        "parent": [1, 2, 3],
        "a": [1],
        "wide": [11, 12, 13, 14],
        "roomy": [21, 22, 23],
    }
    case_sets |= {f"only_{concept}": [concept] for concept in (11, 12, 13, 21, 22)}
    definitions = {
        name: {"case_cond": concept_ids} for name, concept_ids in case_sets.items()
    }
    definitions["b"] = {"case_cond": [2], "case_excl_cond": [1]}
    folder = write_folder(
        tmp_path, build_tables(dict(enumerate(histories)), **definitions)
    )

    report = queries.disclosure_safe_counts(spark, folder).where(
        f"ncases != '{HIDDEN}'"
    )

    published = {row.phenotype_id for row in report.collect()}
    labels = run_reference_sql("statuses", folder)
    groups = {
        frozenset(
            labels.person_id[
                (labels.phenotype_id == name) & labels.status.isin(statuses)
            ]
        )
        for name in published
        for statuses in ([0], [1], [0, 1])
    }
    assert not any(
        0 < n < 20
        for cohort in groups
        for n in iter_residual_counts(cohort, list(groups))
    )
    assert set(definitions) - published == {"a", "only_13"}


def test_suppressed_phenotype_does_not_trigger_further_suppression(spark, tmp_path):
    sizes = {1: 100, 2: 15, 3: 15, 99: 500}
    histories = [[concept] for concept, size in sizes.items() for _ in range(size)]
    case_sets = {"narrow": [1], "middle": [1, 2], "wide": [1, 2, 3]}
    definitions = {
        name: {"case_cond": concept_ids} for name, concept_ids in case_sets.items()
    }
    folder = write_folder(
        tmp_path, build_tables(dict(enumerate(histories)), **definitions)
    )

    report = queries.disclosure_safe_counts(spark, folder).where(
        "stratum_level = 'total'"
    )

    totals = dict(as_set(report, "phenotype_id", "ncases"))
    assert totals == {"narrow": "100", "middle": HIDDEN, "wide": "130"}


def test_parent_with_many_safe_subtype_combinations_is_not_suppressed(spark, tmp_path):
    sizes = dict.fromkeys(range(1, 20), 25) | {99: 500}
    histories = [[concept] for concept, size in sizes.items() for _ in range(size)]
    case_sets = {
        f"{name}_{concept}": [concept] for concept in range(1, 19) for name in "ab"
    }
    case_sets["parent"] = list(range(1, 20))
    definitions = {
        name: {"case_cond": concept_ids} for name, concept_ids in case_sets.items()
    }
    folder = write_folder(
        tmp_path, build_tables(dict(enumerate(histories)), **definitions)
    )

    report = queries.disclosure_safe_counts(spark, folder).where(
        "stratum_level = 'total'"
    )

    totals = dict(as_set(report, "phenotype_id", "ncases"))
    assert totals == {
        name: str(25 * len(concept_ids)) for name, concept_ids in case_sets.items()
    }
