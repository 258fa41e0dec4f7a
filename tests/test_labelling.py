"""Tests for the labelling rules, using synthetic people with manually derived labels."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from casemill import Source, SourceStore, Store, Study
from casemill.jobs.matrix import LabelMatrix, collect_matrix_columns
from casemill.operators.counts import REPORT_COLUMNS, build_counts_report
from casemill.operators.occurrences import build_case_histories
from tests.building import as_set, frame
from tests.comparing import assert_matches_sql

BIRTH_DATE = date(1980, 1, 1)
EVENT_DATE = date(2015, 6, 1)


def person(person_id, dob=BIRTH_DATE, sex="Female", ancestry="eur", genome=1):
    return person_id, genome, 1, dob, sex, ancestry


def make_study(
    spark, definitions, people, conditions=(), procedures=(), hierarchy=(), codes=()
):
    """Build a study backed by a store with only the columns required for labelling."""
    hierarchy_schema = "ancestor_concept_id long, descendant_concept_id long"
    tables = {
        "demographics": (
            people,
            "person_id long, has_srwgs int, has_ehr_data int, dob date, sex_at_birth string,"
            " ancestry_pred string",
        ),
        "condition_occurrence": (
            conditions,
            "person_id long, condition_concept_id long, condition_start_date date",
        ),
        "procedure_occurrence": (
            procedures,
            "person_id long, procedure_concept_id long, procedure_date date",
        ),
        "condition_descendants": (hierarchy, hierarchy_schema),
        "procedure_descendants": ((), hierarchy_schema),
        "icd2omop": (codes, "icd_code string, omop_concept_id long"),
    }
    store = Store(
        lambda name: spark.createDataFrame(list(tables[name][0]), tables[name][1])
    )
    rows = [
        {
            "phenotype_id": name,
            "phenotype_name": name,
            "definition_no": definition_no,
            **fields,
        }
        for definition_no, (name, fields) in enumerate(definitions.items())
    ]
    return Study(store, frame(spark, "phenotype_library", rows))


def test_icd_definition_with_age_bounds_produces_matrix_and_masked_counts(spark):
    study = make_study(
        spark,
        {
            "late.onset": {
                "case_cond_icd": ["K50"],
                "case_min_age": 30.0,
                "case_max_age": 40.0,
            }
        },
        people=[
            person(1),
            person(2, ancestry=None),
            person(3, ancestry="afr"),
            person(4, genome=0),
        ],
        conditions=[(1, 11, date(2000, 1, 1)), (3, 11, date(2010, 1, 1))],
        hierarchy=[(10, 11)],
        codes=[("K50", 10)],
    )
    cohorts = study.kept_labels("ancestry")
    matrix = LabelMatrix(cohorts).frame(collect_matrix_columns(study.panel.definitions))

    assert matrix.columns == ["person_id", "late.onset"]
    assert [tuple(row) for row in matrix.collect()] == [(1, None), (3, 1)]
    report = as_set(build_counts_report(cohorts, study.panel), *REPORT_COLUMNS)
    assert report == {("late.onset", "afr", "<20", "<20")}


CASE = {"case_cond": [1]}
BOTH_DOMAINS_DEFINITION = CASE | {"universe_cond": [5], "universe_proc": [6]}
TWENTIETH_BIRTHDAY = BIRTH_DATE + timedelta(7305)

# Rule name -> (definition, birth date, conditions, procedures, expected status) for one person.
RULE_TEST_CASES = {
    "universe needs both domains": (
        BOTH_DOMAINS_DEFINITION,
        BIRTH_DATE,
        [(5, EVENT_DATE)],
        [],
        None,
    ),
    "universe met in both domains": (
        BOTH_DOMAINS_DEFINITION,
        BIRTH_DATE,
        [(5, EVENT_DATE)],
        [(6, EVENT_DATE)],
        0,
    ),
    "universe exclusion": (
        CASE | {"universe_excl_proc": [6]},
        BIRTH_DATE,
        [(1, EVENT_DATE)],
        [(6, EVENT_DATE)],
        None,
    ),
    "unmapped universe code is no constraint": (
        {"universe_cond_icd": ["ZZ"]},
        BIRTH_DATE,
        [],
        [],
        0,
    ),
    "unused universe concept admits nobody": (
        {"universe_cond": [77]},
        BIRTH_DATE,
        [],
        [],
        None,
    ),
    "excluded case is no control": (
        CASE | {"case_excl_cond": [5]},
        BIRTH_DATE,
        [(1, EVENT_DATE), (5, EVENT_DATE)],
        [],
        None,
    ),
    "case exclusion spares controls": (
        CASE | {"case_excl_cond": [5]},
        BIRTH_DATE,
        [(5, EVENT_DATE)],
        [],
        0,
    ),
    "control exclusion spares cases": (
        CASE | {"ctrl_excl_cond": [5]},
        BIRTH_DATE,
        [(1, EVENT_DATE), (5, EVENT_DATE)],
        [],
        1,
    ),
    "control exclusion": (
        CASE | {"ctrl_excl_cond": [5]},
        BIRTH_DATE,
        [(5, EVENT_DATE)],
        [],
        None,
    ),
    "undated event counts for nothing": (CASE, BIRTH_DATE, [(1, None)], [], 0),
    "case needs a birth date": (CASE, None, [(1, EVENT_DATE)], [], None),
    "control needs no birth date": (CASE, None, [], [], 0),
    "onset before birth": (
        CASE,
        BIRTH_DATE,
        [(1, date(1979, 1, 1)), (1, EVENT_DATE)],
        [],
        None,
    ),
    "age is not calendar age": (
        CASE | {"case_min_age": 30.0},
        date(1981, 1, 1),
        [(1, date(2011, 1, 1))],
        [],
        None,
    ),
    "only the first event is tested": (
        CASE | {"case_proc": [6], "case_min_age": 30.0},
        BIRTH_DATE,
        [(1, EVENT_DATE)],
        [(6, TWENTIETH_BIRTHDAY)],
        None,
    ),
    "bounds are inclusive": (
        CASE | {"case_min_age": 20.0, "case_max_age": 20.0},
        BIRTH_DATE,
        [(1, TWENTIETH_BIRTHDAY), (1, EVENT_DATE)],
        [],
        1,
    ),
    "nobody meets a NaN bound": (
        CASE | {"case_max_age": math.nan},
        BIRTH_DATE,
        [(1, EVENT_DATE)],
        [],
        None,
    ),
    "procedure alone makes a case": (
        {"case_proc": [6]},
        BIRTH_DATE,
        [],
        [(6, EVENT_DATE)],
        1,
    ),
    "a list matches only its own domain": (CASE, BIRTH_DATE, [], [(1, EVENT_DATE)], 0),
    "padded code matches": (
        {"case_cond_icd": [" A01\xa0"]},
        BIRTH_DATE,
        [(1, EVENT_DATE)],
        [],
        1,
    ),
    "no case folding or prefixes": (
        {"case_cond_icd": ["a01", "A0"]},
        BIRTH_DATE,
        [(1, EVENT_DATE)],
        [],
        0,
    ),
    "listed descendant matches": (CASE, BIRTH_DATE, [(2, EVENT_DATE)], [], 1),
    "hierarchy is looked up once": (CASE, BIRTH_DATE, [(3, EVENT_DATE)], [], 0),
}


@pytest.fixture(scope="module")
def status_by_rule(spark):
    scenarios = list(enumerate(RULE_TEST_CASES.values()))
    study = make_study(
        spark,
        {rule: scenario[0] for rule, scenario in RULE_TEST_CASES.items()},
        people=[person(person_id, scenario[1]) for person_id, scenario in scenarios],
        conditions=[
            (person_id, *event)
            for person_id, scenario in scenarios
            for event in scenario[2]
        ],
        procedures=[
            (person_id, *event)
            for person_id, scenario in scenarios
            for event in scenario[3]
        ],
        hierarchy=[(1, 2), (2, 3)],
        codes=[("A01", 1)],
    )
    labels = {
        (row.phenotype_id, row.person_id): row.status
        for row in study.labels().collect()
    }
    assert len(labels) == len(RULE_TEST_CASES) ** 2
    return {
        rule: labels[rule, person_id] for person_id, rule in enumerate(RULE_TEST_CASES)
    }


@pytest.mark.parametrize("rule", RULE_TEST_CASES)
def test_rule_assigns_expected_status(status_by_rule, rule):
    assert status_by_rule[rule] == RULE_TEST_CASES[rule][-1]


def test_counts_below_twenty_are_masked(spark):
    people = [person(n, ancestry="a") for n in range(39)] + [
        person(50, sex="female", ancestry="b")
    ]
    definitions = {"some": CASE, "none": {}, "nobody": {"universe_cond": [77]}}
    study = make_study(
        spark, definitions, people, [(n, 1, EVENT_DATE) for n in range(19)]
    )

    assert as_set(
        build_counts_report(study.cohorts(), study.panel), *REPORT_COLUMNS
    ) == {
        ("some", "a", "<20", "20"),
        ("none", "a", "<20", "39"),
    }


def test_results_are_unchanged_without_broadcast_joins(spark, awkward_dir, as_if_large):
    study = Study.from_folder(spark, awkward_dir)
    labels = study.labels()

    assert_matches_sql(labels, "statuses", awkward_dir)
    assert_matches_sql(
        study.panel.named(build_case_histories(study)), "case_cohort", awkward_dir
    )


def test_labels_are_independent_of_duplicates_row_order_and_other_definitions(
    spark, awkward_dir
):
    source = Source.from_folder(spark, awkward_dir)

    def duplicate_and_shuffle(table):
        df = source[table]
        return (
            df
            if table in ("concept", "cb_search_person")
            else df.union(df).repartition(5)
        )

    definition_subset = source["phenotype_library"].where("definition_no < 5")
    labels = as_set(
        Study(
            SourceStore(Source(spark, duplicate_and_shuffle)), definition_subset
        ).labels()
    )

    all_labels = Study.from_source(source).labels()
    assert labels == as_set(
        all_labels.join(definition_subset, "phenotype_id", "left_semi")
    )


def test_labels_are_unchanged_with_hundreds_of_definitions(spark, awkward_dir):
    source = Source.from_folder(spark, awkward_dir)
    replicated_definitions = source["phenotype_library"].withColumn(
        "copy", F.explode(F.lit(list(range(5))))
    )

    labels = Study(SourceStore(source), replicated_definitions).labels()

    consistent_labels = (
        labels.groupBy(*labels.columns).count().where("count = 5").drop("count")
    )
    assert_matches_sql(consistent_labels, "statuses", awkward_dir)


def test_additional_exclusions_only_change_labels_to_null(spark, awkward_dir):
    study = Study.from_folder(spark, awkward_dir)
    definitions = study.panel.definitions
    extended_exclusions = {
        field: F.expr(f"concat(coalesce({field}, array()), array({concept}L))")
        for field, concept in (
            ("universe_excl_proc", 220),
            ("case_excl_cond", 150),
            ("ctrl_excl_cond", 151),
        )
    }
    stricter_study = study.with_definitions(
        definitions.withColumns(extended_exclusions)
    )

    changed_labels = as_set(stricter_study.labels()) - as_set(study.labels())
    assert {status for _, _, status in changed_labels} == {None}


@pytest.mark.parametrize("n_definitions", [1, 120])
def test_plan_scans_event_tables_once_without_python_udfs(
    spark, data_dir, capsys, n_definitions
):
    source = Source.from_folder(spark, data_dir)
    Study(
        SourceStore(source), source["phenotype_library"].limit(n_definitions)
    ).labels().explain()
    plan = capsys.readouterr().out

    assert plan.count("FileScan") == 2
    assert "PushedFilters: [IsNotNull(person_id)" in plan
    for forbidden in ("Python", "CartesianProduct", "NestedLoop", "site_code"):
        assert forbidden not in plan
