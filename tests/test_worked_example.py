"""Test report and audit queries on 12 synthetic participants against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from hashlib import sha256
from math import sqrt

import pytest

from casemill.catalog import discover_queries
from casemill.schemas import CONDITION, PROCEDURE, Domain
from tests.building import Rows, write_folder

COND, PROC = CONDITION.name, PROCEDURE.name


def day(year: int | None) -> date | None:
    """Return January 1 of the year, if given. A 1980 birth gives integer ages every fourth year."""
    return year and date(year, 1, 1)


def make_rows(columns: str, *rows: tuple) -> Rows:
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def events(domain: Domain, *rows: tuple) -> Rows:
    def make_event(
        event_id, person_id, concept_id, year, site, source_id=None, received_year=2022
    ):
        ids = {
            domain.occurrence_id: event_id,
            "person_id": person_id,
            domain.concept_id: concept_id,
        }
        metadata = {"site_code": site, "received_at": datetime(received_year, 1, 1)}
        return (
            ids
            | metadata
            | {domain.date: day(year), domain.source_concept_id: source_id}
        )

    return [make_event(*row) for row in rows]


TABLES = {
    "cb_search_person": make_rows(
        "person_id has_whole_genome_variant has_ehr_data dob age_at_consent sex_at_birth",
        (1, 1, 1, day(1980), 40, "Female"),
        (2, 1, 1, day(1980), 50, "Male"),
        (3, 1, 1, day(1980), None, "Female"),
        (4, 1, 1, None, 30, "Female"),
        *((person_id, 1, 1, day(1980), 30, "Female") for person_id in (5, 6, 7)),
        (8, 1, 1, day(1980), 60, "Female"),
        (9, 1, 1, day(1980), 70, "Male"),
        (10, 0, 1, day(1980), 30, "Female"),
        (11, 1, 1, day(1980), 30, "female"),
        (12, 1, None, day(1980), 30, "Female"),
    ),
    "ancestry_preds": make_rows(
        "research_id ancestry_pred",
        *((person_id, "eur") for person_id in (1, 2, 2, 3, 4, 5, 6, 7, 8, 10, 99)),
        *[(1, "sas"), (9, "afr"), (12, "NA"), (None, "eur")],
    ),
    "concept": make_rows(
        "concept_id domain_id vocabulary_id standard_concept concept_name concept_code"
        " invalid_reason",
        (1, COND, "SNOMED", "S", "one"),
        *((concept_id, COND, "SNOMED", "S") for concept_id in range(2, 8)),
        *[(21, PROC, "CPT4", "S"), (22, PROC, "HCPCS", "S"), (23, PROC, "SNOMED", "S")],
        (31, COND, "ICD9CM", None, None, "V1"),
        (32, COND, "ICD10CM", None, None, "V1"),
        (33, COND, "ICD10CM", None, None, "B2"),
        (34, COND, "ICD10CM", None, None, "C3"),
        *(
            (concept_id, COND, "SNOMED", None, None, None, "D")
            for concept_id in (41, 42, 43)
        ),
    ),
    "concept_ancestor": make_rows(
        "ancestor_concept_id descendant_concept_id", (1, 1), (1, 2), (1, 2), (21, 22)
    ),
    "concept_relationship": make_rows(
        "relationship_id concept_id_1 concept_id_2 invalid_reason",
        *(
            ("Is a", *edge)
            for edge in [(2, 1), (2, 1), (3, 2), (3, 1, "D"), (51, 52), (52, 51)]
        ),
        *(("Maps to", *edge) for edge in [(31, 1), (32, 6), (33, 1), (33, 1), (41, 4)]),
        *(
            ("Concept replaced by", *edge)
            for edge in [(41, 42), (42, 2), (42, 1), (43, 43)]
        ),
    ),
    "condition_occurrence": events(
        CONDITION,
        *[(1, 1, 1, 2000, "a", 33)] * 2,
        *[(2, 1, 2, 2000, "a"), (3, 1, 6, 2012, "b")],
        *[(4, 2, 2, 2004, "b"), (5, 2, 6, 2004, "a")],
        *[(6, 3, 7, 2016, "b"), (7, 3, 6, 2012, "b")],
        (8, 4, 1, 2000, "a"),
        *[(9, 5, 1, 1976, "a"), (10, 5, 1, 2008, "a")],
        *[
            (11, 6, 1, 2000, "a"),
            (12, 6, 5, 2020, "a", None, 2023),
            (13, 6, 6, 2000, "a"),
        ],
        *[(14, 7, 7, 2004, "a"), (15, 7, 6, 2004, "a")],
        *[(16, 8, 1, None, "b"), (17, 8, 3, 2016, "b"), (18, 8, 5, 2096, "b")],
        *[
            (19, 10, 1, 2000, None),
            (20, 99, 1, 2000, None),
            (21, None, 41, 2000, None, 33),
        ],
        *[(22, 7, 0, 2004, "a", 33), (23, 7, 21, 2004, "a"), (24, 7, 777, 2004, "a")],
    ),
    "procedure_occurrence": events(
        PROCEDURE,
        (1, 1, 21, 2008, "a"),
        (2, 3, 22, 2012, "b", None, 2023),
        (3, 1, 22, 2000, "a"),
    ),
    "phenotype_library": [
        {"phenotype_id": "A", "case_cond": [1], "case_proc": [21]}
        | {"case_excl_cond": [5], "ctrl_excl_cond": [7]},
        {"phenotype_id": "B", "case_cond_icd": ["B2"], "case_min_age": 22.0}
        | {"universe_cond": [6], "universe_excl_proc": [22]},
        {"phenotype_id": "C", "case_cond": [1, 2, 7], "case_proc": [21]},
        {"phenotype_id": "D", "case_cond": [999], "universe_proc": [23]},
        {
            "phenotype_id": "E",
            "case_cond": [1, 2, 41, 21, 999],
            "case_cond_icd": [" V1", "C3", ""],
        }
        | {"case_excl_cond": [1], "universe_excl_cond": [6]},
    ],
}


def expected_sample(status: int, *people: int) -> list[tuple]:
    sorted_ids = sorted(
        people, key=lambda person_id: sha256(f"A:{person_id}".encode()).digest()
    )
    return [
        (status, rank, person_id) for rank, person_id in enumerate(sorted_ids, start=1)
    ]


# Expected rows by query name. A list holds the full result; a dict holds the rows of selected
# phenotypes, keyed by phenotype ID with that first column omitted.
EXPECTED = {
    "label_reasons": {
        "A": [(4, "age_unknown"), (5, "age_outside"), (6, "case_excluded")]
        + [(7, "control_excluded")],
        "B": [(1, "universe_excluded"), (3, "universe_excluded"), (6, "age_outside")]
        + [(person_id, "no_universe_condition") for person_id in (4, 5, 8, 9)],
        "D": [(person_id, "no_universe_procedure") for person_id in range(1, 10)],
    },
    "occurrence_summary": {
        "A": [
            *(
                ("case", COND, pid, day(2000), day(2000), 20, 20, 1)
                for pid in (1, 6, 10)
            ),
            *(
                ("case", COND, pid, day(2000), day(2000), None, None, 1)
                for pid in (4, 99)
            ),
            ("case", COND, 2, day(2004), day(2004), 24, 24, 1),
            ("case", COND, 5, day(1976), day(2008), -4, 28, 2),
            ("case", PROC, 1, day(2000), day(2008), 20, 28, 2),
            ("case", PROC, 3, day(2012), day(2012), 32, 32, 1),
            ("case_excl", COND, 6, day(2020), day(2020), 40, 40, 1),
            ("case_excl", COND, 8, day(2096), day(2096), 116, 116, 1),
            ("ctrl_excl", COND, 3, day(2016), day(2016), 36, 36, 1),
            ("ctrl_excl", COND, 7, day(2004), day(2004), 24, 24, 1),
        ],
        "D": [],
    },
    "case_cohort": {
        "A": [(1, "eur", day(2000), 20, 2), (2, "eur", day(2004), 24, 1)]
        + [(3, "eur", day(2012), 32, 1)],
        "B": [(2, "eur", day(2004), 24, 1)],
        "E": [],
    },
    "control_cohort": {
        "A": [(8, "eur", day(2096), 116), (9, "afr", None, None)],
        "D": [],
    },
    "case_evidence": {
        "A": [
            (1, COND, 1, day(2000), "one", True, True),
            (1, COND, 2, day(2000), None, False, True),
            (1, PROC, 22, day(2000), None, False, True),
            (1, PROC, 21, day(2008), None, True, False),
            (2, COND, 2, day(2004), None, False, True),
            (3, PROC, 22, day(2012), None, False, True),
        ],
        "E": [],
    },
    "concept_contribution": {
        "A": [(COND, 1, 1, 1, 0, 1 / 3), (COND, 2, 2, 2, 1, 2 / 3)]
        + [(PROC, 21, 1, 0, 0, 1 / 3), (PROC, 22, 2, 2, 1, 2 / 3)],
        "E": [],
    },
    "onset_age_profile": {
        "A": [("eur", 3, 2, 76 / 3, 20, 22, 24, 28, 32)],
        "B": [("eur", 1, 1, 24, 24, 24, 24, 24, 24)],
        "E": [],
    },
    "phenotype_attrition": {
        "A": [(9, 9, 9, 9, 6, 4, 3, 3, 2)],
        "B": [(9, 5, 5, 3, 2, 1, 1, 1, 1)],
        "D": [(9, 9, 0, 0, 0, 0, 0, 0, 0)],
    },
    "criteria_sensitivity": {
        "A": [
            (variant, 3, 2, 0)
            for variant in ("as_defined", "no_universe", "no_universe_excl")
        ]
        + [
            ("no_case_excl", 4, 2, 1),
            ("no_ctrl_excl", 3, 3, 1),
            ("no_case_proc", 2, 2, 1),
        ]
        + [("no_age_bounds", 3, 2, 0), ("no_descendants", 1, 3, 2)],
        "B": [
            (variant, 1, 1, 0)
            for variant in ("as_defined", "no_case_excl", "no_ctrl_excl")
        ]
        + [
            ("no_universe", 1, 3, 2),
            ("no_universe_excl", 1, 2, 1),
            ("no_case_proc", 1, 1, 0),
        ]
        + [("no_age_bounds", 2, 1, 1), ("no_descendants", 0, 2, 1)],
    },
    "release_label_changes": {
        "A": [("case", "case", 2), ("case", "missing", 1), ("missing", "case", 1)]
        + [("missing", "missing", 3), ("control", "control", 2)],
        "D": [("missing", "missing", 9)],
    },
    "chart_review_sample": {
        "A": expected_sample(1, 1, 2, 3) + expected_sample(0, 8, 9),
        "D": [],
    },
    "case_control_balance": {
        "A": [
            ("age_at_consent", 2, 2, 45, 65, -20 / sqrt(50)),
            ("is_female", 3, 2, 2 / 3, 1 / 2, 1 / 6 / sqrt(5 / 12)),
            ("n_event_days", 3, 2, 2, 1, 1 / sqrt(1.5)),
        ],
        "B": [("age_at_consent", 1, 1, 50, 30, None), ("is_female", 1, 1, 0, 1, None)]
        + [("n_event_days", 1, 1, 1, 1, None)],
        "D": [
            (c, 0, 0, None, None, None)
            for c in ("age_at_consent", "is_female", "n_event_days")
        ],
    },
    "site_case_rates": {
        "A": [
            ("a", 2, 0, 5 / 3, 1.2),
            ("b", 1, 1, 4 / 3, 0.75),
            ("unknown", 0, 1, 0, None),
        ],
        "D": [],
    },
    "comorbidity_enrichment": [("C", 6, COND, 5, 0, 0, 2, 55)],
    "phenotype_overlap": {
        "A": [("B", 1, 0, 0, 0, 1 / 3), ("C", 3, 0, 0, 2, 0.6)]
        + [("D", 0, 0, 0, 0, 0), ("E", 0, 0, 0, 2, 0)],
        "B": [("C", 1, 0, 1, 0, 0.2), ("D", 0, 0, 0, 0, 0), ("E", 0, 0, 0, 0, 0)],
        "D": [("E", 0, 0, 0, 0, None)],
    },
    "phenotype_clusters": [("A", 3, "C", 2), ("B", 1, "B", 1), ("C", 5, "C", 2)]
    + [("D", 0, "D", 1), ("E", 0, "E", 1)],
    "eligibility_funnel": [
        (1, "all", 12, 0, 0),
        (2, "genome", 11, 1, 1),
        (3, "records", 10, 1, 0),
    ]
    + [(4, "ancestry", 9, 2, 0), (5, "sex", 9, 1, 0)],
    "ancestry_file_audit": [
        (1, "conflict", 2, ["eur", "sas"]),
        (2, "repeated", 2, ["eur"]),
        (11, "absent", 0, []),
        (12, "no_label", 1, []),
        (99, "unknown_person", 1, ["eur"]),
    ],
    "dropped_events_report": [
        (COND, "kept", "SNOMED", 21, 10, 6),
        (COND, "not_standard", "SNOMED", 1, 0, 1),
        (COND, "no_concept", "unknown", 1, 1, 1),
        (COND, "wrong_domain", "CPT4", 1, 1, 1),
        (COND, "unknown_concept", "unknown", 1, 1, 1),
        (PROC, "kept", "CPT4", 1, 1, 1),
        (PROC, "kept", "HCPCS", 2, 2, 1),
    ],
    "event_quality_report": [
        (COND, "a", 15, 14, 0, 0, 0, 1, 0),
        (COND, "b", 7, 7, 0, 0, 1, 0, 1),
        (COND, "unknown", 3, 3, 1, 1, 0, 0, 0),
        (PROC, "a", 2, 2, 0, 0, 0, 0, 0),
        (PROC, "b", 1, 1, 0, 0, 0, 0, 0),
    ],
    "unmapped_event_recovery": [
        (COND, 21, 4, None, day(2000), "concept"),
        (COND, 22, 1, 7, day(2004), "source"),
    ],
    "definition_lint": [
        ("C", "case_cond", "2", "redundant"),
        ("D", "case_cond", "999", "unknown_concept"),
        ("E", "case_cond", "2", "redundant"),
        ("E", "case_cond", "41", "not_standard"),
        ("E", "case_cond", "21", "wrong_domain"),
        ("E", "case_cond", "999", "unknown_concept"),
        ("E", "case_cond_icd", "V1", "ambiguous_code"),
        ("E", "case_cond_icd", "C3", "unmapped_code"),
    ],
    "role_conflicts": [
        ("E", "case_excl", COND, 6, 2, 5),
        ("E", "universe_excl", COND, 6, 1, 5),
    ],
    "procedure_vocabulary_coverage": {
        "A": [
            ("case", "CPT4", 1, 1, 0),
            ("case", "HCPCS", 1, 2, 1),
            ("case", "SNOMED", 0, 0, 0),
        ],
        "D": [("universe", "CPT4", 0, 0, 0), ("universe", "HCPCS", 0, 0, 0)]
        + [("universe", "SNOMED", 1, 0, 0)],
        "E": [],
    },
    "concept_set_gaps": {
        "A": [("case", COND, 3, 2, 1)],
        "C": [("case", COND, 3, 1, 1)],
        "D": [],
    },
    "concept_usage_rollup": [
        (1, COND, 2, 8, 6, 10, 7),
        *(
            (c, COND, 1, n, n, n, n)
            for c, n in {2: 2, 3: 1, 4: 0, 5: 2, 6: 5, 7: 2}.items()
        ),
        *[
            (21, PROC, 2, 1, 1, 3, 2),
            (22, PROC, 1, 2, 2, 2, 2),
            (23, PROC, 1, 0, 0, 0, 0),
        ],
    ],
    "hierarchy_closure": [(1, 2, 1, True), (1, 3, 2, False), (2, 3, 1, False)]
    + [(51, 52, 1, False), (52, 51, 1, False)],
    "retired_concept_successors": [(41, 1, 2, 1), (42, 1, 1, 0), (43, None, None, 0)],
    "icd_phenome_counts": [
        (c, a, "<20", "<20") for c in ("V1", "B2") for a in ("eur", "afr")
    ],
    "icd_source_concordance": [("B", 1, 4, 1), ("E", 0, 7, 0)],
    "icd_code_collisions": [("V1", [1], [6], 2, 2, 3)],
    "icd_code_families": [
        (31, "V1", "ICD9CM", 31, 2, 1),
        (33, "B2", "ICD10CM", 31, 2, 1),
    ]
    + [(32, "V1", "ICD10CM", 32, 1, 1)],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""
    data_dir = write_folder(tmp_path_factory.mktemp("worked"), TABLES)
    queries = discover_queries()
    names = [
        i.callspec.params["name"]
        for i in request.session.items
        if i.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        n: pool.submit(lambda query: query(spark, data_dir).collect(), queries[n])
        for n in names
    }
    pool.shutdown(cancel_futures=True)


def normalize_rows(rows) -> list[str]:
    """Return the rows as sorted strings, with numbers rounded to nine significant digits."""
    return sorted(
        str([f"{v:.9g}" if type(v) in (int, float) else v for v in row]) for row in rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    actual, expected = results[name].result(), EXPECTED[name]
    if isinstance(expected, dict):
        actual = [row for row in actual if row[0] in expected]
        expected = [
            (phenotype, *row) for phenotype, rows in expected.items() for row in rows
        ]

    assert normalize_rows(actual) == normalize_rows(expected)
