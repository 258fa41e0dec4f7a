"""Small synthetic source tables covering edge cases and data quality issues."""

import json
import math
import random
from datetime import date, datetime, timedelta

from casemill.schemas import (
    AGE_FIELDS,
    CONDITION,
    LIST_FIELDS,
    PROCEDURE,
    Domain,
    file_key,
)
from tests.building import Rows

CONDITIONS = [*range(100, 160), 2**40]
PROCEDURES = list(range(200, 230))
ICD_CONCEPTS = list(range(300, 380))
RETIRED = list(range(400, 425))
MISC_CONCEPTS = [0, 500, 501, 502, 503]
UNKNOWN_CONCEPTS = [999, -7]

# Co-occurring conditions for each of three latent traits.
TRAITS = [CONDITIONS[20:26], CONDITIONS[30:36], CONDITIONS[40:46]]

_CODES = [f"{letter}{n:02}.0" for letter in "AV0" for n in range(15)] + [
    " A01.0",
    "",
    None,
]
_TEXTS = [
    "plain",
    "",
    None,
    "tab\tbed",
    'a "quote"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    " é𝛽 ",
    "NA",
]
_PHENOTYPE_IDS = [
    "person_id",
    "Same",
    "same",
    "tab\tbed",
    'q"uote',
    "two\nlines",
    "",
    "#1",
    "NA",
    " é.𝛽 ",
]
_MALFORMED_LABELS = ["EUR", "eur ", "ALL", 'a\t"b"\n', " ", "é"]
_ANCESTRIES = ["eur"] * 50 + ["afr"] * 30 + ["amr"] * 15 + _MALFORMED_LABELS
_GROUP_NAMES = ["plain", "Plain", "", "a/b c", "_é*", "..", "x=%41+"]


def _maybe_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.04):
    return rng.choice(edge_cases or [None]) if rng.random() < share else default


def _with_duplicates(rng: random.Random, rows: Rows) -> Rows:
    return rows + rng.sample(rows, len(rows) // 20)


def _generate_concepts(rng: random.Random) -> Rows:
    def make_row(concept_id, domain, vocabulary, standard, code=None, invalid=None):
        return {
            "concept_id": concept_id,
            "concept_name": rng.choice(_TEXTS),
            "domain_id": domain,
            "vocabulary_id": vocabulary,
            "standard_concept": standard,
            "concept_code": code,
            "invalid_reason": invalid,
        }

    icd_vocabularies = ["ICD9CM", "ICD10CM"] * 4 + ["ICD10"]
    return [
        *(
            make_row(
                c, "Condition", "SNOMED", "S", str(c), _maybe_edge_case(rng, None, "U")
            )
            for c in CONDITIONS
        ),
        *(
            make_row(c, "Procedure", rng.choice(["CPT4", "HCPCS", "SNOMED"]), "S")
            for c in PROCEDURES
        ),
        *(
            make_row(
                c, "Condition", rng.choice(icd_vocabularies), None, rng.choice(_CODES)
            )
            for c in ICD_CONCEPTS
        ),
        *(make_row(c, "Condition", "SNOMED", None, invalid="D") for c in RETIRED),
        make_row(0, "Metadata", "None", None),
        make_row(500, "Condition", "unknown", "s"),
        make_row(501, "condition", "SNOMED", "S"),
        make_row(502, None, "SNOMED", "S"),
        make_row(503, "Condition", "SNOMED", "C"),
    ]


def _generate_relationships(rng: random.Random) -> tuple[Rows, Rows]:
    """Generate relationships with long chains, branches and cycles, plus a stale ancestor table."""
    concept_pool = CONDITIONS + PROCEDURES + MISC_CONCEPTS + UNKNOWN_CONCEPTS
    parents = {
        c: ids[i // 4]
        for ids in (CONDITIONS, PROCEDURES)
        for i, c in enumerate(ids[1:])
    }
    edges_by_type = {
        "Is a": [
            *parents.items(),
            *((n, n + 1) for n in range(600, 640)),
            (640, 105),
            (150, 600),
        ]
        + [(700, 701), (701, 702), (702, 700), (702, 702)],
        "Maps to": [
            (c, rng.choice(CONDITIONS[3:])) for c in ICD_CONCEPTS + ICD_CONCEPTS[:25]
        ]
        + [
            (c, rng.choice(concept_pool))
            for c in RETIRED + MISC_CONCEPTS + ICD_CONCEPTS[-10:]
        ],
        "Concept replaced by": [(c, c + 1) for c in RETIRED[:18]]
        + [
            (418, 999),
            (999, 120),
            (999, 110),
            (405, 401),
            (420, 421),
            (421, 420),
            (403, 200),
        ],
        "maps to": [(300, 101)],
        None: [(301, 102)],
    }
    relationships = [
        {"concept_id_1": src, "concept_id_2": dst, "relationship_id": relationship_id}
        for relationship_id, edges in edges_by_type.items()
        for src, dst in edges
    ]
    relationships += [
        row | {"concept_id_2": rng.choice(CONDITIONS), "invalid_reason": "D"}
        for row in rng.sample(relationships, 30)
    ]
    ancestor_pairs = [
        (rng.choice(concept_pool), rng.choice(concept_pool)) for _ in range(20)
    ]
    for concept in CONDITIONS + PROCEDURES:
        ancestor = concept
        while ancestor is not None:
            ancestor_pairs += [(ancestor, concept)] * (rng.random() < 0.85)
            ancestor = parents.get(ancestor)
    hierarchy = [
        {"ancestor_concept_id": a, "descendant_concept_id": d}
        for a, d in ancestor_pairs
    ]
    return _with_duplicates(rng, relationships), _with_duplicates(rng, hierarchy)


def _generate_person_attributes(rng: random.Random) -> dict:
    return {
        "has_whole_genome_variant": _maybe_edge_case(rng, 1, 0, 2, None),
        "has_ehr_data": _maybe_edge_case(rng, 1, 0, None),
        "dob": _maybe_edge_case(
            rng, date(1950, 1, 1) + timedelta(rng.randrange(12_000))
        ),
        "age_at_consent": _maybe_edge_case(rng, rng.randrange(18, 90)),
        "sex_at_birth": _maybe_edge_case(
            rng, rng.choice(["Male", "Female"]), "male", "Female ", "", None
        ),
    }


def _ancestry(rng: random.Random, people: list[int]) -> Rows:
    rows = []
    for person_id in people[:-20] + rng.sample(people, 40) + [None, None, 77_777]:
        label = rng.choice(_ANCESTRIES)
        centroid_rng = random.Random(label.strip().lower())
        vector = [centroid_rng.gauss(0, 0.05) + rng.gauss(0, 0.03) for _ in range(10)]
        invalid_vectors = [
            None,
            [],
            vector[:9],
            [None, *vector[1:]],
            [math.nan, *vector[1:]],
            [math.inf] * 10,
        ]
        rows.append(
            {
                "research_id": person_id,
                "ancestry_pred": _maybe_edge_case(
                    rng, label, None, "", "NA", "nan", "#N/A N/A"
                ),
                "pca_features": _maybe_edge_case(rng, vector, *invalid_vectors),
            }
        )
    return _with_duplicates(rng, [*rows, {}])


def _generate_events(
    rng: random.Random, domain: Domain, people: list[int], n_events: int
) -> Rows:
    """Generate skewed events: about a third belong to one person and a tenth duplicate one row."""
    domain_concepts = CONDITIONS if domain is CONDITION else PROCEDURES
    rows = []
    for event_id in range(n_events):
        person_id = people[0] if event_id % 3 == 0 else rng.choice(people)
        concept = rng.choice(domain_concepts)
        if domain is CONDITION and person_id % 7 < len(TRAITS) and rng.random() < 0.7:
            concept = rng.choice(TRAITS[person_id % 7])
        event_time = datetime(2015, 1, 1) + timedelta(hours=7 * rng.randrange(12_000))
        event_date = _maybe_edge_case(
            rng,
            event_time.date(),
            None,
            date(1900, 1, 1),
            date(2099, 12, 31),
            date(2020, 2, 2),
        )
        rows.append(
            {
                domain.occurrence_id: event_id,
                "person_id": _maybe_edge_case(rng, person_id, None, 88_888, 77_777),
                domain.concept_id: _maybe_edge_case(
                    rng,
                    concept,
                    None,
                    100,
                    200,
                    *MISC_CONCEPTS,
                    *UNKNOWN_CONCEPTS,
                    *RETIRED[:5],
                ),
                domain.date: event_date,
                f"{domain.date}time": _maybe_edge_case(rng, event_time, share=0.3),
                f"{domain.name.lower()}_source_value": rng.choice(_TEXTS),
                domain.source_concept_id: _maybe_edge_case(
                    rng, rng.choice(ICD_CONCEPTS)
                ),
                "site_code": _maybe_edge_case(
                    rng, f"site-{rng.randrange(4)}", None, "unknown", "", "É"
                ),
                "received_at": event_time
                + timedelta(days=rng.choice([0, 1, 30, 31, 900])),
            }
        )
    return _with_duplicates(rng, rows) + [rows[1]] * (n_events // 10)


def _generate_updates(rng: random.Random, people: list[int]) -> Rows:
    rows = []
    for update_id in range(400):
        change_type = _maybe_edge_case(
            rng, rng.choice(["upsert", "upsert", "withdraw"]), "Upsert", "note"
        )
        change = {
            "update_id": update_id,
            "person_id": rng.choice([*people[1:150], 77_777, 88_888, 99_999]),
            "change_type": change_type,
            "changed_at": datetime(2025, 1, 1) + timedelta(days=rng.randrange(5)),
        }
        rows.append(
            change
            | (_generate_person_attributes(rng) if change_type != "withdraw" else {})
        )
    return _with_duplicates(rng, rows)


def _generate_definition(rng: random.Random, phenotype_id: str) -> dict:
    definition = {
        "phenotype_id": phenotype_id,
        "phenotype_name": rng.choice(_TEXTS[3:]),
    }
    for name, field in LIST_FIELDS.items():
        domain_concepts = CONDITIONS if field.domain is CONDITION else PROCEDURES
        ids = [*domain_concepts, *MISC_CONCEPTS, 100, 200, 999]
        codes = [*_CODES[:-2], "a01.0", "ZZZ"]
        pool = codes if field.holds_codes else ids
        is_used = name == "case_cond" or rng.random() < (
            0.4 if field.role == "case" else 0.15
        )
        definition[name] = rng.choices(pool, k=rng.randint(1, 3) * is_used)
    definition["case_min_age"] = _maybe_edge_case(
        rng, None, 30.0, 50.0, -200.0, share=0.3
    )
    definition["case_max_age"] = _maybe_edge_case(rng, None, 45.0, 60.0, share=0.3)
    return definition


def _generate_library(rng: random.Random) -> Rows:
    rows = []
    for i, phenotype_id in enumerate([*_PHENOTYPE_IDS, *(f"p{n}" for n in range(60))]):
        row = _generate_definition(rng, phenotype_id) | {"definition_no": (i * 7) % 40}
        for name, field in LIST_FIELDS.items():
            untrimmed_codes = ["　", "\xa0A02.0\t"] if field.holds_codes else []
            row[name] = _maybe_edge_case(
                rng, row[name], None, [*row[name], None, *untrimmed_codes]
            )
        for name in AGE_FIELDS:
            row[name] = _maybe_edge_case(rng, row[name], math.nan, math.inf)
        rows.append(row)
    return rows


def _generate_sheets(rng: random.Random) -> Rows:
    def make_row(phenotype_id: str) -> dict:
        definition = _generate_definition(rng, phenotype_id)
        for name in LIST_FIELDS:
            text = rng.choice([",", " ,\xa0", ",,"]).join(map(str, definition[name]))
            definition[name] = text or rng.choice([None, "", " ", "N/A", " , "])
        return definition | {
            "case_min_age": rng.choice([None, "NA", " +30 ", ".5", "4e1", "-2."]),
            "case_max_age": rng.choice([None, "", "1e999", "060"]),
        }

    invalid_overrides = [
        {
            "case_cond": "1, x, -2",
            "ctrl_excl_proc": "9223372036854775808",
            "case_max_age": "30d",
        },
        {
            "case_cond": "١٢",
            "case_min_age": " nan",
            "phenotype_id": " ",
            "phenotype_name": None,
        },
        {"case_cond": " , ", "case_cond_icd": "NA", "phenotype_id": "PERSON_ID"},
        {"phenotype_id": " P1 ", "universe_proc": " NA"},
    ]
    rows = []
    for sheet in _GROUP_NAMES:
        ids = ["p1", f" new {len(sheet)} ", "É", "é", "NA", 'tab\t"q"\nline', "SAME"]
        spacer_row = {"phenotype_id": "", "case_cond": "a remark"}
        rows += [
            row | {"sheet_name": sheet}
            for row in [*map(make_row, rng.sample(ids, 4)), spacer_row]
        ]
    rows += [{"sheet_name": "only spacers"}]
    for i, overrides in enumerate(invalid_overrides):
        rows += [
            row | {"sheet_name": f"bad {i}"}
            for row in (make_row("p1"), make_row("p2") | overrides)
        ]
    return [row | {"row_id": 3 * i - 10} for i, row in enumerate(rows)]


def _generate_lines(rng: random.Random) -> Rows:
    def make_line(phenotype_id) -> str:
        fields = _generate_definition(rng, phenotype_id).items()
        record = {
            file_key(name): value
            for name, value in fields
            if value or name == "phenotype_id"
        }
        return json.dumps(record, ensure_ascii=rng.random() < 0.5) + rng.choice(
            ["", " ", "\r"]
        )

    prefix = '{"phenotype_id": "x", "phenotype_name": "y"'
    valid_lines = [
        prefix
        + ', "case.proc": [200], "case_cond": "x", "case": {"cond": 1}, "case.cond": null}',
        prefix
        + ', "case.cond": "x", "case.cond": [101, -7], "CASE.PROC": 1, "case.max.age": 1e999}',
    ]
    invalid_lines = [
        prefix,
        prefix + "} x",
        prefix + ",}",
        "[1]",
        "null",
        '{"phenotype_id": 1.0}',
        make_line("PERSON_ID"),
    ]
    invalid_lines += [
        prefix + f', "case.cond": {value}}}'
        for value in ("[1.0]", "[null]", '["1"]', "{}", "[[1]]")
    ]
    invalid_lines += [
        prefix + ', "case.min.age": "30"}',
        prefix + ', "case.min.age": NaN}',
        make_line("P1"),
    ]
    files = {
        name: [
            "\xa0",
            *map(make_line, rng.sample([*_PHENOTYPE_IDS[2:], 12, 10**30], 4)),
            rng.choice(valid_lines),
            "",
        ]
        for name in _GROUP_NAMES
    }
    files |= {
        f"bad {i}": [make_line("p1"), text] for i, text in enumerate(invalid_lines)
    }
    files["blank"] = ["\t", ""]
    rows = [
        {"file_name": name, "line_text": text}
        for name, lines in files.items()
        for text in lines
    ]
    return [row | {"line_id": 2 * i} for i, row in enumerate(rows)]


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """Generate all source tables deterministically from the seed."""
    rng = random.Random(seed)
    people = [*range(-20, 1100), *range(2**33, 2**33 + 80)]
    relationships, hierarchy = _generate_relationships(rng)
    return {
        "concept": _generate_concepts(rng),
        "concept_relationship": relationships,
        "concept_ancestor": hierarchy,
        "cb_search_person": [
            {"person_id": person_id} | _generate_person_attributes(rng)
            for person_id in people
        ],
        "ancestry_preds": _ancestry(rng, people),
        "condition_occurrence": _generate_events(rng, CONDITION, people, 9000),
        "procedure_occurrence": _generate_events(rng, PROCEDURE, people, 2000),
        "person_updates": _generate_updates(rng, people),
        "phenotype_library": _generate_library(rng),
        "definition_sheets": _generate_sheets(rng),
        "definition_lines": _generate_lines(rng),
    }
