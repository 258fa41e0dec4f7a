"""Names and types of the tables, domains, roles and definition fields."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Domain:
    """A clinical event domain and its table and column names."""

    name: str
    events: str
    descendants: str
    occurrence_id: str
    concept_id: str
    source_concept_id: str
    date: str


CONDITION = Domain(
    name="Condition",
    events="condition_occurrence",
    descendants="condition_descendants",
    occurrence_id="condition_occurrence_id",
    concept_id="condition_concept_id",
    source_concept_id="condition_source_concept_id",
    date="condition_start_date",
)
PROCEDURE = Domain(
    name="Procedure",
    events="procedure_occurrence",
    descendants="procedure_descendants",
    occurrence_id="procedure_occurrence_id",
    concept_id="procedure_concept_id",
    source_concept_id="procedure_source_concept_id",
    date="procedure_date",
)
DOMAINS = (CONDITION, PROCEDURE)

# ICD vocabularies supported in phenotype definitions.
ICD9 = "ICD9CM"
ICD10 = "ICD10CM"
ICD_VOCABULARIES = (ICD9, ICD10)

_PERSON_ATTRIBUTES = {
    "has_whole_genome_variant": "int",
    "has_ehr_data": "int",
    "dob": "date",
    "age_at_consent": "int",
    "sex_at_birth": "string",
}

# Timestamps are UTC stored as `timestamp_ntz`, so results do not depend on the session time zone.
SOURCE_TABLES: dict[str, dict[str, str]] = {
    "condition_occurrence": {
        "condition_occurrence_id": "bigint",
        "person_id": "bigint",
        "condition_concept_id": "bigint",
        "condition_start_date": "date",
        "condition_source_value": "string",
        "condition_source_concept_id": "bigint",
        "site_code": "string",
        "received_at": "timestamp_ntz",
    },
    "procedure_occurrence": {
        "procedure_occurrence_id": "bigint",
        "person_id": "bigint",
        "procedure_concept_id": "bigint",
        "procedure_date": "date",
        "procedure_source_value": "string",
        "procedure_source_concept_id": "bigint",
        "site_code": "string",
        "received_at": "timestamp_ntz",
    },
    "concept": {
        "concept_id": "bigint",
        "concept_name": "string",
        "domain_id": "string",
        "vocabulary_id": "string",
        "standard_concept": "string",
        "concept_code": "string",
        "invalid_reason": "string",
    },
    "concept_ancestor": {
        "ancestor_concept_id": "bigint",
        "descendant_concept_id": "bigint",
    },
    "concept_relationship": {
        "concept_id_1": "bigint",
        "concept_id_2": "bigint",
        "relationship_id": "string",
        "invalid_reason": "string",
    },
    "cb_search_person": {"person_id": "bigint", **_PERSON_ATTRIBUTES},
    "ancestry_preds": {
        "research_id": "bigint",
        "ancestry_pred": "string",
        "pca_features": "array<double>",
    },
    "person_updates": {
        "update_id": "bigint",
        "person_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **_PERSON_ATTRIBUTES,
    },
}

# Tables required to build a store, in addition to the ancestry file.
OMOP_TABLES = (
    "condition_occurrence",
    "procedure_occurrence",
    "concept",
    "concept_ancestor",
    "concept_relationship",
    "cb_search_person",
)

# Columns used only by audits, feeds and models. They are not required for labelling.
OPTIONAL_COLUMNS = frozenset(
    {
        "condition_occurrence_id",
        "condition_source_value",
        "condition_source_concept_id",
        "procedure_occurrence_id",
        "procedure_source_value",
        "procedure_source_concept_id",
        "site_code",
        "received_at",
        "invalid_reason",
        "pca_features",
    }
)

ROLES = ("universe", "universe_excl", "case", "case_excl", "ctrl_excl")


@dataclass(frozen=True)
class ListField:
    """A definition field that lists the concept ids or ICD codes for one role and domain."""

    name: str
    role: str
    domain: Domain
    holds_codes: bool

    @property
    def type(self) -> str:
        return "array<string>" if self.holds_codes else "array<bigint>"


LIST_FIELDS = {
    field.name: field
    for role in ROLES
    for field in (
        ListField(f"{role}_cond", role, CONDITION, holds_codes=False),
        ListField(f"{role}_cond_icd", role, CONDITION, holds_codes=True),
        ListField(f"{role}_proc", role, PROCEDURE, holds_codes=False),
    )
}
NAME_FIELDS = ("phenotype_id", "phenotype_name")
AGE_FIELDS = ("case_min_age", "case_max_age")

# The 19 fields in template order, with the age bounds immediately before the control exclusions.
DEFINITION_FIELDS: dict[str, str] = {
    **dict.fromkeys(NAME_FIELDS, "string"),
    **{
        name: field.type
        for name, field in LIST_FIELDS.items()
        if field.role != "ctrl_excl"
    },
    **dict.fromkeys(AGE_FIELDS, "double"),
    **{
        name: field.type
        for name, field in LIST_FIELDS.items()
        if field.role == "ctrl_excl"
    },
}

SOURCE_TABLES["phenotype_library"] = {
    "phenotype_id": "string",
    "definition_no": "bigint",
    **DEFINITION_FIELDS,
}
SOURCE_TABLES["definition_sheets"] = {
    "row_id": "bigint",
    "sheet_name": "string",
    **dict.fromkeys(DEFINITION_FIELDS, "string"),
}
SOURCE_TABLES["definition_lines"] = {
    "line_id": "bigint",
    "file_name": "string",
    "line_text": "string",
}


def file_key(field: str) -> str:
    """How a definition field is spelt in files: `case_cond_icd` is `case.cond.icd`."""
    return field if field in NAME_FIELDS else field.replace("_", ".")


def ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
