"""Extract the six analysis tables from the raw source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.operators.events import (
    normalize_event_columns,
    join_concepts,
    union_domains,
)
from casemill.plans.broadcasts import Sized
from casemill.schemas import CONDITION, DOMAINS, ICD_VOCABULARIES, Domain

MAPS_TO = "Maps to"

# Null-safe predicate that selects the standard concepts in the `concept` table.
IS_STANDARD = "standard_concept <=> 'S'"


def in_domain(domain: Domain) -> Column:
    """Return a predicate that checks whether `domain_id` matches the given domain."""
    return F.col("domain_id") == domain.name


def standard_concepts(concept: DataFrame, *domains: Domain) -> DataFrame:
    """Filter to standard concepts in the given domains (both domains by default)."""
    domain_names = ", ".join(f"'{domain.name}'" for domain in domains or DOMAINS)
    return concept.where(f"{IS_STANDARD} AND domain_id IN ({domain_names})")


def extract_events(
    raw_events: DataFrame, standard_ids: Sized, domain: Domain
) -> DataFrame:
    """Extract events with a standard concept in their domain, keeping duplicates and null dates."""
    events = union_domains(
        lambda _: normalize_event_columns(raw_events, domain), domain
    )
    standard_events = join_concepts(events, standard_ids, "left_semi")
    return standard_events.select("person_id", "concept_id", "event_date").toDF(
        "person_id", domain.concept_id, domain.date
    )


def filter_standard_pairs(
    concept_ancestor: DataFrame, standard_ids: DataFrame
) -> DataFrame:
    """Filter to ancestor-descendant pairs where both concepts are standard and share a domain."""
    ancestors = standard_ids.withColumnRenamed("concept_id", "ancestor_concept_id")
    descendants = standard_ids.withColumnRenamed("concept_id", "descendant_concept_id")
    pairs = concept_ancestor.join(ancestors, "ancestor_concept_id")
    return pairs.join(descendants, ["domain_id", "descendant_concept_id"], "left_semi")


def extract_descendants(
    pairs: DataFrame, concept: DataFrame, domain: Domain
) -> DataFrame:
    """Filter the output of `filter_standard_pairs` to one domain and add descendant names."""
    concept_names = concept.selectExpr(
        "concept_id AS descendant_concept_id", "concept_name AS descendant_name"
    )
    named_pairs = pairs.where(in_domain(domain)).join(
        concept_names, "descendant_concept_id"
    )
    return named_pairs.select(
        "ancestor_concept_id", "descendant_concept_id", "descendant_name"
    )


def filter_icd_concepts(concept: DataFrame) -> DataFrame:
    """Filter to ICD-9-CM and ICD-10-CM concepts, regardless of domain."""
    return concept.where(F.col("vocabulary_id").isin(*ICD_VOCABULARIES)).selectExpr(
        "concept_id AS icd_concept_id",
        "concept_code AS icd_code",
        "concept_name AS icd_name",
        "vocabulary_id AS icd_vocabulary",
    )


def extract_crosswalk(concept: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """Extract `Maps to` mappings from ICD codes to standard Conditions, including expired ones.

    The `source_*` columns describe the target concept of the mapping.
    """
    icd_concepts = filter_icd_concepts(concept)
    targets = standard_concepts(concept, CONDITION).selectExpr(
        "concept_id AS omop_concept_id",
        "vocabulary_id AS source_vocabulary",
        "concept_code AS source_code",
        "concept_name AS source_name",
    )
    mappings = concept_relationship.where(f"relationship_id = '{MAPS_TO}'").selectExpr(
        "concept_id_1 AS icd_concept_id", "concept_id_2 AS omop_concept_id"
    )
    crosswalk = mappings.join(icd_concepts, "icd_concept_id").join(
        targets, "omop_concept_id"
    )
    return crosswalk.select(*icd_concepts.columns, *targets.columns)


def extract_demographics(people: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the store's demographic columns. `has_srwgs` flags short-read whole-genome data."""
    return people.selectExpr(
        "person_id",
        "has_whole_genome_variant AS has_srwgs",
        "has_ehr_data",
        "dob",
        "age_at_consent",
        "sex_at_birth",
        *extra_columns,
    )
