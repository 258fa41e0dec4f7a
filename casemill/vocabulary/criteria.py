"""Checks for criteria that pass validation but probably do not match what the author intended."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.bitsets import SLOT_BLOCK_SQL, contains
from casemill.operators import concept_sets
from casemill.operators.events import CONCEPT_KEY, join_concepts, person_concepts
from casemill.operators.evidence import ROLE_SETS
from casemill.operators.extracts import IS_STANDARD, in_domain, standard_concepts
from casemill.operators.occurrences import match_concept_sets
from casemill.operators.store import SourceStore
from casemill.operators.study import BLOCK_KEY, Study
from casemill.plans.broadcasts import materialize_with_size
from casemill.plans.numbering import cross_join_groups
from casemill.plans.parallel import run_concurrently
from casemill.schemas import ICD_VOCABULARIES, PROCEDURE
from casemill.vocabulary.hierarchy import ancestor_pairs

_LIST_KEY = ["phenotype_id", "field_name"]


def _lint_concept_ids(store: SourceStore, definitions: DataFrame) -> DataFrame:
    listed_concepts = concept_sets.explode_concept_ids(definitions, "phenotype_id")
    ids = listed_concepts.select(*_LIST_KEY, *CONCEPT_KEY).distinct()
    non_self_pairs = store.hierarchy().where(
        "ancestor_concept_id != descendant_concept_id"
    )
    descendants = (
        ids.withColumnRenamed("concept_id", "ancestor_concept_id")
        .join(non_self_pairs, ["domain_id", "ancestor_concept_id"])
        .selectExpr(
            *_LIST_KEY, "descendant_concept_id AS concept_id", "true AS is_covered"
        )
        .distinct()
    )
    concepts = store.source["concept"].selectExpr(
        "concept_id", "domain_id AS own_domain", f"{IS_STANDARD} AS is_standard"
    )
    finding_sql = """CASE
        WHEN is_standard IS NULL THEN 'unknown_concept'
        WHEN NOT is_standard THEN 'not_standard'
        WHEN own_domain IS DISTINCT FROM domain_id THEN 'wrong_domain'
        WHEN is_covered THEN 'redundant'
    END AS finding"""
    joined = ids.join(concepts, "concept_id", "left").join(
        descendants, [*_LIST_KEY, "concept_id"], "left"
    )
    return joined.selectExpr(*_LIST_KEY, "string(concept_id) AS item", finding_sql)


def _lint_icd_codes(store: SourceStore, definitions: DataFrame) -> DataFrame:
    codes = concept_sets.explode_icd_codes(definitions, "phenotype_id").select(
        *_LIST_KEY, "icd_code"
    )
    vocabulary_count = F.count_distinct("icd_vocabulary").alias("n_vocabularies")
    mapped_codes = store["icd2omop"].groupBy("icd_code").agg(vocabulary_count)
    finding_sql = f"""CASE
        WHEN n_vocabularies IS NULL THEN 'unmapped_code'
        WHEN n_vocabularies = {len(ICD_VOCABULARIES)} THEN 'ambiguous_code'
    END AS finding"""
    joined = codes.distinct().join(mapped_codes, "icd_code", "left")
    return joined.selectExpr(*_LIST_KEY, "icd_code AS item", finding_sql)


def lint(store: SourceStore, definitions: DataFrame) -> DataFrame:
    """Return the listed concept IDs and ICD codes that are unmatched, redundant or ambiguous."""
    findings = _lint_concept_ids(store, definitions).union(
        _lint_icd_codes(store, definitions)
    )
    return findings.where("finding IS NOT NULL")


def role_conflicts(study: Study) -> DataFrame:
    """Find exclusions sharing concepts with case criteria, and count people excluded as cases."""
    criterion_key = ["slot", "role", "domain_id"]
    case_concepts = (
        study.concept_sets("case", "universe_excl", "case_excl")
        .groupBy("slot", *CONCEPT_KEY)
        .agg(F.collect_list("role").alias("roles"))
        .where(F.array_contains("roles", "case"))
        .withColumn(
            "n_case_concepts",
            F.count("*").over(Window.partitionBy("slot", "domain_id")),
        )
    )
    overlap = materialize_with_size(
        case_concepts.withColumn(
            "role", F.explode(F.array_remove("roles", "case"))
        ).drop("roles")
    )
    excluded_counts = (
        match_concept_sets(study.events, overlap, study.people_lookup)
        .select("person_id", *criterion_key)
        .distinct()
        .groupBy(*criterion_key)
        .agg(F.count("*").alias("n_people"))
    )
    overlap_counts = overlap.rows.groupBy(*criterion_key, "n_case_concepts").agg(
        F.count("*").alias("n_shared")
    )
    return study.panel.named(
        overlap_counts.join(excluded_counts, criterion_key, "left").fillna(0)
    )


def procedure_coverage(store: SourceStore, definitions: DataFrame) -> DataFrame:
    """Count concepts and matched people per procedure criterion and procedure vocabulary.

    Procedures are not mapped between vocabularies, so a zero indicates a gap in the definition.
    """
    criterion_key = ["phenotype_id", "role"]
    report_key = [*criterion_key, "vocabulary_id"]
    procedures = standard_concepts(store.source["concept"], PROCEDURE)
    seeds = concept_sets.explode_concept_ids(definitions, "phenotype_id").where(
        in_domain(PROCEDURE)
    )
    members = concept_sets.concept_sets(
        seeds.distinct(), store.hierarchy(), *criterion_key
    )
    procedure_sets, all_combinations, events = run_concurrently(
        definitions.sparkSession,
        lambda: materialize_with_size(
            members.join(procedures, CONCEPT_KEY).select(*report_key, *CONCEPT_KEY)
        ),
        lambda: cross_join_groups(
            seeds.select(*criterion_key).distinct(),
            procedures.select("vocabulary_id").distinct(),
        ),
        lambda: store.events(PROCEDURE),
    )
    person_counts = (
        match_concept_sets(events, procedure_sets, store.people().select("person_id"))
        .select("person_id", *report_key)
        .distinct()
        .withColumn(
            "n_routes",
            F.count("*").over(Window.partitionBy("person_id", *criterion_key)),
        )
        .groupBy(*report_key)
        .agg(
            F.count("*").alias("n_people"),
            F.expr("count_if(n_routes = 1) AS n_people_only"),
        )
    )
    concept_counts = procedure_sets.rows.groupBy(*report_key).agg(
        F.count("*").alias("n_concepts")
    )
    return (
        all_combinations.join(concept_counts, report_key, "left")
        .join(person_counts, report_key, "left")
        .fillna(0)
    )


def concept_set_gaps(
    study: Study, concept: DataFrame, concept_relationship: DataFrame
) -> DataFrame:
    """Find seed descendants implied by parent links but missing from the published hierarchy.

    `n_missed_people` counts people who have such a concept but do not match the current criterion.
    """
    gap_key = ["slot", "role", *CONCEPT_KEY]
    standard_ids = standard_concepts(concept).select(*CONCEPT_KEY)
    closure, matches = run_concurrently(
        study.spark, lambda: ancestor_pairs(concept_relationship), study.matches
    )
    gaps = materialize_with_size(
        study.seeds.join(standard_ids, CONCEPT_KEY, "left_semi")
        .withColumnRenamed("concept_id", "ancestor_concept_id")
        .join(
            closure.withColumnRenamed("descendant_concept_id", "concept_id"),
            "ancestor_concept_id",
        )
        .join(standard_ids, CONCEPT_KEY, "left_semi")
        .join(study.concept_sets(), gap_key, "left_anti")
        .groupBy(*gap_key)
        .agg(F.min("min_levels").alias("min_levels"))
    )
    match_bitsets = matches.groupBy(*BLOCK_KEY, "domain_id").agg(
        *(F.bit_or(name).alias(name) for name in ROLE_SETS.values())
    )
    when_clauses = " ".join(
        f"WHEN '{role}' THEN {name}" for role, name in ROLE_SETS.items()
    )
    gap_events = join_concepts(study.events, gaps, "left_semi")
    missed_counts = (
        person_concepts(gap_events, study.people_lookup)
        .join(gaps.hinted, CONCEPT_KEY)
        .withColumn("block", F.expr(SLOT_BLOCK_SQL))
        .join(match_bitsets, [*BLOCK_KEY, "domain_id"], "left")
        .where(~contains(f"coalesce(CASE role {when_clauses} END, 0L)"))
        .groupBy(*gap_key)
        .agg(F.count("*").alias("n_missed_people"))
    )
    return study.panel.named(gaps.rows.join(missed_counts, gap_key, "left").fillna(0))
