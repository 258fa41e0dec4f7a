"""Resolve a definition's list fields to the concepts that its criteria match.

A criterion is a combination of definition, role and domain. `keys` names the definition columns
to pass through, at least one of which must identify the definition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.reshaping import stack
from casemill.functions.text import strip
from casemill.operators.events import CONCEPT_KEY
from casemill.schemas import LIST_FIELDS


def _explode_list_fields(
    definitions: DataFrame, keys: tuple[str, ...], holds_codes: bool
) -> DataFrame:
    field_exprs = [
        (f"'{field.name}'", f"'{field.role}'", f"'{field.domain.name}'", field.name)
        for field in LIST_FIELDS.values()
        if field.holds_codes == holds_codes
    ]
    stack_sql = stack(field_exprs, "field_name", "role", "domain_id", "items")
    item_col = "icd_code" if holds_codes else "concept_id"
    return definitions.selectExpr(*keys, stack_sql).selectExpr(
        "* EXCEPT (items)", f"explode(array_distinct(items)) AS {item_col}"
    )


def explode_concept_ids(definitions: DataFrame, *keys: str) -> DataFrame:
    """Return one row per listed `concept_id`, with its `field_name`, `role` and `domain_id`."""
    return _explode_list_fields(definitions, keys, holds_codes=False).where(
        "concept_id IS NOT NULL"
    )


def explode_icd_codes(definitions: DataFrame, *keys: str) -> DataFrame:
    """Return one row per trimmed, non-blank `icd_code` with `field_name`, `role` and `domain_id`."""
    codes = _explode_list_fields(definitions, keys, holds_codes=True)
    return codes.withColumn("icd_code", strip(F.col("icd_code"))).where(
        "icd_code != ''"
    )


def get_code_mappings(crosswalk: DataFrame) -> DataFrame:
    """Return the `icd_code` to `concept_id` mappings across all vocabularies."""
    mappings = crosswalk.selectExpr("icd_code", "omop_concept_id AS concept_id")
    return mappings.where("icd_code IS NOT NULL")


def resolve_codes(codes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Join each code to every `concept_id` it maps to. Codes with no exact match are dropped."""
    return codes.join(get_code_mappings(crosswalk), "icd_code")


def concept_seeds(
    definitions: DataFrame, crosswalk: DataFrame, *keys: str
) -> DataFrame:
    """Return each criterion's distinct concepts, whether listed directly or mapped from codes."""
    mapped_concepts = resolve_codes(explode_icd_codes(definitions, *keys), crosswalk)
    return (
        explode_concept_ids(definitions, *keys)
        .unionByName(mapped_concepts, allowMissingColumns=True)
        .groupBy(*keys, "role", *CONCEPT_KEY)
        .agg(
            F.expr("bool_or(icd_code IS NULL) AS is_listed"),
            F.expr("bool_or(icd_code IS NOT NULL) AS is_from_icd"),
        )
    )


def with_descendants(seeds: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return each seed row plus one row for every descendant of its `concept_id`.

    The hierarchy is joined once, not recursively. `is_seed` flags the original rows. Concepts
    reached through multiple paths are not deduplicated.
    """
    # Explode each seed into a pass-through row and a lookup row, so the seeds are scanned once.
    exploded_seeds = seeds.selectExpr(
        "*", "explode(array(NULL, concept_id)) AS ancestor_concept_id"
    )
    return (
        exploded_seeds.join(hierarchy, ["domain_id", "ancestor_concept_id"], "left")
        .where("ancestor_concept_id IS NULL OR descendant_concept_id IS NOT NULL")
        .selectExpr(
            *(name for name in seeds.columns if name != "concept_id"),
            "coalesce(descendant_concept_id, concept_id) AS concept_id",
            "ancestor_concept_id IS NULL AS is_seed",
        )
    )


def concept_sets(seeds: DataFrame, hierarchy: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct seeds and descendants of each concept set, identified by `keys`."""
    expanded = with_descendants(seeds.select(*keys, *CONCEPT_KEY), hierarchy)
    return expanded.groupBy(*keys, *CONCEPT_KEY).agg(
        F.bool_or("is_seed").alias("is_seed")
    )


def rollup_sets(concepts: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Pair each concept, as `ancestor_id`, with itself and each of its descendants."""
    seeds = concepts.withColumn("ancestor_id", F.col("concept_id"))
    return concept_sets(seeds, hierarchy, "ancestor_id").drop("is_seed")
