"""Graph traversal over concept relationships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.operators.extracts import IS_STANDARD
from casemill.operators.graphs import shortest_paths

IS_A = "Is a"
REPLACED_BY = "Concept replaced by"


def valid_links(concept_relationship: DataFrame, relationship_id: str) -> DataFrame:
    """Return the valid links of one relationship type as directed edges from `tail` to `head`."""
    is_valid = (F.col("relationship_id") == relationship_id) & F.isnull(
        "invalid_reason"
    )
    return concept_relationship.where(is_valid).selectExpr(
        "concept_id_1 AS tail", "concept_id_2 AS head"
    )


def ancestor_pairs(concept_relationship: DataFrame) -> DataFrame:
    """Compute the transitive closure of parent links, with each pair's shortest path length."""
    return shortest_paths(valid_links(concept_relationship, IS_A)).selectExpr(
        "head AS ancestor_concept_id",
        "tail AS descendant_concept_id",
        "hops AS min_levels",
    )


def hierarchy_closure(
    concept_relationship: DataFrame, concept_ancestor: DataFrame
) -> DataFrame:
    """Return `ancestor_pairs`, flagging the pairs that appear in the published hierarchy."""
    join_key = ["ancestor_concept_id", "descendant_concept_id"]
    published = (
        concept_ancestor.select(*join_key)
        .distinct()
        .withColumn("is_published", F.lit(True))
    )
    return (
        ancestor_pairs(concept_relationship)
        .join(published, join_key, "left")
        .fillna(False)
    )


def resolve_retired_concepts(
    concept: DataFrame, concept_relationship: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Map each retired concept to its nearest current standard replacement and count its events."""
    current_ids = concept.where(f"{IS_STANDARD} AND invalid_reason IS NULL").select(
        "concept_id"
    )
    # Prune outgoing edges of current concepts: they cannot lead to a nearer replacement.
    edges = valid_links(concept_relationship, REPLACED_BY)
    paths = shortest_paths(edges.join(current_ids.toDF("tail"), "tail", "left_anti"))
    successors = (
        paths.join(current_ids.toDF("head"), "head", "left_semi")
        .groupBy(F.col("tail").alias("concept_id"))
        .agg(
            F.expr("min(struct(hops, head)).head AS successor_id"),
            F.min("hops").alias("n_hops"),
        )
    )
    event_counts = raw_events.groupBy("concept_id").agg(F.count("*").alias("n_events"))
    return (
        concept.where("invalid_reason IS NOT NULL")
        .select("concept_id")
        .join(successors, "concept_id", "left")
        .join(event_counts, "concept_id", "left")
        .fillna(0, "n_events")
    )
