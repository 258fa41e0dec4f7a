"""Suggest concepts that a case definition may be missing.

Two similarity scores are computed between a concept and a definition, each from 0 to 1.

`history_similarity` is the fraction of the concept's co-occurrence with the definition's concepts
that exceeds the count expected by chance. The expected count is based on records rather than
people, since people with many records are more likely to have any given concept.

`hierarchy_similarity` is the definition's highest coverage of any subtree that contains the
concept. A subtree is a concept and its descendants.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.bitsets import count_per_bit, explode_slot_arrays
from casemill.operators.concept_sets import rollup_sets
from casemill.operators.events import CONCEPT_KEY, person_concepts
from casemill.operators.extracts import standard_concepts
from casemill.operators.study import BLOCK_KEY, Study
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import run_concurrently

# A noise margin in standard errors and a pseudocount of chance co-occurrences. They keep spurious
# associations from ranking highest when thousands of concepts are compared.
_NOISE_STANDARD_ERRORS = 2
_CHANCE_PEOPLE = 5

# Below this coverage, a subtree provides no evidence about its remaining concepts.
_MIN_COVERAGE = 0.1

# Pseudocount of uncovered concepts, which downweights a single match in a very small subtree.
_UNCOVERED_MEMBERS = 5

_CANDIDATE_KEY = ["slot", *CONCEPT_KEY]


def _history_similarity(study: Study, person_concepts_df: DataFrame) -> DataFrame:
    """Compute the similarity per slot and concept. `n_shared` counts the people who match both."""
    by_person = person_concepts_df.repartition("person_id")
    matched = by_person.join(study.index, CONCEPT_KEY).groupBy(*BLOCK_KEY)
    matched = matched.agg(F.bit_or("as_case").alias("matched"))
    cooccurrences = (
        by_person.join(matched, "person_id")
        .groupBy(*CONCEPT_KEY, "block")
        .agg(F.expr(f"{count_per_bit('matched')} AS n_shared"))
    )
    concept_counts = person_concepts_df.groupBy(*CONCEPT_KEY).agg(
        F.count("*").alias("n_people")
    )
    n_records = person_concepts_df.agg(F.count("*")).scalar()
    match_rate = F.sum("n_shared").over(Window.partitionBy("slot")) / n_records
    excess_sql = (
        f"greatest(0D, n_shared - expected - {_NOISE_STANDARD_ERRORS} * sqrt(expected))"
    )
    similarity_sql = (
        f"{excess_sql} / (n_shared + {_CHANCE_PEOPLE}) AS history_similarity"
    )
    return (
        explode_slot_arrays(cooccurrences.join(concept_counts, CONCEPT_KEY), "n_shared")
        .where("n_shared > 0")
        .withColumn("expected", F.col("n_people") * match_rate)
        .selectExpr(*_CANDIDATE_KEY, "n_shared", similarity_sql)
    )


def _hierarchy_similarity(case_concepts: DataFrame, subtrees: DataFrame) -> DataFrame:
    subtree_sizes = subtrees.groupBy("ancestor_id").agg(F.count("*").alias("size"))
    return (
        case_concepts.join(subtrees, CONCEPT_KEY)
        .groupBy("slot", "ancestor_id")
        .count()
        .join(subtree_sizes, "ancestor_id")
        .where(f"count < size AND count >= {_MIN_COVERAGE} * size")
        .join(subtrees, "ancestor_id")
        .groupBy(*_CANDIDATE_KEY)
        .agg(
            F.expr(
                f"max(count / (size + {_UNCOVERED_MEMBERS})) AS hierarchy_similarity"
            )
        )
    )


def suggest_concepts(study: Study, concept: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` most similar standard concepts outside each case definition, ranked.

    The `score` is a noisy-OR of the two similarities: high if either is, and higher if both are.
    """
    standard_df = standard_concepts(concept).select(*CONCEPT_KEY, "concept_name")
    case_concepts, person_concepts_df, subtrees = run_concurrently(
        study.spark,
        study.case_concepts,
        lambda: checkpoint(person_concepts(study.events)),
        lambda: checkpoint(rollup_sets(standard_df, study.store.hierarchy())),
    )
    rank_window = Window.partitionBy("slot").orderBy(
        F.desc("score"), F.desc("n_shared"), "concept_id"
    )
    return study.panel.named(
        _history_similarity(study, person_concepts_df)
        .join(_hierarchy_similarity(case_concepts, subtrees), _CANDIDATE_KEY, "full")
        .join(case_concepts, _CANDIDATE_KEY, "left_anti")
        .fillna(0)
        .withColumn(
            "score", F.expr("1 - (1 - history_similarity) * (1 - hierarchy_similarity)")
        )
        .where("score > 0")
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_n)
        .join(standard_df, CONCEPT_KEY)
        .select(
            "slot",
            "rank",
            *CONCEPT_KEY,
            "concept_name",
            "score",
            "history_similarity",
            "hierarchy_similarity",
            "n_shared",
        )
    )
