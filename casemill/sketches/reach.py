"""Approximate distinct counts of eligible people per concept set, using HyperLogLog sketches.

One sketch is built per concept. Each concept set is estimated from the union of its concepts'
sketches, which avoids duplicating events for every set that contains them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.operators.concept_sets import rollup_sets
from casemill.operators.events import CONCEPT_KEY, person_concepts
from casemill.operators.store import SourceStore, Store
from casemill.plans.broadcasts import materialize_with_size
from casemill.plans.parallel import run_concurrently

# 2**13 registers: at most 8 kB per sketch, and a standard error of about 1.1%.
_LG_REGISTERS = 13


def build_concept_sketches(store: Store, *group_cols: str) -> DataFrame:
    """Build a `sketch` of eligible people per concept, grouped by the given person attributes."""
    eligible = store.people().select("person_id", *group_cols)
    people, events = run_concurrently(
        eligible.sparkSession, lambda: materialize_with_size(eligible), store.events
    )
    # Duplicates do not affect a sketch, so deduplicate only when the join shuffles by person.
    records = events if people.is_small else person_concepts(events)
    sketch = F.hll_sketch_agg("person_id", _LG_REGISTERS).alias("sketch")
    eligible_records = records.join(people.hinted, "person_id")
    return eligible_records.groupBy("concept_id", "domain_id", *group_cols).agg(sketch)


def _estimate_distinct_people() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_people")


def estimate_concept_reach(store: SourceStore) -> DataFrame:
    """Estimate distinct people per concept and ancestry, including descendant concepts."""
    concept_sets = rollup_sets(store.standard_ids(), store.hierarchy())
    return (
        build_concept_sketches(store, "ancestry")
        .join(concept_sets, CONCEPT_KEY)
        .groupBy(F.col("ancestor_id").alias("concept_id"), "ancestry", "domain_id")
        .agg(_estimate_distinct_people())
    )


def estimate_criterion_reach(sketches: DataFrame, concept_sets: DataFrame) -> DataFrame:
    """Estimate distinct people matching each role of each definition, without scanning events."""
    return (
        concept_sets.join(sketches, CONCEPT_KEY, "left")
        .groupBy("phenotype_id", "role")
        .agg(F.count("*").alias("n_concepts"), _estimate_distinct_people())
    )
