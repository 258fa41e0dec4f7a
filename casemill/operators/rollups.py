"""Roll up each person's concepts to distinct concept sets, scaling to thousands of sets.

Joining people's concepts to the sets and grouping the result would hold every (person, set) pair
in a hash table. Instead, each concept's set IDs are collected into an array, and the arrays are
merged per person. At that stage there is at most one row per person and concept, so the collected
data is bounded by the vocabulary size regardless of how many records a person has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.operators.events import CONCEPT_KEY
from casemill.plans.broadcasts import Sized, materialize_with_size


def memberships(concept_sets: DataFrame, set_id_column: str) -> Sized:
    """Materialize one row per concept with an array of the `set_ids` it belongs to."""
    return materialize_with_size(
        concept_sets.groupBy(*CONCEPT_KEY).agg(
            F.collect_set(set_id_column).alias("set_ids")
        )
    )


def distinct_sets(predicate: str = "true") -> Column:
    """Aggregate the distinct `set_ids` of a person's concepts that satisfy `predicate`."""
    return F.expr(
        f"array_distinct(flatten(collect_list(set_ids) FILTER (WHERE {predicate})))"
    )
