"""Concept usage statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.operators.concept_sets import rollup_sets
from casemill.operators.events import CONCEPT_KEY
from casemill.operators.rollups import distinct_sets, memberships
from casemill.operators.store import SourceStore
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import run_concurrently


def usage_rollup(store: SourceStore) -> DataFrame:
    """Compute exact record and person counts per standard concept, with and without descendants.

    Record counts are additive across the hierarchy. Only the distinct person count of each concept
    set needs a per-person aggregation.
    """
    set_memberships, record_counts = run_concurrently(
        store.source.spark,
        lambda: memberships(
            rollup_sets(store.standard_ids(), store.hierarchy()), "ancestor_id"
        ),
        lambda: checkpoint(store.events().groupBy("person_id", *CONCEPT_KEY).count()),
    )
    set_person_counts = (
        record_counts.repartition("person_id")
        .join(set_memberships.hinted, CONCEPT_KEY)
        .groupBy("person_id")
        .agg(distinct_sets().alias("set_ids"))
        .select(F.explode("set_ids").alias("ancestor_id"))
        .groupBy("ancestor_id")
        .agg(F.count("*").alias("n_set_people"))
    )
    direct_counts = record_counts.groupBy(*CONCEPT_KEY).agg(
        F.sum("count").alias("n"), F.count("*").alias("people")
    )
    return (
        set_memberships.rows.join(direct_counts, CONCEPT_KEY, "left")
        .withColumn("ancestor_id", F.explode("set_ids"))
        .groupBy("ancestor_id", "domain_id")
        .agg(
            F.count("*").alias("n_set_concepts"),
            F.expr("sum(n) FILTER (WHERE concept_id = ancestor_id) AS n_records"),
            F.expr("sum(people) FILTER (WHERE concept_id = ancestor_id) AS n_people"),
            F.sum("n").alias("n_set_records"),
        )
        .join(set_person_counts, "ancestor_id", "left")
        .fillna(0)
        .withColumnRenamed("ancestor_id", "concept_id")
    )
