"""Data quality audits of raw events, and recovery of events dropped by the store."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.operators.events import (
    CONCEPT_KEY,
    UNKNOWN_SITE,
    join_concepts,
    raw_events,
)
from casemill.operators.extracts import IS_STANDARD, MAPS_TO
from casemill.operators.store import SourceStore
from casemill.plans.broadcasts import materialize_with_size
from casemill.plans.skew import salted_left_join, replicated_join
from casemill.vocabulary.hierarchy import valid_links


def audit_dropped_events(events: DataFrame, concept: DataFrame) -> DataFrame:
    """Count all raw rows by domain, vocabulary and outcome (kept, or the drop reason)."""
    concept_lookup = concept.selectExpr(
        "concept_id",
        "vocabulary_id",
        "domain_id AS own_domain",
        f"{IS_STANDARD} AS is_standard",
    )
    outcome = """CASE
        WHEN is_standard AND own_domain = domain_id THEN 'kept'
        WHEN coalesce(concept_id, 0) = 0 THEN 'no_concept'
        WHEN is_standard IS NULL THEN 'unknown_concept'
        WHEN NOT is_standard THEN 'not_standard'
        ELSE 'wrong_domain'
    END AS outcome"""
    # The full vocabulary is too large to broadcast, but the concepts in use usually fit.
    usage = (
        events.groupBy(*CONCEPT_KEY).count().join(concept_lookup, "concept_id", "left")
    )
    # Wrap the join key in a struct to make it null-safe, since null concepts also have an outcome.
    concept_key = f"struct({', '.join(CONCEPT_KEY)}) AS concept"
    vocabulary = "coalesce(vocabulary_id, 'unknown') AS vocabulary_id"
    outcomes = materialize_with_size(
        usage.selectExpr(*CONCEPT_KEY, outcome, vocabulary, "count")
    )
    group_cols = ["domain_id", "outcome", "vocabulary_id"]
    totals = outcomes.rows.groupBy(*group_cols).agg(
        F.sum("count").alias("n_rows"), F.count("concept_id").alias("n_concepts")
    )
    outcome_lookup = replace(
        outcomes, rows=outcomes.rows.selectExpr(concept_key, *group_cols)
    )
    person_concepts = events.selectExpr(concept_key, "person_id")
    person_counts = (
        replicated_join(
            person_concepts, outcome_lookup, ["concept"], F.col("person_id")
        )
        .groupBy(*group_cols)
        .agg(F.count_distinct("person_id").alias("n_people"))
    )
    return person_counts.join(totals, group_cols).select(
        *group_cols, "n_rows", "n_people", "n_concepts"
    )


def audit_event_defects(events: DataFrame, people: DataFrame) -> DataFrame:
    """Count distinct events with a missing or invalid person or date, per domain and site."""
    distinct_events = events.groupBy(
        "domain_id",
        "occurrence_id",
        "person_id",
        "event_date",
        F.coalesce("site_code", F.lit(UNKNOWN_SITE)).alias("site_code"),
        F.expr("event_date > date(received_at) AS is_future"),
    ).count()
    birth_dates = people.selectExpr("person_id", "dob", "true AS is_enrolled")
    checks = {
        "n_no_person": "person_id IS NULL",
        "n_unknown_person": "person_id IS NOT NULL AND is_enrolled IS NULL",
        "n_undated": "event_date IS NULL",
        "n_before_birth": "event_date < dob",
        "n_future": "is_future",
    }
    return (
        salted_left_join(
            distinct_events, birth_dates, "person_id", F.col("occurrence_id")
        )
        .groupBy("domain_id", "site_code")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_events"),
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in checks.items()
            ),
        )
    )


def recover_events(store: SourceStore) -> DataFrame:
    """Recover dropped events by mapping their concepts to standard concepts.

    Falls back to the source concept only if the event's concept has no mapping. `mapped_from`
    records which one was used.
    """
    links = valid_links(store.source["concept_relationship"], MAPS_TO)
    standard = store.standard_ids().withColumnRenamed("concept_id", "head")
    mappings = links.join(standard, "head").selectExpr(
        "domain_id", "tail AS concept_id", "head"
    )
    targets = materialize_with_size(mappings.distinct())
    fallback_key = ["domain_id", "source_concept_id"]
    fallbacks = replace(targets, rows=targets.rows.toDF(*fallback_key, "fallback_head"))
    dropped = join_concepts(raw_events(store.source), store.standard, "left_anti")
    mapped = join_concepts(dropped, targets, "left").withColumn(
        "source_concept_id", F.expr("if(head IS NULL, source_concept_id, NULL)")
    )
    return (
        replicated_join(mapped, fallbacks, fallback_key, F.col("occurrence_id"), "left")
        .selectExpr(
            "domain_id",
            "occurrence_id",
            "coalesce(head, fallback_head) AS concept_id",
            "person_id",
            "event_date",
            "if(head IS NULL, 'source', 'concept') AS mapped_from",
        )
        .where("concept_id IS NOT NULL")
        .distinct()
    )
