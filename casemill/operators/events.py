"""Combine conditions and procedures into a single events table."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.plans.broadcasts import Sized
from casemill.plans.parallel import repartition_at_least
from casemill.plans.skew import replicated_join
from casemill.schemas import DOMAINS, Domain
from casemill.sources.omop import Source

# An event matches a concept only within the domain of its source table.
CONCEPT_KEY = ["domain_id", "concept_id"]

UNKNOWN_SITE = "unknown"


def union_domains(
    get_domain_df: Callable[[Domain], DataFrame], *domains: Domain
) -> DataFrame:
    """Union the rows of the given domains (both by default), adding a `domain_id` column."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            get_domain_df(d).select(F.lit(d.name).alias("domain_id"), "*")
            for d in domains or DOMAINS
        ),
    )


def normalize_event_columns(df: DataFrame, domain: Domain) -> DataFrame:
    """Rename domain-specific event columns to the names shared by both domains."""
    return df.withColumnsRenamed(
        {
            domain.occurrence_id: "occurrence_id",
            domain.concept_id: "concept_id",
            domain.source_concept_id: "source_concept_id",
            domain.date: "event_date",
        }
    )


def raw_events(source: Source, *domains: Domain) -> DataFrame:
    """Return all rows of the raw event tables, without filtering by concept."""
    return union_domains(
        lambda domain: normalize_event_columns(source[domain.events], domain), *domains
    )


def join_concepts(events: DataFrame, concepts: Sized, how: str = "inner") -> DataFrame:
    """Join events to `concepts` on the concept key, avoiding skew from frequent concepts."""
    return replicated_join(
        events, concepts, CONCEPT_KEY, F.struct("person_id", "event_date"), how
    )


def filter_dated_events(events: DataFrame) -> DataFrame:
    """Drop events with a null person or date, which never count towards a criterion."""
    return events.where("person_id IS NOT NULL AND event_date IS NOT NULL")


def event_days(events: DataFrame) -> DataFrame:
    """Count the records per person, concept and day."""
    by_day = events.groupBy("domain_id", "person_id", "concept_id", "event_date")
    return by_day.agg(F.count("*").alias("n_records"))


def first_events(events: DataFrame, **aggregates: str) -> DataFrame:
    """Deduplicate events on all columns except `event_date`, keeping the earliest date.

    Labelling only needs the earliest event. Keyword arguments add SQL aggregates for each group.
    """
    keys = [name for name in events.columns if name != "event_date"]
    extra_aggs = (F.expr(sql).alias(name) for name, sql in aggregates.items())
    return events.groupBy(*keys).agg(
        F.min("event_date").alias("event_date"), *extra_aggs
    )


def first_events_by_person(
    events: DataFrame, min_partitions: int, **aggregates: str
) -> DataFrame:
    """Compute `first_events`, then repartition by person, using at least `min_partitions` for both.

    Events are first repartitioned by person and concept. This limits the keys per task regardless
    of file split size or the session's partition count. It also avoids skew: a person with many
    records stays spread across partitions until reduced to one row per concept.
    """
    partitioned = repartition_at_least(
        events, min_partitions, "person_id", "concept_id"
    )
    return repartition_at_least(
        first_events(partitioned, **aggregates), min_partitions, "person_id"
    )


def person_concepts(events: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """Return distinct person/concept pairs, optionally restricted to `people`."""
    pairs = events.select("person_id", *CONCEPT_KEY).distinct()
    # A semi join would be pushed below the aggregation and skewed by people with many records.
    return (
        pairs if people is None else pairs.join(people.select("person_id"), "person_id")
    )
