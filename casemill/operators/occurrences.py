"""Compute when and how often each person's events match a criterion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.bitsets import explode_bitset
from casemill.functions.dates import age_at
from casemill.functions.reshaping import stack
from casemill.operators.events import first_events_by_person, join_concepts
from casemill.operators.evidence import ROLE_SETS, EvidenceSpec
from casemill.operators.study import BLOCK_KEY, Study
from casemill.plans.broadcasts import Sized
from casemill.plans.parallel import repartition_at_least, estimate_task_count


def _explode_criteria(df: DataFrame) -> DataFrame:
    """Explode the index's role bitsets into one row per `role` and `slot`."""
    unpivot_sql = stack(
        [(f"'{role}'", name) for role, name in ROLE_SETS.items()], "role", "phenotypes"
    )
    return explode_bitset(df.selectExpr("*", unpivot_sql), "phenotypes")


def match_concept_sets(
    events: DataFrame, concept_sets: Sized, people: DataFrame
) -> DataFrame:
    """Join each person's first event per concept to the matching rows of `concept_sets`.

    The result is restricted to `people` and includes their columns. It is partitioned by person
    before the join fans out, so grouping by person and set needs no shuffle if the sets can be
    broadcast.
    """
    n_tasks = estimate_task_count(events)
    first_events = first_events_by_person(
        join_concepts(events, concept_sets, "left_semi"), n_tasks
    )
    # Repartition both sides, or the join would fall back to the existing partitioning of `people`.
    people = repartition_at_least(people, n_tasks, "person_id")
    return join_concepts(first_events.join(people, "person_id"), concept_sets)


def matching_events(study: Study) -> DataFrame:
    """Return each dated event once per matching `slot` and `role`, keeping duplicates."""
    matched = _explode_criteria(study.indexed_events())
    return matched.select(
        "slot", "role", "domain_id", "person_id", "concept_id", "event_date"
    )


def matching_days(study: Study, n_tasks: int | None = None) -> DataFrame:
    """Return the distinct dates on which each person matches each criterion.

    Dates are deduplicated while phenotypes are still packed in bitsets, so rows are exploded only
    after the last shuffle. Events are repartitioned by person and date before the index join,
    which avoids skew from people with many records and avoids holding an entire file split's dates
    in memory. By default, `n_tasks` is estimated from the size of the events.
    """
    n_tasks = n_tasks or estimate_task_count(study.prepare().events)
    events = repartition_at_least(
        study.events_in_use(), n_tasks, "person_id", "event_date"
    )
    daily_matches = (
        study.indexed_events(events)
        .groupBy(*BLOCK_KEY, "domain_id", "event_date")
        .agg(*(F.bit_or(name).alias(name) for name in ROLE_SETS.values()))
    )
    matched = _explode_criteria(
        repartition_at_least(daily_matches, n_tasks, "person_id").sortWithinPartitions(
            "person_id"
        )
    )
    return matched.select("slot", "role", "domain_id", "person_id", "event_date")


def occurrence_summary(study: Study) -> DataFrame:
    """Compute the first and last date and age, and distinct date count, per criterion and person.

    Ineligible people are included. `dob` and the ages are null for people missing from the store's
    demographics table.
    """
    birth_dates = study.prepare().store["demographics"].select("person_id", "dob")
    n_tasks = max(estimate_task_count(study.events), estimate_task_count(birth_dates))
    summary = (
        matching_days(study, n_tasks)
        .groupBy("slot", "role", "domain_id", "person_id")
        .agg(
            F.min("event_date").alias("min_date"),
            F.max("event_date").alias("max_date"),
            F.count("*").alias("n_dates"),
        )
    )
    # Use a shuffle hash join; a sort-merge join would buffer and sort each partition's summaries.
    birth_dates = repartition_at_least(birth_dates, n_tasks, "person_id").hint(
        "shuffle_hash"
    )
    return summary.join(birth_dates, "person_id", "left").select(
        "slot",
        "role",
        "domain_id",
        "person_id",
        "dob",
        "min_date",
        "max_date",
        age_at("min_date").alias("min_age"),
        age_at("max_date").alias("max_age"),
        "n_dates",
    )


def compute_onsets(study: Study) -> DataFrame:
    """Compute each eligible person's first case event date and age per slot, across domains."""
    grouped = explode_bitset(study.matches(), "as_case").groupBy(
        "slot", "person_id", "dob"
    )
    onsets = grouped.agg(F.min("event_date").alias("first_date"))
    return onsets.withColumn("onset_age", age_at("first_date")).drop("dob")


def build_case_histories(study: Study) -> DataFrame:
    """Return each case's `ancestry`, `first_date`, `onset_age` and `n_dates` with a case event.

    Eligible people's events are repartitioned by person and date before the index join fans out,
    which limits the dates each task holds and avoids skew from people with many records. Daily
    evidence is aggregated to one row per person and block, across all domains and age bounds.
    """
    n_tasks = estimate_task_count(study.prepare().events)
    people = study.people_lookup.select("person_id", "ancestry", "dob")
    events = study.events_in_use().join(people, "person_id")
    partitioned_events = repartition_at_least(
        events, n_tasks, "person_id", "event_date"
    )
    daily_evidence = (
        study.indexed_events(partitioned_events.withColumn("age", age_at("event_date")))
        .groupBy(*BLOCK_KEY, "ancestry", "dob", "event_date")
        .agg(EvidenceSpec().evidence().alias("day"))
    )
    case_days = study.with_cases(
        repartition_at_least(daily_evidence, n_tasks, "person_id"), parts="day"
    ).selectExpr(
        *BLOCK_KEY,
        "ancestry",
        "dob",
        "event_date",
        "day.case_event & cases AS phenotypes",
    )
    return (
        explode_bitset(case_days, "phenotypes")
        .groupBy(*BLOCK_KEY, "slot", "ancestry", "dob")
        .agg(F.min("event_date").alias("first_date"), F.count("*").alias("n_dates"))
        .withColumn("onset_age", age_at("first_date"))
        .select("slot", "person_id", "ancestry", "first_date", "onset_age", "n_dates")
    )
