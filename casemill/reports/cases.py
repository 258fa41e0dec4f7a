"""Reports on case and control cohorts and their supporting evidence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.bitsets import contains, explode_bitset
from casemill.functions.dates import age_at
from casemill.operators.events import CONCEPT_KEY, first_events_by_person
from casemill.operators.occurrences import build_case_histories
from casemill.operators.study import BLOCK_KEY, Study
from casemill.plans.broadcasts import materialize_with_size
from casemill.plans.parallel import estimate_task_count
from casemill.plans.skew import replicated_join


def control_cohort(study: Study) -> DataFrame:
    """Return each control with the last date and age at which they were observed unaffected."""
    first_events = study.first_events(last_date="max(event_date)")
    last_seen = first_events.groupBy("person_id").agg(
        F.max("last_date").alias("last_date")
    )
    people = study.people.join(last_seen, "person_id", "left")
    people = people.withColumn("last_age", age_at("last_date"))
    controls = explode_bitset(
        study.cohorts(people, first_events.drop("last_date")), "controls"
    )
    return study.panel.named(
        controls.select("slot", "person_id", "ancestry", "last_date", "last_age")
    )


def _case_concepts(study: Study, **aggregates: str) -> DataFrame:
    """Return one row per case and matching concept, with its `first_date` and the `onset_date`.

    `aggregates` are additional SQL aggregates over the concept's events. Each case is one window
    partition, with at most one row per vocabulary concept.
    """
    concepts = first_events_by_person(
        study.events_in_use(), estimate_task_count(study.events), **aggregates
    )
    matched = study.with_cases(study.match_reduced(concepts))
    matched = matched.withColumnRenamed("event_date", "first_date")
    window = Window.partitionBy(*BLOCK_KEY, "slot")
    return explode_bitset(matched, "as_case & cases").withColumns(
        {
            "onset_date": F.min("first_date").over(window),
            "n_concepts": F.count("*").over(window),
        }
    )


def case_evidence(study: Study, concept: DataFrame) -> DataFrame:
    """Return an audit trail of every concept and date on which a case matched the definition."""
    # The set size is bounded by the number of calendar days, regardless of the record count.
    evidence = _case_concepts(study, days="collect_set(event_date)")
    concept_ids = study.case_index().select("concept_id")
    names = concept.select("concept_id", "concept_name").join(
        concept_ids, "concept_id", "left_semi"
    )
    return study.panel.named(
        replicated_join(
            evidence,
            materialize_with_size(names),
            ["concept_id"],
            F.col("person_id"),
            "left",
        )
        .withColumn("event_date", F.explode("days"))
        .select(
            "slot",
            "person_id",
            *CONCEPT_KEY,
            "event_date",
            "concept_name",
            contains("as_case_seed").alias("is_seed"),
            F.expr("event_date = onset_date AS is_first"),
        )
    )


def concept_contribution(study: Study) -> DataFrame:
    """Count the cases each concept matches, sets the onset date of, or is the sole evidence for."""
    window = Window.partitionBy(*BLOCK_KEY, "slot")
    concept_key = F.struct(*CONCEPT_KEY)
    counts = (
        _case_concepts(study)
        .withColumn("counts_case", concept_key == F.min(concept_key).over(window))
        .groupBy("slot", *CONCEPT_KEY)
        .agg(
            F.count("*").alias("n_cases"),
            F.expr("count_if(first_date = onset_date) AS n_first"),
            F.expr("count_if(n_concepts = 1) AS n_only"),
            F.count_if("counts_case").alias("n_counted"),
        )
    )
    total_cases = F.sum("n_counted").over(Window.partitionBy("slot"))
    shares = counts.withColumn("case_share", F.col("n_cases") / total_cases)
    return study.panel.named(shares.drop("n_counted"))


def onset_age_profile(study: Study) -> DataFrame:
    """Compute exact onset age quartiles and single-date case counts per phenotype and ancestry.

    Ages have one-day granularity, so the quartiles come from a histogram whose size does not grow
    with the number of cases.
    """
    histogram = (
        build_case_histories(study)
        .groupBy("slot", "ancestry", "onset_age")
        .agg(F.count("*").alias("n"), F.expr("count_if(n_dates = 1) AS n_single_date"))
    )
    quartiles = F.percentile("onset_age", [0.25, 0.5, 0.75], F.col("n"))
    return study.panel.named(
        histogram.groupBy("slot", "ancestry").agg(
            F.sum("n").alias("n_cases"),
            F.sum("n_single_date").alias("n_single_date"),
            F.expr("sum(onset_age * n) / sum(n) AS mean_age"),
            F.min("onset_age").alias("min_age"),
            quartiles[0].alias("q1_age"),
            quartiles[1].alias("median_age"),
            quartiles[2].alias("q3_age"),
            F.max("onset_age").alias("max_age"),
        )
    )
