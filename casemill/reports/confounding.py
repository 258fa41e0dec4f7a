"""Reports on potential confounders: case-control differences outside the phenotype definition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.bitsets import contains, explode_bitset, explode_slot_arrays
from casemill.functions.reshaping import stack
from casemill.operators.cohorts import LABELLED
from casemill.operators.counts import concept_counts, status_counts
from casemill.operators.events import (
    CONCEPT_KEY,
    UNKNOWN_SITE,
    filter_dated_events,
    person_concepts,
)
from casemill.operators.people import is_female
from casemill.operators.store import EVENT_COLUMNS
from casemill.operators.study import Study
from casemill.plans.broadcasts import broadcast_if_small
from casemill.plans.checkpoints import checkpoint

_BALANCE_COVARIATES = ["age_at_consent", "is_female", "n_event_days"]


def case_control_balance(study: Study) -> DataFrame:
    """Compute means and standardised mean differences of age, sex and event days per phenotype."""
    first_events = study.first_events(days="collect_set(event_date)")
    days = first_events.select("person_id", F.explode("days").alias("day")).groupBy(
        "person_id"
    )
    days = days.agg(F.count_distinct("day").alias("n_event_days"))
    people = study.people.join(days, "person_id", "left").fillna(0, "n_event_days")
    moments = [
        F.expr(f"{function}({name}) AS {function}_{name}")
        for name in _BALANCE_COVARIATES
        for function in ("count", "avg", "var_samp")
    ]
    unpivot_expr = stack(
        [
            (f"'{name}'", f"count_{name}", f"avg_{name}", f"var_samp_{name}")
            for name in _BALANCE_COVARIATES
        ],
        "covariate",
        "n",
        "mean",
        "variance",
    )
    cohorts = study.cohorts(
        people.withColumn("is_female", is_female()), first_events.drop("days")
    )
    cohort_stats = (
        explode_bitset(cohorts, LABELLED)
        .groupBy("slot", contains("cases").alias("is_case"))
        .agg(*moments)
        .selectExpr("slot", "is_case", unpivot_expr)
    )
    balance = cohort_stats.groupBy("slot", "covariate").agg(
        F.expr("max(n) FILTER (WHERE is_case) AS n_cases"),
        F.expr("max(n) FILTER (WHERE NOT is_case) AS n_controls"),
        F.expr("max(mean) FILTER (WHERE is_case) AS mean_cases"),
        F.expr("max(mean) FILTER (WHERE NOT is_case) AS mean_controls"),
        F.expr("if(count(variance) = 2, sqrt(avg(variance)), NULL) AS spread"),
    )
    std_difference = F.expr("try_divide(mean_cases - mean_controls, spread)")
    balance = balance.withColumn("std_difference", std_difference).drop("spread")
    return study.panel.completed(balance, covariate=_BALANCE_COVARIATES).fillna(
        0, ["n_cases", "n_controls"]
    )


def get_primary_sites(event_counts: DataFrame) -> DataFrame:
    """Return the site with the most events for each person, breaking ties by lowest `site_code`."""
    return (
        event_counts.where("site_code IS NOT NULL")
        .groupBy("person_id", "site_code")
        .agg(F.sum("n_events").alias("n_events"))
        .groupBy("person_id")
        .agg(F.expr("min(struct(-n_events, site_code)).site_code AS site_code"))
    )


def site_case_rates(study: Study, flagged_events: DataFrame) -> DataFrame:
    """Compare observed and expected cases per primary site, adjusting for ancestry and sex."""
    event_counts = checkpoint(
        flagged_events.where("person_id IS NOT NULL")
        .groupBy("person_id", *CONCEPT_KEY, "site_code")
        .agg(
            F.count_distinct("occurrence_id").alias("n_events"),
            F.expr("min(if(is_standard, event_date, NULL)) AS event_date"),
        )
    )
    people = study.prepare().people.join(
        get_primary_sites(event_counts), "person_id", "left"
    )
    events = filter_dated_events(event_counts).select(*EVENT_COLUMNS)
    cohorts = study.cohorts(people.fillna(UNKNOWN_SITE, "site_code"), events)
    stratum_window = Window.partitionBy("slot", "ancestry", "sex_at_birth")
    n_labelled = F.col("n_cases") + F.col("n_controls")
    case_rate = F.sum("n_cases").over(stratum_window) / F.sum(n_labelled).over(
        stratum_window
    )
    return study.panel.named(
        status_counts(cohorts, "site_code", "ancestry", "sex_at_birth")
        .where(n_labelled > 0)
        .withColumn("expected_cases", n_labelled * case_rate)
        .groupBy("slot", "site_code")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_cases", "n_controls", "expected_cases")
            )
        )
        .withColumn("case_ratio", F.try_divide("n_cases", "expected_cases"))
    )


def outside_concept_counts(
    study: Study, pairs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count cases and controls per slot and concept outside its case criteria, with slot totals."""
    counts = concept_counts(pairs, labels).join(
        study.case_index(), [*CONCEPT_KEY, "block"], "left"
    )
    slot_counts = explode_slot_arrays(counts, "n_cases_with", "n_controls_with")
    non_criteria_counts = slot_counts.where(~contains("coalesce(as_case, 0L)"))
    return non_criteria_counts.join(broadcast_if_small(status_counts(labels)), "slot")


def comorbidity_enrichment(study: Study, min_cases: int = 5) -> DataFrame:
    """Compute 2x2 contingency tables and odds ratios for concepts outside the case criteria.

    Only concepts seen in at least `min_cases` cases are included. The odds ratio adds 0.5 to each
    cell (Haldane-Anscombe correction), so it is defined even when a cell is zero.
    """
    counts = outside_concept_counts(
        study, person_concepts(study.events), study.kept_labels()
    )
    odds_ratio = (
        "(n_cases_with + 0.5D) * (n_controls_without + 0.5D)"
        " / ((n_cases_without + 0.5D) * (n_controls_with + 0.5D))"
    )
    contingency_tables = counts.where(F.col("n_cases_with") >= min_cases).selectExpr(
        "slot",
        "concept_id",
        "domain_id",
        "n_cases_with",
        "n_cases - n_cases_with AS n_cases_without",
        "n_controls_with",
        "n_controls - n_controls_with AS n_controls_without",
    )
    return study.panel.named(
        contingency_tables.withColumn("odds_ratio", F.expr(odds_ratio))
    )
