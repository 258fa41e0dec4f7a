"""Reports on cohort attrition, criteria sensitivity and label changes between data releases."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.bitsets import contains, explode_bitset
from casemill.functions.reshaping import stack
from casemill.operators.cohorts import cohort_set_exprs
from casemill.operators.evidence import EvidenceSpec, aggregate_evidence
from casemill.operators.store import EVENT_COLUMNS
from casemill.operators.study import Study
from casemill.schemas import CONDITION

_ATTRITION_STEPS = {
    "n_base": "eligible",
    "n_with_condition": "with_condition",
    "n_with_procedure": "with_procedure",
    "n_universe": "universe",
    "n_case_candidates": "case_candidates",
    "n_age_ok": "age_ok",
    "n_cases": "cases",
    "n_control_candidates": "control_candidates",
    "n_controls": "controls",
}

# Sensitivity variants either aggregate the events differently or ignore part of the evidence.
_EVIDENCE_SPECS = {
    "as_defined": EvidenceSpec(),
    "no_case_proc": EvidenceSpec(case_where=f"domain_id = '{CONDITION.name}'"),
    "no_age_bounds": EvidenceSpec(age_bounds=False),
    "no_descendants": EvidenceSpec(where="is_seed"),
}
_IGNORED_RULES = {
    "no_universe": ("needs_condition", "needs_procedure"),
    "no_universe_excl": ("universe_excl",),
    "no_case_excl": ("case_excl",),
    "no_ctrl_excl": ("ctrl_excl",),
}


def compute_attrition(study: Study) -> DataFrame:
    """Count the people remaining after each rule, per phenotype."""
    aggs = (
        F.count_if(contains(cohort)).alias(name)
        for name, cohort in _ATTRITION_STEPS.items()
    )
    counts = explode_bitset(study.cohorts(), "eligible").groupBy("slot").agg(*aggs)
    return study.panel.completed(counts).fillna(0)


def criteria_sensitivity(study: Study) -> DataFrame:
    """Count cases, controls and changed labels when dropping one criterion at a time.

    All eight variants come from one pass over the events. The study must have `mark_seeds` set.
    """
    variants = {name: cohort_set_exprs(name) for name in _EVIDENCE_SPECS}
    variants |= {
        name: cohort_set_exprs("as_defined", ignored)
        for name, ignored in _IGNORED_RULES.items()
    }
    baseline = variants["as_defined"]
    bitset_exprs = {}
    for name, cohorts in variants.items():
        diffs = (
            f"(({cohorts[status]}) ^ ({baseline[status]}))"
            for status in ("cases", "controls")
        )
        bitset_exprs[f"{name}_cases"] = cohorts["cases"]
        bitset_exprs[f"{name}_controls"] = cohorts["controls"]
        bitset_exprs[f"{name}_changed"] = " | ".join(diffs)

    bitsets = study.beside_people(
        aggregate_evidence(study.matches(), **_EVIDENCE_SPECS)
    ).selectExpr(
        "block", "eligible", *(f"{sql} AS {name}" for name, sql in bitset_exprs.items())
    )
    unpivot_expr = stack(
        [(f"'{v}'", f"{v}_cases", f"{v}_controls", f"{v}_changed") for v in variants],
        "variant",
        "n_cases",
        "n_controls",
        "n_changed",
    )
    counts = (
        explode_bitset(bitsets, "eligible")
        .groupBy("slot")
        .agg(*(F.count_if(contains(name)).alias(name) for name in bitset_exprs))
        .selectExpr("slot", unpivot_expr)
    )
    return study.panel.completed(counts, variant=list(variants)).fillna(0)


def release_changes(study: Study, events: DataFrame, cutoff: datetime) -> DataFrame:
    """Count people by label transition between two data releases.

    `events` are the study's events with `received_at`. The earlier release contains those received
    before `cutoff`, a UTC timestamp. Both releases are labelled in one pass.
    """
    released_expr = (
        f"received_at < TIMESTAMP_NTZ '{cutoff:%Y-%m-%d %H:%M:%S.%f}' AS was_released"
    )
    matches = study.matches(events.selectExpr(*EVENT_COLUMNS, released_expr))
    specs = {"old": EvidenceSpec(where="was_released"), "new": EvidenceSpec()}
    bitset_exprs = (
        f"{cohort_set_exprs(release)[status]} AS {release}_{status}"
        for release in specs
        for status in ("cases", "controls")
    )
    bitsets = study.beside_people(aggregate_evidence(matches, **specs)).selectExpr(
        "*", *bitset_exprs
    )
    labels = (
        F.when(contains(f"{release}_cases"), "case")
        .when(contains(f"{release}_controls"), "control")
        .otherwise("missing")
        .alias(f"{release}_label")
        for release in specs
    )
    transitions = explode_bitset(bitsets, "eligible").groupBy("slot", *labels)
    return study.panel.named(transitions.agg(F.count("*").alias("n_people")))
