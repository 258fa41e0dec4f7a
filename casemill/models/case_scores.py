"""Score each person's probability of being a case from concepts outside the case definition.

A model has two parts. Each non-defining concept has a weight: the log odds ratio of its training
cases to its training controls, shrunk towards zero for small counts. A logistic calibration then
maps a person's total weight, number of non-defining concepts, age and sex to a probability.

People in the training set are scored with leave-one-out weights. Otherwise rare concepts would
leak the person's own label, and mislabelled controls could not be detected.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions import bitsets
from casemill.kernels.logistic import fit_histogram
from casemill.kernels.weights import shrunk_log_odds
from casemill.models.evaluation import (
    FOLD,
    HAS_ENOUGH_LABELS,
    IS_HELD_OUT,
    auc_per_phenotype,
)
from casemill.operators.cohorts import status
from casemill.operators.counts import block_counts, concept_counts
from casemill.operators.events import CONCEPT_KEY
from casemill.operators.people import is_female
from casemill.operators.study import BLOCK_KEY, Study
from casemill.plans.broadcasts import broadcast_if_small
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import bind_kernel
from casemill.sources.delimited import NOT_AVAILABLE, write_tsv
from casemill.sources.tables import Table

log = logging.getLogger(__name__)

# Smoothing prior per concept: the pseudocount of the minority label, added at the base rate.
_PRIOR_PEOPLE = 5.0

_CALIBRATION_PENALTY = 0.5

# Feature name -> (SQL expression, bin width). Binning applies to calibration fitting, not scoring.
_FEATURES = {
    "evidence": ("weight / sqrt(n_outside + 1)", 0.125),
    "volume": ("ln(n_outside + 1)", 0.5),
    "age": ("(coalesce(age_at_consent, 50) - 50D) / 20", 0.5),
    "sex": ("double(is_female)", 1.0),
}

_WEIGHT_KEY = [*CONCEPT_KEY, "block"]


def _compute_concept_weights(
    study: Study,
    person_concepts: DataFrame,
    train_labels: DataFrame,
    label_totals: DataFrame,
) -> DataFrame:
    """Compute `weights` per concept and block.

    Each slot has three weights: full sample, leave-one-case-out and leave-one-control-out.
    """
    counts = (
        concept_counts(person_concepts, train_labels)
        .join(study.case_index(), _WEIGHT_KEY, "left")
        .fillna(0, "as_case")
        .join(label_totals, "block")
    )
    schema = "block int, domain_id string, concept_id bigint, weights array<float>"
    return counts.mapInArrow(bind_kernel(shrunk_log_odds, prior=_PRIOR_PEOPLE), schema)


def _weigh(
    study: Study, person_concepts: DataFrame, labels: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add each person's `n_concepts` and per-slot `weight` and `n_inside` arrays to `labels`."""
    train_labels = labels.selectExpr(
        *BLOCK_KEY,
        *(f"if({IS_HELD_OUT}, 0L, {name}) AS {name}" for name in ("cases", "controls")),
    )
    weight_sql = "get(weights, 3 * {bit} + (getbit(cases, {bit}) | getbit(controls, {bit}) << 1))"
    by_person = person_concepts.repartition("person_id").sortWithinPartitions(
        "person_id"
    )
    weight_sums = (
        by_person.join(train_labels.hint("merge"), "person_id")
        .join(broadcast_if_small(weights), _WEIGHT_KEY)
        .groupBy(*BLOCK_KEY)
        .agg(F.expr(f"{bitsets.sum_per_bit(weight_sql)} AS weight"))
    )
    defining_counts = (
        by_person.join(study.index.where("as_case != 0"), CONCEPT_KEY)
        .groupBy(*BLOCK_KEY)
        .agg(F.expr(f"{bitsets.count_per_bit('as_case')} AS n_inside"))
    )
    total_counts = by_person.groupBy("person_id").agg(F.count("*").alias("n_concepts"))
    return (
        labels.join(total_counts, "person_id", "left")
        .join(weight_sums, BLOCK_KEY, "left")
        .join(defining_counts, BLOCK_KEY, "left")
    )


def _build_features(person_weights: DataFrame, slots: DataFrame) -> DataFrame:
    """Return one row per person and slot in `slots`, with `fold`, `status` and the features."""
    return (
        bitsets.explode_slot_arrays(person_weights, "weight", "n_inside")
        .join(slots, "slot")
        .fillna(0, ["weight", "n_inside", "n_concepts"])
        .withColumns(
            {"n_outside": F.expr("n_concepts - n_inside"), "is_female": is_female()}
        )
        .withColumns({name: F.expr(sql) for name, (sql, _) in _FEATURES.items()})
        .withColumns({"fold": F.expr(FOLD), "status": status()})
    )


def _fit_calibrations(features: DataFrame) -> DataFrame:
    """Fit `coefficients` per slot on a histogram, whose size is bounded by the feature ranges."""
    bins = (
        f"rint({name} / {width}D) * {width}D AS {name}"
        for name, (_, width) in _FEATURES.items()
    )
    histogram = (
        features.where("fold = 'train' AND status IS NOT NULL")
        .groupBy("slot", *map(F.expr, bins))
        .agg(
            F.expr("count_if(status = 1) AS n_cases"),
            F.expr("count_if(status = 0) AS n_controls"),
        )
    )
    kernel = bind_kernel(
        fit_histogram, features=list(_FEATURES), penalty=_CALIBRATION_PENALTY
    )
    return histogram.groupBy("slot").applyInPandas(
        kernel, "slot int, coefficients array<double>"
    )


def score_cases(study: Study, output: str) -> DataFrame:
    """Compute a `case_score` per eligible person for each phenotype with enough training labels.

    The models are saved to `output/weights` and `output/calibrations` and read back for scoring.
    Each model's AUC on the test fold is written to `output/test_auc`.
    """
    person_concepts = study.first_events()
    labels = study.kept_labels("sex_at_birth", "age_at_consent", events=person_concepts)
    train_labels = labels.where(f"NOT {IS_HELD_OUT}")
    label_totals = broadcast_if_small(block_counts(train_labels))
    slot_counts = bitsets.explode_slot_arrays(
        label_totals, "n_cases", "n_controls"
    ).where(HAS_ENOUGH_LABELS)

    weights = Table(study.spark, f"{output}/weights")
    weights.replace(
        _compute_concept_weights(study, person_concepts, train_labels, label_totals)
    )
    person_weights = checkpoint(_weigh(study, person_concepts, labels, weights.read()))
    calibrations = Table(study.spark, f"{output}/calibrations")
    coefficients = _fit_calibrations(
        _build_features(person_weights, slot_counts.select("slot"))
    )
    calibrations.replace(study.panel.names().join(coefficients, "slot"))

    products = (
        f"coefficients[{i}] * {name}" for i, name in enumerate(_FEATURES, start=1)
    )
    score_sql = (
        f"1 / (1 + exp(-(coefficients[0] + {' + '.join(products)}))) AS case_score"
    )
    scored = _build_features(person_weights, broadcast_if_small(calibrations.read()))
    scored = scored.selectExpr("phenotype_id", "person_id", "fold", "status", score_sql)

    test_auc = auc_per_phenotype(scored.where("fold = 'test'"), "case_score")
    write_tsv(test_auc, f"{output}/test_auc", null=NOT_AVAILABLE)
    log.info("Test AUC of each case model is in %s/test_auc", output)
    return scored
