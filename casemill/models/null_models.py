"""Covariate-only logistic regression per phenotype, the null model for an association scan.

All phenotypes share the covariates, so one pass over the data computes a Newton step for every
model. Only per-task partial sums are shuffled: 105 values per model, regardless of cohort size.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.kernels.logistic import minimise_log_loss, partition_moments
from casemill.models.evaluation import HAS_ENOUGH_LABELS
from casemill.operators.counts import status_counts
from casemill.operators.people import COMPONENTS, covariates
from casemill.operators.study import LABEL_SETS, Study
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import bind_kernel

TERMS = ("intercept", "age_at_consent", "is_female", *COMPONENTS)

# Weak regularization to keep coefficients finite for constant or perfectly separating covariates.
PENALTY = 0.005

# Limits the coefficients sent to executors and the sums collected in each pass to a few MB.
_BLOCKS_PER_FIT = 64


def _fit_coefficients(train_df: DataFrame) -> DataFrame:
    """Fit coefficients for the slots in `train_df` that have enough cases and controls."""
    slot_counts = status_counts(train_df).where(HAS_ENOUGH_LABELS).toArrow()
    slots, n_cases, n_controls = (
        slot_counts[c].to_numpy() for c in ("slot", "n_cases", "n_controls")
    )

    def compute_moments(model_indices: np.ndarray, betas: np.ndarray) -> np.ndarray:
        kernel = bind_kernel(partition_moments, slots=slots[model_indices], betas=betas)
        partial_sums = train_df.mapInArrow(kernel, "place bigint, value double")
        sums = (
            partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        )
        return sums.sort_by("place")["value"].to_numpy().reshape(len(model_indices), -1)

    coefficients = minimise_log_loss(
        compute_moments, n_cases / n_controls, len(TERMS), PENALTY
    )
    result_columns = {
        "slot": slots.repeat(len(TERMS)),
        "term": pa.array(TERMS * len(slots), pa.string()),
        "coefficient": coefficients.ravel(),
        "n_cases": n_cases.repeat(len(TERMS)),
        "n_controls": n_controls.repeat(len(TERMS)),
    }
    return train_df.sparkSession.createDataFrame(pa.table(result_columns))


def fit_null_models(study: Study, ancestry_preds: DataFrame) -> DataFrame:
    """Fit the null models and return one row per fitted phenotype and term.

    People with a missing covariate are excluded.
    """
    people = covariates(study.prepare().people, ancestry_preds).dropna()
    terms_sql = f"array(1D, {', '.join(TERMS[1:])}) AS terms"
    labels = study.cohorts(people).selectExpr("block", *LABEL_SETS, terms_sql)
    train_df = checkpoint(labels.hint("rebalance"))
    batch_results = (
        _fit_coefficients(
            train_df.where(F.col("block").between(start, start + _BLOCKS_PER_FIT - 1))
        )
        for start in range(0, study.panel.n_blocks, _BLOCKS_PER_FIT)
    )
    return study.panel.named(reduce(DataFrame.union, batch_results))
