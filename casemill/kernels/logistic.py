"""Ridge-penalised logistic regression using Newton's method, vectorised across models.

The loss, gradient and Hessian are sums over people. `compute_moments` concatenates them into one
row per model, so partial results from different partitions can be merged by addition.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from casemill.kernels.bits import BITS, to_indicator_matrix

_MAX_STEPS = 200

# Convergence is quadratic: a relative Newton step this small leaves an error of about its square.
_RELATIVE_TOLERANCE = 5e-4
_ABSOLUTE_TOLERANCE = 5e-7


def compute_moments(
    design_matrix: np.ndarray,
    cases: np.ndarray,
    controls: np.ndarray,
    betas: np.ndarray,
) -> np.ndarray:
    """Compute the log loss, gradient and upper triangle of the Hessian for each row of `betas`.

    `cases` and `controls` hold the number of people per design matrix row and model.
    """
    log_odds = design_matrix @ betas.T
    softplus = np.logaddexp(0, log_odds)
    n_people = cases + controls
    case_prob = np.exp(log_odds - softplus)
    row_idx, col_idx = np.triu_indices(design_matrix.shape[1])
    loss = (n_people * softplus - cases * log_odds).sum(axis=0)
    gradient = (n_people * case_prob - cases).T @ design_matrix
    hessian = (n_people * case_prob * np.exp(-softplus)).T @ (
        design_matrix[:, row_idx] * design_matrix[:, col_idx]
    )
    return np.column_stack([loss, gradient, hessian])


def _compute_newton_steps(
    moments: np.ndarray, betas: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Compute each model's Newton step for the penalised loss at `betas`."""
    n_terms = betas.shape[1]
    row_idx, col_idx = np.triu_indices(n_terms)
    hessian = np.empty((len(betas), n_terms, n_terms))
    hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = moments[
        :, 1 + n_terms :
    ]
    gradient = moments[:, 1 : 1 + n_terms] + 2 * ridge * betas
    return -np.linalg.solve(hessian + np.diag(2 * ridge), gradient[..., None])[..., 0]


def minimise_log_loss(
    moments_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    base_odds: np.ndarray,
    n_terms: int,
    penalty: float,
) -> np.ndarray:
    """Fit each model's coefficients by minimising log loss plus `penalty` times their sum of squares.

    The first term is the intercept, which is not penalised. `moments_fn(models, betas)` makes one
    pass over the data for the unconverged models. A step that increases the loss is halved.
    """
    ridge = np.r_[0, np.full(n_terms - 1, penalty)]
    best_betas = np.zeros((len(base_odds), n_terms))
    best_betas[:, 0] = np.log(base_odds)
    best_loss = np.full(len(best_betas), np.inf)
    step = np.zeros_like(best_betas)
    active_idx = np.arange(len(best_betas))
    for _ in range(_MAX_STEPS):
        if not len(active_idx):
            return best_betas + step
        candidate_betas = best_betas[active_idx] + step[active_idx]
        moments = moments_fn(active_idx, candidate_betas)
        loss = moments[:, 0] + (ridge * candidate_betas**2).sum(axis=1)
        improved = loss <= best_loss[active_idx] * (1 + 1e-12)
        improved_idx = active_idx[improved]
        best_betas[improved_idx], best_loss[improved_idx] = (
            candidate_betas[improved],
            loss[improved],
        )
        step[improved_idx] = _compute_newton_steps(
            moments[improved], candidate_betas[improved], ridge
        )
        step[active_idx[~improved]] /= 2
        within_tolerance = (
            np.abs(step[active_idx])
            <= _RELATIVE_TOLERANCE * np.abs(best_betas[active_idx])
            + _ABSOLUTE_TOLERANCE
        )
        active_idx = active_idx[~(improved & within_tolerance.all(axis=1))]
    raise RuntimeError(f"{len(active_idx)} logistic models did not converge")


def partition_moments(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray, betas: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the moments of the models in `slots` over one partition.

    Input rows contain `block`, the `cases` and `controls` bitsets, and the `terms` array. The
    output is flattened to `place` (the flat index) and `value`.
    """
    total_moments = None
    for batch in batches:
        design_matrix = (
            batch["terms"].flatten().to_numpy().reshape(batch.num_rows, betas.shape[1])
        )
        blocks = batch["block"].to_numpy()
        for block in np.intersect1d(blocks, slots // BITS):
            row_mask, model_mask = blocks == block, slots // BITS == block
            cases, controls = (
                to_indicator_matrix(batch[column].to_numpy()[row_mask])[
                    :, slots[model_mask] % BITS
                ]
                for column in ("cases", "controls")
            )
            moments = compute_moments(
                design_matrix[row_mask], cases, controls, betas[model_mask]
            )
            if total_moments is None:
                total_moments = np.zeros((len(slots), moments.shape[1]))
            total_moments[model_mask] += moments
    if total_moments is not None:
        yield pa.record_batch(
            {"place": np.arange(total_moments.size), "value": total_moments.ravel()}
        )


def fit_histogram(
    cells: pd.DataFrame, features: list[str], penalty: float
) -> pd.DataFrame:
    """Fit one slot's `coefficients` (intercept first) from `n_cases` and `n_controls` per bin."""
    cells = cells.sort_values(features)
    design_matrix = np.column_stack(
        [np.ones(len(cells)), cells[features].to_numpy(float)]
    )
    cases, controls = (
        cells[[column]].to_numpy(float) for column in ("n_cases", "n_controls")
    )
    (betas,) = minimise_log_loss(
        lambda models, betas: compute_moments(design_matrix, cases, controls, betas),
        cases.sum(axis=0) / controls.sum(axis=0),
        design_matrix.shape[1],
        penalty,
    )
    return pd.DataFrame({"slot": [cells["slot"].iloc[0]], "coefficients": [betas]})
