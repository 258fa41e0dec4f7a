"""Fit and calibrate sparse multinomial logistic regression on small in-memory datasets."""

from itertools import product

import numpy as np

from casemill.llm.kernels.descent import Adam


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_softmax(
    features: np.ndarray, counts: np.ndarray, penalty: float = 2e-5, n_steps: int = 500
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an L1-regularised model to per-row class counts and return its weights and intercepts."""
    frequencies = (counts / counts.sum()).astype(np.float32)
    weights = np.zeros((features.shape[1], counts.shape[1]), np.float32)
    intercepts = np.zeros(counts.shape[1], np.float32)
    optimiser = Adam([weights, intercepts], rate=0.3, n_steps=n_steps)
    for _ in range(n_steps):
        errors = (
            softmax(features @ weights + intercepts) * frequencies.sum(axis=1)[:, None]
            - frequencies
        )
        gradients = features.T @ errors
        signs = np.sign(weights)
        l1_subgradients = np.where(
            signs == 0, -gradients.clip(-penalty, penalty), signs * penalty
        )
        optimiser.step([gradients + l1_subgradients, errors.sum(axis=0)])
        weights[
            (weights * signs < 0) | ((signs == 0) & (abs(gradients) <= penalty))
        ] = 0
    return weights, intercepts


def calibrate(logits: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and class 0 bias that minimise log loss on held-out rows."""
    is_first_class = np.arange(logits.shape[1]) == 0

    def log_loss(params: tuple[float, float]) -> float:
        return -(
            counts
            * np.log(softmax(logits * params[0] + is_first_class * params[1]) + 1e-12)
        ).sum()

    scale, bias = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9)), key=log_loss
    )
    return scale, is_first_class * bias
