"""Sparse linear text classifier trained with positive-unlabelled (PU) learning."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import HashIndex, iter_text_slices
from casemill.llm.kernels.descent import Adam
from casemill.llm.kernels.words import WordHasher, count_hashes

# Word prefixes are used as terms alongside whole words, as language-independent stemming.
_STEM_LENGTHS = (4, 6)
# Added to every text's word count so that a single word cannot dominate a very short text.
_SMOOTHING_WORDS = 50
_TF_SCALE_WORDS = 200
_L2_PENALTY = 0.01


class SparseTermMatrix(NamedTuple):
    """Sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Multiply the matrix by a vector of term weights."""
        return np.bincount(self.rows, weights[self.terms] * self.values, n_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Vectoriser:
    """Converts texts to log(1 + tf) features, with term frequency per `_TF_SCALE_WORDS` words."""

    def __init__(self, terms: np.ndarray):
        self._hasher = WordHasher()
        self._index = HashIndex(terms)

    def __call__(self, texts: pa.Array) -> SparseTermMatrix:
        hashes, offsets = self._hasher.words(texts, _STEM_LENGTHS)
        positions, term_ids = self._index.find(hashes.ravel())
        rows = np.searchsorted(offsets, positions // hashes.shape[1], side="right") - 1
        keys, counts = np.unique(rows << 32 | term_ids, return_counts=True)
        tf = counts / (np.diff(offsets)[keys >> 32] + _SMOOTHING_WORDS)
        return SparseTermMatrix(
            keys >> 32, keys & 0xFFFFFFFF, np.log1p(tf * _TF_SCALE_WORDS)
        )


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term in the positive and unlabelled texts."""
    hasher = WordHasher()

    def get_distinct_terms(texts: pa.Array) -> np.ndarray:
        hashes, offsets = hasher.words(texts, _STEM_LENGTHS)
        return count_hashes(hashes.ravel(), offsets * hashes.shape[1]).hashes

    for batch in batches:
        for is_positive in (True, False):
            label_mask = (
                batch["is_positive"].to_numpy(zero_copy_only=False) == is_positive
            )
            for texts in iter_text_slices(batch["text"].filter(label_mask), 2**23):
                postings = np.concatenate(
                    [get_distinct_terms(chunk) for chunk in iter_text_slices(texts)]
                )
                terms, n = np.unique(postings.view(np.int64), return_counts=True)
                counts = {
                    "n_positive": n * is_positive,
                    "n_unlabelled": n * (not is_positive),
                }
                yield pa.record_batch({"term": terms} | counts)


def vectors(batches: Iterator[pa.Array], terms: np.ndarray) -> Iterator[pa.Array]:
    """Yield each text's sparse feature vector as (index into `terms`, value) pairs."""
    vectoriser = Vectoriser(terms)

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = vectoriser(texts)
        entries = pa.StructArray.from_arrays(
            [matrix.terms, matrix.values], ["term", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(matrix.rows, range(len(texts) + 1)), entries
        )

    for batch in batches:
        yield pa.concat_arrays(
            [extract_features(texts) for texts in iter_text_slices(batch)]
        )


def compute_risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the logit gradients for the non-negative PU risk (Kiryo et al., NeurIPS 2017).

    The logistic loss on negatives is estimated as the loss on unlabelled texts minus the expected
    contribution of positives. An estimate below zero indicates overfitting, so its gradient is
    reversed to increase it.
    """
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    if negative_weights @ np.logaddexp(0, logits) < 0:
        return -negative_weights * sigmoid(logits)
    return negative_weights * sigmoid(logits) - positive_weights * sigmoid(-logits)


def train(
    matrix: SparseTermMatrix,
    is_positive: np.ndarray,
    prior: float,
    l1_penalties: np.ndarray,
    n_steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias, with per-term L1 penalties and a small L2 penalty on the weights.

    Weights are non-negative, so padding a text with benign words cannot offset harmful ones. The
    class prior is raised by two standard errors, as an underestimate overfits the positives.
    """
    std_error = prior / np.sqrt(is_positive.sum())
    prior = min(prior + 2 * std_error, (1 + prior) / 2)
    weights = np.zeros(len(l1_penalties))
    bias = np.log([prior / (1 - prior)])
    optimisers = Adam([weights], 0.2, n_steps), Adam([bias], 0.1, n_steps)
    for _ in range(n_steps):
        grad_logits = compute_risk_gradient(
            bias + matrix.times(weights, len(is_positive)), is_positive, prior
        )
        grad_weights = np.bincount(
            matrix.terms, grad_logits[matrix.rows] * matrix.values, len(weights)
        )
        optimisers[0].step(
            [grad_weights + l1_penalties + _L2_PENALTY * std_error * weights]
        )
        optimisers[1].step([grad_logits.sum(keepdims=True)])
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def compute_logit_offset(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> float:
    """Return the offset to subtract from logits, given their `margins` over the decision threshold.

    Logistic loss rewards ever larger logits on positives, letting incidental terms decide the
    prediction. Selects the smallest offset whose estimated error rate is within half a standard
    error of the minimum.
    """
    offsets = np.linspace(0, 8, 33)
    flagged = margins > offsets[:, None]
    recall = flagged[:, is_positive].mean(axis=1)
    errors = flagged[:, ~is_positive].mean(axis=1) + prior * (1 - 2 * recall)
    return offsets[
        np.argmax(errors <= errors.min() + prior / np.sqrt(4 * is_positive.sum()))
    ]


def scores(
    batches: Iterator[pa.Array], terms: np.ndarray, weights: np.ndarray, bias: float
) -> Iterator[pa.Array]:
    """Yield the positive-class probability for each text."""
    vectoriser = Vectoriser(terms)
    for batch in batches:
        raw_scores = [
            vectoriser(texts).times(weights, len(texts))
            for texts in iter_text_slices(batch)
        ]
        yield pa.array(sigmoid(bias + np.concatenate(raw_scores)))
