"""Latent class models for the cases of many phenotypes, fitted by expectation-maximisation (EM).

Each class has its own mean onset age and its own *markers*: the concepts that are significantly
enriched in it. All other concepts have the same proportions in every class. The model conditions on
each case's concept count; otherwise the classes would cluster people by record volume.

A *term* is a (phenotype, concept) pair. An EM step needs only additive sufficient statistics, per
term and per phenotype, so the `tally` results of different partitions can simply be summed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# During warm-up all concepts contribute, differences are sharpened and no class is pruned, so that
# weak structure can emerge.
_WARMUP_STEPS = 12
_WARMUP_SHARPNESS = 1.5
_STEPS_PER_SIZE = 3
_WARMUP_PRIOR_CASES = 3.0
_PRIOR_CASES = 0.1

# Variance floor that stops classes from merely fitting the shape of the onset age distribution.
_MIN_AGE_VARIANCE = 100.0

# The baseline class has no markers. It absorbs cases with no distinguishing features, and starts
# with half of all cases.
_BASELINE_CLASS = 0

_EPSILON = 1e-9
_N_SUFFICIENT_STATS = 7

# Subtracted from the log odds of an inactive class.
_EXCLUSION_PENALTY = 1e9

# Small enough for the arrays of an EM step to fit in the CPU cache.
_CASES_PER_BATCH = 2048


@dataclass(frozen=True)
class TermLayout:
    """The phenotype `slots` in ascending order, and the number of terms in each."""

    slots: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The phenotype index of each term."""
        return np.repeat(np.arange(len(self.slots)), self.sizes)

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each phenotype's first term."""
        return np.cumsum(self.sizes) - self.sizes

    @property
    def n_places(self) -> int:
        """The number of sufficient statistic rows: one per term, then a fixed set per phenotype."""
        return self.sizes.sum() + _N_SUFFICIENT_STATS * len(self.slots)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-term rows by phenotype."""
        return _sum_segments(values, self.sizes)

    def locate(self, slot: int) -> tuple[int, slice]:
        """Return a phenotype's index and the slice that covers its terms."""
        index = np.searchsorted(self.slots, slot)
        return index, slice(self.starts[index], self.starts[index] + self.sizes[index])


@dataclass
class MixtureParams:
    """Mixture parameters, with one column per class.

    A case's log odds are the sum of the `weights` of its terms, plus the dot product of the
    phenotype's four `coefficients` with (1, concept count, onset age, onset age squared).
    """

    terms: TermLayout
    weights: np.ndarray
    coefficients: np.ndarray
    is_marker: np.ndarray

    def memberships(
        self, slot: int, cases: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posteriors (one row per class) and log-likelihoods of a phenotype's cases."""
        phenotype_idx, term_slice = self.terms.locate(slot)
        terms, lengths = _flatten_terms(cases)
        log_joint = self.coefficients[phenotype_idx].T @ _build_covariates(cases)
        for k in np.flatnonzero(
            self.coefficients[phenotype_idx, 0] > -_EXCLUSION_PENALTY / 2
        ):
            log_joint[k] += _sum_segments(
                self.weights[term_slice, k].astype(float).take(terms), lengths
            )
        max_log_joint = log_joint.max(axis=0)
        odds = np.exp(log_joint - max_log_joint)
        total = odds.sum(axis=0)
        return odds / total, max_log_joint + np.log(total)


def _flatten_terms(cases: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened terms of all cases and the term count of each case."""
    term_lists = cases["terms"]
    return term_lists.flatten().to_numpy().astype(np.intp), np.diff(
        term_lists.offsets.to_numpy()
    )


def _build_covariates(cases: pa.RecordBatch) -> np.ndarray:
    n_concepts = cases["n_concepts"].to_numpy()
    age = cases["onset_age"].to_numpy()
    return np.stack([np.ones(len(cases)), n_concepts, age, age**2])


def _sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of rows, some of which may be empty."""
    sums = np.zeros((len(lengths), *values.shape[1:]))
    is_nonempty = lengths > 0
    starts = np.cumsum(lengths) - lengths
    sums[is_nonempty] = np.add.reduceat(values, starts[is_nonempty], dtype=float)
    return sums


def _batch_by_phenotype(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield batches of at most `_CASES_PER_BATCH` consecutive cases with the same slot."""
    for batch in batches:
        slots = batch["slot"].to_numpy()
        for run_start, run_end in pairwise(
            [0, *np.flatnonzero(np.diff(slots)) + 1, len(slots)]
        ):
            for start in range(run_start, run_end, _CASES_PER_BATCH):
                yield slots[start], batch[
                    start : min(start + _CASES_PER_BATCH, run_end)
                ]


def pack(
    batches: Iterator[pa.RecordBatch], terms: TermLayout, concepts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialise each batch of `cases` with the same `slot` into one row of Arrow IPC bytes.

    EM steps read these bytes without any conversion. Each case's `history` of concept numbers is
    mapped to term indices. `concepts` holds the concept number of each term.
    """
    for slot, cases in _batch_by_phenotype(batches):
        slot_concepts = concepts[terms.locate(slot)[1]]
        history = cases["history"]
        concept_to_term = np.full(slot_concepts.max(initial=0) + 2, -1, np.int32)
        concept_to_term[slot_concepts] = np.arange(len(slot_concepts))
        term_ids = concept_to_term.take(history.flatten().to_numpy(), mode="clip")
        offsets = history.offsets.to_numpy()
        offsets = np.append(0, np.cumsum(term_ids >= 0))[offsets - offsets[0]].astype(
            np.int32
        )
        term_lists = pa.ListArray.from_arrays(offsets, term_ids[term_ids >= 0])
        cases = cases.drop_columns("history").append_column("terms", term_lists)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, cases.schema) as writer:
            writer.write_batch(cases)
        yield pa.record_batch(
            {"slot": np.array([slot]), "cases": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for slot, payload in zip(
            batch["slot"].to_pylist(), batch["cases"], strict=True
        ):
            yield slot, pa.ipc.open_stream(payload.as_buffer()).read_next_batch()


def tally(
    batches: Iterator[pa.RecordBatch], model: MixtureParams
) -> Iterator[pa.RecordBatch]:
    """Compute the sufficient statistics of a partition of serialised cases (the E-step).

    The result has one row per non-zero statistic, indexed by `place`, and one column per class.
    """
    stats = np.zeros((model.weights.shape[1], model.terms.n_places))
    for slot, cases in _deserialize_batches(batches):
        posteriors, log_likelihood = model.memberships(slot, cases)
        (phenotype_idx, term_slice), (terms, lengths) = model.terms.locate(
            slot
        ), _flatten_terms(cases)
        for k in np.flatnonzero(posteriors.any(axis=1)):
            term_weights = np.repeat(posteriors[k], lengths)
            stats[k, term_slice] += np.bincount(
                terms, term_weights, term_slice.stop - term_slice.start
            )
        weighted_sums = (
            posteriors @ np.vstack([_build_covariates(cases), log_likelihood]).T
        )
        n_assigned = np.bincount(posteriors.argmax(axis=0), minlength=len(posteriors))
        removal_loss = -np.log(np.maximum(1 - posteriors, _EPSILON)).sum(axis=1)
        phenotype_slice = slice(
            len(model.weights) + phenotype_idx, None, len(model.terms.slots)
        )
        stats[:, phenotype_slice] += np.column_stack(
            [weighted_sums, n_assigned, removal_loss]
        )
    indices = np.flatnonzero(stats.any(axis=0))
    yield pa.record_batch(
        {"place": indices} | {f"c{k}": c[indices] for k, c in enumerate(stats)}
    )


def assign(
    batches: Iterator[pa.RecordBatch], model: MixtureParams
) -> Iterator[pa.RecordBatch]:
    """Deserialise cases and add the most likely `class_no` and its posterior, as `confidence`."""
    for slot, cases in _deserialize_batches(batches):
        posteriors, _ = model.memberships(slot, cases)
        assigned = cases.drop_columns("terms").append_column(
            "class_no", posteriors.argmax(axis=0)
        )
        yield assigned.append_column("confidence", posteriors.max(axis=0).clip(max=1))


def _select_markers(
    terms: TermLayout, observed: np.ndarray, n_concepts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the marker mask, each term's non-marker base rate, and the expected counts.

    A class's exposure is estimated from its non-marker concepts, so the selection is iterated.
    """
    phenotype_idx, is_marker = terms.owners, np.zeros(observed.shape, bool)
    exposure = n_concepts[phenotype_idx]
    threshold = np.log(terms.sizes + 1)[phenotype_idx, None]
    rare_rate = 1 - terms.totals(observed).sum(axis=1, keepdims=True) / n_concepts.sum(
        axis=1, keepdims=True
    )

    def sum_non_markers(values: np.ndarray) -> np.ndarray:
        return (values * ~is_marker).sum(axis=1, keepdims=True)

    for _ in range(2):
        pooled_rate = (sum_non_markers(observed) + observed * is_marker) / (
            sum_non_markers(exposure) + exposure * is_marker
        )
        expected = pooled_rate * exposure + _EPSILON
        half_deviance = (
            observed * np.log(observed / expected + _EPSILON) - observed + expected
        )
        is_marker = (observed > expected) & (2 * half_deviance > threshold)
        is_marker[:, _BASELINE_CLASS] = False
        base_rate = (sum_non_markers(observed) + _PRIOR_CASES) / sum_non_markers(
            exposure
        )
        non_marker_counts = (
            np.maximum(n_concepts - terms.totals(observed * is_marker), 0) + 1
        )
        exposure = (
            non_marker_counts
            / (rare_rate + terms.totals(base_rate * ~is_marker) + _EPSILON)
        )[phenotype_idx]
    base_rate = (sum_non_markers(observed) + _PRIOR_CASES) / sum_non_markers(exposure)
    return is_marker, base_rate, base_rate * exposure


def _run_m_step(
    terms: TermLayout, stats: np.ndarray, is_active: np.ndarray, is_open: bool
) -> MixtureParams:
    """Run the maximisation step for the active classes. `is_open` selects the warm-up update."""
    phenotype_idx = terms.owners
    observed, (class_size, n_concepts, age_sum, age_sq_sum, *_) = (
        _split_sufficient_stats(terms, stats)
    )
    class_size = class_size + _EPSILON
    n_concepts = n_concepts + _EPSILON
    overall_rate = (
        observed.sum(axis=1, keepdims=True)
        / n_concepts.sum(axis=1, keepdims=True)[phenotype_idx]
    )
    rare_rate = 1 - terms.totals(overall_rate)
    mean_age = age_sum / class_size
    pooled_variance = (age_sq_sum - age_sum * mean_age).sum(axis=1) / class_size.sum(
        axis=1
    )
    variance = np.maximum(pooled_variance, _MIN_AGE_VARIANCE)[:, None]
    if is_open:
        is_marker = np.arange(observed.shape[1]) != _BASELINE_CLASS
        base_rate = overall_rate
        lifts = (observed + _WARMUP_PRIOR_CASES) / (
            overall_rate * n_concepts[phenotype_idx] + _WARMUP_PRIOR_CASES
        )
        lifts **= _WARMUP_SHARPNESS * is_marker
        class_size = np.where(is_marker, 1, is_active.sum(axis=1, keepdims=True))
    else:
        is_marker, base_rate, expected = _select_markers(terms, observed, n_concepts)
        lifts = np.where(
            is_marker, (observed + _PRIOR_CASES) / (expected + _PRIOR_CASES), 1
        )

    log_prior = (
        np.log(class_size / (class_size * is_active).sum(axis=1, keepdims=True))
        - _EXCLUSION_PENALTY * ~is_active
    )
    coefficients = np.broadcast_arrays(
        log_prior - (np.log(variance) + mean_age**2 / variance) / 2,
        -np.log(rare_rate + terms.totals(base_rate * lifts) + _EPSILON),
        mean_age / variance,
        -1 / (2 * variance),
    )
    weights = np.log(lifts * base_rate / overall_rate).astype(np.float32)
    return MixtureParams(
        terms,
        weights,
        np.stack(coefficients, axis=1),
        is_marker & is_active[phenotype_idx],
    )


def _split_sufficient_stats(
    terms: TermLayout, stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    per_term, per_phenotype = np.split(stats, [terms.sizes.sum()])
    return per_term, per_phenotype.reshape(_N_SUFFICIENT_STATS, len(terms.slots), -1)


def _init_mixtures(terms: TermLayout, is_active: np.ndarray) -> MixtureParams:
    """Initialise random class weights that do not depend on which other phenotypes are fitted."""
    shapes = [(size, is_active.shape[1]) for size in terms.sizes]
    weights = np.vstack(
        [np.random.default_rng(0).normal(0, 0.4, shape) for shape in shapes]
    )
    coefficients = np.zeros((len(is_active), 4, is_active.shape[1]))
    coefficients[:, 0] = -_EXCLUSION_PENALTY * ~is_active
    return MixtureParams(terms, weights, coefficients, np.zeros(weights.shape, bool))


def fit(
    run_e_step: Callable[[MixtureParams], np.ndarray],
    terms: TermLayout,
    n_classes: np.ndarray,
    min_size: int,
) -> MixtureParams:
    """Fit each phenotype's best mixture of up to `n_classes` classes of at least `min_size` cases.

    `run_e_step(model)` makes one pass over the cases. Starting from `n_classes`, the class whose
    removal costs the least likelihood is pruned every few steps. Of the resulting fits, the best
    has the highest log-likelihood after a complexity penalty for each class and each marker.
    """
    is_active = np.arange(n_classes.max()) < n_classes[:, None]
    model = _init_mixtures(terms, is_active)
    best = _init_mixtures(terms, is_active)
    best_score = np.full(len(is_active), -np.inf)
    for step in range(_WARMUP_STEPS + 2):
        model = _run_m_step(
            terms, run_e_step(model), is_active, is_open=step < _WARMUP_STEPS
        )

    while True:
        stats = run_e_step(model)
        _, (class_size, *_, log_likelihood, n_assigned, removal_loss) = (
            _split_sufficient_stats(terms, stats)
        )
        n_cases = class_size.sum(axis=1, keepdims=True)
        n_active = is_active.sum(axis=1)
        n_markers = terms.totals(model.is_marker)
        marker_penalty = n_markers * (
            1 + np.log((terms.sizes[:, None] + 1) / (n_markers + 1))
        )
        penalty = marker_penalty.sum(axis=1) + n_active * np.log(n_cases[:, 0])
        score = log_likelihood.sum(axis=1) - penalty
        is_valid = (n_active == 1) | ((n_assigned >= min_size) | ~is_active).all(axis=1)
        is_better = is_valid & (score > best_score)
        best_score[is_better], term_mask = score[is_better], is_better[terms.owners]
        best.coefficients[is_better] = model.coefficients[is_better]
        best.weights[term_mask], best.is_marker[term_mask] = (
            model.weights[term_mask],
            model.is_marker[term_mask],
        )
        if n_active.max() == 1:
            return best

        pruning_cost = removal_loss + n_cases * np.log(
            np.maximum(1 - class_size / n_cases, _EPSILON)
        )
        pruning_cost[n_assigned < min_size] = -np.inf
        class_to_prune = np.where(is_active, pruning_cost, np.inf).argmin(axis=1)
        is_active[n_active > 1, class_to_prune[n_active > 1]] = False
        model = _run_m_step(terms, stats, is_active, is_open=False)
        for _ in range(_STEPS_PER_SIZE - 1):
            model = _run_m_step(terms, run_e_step(model), is_active, is_open=False)
