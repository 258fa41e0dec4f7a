"""TF-IDF shingle weighting, consistent weighted sampling, and weighted Jaccard similarity."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import (
    HashIndex,
    splitmix64,
    concat_ranges,
    iter_text_slices,
)
from casemill.llm.kernels.words import WordHasher

# Sample shingles in chunks small enough to keep the random variates in the CPU cache.
_CHUNK_SIZE = 384
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ShingleWeights:
    """IDF weights for the `common` shingles (sorted by hash), with a default for all others."""

    width: int
    common: np.ndarray
    common_idf: np.ndarray
    rare_idf: float


class TfidfShingler:
    """Extracts the distinct shingles of each text with their TF-IDF weights (count * IDF)."""

    def __init__(self, weights: ShingleWeights):
        self._weights = weights
        self._hasher = WordHasher()
        self._index = HashIndex(weights.common)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, counts, offsets = self._hasher.shingles(texts, self._weights.width)
        idf = np.full(len(hashes), self._weights.rare_idf)
        hash_indices, common_indices = self._index.find(hashes)
        idf[hash_indices] = self._weights.common_idf[common_indices]
        return hashes, counts * idf, offsets


def _iter_posting_batches(
    batches: Iterator[pa.RecordBatch], width: int, min_size: int
) -> Iterator[np.ndarray]:
    """Yield per-text distinct shingles in batches of at least `min_size`, if there are that many."""
    hasher = WordHasher()
    buffer = [np.zeros(0, np.uint64)]
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            buffer.append(hasher.shingles(texts, width).hashes)
            if sum(map(len, buffer)) >= 2 * min_size:
                postings, *buffer = np.split(np.concatenate(buffer), [-min_size])
                yield postings
    yield np.concatenate(buffer)


def excess_counts(
    batches: Iterator[pa.RecordBatch], width: int, share: float, run_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield how far each shingle's document frequency exceeds `share` of its batch's postings.

    The total posting count of each batch is emitted in a row with a null shingle.
    """
    for postings in _iter_posting_batches(batches, width, run_size):
        shingles, counts = np.unique(postings.view(np.int64), return_counts=True)
        excess = counts - share * len(postings)
        yield pa.record_batch(
            {"shingle": shingles[excess > 0], "excess": excess[excess > 0]}
        )
        yield pa.record_batch(
            {"shingle": pa.nulls(1, "int64"), "excess": [float(len(postings))]}
        )


def document_counts(
    batches: Iterator[pa.RecordBatch], width: int, wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the documents that contain each shingle in `wanted`."""
    hasher, index = WordHasher(), HashIndex(wanted)
    counts = np.zeros(len(wanted), np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            postings = hasher.shingles(texts, width).hashes
            np.add.at(counts, index.find(postings)[1], 1)
    yield pa.record_batch(
        {"shingle": wanted[counts > 0].view(np.int64), "n": counts[counts > 0]}
    )


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, ICDM 2010).

    Two texts draw the same sample with a probability equal to their weighted Jaccard similarity.
    A shingle's random variates are derived from its hash, so no vocabulary is needed.
    """

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(2**63, size=(5, 1), dtype=np.uint64)
        self._factors = rng.integers(2**32, size=(5, n_samples, 1), dtype=np.uint32) | 1
        self._each = np.arange(n_samples)

    def __call__(
        self, hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a hash of the selected shingle and its quantised weight per text and sample."""
        seeds = splitmix64(hashes + self._salts).astype(np.uint32) | 1
        log_weights = np.log(weights).astype(np.float32)
        samples = np.zeros((len(offsets) - 1, len(self._each)), np.uint64)
        for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            min_ranks = np.full(len(self._each), np.inf, np.float32)
            for chunk_start in range(start, end, _CHUNK_SIZE):
                chunk = slice(chunk_start, min(chunk_start + _CHUNK_SIZE, end))
                ranks, indices, levels = self._draw(
                    seeds[:, None, chunk], log_weights[chunk]
                )
                np.copyto(
                    samples[text_idx],
                    hashes[chunk][indices] + levels,
                    where=ranks < min_ranks,
                )
                np.minimum(min_ranks, ranks, out=min_ranks)
        return splitmix64(samples)

    def _draw(
        self, seeds: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        uniform = np.empty((5, len(self._each), len(log_weights)), np.float32)
        np.multiply(seeds.view(np.int32), self._factors.view(np.int32), out=uniform)
        np.abs(uniform, out=uniform)
        uniform *= np.float32((1 - 2**-24) / 2**31)
        gamma = np.multiply(uniform[:2], uniform[2:4], out=uniform[:2])
        r, c = np.negative(np.log(gamma, out=gamma), out=gamma)
        beta = uniform[4]
        levels = np.divide(log_weights, r, out=uniform[2])
        np.floor(np.add(levels, beta, out=levels), out=levels)
        # ln a = ln c - r (t - beta + 1), where t is the quantisation level
        beta -= levels
        beta -= 1
        beta *= r
        ranks = np.add(np.log(c, out=c), beta, out=c)
        indices = ranks.argmin(axis=1)
        return (
            ranks[self._each, indices],
            indices,
            levels[self._each, indices].astype(np.uint64),
        )


def band_keys(
    batches: Iterator[pa.Array],
    weights: ShingleWeights,
    n_bands: int,
    band_size: int,
    seed: int,
) -> Iterator[pa.Array]:
    """Compute one LSH key per band for each text. Texts without words get an empty list."""
    shingler = TfidfShingler(weights)
    sampler = WeightedSampler(n_bands * band_size, seed)
    multipliers = splitmix64(np.arange(n_bands * band_size)) | np.uint64(1)

    def compute_keys(texts: pa.Array) -> pa.Array:
        hashes, tf_idf, offsets = shingler(texts)
        has_words = np.diff(offsets) > 0
        samples = sampler(hashes, tf_idf, offsets)[has_words] * multipliers
        keys = samples.reshape(-1, band_size).sum(axis=1).view(np.int64)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(has_words)) * n_bands, keys
        )

    for batch in batches:
        yield pa.concat_arrays(
            [compute_keys(texts) for texts in iter_text_slices(batch)]
        )


class JaccardVerifier:
    """Verifies that a pair's exact weighted Jaccard similarity is at least `threshold`."""

    def __init__(self, weights: ShingleWeights, threshold: float):
        self._weigh = TfidfShingler(weights)
        # sum(min) / sum(max) reaches the threshold when the weighted intersection, sum(min), is
        # this fraction of the two texts' combined weight.
        self._share = threshold / (1 + threshold) * (1 - _ROUNDING_TOLERANCE)

    def among(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that filters candidate indices to those similar to a given text."""
        hashes, weights, offsets = zip(
            *map(self._weigh, iter_text_slices(texts)), strict=True
        )
        weights, sizes = np.concatenate(weights), np.concatenate(
            [np.diff(o) for o in offsets]
        )
        _, term_ids, doc_freqs = np.unique(
            np.concatenate(hashes), return_inverse=True, return_counts=True
        )
        text_ids = np.repeat(np.arange(len(texts)), sizes)
        total_weights = np.bincount(text_ids, weights, len(texts))

        # A shingle that occurs in only one text cannot contribute to any intersection.
        is_shared = doc_freqs[term_ids] > 1
        term_ids, weights, text_ids = (
            term_ids[is_shared],
            weights[is_shared],
            text_ids[is_shared],
        )
        max_overlap = np.bincount(text_ids, weights, len(texts))
        starts = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        dense_weights = np.zeros(len(doc_freqs))

        def find_matches(text: int, others: np.ndarray) -> np.ndarray:
            required_overlap = self._share * (
                total_weights[text] + total_weights[others]
            )
            is_candidate = (
                np.minimum(max_overlap[text], max_overlap[others]) >= required_overlap
            )
            others = others[is_candidate]
            text_slice = slice(starts[text], starts[text + 1])
            lengths = starts[others + 1] - starts[others]
            other_positions = concat_ranges(starts[others], lengths)
            dense_weights[term_ids[text_slice]] = weights[text_slice]
            min_weights = np.minimum(
                dense_weights[term_ids[other_positions]], weights[other_positions]
            )
            dense_weights[term_ids[text_slice]] = 0
            overlap = np.add.reduceat(min_weights, np.cumsum(lengths) - lengths)
            return others[overlap >= required_overlap[is_candidate]]

        return find_matches
