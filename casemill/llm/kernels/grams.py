"""MinHash LSH over character n-grams, matching texts of any length by normalized edit distance.

A text has one n-gram per character, and an edit changes at most n of them. Two texts within
normalized edit distance s therefore have a Jaccard similarity of at least (1 - s*n) / (1 + s*n).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import splitmix64, lengths_to_offsets, iter_text_slices

_CORRUPTED_GRAM_FRACTION = 0.24
_BAND_SIZE = 4
_MISS_PROBABILITY = 1e-4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNSET = np.iinfo(np.uint64).max


def choose_lsh_params(max_share: float) -> tuple[int, int]:
    """Return the n-gram size and band count needed for the worst-case pair within `max_share`."""
    ngram_size = max(1, int(_CORRUPTED_GRAM_FRACTION / max(max_share, 0.01)))
    min_similarity = (1 - ngram_size * max_share) / (1 + ngram_size * max_share)
    band_miss_prob = max(1 - min_similarity**_BAND_SIZE, _MISS_PROBABILITY)
    return ngram_size, math.ceil(math.log(_MISS_PROBABILITY, band_miss_prob))


def hash_ngram_occurrences(strings: list[str], ngram_size: int) -> np.ndarray:
    """Return one n-gram hash per character, grouped by text. Repeats in a text hash differently."""
    lengths = np.fromiter(map(len, strings), np.int64)
    padded = ("\0" * ngram_size).join([*strings, "", ""])
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = np.zeros(len(code_points) - ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    spans = zip(
        lengths_to_offsets(lengths + ngram_size).tolist(),
        lengths.tolist(),
        strict=False,
    )
    ngrams = np.concatenate(
        [hashes[:0], *(np.sort(hashes[i : i + n]) for i, n in spans)]
    )
    is_first = ngrams != np.roll(ngrams, 1)
    is_first[lengths_to_offsets(lengths)[:-1][lengths > 0]] = True
    positions = np.arange(len(ngrams), dtype=np.uint64)
    return ngrams + positions - np.maximum.accumulate(positions * is_first)


def _compute_minhash(
    strings: list[str], ngram_size: int, n_hashes: int, seed: int
) -> np.ndarray:
    """Compute MinHash signatures of non-empty texts (Dahlgaard, Knudsen and Thorup, 2017).

    N-grams are hashed into bins in rounds until no bin is empty. Earlier rounds take precedence.
    """
    signatures = np.full((len(strings), n_hashes), _UNSET, np.uint64)
    hashes = hash_ngram_occurrences(strings, ngram_size) ^ splitmix64(np.array([seed]))
    text_indices = np.repeat(
        np.arange(len(strings)), np.fromiter(map(len, strings), np.int64)
    )
    round_idx = 0
    while len(hashes):
        hashes = splitmix64(hashes)
        bins = ((hashes >> 32) * n_hashes >> 32).view(np.int64)
        np.minimum.at(
            signatures.ravel(),
            text_indices * n_hashes + bins,
            hashes % 2**40 + (round_idx << 40),
        )
        incomplete = (signatures == _UNSET).any(axis=1)[text_indices]
        hashes = hashes[incomplete]
        text_indices = text_indices[incomplete]
        round_idx = round_idx + 1
    return signatures


def band_keys(
    batches: Iterator[pa.Array], max_share: float, seed: int
) -> Iterator[pa.Array]:
    """Yield one key per LSH band for each text, or none if it is too short to allow an edit."""
    ngram_size, n_bands = choose_lsh_params(max_share)
    salts = splitmix64(np.arange(n_bands * _BAND_SIZE))
    for batch in batches:
        chunks = []
        for texts in iter_text_slices(batch):
            strings = texts.to_pylist()
            is_eligible = np.array(
                [max_share * (len(s) + 1) >= 1 for s in strings], bool
            )
            eligible = [strings[i] for i in np.flatnonzero(is_eligible)]
            hashes = splitmix64(
                _compute_minhash(eligible, ngram_size, len(salts), seed) + salts
            )
            keys = hashes.reshape(-1, _BAND_SIZE).sum(axis=1).view(np.int64)
            offsets = lengths_to_offsets(is_eligible * n_bands).astype(np.int32)
            chunks.append(pa.ListArray.from_arrays(offsets, keys))
        yield pa.concat_arrays(chunks)
