"""Vectorised tokenisation of texts into 64-bit word and shingle hashes.

A word is a case-insensitive sequence of letters, digits and combining marks. Chinese and Japanese
are written without spaces, so each of their characters starts a new word.
"""

import unicodedata
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import splitmix64, lengths_to_offsets, concat_ranges

_CHARS_PER_STEP = 2**16
_HASH_BASE = 0x9FB21C651E98DF25
_FIRST_KANA, _LAST_IDEOGRAPH = 0x3040, 0x9FFF


class HashCounts(NamedTuple):
    """The distinct hashes of each text in ascending order, with their occurrence counts."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def count_hashes(hashes: np.ndarray, offsets: np.ndarray) -> HashCounts:
    """Count hash occurrences between consecutive offsets. Sorts each segment in place."""
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return HashCounts(
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


class WordHasher:
    """Hashes words with a polynomial rolling hash. Lookup tables grow on demand."""

    def __init__(self):
        self._folded = np.zeros(0, np.uint64)
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def words(
        self, texts: pa.Array, prefix_lengths: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of hashes per word, and the row offsets of each text.

        Each row contains the word's hash, followed by a prefix hash for each of `prefix_lengths`.
        """
        strings = texts.to_pylist()
        joined = " ".join(["", *strings, "", ""])
        start = 0
        hashes = []
        positions = []
        while start < len(joined) - 1:
            end = joined.index(" ", min(start + _CHARS_PER_STEP, len(joined) - 1))
            chunk_hashes, boundaries = self._between_spaces(
                joined[start : end + 1], prefix_lengths
            )
            hashes.append(chunk_hashes)
            positions.append(start + boundaries)
            start = end
        text_starts = lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
        return np.concatenate(hashes), np.searchsorted(
            np.concatenate(positions), text_starts
        )

    def _between_spaces(
        self, text: str, prefix_lengths: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hash rows of a space-padded text, and the position before each word."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self._extend(int(code_points.max()) + 1, len(code_points))
        codes = self._folded.take(code_points)
        in_word = codes != 0
        is_cjk = (code_points[1:] >= _FIRST_KANA) & (code_points[1:] <= _LAST_IDEOGRAPH)
        boundaries = np.flatnonzero(in_word[1:] & (~in_word[:-1] | is_cjk))

        # Separators have code 0, so extending a word up to the next one does not change its hash.
        codes *= self._powers[: len(codes)]
        prefix_sums = np.cumsum(codes, out=codes)
        word_ends = np.append(boundaries, len(code_points) - 1)[1:]
        ends = np.column_stack(
            [
                word_ends,
                *(np.minimum(boundaries + n, word_ends) for n in prefix_lengths),
            ]
        )
        hashes = (prefix_sums[ends] - prefix_sums[boundaries, None]) * self._inverses[
            boundaries, None
        ]
        return (
            splitmix64(hashes + np.array([0, *prefix_lengths], np.uint64)),
            boundaries,
        )

    def shingles(self, texts: pa.Array, width: int) -> HashCounts:
        """Count shingles of `width` words. A shorter text has one, or none if it has no words."""
        word_hashes, offsets = self.words(texts)
        n_words = np.diff(offsets)
        starts = offsets[:-1] + width * np.arange(len(texts))
        padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, n_words)] = word_hashes[:, 0]
        rolling_hashes = padded[:-width].copy()
        for step in range(1, width):
            rolling_hashes *= np.uint64(_HASH_BASE)
            rolling_hashes += padded[step : step - width]
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        return count_hashes(
            splitmix64(rolling_hashes[concat_ranges(starts, n_shingles)]),
            lengths_to_offsets(n_shingles),
        )

    def _extend(self, n_code_points: int, n_positions: int) -> None:
        if n_code_points > len(self._folded):
            new_codes = [
                ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
                for char in map(chr, range(len(self._folded), n_code_points))
            ]
            self._folded = np.append(self._folded, np.array(new_codes, np.uint64))
        if n_positions > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(n_positions + 2**16, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
