"""Utilities for processing texts and grouped Arrow batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 step."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, then the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Null is treated as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, n_bytes: int = 2**17) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about `n_bytes` per slice. Nulls become empty."""
    texts = texts.fill_null("")
    boundaries = np.flatnonzero(np.diff(to_utf8_buffers(texts)[1][:-1] // n_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end]


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield groups of consecutive rows with equal integer `keys`, across batch boundaries."""
    current_key, buffer = None, []
    for batch in filter(len, batches):
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = values[start].tolist()
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            current_key = key
            buffer.append(batch[start:end])
    if buffer:
        yield pa.concat_batches(buffer)


class HashIndex:
    """An index over sorted, well-mixed 64-bit hashes, with a prefilter to reject misses quickly."""

    _SHIFT = np.uint64(42)

    def __init__(self, sorted_hashes: np.ndarray):
        self._known = sorted_hashes
        self._maybe = np.zeros(2 ** (64 - int(self._SHIFT)), bool)
        self._maybe[sorted_hashes >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in `hashes` and their indices in the sorted array."""
        positions = np.flatnonzero(self._maybe[(hashes >> self._SHIFT).view(np.int64)])
        indices = np.searchsorted(self._known, hashes[positions]).clip(
            max=len(self._known) - 1
        )
        is_match = self._known[indices] == hashes[positions]
        return positions[is_match], indices[is_match]
