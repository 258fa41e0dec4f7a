"""Pairwise counts of the people shared between phenotypes."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa

from casemill.kernels.bits import BITS, to_indicator_matrix

COUNTS = (
    "n_case_case",
    "n_case_control",
    "n_control_case",
    "n_control_control",
    "n_either_case",
)

# Number of people whose packed bitsets are buffered for one round of partial counts.
_PEOPLE_PER_CHUNK = 100_000
# Small enough for the counts to be exact in 32-bit floats, and for the matrices to fit in memory.
_PEOPLE_PER_SLICE = 2048
_STRIP_WIDTH = 256


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, _PEOPLE_PER_CHUNK):
            buffer.append(batch.slice(start, _PEOPLE_PER_CHUNK))
            if sum(part.num_rows for part in buffer) >= _PEOPLE_PER_CHUNK:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _count_cooccurrences(
    bitsets_a: np.ndarray, bitsets_b: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count people per pair of bits and per single bit, unpacking one slice of rows at a time."""
    product = np.zeros((2 * BITS, 2 * BITS))
    n_a, n_b = np.zeros((2, 2 * BITS))
    for offset in range(0, len(bitsets_a), _PEOPLE_PER_SLICE):
        row_slice = slice(offset, offset + _PEOPLE_PER_SLICE)
        left, right = (
            to_indicator_matrix(bitsets[row_slice], np.float32)
            for bitsets in (bitsets_a, bitsets_b)
        )
        product += left.T @ right
        n_a += left.sum(axis=0)
        n_b += right.sum(axis=0)
    return product.reshape(2, BITS, 2, BITS), n_a, n_b


def count_overlaps(
    batches: Iterator[pa.RecordBatch], n_slots: int
) -> Iterator[pa.RecordBatch]:
    """Compute partial `COUNTS` for every `slot_a` < `slot_b` by multiplying indicator matrices."""
    bit_a, bit_b = np.indices((BITS, BITS), dtype=np.int32).reshape(2, -1)
    for chunk in _coalesce_batches(batches):
        sides = [chunk[side].flatten().to_numpy() for side in ("cases", "controls")]
        bitsets = np.stack(sides, axis=1).reshape(chunk.num_rows, -1, 2)
        for block_a, block_b in combinations_with_replacement(
            range(bitsets.shape[1]), 2
        ):
            product, n_a, n_b = _count_cooccurrences(
                bitsets[:, block_a], bitsets[:, block_b]
            )
            overlaps = [
                product[side_a, bit_a, side_b, bit_b]
                for side_a, side_b in np.ndindex(2, 2)
            ]
            n_either_case = n_a[bit_a] + n_b[bit_b] - overlaps[0]

            slot_a = block_a * BITS + bit_a
            slot_b = block_b * BITS + bit_b
            is_valid_pair = (slot_a < slot_b) & (slot_b < n_slots)
            counts = [
                count[is_valid_pair].astype(np.int64)
                for count in (*overlaps, n_either_case)
            ]
            columns = [slot_a[is_valid_pair], slot_b[is_valid_pair], *counts]
            yield pa.record_batch(columns, names=["slot_a", "slot_b", *COUNTS])


def count_shared_cases(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray, reach: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count, in one partition, the cases that each of the `slots` shares with later ones.

    `reach` holds each slot's exclusive end index. Only that band of the matrix product is computed,
    and only pairs that share a case are emitted.
    """
    strip_ends = {
        start: reach[start : start + _STRIP_WIDTH].max()
        for start in range(0, len(slots), _STRIP_WIDTH)
    }
    sums = dict.fromkeys(strip_ends, np.zeros((1, 1), np.int64))
    for batch in batches:
        for offset in range(0, batch.num_rows, _PEOPLE_PER_SLICE):
            people = batch["cases"][offset : offset + _PEOPLE_PER_SLICE]
            bitsets = people.flatten().to_numpy().reshape(len(people), -1)
            cases = to_indicator_matrix(bitsets, np.uint8).T[slots].astype(np.float32)
            for start, end in strip_ends.items():
                product = cases[start : start + _STRIP_WIDTH] @ cases[start:end].T
                sums[start] = sums[start] + product.astype(np.int64)
    for start, overlaps in sums.items():
        a, b = np.add(np.nonzero(overlaps), start)
        is_valid_pair = (a < b) & (b < reach[a])
        a, b = a[is_valid_pair], b[is_valid_pair]
        counts = overlaps[a - start, b - start]
        yield pa.record_batch({"tail": slots[a], "head": slots[b], "n": counts})
