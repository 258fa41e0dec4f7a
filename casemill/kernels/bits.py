"""Convert bitsets to indicator matrices."""

import numpy as np

BITS = 64


def to_indicator_matrix(bitsets: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """Unpack rows of 64-bit bitsets into one 0/1 column per bit, least significant bit first."""
    as_bytes = (
        np.ascontiguousarray(bitsets, dtype="<i8")
        .reshape(len(bitsets), -1)
        .view(np.uint8)
    )
    return np.unpackbits(as_bytes, axis=1, bitorder="little").astype(dtype)
