"""Locality-sensitive hashing of vectors using random projection and E8 lattice quantization."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import splitmix64

_VECTORS_PER_STEP = 128


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return a matrix of L2-normalized rows. Vectors must be finite, non-zero and equal-length."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Rescale first to avoid overflow or underflow when squaring the components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def get_e8_roots() -> np.ndarray:
    """Return the 240 E8 root vectors: the offsets from a lattice point to its neighbours."""
    integer_roots = [v for v in product((-1, 0, 1), repeat=8) if v.count(0) == 6]
    half_integer_roots = [v for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(integer_roots + half_integer_roots)


def _decode_d8(points: np.ndarray) -> np.ndarray:
    nearest = np.rint(points)
    odd_rows = np.flatnonzero(nearest.sum(axis=1) % 2)
    residuals = points[odd_rows] - nearest[odd_rows]
    worst_dims = np.abs(residuals).argmax(axis=1)
    nearest[odd_rows, worst_dims] += np.copysign(
        1, residuals[np.arange(len(odd_rows)), worst_dims]
    )
    return nearest


def decode_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each 8-dimensional row.

    E8 is the union of D8 (integer points with an even sum) and its coset shifted by one half.
    """
    d8 = _decode_d8(points)
    coset = _decode_d8(points - 0.5) + 0.5
    is_d8_closer = ((points - d8) ** 2).sum(axis=1) <= ((points - coset) ** 2).sum(
        axis=1
    )
    return np.where(is_d8_closer[:, None], d8, coset)


@dataclass(frozen=True)
class LatticeHash:
    """Parameters of a multi-probe E8 lattice LSH index.

    Each of the `n_tables` hash tables projects a vector into `n_lattices` copies of E8, whose
    nearest points together identify a cell. The vector is also indexed in the `n_probes` nearest
    neighbouring cells. `cell_width` is the lattice scale, as a multiple of the search radius.
    """

    n_tables: int = 12
    n_lattices: int = 3
    n_probes: int = 5
    cell_width: float = 8.0
    seed: int = 0

    def cells(self, vectors: np.ndarray, distance: float) -> np.ndarray:
        """Return the base and probe cell keys for each unit vector."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.n_tables, self.n_lattices, 8)
        projection = rng.normal(size=(vectors.shape[1], np.prod(shape)))
        projection /= self.cell_width * distance
        shift = rng.uniform(0, 2, np.prod(shape))
        # Keys are linear in the doubled coordinates, so each neighbour's key differs by a constant.
        multipliers = rng.integers(2**63, size=shape)
        roots = get_e8_roots()
        key_deltas = (multipliers @ (2 * roots).astype(np.int64).T).reshape(
            1, self.n_tables, -1
        )
        table_salts = rng.integers(2**63, size=self.n_tables)

        keys = []
        for start in range(0, len(vectors), _VECTORS_PER_STEP):
            points = (
                vectors[start : start + _VECTORS_PER_STEP] @ projection + shift
            ).reshape(-1, 8)
            nearest = decode_e8(points)
            doubled_coords = (2 * nearest).astype(np.int64).reshape(-1, *shape)
            base_keys = ((doubled_coords * multipliers).sum(axis=(2, 3)) + table_salts)[
                ..., None
            ]
            probe_costs = ((nearest - points) @ roots.T).reshape(
                len(base_keys), self.n_tables, -1
            )
            probes = np.argpartition(probe_costs, self.n_probes, axis=2)[
                ..., : self.n_probes
            ]
            probe_keys = base_keys + np.take_along_axis(key_deltas, probes, axis=2)
            keys.append(
                np.concatenate([base_keys, probe_keys], axis=2).reshape(
                    len(base_keys), -1
                )
            )
        return splitmix64(np.concatenate(keys)).view(np.int64)


def cell_keys(
    batches: Iterator[pa.Array], index: LatticeHash, distance: float
) -> Iterator[pa.Array]:
    """Yield the LSH cell keys for each vector. Vectors of different dimensions share no cells."""
    n_cells = index.n_tables * (1 + index.n_probes)
    for vectors in batches:
        dims = vectors.value_lengths().to_numpy()
        keys = np.zeros((len(vectors), n_cells), np.int64)
        for dim in np.unique(dims):
            unit_vectors = normalize_vectors(vectors.filter(dims == dim))
            keys[dims == dim] = index.cells(unit_vectors, distance)
        yield pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * n_cells, keys.ravel()
        )
