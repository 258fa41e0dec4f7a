"""Pairwise node comparison within a tile, emitting a spanning forest instead of every edge."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import (
    iter_key_groups,
    lengths_to_offsets,
    concat_ranges,
)
from casemill.llm.kernels.lattice import normalize_vectors


class Verifier(Protocol):
    """Exact similarity check for candidate pairs."""

    def among(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function mapping a text index and candidate indices to the similar candidates."""


def _label_tile_sides(tile: pa.RecordBatch) -> np.ndarray:
    """Label rows so that this tile compares a pair if and only if their labels differ."""
    is_diagonal = tile["low"][0] == tile["high"][0]
    return np.arange(len(tile)) if is_diagonal else tile["block"].to_numpy()


def _iter_candidate_neighbours(
    buckets: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the indices of later rows that share a bucket with it."""
    lengths = buckets.value_lengths().to_numpy()
    _, ids, sizes = np.unique(
        buckets.flatten(), return_inverse=True, return_counts=True
    )
    members = np.repeat(np.arange(len(buckets)), lengths)[
        np.argsort(ids, kind="stable")
    ]
    offsets = lengths_to_offsets(sizes)
    for row, (start, end) in enumerate(
        pairwise(lengths_to_offsets(lengths)[:-1].tolist())
    ):
        is_candidate = np.zeros(len(buckets), bool)
        is_candidate[
            members[concat_ranges(offsets[ids[start:end]], sizes[ids[start:end]])]
        ] = True
        yield row, row + 1 + np.flatnonzero(is_candidate[row + 1 :])


def _union_sets(roots: np.ndarray, row: int, neighbours: np.ndarray) -> None:
    """Union the sets of `row` and `neighbours` in place, using the lowest row index as the root."""
    is_merged = np.zeros(len(roots), bool)
    is_merged[roots[neighbours]] = is_merged[roots[row]] = True
    roots[is_merged[roots]] = is_merged.argmax()


def spanning_links(
    batches: Iterator[pa.RecordBatch], verifier: Verifier
) -> Iterator[pa.RecordBatch]:
    """Link each text class to the first class in its connected component.

    Components are computed per tile from the verified candidate pairs.
    """
    for tile in iter_key_groups(batches, "low", "high"):
        classes = tile["class"].to_numpy()
        sides = _label_tile_sides(tile)
        _, first_rows, class_indices = np.unique(
            classes, return_index=True, return_inverse=True
        )
        roots = first_rows[class_indices]
        find_matches = verifier.among(tile["item"])
        for row, candidates in _iter_candidate_neighbours(tile["buckets"]):
            candidates = candidates[
                (roots[candidates] != roots[row]) & (sides[candidates] != sides[row])
            ]
            if len(candidates):
                _union_sets(roots, row, find_matches(row, candidates))
        non_roots = first_rows[roots[first_rows] != first_rows]
        if len(non_roots):
            yield pa.record_batch(
                {"node": classes[non_roots], "root": classes[roots[non_roots]]}
            )


def cosine_links(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the component root and linked row count of each vector with a match in its tile."""
    for tile in iter_key_groups(batches, "low", "high"):
        scope_ids = tile["item"].field("scope").dictionary_encode().indices.to_numpy()
        for scope_id in range(scope_ids.max() + 1):
            rows = tile.filter(scope_ids == scope_id)
            nodes = rows["node"].to_numpy()
            sides = _label_tile_sides(rows)
            n_copies = rows["n_copies"]
            vectors = normalize_vectors(rows["item"].field("vector"))
            chunks = np.array_split(vectors, 1 + len(rows) // 256)
            adjacency = np.concatenate(
                [chunk @ vectors.T >= threshold for chunk in chunks]
            )
            adjacency &= sides[:, None] != sides
            roots = np.arange(len(rows))
            n_links = np.zeros(len(rows), np.int64)
            matched = np.flatnonzero(adjacency.any(axis=1))
            for row in matched:
                neighbours = np.flatnonzero(adjacency[row])
                n_links[row] = n_copies.to_numpy()[neighbours].sum()
                _union_sets(roots, row, neighbours)
            if len(matched):
                yield pa.record_batch(
                    {
                        "node": nodes[matched],
                        "root": nodes[roots[matched]],
                        "n_links": n_links[matched],
                    }
                )
