"""Find nested and disjoint groups of people, and the small counts that differencing them reveals.

A phenotype has three groups: its cases, its controls, and their union. Sets of groups are stored as
bitsets, with three words per block of phenotypes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from casemill.kernels.bits import BITS, to_indicator_matrix

GROUPS_PER_SLOT = 3
_LABELLED = 2

# Sorting by these columns puts the phenotypes that lose the least from suppression first.
_PRIORITY_COLUMNS = ("depth", "sex_depth", "n_cases", "n_controls", "phenotype_id")


def get_group_slots(groups: np.ndarray) -> np.ndarray:
    """Return the phenotype slot of each group."""
    return groups // (GROUPS_PER_SLOT * BITS) * BITS + groups % BITS


def company(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Compute bitsets of the groups that contain (`always`) and overlap (`ever`) each group.

    Each output row holds one word of both bitsets, indexed by `place`.
    """
    n_words = GROUPS_PER_SLOT * n_blocks
    supersets = np.full((n_words * BITS, n_words), -1)
    overlaps = np.full((n_words * BITS, n_words), 0)
    for batch in batches:
        cases, controls = (
            batch[side].flatten().to_numpy() for side in ("cases", "controls")
        )
        bitsets = np.column_stack([cases, controls, cases | controls]).reshape(
            -1, n_words
        )
        for group in range(len(supersets)):
            members = bitsets[bitsets[:, group // BITS] >> group % BITS & 1 == 1]
            supersets[group] &= np.bitwise_and.reduce(members, axis=0)
            overlaps[group] |= np.bitwise_or.reduce(members, axis=0)
    indices = np.flatnonzero(overlaps.any(axis=1).repeat(n_words))
    yield pa.record_batch(
        {
            "place": indices,
            "always": supersets.flat[indices],
            "ever": overlaps.flat[indices],
        }
    )


@dataclass(frozen=True)
class Groups:
    """Each group's id, overlap bitset (`ever`), `sizes` by rank and sex, and phenotype `depths`.

    When one of several phenotypes must be suppressed further, the one with the lowest priority
    (`worth`) is chosen, unless another is already suppressed to the required depths (`conceded`).
    """

    ids: np.ndarray
    ever: np.ndarray
    sizes: np.ndarray
    depths: np.ndarray
    worth: np.ndarray
    conceded: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Groups":
        """Build the groups from a table with one row per `part`."""
        table = table.sort_by(
            [(name, "ascending") for name in (*_PRIORITY_COLUMNS, "part")]
        )
        ids = table["part"].to_numpy()
        overlaps, sizes, existing_limits = (
            table[name].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            for name in ("ever", "sizes", "conceded")
        )
        depths = np.column_stack([table["depth"], table["sex_depth"]])
        priority = (np.diff(get_group_slots(ids), prepend=-1) != 0).cumsum()
        return cls(
            ids,
            overlaps,
            sizes.reshape(len(ids), -1, 2),
            depths,
            priority,
            existing_limits,
        )

    def giving_way(
        self, candidates: np.ndarray, required_depths: np.ndarray, skip_first: bool
    ) -> int:
        """Choose the group to limit to `required_depths`. Any candidate prevents the disclosure."""
        already_limited = candidates[
            (self.conceded[candidates] <= required_depths).all(axis=1)
        ]
        if len(already_limited):
            return already_limited[self.worth[already_limited].argmax()]
        candidates = (
            candidates[1:] if skip_first and len(candidates) > 1 else candidates
        )
        return candidates[self.worth[candidates].argmin()]

    def figures(self, groups: np.ndarray) -> np.ndarray:
        """Return the groups' cell counts and cumulative tail counts, in total and by sex."""
        sizes = self.sizes[groups]
        cells = np.concatenate([sizes.sum(axis=2, keepdims=True), sizes], axis=2)
        return np.stack([cells, cells[:, ::-1].cumsum(axis=1)[:, ::-1]], axis=1)

    def known(self, depths: np.ndarray) -> np.ndarray:
        """Return a mask of the `figures` derivable from the counts published at these depths."""
        ranks = np.arange(1, self.sizes.shape[1] + 1)
        required_depths = np.stack([ranks, ranks - 1])[:, :, None]
        return required_depths <= depths[..., None, None, [0, 1, 1]]

    def safe_depths(
        self, counts: np.ndarray, depths: np.ndarray, least: int
    ) -> np.ndarray:
        """Return the maximum depths, up to `depths`, with no derivable count below `least`."""
        depths = depths.copy()
        while (
            is_too_small := ((counts < least) & self.known(depths)).any(axis=(0, 1))
        ).any():
            depths -= [is_too_small[0], is_too_small[1:].any()]
        return depths


def _assign_cliques(overlaps: np.ndarray) -> np.ndarray:
    """Greedily assign clique labels, such that any two groups with the same label overlap."""
    labels = np.zeros(len(overlaps), np.int64)
    for group in range(1, len(overlaps)):
        disjoint_labels = labels[:group][~overlaps[group, :group]]
        labels[group] = np.bincount(disjoint_labels, minlength=group + 1).argmin()
    return labels


def _compute_removal_bounds(counts: np.ndarray, cliques: np.ndarray) -> np.ndarray:
    """Upper-bound the total count of disjoint parts in each suffix by summing clique maxima."""
    increments = counts[::-1].copy()
    cliques = cliques[::-1]
    for clique in np.flatnonzero(np.bincount(cliques) > 1):
        running_max = np.maximum.accumulate(increments[cliques == clique])
        increments[cliques == clique] = np.diff(running_max, axis=0, prepend=0)
    return increments.cumsum(axis=0)[::-1]


def _find_differencing_limits(
    groups: Groups, superset_id: int, least: int
) -> Iterator[tuple[int, int, int]]:
    """Yield depth limits where subtracting disjoint parts of a superset leaves too few people."""
    superset_idx = (groups.ids == superset_id).argmax()
    totals = groups.sizes.sum(axis=(1, 2))
    parts = np.flatnonzero((totals < totals[superset_idx]) & (groups.depths[:, 0] >= 0))
    members = np.append(
        superset_idx, parts[np.lexsort((groups.worth[parts], -totals[parts]))]
    )
    ids = groups.ids[members]
    counts = groups.figures(members)
    depths = groups.depths[members]
    slots = get_group_slots(ids)

    # Many phenotypes may label the same people. In that case, suppress a part, not all of them.
    n_equal = (totals == totals[superset_idx]).sum()
    is_shared_cohort = (
        superset_id // BITS % GROUPS_PER_SLOT == _LABELLED and n_equal > 1
    )

    overlaps = np.array(
        [to_indicator_matrix(groups.ever[[member]], bool)[0, ids] for member in members]
    )
    cliques = _assign_cliques(overlaps)
    # Parts with the same counts and overlaps are equivalent: they leave the same remainders.
    signatures = np.column_stack(
        [np.packbits(overlaps, axis=1), counts.reshape(len(members), -1)]
    )
    signature_ids = np.unique(signatures, axis=0, return_inverse=True)[1].ravel()

    stack = [([0], counts[0], np.arange(1, len(members)))]
    while stack:
        selected, remainder, candidates = stack.pop()
        min_depths = depths[selected].min(axis=0)
        if min_depths[0] < 0 or not remainder.any():
            continue
        last = selected[-1]
        if (
            (depths[:last][signature_ids[:last] == signature_ids[last]] >= depths[last])
            .all(axis=1)
            .any()
        ):
            continue
        safe_depths = groups.safe_depths(remainder, min_depths, least)
        if (safe_depths != min_depths).any():
            required_depths = np.where(safe_depths < min_depths, safe_depths, np.inf)
            slot = get_group_slots(
                groups.ids[
                    groups.giving_way(
                        members[selected], required_depths, is_shared_cohort
                    )
                ]
            )
            limit = np.where(
                safe_depths < min_depths, safe_depths, depths[slots == slot][0]
            )
            depths[slots == slot] = limit[0], limit.min()
            yield slot, limit[0], limit.min()

        if len(selected) > 1:
            candidates = candidates[~overlaps[last, candidates]]
        removal_bounds = _compute_removal_bounds(
            counts[candidates] * groups.known(depths[candidates]), cliques[candidates]
        )
        may_disclose = (
            (remainder - removal_bounds < least) & groups.known(safe_depths)
        ).any(axis=(1, 2, 3))
        for i in np.flatnonzero(may_disclose)[::-1]:
            stack.append(
                (
                    [*selected, candidates[i]],
                    remainder - counts[candidates[i]],
                    candidates[i + 1 :],
                )
            )


def remainder_limits(parts: pa.Table, least: int) -> pa.Table:
    """Return per-slot depth limits that hide every remainder of one `whole` below `least`."""
    limits = list(
        _find_differencing_limits(Groups.of(parts), parts["whole"][0].as_py(), least)
    )
    columns = np.array(limits, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), names=["slot", "depth", "sex_depth"])
