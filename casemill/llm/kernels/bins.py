"""Best-fit decreasing bin packing with variable bin capacities."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import iter_key_groups


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> np.ndarray:
    """Pack items into bins and return a (bin id, offset, bin capacity) row for each item.

    `sizes` must be sorted in ascending order. Items are placed largest first into the open bin
    with the tightest fit. If none fits, a new bin is opened with the capacity that has the lowest
    cost per unit the remaining items could fill. Finally, each bin is resized to the cheapest
    capacity that holds its contents.
    """
    prefix_sums = [0, *accumulate(sizes)]
    assignments = np.zeros((len(sizes), 3), np.int64)
    open_bins: list[tuple[int, int]] = []
    loads: list[int] = []

    def unit_cost(item_idx: int, capacity: int) -> float:
        free_space = capacity - sizes[item_idx]
        pending_size = prefix_sums[bisect_right(sizes, free_space, hi=item_idx)]
        return costs[capacity] / (sizes[item_idx] + min(free_space, pending_size))

    for item_idx in reversed(range(len(sizes))):
        size = sizes[item_idx]
        if (best_fit_idx := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            _, free_space = min(
                (unit_cost(item_idx, cap), cap) for cap in costs if cap >= size
            )
            bin_id = len(loads)
            loads.append(0)
        assignments[item_idx, :2] = bin_id, loads[bin_id]
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))

    capacities = [
        min((costs[cap], cap) for cap in costs if cap >= load)[1] for load in loads
    ]
    assignments[:, 2] = np.take(capacities, assignments[:, 0])
    return assignments


def pack_pools(
    batches: Iterator[pa.RecordBatch], costs: Mapping[int, float]
) -> Iterator[pa.RecordBatch]:
    """Bin-pack each `pool`, adding `sequence_id`, `position` and `capacity` columns.

    Rows must be sorted by ascending `n_tokens` within each pool.
    """
    for pool in iter_key_groups(batches, "pool"):
        bin_ids, positions, capacities = pack_best_fit(
            pool["n_tokens"].to_pylist(), costs
        ).T
        yield (
            pool.drop_columns("pool")
            .append_column("sequence_id", pool["pool"].to_numpy() << 32 | bin_ids)
            .append_column("position", positions)
            .append_column("capacity", capacities)
        )
