"""Pushdown predicates that let scans of sorted files skip rows a later join would drop."""

import numpy as np

_MAX_RANGES = 128


def build_range_predicate(
    column: str, ids: np.ndarray, max_ranges: int = _MAX_RANGES
) -> str:
    """Build a SQL predicate covering all integer `ids` with ranges split at the widest gaps.

    Parquet can evaluate it against row group and page min/max statistics. The ranges are nested
    as a binary search tree, so each row is compared with only a few of them.
    """
    ids = np.unique(ids)
    if not len(ids):
        return "false"
    splits = np.sort(
        np.argsort(-np.diff(ids.astype(float)), kind="stable")[: max_ranges - 1]
    )
    lower_bounds = ids[np.append(0, splits + 1)]
    upper_bounds = ids[np.append(splits, -1)]

    def build_subtree(first: int, last: int) -> str:
        predicate = (
            f"{column} >= {lower_bounds[first]}L AND {column} <= {upper_bounds[last]}L"
        )
        if first == last:
            return f"({predicate})"
        mid = (first + last) // 2
        return f"({predicate} AND ({build_subtree(first, mid)} OR {build_subtree(mid + 1, last)}))"

    return build_subtree(0, len(lower_bounds) - 1)
