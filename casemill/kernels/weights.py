"""Log odds weights that measure the association between a concept and case status."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from casemill.kernels.bits import BITS, to_indicator_matrix

_COUNT_COLUMNS = ["n_cases_with", "n_controls_with", "n_cases", "n_controls"]


def shrunk_log_odds(
    batches: Iterator[pa.RecordBatch], prior: float
) -> Iterator[pa.RecordBatch]:
    """Replace each concept's per-slot count arrays with `weights`, three per slot.

    These are the log odds ratio on the full counts, leaving one case out, and leaving one control
    out. Each is smoothed with pseudocounts at the base rate, `prior` of them for the minority
    label. The weights are 0 for slots in `as_case`.
    """
    held_out_case = np.array([0, 1, 0])
    held_out_control = np.array([0, 0, 1])
    for batch in batches:
        cases_with, controls_with, cases, controls = (
            batch[name].flatten().to_numpy().reshape(-1, BITS, 1)
            for name in _COUNT_COLUMNS
        )
        cases = np.maximum(cases, 1)
        controls = np.maximum(controls, 1)
        smoothing = prior / np.minimum(cases, controls)
        weights = np.log1p(
            np.maximum(cases_with - held_out_case, 0) / (smoothing * cases)
        )
        weights -= np.log1p(
            np.maximum(controls_with - held_out_control, 0) / (smoothing * controls)
        )
        weights[to_indicator_matrix(batch["as_case"].to_numpy(), bool)] = 0

        offsets = np.arange(0, weights.size + 1, 3 * BITS, dtype=np.int32)
        column = pa.ListArray.from_arrays(offsets, weights.astype(np.float32).ravel())
        yield batch.drop_columns([*_COUNT_COLUMNS, "as_case"]).append_column(
            "weights", column
        )
