import numpy as np
import pyarrow as pa

from casemill.kernels import mixtures


def test_cases_are_packed_into_few_rows_and_all_counted():
    cases = pa.record_batch(
        {
            "slot": [3] * 6000 + [8] * 3,
            "onset_age": [40.0] * 6003,
            "n_concepts": [2] * 6003,
            "history": [[7, 9, 2], [], [2, 4]] * 2001,
        }
    )
    layout = mixtures.TermLayout(np.array([3, 8]), np.array([2, 0]))
    log_weights = np.log([[1, 3], [1, 1]])
    model = mixtures.MixtureParams(
        layout, log_weights, np.zeros((2, 4, 2)), log_weights > 0
    )

    packed_batches = list(mixtures.pack([cases], layout, concepts=np.array([7, 2])))
    (sums,) = mixtures.tally(packed_batches, model)

    assert sum(map(len, packed_batches)) == 4
    assert np.allclose(sums["c0"][:4], [500, 1500, 2500, 1.5])
    assert np.allclose(sums["c1"][:4], [1500, 2500, 3500, 1.5])
