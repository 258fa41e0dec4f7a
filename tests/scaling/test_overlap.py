import tracemalloc

import pyarrow as pa

from casemill.kernels.overlap import count_overlaps


def test_count_overlaps_uses_bounded_memory_on_large_batch():
    people = pa.record_batch(
        {"cases": [[1], [3]] * 50_000, "controls": [[2], [0]] * 50_000}
    )

    tracemalloc.start()
    (counts,) = count_overlaps([people], n_slots=2)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert list(counts.to_pylist()[0].values()) == [0, 1, 50_000, 50_000, 0, 0, 100_000]
    assert peak_bytes < 16 * 2**20
