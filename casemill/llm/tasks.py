"""Running the kernels on executors, which need not have this package installed."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.llm import kernels


def bound(kernel: Callable, **arguments: Any) -> Callable:
    """A kernel with its `arguments`, for `mapInArrow`."""
    cloudpickle.register_pickle_by_value(kernels)
    return lambda batches: kernel(batches, **arguments)


def apply_arrow_kernel(
    kernel: Callable, values: Column | str, returns: str, **arguments: Any
) -> Column:
    """The column that a kernel makes from Arrow batches of `values`."""
    run = bound(kernel, **arguments)

    def on_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run(batches)

    on_batches.__name__ = kernel.__name__
    # The mark only keeps the optimizer from running the kernel again inside a filter on its result.
    return F.arrow_udf(on_batches, returns).asNondeterministic()(values)
