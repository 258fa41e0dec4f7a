"""Parallelism helpers: concurrent actions, explicit partition counts and Arrow tasks."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from casemill import kernels
from casemill.sources.files import scanned_bytes

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_ACTIONS = 8
_MIN_ROWS_PER_TASK = 25_000

TASK_INPUT_SETTING = "spark.casemill.taskInputBytes"
DEFAULT_TASK_INPUT = 8 * 2**20

# Approximate size of one event in a compressed file.
_STORED_ROW_BYTES = 24


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the independent Spark jobs of `action(item)` concurrently; return results in order."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str, n_produced: float) -> DataFrame:
    """Repartition by `keys` before a step that expands a small input to about `n_produced` rows.

    AQE sizes partitions by input bytes, so it would coalesce them into too few tasks. It respects
    an explicit partition count, so one is set when the expected output is large enough.
    """
    n_tasks = get_shuffle_partitions(df.sparkSession)
    if n_produced < n_tasks * _MIN_ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(n_tasks, *keys)


def estimate_task_count(events: DataFrame) -> int:
    """How many tasks it takes for each to get `spark.casemill.taskInputBytes` of stored `events`.

    Events that do not come straight from files, such as a stream's batch, are counted.
    """
    n_bytes = scanned_bytes(events) or events.count() * _STORED_ROW_BYTES
    bytes_per_task = events.sparkSession.conf.get(
        TASK_INPUT_SETTING, str(DEFAULT_TASK_INPUT)
    )
    return math.ceil(n_bytes / int(bytes_per_task))


def repartition_at_least(df: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into at least `n_tasks` before a step that expands and buffers rows.

    AQE sees only the small input size and never exceeds the session's shuffle partition count.
    With `estimate_task_count`, more data increases the task count rather than memory per task.
    """
    if n_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def bind_kernel(kernel: Callable, **kwargs: Any) -> Callable:
    """Bind keyword arguments to a kernel for use with `mapInArrow` or `applyInPandas`.

    `casemill.kernels` is pickled by value, so it does not need to be installed on executors.
    """
    cloudpickle.register_pickle_by_value(kernels)
    return lambda data: kernel(data, **kwargs)
