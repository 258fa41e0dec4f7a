"""Checkpoints and working directories that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="casemill-")
    folder = folder.rstrip("/")
    current_folder = sc.getCheckpointDir()
    if current_folder is None or urlsplit(folder).path not in current_folder:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return `output` if provided, otherwise a unique path in the shared folder."""
    return output or f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk for reuse within a `with` block, unless already cached.

    Unlike a `checkpoint`, the copy is released on exit and lost partitions are recomputed.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading back, for use in iterative algorithms.

    A regular checkpoint inherits Spark's size estimate, and each join multiplies the estimates.
    After a dozen self-joins the estimate has millions of digits, and computing it takes longer
    than the job. Reading from Parquet resets the statistics to the actual size.
    """
    path = resolve_output_folder(rows.sparkSession, None, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    columns = [aggregate.alias(name) for name, aggregate in metrics.items()]
    return materialize(rows.observe(observation, *columns)), observation.get
