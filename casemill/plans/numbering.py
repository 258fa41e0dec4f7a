"""Distributed row numbering for tables of any size.

A window function would send all rows through one task. Instead, rows are split into consecutive
runs, one per partition or file split, that are numbered in parallel. As in `RDD.zipWithIndex`,
only the length of each run is collected to the driver.
"""

from collections import Counter
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.plans.broadcasts import Sized, estimate_size_bytes
from casemill.plans.checkpoints import checkpoint, checkpoint_with_metrics


def number_across_runs(
    df: DataFrame,
    position_col: str,
    run_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Convert `position_col` to a 1-based row number that is consecutive across runs.

    `position_col` must increase by one within each run, from any starting value. Runs are ordered
    by `run_cols`. Numbering restarts for each group of the `within` columns, and a run may contain
    only a few such groups. None of these columns may be null.
    """
    keys = [*within, *run_cols]
    stats = df.groupBy(*keys).agg(
        F.count("*").alias("length"), F.min(position_col).alias("first")
    )
    sorted_runs = stats.toArrow().sort_by([(key, "ascending") for key in keys])
    running_counts, offsets = Counter(), []
    for run in sorted_runs.to_pylist():
        group = tuple(run[key] for key in within)
        offsets.append(running_counts[group] + 1 - run["first"])
        running_counts[group] += run["length"]

    lookup = sorted_runs.select(keys).append_column(
        "_shift", pa.array(offsets, pa.int64())
    )
    sized_lookup = Sized(
        df.sparkSession.createDataFrame(lookup), len(lookup), 2 * lookup.nbytes
    )
    return (
        df.join(sized_lookup.hinted, keys)
        .withColumn(position_col, F.col(position_col) + F.col("_shift"))
        .select(*(f"`{name}`" for name in df.columns))
    )


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a `row_number` per `within` group ordered by `order_by`, for a few groups of any size."""
    keys = [*within, *order_by]
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    indexed_df = sorted_df.withColumns(
        {"_run": F.spark_partition_id(), output_col: F.monotonically_increasing_id()}
    )
    return number_across_runs(
        checkpoint(indexed_df), output_col, ["_run"], within
    ).drop("_run")


def dense_ids(df: DataFrame, id_col: str, left_out: Collection[str] = ()) -> Sized:
    """Checkpoint `df` with contiguous 0-based ids and measure all columns not in `left_out`.

    Ids are assigned in arbitrary order, unless `df` already has such ids.
    """
    if id_col not in df.columns:
        df = df.withColumn(id_col, F.monotonically_increasing_id())
    n_bytes = estimate_size_bytes(df, left_out)
    df, metrics = checkpoint_with_metrics(
        df, n=F.count("*"), last=F.max(id_col), n_bytes=n_bytes
    )
    if metrics["n"] and metrics["last"] >= metrics["n"]:
        # monotonically_increasing_id leaves gaps between partitions, so renumber the rows.
        numbered = number_rows(df, "_place", [id_col])
        df = checkpoint(numbered.withColumn(id_col, F.col("_place") - 1).drop("_place"))
    return Sized(df, metrics["n"], metrics["n_bytes"])


def cross_join_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Cross join `df` with `groups`, so that reports include combinations with no data.

    Each row is replicated once per group and equi-joined on the group id, so the cost is
    proportional to the output. `groups` is broadcast only if its measured size is small enough.
    """
    numbered = dense_ids(groups, "_group")
    replicated = df.selectExpr(
        "*", f"explode(sequence(0L, {numbered.n_rows - 1}L)) AS _group"
    )
    return replicated.join(numbered.hinted, "_group").drop("_group")
