"""Broadcast hints based on measured DataFrame size.

Spark cannot estimate the size of a filtered vocabulary or an expanded concept set, and by the
time adaptive query execution (AQE) has runtime statistics, the events have already been shuffled.
These join sides are therefore measured up front. A side that is too large gets no hint and uses
a shuffle join, where AQE splits the skewed partitions of common concepts.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from casemill.plans.checkpoints import checkpoint_with_metrics

LIMIT_SETTING = "spark.casemill.broadcastBytes"
DEFAULT_LIMIT = 128 * 2**20

FIELD_BYTES = 8


def estimate_size_bytes(df: DataFrame, left_out: Collection[str] = ()) -> Column:
    """Return an aggregate for an upper bound on the size of `df` in Spark's binary row format."""
    fields = [field for field in df.schema if field.name not in left_out]
    size_exprs = [f"{FIELD_BYTES * (len(fields) + 1)}L"]
    for field in fields:
        dtype = field.dataType
        if isinstance(dtype, StringType | BinaryType):
            size_exprs.append(
                f"coalesce(octet_length(`{field.name}`), 0) + {FIELD_BYTES}"
            )
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            size_exprs.append(
                f"(coalesce(array_size(`{field.name}`), 0) + 2) * {FIELD_BYTES + 1}"
            )
        elif not isinstance(dtype, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


@dataclass(frozen=True)
class Sized:
    """A DataFrame with its measured row count and size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the rows are within the session's `spark.casemill.broadcastBytes`."""
        threshold = self.rows.sparkSession.conf.get(LIMIT_SETTING, str(DEFAULT_LIMIT))
        return self.n_bytes <= int(threshold)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the threshold."""
        return self.rows.hint("broadcast") if self.is_small else self.rows

    def where(self, condition: Column | str) -> "Sized":
        """Filter the rows, keeping the unfiltered size as an upper bound."""
        return replace(self, rows=self.rows.where(condition))

    def narrowed(self, *columns: str) -> DataFrame:
        """Select measured columns using SQL expressions, with a broadcast hint if small enough."""
        return replace(self, rows=self.rows.selectExpr(*columns)).hinted


def materialize_with_size(df: DataFrame, left_out: Collection[str] = ()) -> Sized:
    """Checkpoint `df` and measure its size in the same pass, excluding the `left_out` columns."""
    n_bytes = estimate_size_bytes(df, left_out)
    checkpointed, metrics = checkpoint_with_metrics(
        df, n_rows=F.count("*"), n_bytes=n_bytes
    )
    return Sized(checkpointed, **metrics)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its measured size is within the threshold."""
    return materialize_with_size(df).hinted
