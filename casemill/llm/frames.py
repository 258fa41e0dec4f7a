"""Shared DataFrame utilities: sampling, literals and skew-aware joins."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.plans.checkpoints import checkpoint_as_table, checkpoint_with_metrics
from casemill.plans.parallel import get_shuffle_partitions

_MIN_HOT_KEY_ROWS = 256
_SPLITS_PER_PARTITION = 4


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), so a retried task draws the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53


def evaluate_once(
    value: Column | str, expression: Callable[[Column], Column]
) -> Column:
    """Return `expression(value)`, evaluating `value` once however often it is referenced."""
    return F.transform(F.array(value), expression)[0]


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `doc_id` as text, modulo `n_folds`, is `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_documents(docs: DataFrame, ids: DataFrame, max_documents: int) -> DataFrame:
    """Sample up to `max_documents` ids uniformly from `ids.doc_id` and return one `text` for each.

    Only the ids are sorted. They are downsampled first, so the sort stays small at any input size.
    """
    ids = ids.select("doc_id").dropna().distinct()
    sample_key = uniform("doc_id", F.lit("sample"))
    candidate_ids = ids.where(sample_key * ids.count() < 2 * max_documents)
    sampled_ids = F.broadcast(candidate_ids.orderBy(sample_key).limit(max_documents))
    texts = docs.select("doc_id", "text").join(sampled_ids, "doc_id", "left_semi")
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def to_nested_literal(value: Any, schema: str) -> Column:
    """Convert nested lists and dictionaries to a single literal column."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame that executors can evaluate without Python workers."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(to_nested_literal(rows, f"array<struct<{schema}>>"))
    )


@dataclass(frozen=True)
class Summary:
    """A checkpointed aggregate of a larger table: one row per `key`, with its count in `n_rows`."""

    rows: DataFrame
    key: str
    measured: dict[str, Any]

    @classmethod
    def of(cls, rows: DataFrame, key: str, **metric_exprs: Column) -> "Summary":
        """Checkpoint the rows to shared storage, computing `metric_exprs` in the same pass."""
        counts = {"n_total": F.sum("n_rows"), "n_most": F.max("n_rows")}
        counts = {name: F.coalesce(count, F.lit(0)) for name, count in counts.items()}
        checkpointed, metrics = checkpoint_with_metrics(
            rows, checkpoint_as_table, **counts, **metric_exprs
        )
        return cls(checkpointed, key, metrics)

    def joined_to(self, rows: DataFrame, row_id: str, how: str = "inner") -> DataFrame:
        """Join the summary columns back onto the source `rows`, salting hot keys.

        A key with more than one task's share of the rows is salted by `row_id` and input
        partition. There are fewer hot keys than tasks, so only those keys are broadcast.
        """
        n_tasks = get_shuffle_partitions(rows.sparkSession)
        skew_threshold = max(self.measured["n_total"] / n_tasks, _MIN_HOT_KEY_ROWS)
        if self.measured["n_most"] <= skew_threshold:
            return rows.join(self.rows, self.key, how)
        is_hot = F.col("n_rows") > skew_threshold
        n_salts = F.when(
            is_hot, F.ceil(F.col("n_rows") / skew_threshold * _SPLITS_PER_PARTITION)
        ).otherwise(1)
        hot_keys = F.broadcast(
            self.rows.where(is_hot).select(self.key, n_salts.alias("_pieces"))
        )
        salt = F.pmod(
            F.xxhash64(row_id, F.spark_partition_id()), F.coalesce("_pieces", F.lit(1))
        )
        salted = rows.join(hot_keys, self.key, "left").withColumn("_salt", salt)
        replicated = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [self.key, "_salt"], how).drop(
            "_salt", "_pieces"
        )


def count_by_key(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Group by `key` and compute the row count (`n_rows`) and the named aggregates."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.groupBy(key).agg(F.count("*").alias("n_rows"), *agg_exprs)
