"""Skew-resistant joins for data that cannot be pre-aggregated by join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.plans.broadcasts import Sized, broadcast_if_small, materialize_with_size
from casemill.plans.parallel import get_shuffle_partitions

# Salt buckets for hot keys are this many times smaller than a task, so they distribute evenly.
_PIECES_PER_TASK = 32

_MAX_REPLICATION_FACTOR = 256


def replicated_join(
    df: DataFrame,
    lookup: Sized,
    join_keys: list[str],
    row_id: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a much smaller `lookup`, such as a vocabulary, on skewed `join_keys`.

    A lookup that is too large to broadcast is replicated per salt value, and `df` is salted by
    hashing `row_id`. This needs no key counts, so `df` may be a streaming DataFrame.
    """
    if lookup.is_small:
        return df.join(lookup.hinted, join_keys, how)
    n_salts = min(get_shuffle_partitions(df.sparkSession), _MAX_REPLICATION_FACTOR)
    salted = df.withColumn("_salt", F.pmod(F.hash(row_id), F.lit(n_salts)))
    replicated = lookup.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def salted_left_join(
    left: DataFrame, right: DataFrame, join_key: str, row_id: Column
) -> DataFrame:
    """Left-join a possibly skewed `left` to `right`, which must have one row per `join_key`.

    A small `right` is broadcast. Otherwise hot keys are identified first: those, including null,
    with more rows than the average task. There are always fewer hot keys than tasks. Their rows
    are salted by hashing `row_id`, and only the matching rows of `right` are replicated.
    """
    lookup = materialize_with_size(right)
    if lookup.is_small:
        return left.join(lookup.hinted, join_key, "left")

    counts = left.groupBy(F.col(join_key).alias("_hot_key")).count()
    rows_per_task = counts.agg(
        F.sum("count") / get_shuffle_partitions(left.sparkSession)
    ).scalar()
    hot_salt_count = F.ceil(F.col("count") / rows_per_task * _PIECES_PER_TASK).alias(
        "_pieces"
    )
    hot_keys = broadcast_if_small(
        counts.where(F.col("count") > rows_per_task).select("_hot_key", hot_salt_count)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            hot_keys, F.col(join_key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined.withColumn("_salt", salt).drop("_hot_key", "_pieces")

    salt_count = F.coalesce("_pieces", F.lit(1))
    salted = add_salt(left, F.pmod(F.xxhash64(row_id), salt_count))
    replicated = add_salt(lookup.rows, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")
