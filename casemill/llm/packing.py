"""Bin-pack documents into training sequences of several allowed lengths.

A single fixed length either splits long documents or wastes attention compute on short ones.
Instead, each sequence uses the cheapest length that fits its contents, and a document is split only
if it exceeds the maximum length.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.kernels.bins import pack_pools
from casemill.llm.tasks import bound
from casemill.plans.checkpoints import checkpoint_as_table, checkpoint_with_metrics
from casemill.plans.parallel import get_shuffle_partitions


def compute_sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the compute cost of each sequence length, in token equivalents.

    Each sequence has a fixed `overhead`. Attention doubles the per-token cost at a length of
    `attention_parity`.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def _partition_into_pools(chunks: DataFrame, pool_size: int) -> DataFrame:
    """Expand each chunk into `n_copies` rows, partitioned by `pool`.

    Copies are assigned to pools round-robin, starting from a pool chosen by the chunk's hash. They
    are shuffled as counts, so a chunk sends at most one row to each pool regardless of `n_copies`.
    """
    chunks, metrics = checkpoint_with_metrics(
        chunks, checkpoint_as_table, n=F.sum("n_copies")
    )
    n_pools = math.ceil((metrics["n"] or 1) / pool_size)
    start_pool_sql = f"pmod(xxhash64(doc_id, doc_offset, length), {n_pools})"
    return (
        chunks.selectExpr(
            "*", f"explode(sequence(0L, least(n_copies, {n_pools}) - 1)) AS turn"
        )
        .selectExpr(
            "doc_id",
            "doc_offset",
            "n_tokens",
            f"({start_pool_sql} + turn) % {n_pools} AS pool",
            f"int((n_copies - 1 - turn) DIV {n_pools}) + 1 AS n",
        )
        .repartition(min(n_pools, get_shuffle_partitions(chunks.sparkSession)), "pool")
        .selectExpr(
            "inline(array_repeat(struct(doc_id, doc_offset, n_tokens, pool), n))"
        )
    )


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    costs: Mapping[int, float] | None = None,
    pool_size: int = 20_000,
) -> DataFrame:
    """Assign every token to a sequence using best-fit packing across all lengths in `costs`.

    Returns one row per chunk with its `sequence_id`, the sequence's `capacity`, its `position` in
    the sequence, `doc_id`, `doc_offset` within the document and `n_tokens`. Chunks are hashed into
    pools of about `pool_size`, which are packed in parallel. Each pool reflects the overall size
    distribution, so this adds little padding over a single pool. Ties are broken by `doc_id`, and
    the plan is deterministic regardless of input order or partitioning.

    Rows with a null or zero token count are skipped. Duplicate rows and rows with a null id are
    packed normally, with duplicates spread evenly across pools. Empty input gives an empty plan.
    """
    costs = dict(compute_sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("Sequence lengths must be given and positive")
    max_length = max(costs)
    chunks = (
        docs.select(F.col("doc_id").cast("long"), n_tokens.cast("long").alias("length"))
        .where("length > 0")
        .groupBy("doc_id", "length")
        .agg(F.count("*").alias("n_copies"))
        .selectExpr(
            "*", f"explode(sequence(0L, length - 1, {max_length}L)) AS doc_offset"
        )
        .selectExpr("*", f"least(length - doc_offset, {max_length}L) AS n_tokens")
    )
    return (
        _partition_into_pools(chunks, pool_size)
        .sortWithinPartitions(
            "pool", "n_tokens", F.desc("doc_id"), F.desc("doc_offset")
        )
        .mapInArrow(
            bound(pack_pools, costs=costs),
            "doc_id long, doc_offset long, n_tokens long, "
            "sequence_id long, position long, capacity long",
        )
        .select(
            "sequence_id", "capacity", "position", "doc_id", "doc_offset", "n_tokens"
        )
    )


def assemble_sequences(
    plan: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build sequences from a packing plan: `sequence_id`, padded `input_ids` and chunk `lengths`.

    `tokens` must have one row per document, with a non-null `doc_id` and its token `ids`.
    """
    chunks = tokens.select("doc_id", "ids").join(plan, "doc_id")
    chunk = F.struct(
        "position", F.slice("ids", F.col("doc_offset") + 1, "n_tokens").alias("ids")
    )
    return (
        chunks.groupBy("sequence_id", "capacity")
        .agg(F.sort_array(F.collect_list(chunk))["ids"].alias("pieces"))
        .selectExpr("*", "flatten(pieces) AS ids")
        .selectExpr(
            "sequence_id",
            f"concat(ids, array_repeat({pad_id}, CAST(capacity AS INT) - size(ids))) AS input_ids",
            "transform(pieces, piece -> size(piece)) AS lengths",
        )
    )
