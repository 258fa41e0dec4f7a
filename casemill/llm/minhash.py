"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

IDF weighting prevents documents from matching on boilerplate alone. Each text's signature is built
with improved consistent weighted sampling. Texts that match on a full LSH band become candidate
pairs, which are then verified using exact weighted Jaccard similarity.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.copies import deduplicate_by_cluster, cluster_duplicate_texts
from casemill.llm.kernels import weighted
from casemill.llm.kernels.weighted import JaccardVerifier, ShingleWeights
from casemill.llm.tasks import apply_arrow_kernel, bound
from casemill.llm.tiles import BlockSize
from casemill.plans.checkpoints import checkpoint_as_table, checkpoint_with_metrics

_BYTES_PER_WORD = 7


def compute_shingle_weights(
    docs: DataFrame, width: int = 5, rare_share: float = 2**-18
) -> ShingleWeights:
    """Compute IDF weights for shingles of `width` words from exact document frequencies.

    A shingle in df of N documents has weight 1 + ln(N / max(df, floor)), where the floor is
    `rare_share` of the sum of all df, and at least 1. Shingles below the floor get the same weight,
    so a few duplicates do not make a text look like boilerplate. Fewer than 1 / `rare_share`
    shingles exceed the floor.

    Two passes avoid shuffling every shingle. For a shingle above the floor, the per-batch counts in
    excess of `rare_share` / 2 of the batch's postings sum to more than half the floor. At most
    2 / `rare_share` shingles qualify. The first pass finds them and the second counts them.
    """
    texts_df = docs.select("text")
    n_docs, n_bytes = texts_df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    # Coalesce small partitions: in a small batch, even a single occurrence exceeds the threshold.
    batch_size = math.ceil(8 / rare_share)
    excess_df = texts_df.coalesce(
        max(1, n_bytes // (batch_size * _BYTES_PER_WORD))
    ).mapInArrow(
        bound(
            weighted.excess_counts,
            width=width,
            share=rare_share / 2,
            run_size=batch_size,
        ),
        "shingle long, excess double",
    )
    excess_df, metrics = checkpoint_with_metrics(
        excess_df.groupBy("shingle").agg(F.sum("excess").alias("excess")),
        checkpoint_as_table,
        n_postings=F.expr("coalesce(max(if(shingle IS NULL, excess, 0)), 0)"),
    )
    freq_floor = max(1.0, rare_share * metrics["n_postings"])
    min_excess = (freq_floor - rare_share / 2 * metrics["n_postings"]) * (1 - 1e-9)
    candidates_df = (
        excess_df.where(F.col("excess") >= min_excess).select("shingle").dropna()
    )
    candidate_hashes = np.sort(
        candidates_df.toArrow()["shingle"].to_numpy().view(np.uint64)
    )

    counts_df = texts_df.mapInArrow(
        bound(weighted.document_counts, width=width, wanted=candidate_hashes),
        "shingle long, n long",
    )
    common_shingles = (
        counts_df.groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(f"n > {freq_floor}D")
        .toArrow()
    )
    hashes = common_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    n_docs = max(n_docs, freq_floor)
    common_idf = 1 + np.log(n_docs / common_shingles["n"].to_numpy()[order])
    return ShingleWeights(
        width, hashes[order], common_idf, 1 + np.log(n_docs / freq_floor)
    )


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    weights: ShingleWeights | None = None,
    n_bands: int = 20,
    band_size: int = 5,
    block_size: BlockSize = BlockSize(),
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size`, `kept` and the text's `digest` for each input row.

    Clusters are connected components of pairs with weighted Jaccard similarity of at least
    `threshold`. The default bands miss a pair at 0.8 with probability 0.0004, and pairs below the
    threshold are never linked. `class_id` is the cluster's minimum `doc_id`, and rows with that id
    are marked `kept`. `weights` defaults to the IDF weights of five-word shingles in `docs`. Case
    and punctuation are ignored.

    Texts are never truncated, and a text of under five words is a single shingle. Null texts are
    treated as empty, and texts without words match only exact duplicates. Duplicate rows get the
    same result. A row with a null id is kept only if every id in its cluster is null. Empty input
    produces empty output.
    """
    weights = weights or compute_shingle_weights(docs)
    lsh_params = {
        "weights": weights,
        "n_bands": n_bands,
        "band_size": band_size,
        "seed": seed,
    }

    def compute_band_keys(text: Column) -> Column:
        return apply_arrow_kernel(weighted.band_keys, text, "array<long>", **lsh_params)

    return cluster_duplicate_texts(
        docs, compute_band_keys, JaccardVerifier(weights, threshold), block_size
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the rows kept by `near_duplicates` with all columns, deduplicating repeated rows."""
    return deduplicate_by_cluster(docs, near_duplicates(docs, threshold))
