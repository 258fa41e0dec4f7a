"""Near-duplicate vector detection using lattice-based locality-sensitive hashing (LSH).

Random projections are decoded to points of the E8 lattice, whose cells are more spherical than
those of a grid and so keep more close pairs together. Vectors that share a cell, either their own
or a probed one, in any hash table are compared by exact cosine similarity.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.llm.copies import DuplicateGraph, digest
from casemill.llm.kernels.lattice import LatticeHash, cell_keys
from casemill.llm.kernels.links import cosine_links
from casemill.llm.tasks import apply_arrow_kernel, bound
from casemill.llm.tiles import BlockSize, compare_tiles, plan_tiles
from casemill.plans.checkpoints import checkpoint_as_table

# NaN sorts above infinity, so one comparison rules out both.
_IS_VALID_VECTOR_SQL = """coalesce(
    label IS NOT NULL
    AND forall(vector, x -> abs(x) < double('inf'))
    AND exists(vector, x -> x != 0), false)"""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    index: LatticeHash = LatticeHash(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings`.

    Rows are linked if they match on the `within` column and the double-precision cosine similarity
    of their `embedding` is at least `threshold`, which must be below 1. The default index has over
    99.9% recall for pairs at the threshold. `n_links` counts the other rows linked directly,
    `component_id` is the minimum id in the connected component, and rows with that id are `kept`.

    Identical vectors, including duplicate rows, are compared once but counted individually. A row
    has no links if `within` is null, or its vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different lengths are never linked. A row with a null id is kept
    only if all ids in its component are null. Empty input produces empty output.
    """
    if not -1 <= threshold < 1:
        raise ValueError("The threshold must be a cosine below 1")
    rows = embeddings.select(
        F.col("vec_id").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
        (F.col(within) if within else F.lit("")).cast("string").alias("label"),
    )
    item = F.struct(
        F.concat_ws(":", F.size("vector"), "label").alias("scope"), "vector"
    )
    valid_rows = rows.where(_IS_VALID_VECTOR_SQL).select(
        "id",
        digest(F.to_json(item)).alias("digest"),
        item.alias("item"),
        (8 * F.size("vector")).alias("n_bytes"),
    )
    distance = math.sqrt(2 - 2 * threshold)
    cells = apply_arrow_kernel(
        cell_keys, "item.vector", "array<long>", index=index, distance=distance
    )
    graph = DuplicateGraph(
        valid_rows, F.transform(cells, lambda cell: F.xxhash64(cell, "item.scope"))
    )

    edges = checkpoint_as_table(
        compare_tiles(
            plan_tiles(graph.candidates.drop("item"), block_size),
            graph.candidates.select("node", "n_copies", "item"),
            bound(cosine_links, threshold=threshold),
            "node long, root long, n_links long",
        )
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clustered = graph.classes(edges.select("node", "root"), degrees).selectExpr(
        "id", "coalesce(n_links, 0) + n_copies - 1 AS n_links", "class_id"
    )
    invalid_rows = rows.where(f"NOT {_IS_VALID_VECTOR_SQL}").selectExpr(
        "id", "0L AS n_links", "id AS class_id"
    )
    return clustered.unionByName(invalid_rows).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )
