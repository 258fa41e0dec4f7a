"""Shared steps of the near-duplicate searches, from hash buckets to duplicate clusters."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.components import find_connected_components
from casemill.llm.frames import Summary, count_by_key
from casemill.llm.kernels.links import Verifier, spanning_links
from casemill.llm.tasks import bound
from casemill.llm.tiles import (
    BlockSize,
    compare_tiles,
    find_neighbourhoods,
    plan_tiles,
    merge_skewed_buckets,
)
from casemill.plans.checkpoints import checkpoint_as_table


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a text. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(value, F.lit("")), 256), 1, 32))


class DuplicateGraph:
    """A graph over rows of `id`, `digest`, `item` and `n_bytes`, with one node per distinct digest.

    `candidates` holds the nodes that share one of their `buckets` with another node, along with
    their item and row count (`n_copies`). Only the candidates' items are ever materialised.
    """

    def __init__(self, rows: DataFrame, buckets: Column):
        self._rows = checkpoint_as_table(
            rows.select("id", "digest", buckets.alias("buckets"))
        )
        digests = count_by_key(
            self._rows, "digest", first_id=F.min("id"), buckets=F.first("buckets")
        )
        self._nodes = checkpoint_as_table(
            digests.selectExpr("*", "monotonically_increasing_id() AS node")
        )
        node_counts = self._nodes.selectExpr("node", "digest", "n_rows AS n_copies")
        items = rows.select("digest", "item", "n_bytes").dropDuplicates(["digest"])
        self.candidates = checkpoint_as_table(
            items.join(
                find_neighbourhoods(self._nodes).join(node_counts, "node"), "digest"
            ).selectExpr(
                "* EXCEPT (digest)", "xxhash64(digest) AS spread", "node AS class"
            )
        )

    def classes(
        self, edges: DataFrame, node_attributes: DataFrame | None = None
    ) -> DataFrame:
        """Label each row with its connected component's minimum id (`class_id`) and `class_size`.

        `n_copies` counts the rows with the same digest. Any `node_attributes` are joined in.
        """
        nodes = self._nodes.selectExpr(
            "node", "digest", "first_id", "n_rows AS n_copies"
        )
        if node_attributes is not None:
            nodes = nodes.join(node_attributes, "node", "left")
        components = nodes.join(find_connected_components(edges), "node", "left")
        components = checkpoint_as_table(
            components.withColumn("root", F.coalesce("root", "node"))
        )
        cluster_stats = count_by_key(
            components, "root", class_id=F.min("first_id"), class_size=F.sum("n_copies")
        )
        clustered = (
            Summary.of(cluster_stats, "root")
            .joined_to(components, "node")
            .drop("root", "node")
        )
        by_digest = Summary.of(
            clustered.withColumn("n_rows", F.col("n_copies")), "digest"
        )
        return by_digest.joined_to(self._rows.drop("buckets"), "id").drop(
            "n_rows", "first_id"
        )


def cluster_duplicate_texts(
    docs: DataFrame,
    buckets: Callable[[Column], Column],
    verifier: Verifier,
    block_size: BlockSize,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size`, `kept` and text `digest` for each row of `docs`.

    Identical texts are in the same cluster, as are texts that share a bucket and pass the verifier.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").alias("id"),
        digest(text).alias("digest"),
        text.alias("item"),
        F.octet_length(text).alias("n_bytes"),
    )
    graph = DuplicateGraph(rows, buckets(F.col("item")))
    items = graph.candidates.select("node", "buckets", "item")

    def find_edges(tiles: DataFrame) -> DataFrame:
        kernel = bound(spanning_links, verifier=verifier)
        return compare_tiles(tiles, items, kernel, "node long, root long")

    nodes = merge_skewed_buckets(
        graph.candidates.drop("item", "n_copies"), find_edges, block_size
    )
    edges = find_edges(plan_tiles(nodes, block_size)).unionByName(
        nodes.selectExpr("node", "class AS root")
    )
    return graph.classes(edges).selectExpr(
        "id AS doc_id", "class_id", "class_size", "id <=> class_id AS kept", "digest"
    )


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the `docs` that `cluster_duplicate_texts` keeps, deduplicated by id and text."""

    def build_join_key(text_digest: Column) -> Column:
        id_bytes = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
        return F.concat(text_digest, id_bytes).alias("key")

    keyed_docs = docs.select(
        build_join_key(digest(F.col("text"))), F.struct("*").alias("row")
    )
    canonical_keys = clusters.where("kept").select(build_join_key(F.col("digest")))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
