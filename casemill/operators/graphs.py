"""Shortest paths and connected components, each computed in a logarithmic number of iterations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.plans.checkpoints import checkpoint_as_table, checkpoint_with_metrics


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from `tail` to every other reachable `head` over directed `edges`.

    Each iteration extends shortest paths of exactly n edges with paths of up to n edges, which
    doubles the maximum path length covered. Cyclic graphs are supported.
    """
    paths = edges.where("tail != head").selectExpr("tail", "head", "1 AS hops")
    for iteration in count():
        max_hops = 2**iteration
        shortest = paths.groupBy("tail", "head").agg(F.min("hops").alias("hops"))
        distances, metrics = checkpoint_with_metrics(
            shortest, checkpoint_as_table, longest=F.max("hops")
        )
        if metrics["longest"] != max_hops:
            return distances
        prefixes = distances.where(f"hops = {max_hops}").selectExpr(
            "tail", "head AS via"
        )
        suffixes = distances.selectExpr(
            "tail AS via", "head", f"hops + {max_hops} AS hops"
        )
        extended_paths = (
            prefixes.join(suffixes, "via").where("tail != head").drop("via")
        )
        paths = distances.unionByName(extended_paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` with a `component`, identified by a member node.

    Each iteration maps every node to the lowest-hashing node among itself and its neighbours, then
    contracts each group into a single node. The hash is salted with the iteration number, so a
    constant fraction of nodes is eliminated each time regardless of ID order. Self-loops are
    ignored.
    """

    def relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
        joined = df.join(leaders.withColumnRenamed("node", column), column, "left")
        return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")

    components = edges.selectExpr("tail AS node", "tail AS component").limit(0)
    for iteration in count():
        canonical_edges = edges.where("tail != head").selectExpr(
            "least(tail, head) AS tail", "greatest(tail, head) AS head"
        )
        edges, metrics = checkpoint_with_metrics(
            canonical_edges.distinct(), checkpoint_as_table, n_links=F.count("*")
        )
        if not metrics["n_links"]:
            return components
        min_hash_node_sql = (
            f"if(xxhash64(tail, {iteration}) < xxhash64(head, {iteration}), tail, head)"
        )
        leaders = checkpoint_as_table(
            edges.selectExpr(
                "explode(array(tail, head)) AS node", f"{min_hash_node_sql} AS choice"
            )
            .groupBy("node")
            .agg(F.expr(f"min_by(choice, xxhash64(choice, {iteration})) AS leader"))
        )
        if iteration == 0:
            components = leaders.withColumnRenamed("leader", "component")
        else:
            components = relabel_nodes(components, "component", leaders)
        edges = relabel_nodes(relabel_nodes(edges, "tail", leaders), "head", leaders)
