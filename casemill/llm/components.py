"""Connected components of graphs that already consist mostly of stars."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.llm.frames import Summary, count_by_key
from casemill.plans.checkpoints import checkpoint_as_table


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected edges (`node`, `root`) to its component's minimum node.

    The minimum node itself gets no row. Large-star and small-star steps (Kiveris et al., SoCC 2014)
    alternate until every node with a smaller neighbour has no other neighbour.
    """
    for is_large_star in cycle([True, False]):
        oriented_edges = edges.selectExpr(
            "greatest(node, root) AS node", "least(node, root) AS root"
        )
        edges = checkpoint_as_table(oriented_edges.where("node != root").distinct())
        endpoints = edges.selectExpr("explode(array(node, root)) AS centre", "root")
        stars = Summary.of(
            count_by_key(endpoints, "centre", lowest=F.min("root")),
            "centre",
            n_open=F.expr("count_if(lowest < centre AND n_rows > 1)"),
        )
        if not stars.measured["n_open"]:
            return edges
        if is_large_star:
            neighbours = stars.joined_to(
                edges.selectExpr("root AS centre", "node"), "node"
            )
            edges = neighbours.selectExpr("node", "lowest AS root")
        else:
            neighbours = stars.joined_to(
                edges.selectExpr("node AS centre", "root"), "root"
            )
            edges = neighbours.selectExpr(
                "explode(array(centre, root)) AS node", "lowest AS root"
            )
