"""Test the query plan utilities that avoid processing large groups in a single task."""

import random
from collections import deque
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casemill.functions.text import to_safe_folder_name
from casemill.operators.graphs import connected_components, shortest_paths
from casemill.plans.broadcasts import materialize_with_size
from casemill.plans.checkpoints import resolve_output_folder, get_shared_folder
from casemill.plans.numbering import dense_ids, cross_join_groups, number_rows
from casemill.plans.skew import salted_left_join
from tests.building import as_set


def mock_cluster_session(checkpoint_dir):
    """Return a mock cluster SparkSession configured with the given checkpoint directory."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda *_: checkpoint_dir)
    )


def test_cluster_requires_checkpoint_dir():
    assert resolve_output_folder(
        mock_cluster_session("hdfs:///work/"), None, "x"
    ).startswith("hdfs:///work/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_broadcast_depends_on_measured_bytes(spark, configure):
    configure({"spark.casemill.broadcastBytes": "10000"})
    df = spark.range(100)

    assert materialize_with_size(df).is_small
    assert not materialize_with_size(
        df.withColumn("text", F.repeat(F.lit("x"), 100))
    ).is_small
    assert not materialize_with_size(
        df.withColumn("numbers", F.array_repeat("id", 20))
    ).is_small


def test_number_rows_matches_window_row_number(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 50, -1) AS key", "xxhash64(id) AS value"
    )
    expected_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("value")
    )

    numbered_df = number_rows(df, "n", ["value"], within=["key"])

    assert as_set(numbered_df) == as_set(df.withColumn("n", expected_row_number))


@pytest.mark.parametrize("partitions", [1, 5])
def test_dense_ids_are_contiguous(spark, partitions):
    numbered = dense_ids(spark.range(70, numPartitions=partitions), "n")

    assert (as_set(numbered.rows, "n"), numbered.n_rows) == (
        {(n,) for n in range(70)},
        70,
    )


@pytest.mark.parametrize("n_groups", [0, 3])
def test_cross_join_groups(spark, n_groups):
    joined_df = cross_join_groups(
        spark.range(2), spark.range(10, 10 + n_groups).toDF("group")
    )

    assert as_set(joined_df) == {
        (row, 10 + group) for row in range(2) for group in range(n_groups)
    }


def test_salted_join_matches_left_join_and_splits_the_hot_key(spark, as_if_large):
    skewed_df = spark.range(6000).selectExpr(
        "id", "array(7, NULL, id % 500)[int(id % 3)] AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")

    joined_df = salted_left_join(skewed_df, lookup_df, "key", F.col("id"))

    assert sorted(joined_df.select("id", "value").collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").select("id", "value").collect()
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("value"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 1000


def test_folder_names_are_safe_and_distinct(spark):
    texts = [
        "eur",
        "EUR",
        "eur ",
        "",
        ".",
        "..",
        "_x",
        "a/b",
        "é",
        "*",
        "x" * 300,
        "x" * 301,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")

    names = dict(as_set(df.withColumn("name", to_safe_folder_name(F.col("text")))))

    assert names["eur"] == "eur"
    assert len({name.lower() for name in names.values()}) == len(texts)
    for name in names.values():
        assert name.isascii() and 0 < len(name) < 100 and name[0] not in "._"
        assert not set(name) & set("/* ")


def bfs_distances(edges, start):
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for dst in {dst for src, dst in edges if src == node} - distances.keys():
            distances[dst] = distances[node] + 1
            queue.append(dst)
    return distances


@pytest.fixture(scope="module")
def links():
    """Return edges for a chain, a star, a self-loop and a random cyclic graph, with duplicates."""
    rng = random.Random(3)
    random_edges = [
        (rng.randrange(300, 350), rng.randrange(300, 350)) for _ in range(55)
    ]
    chain = [(n, n + 1) for n in range(64)]
    return (
        chain
        + [(n, 100) for n in range(101, 150)]
        + [(200, 200)]
        + random_edges
        + random_edges[:5]
    )


def test_shortest_paths(spark, links):
    paths_df = shortest_paths(spark.createDataFrame(links, "tail int, head int"))

    assert sorted(map(tuple, paths_df.collect())) == sorted(
        (src, dst, distance)
        for src in {src for src, _ in links}
        for dst, distance in bfs_distances(links, src).items()
        if distance
    )


def test_connected_components(spark, links):
    components_df = connected_components(
        spark.createDataFrame(links, "tail int, head int")
    )

    actual = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    undirected_edges = links + [(dst, src) for src, dst in links]
    expected = {
        tuple(sorted(bfs_distances(undirected_edges, src)))
        for src, dst in links
        if src != dst
    }
    assert {tuple(sorted(nodes)) for _, nodes in actual} == expected


def test_long_chain_is_one_component(spark):
    components_df = connected_components(
        spark.range(20_000).selectExpr("id AS tail", "id + 1 AS head")
    )

    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [20_001]
