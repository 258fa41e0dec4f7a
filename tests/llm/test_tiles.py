"""Tests for the steps shared by the near-duplicate searches."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from casemill.llm.components import find_connected_components
from casemill.llm.frames import Summary, count_by_key
from casemill.llm.tiles import (
    BlockSize,
    find_neighbourhoods,
    plan_tiles,
    merge_skewed_buckets,
)
from tests.comparing import get_physical_plan
from tests.llm.corpus import collect_by_id, brute_force_components


def build_nodes(df):
    node_exprs = ("node AS class", "1 AS n_bytes", "xxhash64(node) AS spread")
    return find_neighbourhoods(df).selectExpr("*", *node_exprs)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 14)
    edges = {
        *zip(path, path[1:], strict=False),
        *((500, n) for n in range(200, 230)),
        (700, 700),
    }

    components_df = find_connected_components(
        spark.createDataFrame(list(edges), "node long, root long")
    )

    expected = brute_force_components(
        set().union(*edges), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert collect_by_id(components_df, "root") == {
        node: root for node, root in expected.items() if node != root
    }


def test_hot_join_key_is_salted_across_partitions(spark, as_if_large):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 4) AS key")

    joined_df = Summary.of(count_by_key(df, "key"), "key").joined_to(df, "id")

    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert "_salt" in get_physical_plan(joined_df)
    assert joined_df.where("key = -1 AND n_rows = 3000").count() == 3000
    assert partition_sizes_df.agg(F.sum("count"), F.max("count") < 2000).first() == (
        9000,
        True,
    )


def test_each_candidate_pair_appears_in_one_tile_of_bounded_size(spark):
    rng = random.Random(1)
    buckets = {n: [rng.randrange(60), 100 + n % 3, 1000 + n] for n in range(150)}
    nodes = build_nodes(
        spark.createDataFrame(list(buckets.items()), "node long, buckets array<long>")
    )

    tiles = defaultdict(list)
    for row in plan_tiles(nodes, BlockSize(n_rows=10)).collect():
        tiles[row.low, row.high].append(row)

    pair_counts = Counter(
        frozenset([a.node, b.node])
        for (low, high), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if low == high or a.block != b.block
    )
    candidate_pairs = [
        (a, b) for a, b in combinations(buckets, 2) if set(buckets[a]) & set(buckets[b])
    ]
    assert all(pair_counts[frozenset(pair)] == 1 for pair in candidate_pairs)
    assert max(map(len, tiles.values())) <= 45


def test_skewed_bucket_of_duplicates_merges_without_pairwise_block_comparison(spark):
    nodes = build_nodes(
        spark.range(2000).selectExpr("id AS node", "array(1L, 2 + id % 5) AS buckets")
    )
    block_size = BlockSize(n_rows=50)

    def link_to_leaders(tiles):
        leaders = tiles.where("leads").selectExpr("low", "node AS root")
        return tiles.where("NOT leads").join(leaders, "low").select("node", "root")

    merged_df = merge_skewed_buckets(nodes, link_to_leaders, block_size)

    assert merged_df.agg(F.count("*"), F.count_distinct("class")).first() == (2000, 1)
    assert plan_tiles(merged_df, block_size).count() == 0
