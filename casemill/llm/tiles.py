"""Co-locate items that share a hash bucket without materializing candidate pairs.

Each item (node) is assigned to one size-bounded block, where possible with nodes that share its
buckets. A tile is a block or a pair of blocks compared within a single task. A node is sent only to
tiles where it is compared with a node that shares a bucket and has a different `class` (cluster).
Each such pair is compared exactly once, and most nodes are shuffled to only one tile. No bucket is
truncated or skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.llm.frames import Summary, count_by_key
from casemill.plans.checkpoints import checkpoint_as_table, checkpoint_with_metrics

# Pack the bucket's log size into the high bits and its key below, so larger buckets rank higher.
_BUCKET_RANK_SQL = (
    "shiftleft(CAST(4 * log2(n_rows) AS BIGINT), 55) | shiftrightunsigned(bucket, 9)"
)


@dataclass(frozen=True)
class BlockSize:
    """Soft limits on the size of a block. A task holds two blocks in memory at a time."""

    n_rows: int = 2048
    n_bytes: int = 2**23


def find_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket with another node, keeping only their shared `buckets`.

    `home` identifies the largest bucket within two hops, which a cluster of duplicates shares.
    `crowding` is the sum of the node's bucket sizes, and is highest at the centre of a cluster.
    """
    nodes = nodes.selectExpr("node", "buckets", "0L AS home")
    for _ in range(2):
        entries = nodes.selectExpr("node", "home", "explode(buckets) AS bucket")
        shared_buckets = count_by_key(entries, "bucket", home=F.max("home")).where(
            "n_rows > 1"
        )
        members = Summary.of(shared_buckets, "bucket").joined_to(
            entries.drop("home"), "node"
        )
        nodes = checkpoint_as_table(
            members.groupBy("node").agg(
                F.collect_list("bucket").alias("buckets"),
                F.expr(f"max(greatest(home, {_BUCKET_RANK_SQL})) AS home"),
                F.sum("n_rows").alias("crowding"),
            )
        )
    return nodes


def _summarise_home_buckets(nodes: DataFrame, block_size: BlockSize) -> Summary:
    load_factor = F.greatest(
        F.count("*") / block_size.n_rows, F.sum("n_bytes") / block_size.n_bytes
    )
    leader = F.max_by("node", F.struct("crowding", "spread"))
    home_stats = count_by_key(
        nodes, "home", n_blocks=F.ceil(load_factor), leader=leader
    )
    return Summary.of(home_stats, "home", n_crowded=F.expr("count_if(n_blocks > 1)"))


def _assign_blocks(nodes: DataFrame, home_stats: Summary) -> DataFrame:
    block_id = F.xxhash64("home", F.pmod("spread", "n_blocks"))
    return home_stats.joined_to(nodes, "node").withColumn("block", block_id)


def merge_skewed_buckets(
    nodes: DataFrame, link_fn: Callable[[DataFrame], DataFrame], block_size: BlockSize
) -> DataFrame:
    """Merge node clusters (`class`) in home buckets that span multiple blocks, in linear time.

    Each home bucket's leader is replicated to all its blocks, and nodes that `link_fn` connects to
    the leader move to a new home bucket. This repeats on the remaining nodes with a new leader as
    long as each round merges an average of one block of nodes per skewed bucket. It is only an
    optimisation: `plan_tiles` still co-locates all candidates that remain in different clusters.
    """
    columns = nodes.columns
    resolved_nodes = nodes.limit(0)
    while (home_stats := _summarise_home_buckets(nodes, block_size)).measured[
        "n_crowded"
    ]:
        assigned_nodes = checkpoint_as_table(_assign_blocks(nodes, home_stats))
        members = assigned_nodes.where("n_blocks > 1 AND node != leader")
        leader_replicas = home_stats.rows.where("n_blocks > 1").selectExpr(
            "leader AS node",
            "leader AS class",
            "explode(transform(sequence(0L, n_blocks - 1), part -> xxhash64(home, part))) AS block",
            "true AS leads",
        )
        tiles = members.selectExpr(
            "node", "class", "block", "false AS leads"
        ).unionByName(leader_replicas)
        roots = link_fn(tiles.selectExpr("*", "block AS low", "block AS high"))
        is_linked_to_leader = F.col("root").eqNullSafe(F.col("leader"))
        updated_nodes = assigned_nodes.join(roots, "node", "left").withColumns(
            {
                "is_settled": is_linked_to_leader | (F.col("node") == F.col("leader")),
                "class": F.when(is_linked_to_leader, F.col("leader")).otherwise(
                    F.col("node")
                ),
            }
        )
        updated_nodes, metrics = checkpoint_with_metrics(
            updated_nodes,
            checkpoint_as_table,
            n_followers=F.expr("count_if(class != node)"),
        )
        newly_resolved = updated_nodes.where("is_settled").withColumn(
            "home", F.xxhash64("home", "leader")
        )
        resolved_nodes = resolved_nodes.unionByName(newly_resolved.select(columns))
        nodes = updated_nodes.where("NOT is_settled").select(columns)
        if (
            metrics["n_followers"]
            < block_size.n_rows * home_stats.measured["n_crowded"]
        ):
            break
    return nodes.unionByName(resolved_nodes)


def plan_tiles(nodes: DataFrame, block_size: BlockSize) -> DataFrame:
    """Return one row per `node` and tile (`low`, `high`) that needs it, with the node's `block`.

    `nodes` must have the columns from `find_neighbourhoods`, plus `class`, `n_bytes` and a `spread`
    hash. Nodes with the same `class` are already connected and do not need to be compared.
    """
    assigned_nodes = _assign_blocks(
        nodes, _summarise_home_buckets(nodes, block_size)
    ).select("node", "class", "block", "buckets")
    entries = checkpoint_as_table(assigned_nodes).selectExpr(
        "node", "class", "block", "explode(buckets) AS bucket"
    )
    class_ranges = entries.groupBy("bucket", F.col("block").alias("other")).agg(
        F.min("class").alias("first_class"), F.max("class").alias("last_class")
    )
    candidate_blocks = (
        entries.select("bucket", "class")
        .distinct()
        .join(class_ranges, "bucket")
        .where("first_class != class OR last_class != class")
        .groupBy(F.xxhash64("bucket", "class").alias("party"))
        .agg(F.collect_set("other").alias("others"))
    )
    keyed_entries = entries.withColumn("party", F.xxhash64("bucket", "class")).drop(
        "bucket"
    )
    candidate_lookup = Summary.of(
        count_by_key(keyed_entries, "party").join(candidate_blocks, "party"), "party"
    )
    return (
        candidate_lookup.joined_to(keyed_entries, "node")
        .groupBy("node", "class", "block")
        .agg(F.expr("array_distinct(flatten(collect_set(others))) AS others"))
        .selectExpr(
            "node", "class", "block", "false AS leads", "explode(others) AS other"
        )
        .selectExpr(
            "* EXCEPT (other)", "least(block, other) low", "greatest(block, other) high"
        )
    )


def compare_tiles(
    tiles: DataFrame, items: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    """Join `items` to `tiles` and run `kernel`, keeping each tile contiguous in one partition."""
    tile_items = tiles.join(items, "node").repartition("low", "high")
    sorted_items = tile_items.sortWithinPartitions(
        "low", "high", F.desc("leads"), "class"
    )
    return sorted_items.mapInArrow(kernel, schema)
