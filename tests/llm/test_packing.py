import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from casemill.llm.kernels.bins import pack_best_fit
from casemill.llm.packing import (
    assemble_sequences,
    pack_documents,
    compute_sequence_costs,
)
from casemill.llm.tokens import load_tokenizer, encode_text
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    create_dataframe,
    with_clashing_columns,
)

SCHEMA = pa.schema({"doc_id": pa.int64(), "size": pa.int64()})


def test_best_fit_places_item_in_tightest_bin():
    placements = pack_best_fit([1, 4, 5, 7], {10: 10})

    assert placements.tolist() == [[1, 9, 10], [1, 5, 10], [1, 0, 10], [0, 0, 10]]


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert set(pack_best_fit([3] * 8, {3: 5, 6: 7, 12: 20})[:, 2]) == {6}
    assert set(pack_best_fit([3] * 8, {3: 5, 6: 7, 12: 13})[:, 2]) == {12}


def test_underfilled_bin_is_downsized():
    placements = pack_best_fit([4, 6, 7], {8: 10, 12: 11})

    assert placements.tolist() == [[0, 7, 12], [1, 0, 8], [0, 0, 12]]


def test_packs_each_token_once_at_lower_cost_than_fixed_length(spark):
    rng = random.Random(0)
    sizes = {n: 1 + int(rng.lognormvariate(6.3, 1.3)) for n in range(4000)}
    costs = compute_sequence_costs()

    plan = pack_documents(
        create_dataframe(spark, sizes.items(), SCHEMA), F.col("size"), pool_size=1000
    ).toPandas()

    for sort_cols in (["doc_id", "doc_offset"], ["sequence_id", "position"]):
        plan = plan.sort_values(sort_cols)
        assert (
            plan.groupby(sort_cols[0]).n_tokens.cumsum() - plan.n_tokens
            == plan[sort_cols[1]]
        ).all()
    sequences = plan.groupby(["sequence_id", "capacity"]).n_tokens.sum().reset_index()
    assert plan.groupby("doc_id").n_tokens.sum().to_dict() == sizes
    assert len(plan) == sum(-(-size // 8192) for size in sizes.values())
    assert sequences.sequence_id.is_unique
    assert list(sequences.capacity) == [
        min(c for c in costs if c >= n) for n in sequences.n_tokens
    ]
    assert sequences.n_tokens.sum() / sequences.capacity.sum() > 0.995
    assert (
        sequences.capacity.map(costs).sum() < sum(sizes.values()) / 8192 * costs[8192]
    )


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    df = spark.range(600).selectExpr(
        "nullif(id % 400, 0) AS doc_id", "1 + id * 37 % 25 AS size"
    )

    first, second = (
        Counter(
            pack_documents(
                input_df, F.col("size"), {8: 9, 16: 17}, pool_size=100
            ).collect()
        )
        for input_df in (df.coalesce(1), df.repartition(5).sortWithinPartitions("size"))
    )

    assert first == second


def test_skewed_duplicates_are_balanced_when_pools_outnumber_tasks(spark):
    df = spark.range(3001).selectExpr("if(id % 3 = 0, -1, id) AS doc_id")

    plan = pack_documents(df, F.lit(3), {10: 10}, pool_size=100)
    placements = plan.selectExpr(
        "doc_id", "sequence_id >> 32 pool", "spark_partition_id() task"
    )

    placements = placements.toPandas()
    duplicate_counts = placements.pool[placements.doc_id == -1].value_counts()
    assert (
        len(placements),
        duplicate_counts.sum(),
        len(duplicate_counts),
        set(duplicate_counts),
    ) == (3001, 1001, 31, {32, 33})
    assert placements.pool.value_counts().max() < 130
    assert placements.task.nunique() <= 8


def test_assembled_sequences_contain_chunk_token_ids(spark):
    docs = documents(spark, [(n, generate_text(n, n)) for n in range(40)])
    tokens_df = docs.select(
        "doc_id", encode_text("text", load_tokenizer()).alias("ids")
    )
    plan = pack_documents(
        tokens_df, F.size("ids"), compute_sequence_costs([16, 64], overhead=4)
    )

    sequences = collect_by_id(
        assemble_sequences(plan, tokens_df, pad_id=-1), "input_ids"
    )

    token_ids = collect_by_id(tokens_df, "ids")
    expected = {}
    for sequence_id, capacity, position, doc_id, offset, n_tokens in plan.collect():
        padded = expected.setdefault(sequence_id, [-1] * capacity)
        padded[position : position + n_tokens] = token_ids[doc_id][
            offset : offset + n_tokens
        ]
    assert sequences == expected


def test_handles_nulls_duplicates_and_oversized_documents(spark):
    rows = [(1, None), (2, 0), (3, 5), (3, 5), (None, 4), (None, 4), (4, 20), (5, 21)]

    plan = pack_documents(
        with_clashing_columns(create_dataframe(spark, rows, SCHEMA)),
        F.col("size"),
        {10: 10},
    )

    assert Counter(
        plan.select("doc_id", "doc_offset", "n_tokens").collect()
    ) == Counter(
        [(3, 0, 5), (None, 0, 4)] * 2
        + [(4, 0, 10), (4, 10, 10), (5, 0, 10), (5, 10, 10), (5, 20, 1)]
    )


def test_empty_input(spark):
    assert (
        pack_documents(create_dataframe(spark, [], SCHEMA), F.col("size")).count() == 0
    )
