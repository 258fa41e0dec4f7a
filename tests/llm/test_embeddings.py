import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casemill.llm import queries
from casemill.llm.embeddings import find_near_duplicate_vectors
from casemill.llm.kernels.lattice import LatticeHash, decode_e8, get_e8_roots
from casemill.llm.tiles import BlockSize
from tests.comparing import assert_matches_sql
from tests.llm.corpus import create_dataframe, with_clashing_columns

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decode_e8_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(size=(2000, 8)) * 3
    nearest, roots = decode_e8(points), get_e8_roots()

    assert roots.shape == (240, 8) and np.allclose((roots**2).sum(axis=1), 2)
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ roots.T).max() <= 1


def test_lattice_hash_has_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(1)
    vectors = unit(rng.normal(size=(2000, 64)))
    neighbours = rotate_vectors(vectors, 0.98, rng)

    def compute_recall(hasher: LatticeHash) -> float:
        pairs = zip(
            hasher.cells(vectors, 0.2), hasher.cells(neighbours, 0.2), strict=True
        )
        return np.mean([bool(set(left) & set(right)) for left, right in pairs])

    cells = LatticeHash().cells(vectors, 0.2)
    assert compute_recall(LatticeHash()) >= 0.999
    assert compute_recall(LatticeHash(n_probes=0)) < 0.95
    assert cells.size - len(np.unique(cells)) < 10


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write embeddings with known near-duplicates under several labels.

    Includes pairs on both sides of the threshold, a transitive chain, a dense cluster and
    exact duplicates.
    """
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(60, 64)))
    chain = [base[40]]
    for _ in range(7):
        chain.append(rotate_vectors(chain[-1], 0.985, rng))
    near_threshold = [
        rotate_vectors(base[:20], 0.9803, rng),
        rotate_vectors(base[20:40], 0.9797, rng),
    ]
    cluster = rotate_vectors(np.tile(base[41], (70, 1)), 0.99, rng)
    vectors = np.concatenate(
        [base, *near_threshold, chain, cluster, cluster[:5], 3 * base[42:45]]
    )
    rows = [(900 - n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    rows += [
        (n, vector, 2 if n % 2 else None)
        for n, vector in enumerate(cluster[:12].tolist())
    ]
    embeddings_dir = tmp_path_factory.mktemp("embeddings")
    table = pa.table(list(zip(*rows, strict=True)), schema=SCHEMA)
    pq.write_table(table, embeddings_dir / "embeddings.parquet")
    return str(embeddings_dir)


def test_near_duplicates_match_all_pairs_sql(spark, planted_dir):
    result_df = queries.embedding_near_duplicates(spark, planted_dir)

    assert_matches_sql(result_df, "embedding_near_duplicates", planted_dir)


def test_small_blocks_count_each_pair_once(spark, as_if_large, planted_dir):
    embeddings_df = spark.read.parquet(f"{planted_dir}/embeddings.parquet")

    result_df = find_near_duplicate_vectors(
        embeddings_df, block_size=BlockSize(n_rows=8)
    )

    assert_matches_sql(result_df, "embedding_near_duplicates", planted_dir)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (10 * copy + n, vector, 1)
        for copy in (1, 2)
        for n, vector in enumerate(invalid_vectors)
    ]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e30, 1e30], 1),
        (None, [1e-30] * 2, 1),
    ]
    rows += [(3, [1.0, 1.0, 0.0], 1), (4, [1.0, 1.0], None), (5, [1.0, 1.0], None)]
    rows += [(6, [1.0, 1.0], 2), (7, [-1.0, -1.0], 1)]

    result_df = find_near_duplicate_vectors(
        with_clashing_columns(create_dataframe(spark, rows, SCHEMA))
    )

    singletons = [
        (n, 0, n, True) for n in (*range(3, 8), *range(10, 16), *range(20, 26))
    ]
    duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert Counter(result_df.collect()) == Counter(singletons + duplicates)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(create_dataframe(spark, [], SCHEMA)).count() == 0
