"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ri to mu ne sa lo pi ve du".split(),
    "bb": "sch ein ung ber üt öl keit zw ach pf".split(),
    "cc": "ра ни то ле ст во ки ша зд мы".split(),
}

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id key row score found cell rate draw digest item buckets node class kept class_id n_tokens "
    "topic length pool family paragraph word place count n_rows host path rule verdict vector "
    "_salt probability is_bad a.b n_copies turn _metadata"
).split()


def generate_text(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words)).capitalize() + "."


def replace_random_words(text: str, n_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    """Create a DataFrame with at most three partitions, filling missing columns with null."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_dataframe(spark, rows, _DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select(df.columns[0], column).collect())


def brute_force_components(
    ids: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each ID to the minimum ID in its connected component by checking all pairs."""
    roots = {node: node for node in ids}
    for left, right in combinations(roots, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots.update(
                {node: min_root for node, root in roots.items() if root == max_root}
            )
    return roots
