import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casemill.llm.kernels.weighted import ShingleWeights, WeightedSampler
from casemill.llm.kernels.words import WordHasher
from casemill.llm.minhash import (
    drop_near_duplicates,
    near_duplicates,
    compute_shingle_weights,
)
from casemill.llm.tiles import BlockSize
from tests.llm.corpus import (
    collect_by_id,
    documents,
    brute_force_components,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)


def shingles(text: str) -> Counter:
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(
    texts: dict[int, str], rare_share: float = 0.0
) -> dict[int, int]:
    shingles_by_doc = {doc_id: shingles(text) for doc_id, text in texts.items()}
    doc_freq = Counter(
        shingle for counts in shingles_by_doc.values() for shingle in counts
    )
    freq_floor = max(1, rare_share * doc_freq.total())
    idf = {
        shingle: 1 + math.log(len(texts) / max(n, freq_floor))
        for shingle, n in doc_freq.items()
    }

    def sum_weights(counts: Counter) -> float:
        return sum(n * idf[shingle] for shingle, n in counts.items())

    return brute_force_components(
        texts,
        lambda a, b: sum_weights(shingles_by_doc[a] & shingles_by_doc[b])
        >= 0.8 * sum_weights(shingles_by_doc[a] | shingles_by_doc[b]),
    )


def test_shingles_match_python_reference():
    texts = [
        "",
        "?!",
        "One",
        "one, TWO three",
        "a b c d e a b c d e a",
        generate_text(1, 300, "cc"),
        "É é",
    ]
    actual = WordHasher().shingles(pa.array(texts), 5)

    for text, counts in zip(
        texts, np.split(actual.counts, actual.offsets[1:-1]), strict=True
    ):
        assert sorted(counts) == sorted(shingles(text).values())
    assert len(set(actual.hashes)) == len(set().union(*map(shingles, texts)))


def test_each_ideograph_is_a_separate_word():
    assert len(WordHasher().shingles(pa.array(["一二三四五六七"]), 5).hashes) == 3


def test_sample_match_rate_estimates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**63, size=1000, dtype=np.uint64)
    left_weights, right_weights = rng.uniform(0.5, 12, (2, 1000))

    samples = WeightedSampler(4000, seed=1)(
        np.tile(hashes, 2),
        np.concatenate([left_weights, right_weights]),
        np.array([0, 1000, 2000]),
    )

    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert (samples[0] == samples[1]).mean() == pytest.approx(similarity, abs=0.025)


def test_shingles_above_frequency_floor_have_exact_idf(spark):
    texts = [
        f"{generate_text(n, 30)} {generate_text(1000 + n % (1 + n // 20), 8)}"
        for n in range(300)
    ]
    doc_freq = Counter(shingle for text in texts for shingle in shingles(text))
    freq_floor = 0.001 * doc_freq.total()

    weights = compute_shingle_weights(
        documents(spark, enumerate(texts)), rare_share=0.001
    )

    expected = sorted(
        1 + math.log(300 / n) for n in doc_freq.values() if n > freq_floor
    )
    assert len(expected) > 20
    assert sorted(weights.common_idf) == pytest.approx(expected)
    assert weights.rare_idf == pytest.approx(1 + math.log(300 / freq_floor))


@pytest.fixture(scope="module")
def planted() -> dict[int, str]:
    """Return texts with known near-duplicates, keyed by document ID.

    Includes pairs on both sides of the threshold, a transitive chain, a dense cluster,
    exact duplicates and texts with a shared footer.
    """
    texts = [generate_text(n, 150) for n in range(30)]
    texts += [replace_random_words(texts[n], 1 + n % 6, n) for n in range(18)]
    for step in range(6):
        texts.append(
            replace_random_words(texts[-1] if step else texts[20], 2, 100 + step)
        )
    texts += [
        replace_random_words(texts[21], 1 if n % 5 else 4, 200 + n) for n in range(40)
    ]
    texts += [texts[22]] * 10 + [texts[23].upper()]
    texts += [
        f"{generate_text(300 + n, 10)} {generate_text(999, 120)}" for n in range(12)
    ]
    return {1000 - 7 * n: text for n, text in enumerate(texts)}


def test_clusters_match_brute_force(spark, planted):
    actual = near_duplicates(documents(spark, planted.items())).collect()

    expected = brute_force_clusters(planted)
    cluster_sizes = Counter(expected.values())
    assert {(r.doc_id, r.class_id, r.class_size, r.kept) for r in actual} == {
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    }
    assert 40 < len(cluster_sizes) < len(planted) - 20


def test_clusters_match_brute_force_with_frequency_floor_above_one(spark, planted):
    docs_df = documents(spark, planted.items())
    weights = compute_shingle_weights(docs_df, rare_share=0.001)

    actual = collect_by_id(near_duplicates(docs_df, weights=weights), "class_id")

    assert len(weights.common) and weights.rare_idf < 1 + math.log(len(planted) / 10)
    assert actual == brute_force_clusters(planted, rare_share=0.001)
    assert actual != brute_force_clusters(planted)


def test_small_blocks_find_all_near_duplicates(spark, as_if_large, planted):
    dense_cluster = {
        2000 + n: replace_random_words(generate_text(77, 400), 1, n) for n in range(60)
    }
    texts = planted | dense_cluster

    result_df = near_duplicates(
        documents(spark, texts.items()), block_size=BlockSize(n_rows=6)
    )

    assert collect_by_id(result_df, "class_id") == brute_force_clusters(texts)


def test_shared_boilerplate_matches_only_without_idf(spark):
    docs_df = documents(
        spark,
        [(n, f"{generate_text(n, 10)} {generate_text(999, 120)}") for n in range(12)],
    )
    uniform_weights = ShingleWeights(5, np.zeros(0, np.uint64), np.zeros(0), 1.0)

    assert near_duplicates(docs_df).where("kept").count() == 12
    assert near_duplicates(docs_df, weights=uniform_weights).where("kept").count() == 1


def test_edge_case_rows(spark):
    long_text = generate_text(5, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Hi"),
        (6, "hi!"),
        (7, long_text),
    ]
    rows += [
        (8, f"{long_text} End."),
        (9, generate_text(9)),
        (9, generate_text(9)),
        (None, generate_text(9)),
        (None, generate_text(10)),
    ]
    rows += [(11, long_text[: len(long_text) // 2] + generate_text(6, 75_000))]
    docs_df = with_clashing_columns(documents(spark, rows))

    assignments = Counter(
        near_duplicates(docs_df).select("doc_id", "class_id", "kept").collect()
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert assignments == Counter(
        [(n, n, True) for n in (1, 3, 4, 5, 7, 9, 9, 11, None)]
        + [(2, 1, False), (6, 5, False), (8, 7, False), (None, 9, False)]
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, 5, 7, 9, 11, None]
    )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
