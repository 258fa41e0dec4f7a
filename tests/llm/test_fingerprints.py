import random
from collections import Counter
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from casemill.llm.fingerprints import EditFingerprint, find_edit_duplicates
from casemill.llm.kernels import walks
from casemill.llm.kernels.arrays import lengths_to_offsets
from casemill.llm.kernels.walks import (
    RandomWalkEmbedder,
    each_within_edits,
    is_within_edit_distance,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    brute_force_components,
    generate_text,
    with_clashing_columns,
)


def levenshtein(left: str, right: str) -> int:
    row = np.arange(len(right) + 1)
    right_chars = np.array(list(right), str)
    for i, char in enumerate(left, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char)))
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return row[-1]


def add_typos(text: str, n_edits: int, seed: int) -> str:
    """Apply random character deletions, substitutions and insertions to the text."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def test_bounded_edit_distance_matches_levenshtein():
    rng = random.Random(0)
    for _ in range(500):
        left, right = ("".join(rng.choices("ab€", k=rng.randrange(9))) for _ in "12")
        distance = levenshtein(left, right)

        assert is_within_edit_distance(left, right, distance)
        assert not is_within_edit_distance(left, right, distance - 1)


def test_batched_edit_distance_matches_levenshtein():
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaaab€", k=n % 30)) for n in range(50)]
    code_points = np.array([ord(char) for char in "".join(texts)])
    candidates = np.arange(len(texts))
    offsets = lengths_to_offsets([len(text) for text in texts])
    for i, text in enumerate(texts):
        distances = np.array([levenshtein(text, other) for other in texts])

        for limits in (distances, (distances - 1).clip(0)):
            actual = each_within_edits(code_points, offsets, i, candidates, limits)
            assert actual.tolist() == (distances <= limits).tolist()


def test_banded_edit_distance_matches_levenshtein():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaaab€", k=n)) for n in [1, 2, 63, 64, *range(0, 150, 7)]
    ]
    texts += [add_typos(texts[-1], n, n) for n in range(0, 90, 10)]
    code_points = np.array([ord(char) for char in "".join(texts)])
    candidates = np.arange(len(texts))
    offsets = lengths_to_offsets([len(text) for text in texts])
    for i, text in enumerate(texts):
        distances = np.array([levenshtein(text, other) for other in texts])

        for limits in (distances.clip(0, 63), (distances - 1).clip(0, 63)):
            actual = walks.each_within_band(code_points, offsets, i, candidates, limits)
            assert actual.tolist() == (distances <= limits).tolist()


def test_verifier_skips_diagonal_algorithm_for_many_variants(monkeypatch):
    texts = [add_typos(generate_text(1, 2000)[:2000], n // 2, n) for n in range(130)]
    candidates = np.arange(1, len(texts))
    expected = [
        n for n in candidates if is_within_edit_distance(texts[0], texts[n], 40)
    ]
    monkeypatch.delattr(walks, "each_within_edits")

    assert (
        walks.EditVerifier(0.02).among(pa.array(texts))(0, candidates).tolist()
        == expected
    )
    assert 80 < len(expected) < 100


def test_samples_estimate_hamming_distance_of_full_walk():
    embedder = RandomWalkEmbedder(n_walks=1, n_samples=4000, seed=3)
    multipliers = embedder.coins(np.arange(4000)).ravel().tolist()

    def compute_walk(text: str) -> list[str]:
        output, pos = [], 0
        while pos < len(text):
            output.append(text[pos])
            pos += (ord(text[pos]) + 1) * multipliers[len(output) - 1] % 2**32 >> 31
        return output

    text = generate_text(1, 100)
    for other in (
        add_typos(text, 3, 1),
        add_typos(text, 30, 2),
        text[:300],
        generate_text(2, 100),
    ):
        left, right = embedder(pa.array([text, other]))
        match_rate = np.mean(
            [a == b for a, b in zip_longest(compute_walk(text), compute_walk(other))]
        )
        assert (left == right).mean() == pytest.approx(match_rate, abs=0.03)


def test_similarity_decreases_with_edits_and_uses_full_text(spark):
    text = generate_text(1, 400)
    long_text = generate_text(2, 30_000)
    pairs = [
        (text, text),
        (None, ""),
        (text, add_typos(text, 2, 0)),
        (long_text, long_text[: len(long_text) // 2] + generate_text(3, 15_000)),
        (text, generate_text(4, 400)),
        ("", "\x00😀"),
    ]
    fingerprint = EditFingerprint()
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select(fingerprint.of("a").alias("a"), fingerprint.of("b").alias("b"))

    results = df.select(fingerprint.likeness("a", "b")).collect()

    identical, empty, edited, half_shared, unrelated, short = (
        similarity for (similarity,) in results
    )
    assert identical == empty == 1
    assert edited > 0.8 and 0.4 < half_shared < 0.7 and unrelated < 0.2 and short < 0.1


def test_fingerprint_is_independent_of_batch(spark):
    docs_df = documents(
        spark, [(n, generate_text(n % 7, 5 + 9 * (n % 7))) for n in range(1200)]
    )

    assert docs_df.select("text", EditFingerprint().of("text")).distinct().count() == 7


def test_clusters_match_brute_force(spark):
    texts = [generate_text(n, 40 + 8 * n) for n in range(24)]
    texts += [add_typos(text, 1 + n % 12, n) for n, text in enumerate(texts)]
    texts += [
        add_typos(texts[n], len(texts[n]) // (60 - n), 100 + n) for n in range(0, 24, 2)
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        min_length, max_length = sorted([len(texts[a]), len(texts[b])])
        limit = 0.02 * max_length
        return (
            max_length - min_length <= limit
            and levenshtein(texts[a], texts[b]) <= limit
        )

    expected = brute_force_components(range(len(texts)), is_near_duplicate)
    assert (
        collect_by_id(
            find_edit_duplicates(documents(spark, enumerate(texts))), "class_id"
        )
        == expected
    )
    assert 28 < len(set(expected.values())) < 38


def test_edit_limit_scales_with_text_length(spark):
    texts, expected = [], []
    for seed, length in enumerate([50, 500, 1500, 10_000, 60_000] * 3):
        text, limit = generate_text(seed, length)[:length], length // 50

        # Synthetic edits: evenly spaced substitutions, a deleted prefix, or one edit over the limit.
        substituted = "".join(
            "#" if pos % 50 == 25 else char for pos, char in enumerate(text)
        )
        variant = [substituted, text[limit:], f"#{substituted[1:]}"][seed // 5]
        expected += [len(texts), len(texts) + (seed // 5 == 2)]
        texts += [text, variant]

    result_df = find_edit_duplicates(documents(spark, enumerate(texts)))

    assert collect_by_id(result_df, "class_id") == dict(enumerate(expected))


def test_edge_case_rows(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "b"),
        (4, long_text),
        (5, f"{long_text}!"),
    ]

    result_df = find_edit_duplicates(with_clashing_columns(documents(spark, rows)))

    assert Counter(result_df.select("doc_id", "class_id").collect()) == Counter(
        [(1, 1), (2, 1), (3, 3), (3, 3), (None, None), (4, 4), (5, 4)]
    )


def test_empty_input(spark):
    assert find_edit_duplicates(documents(spark, [])).count() == 0
