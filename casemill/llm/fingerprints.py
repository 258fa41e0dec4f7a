"""Locality-sensitive fingerprints for finding texts within a small edit distance.

Shared random walks embed edit distance into Hamming distance, and a fingerprint samples their
output. Unlike word shingles, this is order-sensitive and robust to typos and OCR errors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.copies import cluster_duplicate_texts
from casemill.llm.frames import evaluate_once
from casemill.llm.kernels import grams, walks
from casemill.llm.tasks import apply_arrow_kernel
from casemill.llm.tiles import BlockSize


@dataclass(frozen=True)
class EditFingerprint:
    """A fingerprint of `n_walks` x `bands_per_walk` bands, each of `band_size` sampled bytes."""

    n_walks: int = 8
    bands_per_walk: int = 3
    band_size: int = 8
    seed: int = 0

    @property
    def n_bands(self) -> int:
        """The total number of bands across all walks."""
        return self.n_walks * self.bands_per_walk

    def of(self, text: Column | str) -> Column:
        """Return the binary fingerprint of a whole text of any length. Null is treated as empty."""
        shape = {
            "n_walks": self.n_walks,
            "n_samples": self.bands_per_walk * self.band_size,
        }
        return apply_arrow_kernel(
            walks.fingerprints, text, "binary", seed=self.seed, **shape
        )

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Return the fraction of samples on which two fingerprints match.

        This estimates 1 - Hamming distance / length for the embeddings: 1 for identical texts, and
        below about 0.1, the probability that two letters match by chance, for unrelated ones.
        """
        n_bytes = self.n_bands * self.band_size
        positions = F.sequence(F.lit(1), F.lit(n_bytes))

        def compute_similarity(pair: Column) -> Column:
            one = F.lit(1)
            matches = F.filter(
                positions,
                lambda pos: pair[0].substr(pos, one) == pair[1].substr(pos, one),
            )
            return F.size(matches) / n_bytes

        return evaluate_once(F.array(first, second), compute_similarity)

    def bands(self, fingerprint: Column | str) -> Column:
        """Return a hash key for each band of a fingerprint."""
        size = F.lit(self.band_size)
        starts = F.sequence(F.lit(1), self.n_bands * size, size)

        def hash_bands(samples: Column) -> Column:
            return F.transform(
                starts, lambda pos: F.xxhash64(pos, samples.substr(pos, size))
            )

        return evaluate_once(fingerprint, hash_bands)


def find_edit_duplicates(
    docs: DataFrame,
    max_share: float = 0.02,
    fingerprint: EditFingerprint = EditFingerprint(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size`, `kept` and text `digest` for each row of `docs`.

    Texts that match on a band are linked if their exact Levenshtein distance, in code points, is at
    most `max_share` of the longer text's length. k edits can move the walks about k squared apart,
    so fingerprint bands miss long near-duplicates. Character n-gram bands are therefore added,
    sized for a worst-case false negative rate of about 1 in 10,000 at `max_share`, at any length.
    `class_id` is the minimum `doc_id` in the cluster, and rows with that id are `kept`.

    Null text is treated as empty, and duplicate rows all get the same result. A row with a null id
    is kept only if all ids in its cluster are null. Empty input produces empty output.
    """
    if not 0 <= max_share < 1:
        raise ValueError(f"max_share must be at least 0 and under 1, not {max_share}")

    def compute_buckets(text: Column) -> Column:
        ngram_options = {"max_share": max_share, "seed": fingerprint.seed}
        ngram_keys = apply_arrow_kernel(
            grams.band_keys, text, "array<long>", **ngram_options
        )
        return F.concat(fingerprint.bands(fingerprint.of(text)), ngram_keys)

    return cluster_duplicate_texts(
        docs, compute_buckets, walks.EditVerifier(max_share), block_size
    )
