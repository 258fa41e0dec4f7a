"""Find co-occurring concepts with MinHash and locality-sensitive hashing (LSH).

Counting every concept pair per person is quadratic in the length of each history. Instead, each
concept gets a MinHash signature in which every position identifies one of its people. Two concepts
are candidates if they match on a *band*: two adjacent positions that identify different people.
A single person therefore generates no candidates, even if they have every concept. Exact counts are
computed only for candidates whose full signatures are similar enough. The cost of the candidate
search depends on vocabulary size, not population size.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.plans.broadcasts import Sized, broadcast_if_small, materialize_with_size
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import spread

# Together, these thresholds ensure a qualifying pair shares at least two people, as a band needs.
MIN_JACCARD = 0.25
MIN_PEOPLE = 5

# Whole-stage codegen supports aggregations of up to 100 columns, so compute signatures in parts.
_N_PARTS = 3
_HASHES_PER_PART = 64
_N_HASHES = _N_PARTS * _HASHES_PER_PART

# The low bits of each hash hold a person tag that is the same at every signature position.
_TAG_MASK = 0xFFFF

# Keep candidates whose estimated similarity is up to this many standard errors below the threshold.
_SLACK = 3.5

# Compare each LSH bucket in tiles of this many concepts to spread large buckets across tasks.
_TILE_SIZE = 256


def _compute_minhash_signatures(person_concepts: DataFrame) -> DataFrame:
    """Compute `n_people` and the MinHash `signature` for each concept."""
    min_hashes = (
        f"min(xxhash64(seeded + {i}) & ~{_TAG_MASK}L | tag)"
        for i in range(_HASHES_PER_PART)
    )
    signature_sql = "flatten(sort_array(collect_list(struct(part, hashes))).hashes)"
    return (
        person_concepts.selectExpr("*", f"explode(sequence(1, {_N_PARTS})) AS part")
        .withColumn("seeded", F.expr("xxhash64(person_id, part) >> 1"))
        .withColumn("tag", F.expr(f"xxhash64(person_id) & {_TAG_MASK}"))
        .groupBy("concept_id", "part")
        .agg(
            F.count("*").alias("n_people"),
            F.expr(f"array({', '.join(min_hashes)}) AS hashes"),
        )
        .where(F.col("n_people") >= MIN_PEOPLE)
        .groupBy("concept_id", "n_people")
        .agg(F.expr(f"{signature_sql} AS signature"))
    )


def _find_lsh_band_pairs(signatures: Sized) -> DataFrame:
    """Find concept pairs that share an LSH bucket and whose sizes allow reaching `MIN_JACCARD`."""
    bands = (
        signatures.rows.selectExpr("*", "posexplode(signature) AS (place, this)")
        .withColumn("next", F.expr(f"signature[(place + 1) % {_N_HASHES}]"))
        .where(f"this & {_TAG_MASK} != next & {_TAG_MASK}")
        .selectExpr("concept_id", "n_people", "xxhash64(this, next) AS bucket")
    )
    bucket_window = Window.partitionBy("bucket").orderBy("concept_id")
    tiled = bands.withColumn(
        "tile", F.floor((F.row_number().over(bucket_window) - 1) / _TILE_SIZE)
    )
    left = tiled.selectExpr(
        "bucket", "tile", "concept_id AS concept_a", "n_people AS n_a"
    )
    right = tiled.selectExpr(
        "bucket",
        "explode(sequence(0L, tile)) AS tile",
        "concept_id AS concept_b",
        "n_people AS n_b",
    )
    return (
        spread(left, "bucket", "tile", n_produced=signatures.n_rows * _N_HASHES)
        .join(right.hint("merge"), ["bucket", "tile"])
        .where(
            f"concept_a < concept_b AND least(n_a, n_b) >= {MIN_JACCARD} * greatest(n_a, n_b)"
        )
        .select("concept_a", "concept_b", "n_a", "n_b")
        .distinct()
    )


def _find_candidate_pairs(person_concepts: DataFrame) -> DataFrame:
    signatures = materialize_with_size(_compute_minhash_signatures(person_concepts))
    expected_matches = MIN_JACCARD * _N_HASHES
    min_matches = expected_matches - _SLACK * math.sqrt(
        expected_matches * (1 - MIN_JACCARD)
    )
    signature_lookup = signatures.hinted.drop("n_people")
    return (
        _find_lsh_band_pairs(signatures)
        .join(signature_lookup.toDF("concept_a", "a"), "concept_a")
        .join(signature_lookup.toDF("concept_b", "b"), "concept_b")
        .where(f"size(array_intersect(a, b)) >= {min_matches}")
        .select("concept_a", "concept_b", "n_a", "n_b")
    )


def find_cooccurring_concepts(events: DataFrame) -> DataFrame:
    """Find concept pairs whose sets of people have a Jaccard similarity of at least 0.25.

    Metrics for the returned pairs are exact. The false negative rate is below 1% in the worst case
    (two shared people out of eight) and much lower for all other pairs.
    """
    person_concepts = checkpoint(events.select("concept_id", "person_id").distinct())
    candidates = broadcast_if_small(
        _find_candidate_pairs(person_concepts).selectExpr(
            "if(n_a <= n_b, concept_a, concept_b) AS concept_id",
            "if(n_a <= n_b, concept_b, concept_a) AS larger_id",
            "n_a + n_b AS n_both",
        )
    )
    return (
        person_concepts.join(candidates, "concept_id")
        .join(
            person_concepts.toDF("larger_id", "person_id"),
            ["larger_id", "person_id"],
            "left_semi",
        )
        .groupBy("concept_id", "larger_id", "n_both")
        .agg(F.count("*").alias("n_shared"))
        .selectExpr(
            "least(concept_id, larger_id) AS concept_a",
            "greatest(concept_id, larger_id) AS concept_b",
            "n_shared",
            "n_shared / (n_both - n_shared) AS jaccard",
        )
        .where(F.col("jaccard") >= MIN_JACCARD)
    )
