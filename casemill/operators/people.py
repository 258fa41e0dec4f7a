"""Derive each person's eligibility, ancestry and covariates."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The values of `sex_at_birth` that make a person eligible.
MALE = "Male"
FEMALE = "Female"

N_COMPONENTS = 10
COMPONENTS = tuple(f"pc{i}" for i in range(1, N_COMPONENTS + 1))


def _labelled(ancestry: DataFrame) -> DataFrame:
    return ancestry.dropna(subset=["person_id", "ancestry_pred"])


def ancestry_per_person(ancestry: DataFrame) -> DataFrame:
    """Deduplicate to one non-null ancestry label per person, keeping the minimum on conflict."""
    return (
        _labelled(ancestry)
        .groupBy("person_id")
        .agg(F.min("ancestry_pred").alias("ancestry_pred"))
    )


def ancestry_conflicts(ancestry: DataFrame) -> DataFrame:
    """Return the selected label and distinct label count for people with conflicting labels."""
    return (
        _labelled(ancestry)
        .groupBy("person_id")
        .agg(
            F.min("ancestry_pred").alias("ancestry_pred"),
            F.count_distinct("ancestry_pred").alias("n_labels"),
        )
        .where(F.col("n_labels") > 1)
    )


def with_ancestry(demographics: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Add `ancestry_pred` (null if unlabelled), deduplicating ancestry to avoid join fan-out."""
    return demographics.join(ancestry_per_person(ancestry), "person_id", "left")


def eligibility_predicates() -> dict[str, Column]:
    """Return the predicates a person must satisfy to be labelled for any phenotype. Nulls fail."""
    return {
        "genome": F.col("has_srwgs") == 1,
        "records": F.col("has_ehr_data") == 1,
        "ancestry": F.col("ancestry_pred").isNotNull(),
        "sex": F.col("sex_at_birth").isin(MALE, FEMALE),
    }


def base_universe(demographics: DataFrame) -> DataFrame:
    """Return eligible people with their `ancestry` and other demographic attributes."""
    eligible = demographics.where(
        reduce(operator.and_, eligibility_predicates().values())
    )
    attributes = [
        c
        for c in ("sex_at_birth", "dob", "age_at_consent")
        if c in demographics.columns
    ]
    return eligible.select(
        "person_id", F.col("ancestry_pred").alias("ancestry"), *attributes
    )


def is_female() -> Column:
    """Encode `sex_at_birth` as 1 for female and 0 for male."""
    return (F.col("sex_at_birth") == FEMALE).cast("int")


def filter_complete_vectors(ancestry_preds: DataFrame) -> DataFrame:
    """Filter to ancestry rows with a non-null ID and exactly ten finite principal components."""
    finite_values = F.filter("pca_features", lambda value: F.abs(value) < float("inf"))
    is_complete = (F.size("pca_features") == N_COMPONENTS) & (
        F.size(finite_values) == N_COMPONENTS
    )
    df = ancestry_preds.withColumnRenamed("research_id", "person_id")
    return df.where(is_complete & F.col("person_id").isNotNull())


def covariates(people: DataFrame, ancestry_preds: DataFrame) -> DataFrame:
    """Return sex, age and principal components for the eligible `people`.

    Components come from the row matching the person's ancestry label. The minimum vector is used
    if several rows match, and the components are null if none do.
    """
    vectors = (
        filter_complete_vectors(ancestry_preds)
        .groupBy("person_id", F.col("ancestry_pred").alias("ancestry"))
        .agg(F.min("pca_features").alias("vector"))
    )
    return people.join(vectors, ["person_id", "ancestry"], "left").select(
        "person_id",
        "ancestry",
        is_female().alias("is_female"),
        "age_at_consent",
        *(F.col("vector")[i].alias(name) for i, name in enumerate(COMPONENTS)),
    )
