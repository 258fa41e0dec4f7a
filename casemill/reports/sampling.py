"""Deterministic sampling and matching of cases and controls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.bitsets import explode_bitset
from casemill.operators.cohorts import CASE, CONTROL, LABELLED, status
from casemill.operators.study import Study
from casemill.plans.broadcasts import broadcast_if_small
from casemill.plans.numbering import dense_ids
from casemill.plans.parallel import get_shuffle_partitions

_STRATUM_KEY = ["ancestry", "sex_at_birth", "birth_period"]
_BIRTH_PERIOD_YEARS = 5


def _labelled(study: Study, labels: DataFrame) -> DataFrame:
    return (
        explode_bitset(labels, LABELLED)
        .withColumn("status", status())
        .join(study.panel.names(), "slot")
    )


def chart_review_sample(study: Study, sample_size: int = 25) -> DataFrame:
    """Sample up to `sample_size` cases and `sample_size` controls per phenotype.

    People are ranked by the SHA-256 of `<phenotype_id>:<person_id>`, so the sample depends only on
    cohort membership. Each task shuffles only its local top `sample_size` rows per group.
    """
    sample_hash = F.sha2(F.concat_ws(":", "phenotype_id", "person_id"), 256)
    rank_window = Window.partitionBy("slot", "status").orderBy("ticket", "person_id")
    return study.panel.named(
        _labelled(study, study.cohorts())
        .select("slot", "status", "person_id", sample_hash.alias("ticket"))
        .select(
            "slot",
            "status",
            F.row_number().over(rank_window).alias("draw_no"),
            "person_id",
        )
        .where(F.col("draw_no") <= sample_size)
    )


def _stratify_people(study: Study, n_partitions: int) -> DataFrame:
    """Assign a `stratum` id and an `id_range` partition id to each person with a birth date."""
    people = study.people.where("dob IS NOT NULL").selectExpr(
        "*", f"floor(year(dob) / {_BIRTH_PERIOD_YEARS}) AS birth_period"
    )
    strata = dense_ids(people.select(*_STRATUM_KEY).distinct(), "stratum")
    return (
        people.join(strata.hinted, _STRATUM_KEY)
        .repartitionByRange(n_partitions, "person_id")
        .select("person_id", "stratum", F.spark_partition_id().alias("id_range"))
    )


def match_controls(study: Study, controls_per_case: int = 4) -> DataFrame:
    """Match each case to up to `controls_per_case` controls, without replacement.

    Matching is on ancestry, sex and five-year birth period. Within a pool (one phenotype and
    stratum), cases are indexed by id and controls by hash, which is independent of enrolment
    order. With m cases, control i is assigned to case i mod m, avoiding pairwise comparisons.

    To avoid processing a whole pool in one task, each pool is split into buckets. Bucket counts
    give each bucket's starting offset and allow unneeded control buckets to be pruned.
    """
    n_buckets = get_shuffle_partitions(study.spark)
    people = _stratify_people(study.prepare(), n_buckets)
    labels = study.kept_labels("stratum", "id_range", people=people)
    candidates = _labelled(study, labels).selectExpr(
        f"stratum * {study.panel.size} + slot AS pool",
        "status",
        "person_id",
        f"if(status = {CASE}, person_id, xxhash64(phenotype_id, person_id)) AS lot",
        f"if(status = {CASE}, id_range, floor(lot / {2**64}D * {n_buckets})) AS run",
    )

    bucket_key = ["pool", "status", "run"]
    n_cases = F.sum(F.expr(f"if(status = {CASE}, count, 0)")).over(
        Window.partitionBy("pool")
    )
    running_total = F.sum("count").over(
        Window.partitionBy("pool", "status").orderBy("run")
    )
    buckets = candidates.groupBy(*bucket_key).count().withColumn("n_cases", n_cases)
    buckets = buckets.select(
        *bucket_key, "n_cases", (running_total - F.col("count")).alias("first")
    )
    n_needed = controls_per_case * F.col("n_cases")

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("lot", "person_id")
    )
    matched_set_window = Window.partitionBy("pool", F.expr("place % n_cases"))
    case_id = F.expr(f"max(if(status = {CASE}, person_id, NULL))").over(
        matched_set_window
    )
    return study.panel.named(
        candidates.join(
            broadcast_if_small(buckets.where(F.col("first") < n_needed)), bucket_key
        )
        .withColumn("place", F.col("first") + rank_in_bucket - 1)
        .where(F.col("place") < n_needed)
        .withColumn("case_id", case_id)
        .where(f"status = {CONTROL}")
        .selectExpr(
            f"int(pool % {study.panel.size}) AS slot",
            "case_id",
            "int(place DIV n_cases + 1) AS match_no",
            "person_id AS control_id",
        )
    )
