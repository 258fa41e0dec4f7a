"""Reports on case and control overlap between phenotypes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.kernels.overlap import COUNTS, count_overlaps, count_shared_cases
from casemill.operators.cohorts import aggregate_per_person
from casemill.operators.counts import status_counts
from casemill.operators.graphs import connected_components
from casemill.operators.panel import Panel
from casemill.operators.study import Study
from casemill.plans.broadcasts import Sized, materialize_with_size
from casemill.plans.parallel import bind_kernel
from casemill.schemas import ddl


def slot_overlaps(cohorts: DataFrame, panel: Panel) -> DataFrame:
    """Count the people shared by each pair of slots, by case/control status in each.

    To avoid exploding people into phenotype pairs, each task multiplies its indicator matrix by
    its transpose, and only those partial counts are shuffled.
    """
    # Add an unlabelled placeholder person so that every pair gets a row even if nobody is eligible.
    zeros = f"array_repeat(0L, {panel.n_blocks})"
    placeholder = cohorts.sparkSession.sql(
        f"SELECT {zeros} AS cases, {zeros} AS controls"
    )
    people = (
        aggregate_per_person(cohorts).select("cases", "controls").union(placeholder)
    )
    schema = ddl({"slot_a": "int", "slot_b": "int"} | dict.fromkeys(COUNTS, "bigint"))
    partial = people.mapInArrow(bind_kernel(count_overlaps, n_slots=panel.size), schema)
    return partial.groupBy("slot_a", "slot_b").agg(
        *(F.sum(name).alias(name) for name in COUNTS)
    )


def phenotype_overlap(study: Study) -> DataFrame:
    """Count shared cases and controls for each phenotype pair, with the lower id first."""
    pairs = slot_overlaps(study.cohorts(), study.panel)
    names = study.panel.names()
    return (
        pairs.join(names.toDF("slot_a", "id_a"), "slot_a")
        .join(names.toDF("slot_b", "id_b"), "slot_b")
        .selectExpr(
            "least(id_a, id_b) AS phenotype_a",
            "greatest(id_a, id_b) AS phenotype_b",
            "n_case_case",
            "if(id_a < id_b, n_case_control, n_control_case) AS n_case_control",
            "if(id_a < id_b, n_control_case, n_case_control) AS n_control_case",
            "n_control_control",
            "try_divide(n_case_case, n_either_case) AS case_jaccard",
        )
    )


def _find_similar_slots(
    labels: DataFrame, cohort_sizes: Sized, min_jaccard: float
) -> DataFrame:
    """Return (`tail`, `head`) edges between slots with case Jaccard similarity >= `min_jaccard`.

    Similarity is bounded by the ratio of the case counts, so pairs whose sizes differ too much
    are pruned before counting.
    """
    sorted_sizes = cohort_sizes.rows.where("n_cases > 0").toArrow().sort_by("n_cases")
    slots = sorted_sizes["slot"].to_numpy()
    n_cases = sorted_sizes["n_cases"].to_numpy()
    candidate_ends = np.searchsorted(min_jaccard * n_cases, n_cases + 0.5)
    kernel = bind_kernel(count_shared_cases, slots=slots, reach=candidate_ends)
    return (
        aggregate_per_person(labels)
        .select("cases")
        .mapInArrow(kernel, "tail int, head int, n bigint")
        .groupBy("tail", "head")
        .agg(F.sum("n").alias("n_shared"))
        .join(cohort_sizes.narrowed("slot AS tail", "n_cases AS n_tail"), "tail")
        .join(cohort_sizes.narrowed("slot AS head", "n_cases AS n_head"), "head")
        .where(f"n_shared >= {min_jaccard} * (n_tail + n_head - n_shared)")
    )


def phenotype_clusters(study: Study, min_jaccard: float = 0.5) -> DataFrame:
    """Cluster phenotypes into connected components by the Jaccard similarity of their cases.

    The phenotype with the most cases is the cluster's representative.
    """
    labels = study.kept_labels()
    cohort_sizes = materialize_with_size(status_counts(labels))
    components = connected_components(
        _find_similar_slots(labels, cohort_sizes, min_jaccard)
    )
    members = (
        study.panel.definitions.join(cohort_sizes.hinted, "slot", "left")
        .join(components.withColumnRenamed("node", "slot"), "slot", "left")
        .selectExpr(
            "phenotype_id",
            "coalesce(n_cases, 0) AS n_cases",
            "coalesce(component, slot) AS cluster",
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.expr("min(struct(-n_cases, phenotype_id)).phenotype_id AS representative_id"),
        F.count("*").alias("cluster_size"),
    )
    return members.join(clusters, "cluster").drop("cluster")
