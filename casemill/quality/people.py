"""Audits of participant eligibility."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.operators.people import eligibility_predicates


def eligibility_funnel(demographics: DataFrame) -> DataFrame:
    """Count the people who remain after each criterion, fail it, and fail only that criterion."""
    predicates = {"all": F.lit(True)} | eligibility_predicates()
    checks = {
        name: F.coalesce(predicate, F.lit(False))
        for name, predicate in predicates.items()
    }
    n_failures = sum((~passed).cast("int") for passed in checks.values())
    steps = []
    for step_no, (name, passed) in enumerate(checks.items(), start=1):
        still_eligible = reduce(operator.and_, list(checks.values())[:step_no])
        steps.append(
            F.struct(
                F.lit(step_no).alias("step_no"),
                F.lit(name).alias("step_name"),
                F.count_if(still_eligible).alias("n_remaining"),
                F.count_if(~passed).alias("n_failing"),
                F.count_if(~passed & (n_failures == 1)).alias("n_failing_only"),
            )
        )
    return demographics.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def audit_ancestry(people: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Reconcile the ancestry file with the raw person table and return ids with discrepancies."""
    ancestry_by_person = (
        ancestry.where("person_id IS NOT NULL")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_set("ancestry_pred")).alias("labels"),
        )
    )
    enrolled = people.selectExpr(
        "person_id", "has_whole_genome_variant <=> 1 AS has_genome"
    )
    finding = """CASE
        WHEN has_genome IS NULL THEN 'unknown_person'
        WHEN n_rows IS NULL THEN if(has_genome, 'absent', NULL)
        WHEN size(labels) > 1 THEN 'conflict'
        WHEN size(labels) = 0 THEN 'no_label'
        WHEN n_rows > 1 THEN 'repeated'
    END AS finding"""
    return (
        enrolled.join(ancestry_by_person, "person_id", "full")
        .selectExpr(
            "person_id",
            finding,
            "coalesce(n_rows, 0) AS n_rows",
            "coalesce(labels, array()) AS labels",
        )
        .where("finding IS NOT NULL")
    )
