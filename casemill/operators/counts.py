"""Case and control counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.bitsets import contains, count_per_bit, explode_bitset
from casemill.functions.masking import mask_small_count
from casemill.functions.reshaping import stack
from casemill.operators.events import CONCEPT_KEY
from casemill.operators.panel import Panel

REPORT_COLUMNS = ["phenotype_id", "ancestry", "ncases", "ncontrols"]
REPORT_ORDER = ["definition_no", "phenotype_id", "ancestry"]


def status_counts(cohorts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `n_people`, `n_cases` and `n_controls` per slot and group of eligible people."""
    return (
        explode_bitset(cohorts, "eligible")
        .groupBy("slot", *group_cols)
        .agg(
            F.count("*").alias("n_people"),
            F.count_if(contains("cases")).alias("n_cases"),
            F.count_if(contains("controls")).alias("n_controls"),
        )
    )


def update_status_counts(
    counts: DataFrame, before: DataFrame, after: DataFrame, *group_cols: str
) -> DataFrame:
    """Incrementally update `status_counts`, replacing the `before` cohort rows with `after`."""
    count_cols = ["n_people", "n_cases", "n_controls"]
    retractions = status_counts(before, *group_cols).withColumns(
        {name: -F.col(name) for name in count_cols}
    )
    return (
        counts.unionByName(retractions)
        .unionByName(status_counts(after, *group_cols))
        .groupBy("slot", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .where("n_people > 0")
    )


def block_counts(labels: DataFrame, *group_cols: str) -> DataFrame:
    """Compute per-slot `n_cases` and `n_controls` arrays for each block and group.

    Unlike `status_counts`, this does not explode the bitsets, so it is cheaper for many groups.
    """
    stack_sql = stack([("true", "cases"), ("false", "controls")], "is_case", "members")
    return (
        labels.selectExpr(*group_cols, "block", stack_sql)
        .groupBy(*group_cols, "block", "is_case")
        .agg(F.expr(f"{count_per_bit('members')} AS counts"))
        .groupBy(*group_cols, "block")
        .agg(
            F.expr("first(counts) FILTER (WHERE is_case) AS n_cases"),
            F.expr("first(counts) FILTER (WHERE NOT is_case) AS n_controls"),
        )
    )


def concept_counts(person_concepts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute per-slot `n_cases_with` and `n_controls_with` arrays for each concept and block.

    `person_concepts` holds each person's distinct concepts.
    """
    counts = block_counts(person_concepts.join(labels, "person_id"), *CONCEPT_KEY)
    return counts.withColumnsRenamed(
        {"n_cases": "n_cases_with", "n_controls": "n_controls_with"}
    )


def mask_small_counts(counts: DataFrame) -> DataFrame:
    """Replace raw counts with masked strings, dropping groups with no cases or controls."""
    return (
        counts.where(F.col("n_cases") + F.col("n_controls") > 0)
        .withColumns(
            {
                "ncases": mask_small_count(F.col("n_cases")),
                "ncontrols": mask_small_count(F.col("n_controls")),
            }
        )
        .drop("n_people", "n_cases", "n_controls")
    )


def build_masked_report(counts: DataFrame, panel: Panel, *fields: str) -> DataFrame:
    """Mask `status_counts` output and add the phenotype id, `definition_no` and extra `fields`."""
    return panel.named(mask_small_counts(counts), "definition_no", *fields)


def build_counts_report(cohorts: DataFrame, panel: Panel, *fields: str) -> DataFrame:
    """Build the masked counts report per phenotype and ancestry."""
    return build_masked_report(status_counts(cohorts, "ancestry"), panel, *fields)
