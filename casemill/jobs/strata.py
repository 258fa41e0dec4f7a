"""Write one matrix per ancestry for ancestry-stratified association analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.masking import MIN_PUBLISHED_COUNT
from casemill.functions.text import to_safe_folder_name
from casemill.jobs.matrix import LabelMatrix, collect_columns_by_matrix
from casemill.operators.counts import status_counts
from casemill.operators.study import Study
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import map_concurrently, run_concurrently
from casemill.sources.delimited import write_tsv


def get_analysable_strata(cohorts: DataFrame) -> DataFrame:
    """Return the (slot, ancestry) pairs where neither case nor control counts would be masked."""
    counts = status_counts(cohorts, "ancestry")
    return counts.where(
        F.least("n_cases", "n_controls") >= MIN_PUBLISHED_COUNT
    ).selectExpr(
        "slot",
        "ancestry",
        "n_cases",
        "n_controls",
        "n_people - n_cases - n_controls AS n_missing",
        "n_cases / (n_cases + n_controls) AS case_fraction",
        "4 / (1 / n_cases + 1 / n_controls) AS n_effective",
    )


def write_strata(study: Study, output: str) -> DataFrame:
    """Write each ancestry's matrix of analysable phenotypes to its own folder under `output`.

    Returns the analysable pairs with their counts and effective sample size. The `output/strata`
    manifest is written last and lists each pair's folder. Unlisted folders are from earlier runs.
    """
    cohorts = study.kept_labels("ancestry")
    matrix, strata = run_concurrently(
        study.spark,
        lambda: LabelMatrix(cohorts, "ancestry"),
        lambda: checkpoint(get_analysable_strata(cohorts)),
    )
    analysable_df = study.panel.definitions.join(strata, "slot")
    analysable_df = analysable_df.withColumn(
        "folder",
        F.concat(F.lit("ancestry="), to_safe_folder_name(analysable_df.ancestry)),
    )

    def write_stratum(columns: list) -> None:
        ancestry = columns[0].ancestry
        folder = columns[0].folder
        matrix.write(
            columns, f"{output}/{folder}", people=F.col("ancestry") == ancestry
        )

    map_concurrently(
        study.spark,
        write_stratum,
        collect_columns_by_matrix(analysable_df, "ancestry", "folder").values(),
    )
    write_tsv(
        analysable_df.select("phenotype_id", "ancestry", "folder"), f"{output}/strata"
    )
    return study.panel.named(strata)
