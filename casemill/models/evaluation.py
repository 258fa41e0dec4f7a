"""Train/test split and AUC evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Minimum number of people required to model a group.
MIN_GROUP_SIZE = 20
HAS_ENOUGH_LABELS = f"least(n_cases, n_controls) >= {MIN_GROUP_SIZE}"

# Every fifth id is held out, so a person's fold never depends on who else is in the data.
IS_HELD_OUT = "person_id % 5 = 0"
FOLD = f"if({IS_HELD_OUT}, 'test', 'train')"

_STEPS_PER_LOG_ODDS = 1000


def auc_per_phenotype(scored: DataFrame, score_col: str) -> DataFrame:
    """Compute the exact ROC AUC per phenotype, counting tied case/control pairs as 0.5.

    Scores in [0, 1] are bucketed into intervals of 0.001 log odds and ranked within each bucket,
    so no single task has to sort all rows of a phenotype.
    """
    bucket_sql = f"floor((ln({score_col} + 1e-300) - ln(1 - {score_col} + 1e-300)) * {_STEPS_PER_LOG_ODDS})"

    def count_concordant_pairs(
        df: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        controls_below = F.sum("controls").over(
            Window.partitionBy(*keys).orderBy(order_col)
        ) - F.col("controls")
        pair_counts = df.withColumn(
            "wins", F.col("wins") + F.col("cases") * controls_below.cast("double")
        )
        return pair_counts.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in ("cases", "controls", "wins"))
        )

    score_counts = (
        scored.where("status IS NOT NULL")
        .groupBy("phenotype_id", F.expr(f"{bucket_sql} AS step"), score_col)
        .agg(
            F.expr("count_if(status = 1) AS cases"),
            F.expr("count_if(status = 0) AS controls"),
        )
        .withColumn("wins", F.expr("0.5D * cases * controls"))
    )
    bucket_counts = count_concordant_pairs(
        score_counts, ["phenotype_id", "step"], score_col
    )
    return count_concordant_pairs(bucket_counts, ["phenotype_id"], "step").selectExpr(
        "phenotype_id",
        "cases AS n_cases",
        "controls AS n_controls",
        "try_divide(wins, cases * double(controls)) AS auc",
    )
