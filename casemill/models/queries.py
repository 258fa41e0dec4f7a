"""Entry points that run the models on the tables in a data directory.

`output` is the directory for saved models and evaluation results. It defaults to a new
subdirectory of the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from casemill.models import ancestry, case_scores, null_models, subtypes, suggestions
from casemill.operators.study import Study
from casemill.plans.checkpoints import resolve_output_folder
from casemill.sources.omop import Source


def ancestry_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing ancestry with a model trained on the principal components."""
    ancestry_preds = Source.from_folder(spark, data_dir)["ancestry_preds"]
    return ancestry.impute_ancestry(
        ancestry_preds, resolve_output_folder(spark, output, "ancestry-model")
    )


def covariate_null_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on age, sex and principal components for each phenotype."""
    source = Source.from_folder(spark, data_dir)
    return null_models.fit_null_models(
        Study.from_source(source), source["ancestry_preds"]
    )


def case_probability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score people on non-defining concepts to find likely mislabelled controls and missed cases."""
    study = Study.from_folder(spark, data_dir)
    return case_scores.score_cases(
        study, resolve_output_folder(spark, output, "case-models")
    )


def case_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each phenotype's cases by their non-defining concepts and onset age."""
    return subtypes.assign_case_subtypes(Study.from_folder(spark, data_dir))


def concept_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 concepts that each case definition is most likely to be missing."""
    source = Source.from_folder(spark, data_dir)
    return suggestions.suggest_concepts(Study.from_source(source), source["concept"])
