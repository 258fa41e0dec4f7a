"""Ancestry imputation from principal components.

The model is a diagonal linear discriminant: each label has its own mean and prior, with one pooled
variance per component. Fitting takes a single aggregation, and prediction a dot product per label.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.models.evaluation import FOLD
from casemill.operators.people import (
    N_COMPONENTS,
    ancestry_per_person,
    filter_complete_vectors,
)
from casemill.plans.checkpoints import checkpoint, checkpoint_with_metrics
from casemill.plans.numbering import cross_join_groups
from casemill.sources.ancestry import ancestry_labels
from casemill.sources.delimited import write_tsv
from casemill.sources.tables import Table

log = logging.getLogger(__name__)

_DOT_PRODUCT = " + ".join(f"weights[{i}] * vector[{i}]" for i in range(N_COMPONENTS))


def build_labelled_vectors(ancestry_preds: DataFrame) -> DataFrame:
    """Return one row per person with a complete `vector`, with `known_label` (if any) and `fold`."""
    vectors = filter_complete_vectors(ancestry_preds).groupBy("person_id")
    labels = ancestry_per_person(ancestry_labels(ancestry_preds)).toDF(
        "person_id", "known_label"
    )
    people = vectors.agg(F.min("pca_features").alias("vector")).join(
        labels, "person_id", "left"
    )
    return people.withColumn(
        "fold", F.expr(f"if(known_label IS NULL, 'unlabelled', {FOLD})")
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Fit the model and return one row per `label`, with logit `bias + dot(weights, vector)`."""
    components = range(N_COMPONENTS)
    class_stats, pooled_stats = checkpoint_with_metrics(
        train_df.groupBy(F.col("known_label").alias("label")).agg(
            F.count("*").alias("n"),
            F.array(*(F.avg(F.get("vector", i)) for i in components)).alias("vector"),
            *(F.var_pop(F.get("vector", i)).alias(f"variance_{i}") for i in components),
        ),
        n=F.sum("n"),
        **{f"squares_{i}": F.expr(f"sum(n * variance_{i})") for i in components},
    )
    n_people = pooled_stats["n"] or 1
    variances = [(pooled_stats[f"squares_{i}"] or 0) / n_people for i in components]
    epsilon = 1e-6 * sum(variances) / N_COMPONENTS + 1e-12
    weights = F.array(
        *(F.get("vector", i) / (variances[i] + epsilon) for i in components)
    )
    bias = F.log(F.col("n") / n_people) - F.expr(_DOT_PRODUCT) / 2
    return class_stats.withColumn("weights", weights).select(
        "label", bias.alias("bias"), "weights"
    )


def predict(people: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely label as `predicted_label` and its probability as `confidence`.

    Ties go to the label that sorts first. People are repartitioned before the cross join with the
    labels to avoid shuffling the scores.
    """
    people = people.repartition("person_id")
    softmax_denominator = "aggregate(costs, 0D, (sum, c) -> sum + if(c = best.cost, 1D, exp(best.cost - c)))"
    predictions = (
        cross_join_groups(people.select("person_id", "vector"), model)
        .withColumn("cost", F.expr(f"-nanvl(bias + {_DOT_PRODUCT}, 0D)"))
        .groupBy("person_id")
        .agg(
            F.min(F.struct("cost", "label")).alias("best"),
            F.collect_list("cost").alias("costs"),
        )
        .selectExpr(
            "person_id",
            "best.label AS predicted_label",
            f"1 / {softmax_denominator} confidence",
        )
    )
    return people.join(predictions, "person_id", "left")


def impute_ancestry(ancestry_preds: DataFrame, output: str) -> DataFrame:
    """Fit on the train fold, save to `output/model`, and predict for everyone with the saved model.

    The accuracy on the test fold is logged and written to `output/accuracy`.
    """
    people = checkpoint(build_labelled_vectors(ancestry_preds))
    model_table = Table(people.sparkSession, f"{output}/model")
    model_table.replace(fit(people.where("fold = 'train'")))
    predictions = predict(people, model_table.read()).drop("vector")

    accuracy = checkpoint(
        predictions.where("fold = 'test'").selectExpr(
            "count(*) AS n_people",
            "avg(int(predicted_label = known_label)) AS accuracy",
        )
    )
    write_tsv(accuracy, f"{output}/accuracy")
    log.info("Ancestry model on the test fold: %s", accuracy.first().asDict())
    return predictions
