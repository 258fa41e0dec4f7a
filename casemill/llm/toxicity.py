"""Toxicity scoring with positive-unlabelled (PU) learning.

Reports and moderation yield toxic examples but very few confirmed non-toxic ones, and treating the
unlabelled data as negative would train a classifier to miss most toxic text. PU learning instead
corrects for the fraction of toxic text in the unlabelled data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.frames import sample_documents
from casemill.llm.kernels import unlabelled
from casemill.llm.tasks import apply_arrow_kernel, bound
from casemill.plans.checkpoints import checkpoint_as_table, checkpoint_with_metrics

THRESHOLD = 0.3
# A term's L1 penalty, in units of positive examples, is this divided by its log-likelihood ratio.
_PENALTY = 0.4
# Cap the bias so text with no model terms scores below the threshold, however toxic the corpus is.
_MAX_BIAS = -1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier: term hashes in ascending order, their weights, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic, without truncating it.

        Null or empty text gets the minimum score, the same as text with no model terms. Each row
        is scored independently, including duplicates.
        """
        model_params = {"terms": self.terms, "weights": self.weights, "bias": self.bias}
        return apply_arrow_kernel(unlabelled.scores, text, "double", **model_params)


def estimate_toxic_prior(labels: DataFrame) -> float:
    """Estimate the class prior as the smoothed fraction of non-null labels with `toxic` = 1."""
    n_toxic, n_labelled = labels.selectExpr(
        "count_if(toxic = 1)", "count(toxic)"
    ).first()
    return (n_toxic + 0.5) / (n_labelled + 1)


def fit_toxicity_model(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_positive: int = 10_000,
    max_unlabelled: int = 30_000,
    max_terms: int = 2048,
    n_steps: int = 400,
) -> ToxicityModel:
    """Fit a PU model, using the `docs` whose `doc_id` is in `confirmed_toxic` as positives.

    All `docs` form the unlabelled set, and `prior` is the fraction of them that are toxic. Training
    uses the full text of at most `max_positive` and `max_unlabelled` documents, and the `max_terms`
    words and stems most significantly overrepresented in the positives. Duplicate ids count once
    and null ids are ignored. If there is no positive text, the model scores everything 0.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1")
    positive_docs = sample_documents(docs, confirmed_toxic, max_positive).where(
        "text != ''"
    )
    unlabelled_docs = sample_documents(docs, docs, max_unlabelled)
    training_docs = positive_docs.selectExpr("*", "true AS is_positive").unionByName(
        unlabelled_docs.selectExpr("*", "false AS is_positive")
    )
    sample, sample_sizes = checkpoint_with_metrics(
        training_docs,
        checkpoint_as_table,
        n_positive=F.expr("count_if(is_positive)"),
        n_unlabelled=F.expr("count_if(NOT is_positive)"),
    )
    if not sample_sizes["n_positive"]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)

    terms, llr_scores = _select_discriminative_terms(sample, max_terms, **sample_sizes)
    matrix, is_positive = _build_training_matrix(sample, terms)
    penalties = _PENALTY * prior / sample_sizes["n_positive"] / llr_scores
    weights, bias = unlabelled.train(matrix, is_positive, prior, penalties, n_steps)
    margins = (
        bias
        + matrix.times(weights, len(is_positive))
        - np.log(THRESHOLD / (1 - THRESHOLD))
    )
    bias -= unlabelled.compute_logit_offset(margins, is_positive, prior)
    return ToxicityModel(terms[weights > 0], weights[weights > 0], min(bias, _MAX_BIAS))


def _build_training_matrix(
    sample: DataFrame, terms: np.ndarray
) -> tuple[unlabelled.SparseTermMatrix, np.ndarray]:
    """Return the sparse document-term matrix and the positive mask, in deterministic row order."""
    vector_type = "array<struct<term long, value double>>"
    features = apply_arrow_kernel(
        unlabelled.vectors, "text", vector_type, terms=terms
    ).alias("cells")
    examples = sample.select("is_positive", "doc_id", features).toArrow()
    examples = examples.sort_by([("is_positive", "ascending"), ("doc_id", "ascending")])
    entries = pc.list_flatten(examples["cells"])
    matrix = unlabelled.SparseTermMatrix(
        pc.list_parent_indices(examples["cells"]).to_numpy(),
        *(pc.struct_field(entries, name).to_numpy() for name in ("term", "value")),
    )
    return matrix, examples["is_positive"].to_numpy()


def _select_discriminative_terms(
    sample: DataFrame, max_terms: int, n_positive: int, n_unlabelled: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and log-likelihood ratios of terms over twice as common in positives."""
    term_counts = sample.mapInArrow(
        bound(unlabelled.term_counts), "term long, n_positive long, n_unlabelled long"
    )
    expected_count = 2 * (F.sum("n_unlabelled") + 1) * n_positive / n_unlabelled
    top_terms = (
        term_counts.groupBy("term")
        .agg(F.sum("n_positive").alias("seen"), expected_count.alias("expected"))
        .where("seen > greatest(expected, 1)")
        .selectExpr("term", "seen * ln(seen / expected) - seen + expected AS evidence")
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy().view(np.uint64)
    return np.sort(terms), top_terms["evidence"].to_numpy()[np.argsort(terms)]


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    scored = docs.select(F.struct("*").alias("row"), model.score().alias("score"))
    return scored.where(F.col("score") < threshold).select("row.*")
