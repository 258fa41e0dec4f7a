import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from casemill.llm import queries
from casemill.llm.kernels.unlabelled import compute_risk_gradient
from casemill.llm.saving import load_model, save_model
from casemill.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    estimate_toxic_prior,
)
from tests.llm.corpus import documents, generate_text, with_clashing_columns

# Nonsense words used as placeholders for insults.
INSULTS = ["grubwit", "snarfle", "dolthog", "mudgeon", "blatherk"]


def generate_toxic_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for index in rng.sample(range(n_words), max(2, n_words // 30)):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where a fifth of the documents are toxic and a sixth of those are labelled."""
    rows = [
        (n, generate_text(n) if n % 5 else generate_toxic_text(n)) for n in range(1200)
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, *rows[:9], (None, "x"), (1230, None)])
    )
    positives_df = documents(spark, [(n,) for n in (*range(0, 1300, 30), 0, None)])
    return fit_toxicity_model(docs, positives_df, prior=0.2, max_unlabelled=800)


def predict_scores(spark, model, texts) -> np.ndarray:
    scores_df = documents(spark, enumerate(texts)).select("doc_id", model.score())
    return np.array([score for _, score in sorted(scores_df.collect())])


def test_unlabelled_toxic_text_is_not_learned_as_negative(spark, model):
    lengths_by_seed = {2000 + n: 20 + 10 * n for n in range(100)}

    toxic_scores = predict_scores(
        spark, model, [generate_toxic_text(*args) for args in lengths_by_seed.items()]
    )
    clean_scores = predict_scores(
        spark, model, [generate_text(*args) for args in lengths_by_seed.items()]
    )

    assert (toxic_scores >= THRESHOLD).mean() >= 0.98
    assert (clean_scores >= THRESHOLD).mean() <= 0.02


def test_reloaded_model_produces_identical_scores(spark, model, tmp_path):
    texts = [
        None,
        generate_text(1),
        generate_toxic_text(2),
        generate_toxic_text(3, 2000),
    ]
    save_model(spark, model, path := str(tmp_path / "toxicity.json"))

    assert (
        predict_scores(spark, load_model(spark, path), texts)
        == predict_scores(spark, model, texts)
    ).all()


def test_gradient_is_reversed_when_risk_is_negative():
    is_positive = np.array([True, False, False])

    baseline_gradient = compute_risk_gradient(np.zeros(3), is_positive, prior=0.3)
    overfitted_gradient = compute_risk_gradient(
        np.array([5.0, -5.0, -5.0]), is_positive, prior=0.3
    )

    assert baseline_gradient == pytest.approx([-0.3, 0.25, 0.25])
    assert np.sign(overfitted_gradient).tolist() == [1, -1, -1]


def test_scores_null_empty_and_long_texts(spark, model):
    long_text = generate_text(1, 100_000)
    texts = [None, "", long_text, long_text + generate_toxic_text(2, 200_000)]

    null_score, empty_score, clean_score, toxic_score = predict_scores(
        spark, model, texts
    )

    assert 0 < null_score == empty_score <= clean_score < THRESHOLD < toxic_score <= 1


def test_drop_toxic_preserves_remaining_rows_and_columns(spark, model):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, None),
        (3, generate_toxic_text(3)),
        (None, generate_toxic_text(4)),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    assert Counter(drop_toxic(docs, model).collect()) == Counter(docs.collect()[:3])


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "?!")], [(1, generate_text(1))]]
)
def test_insufficient_training_data_flags_nothing(spark, rows):
    docs = documents(spark, rows)

    assert (
        predict_scores(
            spark, fit_toxicity_model(docs, docs, 0.5), [generate_toxic_text(1)]
        )[0]
        < THRESHOLD
    )


def test_prior_ignores_null_labels(spark):
    assert (
        estimate_toxic_prior(
            spark.createDataFrame([(1,), (0,), (0,), (None,)], "toxic int")
        )
        == 1.5 / 4
    )


def test_held_out_recall_and_precision(spark, data_dir):
    folder = str(Path(data_dir).with_name("sf0.1"))
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")

    held_out_df = queries.toxicity_scores(spark, folder).where("held_out")
    predictions_pdf = held_out_df.join(labels_df, "doc_id").toPandas()

    assert predictions_pdf.predicted[predictions_pdf.toxic == 1].mean() > 0.9
    assert predictions_pdf.toxic[predictions_pdf.predicted == 1].mean() > 0.9
