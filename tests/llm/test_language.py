import zlib
from collections import Counter

import pytest

from casemill.llm import queries
from casemill.llm.language import fit_language_model, filter_by_language
from casemill.llm.saving import load_model, save_model
from tests.llm.corpus import SYLLABLES, documents, generate_text, with_clashing_columns

LANGUAGES = sorted(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(LANGUAGES * 15 + ["aa"] * 300)
    ]
    rows += [
        (None, generate_text(1), None),
        (900, None, "dd"),
        (901, "123", "ee"),
        (902, "", "ff"),
    ]
    return fit_language_model(
        with_clashing_columns(documents(spark, rows)), 120, n_steps=200
    )


def predict_languages(spark, model, texts) -> list:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict()
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_predicts_language_of_unseen_texts_case_insensitively(spark, model):
    expected = LANGUAGES * 20
    texts = [generate_text(1000 + n, 3 + n, lang) for n, lang in enumerate(expected)]

    assert model.languages == tuple(LANGUAGES)
    assert [p.lang_pred for p in predict_languages(spark, model, texts)] == expected
    assert [
        p.lang_pred for p in predict_languages(spark, model, map(str.upper, texts))
    ] == expected


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    texts = [None, *(generate_text(n, 2, lang) for n, lang in enumerate(LANGUAGES * 3))]
    save_model(spark, model, path := str(tmp_path / "language.json"))

    assert predict_languages(
        spark, load_model(spark, path), texts
    ) == predict_languages(spark, model, texts)


def test_prediction_uses_full_text(spark, model):
    (prediction,) = predict_languages(
        spark, model, [generate_text(1, 20_000, "aa") + generate_text(2, 60_000, "bb")]
    )

    assert prediction.lang_pred == "bb"
    assert prediction.score == pytest.approx(0.8, abs=0.05)


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "42 €", "😀"])
        == [("und", 0.0)] * 5
    )


def test_filter_returns_matching_rows_unchanged(spark, model):
    mixed_text = " ".join(
        generate_text(1, n, lang)
        for lang, n in zip(LANGUAGES, (400, 300, 200), strict=True)
    )
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2, lang="bb")),
        (3, None),
        (4, mixed_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))

    assert Counter(filter_by_language(docs_df, model).collect()) == Counter(
        docs_df.collect()[:3]
    )
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["bb"]).collect()
    ] == [None]


def test_empty_input(spark, model):
    empty_df = documents(spark, [])

    assert predict_languages(
        spark, fit_language_model(empty_df), [generate_text(1)]
    ) == [("und", 0.0)]
    assert filter_by_language(empty_df, model).count() == 0


def test_held_out_accuracy(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )

    predictions = (
        queries.language_predictions(spark, data_dir).join(docs_df, "doc_id").toPandas()
    )

    assert list(predictions.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.score.between(0, 1).all() and len(predictions) == docs_df.count()
