"""Train the licence classifier on known notices and a bounded sample of negative paragraphs."""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.llm.frames import create_literal_df, sample_documents
from casemill.llm.licences import (
    NGram,
    LicenceModel,
    find_paragraph_ngrams,
    split_words,
)
from casemill.llm.notices import PROPRIETARY, UNKNOWN, Notices, build_standard_notices
from casemill.llm.softmax import calibrate, fit_softmax

# Augmented variants per notice in the largest class. Smaller classes are oversampled.
_N_VARIANTS = 16
_WORD_DROPOUT_RATE = 0.06
_EXTRA_TEXT_RATE = 0.3
_RESERVED_RIGHTS_RATE = 0.1
_COMMON_FRACTION = 0.02
_HOLDOUT_FRACTION = 0.25


def _extract_ngrams(words: Sequence[str]) -> set[NGram]:
    return {*zip(words), *pairwise(words)}


def fit_licence_model(
    docs: DataFrame,
    notices: Notices | None = None,
    max_paragraphs: int = 4000,
    seed: int = 0,
) -> LicenceModel:
    """Fit the licence families on augmented `notices`, and `unknown` on decoys and negatives.

    Negatives are at most `max_paragraphs` paragraphs from `docs`, excluding any that resemble a
    notice. Features are the template n-grams that are uncommon in the negatives. A quarter of the
    examples are held out to calibrate the probabilities, particularly that of `unknown`.
    """
    notices = notices or build_standard_notices()
    families = [UNKNOWN, *notices.templates]
    texts_by_label = [notices.decoys, *notices.templates.values()]
    rows = [
        {"label": label, "text": text}
        for label, texts in enumerate(texts_by_label)
        for text in texts
    ]
    notices_df = create_literal_df(docs.sparkSession, rows, "label int, text string")
    notice_tokens = notices_df.select(
        "label", F.array_remove(split_words("text"), "")
    ).collect()
    templates = [
        (families[label], _extract_ngrams(words))
        for label, words in notice_tokens
        if label
    ]

    candidates = sorted(set().union(*(ngrams for _, ngrams in templates)))
    negatives = _sample_negative_paragraphs(
        docs, candidates, [t for _, t in templates], max_paragraphs
    )
    ngram_counts = Counter(ngram for paragraph in negatives for ngram in paragraph)
    vocabulary = [
        ngram
        for ngram in candidates
        if ngram_counts[ngram] <= 10 + _COMMON_FRACTION * len(negatives)
    ]
    ngram_to_id = {ngram: idx for idx, ngram in enumerate(vocabulary)}

    def encode_ngrams(ngrams: set[NGram]) -> tuple[int, ...]:
        return tuple(
            sorted(ngram_to_id[ngram] for ngram in ngrams if ngram in ngram_to_id)
        )

    rng = np.random.default_rng(seed)
    examples = [(0, ngrams) for ngrams in negatives] + _augment_notices(
        notice_tokens, templates, negatives, rng
    )
    weights, intercepts = _fit_calibrated_classifier(
        [(label, encode_ngrams(ngrams)) for label, ngrams in examples],
        len(vocabulary),
        len(families),
        rng,
    )
    encoded_templates = [
        (family, ids) for family, ngrams in templates if (ids := encode_ngrams(ngrams))
    ]
    return LicenceModel(families, vocabulary, weights, intercepts, encoded_templates)


def _sample_negative_paragraphs(
    docs: DataFrame,
    vocabulary: Sequence[NGram],
    templates: Sequence[set[NGram]],
    max_paragraphs: int,
) -> list[set[NGram]]:
    sample_df = find_paragraph_ngrams(
        sample_documents(docs, docs, max_paragraphs // 2), vocabulary
    )
    distinct_df = (
        sample_df.select("version", F.sort_array("found")).distinct().orderBy("version")
    )
    paragraphs = [
        frozenset(vocabulary[idx] for idx in ids)
        for _, ids in distinct_df.take(max_paragraphs)
    ]
    likely_notices = {
        p for p in set(paragraphs) if any(2 * len(p & t) >= len(t) for t in templates)
    }
    return [set(p) for p in paragraphs if p not in likely_notices]


def _augment_notices(
    notice_tokens: Sequence[tuple[int, list[str]]],
    templates: Sequence[tuple[str, set[NGram]]],
    negatives: Sequence[set[NGram]],
    rng: np.random.Generator,
) -> list[tuple[int, set[NGram]]]:
    """Augment notices with word dropout and n-grams from negatives or proprietary notices."""
    proprietary_templates = [
        ngrams for family, ngrams in templates if family == PROPRIETARY
    ]
    class_counts = Counter(label for label, _ in notice_tokens)
    examples = []
    for label, words in notice_tokens:
        for _ in range(
            round(
                _N_VARIANTS * (max(class_counts.values()) / class_counts[label]) ** 0.5
            )
        ):
            ngrams = _extract_ngrams(
                [word for word in words if rng.random() >= _WORD_DROPOUT_RATE]
            )
            if negatives and rng.random() < _EXTRA_TEXT_RATE:
                ngrams |= negatives[rng.integers(len(negatives))]
            if label and proprietary_templates and rng.random() < _RESERVED_RIGHTS_RATE:
                ngrams |= proprietary_templates[
                    rng.integers(len(proprietary_templates))
                ]
            examples.append((label, ngrams))
    unique_words = sorted({word for _, words in notice_tokens for word in words})
    return examples + 2 * [(0, {(word,)}) for word in unique_words]


def _fit_calibrated_classifier(
    examples: Sequence[tuple[int, tuple[int, ...]]],
    n_features: int,
    n_classes: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    row_index = {
        ids: row for row, ids in enumerate(sorted({ids for _, ids in examples}))
    }
    features = np.zeros((len(row_index), n_features), np.float32)
    train_counts, holdout_counts = np.zeros((2, len(row_index), n_classes))
    for label, ids in examples:
        features[row_index[ids], list(ids)] = 1
        (holdout_counts if rng.random() < _HOLDOUT_FRACTION else train_counts)[
            row_index[ids], label
        ] += 1
    weights, intercepts = fit_softmax(features, train_counts)
    scale, shifts = calibrate(features @ weights + intercepts, holdout_counts)
    return weights * scale, intercepts * scale + shifts
