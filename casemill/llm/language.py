"""Language identification using a small convolutional network over UTF-8 bytes."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.frames import uniform
from casemill.llm.kernels import bytenet
from casemill.llm.tasks import apply_arrow_kernel
from casemill.plans.broadcasts import materialize_with_size

UNDETERMINED = "und"
_EXCERPTS_PER_TEXT = 4


@dataclass(frozen=True)
class LanguageModel:
    """The language labels and trained network. `network` is None if there was no training data."""

    languages: tuple[str, ...] = ()
    network: bytenet.ByteNet | None = None

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of `lang_pred` and its `score` (0 to 1), using all windows of the text.

        The score is the language's mean probability across windows, weighted by letter count, so
        a bilingual text scores the dominant language's proportion. Ties are broken alphabetically.
        Null texts and texts without letters get `und` and 0, as do all texts if the model is
        untrained. Each row is scored independently, including duplicates.
        """
        if self.network is None:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        kernel_kwargs = {
            "network": self.network,
            "languages": self.languages,
            "undetermined": UNDETERMINED,
        }
        return apply_arrow_kernel(
            bytenet.predictions, text, "lang_pred string, score double", **kernel_kwargs
        )


def fit_language_model(
    docs: DataFrame, max_documents: int = 12_000, n_steps: int = 600, seed: int = 0
) -> LanguageModel:
    """Train on `text` and `lang` from a language-balanced sample of at most `max_documents` rows.

    Each document contributes a few windows from random positions across its text. Rows with a null
    `lang` or no letters are skipped, and duplicate texts count once.
    """
    labelled_df = docs.select("text", F.col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    lang_counts = materialize_with_size(labelled_df.groupBy("lang").count())
    random_value = uniform("text", F.lit(seed))
    n_positions = F.greatest(F.length("text") - bytenet.WINDOW_BYTES // 2, F.lit(1))
    starts = [
        1 + F.pmod(F.xxhash64("draw", F.lit(n)), n_positions)
        for n in range(_EXCERPTS_PER_TEXT)
    ]
    excerpts = F.array(
        *(
            F.substring("text", start.cast("int"), bytenet.WINDOW_BYTES)
            for start in starts
        )
    )
    sample = (
        labelled_df.withColumn("draw", random_value)
        .join(lang_counts.hinted, "lang")
        .withColumn("place", F.col("draw") * F.col("count"))
        .where(F.col("place") * lang_counts.n_rows < max_documents)
        .select("place", "lang", excerpts.alias("excerpts"))
        .where(F.array_join("excerpts", "").rlike(r"\p{L}"))
        .distinct()
        .orderBy("place", "lang")
        .limit(max_documents)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = pc.list_flatten(sample["excerpts"]).combine_chunks()
    network = bytenet.train(texts, np.repeat(labels, _EXCERPTS_PER_TEXT), n_steps, seed)
    return LanguageModel(tuple(languages), network)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all trained) with at least `min_score`."""
    allowed_languages = list(model.languages if languages is None else languages)
    scored_df = docs.select(F.struct("*").alias("row"), model.predict().alias("found"))
    is_match = F.col("found.lang_pred").isin(allowed_languages) & (
        F.col("found.score") >= min_score
    )
    return scored_df.where(is_match).select("row.*")
