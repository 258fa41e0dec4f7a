"""Finding licence notices: a paragraph classifier whose findings templates must confirm.

A sparse logistic regression over words and word pairs gives every paragraph a probability for each
licence family and for `unknown`, which takes ordinary text and the notices of other licences. A
finding stands only if the paragraph also holds most of one of that family's templates. The scan
uses built-in functions only, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.frames import to_nested_literal, create_literal_df
from casemill.llm.notices import PROPRIETARY, UNKNOWN

# A line break after the end of a sentence, or a blank line. Wrapped lines stay together.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"

NGram = tuple[str, ...]


def split_words(text: Column | str) -> Column:
    """The lower-cased runs of letters and digits."""
    return F.split(F.lower(text), r"[^a-z0-9\p{L}]+")


def find_paragraph_ngrams(docs: DataFrame, grams: Sequence[NGram]) -> DataFrame:
    """For each `doc_id` and `paragraph` that holds any of the `grams`, their places as `found`."""
    rows = [{"gram": gram, "place": place} for place, gram in enumerate(grams)]
    known = create_literal_df(docs.sparkSession, rows, "gram array<string>, place int")
    paragraphs = docs.select(
        "doc_id",
        F.posexplode(F.split("text", PARAGRAPH_BREAK)).alias("paragraph", "content"),
    )
    version = F.xxhash64("content").alias("version")
    return (
        paragraphs.select(
            "doc_id", "paragraph", version, split_words("content").alias("w")
        )
        .selectExpr("*", "posexplode(w) AS (at, word)")
        .selectExpr(
            "*", "explode(array(xxhash64(word), xxhash64(word, get(w, at + 1)))) AS key"
        )
        .join(F.broadcast(known.selectExpr("xxhash64(gram) AS key", "place")), "key")
        .groupBy("doc_id", "paragraph", "version")
        .agg(F.collect_set("place").alias("found"))
    )


@dataclass(frozen=True)
class LicenceModel:
    """A weight per gram and family, `unknown` first, and each template's family and grams."""

    families: Sequence[str]
    grams: Sequence[NGram]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: Sequence[tuple[str, Sequence[int]]]

    def classify(self, docs: DataFrame) -> DataFrame:
        """The paragraphs whose likeliest class is a family, with its `probability`.

        `overlap` is the greatest share of one of the family's templates that the paragraph holds.
        A paragraph without any of the model's grams is `unknown`.
        """
        weights = to_nested_literal(self.weights.tolist(), "array<array<double>>")
        logits = F.aggregate(
            F.sort_array("found"),
            to_nested_literal(self.intercepts.tolist(), "array<double>"),
            lambda sums, gram: F.zip_with(sums, weights[gram], lambda a, b: a + b),
        )
        rows = [
            {"family": family, "template": grams} for family, grams in self.templates
        ]
        templates = create_literal_df(
            docs.sparkSession, rows, "family string, template array<int>"
        )
        by_family = templates.groupBy("family").agg(
            F.collect_set("template").alias("templates")
        )
        best = F.array_position("logits", F.col("top")).cast("int")
        return (
            find_paragraph_ngrams(docs, self.grams)
            # Behind a generator, the logits are not computed again for each of their uses.
            .withColumn("logits", F.explode(F.array(logits)))
            .withColumn("top", F.array_max("logits"))
            .withColumn(
                "family",
                F.element_at(to_nested_literal(self.families, "array<string>"), best),
            )
            .join(F.broadcast(by_family), "family")
            .selectExpr(
                "doc_id",
                "paragraph",
                "family",
                "1 / aggregate(logits, 0D, (total, logit) -> total + exp(logit - top)) probability",
                "array_max(transform(templates, t -> size(array_intersect(t, found)) / size(t)))"
                " AS overlap",
            )
        )

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_overlap: float = 0.75
    ) -> DataFrame:
        """A row per `doc_id`: its best confirmed notice, and all confirmed `families` by name.

        The best notice is the likeliest, except that a grant outranks reserved rights; ties go to
        the earlier `paragraph`, counted from 0. A document without one, such as a null or empty
        text, has the `family` `unknown` and null for `probability`, `overlap` and `paragraph`.
        Texts of any length are read whole. Rows that share an id, null included, are one document.
        """
        confirmed = self.classify(docs).where(
            (F.col("probability") >= min_probability)
            & (F.col("overlap") >= min_overlap)
        )
        rank = f"struct(family != '{PROPRIETARY}', probability, -paragraph AS at, family, overlap)"
        return (
            confirmed.unionByName(docs.select("doc_id"), allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                F.max(F.expr(rank)).alias("best"),
                F.collect_set("family").alias("families"),
            )
            .selectExpr(
                "doc_id",
                f"coalesce(best.family, '{UNKNOWN}') AS family",
                "best.probability",
                "best.overlap",
                "-best.at AS paragraph",
                "sort_array(families) AS families",
            )
        )
