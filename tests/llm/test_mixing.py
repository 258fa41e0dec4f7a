from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemill.llm.mixing import Margin, Mixture, rake
from casemill.llm.topics import match_keyword_topic
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

ROWS = np.array([0, 0, 1, 1])
COLUMNS = np.array([0, 1, 0, 1])


def test_raking_matches_margins_and_preserves_odds_ratio():
    n_tokens = np.array([400.0, 100, 100, 100])

    rates, error = rake(
        n_tokens, [(ROWS, np.array([60.0, 60])), (COLUMNS, np.array([60.0, 60]))], 1
    )

    assert rates * n_tokens == pytest.approx([40, 20, 20, 40])
    assert error < 1e-8


def test_raking_compensates_for_capped_cell():
    n_tokens = np.array([400.0, 100, 100, 10])

    rates, error = rake(
        n_tokens, [(ROWS, np.array([90.0, 90])), (COLUMNS, np.array([90.0, 90]))], 1
    )

    assert rates * n_tokens == pytest.approx([10, 80, 80, 10])
    assert error < 1e-8


def test_raking_reports_residual_for_infeasible_targets():
    rates, error = rake(
        np.array([100.0, 10]), [(np.array([0, 1]), np.array([50.0, 50]))], 1
    )

    assert rates == pytest.approx([0.5, 1]) and error == pytest.approx(0.4)


def test_sample_matches_target_token_shares(spark):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', concat('s', id % 4)) AS source",
        "if(id % 15 < 12 OR id % 6 = 0, 'aa', 'bb') AS lang",
        "id % 7 DIV 3 AS topic",
        "20 + pmod(hash(id), 200) * (1 + id % 2) AS size",
    )
    margins = {
        "source": Margin(F.col("source"), smoothing=0),
        "lang": Margin(F.col("lang"), {"aa": 3, "bb": 2, "absent": 9}),
        "topic": Margin(F.col("topic"), {"0": 0.7, "1": 0.3}),
    }
    mixture = Mixture(docs, F.col("size"), margins, budget=0.2)

    sample_df = mixture.sample(docs, rate_column="probability")

    sample_pdf = sample_df.toPandas()
    shares = {
        m: (sample_pdf.groupby(m)["size"].sum() / sample_pdf["size"].sum()).tolist()
        for m in margins
    }
    assert shares["source"] == pytest.approx([0.2] * 5, abs=0.01)
    assert shares["lang"] == pytest.approx([0.6, 0.4], abs=0.01)
    assert shares["topic"] == pytest.approx([0.7, 0.3], abs=0.01)
    assert sample_pdf["size"].sum() == pytest.approx(
        0.2 * docs.agg(F.sum("size")).first()[0], rel=0.02
    )
    assert sample_pdf.doc_id.is_unique and sample_pdf.probability.between(0, 1).all()
    assert set(sample_pdf.doc_id) == set(
        mixture.sample(docs.repartition(5)).toPandas().doc_id
    )
    assert "hashpartitioning" not in get_physical_plan(sample_df)


def test_sampling_rates_match_with_and_without_broadcast(spark, request):
    docs = spark.range(3000).selectExpr(
        "id doc_id", "int(sqrt(id)) source", "id % 3 = 0 AS lang"
    )
    margins = {
        "source": Margin(F.col("source"), smoothing=0.5),
        "lang": Margin(F.col("lang"), {"true": 1, "false": 1}),
    }

    def get_sampling_rates() -> dict:
        mixture = Mixture(docs, F.lit(1), margins, budget=0.1)
        return collect_by_id(mixture.sample(docs, rate_column="rate"), "rate")

    broadcast_rates = get_sampling_rates()
    request.getfixturevalue("as_if_large")

    assert get_sampling_rates() == pytest.approx(broadcast_rates, rel=1e-4)


def test_small_source_can_be_oversampled(spark):
    docs = documents(
        spark, [(n, "", "aa", "big" if n > 1 else "small") for n in range(8)]
    )
    mixture = Mixture(
        docs, F.lit(1), {"source": Margin(F.col("source"), smoothing=0)}, 1.5, 4
    )

    sample_counts = Counter(row.doc_id for row in mixture.sample(docs).collect())

    assert sample_counts == {0: 3, 1: 3} | dict.fromkeys(range(2, 8), 1)


def test_assigns_topics_by_keyword(spark):
    texts = [
        None,
        "",
        "A LICENSED software",
        f"{generate_text(1, 100_000)} free shipping",
    ]

    topics_df = documents(spark, enumerate(texts)).withColumn(
        "topic", match_keyword_topic("text")
    )

    assert collect_by_id(topics_df, "topic") == {
        0: "general",
        1: "general",
        2: "legal",
        3: "commerce",
    }


def test_handles_nulls_duplicates_and_clashing_columns(spark):
    rows = [(1, "a", "aa", None)] * 2 + [(None, "b", None, "s"), (2, None, None, "s")]
    docs = with_clashing_columns(documents(spark, [*rows, (3, "", "bb", "t")]))
    margins = {name: Margin(F.col(name)) for name in ("source", "lang")}
    mixture = Mixture(docs, F.length("text"), margins, budget=1)

    assert Counter(mixture.sample(docs).collect()) == Counter(docs.collect()[:4])
    assert (
        mixture.sample(docs, rate_column="rate").select("rate").collect()
        == [(1.0,)] * 4
    )


def test_empty_input(spark):
    docs = documents(spark, [])

    assert (
        Mixture(docs, F.lit(1), {"lang": Margin(F.col("lang"))}, 0.5)
        .sample(docs)
        .count()
        == 0
    )
