"""Pipeline stages from raw documents to packed training sequences, with production settings.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last return input rows with every column preserved, including extra columns of any name. Text is
never truncated, any column may be null, and empty input produces empty output. Duplicate rows are
each scored, sampled and packed; only the deduplication stage collapses them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.llm.language import fit_language_model, filter_by_language
from casemill.llm.minhash import drop_near_duplicates
from casemill.llm.mixing import Margin, Mixture
from casemill.llm.packing import pack_documents
from casemill.llm.tokens import load_tokenizer, count_tokens
from casemill.llm.topics import match_keyword_topic
from casemill.llm.toxicity import drop_toxic, fit_toxicity_model, estimate_toxic_prior


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def count_training_tokens() -> Column:
    """Count the training tokens in a document's text, including the end-of-document token."""
    return count_tokens("text", load_tokenizer()) + 1


def build_balanced_mixture(docs: DataFrame, n_tokens: Column, topic: Column) -> Mixture:
    """Build a mixture that targets half of the corpus's tokens, split equally across sources.

    Rare languages and topics are slightly upweighted.
    """
    margins = {
        "source": Margin(F.col("source"), smoothing=0.0),
        "lang": Margin(F.col("lang"), smoothing=0.8),
        "topic": Margin(topic, smoothing=0.95),
    }
    return Mixture(docs, n_tokens, margins, budget=0.5)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is not mostly in one labelled language.

    If no document has a `lang` label to train on, keep every document that contains a letter.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Empty texts are kept."""
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    model = fit_toxicity_model(
        docs, labels.where("toxic = 1"), estimate_toxic_prior(labels)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster with the lowest `doc_id`."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample using `build_balanced_mixture`. Null sources and languages form their own groups."""
    return build_balanced_mixture(
        docs, count_training_tokens(), match_keyword_topic("text")
    ).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 tokens.

    Null or empty text contributes only the end-of-document token.
    """
    return pack_documents(docs, count_training_tokens())
