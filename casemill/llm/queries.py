"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.llm import stages, toxicity
from casemill.llm.embeddings import find_near_duplicate_vectors
from casemill.llm.fingerprints import find_edit_duplicates
from casemill.llm.frames import in_fold
from casemill.llm.language import fit_language_model
from casemill.llm.licence_fitting import fit_licence_model
from casemill.llm.minhash import near_duplicates
from casemill.llm.records import RecordFolder
from casemill.llm.stages import table
from casemill.llm.tokens import load_tokenizer
from casemill.llm.topics import match_keyword_topic
from casemill.llm.urls import ALLOW, BLOCK, Rule, has_spam_word, classify_urls
from casemill.plans.checkpoints import checkpoint_as_table, resolve_output_folder

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family with supporting evidence."""
    docs = table(spark, data_dir, "documents")
    return fit_licence_model(docs).scan(docs)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to its path template."""
    return classify_urls(
        table(spark, data_dir, "pages"), has_spam_word("url"), URL_RULES
    )


def edit_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster by character edit distance."""
    return find_edit_duplicates(table(spark, data_dir, "documents")).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter are `held_out` from training for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    labels = table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity_model(
        docs.where(~held_out),
        labels.where("toxic = 1"),
        toxicity.estimate_toxic_prior(labels),
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth are `held_out` from training for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    prediction = fit_language_model(docs.where(~held_out)).predict().alias("found")
    predictions = docs.select("doc_id", held_out.alias("held_out"), prediction)
    return predictions.select("doc_id", "held_out", "found.*")


def token_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token id records, then read back each record's metadata."""
    folder = RecordFolder(spark, resolve_output_folder(spark, output, "records"))
    return folder.write(table(spark, data_dir, "documents"), load_tokenizer()).read(
        with_ids=False
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or chunk of a long one, in a training sequence."""
    return stages.pack_sequences(spark, table(spark, data_dir, "documents"), data_dir)


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at a weighted Jaccard threshold of 0.8."""
    return near_duplicates(table(spark, data_dir, "documents")).drop("digest")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and component within its label, at a cosine threshold of 0.98."""
    return find_near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled into the balanced mixture with their sampling `probability`."""
    doc_metadata = table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        match_keyword_topic("text").alias("topic"),
        stages.count_training_tokens().alias("n_tokens"),
    )
    doc_metadata = checkpoint_as_table(doc_metadata)
    mixture = stages.build_balanced_mixture(
        doc_metadata, F.col("n_tokens"), F.col("topic")
    )
    return mixture.sample(doc_metadata, rate_column="probability")
