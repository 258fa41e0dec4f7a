"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage writes Parquet output that the next stage reads. Rerunning with the same output folder
resumes from the first incomplete stage. A folder created from different input tables is rejected,
because its completed stages would reintroduce documents that have since been deleted.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from casemill.llm import stages
from casemill.llm.provenance import register_output_folder
from casemill.plans.checkpoints import resolve_output_folder
from casemill.session import build_session
from casemill.sources import files

STAGES = [
    ("language", stages.identify_language),
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to the `documents` table in `sf_dir` and return the packing plan."""
    folder = resolve_output_folder(spark, output, "corpus")
    docs = stages.table(spark, sf_dir, "documents")
    if output:
        register_output_folder(
            spark, output, documents=docs, labels=stages.table(spark, sf_dir, "labels")
        )
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            files.safe_overwrite_writer(stage(spark, docs, sf_dir), path).parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages; take a new one for new tables"
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
