"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.store import SourceStore
from casemill.plans.checkpoints import resolve_output_folder
from casemill.sketches import cooccurrence, onsets, reach
from casemill.sources.tables import Table


def approx_concept_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct eligible people per concept and ancestry."""
    return reach.estimate_concept_reach(SourceStore.from_folder(spark, data_dir))


def approx_cohort_feasibility(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of eligible people matching each criterion.

    Estimates use one persisted sketch per concept. Events are scanned only if `output`
    does not contain sketches yet.
    """
    store = SourceStore.from_folder(spark, data_dir)
    sketch_table = Table(spark, resolve_output_folder(spark, output, "sketches"))
    if not sketch_table.exists():
        sketch_table.replace(reach.build_concept_sketches(store))
    concept_sets = store.concept_sets(store.source["phenotype_library"])
    return reach.estimate_criterion_reach(sketch_table.read(), concept_sets)


def approx_onset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate onset age percentiles (5th, 50th, 95th) per condition, for choosing age bounds."""
    return onsets.onset_quantiles(SourceStore.from_folder(spark, data_dir))


def approx_cooccurring_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially related concept pairs, with a Jaccard similarity of at least 0.25."""
    return cooccurrence.find_cooccurring_concepts(
        SourceStore.from_folder(spark, data_dir).events()
    )
