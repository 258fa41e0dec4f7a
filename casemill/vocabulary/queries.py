"""Vocabulary reports over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.events import raw_events
from casemill.operators.store import SourceStore
from casemill.operators.study import Study
from casemill.plans.checkpoints import checkpoint, resolve_output_folder
from casemill.sources.delimited import write_tsv
from casemill.sources.omop import Source
from casemill.vocabulary import criteria, hierarchy, icd, usage


def definition_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list items that pass validation but are unmatched, redundant or ambiguous."""
    source = Source.from_folder(spark, data_dir)
    return criteria.lint(SourceStore(source), source["phenotype_library"])


def role_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find definitions that exclude their own case concepts, and count the people affected."""
    return criteria.role_conflicts(Study.from_folder(spark, data_dir))


def procedure_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which procedure vocabularies each criterion covers and which it omits."""
    source = Source.from_folder(spark, data_dir)
    return criteria.procedure_coverage(SourceStore(source), source["phenotype_library"])


def concept_set_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report concepts and people that criteria miss due to gaps in the published hierarchy."""
    source = Source.from_folder(spark, data_dir)
    study = Study.from_source(source)
    return criteria.concept_set_gaps(
        study, source["concept"], source["concept_relationship"]
    )


def concept_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and people per standard concept, direct and rolled up, to help choose seeds."""
    return usage.usage_rollup(SourceStore.from_folder(spark, data_dir))


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ancestor table from parent links and flag the published pairs."""
    source = Source.from_folder(spark, data_dir)
    return hierarchy.hierarchy_closure(
        source["concept_relationship"], source["concept_ancestor"]
    )


def retired_concept_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired concept to its current replacement, counting events with the retired ID."""
    source = Source.from_folder(spark, data_dir)
    relationships = source["concept_relationship"]
    return hierarchy.resolve_retired_concepts(
        source["concept"], relationships, raw_events(source)
    )


def icd_phenome_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write masked counts by ancestry as TSV, with every mapped ICD code as a phenotype."""
    report = checkpoint(icd.phenome_counts(SourceStore.from_folder(spark, data_dir)))
    write_tsv(
        report.orderBy("icd_code", "ancestry"),
        resolve_output_folder(spark, output, "phenome"),
    )
    return report


def icd_source_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare people matched by mapped and expanded ICD codes with those matched as recorded."""
    source = Source.from_folder(spark, data_dir)
    return icd.source_concordance(SourceStore(source), source["phenotype_library"])


def icd_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that map differently in ICD-9-CM and ICD-10-CM, and count people per mapping."""
    return icd.find_code_collisions(SourceStore.from_folder(spark, data_dir))


def icd_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ICD codes by shared mapping targets to collect all variants of a diagnosis."""
    return icd.group_code_families(SourceStore.from_folder(spark, data_dir)["icd2omop"])
