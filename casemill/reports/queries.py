"""Report queries over the phenotype library and raw tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.occurrences import build_case_histories
from casemill.operators.study import Study
from casemill.reports import cases, confounding, flow, overlap, sampling, stratified
from casemill.sources.omop import Source

EARLIER_RELEASE = datetime(2023, 1, 1)


def case_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phenotype's cases with the date and age at their first qualifying event."""
    study = Study.from_folder(spark, data_dir)
    return study.panel.named(build_case_histories(study))


def control_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phenotype's controls with the date and age at their last record."""
    return cases.control_cohort(Study.from_folder(spark, data_dir))


def case_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying events for each case."""
    source = Source.from_folder(spark, data_dir)
    return cases.case_evidence(Study.from_source(source), source["concept"])


def concept_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which concepts contribute cases to each definition."""
    return cases.concept_contribution(Study.from_folder(spark, data_dir))


def onset_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of case onset ages by phenotype and ancestry."""
    return cases.onset_age_profile(Study.from_folder(spark, data_dir))


def phenotype_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each phenotype's attrition from the eligible population to cases and controls."""
    return flow.compute_attrition(Study.from_folder(spark, data_dir))


def criteria_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how labels change when one criterion is dropped from a definition."""
    return flow.criteria_sensitivity(
        Study.from_folder(spark, data_dir, mark_seeds=True)
    )


def release_label_changes(
    spark: SparkSession, data_dir: str, cutoff: datetime = EARLIER_RELEASE
) -> DataFrame:
    """Report label changes caused by records received since `cutoff`."""
    study = Study.from_folder(spark, data_dir)
    return flow.release_changes(study, study.store.usable_events(), cutoff)


def chart_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 25 cases and 25 controls per phenotype for manual chart review."""
    return sampling.chart_review_sample(Study.from_folder(spark, data_dir))


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match up to four controls per case on ancestry, sex and birth period, without replacement."""
    return sampling.match_controls(Study.from_folder(spark, data_dir))


def case_control_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure covariate balance between cases and controls on age, sex and record volume."""
    return confounding.case_control_balance(Study.from_folder(spark, data_dir))


def site_case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected cases per site to detect coding differences."""
    study = Study.from_folder(spark, data_dir)
    return confounding.site_case_rates(study, study.store.flagged_events())


def comorbidity_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concepts outside each definition that distinguish its cases from its controls."""
    return confounding.comorbidity_enrichment(Study.from_folder(spark, data_dir))


def phenotype_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared cases and controls per phenotype pair, for cross-trait corrections."""
    return overlap.phenotype_overlap(Study.from_folder(spark, data_dir))


def phenotype_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster phenotypes by case overlap and select a representative of each cluster."""
    return overlap.phenotype_clusters(Study.from_folder(spark, data_dir))


def stratified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked counts by ancestry and sex, with subtotals and totals."""
    return stratified.stratified_counts(Study.from_folder(spark, data_dir))


def disclosure_safe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by ancestry and sex, suppressed so that no count under 20 can be derived."""
    return stratified.disclosure_safe_counts(Study.from_folder(spark, data_dir))
