"""Expose each labelling step as a query over a directory of tables, for inspection and auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.bitsets import explode_bitset
from casemill.functions.dates import age_at
from casemill.operators import concept_sets as sets
from casemill.operators import counts, events, extracts, occurrences
from casemill.operators.cohorts import LABELLED, missing_reason
from casemill.operators.store import SourceStore
from casemill.operators.study import Study
from casemill.sources.omop import Source


def standard_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard Condition and Procedure concepts, the only ones the store retains."""
    concepts = extracts.standard_concepts(
        Source.from_folder(spark, data_dir)["concept"]
    )
    return concepts.select(
        "concept_id", "domain_id", "vocabulary_id", "concept_code", "concept_name"
    )


def condition_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnoses coded with a standard Condition."""
    return SourceStore.from_folder(spark, data_dir)["condition_occurrence"]


def procedure_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procedures coded with a standard Procedure."""
    return SourceStore.from_folder(spark, data_dir)["procedure_occurrence"]


def condition_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard Condition hierarchy with descendant names."""
    return SourceStore.from_folder(spark, data_dir)["condition_descendants"]


def procedure_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard Procedure hierarchy with descendant names."""
    return SourceStore.from_folder(spark, data_dir)["procedure_descendants"]


def icd_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings from ICD-9-CM and ICD-10-CM codes to standard Conditions."""
    return SourceStore.from_folder(spark, data_dir)["icd2omop"]


def demographics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics for every enrolled person, before ancestry is joined."""
    return extracts.extract_demographics(
        Source.from_folder(spark, data_dir)["cb_search_person"]
    )


def base_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with genome data, health records, an ancestry label and a recorded sex."""
    return SourceStore.from_folder(spark, data_dir).people()


def universe_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ancestry group in which each eligible person is counted."""
    return base_universe(spark, data_dir).select("person_id", "ancestry")


def dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event timeline used to match criteria: one row per person, concept and date."""
    return events.event_days(SourceStore.from_folder(spark, data_dir).events())


def event_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event timeline with the person's age on each date (null if `dob` is missing)."""
    store = SourceStore.from_folder(spark, data_dir)
    daily_events = events.event_days(store.events()).drop("n_records")
    with_dob = daily_events.join(
        store["demographics"].select("person_id", "dob"), "person_id", "left"
    )
    return with_dob.select(*daily_events.columns, age_at("event_date").alias("age"))


def icd_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each definition's ICD codes to the concepts they map to."""
    source = Source.from_folder(spark, data_dir)
    codes = sets.explode_icd_codes(source["phenotype_library"], "phenotype_id")
    resolved = sets.resolve_codes(codes, SourceStore(source)["icd2omop"])
    return resolved.select("phenotype_id", "role", "icd_code", "concept_id").distinct()


def concept_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed concepts that each criterion references by ID or ICD code."""
    source = Source.from_folder(spark, data_dir)
    crosswalk = SourceStore(source)["icd2omop"]
    return sets.concept_seeds(source["phenotype_library"], crosswalk, "phenotype_id")


def concept_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each criterion's concept set: its seeds and their descendants."""
    source = Source.from_folder(spark, data_dir)
    return SourceStore(source).concept_sets(source["phenotype_library"])


def seed_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each referenced seed concept to itself and its descendants."""
    source = Source.from_folder(spark, data_dir)
    store = SourceStore(source)
    seeds = sets.concept_seeds(
        source["phenotype_library"], store["icd2omop"], "phenotype_id"
    )
    expanded = sets.rollup_sets(
        seeds.select(*events.CONCEPT_KEY).distinct(), store.hierarchy()
    )
    return expanded.withColumnRenamed("ancestor_id", "seed_id")


def matching_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dated event in the store, joined to each criterion it matches."""
    study = Study.from_folder(spark, data_dir)
    return study.panel.named(occurrences.matching_events(study))


def matching_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates on which each person matches each criterion."""
    study = Study.from_folder(spark, data_dir)
    return study.panel.named(occurrences.matching_days(study))


def occurrence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date and age, and distinct date count, per criterion and person."""
    study = Study.from_folder(spark, data_dir)
    return study.panel.named(occurrences.occurrence_summary(study).drop("dob"))


def occurrence_with_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `occurrence_summary` with the birth date in place of the ages derived from it."""
    study = Study.from_folder(spark, data_dir)
    return study.panel.named(
        occurrences.occurrence_summary(study).drop("min_age", "max_age")
    )


def onset_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible person's age at their first case event, before any rule is applied."""
    study = Study.from_folder(spark, data_dir)
    return study.panel.named(occurrences.compute_onsets(study))


def with_universe_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible people who meet each phenotype's condition requirement, if any."""
    return Study.from_folder(spark, data_dir).members("with_condition")


def with_universe_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter `with_universe_condition` to people who meet the procedure requirement, if any."""
    return Study.from_folder(spark, data_dir).members("with_procedure")


def phenotype_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phenotype's study population after applying inclusion and exclusion criteria."""
    return Study.from_folder(spark, data_dir).members("universe")


def case_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people in each universe who have a case condition or a case procedure."""
    return Study.from_folder(spark, data_dir).members("case_candidates")


def control_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people in each universe who have no case event."""
    return Study.from_folder(spark, data_dir).members("control_candidates")


def candidates_within_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case candidates whose first case event falls within the age bounds."""
    return Study.from_folder(spark, data_dir).members("age_ok")


def final_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case candidates within the age bounds who have no case exclusion."""
    return Study.from_folder(spark, data_dir).members("cases")


def final_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control candidates who have no control exclusion."""
    return Study.from_folder(spark, data_dir).members("controls")


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status (1, 0 or null) per phenotype and eligible person without writing output."""
    return Study.from_folder(spark, data_dir).labels()


def label_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each missing label, return the first rule that excluded the person."""
    study = Study.from_folder(spark, data_dir)
    excluded = explode_bitset(study.cohorts(), f"eligible & ~({LABELLED})")
    return study.panel.named(
        excluded.select("slot", "person_id", missing_reason().alias("reason"))
    )


def ancestry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmasked case and control counts per phenotype and ancestry. Not for publication."""
    study = Study.from_folder(spark, data_dir)
    group_counts = counts.status_counts(study.cohorts(), "ancestry").drop("n_people")
    return study.panel.named(
        group_counts.where(F.col("n_cases") + F.col("n_controls") > 0)
    )


def masked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `ancestry_counts` with every count under 20 masked."""
    study = Study.from_folder(spark, data_dir)
    return counts.build_counts_report(study.cohorts(), study.panel).select(
        *counts.REPORT_COLUMNS
    )
