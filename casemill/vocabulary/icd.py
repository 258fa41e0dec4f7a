"""Reports on ICD-to-OMOP code mappings and the people they match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.reshaping import stack
from casemill.operators import concept_sets
from casemill.operators.counts import mask_small_counts
from casemill.operators.events import filter_dated_events, raw_events
from casemill.operators.extracts import filter_icd_concepts
from casemill.operators.graphs import connected_components
from casemill.operators.occurrences import match_concept_sets
from casemill.operators.rollups import distinct_sets, memberships
from casemill.operators.store import EVENT_COLUMNS, SourceStore, Store
from casemill.plans.broadcasts import Sized, materialize_with_size
from casemill.plans.checkpoints import checkpoint
from casemill.plans.numbering import dense_ids, cross_join_groups
from casemill.plans.parallel import run_concurrently
from casemill.schemas import CONDITION, ICD9, ICD10

# Sentinel domain for diagnoses matched on the original code recorded by the site.
_AS_RECORDED = "Source"


def _expand_to_descendants(targets: DataFrame, store: Store, *keys: str) -> DataFrame:
    seeds = targets.withColumn("domain_id", F.lit(CONDITION.name))
    return concept_sets.concept_sets(seeds, store.hierarchy(), *keys).drop("is_seed")


def _compare_matches(
    matches: DataFrame, key: str, predicate: str, aliases: tuple[str, str, str]
) -> DataFrame:
    """Count people per `key` for whom `predicate` is true only, false only, or both."""
    match_flags = matches.groupBy("person_id", key).agg(
        F.expr(f"bool_or({predicate}) AS one"),
        F.expr(f"bool_or(NOT ({predicate})) AS other"),
    )
    conditions = ("NOT other", "NOT one", "one AND other")
    counts = (
        F.expr(f"count_if({cond}) AS {alias}")
        for cond, alias in zip(conditions, aliases, strict=True)
    )
    return match_flags.groupBy(key).agg(*counts)


def phenome_counts(store: Store) -> DataFrame:
    """Compute masked case and control counts by ancestry, with each mapped ICD code as a phenotype.

    Matches for any one code are sparse, so only matched people are counted. Controls are derived
    by subtracting them from the ancestry total.
    """
    mappings = concept_sets.get_code_mappings(store["icd2omop"])

    def build_code_sets() -> tuple[DataFrame, Sized]:
        targets_by_code = mappings.groupBy("icd_code").agg(
            F.collect_set("concept_id").alias("targets")
        )
        codes = dense_ids(targets_by_code, "code_no").rows
        seeds = codes.withColumn("concept_id", F.explode("targets"))
        return codes.drop("targets"), memberships(
            _expand_to_descendants(seeds, store, "code_no"), "code_no"
        )

    (codes, code_sets), people, events = run_concurrently(
        mappings.sparkSession,
        build_code_sets,
        lambda: materialize_with_size(
            store.people().select("person_id", "ancestry", "dob")
        ),
        lambda: store.events(CONDITION),
    )
    unpivot_sql = stack(
        [("true", "matched"), ("false", "without_onset_age")], "is_match", "code_nos"
    )
    match_counts = (
        match_concept_sets(events, code_sets, people.hinted)
        .groupBy("person_id", "ancestry")
        .agg(
            distinct_sets().alias("matched"),
            distinct_sets("dob IS NULL OR event_date < dob").alias("without_onset_age"),
        )
        .selectExpr("ancestry", unpivot_sql)
        .withColumn("code_no", F.explode("code_nos"))
        .groupBy("code_no", "ancestry")
        .agg(
            F.expr("sum(if(is_match, 1, -1)) AS n_cases"),
            F.count_if("is_match").alias("n_matched"),
        )
    )
    ancestry_totals = people.rows.groupBy("ancestry").agg(
        F.count("*").alias("n_people")
    )
    counts = (
        cross_join_groups(codes, ancestry_totals)
        .join(match_counts, ["code_no", "ancestry"], "left")
        .fillna(0)
    )
    return mask_small_counts(
        counts.selectExpr(
            "icd_code", "ancestry", "n_cases", "n_people - n_matched AS n_controls"
        )
    )


def source_concordance(store: SourceStore, definitions: DataFrame) -> DataFrame:
    """Count eligible people who match case ICD codes by mapped concept, recorded code or both."""
    case_codes = concept_sets.explode_icd_codes(definitions, "phenotype_id").where(
        "role = 'case'"
    )
    codes = case_codes.select("phenotype_id", "icd_code").distinct()
    mapped_sets = _expand_to_descendants(
        concept_sets.resolve_codes(codes, store["icd2omop"]), store, "phenotype_id"
    )
    source_sets = codes.join(
        filter_icd_concepts(store.source["concept"]), "icd_code"
    ).selectExpr(
        "phenotype_id", f"'{_AS_RECORDED}' AS domain_id", "icd_concept_id AS concept_id"
    )
    source_events = filter_dated_events(
        raw_events(store.source, CONDITION)
    ).withColumns(
        {"domain_id": F.lit(_AS_RECORDED), "concept_id": F.col("source_concept_id")}
    )
    matches = match_concept_sets(
        store.events(CONDITION).union(source_events.select(*EVENT_COLUMNS)),
        materialize_with_size(mapped_sets.unionByName(source_sets)),
        store.people().select("person_id"),
    )
    aliases = ("n_mapped_only", "n_recorded_only", "n_both")
    counts = _compare_matches(
        matches, "phenotype_id", f"domain_id = '{CONDITION.name}'", aliases
    )
    report = (
        codes.select("phenotype_id")
        .distinct()
        .join(counts, "phenotype_id", "left")
        .fillna(0)
    )
    return report.select("phenotype_id", "n_both", "n_mapped_only", "n_recorded_only")


def find_code_collisions(store: Store) -> DataFrame:
    """Find codes that map differently in ICD-9-CM and ICD-10-CM, and count people per mapping."""

    def collect_targets(vocabulary: str) -> Column:
        target_sql = f"if(icd_vocabulary = '{vocabulary}', omop_concept_id, NULL)"
        return F.sort_array(F.collect_set(F.expr(target_sql)))

    collisions = checkpoint(
        store["icd2omop"]
        .where("icd_code IS NOT NULL")
        .groupBy("icd_code")
        .agg(
            collect_targets(ICD9).alias("icd9_concepts"),
            collect_targets(ICD10).alias("icd10_concepts"),
        )
        .where("size(icd9_concepts) > 0 AND size(icd10_concepts) > 0")
        .where("icd9_concepts != icd10_concepts")
    )
    unpivot_sql = stack(
        [("true", "icd9_concepts"), ("false", "icd10_concepts")], "is_icd9", "ids"
    )
    targets = collisions.selectExpr("icd_code", unpivot_sql).withColumn(
        "concept_id", F.explode("ids")
    )
    code_sets = materialize_with_size(
        _expand_to_descendants(targets, store, "icd_code", "is_icd9")
    )
    matches = match_concept_sets(
        store.events(CONDITION), code_sets, store.people().select("person_id")
    )
    counts = _compare_matches(
        matches, "icd_code", "is_icd9", ("n_icd9_only", "n_icd10_only", "n_both")
    )
    return collisions.join(counts, "icd_code", "left").fillna(0)


def group_code_families(crosswalk: DataFrame) -> DataFrame:
    """Group ICD concepts into families: connected components linked by shared mapping targets."""
    code_key = ["icd_concept_id", "icd_code", "icd_vocabulary"]
    mappings = checkpoint(crosswalk.select(*code_key, "omop_concept_id").distinct())
    # Linking each code to its target's lowest ICD concept ID gives the same components as all pairs.
    representatives = mappings.groupBy("omop_concept_id").agg(
        F.min("icd_concept_id").alias("head")
    )
    edges = mappings.join(representatives, "omop_concept_id")
    components = connected_components(
        edges.selectExpr("icd_concept_id AS tail", "head")
    )
    members = checkpoint(
        edges.groupBy(*code_key)
        .agg(F.expr("count_if(head = icd_concept_id) AS n_led"))
        .join(
            components.withColumnRenamed("node", "icd_concept_id"),
            "icd_concept_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "icd_concept_id"))
    )
    families = members.groupBy("component").agg(
        F.min("icd_concept_id").alias("family_id"),
        F.count("*").alias("n_codes"),
        F.sum("n_led").alias("n_targets"),
    )
    return members.join(families, "component").select(
        *code_key, "family_id", "n_codes", "n_targets"
    )
