"""The analysis store: the six input tables used for labelling."""

from collections.abc import Callable
from dataclasses import replace
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from casemill.operators import extracts
from casemill.operators.concept_sets import concept_seeds, concept_sets
from casemill.operators.events import (
    CONCEPT_KEY,
    normalize_event_columns,
    filter_dated_events,
    join_concepts,
    raw_events,
    union_domains,
)
from casemill.operators.people import base_universe, with_ancestry
from casemill.plans.broadcasts import Sized, materialize_with_size
from casemill.plans.pruning import build_range_predicate
from casemill.schemas import DOMAINS, Domain
from casemill.sources.ancestry import ancestry_labels
from casemill.sources.omop import Source

# Lookup and sort keys for each table.
STORE_KEYS = {
    "condition_occurrence": ["condition_concept_id", "person_id"],
    "procedure_occurrence": ["procedure_concept_id", "person_id"],
    "condition_descendants": ["ancestor_concept_id", "descendant_concept_id"],
    "procedure_descendants": ["ancestor_concept_id", "descendant_concept_id"],
    "icd2omop": ["icd_code", "icd_vocabulary"],
    "demographics": ["person_id"],
}

EVENT_COLUMNS = ["domain_id", "person_id", "concept_id", "event_date"]
_PAIR_COLUMNS = ["ancestor_concept_id", "descendant_concept_id"]


class Store:
    """Access the `STORE_KEYS` tables by name, loading them lazily with `loader`."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = cache(loader)

    def __getitem__(self, table: str) -> DataFrame:
        return self._load(table)

    def records(self, *domains: Domain) -> DataFrame:
        """Return the `EVENT_COLUMNS` of all stored events in `domains` (both by default)."""
        all_events = union_domains(
            lambda domain: normalize_event_columns(self[domain.events], domain),
            *domains,
        )
        return all_events.select(*EVENT_COLUMNS)

    def events(self, *domains: Domain) -> DataFrame:
        """Return the `records` with a non-null person and date, keeping duplicates."""
        return filter_dated_events(self.records(*domains))

    def pruned(self, events: DataFrame, target_concepts: Sized) -> DataFrame:
        """Apply a range filter that drops most of this store's `events` outside `target_concepts`.

        Files are sorted by concept, so predicate pushdown skips the row groups and pages of other
        concepts. No filter is applied if there are too many concepts to broadcast, since there
        would be nothing left to skip.
        """
        if not target_concepts.is_small:
            return events
        concepts = target_concepts.rows.select(*CONCEPT_KEY).toArrow()
        domains, ids = (concepts[name].to_numpy() for name in CONCEPT_KEY)
        predicates = (
            f"domain_id = '{d.name}' AND {build_range_predicate('concept_id', ids[domains == d.name])}"
            for d in DOMAINS
        )
        return events.where(" OR ".join(predicates))

    def hierarchy(self) -> DataFrame:
        """The listed pairs: `domain_id`, `ancestor_concept_id`, `descendant_concept_id`."""
        return union_domains(
            lambda domain: self[domain.descendants].select(*_PAIR_COLUMNS)
        )

    def concept_sets(self, definitions: DataFrame) -> DataFrame:
        """Return the matching concepts per `phenotype_id` and `role`, with seeds flagged."""
        seeds = concept_seeds(definitions, self["icd2omop"], "phenotype_id")
        return concept_sets(seeds, self.hierarchy(), "phenotype_id", "role")

    def people(self) -> DataFrame:
        """Return the people who meet the eligibility criteria shared by all phenotypes."""
        return base_universe(self["demographics"])


class SourceStore(Store):
    """A store of views over the raw tables, providing a build's output without writing it.

    `ancestry` contains `person_id` and `ancestry_pred`; by default it is read from the source's
    `ancestry_preds` table.
    """

    def __init__(self, source: Source, ancestry: DataFrame | None = None):
        super().__init__(self._extract)
        self.source = source
        self._ancestry = ancestry

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "SourceStore":
        """Create a store from a directory of raw tables."""
        return cls(Source.from_folder(spark, data_dir))

    def standard_ids(self) -> DataFrame:
        """Return the `domain_id` and `concept_id` of each standard concept."""
        return extracts.standard_concepts(self.source["concept"]).select(*CONCEPT_KEY)

    @cached_property
    def standard(self) -> Sized:
        """The `standard_ids`, materialized with size statistics for joining to events."""
        return materialize_with_size(self.standard_ids())

    def ancestry(self) -> DataFrame:
        """Return the ancestry labels, loading them from the source if none were provided."""
        if self._ancestry is None:
            self._ancestry = ancestry_labels(self.source["ancestry_preds"])
        return self._ancestry

    def flagged_events(self) -> DataFrame:
        """Return all raw events, flagging whether the concept `is_standard` in the event's domain."""
        flags = replace(
            self.standard, rows=self.standard.rows.selectExpr("*", "true is_standard")
        )
        return join_concepts(raw_events(self.source), flags, "left").fillna(
            False, "is_standard"
        )

    def usable_events(self, *domains: Domain) -> DataFrame:
        """Return the same rows as `events`, with all their raw columns."""
        return join_concepts(
            filter_dated_events(raw_events(self.source, *domains)),
            self.standard,
            "left_semi",
        )

    def events(self, *domains: Domain) -> DataFrame:
        return self.usable_events(*domains).select(*EVENT_COLUMNS)

    def pruned(self, events: DataFrame, target_concepts: Sized) -> DataFrame:
        """Return `events` unchanged: raw tables are in ingestion order, so no data can be skipped."""
        return events

    def hierarchy(self) -> DataFrame:
        return extracts.filter_standard_pairs(
            self.source["concept_ancestor"], self.standard_ids()
        )

    def _extract(self, table: str) -> DataFrame:
        source = self.source
        for domain in DOMAINS:
            if table == domain.events:
                return extracts.extract_events(source[table], self.standard, domain)
            if table == domain.descendants:
                return extracts.extract_descendants(
                    self.hierarchy(), source["concept"], domain
                )
        if table == "icd2omop":
            return extracts.extract_crosswalk(
                source["concept"], source["concept_relationship"]
            )
        if table == "demographics":
            people = extracts.extract_demographics(source["cb_search_person"])
            return with_ancestry(people, self.ancestry())
        raise KeyError(table)
