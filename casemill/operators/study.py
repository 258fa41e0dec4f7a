"""Entry point for labelling and reporting, combining a store with phenotype definitions."""

import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.bitsets import (
    SLOT_BLOCK_SQL,
    SLOT_BITMASK_SQL,
    union_where,
    explode_bitset,
)
from casemill.operators import concept_sets, evidence
from casemill.operators.cohorts import status, with_cohorts
from casemill.operators.events import CONCEPT_KEY, first_events, join_concepts
from casemill.operators.panel import Panel
from casemill.operators.people import base_universe
from casemill.operators.store import SourceStore, Store
from casemill.plans.broadcasts import FIELD_BYTES, Sized, materialize_with_size
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import spread, run_concurrently
from casemill.schemas import AGE_FIELDS, CONDITION, PROCEDURE
from casemill.sources.omop import Source

BLOCK_KEY = ["person_id", "block"]
LABEL_SETS = ["eligible", "cases", "controls"]

# Above this many blocks, each task's partially aggregated evidence is larger than its input events.
_SMALL_PANEL_BLOCKS = 2


class Study:
    """Label the people in `store` for all `definitions` in a single pass.

    `definitions` contains the 19 typed fields, plus `definition_no` for ordered outputs. Events
    are scanned once regardless of the number of definitions. The eligible people and the data
    derived from the definitions are computed lazily and cached. If `mark_seeds` is set, the index
    also includes an `is_seed` flag.
    """

    def __init__(self, store: Store, definitions: DataFrame, mark_seeds: bool = False):
        self.spark = definitions.sparkSession
        self.store = store
        self._definitions = definitions
        self._index_keys = ["min_age", "max_age", *(["is_seed"] if mark_seeds else [])]

    @classmethod
    def from_source(cls, source: Source, **options) -> "Study":
        """Create a study from the source's `phenotype_library` and raw tables, writing no store."""
        source.open(
            "phenotype_library", "concept", "concept_ancestor", "concept_relationship"
        )
        return cls(SourceStore(source), source["phenotype_library"], **options)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, **options) -> "Study":
        """Create a study from a directory of tables. See `from_source`."""
        return cls.from_source(Source.from_folder(spark, data_dir), **options)

    def prepare(self) -> "Study":
        """Eagerly compute the index and the eligible people in parallel."""
        run_concurrently(
            self.spark, lambda: self._index, lambda: self._people, lambda: self.events
        )
        return self

    def restricted_to(self, demographics: DataFrame, events: DataFrame) -> "Study":
        """Return a copy with different people and events, sharing the panel and index."""
        new_study = copy.copy(self.prepare())
        new_study._people = materialize_with_size(base_universe(demographics))
        new_study.events = new_study._pruned_events = events
        return new_study

    def with_definitions(self, definitions: DataFrame) -> "Study":
        """Return a new study with different `definitions`, sharing the eligible people."""
        new_study = Study(self.store, definitions)
        new_study._people = self._people
        return new_study

    @cached_property
    def panel(self) -> Panel:
        """The definitions with their assigned slots."""
        return Panel(self._definitions)

    @cached_property
    def _people(self) -> Sized:
        return materialize_with_size(self.store.people())

    @property
    def people(self) -> DataFrame:
        """The eligible people."""
        return self._people.rows

    @property
    def people_lookup(self) -> DataFrame:
        """The eligible people, with a broadcast hint if the table is small enough."""
        return self._people.hinted

    @cached_property
    def events(self) -> DataFrame:
        """The dated events for all people, regardless of eligibility."""
        return self.store.events()

    @cached_property
    def seeds(self) -> DataFrame:
        """The explicitly listed and ICD-derived concepts per `slot`, `role` and `domain_id`."""
        crosswalk = self.store["icd2omop"]
        return concept_sets.concept_seeds(
            self.panel.definitions, crosswalk, "slot", *AGE_FIELDS
        )

    def concept_sets(self, *roles: str) -> DataFrame:
        """Return the seeds and their descendants for the given roles (all roles by default)."""
        seeds = self.seeds.where(F.col("role").isin(*roles)) if roles else self.seeds
        return concept_sets.concept_sets(seeds, self.store.hierarchy(), "slot", "role")

    @cached_property
    def _index(self) -> Sized:
        seeds = evidence.with_age_bounds(self.seeds)
        expanded_concepts = concept_sets.with_descendants(seeds, self.store.hierarchy())
        return materialize_with_size(
            evidence.concept_index(expanded_concepts, *self._index_keys)
        )

    @property
    def index(self) -> DataFrame:
        """The `concept_index`, with a broadcast hint if it is small enough."""
        return self._index.hinted

    def case_index(self) -> DataFrame:
        """Return the `as_case` bitset per concept and block: phenotypes whose cases it defines."""
        case_rows = self.index.where("as_case != 0").groupBy(*CONCEPT_KEY, "block")
        return case_rows.agg(F.bit_or("as_case").alias("as_case"))

    def case_concepts(self) -> DataFrame:
        """Return one row per `slot` and case-defining concept."""
        return explode_bitset(self._index.rows, "as_case").select("slot", *CONCEPT_KEY)

    def first_events(self, **aggregates: str) -> DataFrame:
        """Return the earliest event per eligible person and concept, checkpointed for reuse.

        These events are sufficient for labelling. `aggregates` adds SQL aggregates over each
        group's events, so a report can compute both its labels and its metrics in one scan.
        """
        earliest_events = first_events(self.prepare().events, **aggregates)
        return checkpoint(
            earliest_events.join(self.people_lookup.select("person_id"), "person_id")
        )

    @cached_property
    def _pruned_events(self) -> DataFrame:
        return self.store.pruned(self.prepare().events, self._index)

    def indexed_events(self, events: DataFrame | None = None) -> DataFrame:
        """Join `events` (all dated events by default) to the concept index."""
        return join_concepts(
            self._pruned_events if events is None else events, self._index
        )

    def events_in_use(self, events: DataFrame | None = None) -> DataFrame:
        """Filter `events` (the store's by default) to those that match any criterion."""
        events = self._pruned_events if events is None else events
        return join_concepts(events, self._index, "left_semi")

    def matches(self, events: DataFrame | None = None) -> DataFrame:
        """Join eligible people's `events` (the store's by default) to the concept index.

        If there are few blocks and the people can be broadcast, no events are shuffled. Otherwise,
        matching events are deduplicated to the earliest per person and concept, which yields the
        same evidence and prevents skew. They are then repartitioned by person before the join fans
        them out across blocks.
        """
        self.prepare()
        events = self._pruned_events if events is None else events
        if not self._people.is_small or self.panel.n_blocks > _SMALL_PANEL_BLOCKS:
            events = first_events(self.events_in_use(events)).repartition("person_id")
        return self.match_reduced(events)

    def match_reduced(self, events: DataFrame) -> DataFrame:
        """Like `matches`, but for `events` that already have few rows per person."""
        return evidence.match_events(events, self.people_lookup, self._index)

    def with_cases(self, matches: DataFrame, parts: str | None = None) -> DataFrame:
        """Add the `cases` bitset for each row's person and block to `matches`.

        Every case has at least one match, so reports on case events need no second scan. The input
        must be reduced to a bounded number of rows per person, such as one per concept or per day.
        If it is already partially aggregated into evidence, `parts` names that column.
        """
        window_sql = f"PARTITION BY {', '.join(BLOCK_KEY)}"
        if parts:
            evidence_expr = evidence.merge_evidence_over_window(parts, window_sql)
        else:
            evidence_expr = evidence.EvidenceSpec().evidence(window_sql)
        df = with_cohorts(
            self.with_requirements(matches.withColumn("evidence", evidence_expr))
        )
        return df.select(*matches.columns, "cases")

    def with_requirements(self, df: DataFrame) -> DataFrame:
        """Add the `eligible`, `needs_condition` and `needs_procedure` bitsets for each block."""
        bitset_exprs = {
            "eligible": union_where("defined", "defined IS NOT NULL"),
            "needs_condition": union_where(
                "as_universe", f"domain_id = '{CONDITION.name}'"
            ),
            "needs_procedure": union_where(
                "as_universe", f"domain_id = '{PROCEDURE.name}'"
            ),
        }
        slot_exprs = (f"{SLOT_BLOCK_SQL} AS block", f"{SLOT_BITMASK_SQL} AS defined")
        requirements = (
            self.panel.definitions.selectExpr(*slot_exprs)
            .unionByName(self._index.rows, allowMissingColumns=True)
            .groupBy("block")
            .agg(*(F.expr(f"{sql} AS {name}") for name, sql in bitset_exprs.items()))
        )
        n_blocks = self.panel.n_blocks
        lookup = Sized(
            requirements, n_blocks, n_blocks * FIELD_BYTES * (len(bitset_exprs) + 2)
        )
        return df.join(lookup.hinted, "block", "left").fillna(0, list(bitset_exprs))

    def grid(self, people: DataFrame | None = None) -> DataFrame:
        """Return one row per eligible person and block, in enough partitions to explode bitsets."""
        person_blocks = self.panel.per_block(self.people if people is None else people)
        return spread(
            person_blocks, *BLOCK_KEY, n_produced=self._people.n_rows * self.panel.size
        )

    def beside_people(
        self, evidence_df: DataFrame, people: DataFrame | None = None
    ) -> DataFrame:
        """Left join `evidence_df` onto the person-block grid, as input for `cohort_set_exprs`."""
        joined = self.grid(people).join(evidence_df.hint("merge"), BLOCK_KEY, "left")
        return self.with_requirements(joined)

    def cohorts(
        self, people: DataFrame | None = None, events: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per eligible person and block, with every bitset in `cohort_set_exprs`.

        Columns of `people` (`self.people` by default) are passed through. Add a report's grouping
        attributes there: joining them after exploding the bitsets would cost 64 times as much.
        """
        evidence_df = evidence.aggregate_evidence(
            self.matches(events), evidence=evidence.EvidenceSpec()
        )
        return with_cohorts(self.beside_people(evidence_df, people))

    def kept_labels(self, *attributes: str, **inputs: DataFrame) -> DataFrame:
        """Checkpoint the `LABEL_SETS` and `attributes` of `cohorts(**inputs)` for reuse."""
        return checkpoint(
            self.cohorts(**inputs).select(*BLOCK_KEY, *attributes, *LABEL_SETS)
        )

    def members(self, cohort: str) -> DataFrame:
        """Return `phenotype_id` and `person_id` for every member of the given cohort."""
        exploded = explode_bitset(self.cohorts(), cohort)
        return self.panel.named(exploded.select("slot", "person_id"))

    def labels(self, cohorts: DataFrame | None = None) -> DataFrame:
        """Return `phenotype_id`, `person_id` and `status` per definition and eligible person."""
        exploded = explode_bitset(
            self.cohorts() if cohorts is None else cohorts, "eligible"
        )
        return self.panel.named(
            exploded.select("slot", "person_id", status().alias("status"))
        )
