"""Match each person's events against the criteria of all phenotypes in one pass.

The concept sets are stored as an inverted index from concept and role to the bitset of phenotypes
that list the concept. A person's evidence is the union of those bitsets over their events.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.bitsets import SLOT_BLOCK_SQL, SLOT_BITMASK_SQL, union_where
from casemill.functions.dates import age_at
from casemill.operators.events import CONCEPT_KEY, join_concepts
from casemill.plans.broadcasts import Sized
from casemill.schemas import CONDITION, PROCEDURE, ROLES

# Maps each role to its column in the concept index.
ROLE_SETS = {role: f"as_{role}" for role in ROLES}

# Default onset age bounds for definitions that set none. An onset before birth never qualifies.
_INFINITY = "double('inf')"
_DEFAULT_MIN_AGE = "0D"
_DEFAULT_MAX_AGE = _INFINITY

# The first case event is within the age bounds if and only if no case event is below the minimum
# age (`case_too_early`) and at least one is at or below the maximum (`case_in_time`). Unlike a
# first date per phenotype, both are bitsets, so evidence from any two batches merges by union.
EVIDENCE = (
    "universe_condition",
    "universe_procedure",
    "universe_excl",
    "case_event",
    "case_too_early",
    "case_in_time",
    "case_excl",
    "ctrl_excl",
)


def with_age_bounds(seeds: DataFrame) -> DataFrame:
    """Turn a definition's ages into the bounds of its case seeds. Nobody meets a NaN bound."""

    def bound_sql(field: str, default: str, nan_fallback: str) -> str:
        return f"coalesce(if(role = 'case', nanvl({field}, {nan_fallback}), NULL), {default})"

    return seeds.selectExpr(
        "slot",
        "role",
        *CONCEPT_KEY,
        f"{bound_sql('case_min_age', _DEFAULT_MIN_AGE, _INFINITY)} AS min_age",
        f"{bound_sql('case_max_age', _DEFAULT_MAX_AGE, '-' + _INFINITY)} AS max_age",
    )


def concept_index(members: DataFrame, *group_cols: str) -> DataFrame:
    """Build an inverted index by concept and block, with a phenotype bitset per role (`ROLE_SETS`).

    `as_case_seed` holds the phenotypes whose case criterion has the concept as a seed. `members`
    has one row per slot, role and concept. `group_cols` are additional grouping columns.
    """
    predicates = {name: f"role = '{role}'" for role, name in ROLE_SETS.items()}
    predicates["as_case_seed"] = "role = 'case' AND is_seed"
    return members.groupBy(
        *CONCEPT_KEY, F.expr(f"{SLOT_BLOCK_SQL} AS block"), *group_cols
    ).agg(
        *(
            F.expr(f"{union_where(SLOT_BITMASK_SQL, sql)} AS {name}")
            for name, sql in predicates.items()
        )
    )


@dataclass(frozen=True)
class EvidenceSpec:
    """Options for aggregating matched events. The defaults apply the definitions unchanged.

    Only rows that satisfy the SQL predicate `where` are included. For the case role they must
    also satisfy `case_where`. Several specs can be aggregated in one pass to compare data
    releases or variants of the definitions.
    """

    where: str = "true"
    case_where: str = "true"
    age_bounds: bool = True

    def evidence(self, over: str | None = None) -> Column:
        """Aggregate into a struct of the `EVIDENCE` phenotype bitsets, optionally `over` a window."""
        over_clause = f" OVER ({over})" if over else ""
        row_filter = f"({self.where})"
        case_filter = f"{row_filter} AND ({self.case_where})"
        min_age = "min_age" if self.age_bounds else _DEFAULT_MIN_AGE
        max_age = "max_age" if self.age_bounds else _DEFAULT_MAX_AGE
        agg_args = {
            "universe_condition": (
                "as_universe",
                f"{row_filter} AND domain_id = '{CONDITION.name}'",
            ),
            "universe_procedure": (
                "as_universe",
                f"{row_filter} AND domain_id = '{PROCEDURE.name}'",
            ),
            "universe_excl": ("as_universe_excl", row_filter),
            "case_event": ("as_case", case_filter),
            "case_too_early": ("as_case", f"{case_filter} AND age < {min_age}"),
            "case_in_time": ("as_case", f"{case_filter} AND age <= {max_age}"),
            "case_excl": ("as_case_excl", row_filter),
            "ctrl_excl": ("as_ctrl_excl", row_filter),
        }
        fields = ", ".join(
            f"{union_where(*agg_args[name])}{over_clause} AS {name}"
            for name in EVIDENCE
        )
        return F.expr(f"struct({fields})")


def match_events(events: DataFrame, people: DataFrame, index: Sized) -> DataFrame:
    """Join the events of `people` to the concept index, adding the person's `age` at each event."""
    events_with_dob = events.join(people.select("person_id", "dob"), "person_id")
    return join_concepts(events_with_dob.withColumn("age", age_at("event_date")), index)


def aggregate_evidence(matches: DataFrame, **specs: EvidenceSpec) -> DataFrame:
    """Aggregate matches into one row per person and block, with one evidence column per spec."""
    return matches.groupBy("person_id", "block").agg(
        *(spec.evidence().alias(name) for name, spec in specs.items())
    )


def merge_evidence_over_window(evidence_col: str, over: str) -> Column:
    """Merge the evidence structs in `evidence_col` with a bitwise OR across the window `over`."""
    fields = (
        f"bit_or({evidence_col}.{name}) OVER ({over}) AS {name}" for name in EVIDENCE
    )
    return F.expr(f"struct({', '.join(fields)})")


def empty_evidence() -> Column:
    """Return the all-zero evidence struct for a person with no events."""
    return F.expr(f"struct({', '.join(f'0L AS {name}' for name in EVIDENCE)})")


def combine_evidence(left: str, right: str) -> Column:
    """Merge the evidence columns of two event batches with a bitwise OR."""
    fields = (f"{left}.{name} | {right}.{name} AS {name}" for name in EVIDENCE)
    return F.expr(f"struct({', '.join(fields)})")
