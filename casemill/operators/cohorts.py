"""Rules that classify people as cases or controls from their evidence.

Cohort membership is stored per person, as a bitset of the phenotypes for which they qualify.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.bitsets import contains

CASE = 1
CONTROL = 0

LABELLED = "cases | controls"


def cohort_set_exprs(
    evidence_col: str = "evidence", ignored: Collection[str] = ()
) -> dict[str, str]:
    """Return SQL expressions for the intermediate and final cohorts of a person/block row.

    The row must have `evidence_col`, which is null if no events matched, and the bitsets
    `eligible` (all phenotypes), `needs_condition` and `needs_procedure` (those whose universe has
    seeds in that domain). Requirements or evidence fields in `ignored` are treated as empty.
    """

    def requirement_sql(requirement: str) -> str:
        return "0L" if requirement in ignored else requirement

    def evidence_sql(name: str) -> str:
        return "0L" if name in ignored else f"coalesce({evidence_col}.{name}, 0L)"

    # A universe that lists both conditions and procedures requires a match in each domain.
    lacks_condition = f"({requirement_sql('needs_condition')} & ~{evidence_sql('universe_condition')})"
    lacks_procedure = f"({requirement_sql('needs_procedure')} & ~{evidence_sql('universe_procedure')})"
    with_condition = f"eligible & ~{lacks_condition}"
    with_procedure = f"{with_condition} & ~{lacks_procedure}"
    universe = f"{with_procedure} & ~{evidence_sql('universe_excl')}"

    # Anyone with a case event is excluded from the controls, even if they do not qualify as a case.
    case_candidates = f"{universe} & {evidence_sql('case_event')}"
    control_candidates = f"{universe} & ~{evidence_sql('case_event')}"
    age_ok = f"{case_candidates} & {evidence_sql('case_in_time')} & ~{evidence_sql('case_too_early')}"
    return {
        "with_condition": with_condition,
        "with_procedure": with_procedure,
        "universe": universe,
        "case_candidates": case_candidates,
        "age_ok": age_ok,
        "cases": f"{age_ok} & ~{evidence_sql('case_excl')}",
        "control_candidates": control_candidates,
        "controls": f"{control_candidates} & ~{evidence_sql('ctrl_excl')}",
    }


def with_cohorts(df: DataFrame) -> DataFrame:
    """Add a column for each cohort in `cohort_set_exprs`."""
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in cohort_set_exprs().items())
    )


def aggregate_per_person(cohorts: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per person, with `cases` and `controls` as arrays of one bitset per block."""
    blocks = F.sort_array(F.collect_list(F.struct("block", "cases", "controls")))
    return cohorts.groupBy("person_id", *attributes).agg(
        blocks["cases"].alias("cases"), blocks["controls"].alias("controls")
    )


def status(cases: str = "cases", controls: str = "controls") -> Column:
    """Return the status of an exploded row: 1 for a case, 0 for a control, otherwise null."""
    return F.when(contains(cases), CASE).when(contains(controls), CONTROL)


def missing_reason() -> Column:
    """Return the first rule that excluded the person, for an exploded row with a null status."""
    return (
        F.when(~contains("with_condition"), "no_universe_condition")
        .when(~contains("with_procedure"), "no_universe_procedure")
        .when(~contains("universe"), "universe_excluded")
        .when(contains("control_candidates"), "control_excluded")
        .when(F.col("dob").isNull(), "age_unknown")
        .when(~contains("age_ok"), "age_outside")
        .otherwise("case_excluded")
    )
