"""Apply participant enrolments, updates and withdrawals to the demographics table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.jobs.store import StoreFolder
from casemill.operators.extracts import extract_demographics
from casemill.operators.people import with_ancestry
from casemill.plans.parallel import run_concurrently
from casemill.sources.tables import Table

UPSERT = "upsert"
WITHDRAW = "withdraw"

_IS_KNOWN_TYPE = f"change_type IN ('{UPSERT}', '{WITHDRAW}')"
_RECENCY_COLUMNS = ["changed_at", "update_id"]


def deciding_changes(updates: DataFrame) -> DataFrame:
    """Return each person's latest upsert or withdrawal. `updates` may be a streaming DataFrame."""
    payload_columns = [
        name for name in updates.columns if name not in ("person_id", *_RECENCY_COLUMNS)
    ]
    latest = F.max(F.struct(*_RECENCY_COLUMNS, *payload_columns)).alias("latest")
    by_person = updates.where(_IS_KNOWN_TYPE).groupBy("person_id")
    return by_person.agg(latest).select("person_id", "latest.*")


def build_demographics_upserts(
    changes: DataFrame, ancestry: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build demographics rows from the upserts in `changes`, the latest change per person."""
    upserts = changes.where(F.col("change_type") == UPSERT)
    return with_ancestry(extract_demographics(upserts, *extra_columns), ancestry)


def _quarantine_unknown_changes(table: Table, updates: DataFrame) -> None:
    unknown_changes = updates.where(f"NOT {_IS_KNOWN_TYPE}")
    if table.exists():
        unknown_changes = unknown_changes.unionByName(table.read())
    table.replace(unknown_changes.distinct())


def _log_changes(change_log: Table, changes: DataFrame, people: DataFrame) -> None:
    """Record each person's latest change time and whether they were in the initial build."""
    enrolled = people.selectExpr("person_id", "true AS was_enrolled")
    entries = (
        changes.select("person_id", *_RECENCY_COLUMNS)
        .join(enrolled, "person_id", "left")
        .fillna(False)
    )
    entries = entries.withColumn("is_new", F.lit(True))
    if change_log.exists():
        entries = entries.unionByName(
            change_log.read().withColumn("is_new", F.lit(False))
        )
    change_log.replace(
        entries.groupBy("person_id")
        .agg(
            F.max(F.struct(*_RECENCY_COLUMNS)).alias("latest"),
            F.min_by("was_enrolled", "is_new").alias("was_enrolled"),
        )
        .select("person_id", "latest.*", "was_enrolled")
    )


def merge_people(store: StoreFolder, updates: DataFrame, ancestry: DataFrame) -> None:
    """Merge `updates` into the stored demographics, recording a `merge_action` for each person.

    The `changes_applied` table tracks each person's latest change, so stale changes that arrive
    late are ignored. Changes of an unknown type are quarantined in `changes_set_aside`.
    """
    people = store.table("demographics").read()
    if "merge_action" not in people.columns:
        people = people.withColumn("merge_action", F.lit("kept"))
    change_log = store.table("changes_applied")
    changes = deciding_changes(updates)
    run_concurrently(
        store.spark,
        lambda: _log_changes(change_log, changes, people),
        lambda: _quarantine_unknown_changes(store.table("changes_set_aside"), updates),
    )

    current_changes = changes.join(change_log.read(), ["person_id", *_RECENCY_COLUMNS])
    action_sql = "if(was_enrolled, 'updated', 'inserted') AS merge_action"
    unchanged = people.join(current_changes, "person_id", "left_anti")
    store.write(
        "demographics",
        unchanged.unionByName(
            build_demographics_upserts(current_changes, ancestry, action_sql)
        ),
    )
