"""Look up events by concept without a full scan of the store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.concept_sets import concept_seeds, concept_sets
from casemill.operators.events import CONCEPT_KEY, join_concepts
from casemill.operators.store import Store
from casemill.plans.broadcasts import materialize_with_size
from casemill.schemas import LIST_FIELDS, ddl


def find_case_events(
    store: Store, definitions: DataFrame, *group_keys: str
) -> DataFrame:
    """Return the unmodified stored events whose concept is in a case set of `definitions`.

    Definitions are grouped by `group_keys`, and each event is returned once per matching group.
    """
    seeds = concept_seeds(definitions, store["icd2omop"], *group_keys).where(
        "role = 'case'"
    )
    case_concepts = materialize_with_size(
        concept_sets(seeds, store.hierarchy(), *group_keys).drop("is_seed")
    )
    case_events = join_concepts(
        store.pruned(store.records(), case_concepts), case_concepts
    )
    return case_events.select(*group_keys, *CONCEPT_KEY, "person_id", "event_date")


def look_up_events(
    spark: SparkSession,
    store: Store,
    condition_ids: Sequence[int] = (),
    icd_codes: Sequence[str] = (),
    procedure_ids: Sequence[int] = (),
) -> DataFrame:
    """Return stored events for the given concept IDs, mapped ICD codes and their descendants."""
    criteria = {
        "case_cond": condition_ids,
        "case_cond_icd": icd_codes,
        "case_proc": procedure_ids,
    }
    row = [list(criteria.get(name, ())) for name in LIST_FIELDS]
    schema = ddl({name: field.type for name, field in LIST_FIELDS.items()})
    return find_case_events(store, spark.createDataFrame([row], schema))
