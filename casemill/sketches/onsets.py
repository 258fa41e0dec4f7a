"""Approximate quantiles of age at first diagnosis for each condition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.dates import age_at
from casemill.operators.concept_sets import rollup_sets
from casemill.operators.extracts import in_domain
from casemill.operators.occurrences import match_concept_sets
from casemill.operators.store import SourceStore
from casemill.plans.broadcasts import materialize_with_size
from casemill.plans.parallel import run_concurrently
from casemill.schemas import CONDITION

_QUANTILES = {"p05_age": 0.05, "p50_age": 0.5, "p95_age": 0.95}

# The relative rank error of each quantile is at most 1 / _ACCURACY.
_ACCURACY = 1000


def onset_quantiles(store: SourceStore) -> DataFrame:
    """Estimate onset age quantiles of eligible people per condition, including its descendants.

    People with no birth date, or with an onset before birth, are excluded.
    """
    conditions = store.standard_ids().where(in_domain(CONDITION))
    concept_sets, events, people = run_concurrently(
        conditions.sparkSession,
        lambda: materialize_with_size(rollup_sets(conditions, store.hierarchy())),
        lambda: store.events(CONDITION),
        store.people,
    )
    quantiles = F.percentile_approx("onset_age", list(_QUANTILES.values()), _ACCURACY)
    return (
        match_concept_sets(events, concept_sets, people.select("person_id", "dob"))
        .groupBy("person_id", "ancestor_id")
        .agg(F.min(age_at("event_date")).alias("onset_age"))
        .where("onset_age >= 0")
        .groupBy(F.col("ancestor_id").alias("concept_id"))
        .agg(
            F.count("*").alias("n_people"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
