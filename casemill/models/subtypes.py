"""Cluster each phenotype's cases into subtypes, as candidates for narrower definitions.

A case's features are their onset age and all their concepts outside the definition. One pass over
these sparse rows runs an iteration of every phenotype's mixture model. Tasks emit only per-concept
partial sums, regardless of the number of cases.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.bitsets import explode_bitset
from casemill.functions.dates import age_at
from casemill.kernels import mixtures
from casemill.kernels.mixtures import MixtureParams, TermLayout
from casemill.models.evaluation import MIN_GROUP_SIZE
from casemill.operators.events import CONCEPT_KEY
from casemill.operators.study import BLOCK_KEY, Study
from casemill.plans.broadcasts import Sized, broadcast_if_small, materialize_with_size
from casemill.plans.checkpoints import checkpoint
from casemill.plans.numbering import dense_ids
from casemill.plans.parallel import (
    repartition_at_least,
    bind_kernel,
    estimate_task_count,
)
from casemill.plans.skew import replicated_join

# Phenotypes are fitted in batches of about this many terms to limit the data sent out per pass.
_TERMS_PER_FIT = 500_000

_CLASS_KEY = ["slot", "class_no"]


def _build_case_features(study: Study, min_cases: int) -> tuple[DataFrame, Sized]:
    """Return each case's `onset_age`, `n_concepts` and `history`, and the term-to-concept mapping.

    `history` is an array of dense concept ids, collected once per person and block rather than
    per phenotype.
    """
    first_events = study.first_events()
    salt_col = F.col("person_id")
    labels = study.kept_labels("dob", events=first_events).where("cases != 0")
    case_events = repartition_at_least(
        first_events, estimate_task_count(study.events), "person_id"
    ).join(labels, "person_id")
    case_index = materialize_with_size(study.case_index())
    flagged_events = replicated_join(
        case_events, case_index, [*CONCEPT_KEY, "block"], salt_col, "left"
    )

    concept_numbers = dense_ids(
        first_events.select(*CONCEPT_KEY).distinct(), "concept_no"
    )
    term_window = Window.partitionBy("slot").orderBy(*CONCEPT_KEY)
    terms = materialize_with_size(
        explode_bitset(flagged_events, "cases & ~coalesce(as_case, 0L)")
        .groupBy("slot", *CONCEPT_KEY)
        .count()
        .where(F.col("count") >= min_cases)
        .join(concept_numbers.hinted, CONCEPT_KEY)
        .withColumn("term", F.row_number().over(term_window) - 1)
    )
    histories = (
        replicated_join(case_events, concept_numbers, CONCEPT_KEY, salt_col)
        .groupBy(*BLOCK_KEY)
        .agg(F.expr("collect_list(int(concept_no)) AS history"))
    )
    n_concepts_sql = "size(history) - n_defining AS n_concepts"
    cases = (
        explode_bitset(flagged_events, "cases & as_case")
        .groupBy(*BLOCK_KEY, "slot")
        .agg(
            F.min(age_at("event_date")).alias("onset_age"),
            F.count("*").alias("n_defining"),
        )
        .join(histories.hint("merge"), BLOCK_KEY)
        .selectExpr("slot", "person_id", "onset_age", n_concepts_sql, "history")
    )
    return checkpoint(cases), terms


def _split_into_batches(slot_counts: pa.Table) -> Iterator[pa.Table]:
    batch_ids = np.cumsum(slot_counts["n_terms"].to_numpy()) // _TERMS_PER_FIT
    return (
        slot_counts.filter(batch_ids == batch_id) for batch_id in np.unique(batch_ids)
    )


def _cluster_cases(
    cases: DataFrame, concepts: DataFrame, slot_counts: pa.Table, max_subtypes: int
) -> tuple[DataFrame, DataFrame]:
    """Fit a batch of phenotypes and return class assignments and marker terms with a `weight`."""
    slots, n_cases, n_terms = (
        slot_counts[name].to_numpy() for name in ("slot", "n_cases", "n_terms")
    )
    batch_filter = f"slot BETWEEN {slots[0]} AND {slots[-1]}"
    cases = cases.where(batch_filter)
    layout = TermLayout(slots, n_terms)
    concept_numbers = (
        concepts.where(batch_filter).select("slot", "term", "concept_no").toArrow()
    )
    concept_numbers = concept_numbers.sort_by(
        [("slot", "ascending"), ("term", "ascending")]
    )["concept_no"]
    pack_kernel = bind_kernel(
        mixtures.pack, terms=layout, concepts=concept_numbers.to_numpy()
    )
    n_classes = np.clip(n_cases // MIN_GROUP_SIZE, 1, max_subtypes)
    class_cols = [f"c{i}" for i in range(n_classes.max())]
    # Range partitioning gives each task few phenotypes, and so few partial sums to shuffle, while
    # still splitting a large phenotype across tasks.
    partitioned_cases = cases.repartitionByRange(
        "slot", "person_id"
    ).sortWithinPartitions("slot")
    packed_cases = checkpoint(
        partitioned_cases.mapInArrow(pack_kernel, "slot int, cases binary")
    )

    def compute_sufficient_stats(model: MixtureParams) -> np.ndarray:
        schema = ", ".join(["place bigint", *(f"{name} double" for name in class_cols)])
        partial_sums = packed_cases.mapInArrow(
            bind_kernel(mixtures.tally, model=model), schema
        )
        indices, *totals = (
            partial_sums.groupBy("place").sum(*class_cols).toArrow().columns
        )
        sums = np.zeros((layout.n_places, len(class_cols)))
        sums[indices] = np.column_stack(totals)
        return sums

    model = mixtures.fit(compute_sufficient_stats, layout, n_classes, MIN_GROUP_SIZE)
    marker_indices, classes = np.nonzero(model.is_marker)
    slot_indices = layout.owners[marker_indices]
    markers = {
        "slot": slots[slot_indices],
        "term": marker_indices - layout.starts[slot_indices],
        "class_no": classes,
        "weight": model.weights[marker_indices, classes],
    }
    schema = (
        f"{cases.drop('history').schema.toDDL()}, class_no bigint, confidence double"
    )
    assignments = packed_cases.mapInArrow(
        bind_kernel(mixtures.assign, model=model), schema
    )
    return assignments, cases.sparkSession.createDataFrame(pa.table(markers))


def _summarize_subtypes(assignments: DataFrame, markers: DataFrame) -> DataFrame:
    """Return each class's rank (largest first), size, mean onset age and markers (best first)."""
    size_window = Window.partitionBy("slot").orderBy(F.desc("subtype_size"), "class_no")
    markers_sql = "sort_array(collect_list(struct(-count * expm1(weight), concept_id))).concept_id"
    return (
        assignments.groupBy(*_CLASS_KEY)
        .agg(
            F.count("*").alias("subtype_size"),
            F.avg("onset_age").alias("subtype_onset_age"),
        )
        .withColumn("subtype_no", F.row_number().over(size_window))
        .join(
            markers.groupBy(*_CLASS_KEY).agg(F.expr(f"{markers_sql} AS concepts")),
            _CLASS_KEY,
            "left",
        )
        .selectExpr(
            "* EXCEPT (concepts)", "coalesce(concepts, array()) AS subtype_concepts"
        )
    )


def assign_case_subtypes(
    study: Study, max_subtypes: int = 8, min_cases: int = 5
) -> DataFrame:
    """Assign each case a `subtype_no`, with its `confidence` and the subtype's marker concepts.

    The number of subtypes per phenotype is inferred from the data, up to `max_subtypes`, with at
    least 20 cases each. A concept can be a marker if at least `min_cases` cases have it. Rarer
    concepts cannot distinguish subtypes and only count towards a case's record volume.
    """
    cases, terms = _build_case_features(study, min_cases)
    case_counts = cases.groupBy("slot").agg(F.count("*").alias("n_cases"))
    term_counts = terms.rows.groupBy("slot").agg(F.count("*").alias("n_terms"))
    slot_counts = (
        case_counts.join(term_counts, "slot", "left")
        .fillna(0)
        .toArrow()
        .sort_by("slot")
    )
    empty_result = (
        cases.selectExpr(
            "* EXCEPT (history)", "0L AS class_no", "1D AS confidence"
        ).limit(0),
        terms.rows.selectExpr("slot", "term", "0L AS class_no", "0D AS weight").limit(
            0
        ),
    )
    batch_results = [
        _cluster_cases(cases, terms.rows, batch, max_subtypes)
        for batch in _split_into_batches(slot_counts)
    ]
    assignments, markers = (
        reduce(DataFrame.union, dfs)
        for dfs in zip(empty_result, *batch_results, strict=True)
    )
    assignments = checkpoint(assignments.drop("n_concepts"))
    summaries = broadcast_if_small(
        _summarize_subtypes(assignments, markers.join(terms.rows, ["slot", "term"]))
    )
    case_cols = ["slot", "person_id", "onset_age", "subtype_no", "confidence"]
    subtype_cols = ["subtype_size", "subtype_onset_age", "subtype_concepts"]
    return study.panel.named(
        assignments.join(summaries, _CLASS_KEY).select(*case_cols, *subtype_cols)
    )
