"""Upsert phenotype definitions into the library and recompute the affected labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.definitions import sheets
from casemill.operators.study import Study
from casemill.plans.broadcasts import broadcast_if_small
from casemill.plans.checkpoints import checkpoint
from casemill.plans.numbering import number_rows
from casemill.plans.parallel import run_concurrently
from casemill.schemas import DEFINITION_FIELDS, SOURCE_TABLES
from casemill.sources.delimited import write_report
from casemill.sources.tables import Table

_LIBRARY_COLUMNS = list(SOURCE_TABLES["phenotype_library"])


def merge_into_library(library: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert valid sheet rows into the library by id, tagging each row with a `merge_action`.

    Duplicate ids keep the last row. Updated definitions keep their `definition_no`; new ones are
    numbered in row order, continuing from the current maximum.
    """
    latest = F.max_by(F.struct("row_id", *DEFINITION_FIELDS), "row_id").alias("latest")
    deduplicated = incoming.groupBy("phenotype_id").agg(latest).select("latest.*")
    joined = deduplicated.join(
        library.select("phenotype_id", "definition_no"), "phenotype_id", "left"
    )
    joined = joined.withColumn("is_new", F.isnull("definition_no"))
    max_definition_no = F.coalesce(
        library.agg(F.max("definition_no")).scalar(), F.lit(0)
    )
    upserts = number_rows(joined, "place", ["row_id"], within=["is_new"]).withColumns(
        {
            "definition_no": F.coalesce(
                "definition_no", max_definition_no + F.col("place")
            ),
            "merge_action": F.expr("if(is_new, 'inserted', 'updated')"),
        }
    )
    unchanged = library.join(upserts, "phenotype_id", "left_anti")
    return unchanged.select(
        *_LIBRARY_COLUMNS, F.lit("kept").alias("merge_action")
    ).unionByName(upserts.select(*_LIBRARY_COLUMNS, "merge_action"))


def upsert_library(library: Table, cells: DataFrame, rejected_path: str) -> None:
    """Upsert the valid sheets in `cells` into the library table and report the rejected ones."""
    validated = checkpoint(sheets.validate_rows(cells))
    incoming = sheets.get_valid_definitions(validated)
    run_concurrently(
        library.spark,
        lambda: library.replace(merge_into_library(library.read(), incoming)),
        lambda: write_report(
            sheets.get_first_violations(validated), rejected_path, "rejected sheets"
        ),
    )


def relabel_changed_definitions(
    labels: Table, study: Study, library: DataFrame
) -> DataFrame:
    """Recompute and store labels for the updated and inserted definitions in a merged `library`.

    `study` supplies the people and events. Returns the labels that differ from the stored ones.
    """
    revised_study = study.with_definitions(library.where("merge_action != 'kept'"))
    new_labels = revised_study.labels(revised_study.kept_labels())
    actions = broadcast_if_small(
        revised_study.panel.definitions.select("phenotype_id", "merge_action")
    )
    stored_labels = labels.read()
    old_labels = stored_labels.join(actions, "phenotype_id", "left_semi")
    label_diff = (
        new_labels.withColumnRenamed("status", "new_status")
        .join(
            old_labels.withColumnRenamed("status", "old_status"),
            ["person_id", "phenotype_id"],
            "left",
        )
        .where("old_status IS DISTINCT FROM new_status")
        .join(actions, "phenotype_id")
        .select("phenotype_id", "person_id", "old_status", "new_status", "merge_action")
    )
    # Checkpoint the diff first, as it cannot be recomputed once the labels are overwritten.
    label_diff = checkpoint(label_diff)
    labels.replace(
        stored_labels.join(actions, "phenotype_id", "left_anti").unionByName(new_labels)
    )
    return label_diff
