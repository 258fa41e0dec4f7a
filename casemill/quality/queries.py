"""Entry points that run the data quality audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.events import raw_events
from casemill.operators.store import SourceStore
from casemill.plans.checkpoints import resolve_output_folder
from casemill.quality import events, people
from casemill.sources.omop import Source
from casemill.sources.tables import Table


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the participants excluded by each eligibility criterion."""
    return people.eligibility_funnel(
        SourceStore.from_folder(spark, data_dir)["demographics"]
    )


def ancestry_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown, missing, duplicate, unlabelled or conflicting ids in the ancestry file."""
    store = SourceStore.from_folder(spark, data_dir)
    return people.audit_ancestry(store.source["cb_search_person"], store.ancestry())


def dropped_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that the store keeps and drops, by reason and vocabulary."""
    source = Source.from_folder(spark, data_dir)
    return events.audit_dropped_events(raw_events(source), source["concept"])


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with a missing or unknown person or an invalid date, per site."""
    source = Source.from_folder(spark, data_dir)
    return events.audit_event_defects(raw_events(source), source["cb_search_person"])


def unmapped_event_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write dropped events that map to a standard concept to a table separate from the store."""
    table = Table(spark, resolve_output_folder(spark, output, "recovered"))
    table.replace(events.recover_events(SourceStore.from_folder(spark, data_dir)))
    return table.read()
