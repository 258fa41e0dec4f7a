"""Streaming jobs over a folder of tables. Each job processes all available data, then stops.

`output` is the folder for the results and the streaming checkpoint. Rerunning a job with the same
folder processes only new files. It defaults to a new folder under the cluster's shared folder.
Extra keyword arguments, such as `maxBytesPerTrigger`, are passed to the file source.
"""

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.store import SourceStore
from casemill.plans.broadcasts import materialize_with_size
from casemill.plans.checkpoints import resolve_output_folder
from casemill.schemas import DOMAINS
from casemill.sources.omop import Source
from casemill.streaming import summaries
from casemill.streaming.ingest import EventIngest
from casemill.streaming.labels import LiveCounts, LiveLabels


def _with_event_streams(spark: SparkSession, data_dir: str, **options) -> SourceStore:
    event_tables = (domain.events for domain in DOMAINS)
    source = Source.from_folder(spark, data_dir)
    return SourceStore(source.with_streams(data_dir, *event_tables, **options))


def stream_store_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Deduplicate and store incoming events with a standard concept, and quarantine the rest."""
    store = _with_event_streams(spark, data_dir, **options)
    ingest = EventIngest(spark, resolve_output_folder(spark, output, "ingest"))
    ingest.start(store.flagged_events()).awaitTermination()
    return ingest.accepted.read()


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Update each site's weekly counts of total, usable and late-arriving rows."""
    store = _with_event_streams(spark, data_dir, **options)
    folder = resolve_output_folder(spark, output, "feeds")
    monitor = summaries.feed_monitor(store.flagged_events(), folder)
    monitor.start().awaitTermination()
    return monitor.read()


def stream_occurrence_summary(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Update the summary of case event dates per person and phenotype."""
    store = _with_event_streams(spark, data_dir, **options)
    case_sets = store.concept_sets(store.source["phenotype_library"]).where(
        "role = 'case'"
    )
    folder = resolve_output_folder(spark, output, "case-summaries")
    summary = summaries.CaseSummaries(materialize_with_size(case_sets), folder)
    summary.start(store.usable_events()).awaitTermination()
    return summary.read()


def stream_phenotype_labels(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Maintain all phenotype labels, updating those that new events change."""
    store = _with_event_streams(spark, data_dir, **options)
    folder = resolve_output_folder(spark, output, "live-labels")
    labels = LiveLabels(store, store.source["phenotype_library"], folder)
    labels.start().awaitTermination()
    return labels.read()


def stream_enrolment_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Update the masked counts report from participant enrolments, changes and withdrawals."""
    source = Source.from_folder(spark, data_dir).with_streams(
        data_dir, "person_updates", **options
    )
    store = SourceStore(source)
    folder = resolve_output_folder(spark, output, "live-counts")
    counts = LiveCounts(store, source["phenotype_library"], store.ancestry(), folder)
    counts.start(source["person_updates"]).awaitTermination()
    return counts.read()
