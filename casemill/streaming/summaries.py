"""Running aggregates that are upserted into a table after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.operators.events import CONCEPT_KEY, UNKNOWN_SITE, join_concepts
from casemill.plans.broadcasts import Sized
from casemill.plans.parallel import repartition_at_least, estimate_task_count
from casemill.sources.blocklist import Blocklist
from casemill.sources.tables import UpsertTable
from casemill.streaming.running import start_stream

LATE_AFTER_DAYS = 30


class StoredAggregate:
    """Persists a streaming aggregate to a table, upserting only the groups each batch changes."""

    def __init__(self, aggregate: DataFrame, key: list[str], folder: str):
        self._aggregate = aggregate
        self._folder = folder
        self._table = UpsertTable(aggregate.sparkSession, f"{folder}/table", key)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream; see `start_stream`."""
        return start_stream(
            self._aggregate, self._folder, self._table.upsert, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the aggregate over all rows processed so far."""
        if self._table.exists():
            return self._table.read()
        return self._table.spark.createDataFrame([], self._aggregate.schema)


def feed_monitor(events: DataFrame, folder: str) -> StoredAggregate:
    """Aggregate total rows, usable rows and reporting lag by arrival week, domain and site.

    `events` must be raw events with an `is_standard` column. State is one small row per group, so
    it can be retained indefinitely.
    """
    event_metrics = events.selectExpr(
        "trunc(date(received_at), 'week') AS week_start",
        "domain_id",
        f"coalesce(site_code, '{UNKNOWN_SITE}') AS site_code",
        "is_standard AND person_id IS NOT NULL AND event_date IS NOT NULL AS is_usable",
        "datediff(date(received_at), event_date) AS lag",
    )
    key = ["week_start", "domain_id", "site_code"]
    weekly_metrics = event_metrics.groupBy(*key).agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_usable").alias("n_usable"),
        F.count_if(F.col("lag") > LATE_AFTER_DAYS).alias("n_late"),
        F.max("lag").alias("max_lag_days"),
    )
    return StoredAggregate(weekly_metrics, key, folder)


def open_summaries_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the table that `CaseSummaries` maintains in `folder`."""
    return UpsertTable(spark, f"{folder}/table", ["person_id", "phenotype_id"])


class CaseSummaries:
    """Tracks the case event date range, date count and first arrival per phenotype and person.

    Each pair's distinct dates (at most one per calendar day) are stored in the table rather than
    Spark's state store, because a person who withdraws cannot be deleted from state store files.
    """

    def __init__(self, case_sets: Sized, folder: str):
        self._case_sets = case_sets
        self._folder = folder
        self._table = open_summaries_table(case_sets.rows.sparkSession, folder)
        self._blocklist = Blocklist(self._table.spark, folder)

    def _by_person(self, events: DataFrame) -> DataFrame:
        """Deduplicate case events and repartition by person before the phenotype join fans out."""
        deduplicated = (
            join_concepts(events, self._case_sets, "left_semi")
            .groupBy("person_id", *CONCEPT_KEY, "event_date")
            .agg(F.min(F.to_date("received_at")).alias("received_at"))
        )
        return repartition_at_least(
            deduplicated, estimate_task_count(events), "person_id"
        )

    def _summarised(self, events: DataFrame) -> DataFrame:
        grouped_events = join_concepts(events, self._case_sets).groupBy(
            *self._table.key
        )
        return grouped_events.agg(
            F.collect_set("event_date").alias("dates"),
            F.min("received_at").cast("date").alias("first_received"),
        )

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of `events` into the affected summaries."""
        if batch_id <= self._table.last_batch():
            return
        batch_summaries = self._blocklist.admitted(
            self._summarised(self._by_person(events))
        )
        merged = self._table.beside_stored(batch_summaries).selectExpr(
            *self._table.key,
            "array_union(dates, coalesce(stored.dates, array())) AS dates",
            "least(first_received, stored.first_received) AS first_received",
        )
        self._table.upsert(merged, batch_id)

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream of usable `events`, which must include `received_at`."""
        # Prune columns up front: a micro-batch reads every column of its stream, even unused ones.
        events = events.select("person_id", *CONCEPT_KEY, "event_date", "received_at")
        empty_events = self._table.spark.read.schema(events.schema).parquet()
        self._table.create(self._summarised(empty_events))
        return start_stream(events, self._folder, self.write_batch, trigger_interval)

    def read(self) -> DataFrame:
        """Return the summaries of all events processed so far."""
        return self._table.read().selectExpr(
            "phenotype_id",
            "person_id",
            "array_min(dates) AS min_date",
            "array_max(dates) AS max_date",
            "bigint(size(dates)) AS n_dates",
            "first_received",
        )
