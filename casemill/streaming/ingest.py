"""Exactly-once ingestion of incoming events into the store."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.plans.checkpoints import checkpoint_with_metrics
from casemill.plans.parallel import get_shuffle_partitions, run_concurrently
from casemill.schemas import ddl
from casemill.sources import files
from casemill.sources.blocklist import Blocklist
from casemill.sources.tables import StagedRewrite, Filter
from casemill.streaming.running import start_stream

_EVENT_KEY = ["occurrence_id", "domain_id"]
_COLUMNS = {
    "domain_id": "string",
    "occurrence_id": "bigint",
    "person_id": "bigint",
    "concept_id": "bigint",
    "event_date": "date",
}
_PARTITION_COLUMNS = {"received_month": "int", "batch": "bigint"}


def _repartition_by_month(df: DataFrame, n_months: int) -> DataFrame:
    """Range-partition the rows to split large months and spread small ones across tasks."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    if n_months < n_partitions:
        return df.repartitionByRange("received_month", "occurrence_id")
    return df.repartitionByRange(n_partitions, "received_month", "occurrence_id")


class EventLog:
    """An event table partitioned by month received, then by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._draft = StagedRewrite(spark, path)

    def _stored(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the events for `months` (default: all) without listing files in other partitions."""
        if staging_table := self._draft.unfinished():
            return staging_table.read()
        folders = [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if months is None or name.removeprefix("received_month=") in months
        ]
        reader = self.spark.read.schema(ddl(_COLUMNS | _PARTITION_COLUMNS))
        if not folders:
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(
            *(folders if months else [self.path])
        )

    def read(self) -> DataFrame:
        """Read all events."""
        return self._stored().select(*_COLUMNS)

    def append(self, events: DataFrame, months: Collection[str], batch: int) -> None:
        """Append `events`, deduplicated within the batch and against prior batches in `months`."""
        if self._draft.unfinished():
            self.retain(lambda df: df)
        new_events = events.join(
            self._stored(months).where(f"batch < {batch}"), _EVENT_KEY, "left_anti"
        )
        df = new_events.selectExpr(*_COLUMNS, "received_month", f"{batch}L AS batch")
        # Duplicates share a partition, so deduplication needs no extra shuffle.
        writer = (
            _repartition_by_month(df, len(months))
            .distinct()
            .write.partitionBy(*_PARTITION_COLUMNS)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def retain(self, filter_fn: Filter) -> None:
        """Keep only the rows that `filter_fn` returns. The input is already grouped by month."""

        def write(df: DataFrame, path: str) -> None:
            writer = files.safe_overwrite_writer(df, path, "received_month")
            writer.partitionBy(*_PARTITION_COLUMNS).parquet(path)

        self._draft.rewrite(filter_fn(self._stored()), write)


class EventIngest:
    """Appends events with a standard concept to `accepted` and all others to `rejected`.

    Duplicates can arrive arbitrarily late, so IDs could never be evicted from streaming state.
    Events are deduplicated against the tables instead. Duplicates have the same `received_at`, so
    each batch is compared only with the month partitions that its own rows belong to.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.accepted = EventLog(spark, f"{folder}/accepted")
        self.rejected = EventLog(spark, f"{folder}/rejected")
        self.blocklist = Blocklist(spark, folder)

    def write_batch(self, events: DataFrame, batch: int) -> None:
        """Write events not seen in earlier batches. A retried batch overwrites its own output."""
        months_csv = F.array_join(
            F.collect_set("received_month").cast("array<string>"), ","
        )
        batch_df, metrics = checkpoint_with_metrics(events, months=months_csv)
        allowed_df = self.blocklist.admitted(batch_df)
        months = metrics["months"].split(",")
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(
                allowed_df.where("is_standard"), months, batch
            ),
            lambda: self.rejected.append(
                allowed_df.where("NOT is_standard"), months, batch
            ),
        )

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting a stream of raw `events` with an `is_standard` column."""
        month_expr = "year(received_at) * 100 + month(received_at) AS received_month"
        stream_df = events.selectExpr(*_COLUMNS, month_expr, "is_standard")
        return start_stream(stream_df, self.folder, self.write_batch, trigger_interval)
