"""Per-person concept history, updated incrementally with each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.sources.tables import UpsertTable

# Spark sorts fastest when the leading column has high cardinality.
_KEY_COLUMNS = ["person_id", "concept_id", "domain_id"]


class ConceptHistory:
    """Tracks the first date, last date and distinct date count per person and concept.

    Each row stores its distinct dates (at most one per calendar day), so redelivered dates are
    deduplicated without rereading earlier deliveries. A delivery rewrites only the rows it
    affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _KEY_COLUMNS)

    def deliveries(self) -> list[int]:
        """Return the ids of the applied deliveries, in the order they were applied."""
        return self._table.note().get("deliveries", [])

    def apply(self, events: DataFrame, delivery_id: int) -> None:
        """Upsert a delivery's dated `events`, skipping the delivery if it was already applied.

        The rows and the delivery id are committed atomically.
        """
        applied_ids = self.deliveries()
        if delivery_id in applied_ids:
            return
        upserts = events.groupBy(*_KEY_COLUMNS).agg(
            F.collect_set("event_date").alias("dates"),
            F.lit(delivery_id).alias("first_delivery"),
            F.lit(delivery_id).alias("last_delivery"),
        )
        if applied_ids:
            upserts = self._table.beside_stored(upserts).selectExpr(
                *_KEY_COLUMNS,
                "array_union(dates, coalesce(stored.dates, array())) AS dates",
                "least(first_delivery, stored.first_delivery) AS first_delivery",
                "greatest(last_delivery, stored.last_delivery) AS last_delivery",
            )
        self._table.upsert(
            upserts, len(applied_ids), deliveries=[*applied_ids, delivery_id]
        )

    def read(self) -> DataFrame:
        """Return the current history."""
        return self._table.read().selectExpr(
            "domain_id",
            "person_id",
            "concept_id",
            "array_min(dates) AS min_date",
            "array_max(dates) AS max_date",
            "bigint(size(dates)) AS n_dates",
            "first_delivery",
            "last_delivery",
        )
