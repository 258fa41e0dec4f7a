"""Persistent blocklist for excluding people from job output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.plans.skew import salted_left_join
from casemill.sources.tables import Table


def without_people(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Anti-join `rows` to `people` on `person_id`, keeping null ids. `people` must be distinct."""
    blocked_flags = people.selectExpr("person_id", "true AS _is_out")
    joined = salted_left_join(rows, blocked_flags, "person_id", F.spark_partition_id())
    return joined.where("_is_out IS NULL").select(*rows.columns)


class Blocklist:
    """Person ids that a job must exclude, persisted in the job's folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(spark, f"{folder}/blocklist")

    def update(self, changes: DataFrame) -> None:
        """Upsert `is_out` flags, keeping the latest per person by `changed_at` and `update_id`."""
        entries = changes.selectExpr(
            "person_id AS id", "struct(changed_at, update_id, is_out) note"
        )
        if self._table.exists():
            entries = (
                entries.union(self._table.read())
                .groupBy("id")
                .agg(F.max("note").alias("note"))
            )
        self._table.replace(entries)

    def admitted(self, rows: DataFrame) -> DataFrame:
        """Filter out rows belonging to blocked people."""
        if not self._table.exists():
            return rows
        blocked = self._table.read().where("note.is_out").selectExpr("id AS person_id")
        return without_people(rows, blocked)
