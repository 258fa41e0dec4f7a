from pyspark.sql import DataFrameWriter

from casemill.streaming.ingest import EventIngest
from tests.comparing import get_physical_plan


def test_events_are_shuffled_once_from_ingest_to_purge(spark, tmp_path, monkeypatch):
    events = spark.range(40).selectExpr(
        "'Condition' AS domain_id",
        "id % 20 AS occurrence_id",
        "id % 2 AS person_id",
        "1L AS concept_id",
        "DATE '2020-01-01' AS event_date",
        "int(202001 + id % 4) AS received_month",
        "true AS is_standard",
    )
    plans = []
    original_write = DataFrameWriter.parquet
    ingest = EventIngest(spark, str(tmp_path))

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)

    ingest.accepted.append(events, ["202001", "202002", "202003", "202004"], 0)
    ingest.accepted.retain(lambda df: df.where("person_id = 0"))

    assert (
        sum(plan.count("Exchange") - plan.count("BroadcastExchange") for plan in plans)
        == 1
    )
    retained_ids = sorted(
        event.occurrence_id for event in ingest.accepted.read().collect()
    )
    assert retained_ids == list(range(0, 20, 2))
