"""Start streaming queries that write to an idempotent `foreachBatch` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or changed rows to `write_batch`.

    Progress and state are checkpointed under `folder`. On restart, the query resumes from the
    checkpoint and may replay the last batch with the same batch ID. It runs at `trigger_interval`,
    such as "5 minutes". Without an interval, it processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )
