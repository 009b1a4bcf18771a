"""Start streaming queries that store their state in warehouse tables.

An order may be corrected weeks after it first arrived, so no watermark could safely expire its state, and
a streaming aggregation cannot retract the values that a correction replaces. The streams therefore merge
each micro-batch into published tables idempotently.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanebook.scratch import scratch_scope
from lanebook.sources.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from the warehouse's checkpoint for ``name``.

    With a trigger ``interval``, such as ``"5 minutes"``, the stream keeps running. Without one it processes
    all available data and stops.
    """

    def process_in_scratch_scope(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = source_df.writeStream.option(
        "checkpointLocation", warehouse.path(f"_streams/{name}")
    )
    return writer.foreachBatch(process_in_scratch_scope).trigger(**trigger).start()
