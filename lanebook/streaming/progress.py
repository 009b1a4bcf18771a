"""Track progress metrics for each refresh as its orders stream in."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanebook.operators.orders import feed_arrivals
from lanebook.schemas import LONG, TEXT, build_schema
from lanebook.scratch import materialize
from lanebook.sources.inputs import read_input_stream
from lanebook.sources.keyed_table import KeyedTable
from lanebook.sources.tables import Table
from lanebook.sources.warehouse import Warehouse
from lanebook.streaming.runner import start_stream

PROGRESS = build_schema(
    batch_seq=LONG, received=LONG, orders=LONG, new_orders=LONG, total_orders=LONG
)

# Append-only log of order arrivals. A micro-batch reads only the refreshes it affects.
SIGHTINGS = build_schema(order_key=TEXT, batch_seq=LONG, arrival_id=LONG)

# One row per order key ever seen, with the refresh in which it first appeared.
FIRST_SEEN = build_schema(order_key=TEXT, first_refresh=LONG)
_MIN_BATCH_SEQ = -(2**63)


def progress_table(warehouse: Warehouse) -> Table:
    """Return the table of per-refresh counts: rows received, distinct orders, new orders and total stored orders."""
    return warehouse.table("refresh_progress", PROGRESS)


def stream_progress(
    warehouse: Warehouse, folder: str, store: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update the progress table from the order feed. ``store`` is read only on the first start.

    Each micro-batch recomputes the counts from its earliest refresh onward, using distinct arrivals. A
    refresh can therefore span micro-batches or be delivered twice.
    """
    arrival_log = warehouse.table("order_sightings", SIGHTINGS)
    progress = progress_table(warehouse)
    first_seen = warehouse.keyed_table("orders_first_seen", FIRST_SEEN, "order_key")
    if first_seen.note("stored_before") is None:
        first_seen.replace(
            store.withColumn("first_refresh", F.lit(_MIN_BATCH_SEQ)),
            stored_before=store.count(),
        )

    def process_batch(batch_df: DataFrame) -> None:
        min_batch_seq = batch_df.agg(F.min("batch_seq")).first()[0]
        if min_batch_seq is None:
            return
        arrival_log.append(feed_arrivals(batch_df))
        needs_recount = F.col("batch_seq") >= min_batch_seq
        counts_df = _compute_refresh_counts(
            arrival_log.read().filter(needs_recount), first_seen
        )
        progress_df = (
            progress.read()
            .filter(~needs_recount)
            .drop("total_orders")
            .unionByName(counts_df)
        )
        # There is one record per refresh, so the unpartitioned window is small.
        running_new_orders = F.sum("new_orders").over(Window.orderBy("batch_seq"))
        progress.replace(
            progress_df.withColumn(
                "total_orders", running_new_orders + first_seen.note("stored_before")
            )
        )
        first_seen.tidy()

    source_df = read_input_stream(warehouse.spark, folder, "order_feed")
    return start_stream(
        warehouse, "refresh_progress", source_df, process_batch, interval
    )


def _compute_refresh_counts(
    arrivals_df: DataFrame, first_seen: KeyedTable
) -> DataFrame:
    """Compute the counts for each refresh, and upsert each order's earliest refresh into ``first_seen``."""
    orders_df = materialize(
        arrivals_df.groupBy("order_key", "batch_seq").agg(
            F.count_distinct("arrival_id").alias("rows")
        )
    )
    earliest_refresh = F.least(
        "first_refresh", F.min("batch_seq").over(Window.partitionBy("order_key"))
    )
    existing_df = first_seen.lookup(orders_df).select(*FIRST_SEEN.names)
    flagged_df = materialize(
        orders_df.join(existing_df, "order_key", "left").withColumn(
            "is_new", F.col("batch_seq") == earliest_refresh
        )
    )
    upserts_df = flagged_df.filter(
        F.col("is_new") & ~F.equal_null("batch_seq", "first_refresh")
    )
    first_seen.upsert(upserts_df.withColumn("first_refresh", F.col("batch_seq")))
    return flagged_df.groupBy("batch_seq").agg(
        F.sum("rows").alias("received"),
        F.count("*").alias("orders"),
        F.count_if("is_new").alias("new_orders"),
    )
