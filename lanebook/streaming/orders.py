"""Incrementally update the raw store and its downstream tables as orders arrive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanebook.jobs.publish import update_book
from lanebook.jobs.quarantine import ingest_orders
from lanebook.jobs.totals import update_totals
from lanebook.operators.orders import feed_arrivals, page_arrivals
from lanebook.session import run_concurrently
from lanebook.sources.inputs import read_input_stream
from lanebook.sources.raw_store import PAGES
from lanebook.sources.warehouse import Warehouse
from lanebook.streaming.runner import start_stream

# A callback that updates one downstream table from the raw store, such as update_totals.
DownstreamUpdater = Callable[[Warehouse], None]


def stream_feed(
    warehouse: Warehouse,
    folder: str,
    *followers: DownstreamUpdater,
    interval: str | None = None
) -> StreamingQuery:
    """Upsert feed files from ``folder`` into the raw store, then run the downstream updaters in ``followers``.

    The latest record for each order is kept, even if files arrive late or are delivered more than once.
    """

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.raw_store.upsert_newer(feed_arrivals(batch_df))
        _update_downstream(warehouse, followers)

    source_df = read_input_stream(warehouse.spark, folder, "order_feed")
    return start_stream(warehouse, "order_feed", source_df, process_batch, interval)


def stream_pages(
    warehouse: Warehouse,
    folder: str,
    *followers: DownstreamUpdater,
    interval: str | None = None
) -> StreamingQuery:
    """Upsert vendor response pages in the same way as ``stream_feed``. Malformed responses are quarantined."""

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.raw_store.upsert_newer(
            page_arrivals(ingest_orders(warehouse, batch_df)), source=PAGES
        )
        _update_downstream(warehouse, followers)

    source_df = read_input_stream(warehouse.spark, folder, "order_pages")
    return start_stream(warehouse, "order_pages", source_df, process_batch, interval)


def stream_book(
    warehouse: Warehouse, folder: str, locations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update the order book from the order feed. A correction replaces the order's existing row."""
    return stream_feed(
        warehouse, folder, partial(update_book, locations=locations), interval=interval
    )


def stream_sales(
    warehouse: Warehouse, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update the hourly, daily and weekly totals from the order feed."""
    return stream_feed(warehouse, folder, update_totals, interval=interval)


def _update_downstream(
    warehouse: Warehouse, followers: tuple[DownstreamUpdater, ...]
) -> None:
    run_concurrently(
        warehouse.spark, *[partial(updater, warehouse) for updater in followers]
    )
    warehouse.raw_store.table.tidy()
