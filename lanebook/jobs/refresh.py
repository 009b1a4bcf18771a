"""Incremental refresh: upsert incoming orders, publish the order book, then publish stock based on it.

Each step publishes its output atomically and determines the remaining work from persisted files. An
interrupted refresh leaves the previous outputs readable, and rerunning it completes the work.
"""

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.functions.clock import OptionalDay, as_date
from lanebook.jobs.publish import apart_from_store, publish_companions, update_book
from lanebook.jobs.quarantine import ingest_orders
from lanebook.jobs.stock import refresh_stock_from_pages, stock_age_seconds
from lanebook.operators import orders
from lanebook.operators.stock import MAX_AGE_SECONDS
from lanebook.schemas import DATE
from lanebook.scratch import scratch_scope
from lanebook.session import run_concurrently
from lanebook.sources.raw_store import FEED, PAGES
from lanebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STORE_SAVED = "store saved"
BOOK_PUBLISHED = "book published"
STOCK_PUBLISHED = "stock published"


@dataclass(frozen=True)
class RefreshJob:
    """Runs refreshes for a warehouse. Only one runs at a time; concurrent attempts raise ``WarehouseBusy``.

    ``on_step`` is called with the name of each step as it completes. Methods that ingest orders return
    ``orders.refresh_summary``, which is evaluated lazily.
    """

    warehouse: Warehouse
    locations: DataFrame
    with_csv: bool = True
    on_step: Callable[[str], None] = log.info

    def from_pages(
        self, pages: DataFrame, since: OptionalDay = None, today: OptionalDay = None
    ) -> DataFrame:
        """Ingest orders from landed vendor responses with ``upsert_orders`` and publish the order book."""
        with self.warehouse.exclusive():
            return self._from_pages(pages, since, today)

    def from_feed(
        self, feed: DataFrame, since: OptionalDay = None, today: OptionalDay = None
    ) -> DataFrame:
        """Ingest orders from the decoded feed with ``upsert_orders`` and publish the order book."""
        with self.warehouse.exclusive():
            summary = upsert_feed(self.warehouse, feed, since, today)
            self._publish_saved_orders()
            return summary

    def from_whole_feed(self, feed: DataFrame) -> DataFrame:
        """Ingest every order in the feed regardless of date, unless a later arrival is already stored."""
        with self.warehouse.exclusive():
            store = self.warehouse.raw_store
            count_before = store.size()
            today, batch_seq = feed.agg(
                orders.last_fetch_date(), F.max("batch_seq")
            ).first()
            if today is not None:
                store.upsert_newer(
                    orders.feed_arrivals(feed), today, last_batch_seq=batch_seq
                )
            self._publish_saved_orders()
            return orders.refresh_summary(count_before, store.read(), today)

    def with_stock(
        self,
        order_pages: DataFrame,
        stock_pages: DataFrame,
        force: bool = False,
        now: dt.datetime | None = None,
    ) -> DataFrame | None:
        """Refresh orders and then stock. Unless forced, skip both while the saved stock is fresh."""
        with self.warehouse.exclusive():
            age_seconds = stock_age_seconds(self.warehouse, now)
            if not force and age_seconds is not None and age_seconds < MAX_AGE_SECONDS:
                log.info("the stock is only %d seconds old; nothing to do", age_seconds)
                return None
            summary = self._from_pages(order_pages, since=None, today=None)
            refresh_stock_from_pages(self.warehouse, stock_pages, self.locations)
            self.on_step(STOCK_PUBLISHED)
            return summary

    def resume(self) -> None:
        """Publish any data that an interrupted refresh saved but did not publish.

        An order book published from another source, such as exports, is kept unless orders were saved after it.
        """
        with self.warehouse.exclusive():
            if (
                apart_from_store(self.warehouse).items()
                <= self.warehouse.book.version().notes.items()
            ):
                publish_companions(self.warehouse, with_csv=self.with_csv)
            else:
                self._publish()

    def rebuild(self) -> None:
        """Rebuild and publish every date partition of the order book from the raw store."""
        with self.warehouse.exclusive():
            self._publish(from_scratch=True)

    def _from_pages(
        self, pages: DataFrame, since: OptionalDay, today: OptionalDay
    ) -> DataFrame:
        with scratch_scope(self.warehouse.spark):
            raw_orders, run_date = run_concurrently(
                self.warehouse.spark,
                lambda: ingest_orders(self.warehouse, pages),
                lambda: _resolve_run_date(pages, today),
            )
            summary = upsert_orders(
                self.warehouse, orders.page_arrivals(raw_orders), since, run_date, PAGES
            )
        self._publish_saved_orders()
        return summary

    def _publish_saved_orders(self) -> None:
        self.on_step(STORE_SAVED)
        self._publish()

    def _publish(self, *, from_scratch: bool = False) -> None:
        update_book(self.warehouse, self.locations, from_scratch=from_scratch)
        publish_companions(self.warehouse, with_csv=self.with_csv)
        self.on_step(BOOK_PUBLISHED)
        self.warehouse.raw_store.table.tidy()


def upsert_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    since: OptionalDay = None,
    today: OptionalDay = None,
) -> DataFrame:
    """Run ``upsert_orders`` on the decoded feed. ``today`` defaults to the feed's latest fetch date."""
    return upsert_orders(
        warehouse, orders.feed_arrivals(feed), since, _resolve_run_date(feed, today)
    )


def upsert_orders(
    warehouse: Warehouse,
    arrivals: DataFrame,
    since: OptionalDay,
    today: dt.date | None,
    source: str = FEED,
) -> DataFrame:
    """Upsert the latest version of each incoming order into the raw store if its date is in range.

    The range is ``orders.refresh_range``. An explicit ``since`` makes this a backfill: it picks up old
    corrections and late-arriving orders, and leaves other stored orders in that range unchanged.
    """
    since = None if since is None else as_date(since)
    store = warehouse.raw_store
    count_before = store.size()
    if today is not None:
        watermark = store.high_water_mark()
        date_range = orders.refresh_range(
            F.lit(watermark and watermark.isoformat()).cast(DATE), today, since
        )
        store.upsert(
            orders.orders_between(orders.latest_orders(arrivals), *date_range),
            today,
            source,
        )
    return orders.refresh_summary(count_before, store.read(), today)


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the latest version of every incoming order into the raw store, regardless of date."""
    with warehouse.exclusive():
        if today := _resolve_run_date(feed, None):
            warehouse.raw_store.upsert(
                orders.latest_orders(orders.feed_arrivals(feed)), fetched_through=today
            )


def _resolve_run_date(df: DataFrame, today: OptionalDay) -> dt.date | None:
    """Return ``today`` if given, otherwise the latest fetch date (``None`` for empty input)."""
    return (
        df.agg(orders.last_fetch_date()).first()[0] if today is None else as_date(today)
    )
