"""Plans for building, refreshing and publishing the sales book."""

import datetime as dt
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanebook.functions.clock import OptionalDay
from lanebook.jobs import publish
from lanebook.jobs.catch_up import catch_up
from lanebook.jobs.dashboard import load_overview
from lanebook.jobs.refresh import STORE_SAVED, RefreshJob, merge_feed, upsert_feed
from lanebook.jobs.stock import saved_stock
from lanebook.operators.series import daily_machine_activity
from lanebook.operators.stock import MAX_AGE_SECONDS
from lanebook.plans.shared import read_book_with_keys, warehouse_with_store
from lanebook.schemas import RAW_STORE
from lanebook.sources.book_csv import read_book_csv
from lanebook.sources.inputs import load
from lanebook.sources.warehouse import Warehouse

BACKFILL_SINCE = dt.date(2026, 5, 1)


def rebuild_sales_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sales book from the raw store, publish it with its machine table and CSV export, and return it."""
    warehouse = Warehouse.temporary(spark)
    store = load(spark, data_dir, "raw_store")
    locations = load(spark, data_dir, "machine_locations")
    publish.rebuild_book(warehouse, store, locations)
    return read_book_with_keys(warehouse)


def refresh_sales_book(
    spark: SparkSession,
    data_dir: str,
    since: OptionalDay = None,
    today: OptionalDay = None,
) -> DataFrame:
    """Run an incremental refresh from the landed order responses and return the published sales book."""
    warehouse = warehouse_with_store(spark, data_dir)
    job = RefreshJob(warehouse, load(spark, data_dir, "machine_locations"))
    job.from_pages(load(spark, data_dir, "order_pages"), since, today)
    return read_book_with_keys(warehouse)


def backfill_sales_book(
    spark: SparkSession,
    data_dir: str,
    since: dt.date | str = BACKFILL_SINCE,
    today: OptionalDay = None,
) -> DataFrame:
    """Reprocess the feed from ``since`` to apply historical corrections and return the published sales book."""
    warehouse = warehouse_with_store(spark, data_dir)
    job = RefreshJob(
        warehouse, load(spark, data_dir, "machine_locations"), with_csv=False
    )
    job.from_feed(load(spark, data_dir, "order_feed"), since, today)
    return read_book_with_keys(warehouse)


def refresh_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental refresh from the feed and return total and new order counts, date range and revenue."""
    return upsert_feed(
        warehouse_with_store(spark, data_dir), load(spark, data_dir, "order_feed")
    )


def upsert_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into the raw store and return the saved table."""
    warehouse = warehouse_with_store(spark, data_dir)
    merge_feed(warehouse, load(spark, data_dir, "order_feed"))
    return warehouse.raw_store.read().select(*RAW_STORE.names)


class _SimulatedInterruption(Exception):
    """Raised to abort a refresh mid-run when testing recovery."""


def _interrupt_after_store_saved(step: str) -> None:
    if step == STORE_SAVED:
        raise _SimulatedInterruption


def resume_interrupted_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by interrupting a refresh before it publishes and resuming it. Return daily machine activity."""
    warehouse = warehouse_with_store(spark, data_dir)
    feed = load(spark, data_dir, "order_feed")
    locations = load(spark, data_dir, "machine_locations")
    is_early_batch = F.col("batch_seq") < feed.agg(F.avg("batch_seq")).first()[0]

    RefreshJob(warehouse, locations, with_csv=False).from_whole_feed(
        feed.filter(is_early_batch)
    )
    with suppress(_SimulatedInterruption):
        failing_job = RefreshJob(
            warehouse, locations, with_csv=False, on_step=_interrupt_after_store_saved
        )
        failing_job.from_whole_feed(feed.filter(~is_early_batch))

    reopened_warehouse = Warehouse(spark, warehouse.root.uri)
    RefreshJob(reopened_warehouse, locations, with_csv=False).resume()
    return daily_machine_activity(reopened_warehouse.book.read())


def refresh_orders_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard refresh (orders first, then stock) and return the saved stock snapshot."""
    warehouse = warehouse_with_store(spark, data_dir)
    job = RefreshJob(warehouse, load(spark, data_dir, "machine_locations"))
    summary = job.with_stock(
        load(spark, data_dir, "order_pages"), load(spark, data_dir, "stock_pages")
    )
    warehouse.report("refresh_summary", summary)
    return warehouse.stock.read()


def dashboard_refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard overview in four states: empty, sales book only, at the freshness limit, and stale."""
    warehouse = Warehouse.temporary(spark)
    job = RefreshJob(warehouse, load(spark, data_dir, "machine_locations"))

    def reload_overview(now: dt.datetime | None = None) -> DataFrame:
        return load_overview(Warehouse(spark, warehouse.root.uri), now).drop(
            "cnt", "latest_day"
        )

    overviews = [reload_overview()]
    warehouse.raw_store.replace(load(spark, data_dir, "raw_store"))
    job.rebuild()
    overviews.append(reload_overview())
    job.with_stock(
        load(spark, data_dir, "order_pages"), load(spark, data_dir, "stock_pages")
    )
    refreshed_at = saved_stock(warehouse).refreshed_at
    for age_seconds in (MAX_AGE_SECONDS, MAX_AGE_SECONDS + 1):
        overviews.append(
            reload_overview(
                refreshed_at and refreshed_at + dt.timedelta(seconds=age_seconds)
            )
        )
    numbered_overviews = [
        df.select(F.lit(load_no).alias("load_no"), "*")
        for load_no, df in enumerate(overviews, 1)
    ]
    return reduce(DataFrame.union, numbered_overviews)


def catch_up_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's pending refreshes in order and report what each one ingested and missed."""
    return catch_up(
        warehouse_with_store(spark, data_dir), load(spark, data_dir, "order_feed")
    )


def publish_book_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales book for reads by date and return the saved machine table."""
    warehouse = Warehouse.temporary(spark)
    publish.write_book(warehouse, load(spark, data_dir, "order_book"), with_csv=False)
    return warehouse.machines.read()


def export_book_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales book to CSV in chronological order and read it back with row numbers."""
    output_dir = publish.publish_csv(
        Warehouse.temporary(spark).book_csv, load(spark, data_dir, "order_book")
    )
    return read_book_csv(spark, output_dir)
