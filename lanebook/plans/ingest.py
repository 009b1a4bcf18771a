"""Plans for ingesting and validating vendor data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanebook.jobs import fetch_windows, imports, quarantine
from lanebook.operators import feed_quality, field_drift, orders
from lanebook.operators.keyed import scalar_aggregate
from lanebook.plans.shared import warehouse_with_store
from lanebook.schemas import ORDER_FIELDS, RAW_STORE
from lanebook.scratch import create_scratch_folder
from lanebook.sources.inputs import load
from lanebook.sources.pages import decode_pages, unpack_pages
from lanebook.sources.warehouse import Warehouse

FIRST_WINDOW_START = dt.date(2026, 5, 19)


def read_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed responses into raw orders with page and row position, quarantining malformed responses."""
    raw_orders = quarantine.ingest_orders(
        Warehouse.temporary(spark), load(spark, data_dir, "order_pages")
    )
    return raw_orders.drop("request_id")


def read_stock_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed responses into stock records with page and row position, quarantining malformed responses."""
    return quarantine.ingest_stock(
        Warehouse.temporary(spark), load(spark, data_dir, "stock_pages")
    )


def merge_fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage responses as files, merge them into the raw store and return insert and update counts per fetch window."""
    staging_dir = create_scratch_folder(spark, "responses")
    unpack_pages(load(spark, data_dir, "order_pages"), staging_dir)
    return fetch_windows.merge_windows(
        warehouse_with_store(spark, data_dir), staging_dir
    )


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: list response fields and JSON types per refresh, flagging new and undeclared ones."""
    return field_drift.response_field_drift(
        load(spark, data_dir, "order_pages"), load(spark, data_dir, "stock_pages")
    )


def import_json_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the JSON store files, keeping the latest version of each order, and return the raw store."""
    warehouse = Warehouse.temporary(spark)
    imports.import_json_stores(warehouse, load(spark, data_dir, "store_files"))
    return warehouse.raw_store.read().select(*RAW_STORE.names)


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order feed, keeping the latest version of each order."""
    latest = orders.latest_orders(
        orders.feed_arrivals(load(spark, data_dir, "order_feed"))
    )
    return latest.select(
        "order_key", "arrival_id", "batch_seq", *ORDER_FIELDS, "copies"
    )


def new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in the feed that are not yet in the raw store."""
    arrivals = orders.feed_arrivals(load(spark, data_dir, "order_feed"))
    return orders.new_orders(load(spark, data_dir, "raw_store"), arrivals)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in the raw store, from which the next refresh resumes."""
    return orders.high_water_mark(load(spark, data_dir, "raw_store"))


def incremental_slice(
    spark: SparkSession,
    data_dir: str,
    today: orders.Day | None = None,
    since: orders.Day | None = None,
    overlap_days: int = orders.OVERLAP_DAYS,
    default_since: orders.Day = orders.DEFAULT_SINCE,
) -> DataFrame:
    """Filter the feed to the date range of an incremental refresh."""
    feed = load(spark, data_dir, "order_feed")
    store = load(spark, data_dir, "raw_store")
    incremental_rows = orders.incremental_slice(
        feed, store, today, since, overlap_days, default_since
    )
    return incremental_rows.select(
        "arrival_id", "uuid", "ddbh", "payment_date", "since", "today"
    )


def fetch_window_counts(
    spark: SparkSession, data_dir: str, since: orders.Day = FIRST_WINDOW_START
) -> DataFrame:
    """Count distinct orders in each weekly fetch window and in the window covering yesterday and today."""
    feed = load(spark, data_dir, "order_feed")
    return orders.ingest_window_counts(
        feed, since, scalar_aggregate(feed, orders.last_fetch_date())
    )


def validate_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed records and return one row per validation error."""
    feed = load(spark, data_dir, "order_feed")
    locations = load(spark, data_dir, "machine_locations")
    quarantined = quarantine.quarantine_invalid_orders(
        Warehouse.temporary(spark), feed, locations
    )
    return quarantined.select(
        "arrival_id", F.explode("faults").alias("fault"), "batch_seq"
    )


def page_fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each request's received order count with the total reported by the vendor."""
    return feed_quality.page_fetch_completeness(
        decode_pages(load(spark, data_dir, "order_pages"))
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a retry action for each incomplete request: fetch the missing pages, repeat the window, or split it."""
    return feed_quality.refetch_plan(decode_pages(load(spark, data_dir, "order_pages")))


def order_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each order's change history, including versions that an upsert would overwrite."""
    history = feed_quality.order_change_history(load(spark, data_dir, "order_feed"))
    return Warehouse.temporary(spark).save("order_history", history)


def order_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new orders by days from payment to first arrival, to help size the refresh overlap."""
    feed = load(spark, data_dir, "order_feed")
    store = load(spark, data_dir, "raw_store")
    return feed_quality.order_arrival_lateness(feed, store)


def daily_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously reported daily machine totals that change when the feed is merged into the raw store."""
    arrivals = orders.feed_arrivals(load(spark, data_dir, "order_feed"))
    return feed_quality.revenue_restatements(
        load(spark, data_dir, "raw_store"), arrivals
    )
