"""Streaming queries that replay archived tables, stopping and restarting during the replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanebook.jobs.totals import totals_table
from lanebook.operators.export_quality import export_contributions
from lanebook.plans.shared import read_book_with_keys, warehouse_with_store
from lanebook.schemas import ORDER_FIELDS, STOCK
from lanebook.sources.inputs import load
from lanebook.sources.warehouse import Warehouse
from lanebook.streaming.exports import stream_exports
from lanebook.streaming.orders import stream_book, stream_pages, stream_sales
from lanebook.streaming.progress import progress_table, stream_progress
from lanebook.streaming.replay import replay_exports, replay_refreshes
from lanebook.streaming.stock import (
    alerts_table,
    live_stock_table,
    stream_alerts,
    stream_stock,
)


def stream_sales_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into an empty warehouse and return the saved order book."""
    warehouse = Warehouse.temporary(spark)
    feed_df = load(spark, data_dir, "order_feed")
    locations_df = load(spark, data_dir, "machine_locations")
    replay_refreshes(
        feed_df, lambda source_dir: stream_book(warehouse, source_dir, locations_df)
    )
    return read_book_with_keys(warehouse)


def stream_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed and return the saved hourly, daily and weekly totals."""
    warehouse = Warehouse.temporary(spark)
    replay_refreshes(
        load(spark, data_dir, "order_feed"),
        lambda source_dir: stream_sales(warehouse, source_dir),
    )
    return totals_table(warehouse).read().drop("week")


def stream_pages_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order responses into the raw store and return its rows with their source page IDs."""
    warehouse = warehouse_with_store(spark, data_dir)
    replay_refreshes(
        load(spark, data_dir, "order_pages"),
        lambda source_dir: stream_pages(warehouse, source_dir),
    )
    return warehouse.raw_store.read().select(
        "order_key", *ORDER_FIELDS, F.col("arrival_id").alias("page_id")
    )


def stream_refresh_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed and return the saved progress record for each refresh."""
    warehouse = Warehouse.temporary(spark)
    feed_df = load(spark, data_dir, "order_feed")
    raw_store_df = load(spark, data_dir, "raw_store")
    replay_refreshes(
        feed_df, lambda source_dir: stream_progress(warehouse, source_dir, raw_store_df)
    )
    return progress_table(warehouse).read()


def stream_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stock feed and return the saved live stock table."""
    warehouse = Warehouse.temporary(spark)
    feed_df = load(spark, data_dir, "stock_feed")
    locations_df = load(spark, data_dir, "machine_locations")
    replay_refreshes(
        feed_df, lambda source_dir: stream_stock(warehouse, source_dir, locations_df)
    )
    return live_stock_table(warehouse).read().select(*STOCK.names, "refreshed_at")


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stock feed and return all raised and cleared alerts."""
    warehouse = Warehouse.temporary(spark)
    replay_refreshes(
        load(spark, data_dir, "stock_feed"),
        lambda source_dir: stream_alerts(warehouse, source_dir),
    )
    return alerts_table(warehouse).read()


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export files out of order and return each file's contribution to the saved order book."""
    warehouse = Warehouse.temporary(spark)
    lines_df = load(spark, data_dir, "export_lines")
    locations_df = load(spark, data_dir, "machine_locations")
    replay_exports(
        lines_df, lambda source_dir: stream_exports(warehouse, source_dir, locations_df)
    )
    return export_contributions(warehouse.book.read())
