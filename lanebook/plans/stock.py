"""Queries for stock levels, restocking and stock history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanebook.functions.clock import to_aware_datetime
from lanebook.jobs.stock import fill_locations, refresh_stock_from_feed
from lanebook.operators import stock, stock_history
from lanebook.operators.keyed import scalar_aggregate
from lanebook.plans.shared import load_stock_view
from lanebook.sources.inputs import load
from lanebook.sources.warehouse import Warehouse


def _load_stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stock_feed")


def _load_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_book")


def _load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "machine_locations")


def refresh_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stock view with its refresh time, then read it through a new ``Warehouse`` to simulate a restart."""
    warehouse = Warehouse.temporary(spark)
    refresh_stock_from_feed(
        warehouse,
        _load_stock_feed(spark, data_dir),
        _load_order_book(spark, data_dir),
        _load_locations(spark, data_dir),
    )
    return Warehouse(spark, warehouse.root.uri).stock.read()


def dashboard_stock_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's products, lowest stock first, with recent sales and stock level (out, low or ok)."""
    return stock.nest_stock(load_stock_view(spark, data_dir))


def low_stock_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify current stock levels and rank products within each machine, lowest stock first."""
    return stock.rank_low_stock(
        stock.classify_stock(stock.current_stock(_load_stock_feed(spark, data_dir)))
    )


def trailing_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold in the last seven days per machine and product, including unstocked products."""
    return stock.trailing_units_sold(_load_order_book(spark, data_dir))


def rolling_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day units sold per machine and product as of each date."""
    return stock.rolling_units_sold(_load_order_book(spark, data_dir))


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days of cover at the trailing seven-day sales rate for each product with recent sales."""
    return stock.days_of_cover(load_stock_view(spark, data_dir))


def restock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units needed to restock to capacity per machine and product, with totals for loading."""
    current_stock_df = stock.current_stock(_load_stock_feed(spark, data_dir))
    return stock.with_label(
        stock.restock_list(current_stock_df), _load_locations(spark, data_dir)
    )


def weekend_restock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restock quantity each product needs to cover average Friday-to-Sunday demand."""
    return stock.weekend_restock_plan(
        stock.current_stock(_load_stock_feed(spark, data_dir)),
        _load_order_book(spark, data_dir),
    )


def stock_freshness(
    spark: SparkSession, data_dir: str, now: dt.datetime | None = None
) -> DataFrame:
    """Return the age of each machine's stock data as of ``now``, defaulting to the latest fetch time."""
    feed_df = _load_stock_feed(spark, data_dir)
    as_of = (
        scalar_aggregate(feed_df, F.max("fetched_at"))
        if now is None
        else F.lit(to_aware_datetime(now))
    )
    return stock.with_freshness(
        stock.last_refresh_per_machine(feed_df, _load_locations(spark, data_dir)), as_of
    )


def locations_from_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's latest vendor-reported site name, ignoring the operator's lookup table."""
    return stock.locations_from_inventory(_load_stock_feed(spark, data_dir))


def fill_locations_from_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lookup from the stock feed, fill blank order book locations and return the saved lookup."""
    warehouse = Warehouse.temporary(spark)
    return fill_locations(
        warehouse,
        _load_stock_feed(spark, data_dir),
        _load_order_book(spark, data_dir),
        _load_locations(spark, data_dir),
    )


def sold_but_not_stocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recent sales whose product name has no match in current stock and suggest a likely match."""
    return stock.sold_but_not_stocked(
        stock.current_stock(_load_stock_feed(spark, data_dir)),
        _load_order_book(spark, data_dir),
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer refills and losses from changes between stock readings that sales do not explain."""
    return stock_history.stock_movements(
        _load_stock_feed(spark, data_dir), _load_order_book(spark, data_dir)
    )


def refill_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's refill visits with the time, units added and count of products already sold out."""
    return stock_history.refill_visits(
        _load_stock_feed(spark, data_dir), _load_order_book(spark, data_dir)
    )


def stock_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, removed and renamed products in each machine's stock list."""
    return stock_history.stock_list_changes(_load_stock_feed(spark, data_dir))


def capacity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lanes whose configured capacity is missing or inconsistent with observed stock."""
    return stock_history.capacity_audit(_load_stock_feed(spark, data_dir))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout periods with estimated lost revenue."""
    return stock_history.stockout_episodes(
        _load_stock_feed(spark, data_dir), _load_order_book(spark, data_dir)
    )


def stock_at_failed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join failed shipments to stock readings to distinguish stockouts from machine faults."""
    return stock_history.stock_at_failed_orders(
        _load_stock_feed(spark, data_dir), _load_order_book(spark, data_dir)
    )
