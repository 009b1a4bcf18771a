"""Plans for analyzing machine health, pricing, entity resolution and purchase patterns."""

from pyspark.sql import DataFrame, SparkSession

from lanebook.operators import baskets, identity, machine_health, pricing, sketches
from lanebook.sources.inputs import load
from lanebook.sources.warehouse import Warehouse


def _load_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_book")


def lane_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failed shipments, which indicate a jammed lane."""
    return machine_health.lane_failure_streaks(_load_book(spark, data_dir))


def machine_silent_periods(
    spark: SparkSession, data_dir: str, hours: int = 72
) -> DataFrame:
    """Find gaps longer than ``hours`` in which a machine had no successful shipments."""
    return machine_health.machine_silent_periods(_load_book(spark, data_dir), hours)


def machine_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's location history, with the time range and revenue of each period."""
    return machine_health.machine_location_history(_load_book(spark, data_dir))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each machine's daily order count relative to its weekday baseline."""
    return machine_health.unusual_sales_days(_load_book(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of constant price for each machine and product."""
    return pricing.product_price_history(_load_book(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's share of weekly units sold."""
    return pricing.price_elasticity(_load_book(spark, data_dir))


def repeated_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order numbers and the excess revenue from exact duplicate rows."""
    return identity.repeated_order_numbers(_load_book(spark, data_dir))


def order_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group order keys that refer to the same order reissued under a new ID or order number."""
    return identity.order_identity_groups(
        load(spark, data_dir, "raw_store"), load(spark, data_dir, "order_feed")
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products across name and number changes, and sum the revenue of each group."""
    return identity.product_identity_groups(_load_book(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased in the same visit, to guide product placement."""
    return baskets.products_bought_together(_load_book(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and machine counts per day, per week and overall from saved daily sketches."""
    daily_sketches = sketches.daily_order_sketches(load(spark, data_dir, "order_feed"))
    return sketches.distinct_orders_by_period(
        Warehouse.temporary(spark).save("order_sketches", daily_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value, per machine and for the fleet."""
    return sketches.order_value_quantiles(_load_book(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly heavy hitters: products with at least one percent of the fleet's orders."""
    return sketches.weekly_best_sellers(_load_book(spark, data_dir))
