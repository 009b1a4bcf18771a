"""Approximate aggregations using small, mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.functions import vendor
from lanebook.functions.clock import week_start
from lanebook.operators.book import dated_sales, named_products, shipped_orders
from lanebook.operators.orders import Day, day_column
from lanebook.operators.sales import group_by_machine_and_fleet

# Each HyperLogLog sketch has 2 ** 14 registers: at most 16 KiB, with a standard error of 0.8%.
DISTINCT_PRECISION = 14

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This many counters keep the error in a product's count below 0.05% of the week's orders.
TRACKED_PRODUCTS = 4096


def daily_order_sketches(feed_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of order keys and machines for each payment date."""
    # Sketches ignore empty strings. That is correct for machines, but '' is a valid order key, so keys are hashed.
    payments_df = feed_df.select(
        vendor.payment_date().alias("payment_date"),
        F.xxhash64(vendor.order_key()).alias("order"),
        "jqbh",
    )
    return (
        payments_df.filter(F.isnotnull("payment_date"))
        .groupBy("payment_date")
        .agg(
            F.hll_sketch_agg("order", DISTINCT_PRECISION).alias("order_sketch"),
            F.hll_sketch_agg("jqbh", DISTINCT_PRECISION).alias("machine_sketch"),
        )
    )


def _distinct_count_estimates() -> list[Column]:
    return [
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("machine_sketch")).alias("machines"),
    ]


def distinct_orders_between(sketches_df: DataFrame, start: Day, end: Day) -> DataFrame:
    """Return one row of estimated distinct order and machine counts from ``start`` to ``end``, inclusive."""
    return sketches_df.filter(
        F.col("payment_date").between(day_column(start), day_column(end))
    ).agg(*_distinct_count_estimates())


def distinct_orders_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct order and machine counts per day, per week and overall."""
    grain = (
        F.when(F.isnotnull("payment_date"), "day")
        .when(F.isnotnull("week"), "week")
        .otherwise("all")
    )
    with_week_df = sketches_df.withColumn("week", week_start("payment_date"))
    rollup_df = with_week_df.rollup("week", "payment_date").agg(
        *_distinct_count_estimates()
    )
    period_start = F.coalesce("payment_date", "week")
    return rollup_df.select(
        grain.alias("grain"), period_start.alias("period_start"), "orders", "machines"
    )


def order_value_quantiles(orders_df: DataFrame) -> DataFrame:
    """Estimate the ``QUANTILES`` of sale price, per machine and fleet-wide."""
    priced_df = shipped_orders(orders_df).filter(F.isnotnull("price_eur"))
    estimates = F.percentile_approx(
        "price_eur", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles_df = group_by_machine_and_fleet(priced_df).agg(
        F.count("*").alias("cnt"), estimates.alias("estimates")
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return quantiles_df.select("machine_code", "cnt", *quantile_cols)


def weekly_best_sellers(orders_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products with at least ``min_share`` of each week's orders using a frequent-items sketch.

    The threshold is lowered by the sketch's error bound to avoid false negatives, so products just below may appear.
    """
    error_bound = 2 / TRACKED_PRODUCTS
    if min_share <= 2 * error_bound:
        raise ValueError(f"min_share must be above {2 * error_bound:.4f}")
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("product_name"),
        F.lit(TRACKED_PRODUCTS),
        F.lit(TRACKED_PRODUCTS),
    )
    weekly_df = (
        named_products(dated_sales(orders_df))
        .groupBy(week_start("order_date").alias("week_start"))
        .agg(frequent_items.alias("frequent"), F.count("*").alias("week_orders"))
    )
    products_df = weekly_df.select(
        "week_start",
        F.inline("frequent").alias("product_name", "orders"),
        "week_orders",
    )
    return products_df.filter(
        F.col("orders") >= (min_share - error_bound) * F.col("week_orders")
    )
