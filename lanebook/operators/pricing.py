"""Price history and price elasticity of demand, derived from the book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.functions.clock import week_start
from lanebook.operators.book import (
    dated_sales,
    named_products,
    shipped_orders,
    valid_orders,
)
from lanebook.operators.keyed import join_null_safe
from lanebook.operators.sequences import find_runs
from lanebook.operators.stock import MACHINE_PRODUCT_KEYS
from lanebook.scratch import materialize


def product_price_history(book: DataFrame) -> DataFrame:
    """Return the constant-price periods for each machine and product, based on single-unit sales."""
    is_single_unit_sale = (F.col("quantity") == 1) & (F.col("price_eur") > 0)
    sales = named_products(valid_orders(shipped_orders(book))).filter(
        is_single_unit_sale
    )
    return find_runs(
        sales, MACHINE_PRODUCT_KEYS, F.col("payment_time"), F.col("price_eur")
    ).select(
        *MACHINE_PRODUCT_KEYS,
        F.col("run_no").cast("int").alias("period_no"),
        F.col("value").alias("price_eur"),
        F.col("previous_value").alias("previous_price"),
        F.col("first").alias("first_time"),
        F.col("last").alias("last_time"),
        F.col("rows").alias("cnt"),
    )


def price_elasticity(
    book: DataFrame, min_weeks: int = 4, min_log_price_range: float = 0.01
) -> DataFrame:
    """Fit a least-squares regression of log share of weekly units on log unit price for each product.

    Using the share controls for effects common to all products, such as seasonality or fleet growth.
    Coefficients are null for products with too few weeks of data or a nearly constant price.
    """
    sales = named_products(dated_sales(book)).filter(
        (F.col("quantity") > 0) & (F.col("price_eur") > 0)
    )
    grouped = sales.groupBy("product_name", week_start("order_date").alias("week"))
    weekly = materialize(
        grouped.agg(
            F.sum("quantity").alias("units"),
            F.sum("price_eur").cast("double").alias("paid"),
        )
    )
    weekly_totals = weekly.groupBy("week").agg(F.sum("units").alias("all_units"))
    observations = join_null_safe(weekly, weekly_totals, ["week"]).select(
        "product_name",
        F.log(F.col("paid") / F.col("units")).alias("log_price"),
        F.log(F.col("units") / F.col("all_units")).alias("log_share"),
    )
    can_fit = (F.count("*") >= min_weeks) & (
        F.max("log_price") - F.min("log_price") >= min_log_price_range
    )
    return observations.groupBy("product_name").agg(
        F.count("*").alias("weeks"),
        F.when(can_fit, F.regr_slope("log_share", "log_price")).alias("elasticity"),
        F.when(can_fit, F.regr_intercept("log_share", "log_price")).alias("intercept"),
    )
