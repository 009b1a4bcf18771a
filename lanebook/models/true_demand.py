"""Estimate unconstrained demand (demand in the absence of stockouts) and the capacity needed to cover it.

Sales understate demand whenever a lane is empty. Demand is modeled as a Poisson process, whose rate is
best estimated by sales per day *in stock*. Lost sales are that rate multiplied by the days out of stock.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.functions.clock import SECONDS_PER_DAY, business_date, seconds_between
from lanebook.functions.measures import total
from lanebook.operators.book import dated_sales, days_before_latest, named_products
from lanebook.operators.keyed import join_null_safe
from lanebook.operators.sequences import as_of_join
from lanebook.operators.stock import MACHINE_PRODUCT_KEYS
from lanebook.operators.stock_history import (
    counted_observations,
    observations,
    sales_events_for_intervals,
    stock_intervals,
)
from lanebook.scratch import materialize

# Weight of the product's fleet-wide prior rate, as an equivalent number of days in stock at the machine.
FLEET_PRIOR_DAYS = 1.0

SERVICE_LEVEL = 0.95


def unconstrained_demand(
    raw_stock: DataFrame, book: DataFrame, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Return units sold, estimated lost sales and demand per machine and product over the stock readings' period.

    ``suggested_capacity`` covers demand between consecutive refills of the machine at the given ``service_level``.
    A product's codes are aggregated per machine: it is sold out only when all of them are.
    """
    intervals = materialize(_time_in_stock(raw_stock, book))
    products = intervals.groupBy(*MACHINE_PRODUCT_KEYS).agg(
        F.sum("days").alias("observed_days"),
        F.sum("stocked_days").alias("stocked_days"),
        F.greatest(F.sum("sold"), F.lit(0)).alias("sold"),
    )
    fleet_rates = products.groupBy("product_name").agg(
        F.zeroifnull(F.try_divide(F.sum("sold"), F.sum("stocked_days"))).alias(
            "fleet_rate"
        )
    )
    rate = (F.col("sold") + FLEET_PRIOR_DAYS * F.col("fleet_rate")) / (
        F.col("stocked_days") + FLEET_PRIOR_DAYS
    )
    sold_out_days = F.greatest(F.col("observed_days") - F.col("stocked_days"), F.lit(0))
    demand_per_refill = rate * F.col("refill_days")
    capacity = F.ceil(
        demand_per_refill
        + NormalDist().inv_cdf(service_level) * F.sqrt(demand_per_refill)
    )
    return join_null_safe(
        join_null_safe(products, fleet_rates, ["product_name"]),
        _refill_intervals(intervals),
        ["machine_code"],
    ).select(
        *MACHINE_PRODUCT_KEYS,
        "observed_days",
        sold_out_days.alias("sold_out_days"),
        "sold",
        (rate * sold_out_days).alias("lost"),
        (F.col("sold") + rate * sold_out_days).alias("demand"),
        rate.alias("daily_demand"),
        "refill_days",
        capacity.alias("suggested_capacity"),
    )


def _time_in_stock(raw_stock: DataFrame, book: DataFrame) -> DataFrame:
    """Return the intervals between a product's consecutive readings, with their total ``days`` and ``stocked_days``."""
    readings = (
        named_products(counted_observations(raw_stock))
        .groupBy(*MACHINE_PRODUCT_KEYS, "batch_seq")
        .agg(
            F.sum(F.greatest("remaining", F.lit(0))).alias("remaining"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    intervals = materialize(
        stock_intervals(readings, book, MACHINE_PRODUCT_KEYS).filter(
            F.col("closed_at") > F.col("opened_at")
        )
    )
    sales = sales_events_for_intervals(intervals, book).withColumn(
        "value", F.col("time")
    )
    with_last_sale = as_of_join(
        intervals.withColumn("time", F.col("closed_at")), sales, MACHINE_PRODUCT_KEYS
    )
    # Assume a product that ended empty sold out at its last sale, and one that began empty was refilled midway on average.
    stocked_until = F.when(F.col("closing") > 0, F.col("closed_at")).otherwise(
        F.greatest("opened_at", "value")
    )
    stocked_share = F.when(F.col("opening") > 0, 1.0).otherwise(0.5)
    return with_last_sale.withColumns(
        {
            "days": seconds_between(F.col("opened_at"), F.col("closed_at"))
            / SECONDS_PER_DAY,
            "stocked_days": stocked_share
            * seconds_between(F.col("opened_at"), stocked_until)
            / SECONDS_PER_DAY,
        }
    )


def _refill_intervals(intervals: DataFrame) -> DataFrame:
    """Compute each machine's mean ``refill_days``, counting any refresh that shows a stock increase as a refill."""
    num_refills = F.count_distinct(
        F.when(F.col("closing") > F.col("opening"), F.col("batch_seq"))
    )
    observed_days = (
        seconds_between(F.min("opened_at"), F.max("closed_at")) / SECONDS_PER_DAY
    )
    return intervals.groupBy("machine_code").agg(
        (observed_days / F.greatest(num_refills, F.lit(1))).alias("refill_days")
    )


def evaluate_against_trial(
    raw_stock: DataFrame, book: DataFrame, trial_days: int
) -> DataFrame:
    """Compare pre-trial estimates with the demand observed during a final trial period without stockouts.

    For each machine and product listed in both periods, return the pre-trial ``daily_sales`` and estimated
    ``daily_demand``, and the ``trial_demand`` per day listed in the trial. Assumes one stock reading per day.
    """
    cutoff_date = days_before_latest(book, trial_days)
    reading_date = business_date("fetched_at")
    in_trial = reading_date > cutoff_date
    estimates = unconstrained_demand(
        raw_stock.filter(~in_trial), book.filter(F.col("order_date") <= cutoff_date)
    )
    listings = observations(raw_stock.filter(in_trial)).select(
        *MACHINE_PRODUCT_KEYS, reading_date.alias("order_date")
    )
    sales = (
        dated_sales(book).groupBy(*listings.columns).agg(total("quantity").alias("qty"))
    )
    trial_sales = listings.distinct().join(
        sales.filter(F.col("order_date") > cutoff_date), listings.columns, "left"
    )
    trial_demand = trial_sales.groupBy(*MACHINE_PRODUCT_KEYS).agg(
        F.avg(F.zeroifnull("qty")).alias("trial_demand")
    )
    daily_sales = (F.col("sold") / F.col("observed_days")).alias("daily_sales")
    comparison = estimates.join(trial_demand, MACHINE_PRODUCT_KEYS)
    return comparison.select(
        *MACHINE_PRODUCT_KEYS,
        "sold_out_days",
        daily_sales,
        "daily_demand",
        "trial_demand",
    )


def trial_scores(comparison: DataFrame) -> DataFrame:
    """Return one row with the relative bias and WAPE of raw sales and of the estimate against trial demand."""
    actual = F.col("trial_demand")
    errors = {
        "sales": F.col("daily_sales") - actual,
        "estimate": F.col("daily_demand") - actual,
    }
    return comparison.agg(
        *[
            F.try_divide(F.sum(error), F.sum(actual)).alias(f"{name}_bias")
            for name, error in errors.items()
        ],
        *[
            F.try_divide(F.sum(F.abs(error)), F.sum(actual)).alias(f"{name}_error")
            for name, error in errors.items()
        ],
    )
