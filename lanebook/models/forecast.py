"""A week-ahead forecast of daily units per machine and product.

The forecast is a level times a weekday factor. The level is an exponentially weighted mean of the
product's daily units. Per-product sales are too sparse to estimate weekly seasonality, so the factor is fitted
on all the machine's orders and shrunk towards the fleet's seasonality when those are also sparse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.functions.measures import total
from lanebook.operators.book import dated_sales, days_before_latest, named_products
from lanebook.operators.keyed import join_null_safe, scalar_aggregate
from lanebook.operators.stock import MACHINE_PRODUCT_KEYS
from lanebook.scratch import materialize

HORIZON_DAYS = 7
BASELINE_DAYS = 28
HALF_LIFE_DAYS = 14

# Weight of the fleet-wide seasonality prior, as an equivalent number of a machine's own orders.
FLEET_PRIOR_ORDERS = 30

_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)


def forecast_demand(book: DataFrame, held_out_days: int = 0) -> DataFrame:
    """Forecast the seven days after the cutoff for each product that a machine sold in the 28 days up to it.

    The cutoff is ``held_out_days`` before the book's latest day, and later sales never leak into
    ``forecast_qty``. They are returned as ``actual_qty``, alongside the simple 28-day mean as ``baseline_qty``.
    """
    daily_sales = materialize(
        named_products(dated_sales(book))
        .groupBy(*MACHINE_PRODUCT_KEYS, "order_date")
        .agg(total("quantity").alias("qty"), F.count("*").alias("cnt"))
        .withColumn("cutoff", days_before_latest(book, held_out_days))
        .withColumn("age", F.datediff("cutoff", "order_date"))
    )
    history = daily_sales.filter(F.col("age") >= 0)
    products = history.groupBy(*MACHINE_PRODUCT_KEYS, "cutoff").agg(
        F.sum(F.col("qty") * F.pow(F.lit(_DECAY), "age")).alias("weighted_qty"),
        (
            F.sum(F.when(F.col("age") < BASELINE_DAYS, F.col("qty"))) / BASELINE_DAYS
        ).alias("baseline_qty"),
    )
    forecast_dates = F.sequence(
        F.date_add("cutoff", 1), F.date_add("cutoff", HORIZON_DAYS)
    )
    level = F.greatest("weighted_qty", F.lit(0)) / F.col("weighted_days")
    holdout = daily_sales.filter(F.col("age") < 0)
    actuals = holdout.select(
        *MACHINE_PRODUCT_KEYS, F.col("order_date").alias("forecast_date"), "qty"
    )
    return (
        join_null_safe(
            products.filter(F.isnotnull("baseline_qty")),
            _compute_weekday_seasonality(history),
            ["machine_code"],
        )
        .withColumn("forecast_date", F.explode(forecast_dates))
        .join(actuals, [*MACHINE_PRODUCT_KEYS, "forecast_date"], "left")
        .select(
            *MACHINE_PRODUCT_KEYS,
            "forecast_date",
            (level * F.get("weekday_factors", F.weekday("forecast_date"))).alias(
                "forecast_qty"
            ),
            "baseline_qty",
            F.zeroifnull("qty").alias("actual_qty"),
        )
    )


def _compute_weekday_seasonality(history: DataFrame) -> DataFrame:
    """Compute each machine's seven ``weekday_factors`` and the total decay weight of the days since it opened."""
    weekday_counts = [
        total(F.when(F.weekday("order_date") == day, F.col("cnt"))) for day in range(7)
    ]
    fleet_shares = scalar_aggregate(
        history,
        F.array(*[F.try_divide(count, F.sum("cnt")) for count in weekday_counts]),
    )
    days_open = F.greatest(F.max("age") + 1, F.lit(7))
    machines = history.groupBy("machine_code").agg(
        F.array(*weekday_counts).alias("by_weekday"),
        F.sum("cnt").alias("orders"),
        ((1 - F.pow(F.lit(_DECAY), days_open)) / (1 - _DECAY)).alias("weighted_days"),
    )
    factors = F.zip_with(
        "by_weekday",
        "fleet_shares",
        lambda count, fleet_share: 7
        * (count + FLEET_PRIOR_ORDERS * fleet_share)
        / (F.col("orders") + FLEET_PRIOR_ORDERS),
    )
    with_fleet_shares = machines.withColumn("fleet_shares", fleet_shares)
    return with_fleet_shares.select(
        "machine_code", "weighted_days", factors.alias("weekday_factors")
    )


def forecast_scores(forecast: DataFrame) -> DataFrame:
    """Return one row of forecast and baseline squared errors, scaled so high-volume products do not dominate."""
    forecast_error, baseline_error = (
        F.sum(
            (
                (F.col(prediction_col) - F.col("actual_qty"))
                / (1 + F.abs("baseline_qty"))
            )
            ** 2
        )
        for prediction_col in ("forecast_qty", "baseline_qty")
    )
    return forecast.agg(
        forecast_error.alias("forecast_error"),
        baseline_error.alias("baseline_error"),
        (1 - F.try_divide(forecast_error, baseline_error)).alias("improvement"),
    )
