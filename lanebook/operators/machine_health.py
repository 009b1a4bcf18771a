"""Machine health checks on the book: jammed lanes, inactive or relocated machines, and daily sales anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions.clock import SECONDS_PER_HOUR, seconds_between, time_bucket
from lanebook.functions.measures import FAILED, SHIPPED, is_shipped
from lanebook.functions.text import zero_pad
from lanebook.functions.vendor import LANE_WIDTH
from lanebook.operators.book import shipped_orders, valid_orders
from lanebook.operators.keyed import scalar_aggregate
from lanebook.operators.sequences import find_runs
from lanebook.operators.series import dense_daily_series
from lanebook.schemas import MONEY

LANE_KEYS = ["machine_code", "cargo_lane"]


def shipment_attempts(book: DataFrame) -> DataFrame:
    """Return shipped or ``failed`` rows with a known lane. Lanes are zero-padded so that 7 and 007 match."""
    attempts = book.filter(
        F.col("shipping_status").isin(SHIPPED, FAILED) & (F.col("cargo_lane") != "")
    )
    padded_lane = zero_pad(F.col("cargo_lane"), LANE_WIDTH)
    return attempts.withColumns(
        {"cargo_lane": padded_lane, "failed": F.col("shipping_status") == FAILED}
    )


def lane_failure_streaks(book: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return runs of consecutive failures per lane, with the total amount paid during each run."""
    attempts = shipment_attempts(valid_orders(book))
    runs = find_runs(
        attempts, LANE_KEYS, F.col("payment_time"), F.col("failed"), sums=["price_eur"]
    )
    return runs.filter(F.col("value") & (F.col("rows") >= min_failures)).select(
        *LANE_KEYS,
        F.col("first").alias("started_at"),
        F.col("last").alias("ended_at"),
        F.col("rows").alias("failures"),
        F.zeroifnull("price_eur").cast(MONEY).alias("amount"),
        F.isnull("next_first").alias("ongoing"),
    )


def machine_silent_periods(book: DataFrame, threshold_hours: int = 72) -> DataFrame:
    """Return periods longer than ``threshold_hours`` in which a machine shipped nothing.

    If a machine is still inactive, ``next_sale`` is null and the period ends at the book's latest payment.
    """
    threshold_seconds = threshold_hours * SECONDS_PER_HOUR
    # A qualifying gap cannot fit in a threshold-sized bucket, so each bucket's first and last sale are enough.
    buckets = (
        valid_orders(shipped_orders(book))
        .groupBy("machine_code", time_bucket(F.col("payment_time"), threshold_seconds))
        .agg(
            F.min("payment_time").alias("first_sale"),
            F.max("payment_time").alias("last_sale"),
        )
    )
    next_sale = F.lead("first_sale").over(
        Window.partitionBy("machine_code").orderBy("first_sale")
    )
    period_end = F.coalesce("next_sale", scalar_aggregate(book, F.max("payment_time")))
    return (
        buckets.select("machine_code", "last_sale", next_sale.alias("next_sale"))
        .withColumn("silent_seconds", seconds_between(F.col("last_sale"), period_end))
        .filter(F.col("silent_seconds") > threshold_seconds)
    )


def machine_location_history(book: DataFrame) -> DataFrame:
    """Return the periods each machine spent at one location. A relocation often explains a change in sales."""
    located_orders = valid_orders(book).filter(F.col("location") != "")
    with_revenue = located_orders.withColumn(
        "rev", F.when(is_shipped(), F.col("price_eur"))
    )
    return find_runs(
        with_revenue,
        ["machine_code"],
        F.col("payment_time"),
        F.col("location"),
        sums=["rev"],
    ).select(
        "machine_code",
        F.col("run_no").cast("int").alias("period_no"),
        F.col("value").alias("location"),
        F.col("first").alias("first_time"),
        F.col("last").alias("last_time"),
        F.col("rows").alias("order_lines"),
        F.zeroifnull("rev").cast(MONEY).alias("rev"),
    )


def unusual_sales_days(book: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Return machine-days whose order count is far from the same-weekday median of the previous four weeks.

    The ``score`` is the difference divided by the approximate Poisson standard deviation, ``sqrt(expected + 1)``.
    """
    machine_window = Window.partitionBy("machine_code").orderBy("order_date")
    series = dense_daily_series(book).withColumn(
        "has_sold", F.max("cnt").over(machine_window) > 0
    )
    # Treat days before a machine's first sale as null rather than zero, which leaves the median undefined.
    observed_count = F.when(F.col("has_sold"), F.col("cnt"))
    lagged_counts = [
        F.lag(observed_count, 7 * weeks).over(machine_window) for weeks in (1, 2, 3, 4)
    ]
    median = (
        sum(lagged_counts) - F.least(*lagged_counts) - F.greatest(*lagged_counts)
    ) / 2
    return (
        series.select("machine_code", "order_date", "cnt", median.alias("expected"))
        .withColumn(
            "score", (F.col("cnt") - F.col("expected")) / F.sqrt(F.col("expected") + 1)
        )
        .filter(F.abs("score") >= min_score)
        .withColumn("direction", F.when(F.col("score") > 0, "spike").otherwise("drop"))
    )
