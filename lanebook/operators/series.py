"""Time series of revenue (``rev``) and order count (``cnt``) by hour, day and week."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions.clock import HOURS_PER_DAY, OptionalDay, date_spine, week_start
from lanebook.functions.measures import (
    is_shipped,
    machine_label,
    sum_money,
    shipped_revenue,
    total,
)
from lanebook.operators.book import (
    dated_sales,
    machine_dimension,
    order_lines,
    orders_on_day,
    shipped_orders,
)
from lanebook.operators.keyed import scalar_aggregate
from lanebook.operators.sales import group_by_machine_and_fleet
from lanebook.schemas import DATE, LONG, MONEY

GRAINS = ("day", "week")
METRICS = {"revenue": "rev", "orders": "cnt"}

# Available and default trend chart ranges, in days.
TREND_RANGES = (7, 14, 21, 30)
DEFAULT_TREND_DAYS = 21


def _measures() -> list[Column]:
    return [sum_money().alias("rev"), F.count("*").alias("cnt")]


def _subtotals() -> list[Column]:
    return [sum_money("rev").alias("rev"), total("cnt").alias("cnt")]


def daily_sales(orders_df: DataFrame) -> DataFrame:
    """Aggregate fleet-wide revenue and order count by sale date. Sales with a null date form one row."""
    return shipped_orders(orders_df).groupBy("order_date").agg(*_measures())


def daily_machine_sales(orders_df: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by sale date and machine."""
    return (
        dated_sales(orders_df).groupBy("order_date", "machine_code").agg(*_measures())
    )


def daily_machine_activity(orders_df: DataFrame) -> DataFrame:
    """Aggregate ``order_lines`` of any status, shipped order count and shipped revenue by date and machine."""
    return orders_df.groupBy("order_date", "machine_code").agg(
        F.count("*").alias("order_lines"),
        F.count_if(is_shipped()).alias("cnt"),
        shipped_revenue().alias("rev"),
    )


def sales_dates(orders_df: DataFrame) -> DataFrame:
    """Return the distinct sale dates in ascending order."""
    return dated_sales(orders_df).select("order_date").distinct().orderBy("order_date")


def dense_daily_series(orders_df: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Return one row per machine and date in the sales period, zero-filling dates without sales.

    The period runs from the first sale through the last one or ``today``, whichever is later.
    """
    return _fill_missing_dates(orders_df, _sales_period(orders_df, today)).filter(
        F.isnotnull("order_date")
    )


def last_n_days(
    orders_df: DataFrame,
    days: int,
    today: dt.date | None = None,
    machines_df: DataFrame | None = None,
) -> DataFrame:
    """Return the last ``days`` dates of the dense series, aggregating only the orders in that range.

    Pass a precomputed machine dimension as ``machines_df`` to avoid scanning for machines without sales.
    """
    period = _sales_period(orders_df, today, days)
    recent_df = shipped_orders(orders_df).filter(F.col("order_date") >= period["first"])
    fleet_df = (
        machine_dimension(orders_df) if machines_df is None else machines_df
    ).select("machine_code", "location")
    return _fill_missing_dates(
        recent_df.unionByName(fleet_df, allowMissingColumns=True), period
    ).filter(F.isnotnull("order_date"))


def nest_series(orders_df: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Nest the dense series into one document per machine, with aligned ``dates``, ``rev`` and ``cnt`` arrays."""
    point = F.when(
        F.isnotnull("order_date"),
        F.struct(F.col("order_date").alias("dates"), "rev", "cnt"),
    )
    return (
        _fill_missing_dates(orders_df, _sales_period(orders_df, today))
        .groupBy("machine_code", "label")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select("machine_code", "label", "points.dates", "points.rev", "points.cnt")
    )


def _sales_period(
    orders_df: DataFrame, today: dt.date | None, last_days: int | None = None
) -> Column:
    """Return a struct of the series' ``first`` and ``last`` dates, or null if there are no dated sales."""
    first_sale_date = F.min("order_date")
    end_date = F.greatest(F.max("order_date"), F.lit(today).cast(DATE))
    start_date = (
        first_sale_date
        if last_days is None
        else F.greatest(first_sale_date, F.date_sub(end_date, last_days - 1))
    )
    period = F.struct(start_date.alias("first"), end_date.alias("last"))
    return scalar_aggregate(
        dated_sales(orders_df), F.when(first_sale_date.isNotNull(), period)
    )


def _fill_missing_dates(orders_df: DataFrame, period: Column) -> DataFrame:
    """Build the dense series, plus null-date rows that preserve machines without any dates.

    Each of a machine's sale dates generates zero rows for the gap before it, and the last one also for
    the gap after it. The zero rows are generated within the partition, so they need no join or shuffle.
    """
    sale_date = F.when(is_shipped(), F.col("order_date")).alias("sale_date")
    daily_df = (
        orders_df.groupBy("machine_code", "location", sale_date)
        .agg(sum_money().alias("rev"), F.sum(order_lines(orders_df)).alias("cnt"))
        .repartition("machine_code")
        .groupBy("machine_code", "sale_date")
        .agg(*_subtotals(), F.max("location").alias("location"))
    )
    machine_window = Window.partitionBy("machine_code").orderBy("sale_date")
    unbounded_window = machine_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    date_ranges_df = daily_df.withColumns(
        {
            "label": machine_label(F.max("location").over(unbounded_window)),
            "idle_since": F.date_add(F.lag("sale_date").over(machine_window), 1),
            "is_last": F.lead("sale_date").over(machine_window).isNull(),
        }
    ).withColumn("period", period)

    start_date = F.greatest("idle_since", "period.first")
    end_date = F.when(F.col("is_last"), F.col("period.last")).otherwise(
        F.col("sale_date")
    )
    is_sale_date = F.col("order_date") == F.col("sale_date")
    return date_ranges_df.withColumn(
        "order_date", F.explode_outer(date_spine(start_date, end_date))
    ).select(
        "order_date",
        "machine_code",
        "label",
        F.when(is_sale_date, F.col("rev")).otherwise(0).alias("rev"),
        F.when(is_sale_date, F.col("cnt")).otherwise(0).alias("cnt"),
    )


def weekly_series(series_df: DataFrame) -> DataFrame:
    """Aggregate a dense daily series into Monday-to-Sunday weeks. Partial weeks have fewer ``days``."""
    grouped = series_df.groupBy(
        week_start("order_date").alias("week_start"), "machine_code"
    )
    return grouped.agg(F.count("*").cast("int").alias("days"), *_subtotals())


def like_for_like_growth(weekly_df: DataFrame) -> DataFrame:
    """Break down each full week's revenue change by machines that sold in both weeks, started or stopped.

    The fleet total also changes when machines open, pause or close; ``growth`` excludes those machines.
    """
    previous_week = F.lag(F.struct("rev", "cnt")).over(
        Window.partitionBy("machine_code").orderBy("week_start")
    )
    paired_df = (
        weekly_df.filter(F.col("days") == 7)
        .withColumn("before", previous_week)
        .filter(F.isnotnull("before"))
    )
    is_active = F.col("cnt") > 0
    was_active = F.col("before.cnt") > 0
    rev_change = F.col("rev") - F.col("before.rev")
    like_for_like_change = sum_money(F.when(is_active & was_active, rev_change))
    return paired_df.groupBy("week_start").agg(
        sum_money("rev").alias("rev"),
        sum_money("before.rev").alias("previous_rev"),
        like_for_like_change.alias("same_machines"),
        sum_money(F.when(~was_active, rev_change)).alias("started_machines"),
        sum_money(F.when(~is_active, rev_change)).alias("stopped_machines"),
        F.try_divide(
            like_for_like_change.cast("double"),
            sum_money(F.when(is_active, F.col("before.rev"))),
        ).alias("growth"),
    )


def with_fleet_total(series_df: DataFrame, *period_cols: str) -> DataFrame:
    """Aggregate a series by ``period_cols`` and machine, adding a fleet total for each period."""
    return group_by_machine_and_fleet(series_df, *period_cols).agg(*_subtotals())


def sales_trend(
    orders_df: DataFrame,
    today: dt.date,
    last_days: int | None = DEFAULT_TREND_DAYS,
    grains: Sequence[str] = GRAINS,
    machines_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the trailing ``last_days`` of the dense series at each grain, per machine and fleet-wide.

    The date filter is applied before weekly aggregation, so both grains have the same totals.
    """
    period_starts = {"day": F.col("order_date"), "week": week_start("order_date")}
    if not grains or not set(grains) <= set(period_starts):
        raise ValueError(f"grains must be among {GRAINS}, got {grains!r}")
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), period_starts[grain].alias("period_start")
        )
        for grain in grains
    ]
    series_df = (
        dense_daily_series(orders_df, today)
        if last_days is None
        else last_n_days(orders_df, last_days, today, machines_df)
    )
    return with_fleet_total(
        series_df.select("*", F.inline(F.array(*periods))), "grain", "period_start"
    )


def select_metric(series_df: DataFrame, metric: str) -> DataFrame:
    """Replace the ``METRICS`` columns with a single ``value`` column holding the selected metric."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}, got {metric!r}")
    return series_df.withColumn("value", F.col(METRICS[metric])).drop(*METRICS.values())


def hourly_sales(orders_df: DataFrame) -> DataFrame:
    """Aggregate fleet-wide revenue and order count by date and the stored ``hour`` column."""
    return dated_sales(orders_df).groupBy("order_date", "hour").agg(*_measures())


def nest_hourly(orders_df: DataFrame) -> DataFrame:
    """Build one document per sale date with 24-element ``orders`` and ``revenue`` arrays and their totals.

    Sales with a null or out-of-range hour are excluded from the arrays and totals, but their date still appears.
    """
    is_valid_hour = F.col("hour").between(0, HOURS_PER_DAY - 1)
    map_entry = F.when(is_valid_hour, F.struct("hour", F.struct("cnt", "rev")))
    daily_df = (
        hourly_sales(orders_df)
        .groupBy("order_date")
        .agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("by_hour"),
            total(F.when(is_valid_hour, F.col("cnt"))).alias("total_orders"),
            sum_money(F.when(is_valid_hour, F.col("rev"))).alias("total_revenue"),
        )
    )

    def build_hourly_array(measure: str, default: Column) -> Column:
        hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
        return F.transform(
            hours,
            lambda hour: F.coalesce(
                F.try_element_at("by_hour", hour)[measure], default
            ),
        )

    return daily_df.select(
        "order_date",
        build_hourly_array("cnt", F.lit(0).cast(LONG)).alias("orders"),
        build_hourly_array("rev", F.lit(0).cast(MONEY)).alias("revenue"),
        "total_orders",
        "total_revenue",
    )


def dense_hourly_series(orders_df: DataFrame) -> DataFrame:
    """Return 24 hourly rows per sale date, zero-filling hours without sales."""
    exploded_hours = F.posexplode(F.arrays_zip("orders", "revenue")).alias(
        "hour", "slot"
    )
    return (
        nest_hourly(orders_df)
        .select("order_date", exploded_hours)
        .select(
            "order_date",
            "hour",
            F.col("slot.orders").alias("cnt"),
            F.col("slot.revenue").alias("rev"),
        )
    )


def hourly_day_total(orders_df: DataFrame, day: OptionalDay = None) -> DataFrame:
    """Return the totals of the 24 hourly buckets for ``day`` (default: the latest sale date)."""
    hourly_df = nest_hourly(orders_on_day(dated_sales(orders_df), day))
    return hourly_df.select("order_date", "total_orders", "total_revenue")
