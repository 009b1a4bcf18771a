"""Sales reports and the datasets for the dashboard and its shareable snapshot."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanebook.functions.clock import OptionalDay, business_today
from lanebook.jobs import snapshots
from lanebook.operators import book, sales, series
from lanebook.plans.shared import load_stock_view
from lanebook.scratch import create_scratch_folder
from lanebook.sources.inputs import load
from lanebook.sources.tables import VersionedOutput

# Default as-of timestamp, fixed so that reports are reproducible.
REPORT_TIME = dt.datetime(2026, 7, 16, 21, 30, tzinfo=dt.UTC)

DAILY_SALES_QUESTION = """
    SELECT order_date, count(*) AS cnt, coalesce(sum(price_eur), 0) AS rev
    FROM orders
    WHERE shipping_status = 'Goods Shipped'
    GROUP BY order_date
"""


def _load_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_book")


def day_sales_report(
    spark: SparkSession, data_dir: str, day: OptionalDay = None
) -> DataFrame:
    """Return one day's sales by machine and product, with machine subtotals and a grand total."""
    return sales.day_report(_load_book(spark, data_dir), day)


def day_machine_roster(
    spark: SparkSession, data_dir: str, day: OptionalDay = None
) -> DataFrame:
    """Return one day's units and revenue for every known machine, with zeros for machines without sales."""
    return sales.day_totals_for_all_machines(_load_book(spark, data_dir), day)


def day_product_totals(
    spark: SparkSession, data_dir: str, day: OptionalDay = None
) -> DataFrame:
    """Return one day's units and revenue per product across the fleet."""
    return sales.day_product_totals(_load_book(spark, data_dir), day)


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by date, machine and product, and rank each machine's best sellers."""
    return sales.rank_machine_products(
        sales.all_days_product_sales(_load_book(spark, data_dir))
    )


def fleet_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by fleet-wide units sold per date and add their display names."""
    totals_df = sales.all_days_product_totals(_load_book(spark, data_dir))
    return sales.rank_fleet_products(
        totals_df, load(spark, data_dir, "product_aliases")
    )


def day_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day view: totals and a sorted product array for each date and machine with sales."""
    return sales.nest_days(_load_book(spark, data_dir))


def machine_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts per machine over the full period, with a grand total."""
    return sales.machine_kpis(_load_book(spark, data_dir))


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by day of week for each machine and the fleet."""
    return sales.weekday_demand(_load_book(spark, data_dir))


def shipping_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts, units and amounts by shipping status to identify failed shipments."""
    return sales.status_summary(_load_book(spark, data_dir))


def book_sql_daily_sales(
    spark: SparkSession, data_dir: str, query: str = DAILY_SALES_QUESTION
) -> DataFrame:
    """Run a SQL query on ``orders`` and ``machines``, defaulting to daily shipped order counts and revenue."""
    orders_df = _load_book(spark, data_dir)
    return sales.run_book_sql(orders_df, book.machine_dimension(orders_df), query)


def daily_machine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and order counts per machine, without zero-filling dates that have no sales."""
    return series.daily_machine_sales(_load_book(spark, data_dir))


def dense_daily_series(
    spark: SparkSession, data_dir: str, now: dt.datetime = REPORT_TIME
) -> DataFrame:
    """Return zero-filled daily revenue and order counts per machine from the first sale through today."""
    return series.dense_daily_series(_load_book(spark, data_dir), business_today(now))


def weekly_machine_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue and order counts over the sales period for each machine and the fleet."""
    weekly_df = series.weekly_series(
        series.dense_daily_series(_load_book(spark, data_dir))
    )
    return series.with_fleet_total(weekly_df, "week_start", "days").select(
        *weekly_df.columns
    )


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week revenue growth, separating out machines that started or stopped selling."""
    return series.like_for_like_growth(
        series.weekly_series(series.dense_daily_series(_load_book(spark, data_dir)))
    )


def sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sales dates for the hourly view's date selector."""
    return series.sales_dates(_load_book(spark, data_dir))


def dense_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide order counts and revenue for all 24 hours of each sales date."""
    return series.dense_hourly_series(_load_book(spark, data_dir))


def hourly_day_total(
    spark: SparkSession, data_dir: str, day: OptionalDay = None
) -> DataFrame:
    """Return the total shown above the hourly chart for ``day``, defaulting to the latest sales date."""
    return series.hourly_day_total(_load_book(spark, data_dir), day)


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard summary: sales period, revenue, order count, fleet size and latest day."""
    return sales.sales_overview(_load_book(spark, data_dir))


def dashboard_day_cards(
    spark: SparkSession, data_dir: str, day: OptionalDay = None
) -> DataFrame:
    """Build one day's dashboard cards for each machine and the fleet, including best sellers."""
    return sales.day_cards(
        _load_book(spark, data_dir), load(spark, data_dir, "product_aliases"), day
    )


def dashboard_sales_trend(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime = REPORT_TIME,
    last_days: int | None = series.DEFAULT_TREND_DAYS,
    grain: str | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Return the sales trend for ``last_days`` (all days if ``None``), with both grains and metrics by default."""
    grains = [grain] if grain else series.GRAINS
    trend_df = series.sales_trend(
        _load_book(spark, data_dir), business_today(now), last_days, grains
    )
    return series.select_metric(trend_df, metric) if metric else trend_df


def dashboard_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide hourly order counts and revenue as 24-element arrays per sales date."""
    return series.nest_hourly(_load_book(spark, data_dir))


def machine_sales_chart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each machine's chart series to ``output`` as JSON and read the result back."""
    versioned_output = VersionedOutput(
        spark, output or create_scratch_folder(spark, "chart")
    )
    return snapshots.export_chart(versioned_output, _load_book(spark, data_dir))


def export_report_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stamp: dt.datetime = REPORT_TIME,
) -> DataFrame:
    """Write the report snapshot's four datasets to ``output`` as JSON and return the manifest."""
    versioned_output = VersionedOutput(
        spark, output or create_scratch_folder(spark, "snapshot")
    )
    load_stock = partial(load_stock_view, spark, data_dir)
    return snapshots.export_snapshot(
        versioned_output, _load_book(spark, data_dir), load_stock, stamp
    )
