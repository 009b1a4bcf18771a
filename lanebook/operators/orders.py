"""Deduplication, upserts and incremental refresh logic for raw vendor orders."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.functions import vendor
from lanebook.functions.clock import as_date, business_date, date_spine
from lanebook.functions.measures import SHIPPED, sum_money
from lanebook.operators.keyed import last_per_key, scalar_aggregate
from lanebook.schemas import DATE

# Refresh policy: the start date for an empty store, the lookback in days from the high-water mark,
# and the number of days covered by each vendor request.
DEFAULT_SINCE = dt.date(2026, 5, 1)
OVERLAP_DAYS = 1
WINDOW_DAYS = 7

# Incoming orders are sorted by the delivery they arrived in, then by their position within it.
ARRIVAL_ORDER = ["arrival_id", "row_no"]

Day = Column | dt.date | str


class DateRange(NamedTuple):
    """The inclusive range of payment dates covered by a refresh."""

    since: Column
    today: Column


def day_column(day: Day) -> Column:
    """Convert a date parameter to a column. Raises ``ValueError`` for a malformed string."""
    return day if isinstance(day, Column) else F.lit(as_date(day))


def feed_arrivals(feed: DataFrame) -> DataFrame:
    """Return order feed rows with their ``order_key`` and ``ARRIVAL_ORDER`` columns."""
    return feed.withColumns({"order_key": vendor.order_key(), "row_no": F.lit(0)})


def page_arrivals(page_orders: DataFrame) -> DataFrame:
    """Return orders parsed from vendor responses with their ``order_key`` and ``ARRIVAL_ORDER`` columns."""
    return page_orders.withColumnRenamed("page_id", "arrival_id").withColumn(
        "order_key", vendor.order_key()
    )


def latest_orders(arrivals: DataFrame) -> DataFrame:
    """Return the latest record for each order, with the number of ``copies`` received."""
    return last_per_key(arrivals, ["order_key"], ARRIVAL_ORDER, copies=F.count("*"))


def upsert_orders(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``store`` by ``order_key``. ``changes`` must have one row per key."""
    unchanged = store.join(changes.select("order_key"), "order_key", "left_anti")
    return unchanged.unionByName(changes, allowMissingColumns=True).select(
        *store.columns
    )


def new_orders(store: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return incoming orders that are not in the store, with the refresh in which each first arrived."""
    detail_columns = ["ddbh", "jqbh", "zfsj", "showchzt"]
    projected = arrivals.select(
        "order_key", "batch_seq", *ARRIVAL_ORDER, *detail_columns
    )
    latest = last_per_key(
        projected, ["order_key"], ARRIVAL_ORDER, first_batch_seq=F.min("batch_seq")
    )
    unmatched = latest.join(store.select("order_key"), "order_key", "left_anti")
    return unmatched.select("order_key", "first_batch_seq", *detail_columns)


def high_water_mark(store: DataFrame) -> DataFrame:
    """Return a single row with the store's latest date as ``mark``, which is null if there is none."""
    return store.agg(F.max(vendor.stated_date()).alias("mark"))


def last_fetch_date() -> Column:
    """Return the business date of a group's latest ``fetched_at``, which is that refresh's ``today``."""
    return business_date(F.max("fetched_at"))


def resume_date(
    watermark: Column,
    overlap_days: int = OVERLAP_DAYS,
    default_since: Day = DEFAULT_SINCE,
) -> Column:
    """Return the date to resume from: ``overlap_days`` before ``watermark``, or ``default_since`` if it is null."""
    return F.coalesce(F.date_sub(watermark, overlap_days), day_column(default_since))


def refresh_start(since: Column, today: Column) -> Column:
    """Return the earlier of ``since`` and yesterday, so that a future-dated order cannot stall refreshes."""
    return F.least(since, F.date_sub(today, 1))


def refresh_range(
    watermark: Column,
    today: Day,
    since: Day | None = None,
    overlap_days: int = OVERLAP_DAYS,
    default_since: Day = DEFAULT_SINCE,
) -> DateRange:
    """Return the date range to refresh, from ``since`` (derived from ``watermark`` by default) through ``today``."""
    if since is None:
        since = resume_date(watermark, overlap_days, default_since)
    return DateRange(
        refresh_start(day_column(since), day_column(today)), day_column(today)
    )


def orders_between(raw_orders: DataFrame, start: Day, end: Day) -> DataFrame:
    """Return raw orders with a valid payment time dated between ``start`` and ``end``, inclusive."""
    return raw_orders.filter(
        vendor.payment_date().between(day_column(start), day_column(end))
    )


def incremental_slice(
    received: DataFrame,
    store: DataFrame,
    today: Day | None = None,
    since: Day | None = None,
    overlap_days: int = OVERLAP_DAYS,
    default_since: Day = DEFAULT_SINCE,
) -> DataFrame:
    """Filter ``received`` to ``refresh_range`` and add ``payment_date``, ``since`` and ``today`` columns.

    ``today`` defaults to the date of the latest fetch.
    """
    if today is None:
        today = scalar_aggregate(received, last_fetch_date())
    date_range = refresh_range(
        high_water_mark(store).scalar(), today, since, overlap_days, default_since
    )
    orders_in_range = orders_between(received, *date_range)
    return orders_in_range.withColumns(
        {"payment_date": vendor.payment_date(), **date_range._asdict()}
    )


def ingest_window_counts(raw_orders: DataFrame, since: Day, today: Day) -> DataFrame:
    """Count distinct orders in each weekly fetch window from ``since``, plus a window for yesterday and today."""
    windows = _fetch_windows(raw_orders, day_column(since), day_column(today))
    window_dates = date_spine(F.col("window_start"), F.col("window_end"))
    order_dates = raw_orders.select(
        vendor.order_key().alias("order_key"), vendor.payment_date().alias("day")
    )
    counts = (
        order_dates.join(windows.withColumn("day", F.explode(window_dates)), "day")
        .groupBy(*windows.columns)
        .agg(F.count_distinct("order_key").alias("orders"))
    )
    return windows.join(counts, windows.columns, "left").fillna(0, ["orders"])


def _fetch_windows(raw_orders: DataFrame, since: Column, today: Column) -> DataFrame:
    bounds = raw_orders.sparkSession.range(1).select(
        F.least(since, today).alias("since"), today.alias("today")
    )

    def build_window(start: Column) -> Column:
        end = F.least(F.date_add(start, WINDOW_DAYS - 1), "today")
        return F.struct(start.alias("window_start"), end.alias("window_end"))

    weekly_starts = F.sequence("since", "today", F.make_dt_interval(F.lit(WINDOW_DAYS)))
    starts = F.array_union(weekly_starts, F.array(F.date_sub("today", 1)))
    return bounds.select(F.inline(F.transform(starts, build_window)))


def refresh_summary(
    previous_count: int, new_store: DataFrame, today: dt.date | None
) -> DataFrame:
    """Summarise a refresh in one row: total and new order counts, and the book's date range and shipped revenue."""
    payment_date = vendor.payment_date()
    is_sale = payment_date.isNotNull() & (vendor.shipping_status() == SHIPPED)
    totals = new_store.select(
        payment_date.alias("date"), F.when(is_sale, vendor.price()).alias("earned")
    ).agg(
        F.count("*").alias("total_orders"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        sum_money("earned").alias("shipped_revenue"),
    )
    return totals.select(
        F.lit(today).cast(DATE).alias("fetched_through"),
        "total_orders",
        (F.col("total_orders") - previous_count).alias("new_orders"),
        "first_date",
        "last_date",
        "shipped_revenue",
    )
