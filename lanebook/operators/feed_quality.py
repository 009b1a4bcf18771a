"""Data quality checks for the vendor feed: invalid orders, missing pages, corrections and late-arriving data."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions import vendor
from lanebook.functions.clock import business_date, to_local_timestamp
from lanebook.functions.measures import sum_money
from lanebook.functions.numbers import is_number
from lanebook.functions.text import is_null_or_empty, matching_condition_names
from lanebook.operators.book import latest_day, normalize_orders, shipped_orders
from lanebook.operators.orders import latest_orders
from lanebook.operators.sequences import find_runs
from lanebook.schemas import LONG, MONEY, ORDER_FIELDS, RAW_ORDER
from lanebook.sources.parallelism import with_pushdown_barrier

# Pagination limits: pages per request and orders per page.
MAX_PAGES = 60
PAGE_SIZE = 50

_PRICES = ["spzj", "zfje", "ddzj"]


def find_invalid_orders(feed: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the unmodified feed rows that the book would drop or fill with defaults, with their ``faults``."""
    known_machines = locations.select(
        F.col("machine_code").alias("jqbh"), F.lit(True).alias("listed")
    )
    non_numeric_conditions = [
        (F.col(name) != "") & ~is_number(name) for name in [*_PRICES, "spsl"]
    ]
    faults = matching_condition_names(
        {
            "no_key": vendor.order_key() == "",
            "bad_time": vendor.payment_time().isNull(),
            "future_time": vendor.payment_time() > to_local_timestamp("fetched_at"),
            "unknown_machine": F.isnull("listed"),
            "no_product": is_null_or_empty("extend2"),
            "no_price": F.concat_ws("", *_PRICES) == "",
            "bad_number": reduce(or_, non_numeric_conditions),
            "unknown_status": vendor.known_status().isNull(),
        }
    )
    checked = feed.join(known_machines, "jqbh", "left").select(
        *feed.columns, with_pushdown_barrier(faults).alias("faults")
    )
    return checked.filter(F.size("faults") > 0)


def page_fetch_completeness(decoded_pages: DataFrame) -> DataFrame:
    """Return the vendor-reported total, the count of distinct orders received and the ``outcome`` per request."""
    entries = (
        decoded_pages.select(
            "*", F.posexplode_outer("content.data").alias("row_no", "entry")
        )
        .withColumn("order", F.from_json("entry", RAW_ORDER))
        .select("*", "order.uuid", "order.ddbh")
    )
    has_order = F.isnotnull("row_no")
    requests = entries.groupBy("request_id").agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.count_if(F.zeroifnull("row_no") == 0).alias("responses"),
        F.count_distinct(F.when(has_order, F.col("page_no"))).alias("pages"),
        F.max(F.col("content.total").try_cast(LONG)).alias("total"),
        F.count_distinct(F.when(has_order, vendor.order_key())).alias("received"),
    )
    outcome = (
        F.when(F.isnull("total"), "unanswered")
        .when(F.col("received") >= F.col("total"), "complete")
        .when(F.col("total") > MAX_PAGES * PAGE_SIZE, "capped")
        .otherwise("incomplete")
    )
    return requests.withColumn("outcome", outcome)


def refetch_plan(decoded_pages: DataFrame) -> DataFrame:
    """Return the retry action for each incomplete request.

    A window over the page limit must be split. If entire pages are missing, fetching those ``missing_pages``
    is enough. Otherwise the request was unanswered or pagination skipped orders, so the window is retried.
    """
    received_pages = (
        decoded_pages.filter(
            (F.size("content.data") > 0) & F.col("page_no").between(1, MAX_PAGES)
        )
        .groupBy("request_id")
        .agg(F.collect_set("page_no").alias("delivered"))
    )
    expected = F.filter(
        F.sequence(F.lit(1), F.lit(MAX_PAGES)),
        lambda page: (page - 1) * PAGE_SIZE < F.col("total"),
    )
    action = (
        F.when(F.col("outcome") == "capped", "split_window")
        .when(F.size("missing_pages") > 0, "fetch_pages")
        .otherwise("repeat_window")
    )
    return (
        page_fetch_completeness(decoded_pages)
        .filter(F.col("outcome") != "complete")
        .join(received_pages, "request_id", "left")
        .withColumn("missing_orders", F.col("total") - F.col("received"))
        .withColumn(
            "missing_pages",
            F.array_except(expected, F.coalesce("delivered", F.array())),
        )
        .select(
            "request_id",
            "window_start",
            "window_end",
            "missing_orders",
            "missing_pages",
            action.alias("action"),
        )
    )


def order_change_history(feed: DataFrame) -> DataFrame:
    """Return every version of each order with its validity period and changed fields (SCD Type 2)."""
    keyed_feed = feed.withColumn("order_key", vendor.order_key())
    versions = find_runs(
        keyed_feed,
        ["order_key"],
        F.struct("arrival_id", "fetched_at"),
        F.struct(*ORDER_FIELDS),
    )
    is_update = F.col("run_no") > 1
    change_conditions = {
        name: is_update
        & ~F.col(f"value.{name}").eqNullSafe(F.col(f"previous_value.{name}"))
        for name in ORDER_FIELDS
    }
    return versions.select(
        "order_key",
        F.col("run_no").cast("int").alias("version_no"),
        "first.arrival_id",
        "value.showchzt",
        "value.spzj",
        F.col("first.fetched_at").alias("valid_from"),
        F.col("next_first.fetched_at").alias("valid_to"),
        matching_condition_names(change_conditions).alias("changed_fields"),
    )


def order_arrival_lateness(feed: DataFrame, store: DataFrame) -> DataFrame:
    """Count new orders by days from payment to first arrival, with the share each refresh overlap would cover."""
    days_late = F.datediff(business_date("fetched_at"), vendor.payment_date())
    received = feed.select(
        vendor.order_key().alias("order_key"),
        "arrival_id",
        days_late.alias("days_late"),
    )
    stored_keys = store.select("order_key", F.lit(True).alias("stored"))
    first_arrivals = (
        received.unionByName(stored_keys, allowMissingColumns=True)
        .groupBy("order_key")
        .agg(
            F.min_by("days_late", "arrival_id").alias("days_late"),
            F.max("stored").alias("stored"),
        )
        .filter(F.isnull("stored") & F.isnotnull("days_late"))
    )
    # Aggregating leaves one row per days_late value, so the unpartitioned window is small.
    counts = first_arrivals.groupBy("days_late").agg(F.count("*").alias("orders"))
    running_window = Window.orderBy("days_late")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumn(
        "covered_share",
        F.sum("orders").over(running_window) / F.sum("orders").over(total_window),
    )


def revenue_restatements(store: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the already reported machine-days whose order count or revenue ``arrivals`` would change."""
    incoming = latest_orders(arrivals).select("order_key", *ORDER_FIELDS)
    replaced_keys = (
        arrivals.select("order_key").distinct().withColumn("replaced", F.lit(True))
    )
    stored_sales = shipped_orders(normalize_orders(store)).join(
        replaced_keys, "order_key", "left"
    )
    incoming_sales = shipped_orders(normalize_orders(incoming)).withColumn(
        "incoming", F.lit(True)
    )
    in_old_book = F.isnull("incoming")
    in_new_book = F.isnull("replaced")
    price = F.col("price_eur")
    daily_totals = (
        stored_sales.unionByName(incoming_sales, allowMissingColumns=True)
        .groupBy("order_date", "machine_code")
        .agg(
            F.count_if(in_old_book).alias("old_cnt"),
            F.count_if(in_new_book).alias("new_cnt"),
            sum_money(F.when(in_old_book, price)).alias("old_rev"),
            sum_money(F.when(in_new_book, price)).alias("new_rev"),
        )
        .withColumn("rev_change", (F.col("new_rev") - F.col("old_rev")).cast(MONEY))
    )
    is_reported = F.col("order_date") <= latest_day(normalize_orders(store)).scalar()
    return daily_totals.filter(
        is_reported
        & ((F.col("old_cnt") != F.col("new_cnt")) | (F.col("rev_change") != 0))
    )
