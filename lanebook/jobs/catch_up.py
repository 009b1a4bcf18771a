"""Apply a backlog of refreshes as if they had run sequentially.

Each refresh starts from the high-water mark left by the previous one, and the mark can even move backwards
when the latest orders are re-dated. Running the refreshes sequentially would scan the store once per refresh.
Instead, this job uses fixed-point iteration: it estimates every refresh's start date, computes all the resulting
high-water marks at once, and repeats until the start dates converge. Each iteration corrects the first wrong
start date, so the result is exact; two iterations are usually enough.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions import vendor
from lanebook.operators import orders
from lanebook.operators.keyed import last_per_key, scalar_aggregate
from lanebook.schemas import DATE
from lanebook.scratch import materialize
from lanebook.session import run_concurrently
from lanebook.sources.warehouse import Warehouse


def catch_up(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Apply the feed's refreshes to the raw store in order; return upserted, skipped and new counts per refresh."""
    with warehouse.exclusive():
        store = warehouse.raw_store.read()
        refreshes, stored_counts = run_concurrently(
            warehouse.spark,
            lambda: materialize(_get_pending_refreshes(feed)),
            lambda: materialize(
                store.groupBy(vendor.stated_date().alias("date")).count()
            ),
        )
        candidates = materialize(_get_upsert_candidates(feed, refreshes, store))
        end_dates = [refresh.today for refresh in refreshes.orderBy("step").collect()]

        previous_start_dates, start_dates = None, [dt.date.min] * len(end_dates)
        while start_dates != previous_start_dates:
            previous_start_dates, outcomes = start_dates, _simulate_upserts(
                candidates, start_dates
            )
            start_dates = _infer_start_dates(
                outcomes, stored_counts, refreshes, len(end_dates)
            )

        if end_dates:
            upserts = last_per_key(
                candidates.filter(_is_in_refresh_range(start_dates)),
                ["order_key"],
                ["step"],
            )
            warehouse.raw_store.upsert(upserts, fetched_through=end_dates[-1])
        return _build_refresh_report(
            outcomes,
            start_dates,
            scalar_aggregate(stored_counts, F.zeroifnull(F.sum("count"))),
        )


def _get_pending_refreshes(feed: DataFrame) -> DataFrame:
    """Return ``today`` and ``step`` per pending refresh. There are few enough rows for an unpartitioned window."""
    refresh_dates = feed.groupBy("batch_seq").agg(
        orders.last_fetch_date().alias("today")
    )
    return refresh_dates.withColumn(
        "step", F.row_number().over(Window.orderBy("batch_seq"))
    )


def _get_upsert_candidates(
    feed: DataFrame, refreshes: DataFrame, store: DataFrame
) -> DataFrame:
    """Return the latest version of each order per refresh, left-joined to the date of its ``stored`` version."""
    latest = last_per_key(
        orders.feed_arrivals(feed), ["order_key", "batch_seq"], orders.ARRIVAL_ORDER
    )
    with_dates = latest.withColumns(
        {"paid_on": vendor.payment_date(), "date": vendor.stated_date()}
    )
    stored = store.select(
        "order_key", F.struct(vendor.stated_date().alias("date")).alias("stored")
    )
    return with_dates.join(refreshes, "batch_seq").join(stored, "order_key", "left")


def _refresh_start_date(start_dates: list[dt.date]) -> Column:
    return F.element_at(
        F.split(F.lit(",".join(map(str, start_dates))), ","), F.col("step")
    ).cast(DATE)


def _is_in_refresh_range(start_dates: list[dt.date]) -> Column:
    return F.coalesce(
        F.col("paid_on").between(_refresh_start_date(start_dates), F.col("today")),
        F.lit(False),
    )


def _simulate_upserts(candidates: DataFrame, start_dates: list[dt.date]) -> DataFrame:
    """Flag the candidates upserted under ``start_dates`` as ``taken`` and add each prior version as ``replaced``."""
    prior_steps_window = (
        Window.partitionBy("order_key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_upserted = F.last(
        F.when(F.col("taken"), F.struct("date")), ignorenulls=True
    ).over(prior_steps_window)
    return candidates.withColumn("taken", _is_in_refresh_range(start_dates)).withColumn(
        "replaced", F.coalesce(last_upserted, "stored")
    )


def _infer_start_dates(
    outcomes: DataFrame, stored_counts: DataFrame, refreshes: DataFrame, num_steps: int
) -> list[dt.date]:
    """Compute each refresh's start date from the order counts per date just before it would run."""
    count_deltas = F.array(
        F.struct("date", F.lit(1).alias("count")),
        F.struct("replaced.date", F.lit(-1).alias("count")),
    )
    net_changes = (
        outcomes.filter("taken")
        .select((F.col("step") + 1).alias("step"), F.inline(count_deltas))
        .unionByName(stored_counts.withColumn("step", F.lit(1)))
        .filter(F.isnotnull("date") & (F.col("step") <= num_steps))
        .groupBy("date", "step")
        .agg(F.sum("count").alias("count"))
    )
    date_window = Window.partitionBy("date").orderBy("step")
    running_counts = net_changes.withColumns(
        {
            "held": F.sum("count").over(date_window),
            "until": F.lead(F.col("step") - 1, default=num_steps).over(date_window),
        }
    )
    high_water_marks = (
        running_counts.filter(F.col("held") > 0)
        .select("date", F.explode(F.sequence("step", "until")).alias("step"))
        .groupBy("step")
        .agg(F.max("date").alias("mark"))
    )
    since = orders.refresh_start(orders.resume_date(F.col("mark")), F.col("today"))
    start_date_rows = (
        refreshes.join(high_water_marks, "step", "left").select("step", since).collect()
    )
    return [start_date for _, start_date in sorted(start_date_rows)]


def _build_refresh_report(
    outcomes: DataFrame, start_dates: list[dt.date], initial_count: Column
) -> DataFrame:
    is_upserted = F.col("taken")
    counts = outcomes.groupBy(
        "batch_seq", _refresh_start_date(start_dates).alias("since"), "today"
    ).agg(
        F.count_if(is_upserted).alias("taken"),
        F.count_if(~is_upserted).alias("skipped"),
        F.count_if(is_upserted & F.isnull("replaced")).alias("new_orders"),
    )
    running_totals = counts.withColumn(
        "total_orders", F.sum("new_orders").over(Window.orderBy("batch_seq"))
    )
    return running_totals.withColumn(
        "total_orders", F.col("total_orders") + initial_count
    )
