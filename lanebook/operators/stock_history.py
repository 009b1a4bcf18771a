"""Stock history analysis: refills, losses, stockouts and the causes of failed shipments.

Each machine and product code has at most one reading per refresh, so window partitions are bounded by the
number of refreshes. Sales are matched to readings using running totals to avoid range joins.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanebook.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    business_date,
    seconds_elapsed,
    to_local_timestamp,
)
from lanebook.functions.measures import FAILED
from lanebook.operators.book import dated_sales, shipped_orders, valid_orders
from lanebook.operators.keyed import join_null_safe, scalar_aggregate
from lanebook.operators.sequences import as_of_join, sum_between, sum_between_dates
from lanebook.operators.stock import (
    MACHINE_PRODUCT_KEYS,
    SLOT_KEYS,
    classify_stock,
    stock_readings,
)
from lanebook.scratch import materialize

# Lost revenue is estimated from the product's average hourly revenue over this many days before a stockout.
USUAL_SALES_DAYS = 28


def observations(raw: DataFrame) -> DataFrame:
    """Return the readings with a non-null machine code and product code, which can be tracked over time."""
    return stock_readings(raw.filter(F.isnotnull("jqbh") & F.isnotnull("spbh")))


def counted_observations(raw: DataFrame) -> DataFrame:
    """Return the observations with a non-null ``remaining`` quantity."""
    return observations(raw).filter(F.isnotnull("remaining"))


def slot_history_window() -> WindowSpec:
    """Return a window partitioned by machine and product code, ordered from oldest to newest refresh."""
    return Window.partitionBy(*SLOT_KEYS).orderBy("batch_seq")


def stock_intervals(readings: DataFrame, book: DataFrame, keys: list[str]) -> DataFrame:
    """Pair consecutive readings per key as ``opening`` and ``closing`` stock, with the units ``sold`` in between."""
    history_window = Window.partitionBy(*keys).orderBy("batch_seq")
    closed_at = to_local_timestamp("fetched_at")
    pairs = readings.select(
        *dict.fromkeys([*keys, *MACHINE_PRODUCT_KEYS]),
        "batch_seq",
        "fetched_at",
        F.lag("remaining").over(history_window).alias("opening"),
        F.col("remaining").alias("closing"),
        F.lag(closed_at).over(history_window).alias("opened_at"),
        closed_at.alias("closed_at"),
    )
    intervals = materialize(pairs.filter(F.isnotnull("opening")))
    sales = sales_events_for_intervals(intervals, book)
    with_sales = sum_between(
        intervals, sales, MACHINE_PRODUCT_KEYS, F.col("opened_at"), F.col("closed_at")
    )
    return with_sales.withColumnRenamed("value", "sold")


def sales_events_for_intervals(intervals: DataFrame, book: DataFrame) -> DataFrame:
    """Return sales after the earliest interval start, as events with a ``time`` and the quantity as ``value``."""
    is_after_start = F.col("payment_time") > scalar_aggregate(
        intervals, F.min("opened_at")
    )
    sales = shipped_orders(book).filter(F.isnotnull("product_name") & is_after_start)
    return sales.withColumnsRenamed({"payment_time": "time", "quantity": "value"})


def stock_movements(raw: DataFrame, book: DataFrame) -> DataFrame:
    """Return stock changes not explained by sales, classified as a refill if positive and a loss if negative."""
    unexplained = F.col("sold") + F.col("closing") - F.col("opening")
    movement = F.when(unexplained > 0, "refill").otherwise("loss")
    intervals = stock_intervals(counted_observations(raw), book, SLOT_KEYS).select(
        *SLOT_KEYS, "batch_seq", "opening", "closing", "sold"
    )
    return intervals.withColumns(
        {"unexplained": unexplained, "movement": movement}
    ).filter(unexplained != 0)


def refill_visits(raw: DataFrame, book: DataFrame) -> DataFrame:
    """Detect refills per machine and refresh, with the units added and the number of products that had sold out.

    Units added are the stock increase plus sales during the interval. Sales are keyed by name, so codes that share
    a name are grouped to avoid double counting. Negative stock counts as 0.
    """
    opening, closing = (
        F.sum(F.greatest(col_name, F.lit(0))) for col_name in ("opening", "closing")
    )
    products = (
        stock_intervals(counted_observations(raw), book, SLOT_KEYS)
        .groupBy(
            *MACHINE_PRODUCT_KEYS,
            F.when(F.isnull("product_name"), F.col("product_code")),
            "batch_seq",
        )
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            opening.alias("opening"),
            (
                closing - opening + F.max_by("sold", F.struct("opened_at", "closed_at"))
            ).alias("added"),
        )
    )
    visits = (
        products.filter(F.col("added") > 0)
        .groupBy("machine_code", "batch_seq")
        .agg(
            F.min("fetched_at").alias("seen_at"),
            F.count("*").alias("products"),
            F.sum("added").alias("units_added"),
            F.count_if(F.col("opening") == 0).alias("were_sold_out"),
        )
    )
    previous_visit_at = F.lag("seen_at").over(
        Window.partitionBy("machine_code").orderBy("batch_seq")
    )
    return visits.withColumn(
        "hours_since_last",
        seconds_elapsed(previous_visit_at, "seen_at") / SECONDS_PER_HOUR,
    )


def stock_list_changes(raw: DataFrame) -> DataFrame:
    """Detect products ``added``, ``removed`` or ``renamed`` between a machine's consecutive stock snapshots.

    Each refresh overwrites the stock view, so this is the only record of why a product left it or lost its sales.
    """
    batch_window = Window.partitionBy("machine_code").orderBy("batch_seq")
    readings = materialize(
        observations(raw).select(*SLOT_KEYS, "batch_seq", "product_name")
    )
    snapshots = (
        readings.select("machine_code", "batch_seq")
        .distinct()
        .withColumns(
            {
                "list_before": F.lag("batch_seq").over(batch_window),
                "list_after": F.lead("batch_seq").over(batch_window),
            }
        )
    )
    flagged = join_null_safe(
        readings, snapshots, ["machine_code", "batch_seq"]
    ).withColumns(
        {
            "is_new": ~F.equal_null(
                "list_before", F.lag("batch_seq").over(slot_history_window())
            ),
            "is_last": ~F.equal_null(
                "list_after", F.lead("batch_seq").over(slot_history_window())
            ),
            "name_before": F.lag("product_name").over(slot_history_window()),
        }
    )

    def build_change(
        kind: str, condition: Column, batch_col: str, old_name: Column, new_name: Column
    ) -> Column:
        fields = {
            "batch_seq": F.col(batch_col),
            "change": F.lit(kind),
            "old_name": old_name,
            "new_name": new_name,
        }
        return F.when(
            condition,
            F.struct(*[value.alias(field) for field, value in fields.items()]),
        )

    name = F.col("product_name")
    previous_name = F.col("name_before")
    null_name = F.lit(None)
    is_renamed = (
        F.isnotnull("list_before") & ~F.col("is_new") & ~name.eqNullSafe(previous_name)
    )
    changes = F.array(
        build_change("added", F.col("is_new"), "batch_seq", null_name, name),
        build_change("renamed", is_renamed, "batch_seq", previous_name, name),
        build_change("removed", F.col("is_last"), "list_after", name, null_name),
    )
    return flagged.select(*SLOT_KEYS, F.inline(changes)).filter(F.isnotnull("change"))


def capacity_audit(raw: DataFrame) -> DataFrame:
    """Find products with a misconfigured capacity, suggesting the maximum observed stock (``most_seen``) instead.

    Capacity is entered manually but drives low-stock thresholds and restock quantities. The ``finding`` is
    ``missing``, ``exceeded`` (stock above capacity) or ``oversized`` (stock stayed below half despite a refill).
    Only readings since the last capacity change are considered.
    """
    changes_next = F.lead(F.struct("capacity")).over(slot_history_window()) != F.struct(
        "capacity"
    )
    later_changes = F.count_if("changes_next").over(
        Window.partitionBy(*SLOT_KEYS).orderBy(F.desc("batch_seq"))
    )
    stock_increased = F.col("remaining") > F.lag("remaining").over(
        slot_history_window()
    )
    products = (
        counted_observations(raw)
        .withColumn("changes_next", changes_next)
        .withColumn("later_changes", later_changes)
        .filter(F.col("later_changes") == 0)
        .withColumn("has_risen", stock_increased)
        .groupBy(*SLOT_KEYS)
        .agg(
            F.max_by("capacity", "batch_seq").alias("capacity"),
            F.max("remaining").alias("most_seen"),
            F.count_if("has_risen").alias("refills"),
        )
    )
    finding = (
        F.when(F.zeroifnull("capacity") <= 0, "missing")
        .when(F.col("most_seen") > F.col("capacity"), "exceeded")
        .when(
            (F.col("refills") > 0) & (F.col("most_seen") < F.col("capacity") / 2),
            "oversized",
        )
    )
    return products.withColumn("finding", finding).filter(F.isnotnull("finding"))


def stockout_episodes(
    raw: DataFrame, book: DataFrame, baseline_days: int = USUAL_SALES_DAYS
) -> DataFrame:
    """Return each run of readings at exactly 0, with its ``hours`` and ``lost_revenue`` at the baseline sales rate."""
    is_out_of_stock = F.col("remaining") == 0
    # Gaps and islands: readings in the same stockout share a running count of non-zero readings.
    with_episode_id = counted_observations(raw).withColumns(
        {
            "spell": F.count_if(~is_out_of_stock).over(slot_history_window()),
            "next_fetched_at": F.lead("fetched_at").over(slot_history_window()),
        }
    )
    episodes = materialize(
        with_episode_id.filter(is_out_of_stock)
        .groupBy(*SLOT_KEYS, "spell")
        .agg(
            F.min("batch_seq").alias("first_batch_seq"),
            F.min_by("product_name", "batch_seq").alias("product_name"),
            F.min_by("fetched_at", "batch_seq").alias("started_at"),
            F.max_by("next_fetched_at", "batch_seq").alias("ended_at"),
            F.max_by("fetched_at", "batch_seq").alias("last_seen_at"),
            F.count("*").alias("readings"),
        )
    )
    baseline_end = F.date_sub(business_date("started_at"), 1)
    baseline_cutoff = F.date_sub(baseline_end, baseline_days)
    sales = (
        dated_sales(book)
        .filter(
            F.isnotnull("product_name")
            & (F.col("order_date") > scalar_aggregate(episodes, F.min(baseline_cutoff)))
        )
        .withColumnsRenamed({"order_date": "time", "price_eur": "value"})
    )
    hours = (
        seconds_elapsed("started_at", F.coalesce("ended_at", "last_seen_at"))
        / SECONDS_PER_HOUR
    )
    return sum_between_dates(
        episodes, sales, MACHINE_PRODUCT_KEYS, baseline_cutoff, baseline_end
    ).select(
        *SLOT_KEYS,
        "first_batch_seq",
        "product_name",
        "started_at",
        "ended_at",
        "readings",
        hours.alias("hours"),
        (hours / (baseline_days * HOURS_PER_DAY) * F.col("value").cast("double")).alias(
            "lost_revenue"
        ),
    )


def stock_at_failed_orders(raw: DataFrame, book: DataFrame) -> DataFrame:
    """As-of join each failed shipment to its last known stock reading and report whether the lane was empty."""
    output_cols = ["order_number", "payment_time", *MACHINE_PRODUCT_KEYS]
    failed_orders = (
        valid_orders(book)
        .filter(F.col("shipping_status") == FAILED)
        .select(*output_cols)
    )
    readings = raw.filter(
        F.isnotnull("jqbh") & F.isnotnull("spmc") & F.isnotnull("kcsl")
    ).select(
        F.col("jqbh").alias("machine_code"),
        F.col("spmc").alias("product_name"),
        to_local_timestamp("fetched_at").alias("time"),
        F.struct("arrival_id", "kcsl", "fetched_at").alias("value"),
    )
    remaining = F.col("value.kcsl")
    cause = (
        F.when(remaining.isNull(), "unknown")
        .when(remaining <= 0, "empty")
        .otherwise("stocked")
    )
    return as_of_join(
        failed_orders.withColumn("time", F.col("payment_time")),
        readings,
        MACHINE_PRODUCT_KEYS,
    ).select(
        *output_cols,
        remaining.alias("remaining"),
        F.col("value.fetched_at").alias("observed_at"),
        cause.alias("cause"),
    )


def stock_levels(raw: DataFrame) -> DataFrame:
    """Return every observation with its ``stock_level``. Null quantities become 0."""
    return classify_stock(observations(raw).fillna(0, ["remaining", "capacity"]))


def level_changes(levels: DataFrame) -> DataFrame:
    """Return observations whose level differs from ``previous_level``, which defaults to ok for the first reading."""
    with_previous = levels.withColumn(
        "previous_level", F.lag("stock_level", default="ok").over(slot_history_window())
    )
    return with_previous.filter(F.col("stock_level") != F.col("previous_level"))
