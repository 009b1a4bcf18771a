"""Merge responses from several overlapping fetch windows per refresh, with later windows taking precedence.

Rather than applying the fetch windows sequentially, the job sorts each order's versions by fetch window once and
derives the inserts and updates for all windows together.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanebook.jobs.quarantine import ingest_orders
from lanebook.operators.keyed import last_per_key
from lanebook.operators.orders import ARRIVAL_ORDER, page_arrivals
from lanebook.schemas import ORDER_FIELDS
from lanebook.scratch import materialize, scratch_scope
from lanebook.sources.pages import scan_page_files
from lanebook.sources.raw_store import PAGES
from lanebook.sources.warehouse import Warehouse

WINDOW = ["batch_seq", "request_id"]


def merge_windows(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Upsert orders from all response files in ``input_dir``, regardless of date; save and return a merge log.

    For each fetch window, the log counts the orders ``received``, inserted, updated and not superseded by a later
    window (``kept_orders``), plus the store's resulting size. Unreadable responses are quarantined.
    """
    store = warehouse.raw_store
    with warehouse.exclusive(), scratch_scope(warehouse.spark):
        pages = scan_page_files(warehouse.spark, input_dir)
        incoming = page_arrivals(ingest_orders(warehouse, pages))
        candidates = materialize(
            last_per_key(incoming, ["order_key", *WINDOW], ["page_no", *ARRIVAL_ORDER])
        )
        order = F.struct(*ORDER_FIELDS)
        version_window = Window.partitionBy("order_key").orderBy(*WINDOW)
        stored = store.lookup(candidates).select("order_key", order.alias("stored"))
        previous_version = F.coalesce(F.lag(order).over(version_window), "stored")
        merge_flags = {
            "changes": order != previous_version,
            "kept": F.lead(order).over(version_window).isNull(),
        }
        outcomes = materialize(
            candidates.join(stored, "order_key", "left")
            .withColumns(merge_flags)
            .drop("stored")
        )
        initial_count = store.size()
        store.upsert(outcomes.filter("kept"), source=PAGES)
        return warehouse.save(
            "reports/fetch_windows", _build_merge_log(pages, outcomes, initial_count)
        )


def _build_merge_log(
    pages: DataFrame, outcomes: DataFrame, initial_count: int
) -> DataFrame:
    with_empty_windows = outcomes.unionByName(
        pages.select(*WINDOW), allowMissingColumns=True
    )
    window_counts = materialize(
        with_empty_windows.groupBy(*WINDOW).agg(
            F.count("order_key").alias("received"),
            (F.count("order_key") - F.count("changes")).alias("new_orders"),
            F.count_if("changes").alias("changed_orders"),
            F.count_if("kept").alias("kept_orders"),
        )
    )
    # Compute the running total in two stages, so that the unpartitioned window sees only one row per refresh.
    refresh_counts = window_counts.groupBy("batch_seq").agg(
        F.sum("new_orders").alias("added")
    )
    refresh_offset = (
        F.sum("added").over(Window.orderBy("batch_seq"))
        - F.col("added")
        + initial_count
    )
    running_inserts = F.sum("new_orders").over(
        Window.partitionBy("batch_seq").orderBy("request_id")
    )
    with_offsets = window_counts.join(
        refresh_counts.select("batch_seq", refresh_offset.alias("before")), "batch_seq"
    )
    return with_offsets.select(
        *window_counts.columns,
        (F.col("before") + running_inserts).alias("total_orders")
    )
