"""The raw store: the latest unmodified vendor record for each order, from which the order book can be rebuilt.

A refresh writes only changed orders, each with its previous version. Downstream tables can therefore read
changes incrementally and retract the previous version without a separate lookup.
"""

import datetime as dt
from collections import Counter
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanebook.functions import vendor
from lanebook.operators.keyed import last_per_key
from lanebook.operators.orders import ARRIVAL_ORDER, latest_orders
from lanebook.schemas import (
    DATE,
    INT,
    LONG,
    ORDER_FIELDS,
    RAW_ORDER,
    RAW_STORE,
    TEXT,
    build_schema,
)
from lanebook.scratch import materialize, scratch_scope
from lanebook.sources.keyed_table import KeyedTable
from lanebook.sources.tables import READER_GRACE_SECONDS

# Order ingestion sources. Each has its own sequence of arrival IDs.
FEED, PAGES = "feed", "pages"

STORED_ORDER = build_schema(
    RAW_STORE,
    source=TEXT,
    batch_seq=LONG,
    arrival_id=LONG,
    row_no=INT,
    stated_on=DATE,
    displaced=RAW_ORDER,
)


class Changes(NamedTuple):
    """Before and after images of keyed raw orders changed between two revisions. New orders have no before image."""

    before: DataFrame
    after: DataFrame


class RawStore:
    """A keyed store of raw orders at ``path``. Reads as empty until first written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grace_seconds: float = READER_GRACE_SECONDS,
    ):
        self.spark = spark
        self.table = KeyedTable(
            spark, path, STORED_ORDER, "order_key", ["stated_on"], grace_seconds
        )

    def revision(self) -> int:
        """Return the current revision number, which increments with each change to the store."""
        return self.table.note("revision", 0)

    def size(self) -> int:
        """Return the number of orders, using the per-date counts saved with each revision."""
        return sum(self._orders_by_date().values())

    def high_water_mark(self) -> dt.date | None:
        """Return the latest vendor-reported order date, using the saved per-date counts."""
        return max(
            map(dt.date.fromisoformat, filter(None, self._orders_by_date())),
            default=None,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each order key."""
        orders = self.table.read()
        if fetched_through := self.table.note("fetched_through"):
            orders = orders.withColumn(
                "fetched_through", F.lit(fetched_through).cast(DATE)
            )
        return orders

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored orders matching the order keys in ``keys_df``, which should be materialized.

        Only the key and date columns are scanned across the whole base. The base is sorted by date, so filtering
        on the matched dates enables data skipping for the remaining columns.
        """
        index_df = self.table.base(self.table.files.version()).select(
            "order_key", "stated_on"
        )
        matched_df = index_df.join(
            keys_df.select("order_key"), "order_key", "left_semi"
        )
        dates, has_null_dates = matched_df.agg(
            F.collect_set("stated_on"), F.max(F.isnull("stated_on"))
        ).first()
        date_filter = F.col("stated_on").isin(
            [F.lit(date.isoformat()).cast(DATE) for date in dates]
        )
        return self.table.lookup(
            keys_df,
            date_filter | F.isnull("stated_on") if has_null_dates else date_filter,
        )

    def changes_since(self, revision: int | None) -> Changes | None:
        """Return the changes after ``revision``, or ``None`` if history is unavailable and a full read is needed."""
        updates_df = self.table.saved_since(revision)
        if updates_df is None:
            return None
        if self.revision() - revision > 1:
            history_df = updates_df.withColumnRenamed("displaced", "was")
            updates_df = last_per_key(
                history_df,
                ["order_key"],
                ["revision"],
                displaced=F.min_by("was", "revision"),
            )
        changed_df = updates_df.filter(_is_changed())
        return Changes(
            changed_df.filter(F.isnotnull("displaced")).select(
                "order_key", "displaced.*"
            ),
            changed_df,
        )

    def replace(self, orders: DataFrame) -> None:
        """Overwrite the store with ``orders``, which must have one row per key."""
        dated_df = orders.withColumn("stated_on", vendor.stated_date()).drop(
            "displaced"
        )
        self.table.replace(
            dated_df, partial(_update_date_counts, {}), fetched_through=None
        )

    def upsert(
        self,
        orders: DataFrame,
        fetched_through: dt.date | None = None,
        source: str = FEED,
        **progress: Any,
    ) -> None:
        """Upsert the new or changed rows in ``orders``, which must have one row per key. Nothing is deleted."""
        self._merge(orders, _is_changed(), fetched_through, source, progress)

    def upsert_newer(
        self,
        incoming_df: DataFrame,
        fetched_through: dt.date | None = None,
        source: str = FEED,
        **progress: Any,
    ) -> None:
        """Upsert each incoming order that is new or arrived after its stored version.

        The result is the same however the input is batched, ordered or replayed. Arrival IDs are not comparable
        across sources, so the later refresh takes precedence, and ties are resolved in favor of ``PAGES``.
        """

        def is_after_stored(*order_cols: str) -> Column:
            return F.struct(*order_cols) > F.struct(
                *[f"stored.{name}" for name in order_cols]
            )

        is_newer_in_source = F.when(
            F.col("source") == F.col("stored.source"), is_after_stored(*ARRIVAL_ORDER)
        )
        is_newer = F.isnull("stored.arrival_id") | is_newer_in_source.otherwise(
            is_after_stored("batch_seq", "source")
        )
        self._merge(
            latest_orders(incoming_df), is_newer, fetched_through, source, progress
        )

    def _orders_by_date(self) -> dict[str, int]:
        """Return the saved per-date counts. Release 0.1 stores have none and are rewritten once to backfill them."""
        metadata = self.table.files.version().notes
        if metadata and "orders_by_date" not in metadata:
            self.replace(self.read())
            return self._orders_by_date()
        return metadata.get("orders_by_date", {})

    def _merge(
        self,
        orders: DataFrame,
        upsert_condition: Column,
        fetched_through: dt.date | None,
        source: str,
        metadata: dict,
    ) -> None:
        if fetched_through is not None:
            metadata["fetched_through"] = fetched_through.isoformat()
        orders = orders.withColumns(
            {"source": F.lit(source), "stated_on": vendor.stated_date()}
        )
        orders = orders.to(STORED_ORDER).drop("displaced")
        counts = self._orders_by_date()
        with scratch_scope(self.spark):
            if counts:
                incoming_df = materialize(orders)
                stored_position = F.struct("source", "batch_seq", *ARRIVAL_ORDER).alias(
                    "stored"
                )
                stored_df = self.lookup(incoming_df).select(
                    "order_key",
                    stored_position,
                    F.struct(*ORDER_FIELDS).alias("displaced"),
                )
                orders = incoming_df.join(stored_df, "order_key", "left").filter(
                    upsert_condition
                )
            self.table.upsert(orders, partial(_update_date_counts, counts), **metadata)


def _is_changed() -> Column:
    return ~F.struct(*ORDER_FIELDS).eqNullSafe(F.col("displaced"))


def _update_date_counts(counts: dict[str, int], saved: DataFrame) -> dict[str, Any]:
    """Return the order counts per ISO date after applying ``saved``, using '' for a null date.

    Collecting to the driver is safe because there is only one row per calendar date.
    """
    adjustments_df = saved.select("stated_on", F.lit(1).alias("orders"))
    if counts:
        previous_df = saved.filter(F.isnotnull("displaced")).select("displaced.*")
        adjustments_df = adjustments_df.union(
            previous_df.select(vendor.stated_date(), F.lit(-1))
        )
    net_changes = {
        date.isoformat() if date else "": delta
        for date, delta in adjustments_df.groupBy("stated_on").sum().collect()
    }
    return {"orders_by_date": Counter(counts) + Counter(net_changes)}
