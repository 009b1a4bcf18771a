"""Dashboard summary views, read from saved files only: the sales overview, stock cards and data freshness."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.functions.clock import to_aware_datetime
from lanebook.jobs.stock import saved_stock
from lanebook.operators.sales import sales_overview
from lanebook.operators.stock import nest_stock, with_freshness
from lanebook.schemas import TIMESTAMP, LONG
from lanebook.sources.warehouse import Warehouse


def load_overview(warehouse: Warehouse, now: dt.datetime | None = None) -> DataFrame:
    """Return one row with ``has_book``, the sales overview, ``stock_rows``, ``last_refresh`` and ``stale``.

    Read-only. A missing order book is treated as empty, and a missing or unreadable refresh time as never refreshed.
    """
    has_book = F.lit(warehouse.book.version().number > 0).alias("has_book")
    stock_row_count, refreshed_at = saved_stock(warehouse)
    overview = sales_overview(warehouse.scan_book()).select(has_book, "*")
    return _with_last_refresh(
        overview.withColumn("stock_rows", F.lit(stock_row_count).cast(LONG)),
        refreshed_at,
        now,
    )


def load_stock_cards(warehouse: Warehouse, now: dt.datetime | None = None) -> DataFrame:
    """Return the saved stock as one card per machine, with ``last_refresh`` and ``stale``."""
    return _with_last_refresh(
        nest_stock(warehouse.stock.read()), saved_stock(warehouse).refreshed_at, now
    )


def _with_last_refresh(
    df: DataFrame, refreshed_at: dt.datetime | None, now: dt.datetime | None
) -> DataFrame:
    with_refresh_time = df.withColumn(
        "refreshed_at", F.lit(refreshed_at).cast(TIMESTAMP)
    )
    with_stale_flag = with_freshness(with_refresh_time, F.lit(to_aware_datetime(now)))
    return with_stale_flag.withColumnRenamed("refreshed_at", "last_refresh").drop(
        "age_seconds"
    )
