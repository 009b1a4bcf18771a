"""Helpers shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from lanebook.operators.stock import stock_view
from lanebook.schemas import BOOK_COLUMNS
from lanebook.sources.inputs import load
from lanebook.sources.warehouse import Warehouse


def warehouse_with_store(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse seeded with a copy of the raw store in ``data_dir``."""
    warehouse = Warehouse.temporary(spark)
    warehouse.raw_store.replace(load(spark, data_dir, "raw_store"))
    return warehouse


def read_book_with_keys(warehouse: Warehouse) -> DataFrame:
    """Read the published order book, including each row's raw store key."""
    return warehouse.book.read().select("order_key", *BOOK_COLUMNS)


def load_stock_view(
    spark: SparkSession, data_dir: str, book: DataFrame | None = None
) -> DataFrame:
    """Load current stock with machine labels and trailing seven-day sales.

    Sales come from ``book`` if provided, otherwise from the order book in ``data_dir``.
    """
    book = load(spark, data_dir, "order_book") if book is None else book
    return stock_view(
        load(spark, data_dir, "stock_feed"),
        book,
        load(spark, data_dir, "machine_locations"),
    )
