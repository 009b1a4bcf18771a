"""Adapters that map the franchise fleet's sales and opening stock counts to the models' input schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.functions.clock import BUSINESS_ZONE, calendar_fields
from lanebook.schemas import BOOK, STOCK_FEED


def to_order_book(sales_df: DataFrame) -> DataFrame:
    """Convert order lines to the order book schema. The source has no prices, lanes or product numbers."""
    return sales_df.withColumns(calendar_fields(F.col("payment_time"))).to(BOOK)


def to_stock_feed(stock_counts_df: DataFrame) -> DataFrame:
    """Convert stock counts to a feed with one refresh per local midnight, using product names as product codes."""
    year, month, day = (
        date_part("stock_date") for date_part in (F.year, F.month, F.day)
    )
    return stock_counts_df.select(
        F.col("reading_id").alias("arrival_id"),
        F.unix_date("stock_date").alias("batch_seq"),
        F.make_timestamp_ltz(
            year, month, day, *map(F.lit, (0, 0, 0, BUSINESS_ZONE))
        ).alias("fetched_at"),
        F.col("machine_code").alias("jqbh"),
        F.col("product_name").alias("spbh"),
        F.col("product_name").alias("spmc"),
        F.col("opening").alias("kcsl"),
    ).to(STOCK_FEED)
