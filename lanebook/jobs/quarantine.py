"""Quarantine invalid input for manual review."""

from pyspark.sql import DataFrame

from lanebook.operators.feed_quality import find_invalid_orders
from lanebook.scratch import materialize
from lanebook.sources.exports import select_malformed_lines
from lanebook.sources.pages import (
    parse_order_pages,
    parse_stock_pages,
    select_parsed_entries,
    select_unreadable_pages,
)
from lanebook.sources.parallelism import repartition_if_needed
from lanebook.sources.warehouse import Warehouse


def quarantine_rows(
    warehouse: Warehouse, table_name: str, df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Append rows to ``quarantine/<table_name>``, skipping keys already present, and return the full table."""
    table = warehouse.table(f"quarantine/{table_name}", df.schema)
    table.append(df.join(table.read(), key_columns, "left_anti"))
    return table.read()


def ingest_orders(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Parse raw orders from landed vendor responses and quarantine unreadable responses."""
    return _ingest_responses(warehouse, "order_pages", parse_order_pages(pages))


def ingest_stock(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Parse stock entries from landed vendor responses and quarantine unreadable responses."""
    return _ingest_responses(warehouse, "stock_pages", parse_stock_pages(pages))


def _ingest_responses(
    warehouse: Warehouse, table_name: str, parsed_pages: DataFrame
) -> DataFrame:
    parsed_pages = materialize(parsed_pages)
    quarantine_rows(
        warehouse,
        table_name,
        select_unreadable_pages(parsed_pages).distinct(),
        ["page_id"],
    )
    return select_parsed_entries(parsed_pages)


def quarantine_malformed_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Quarantine malformed export lines."""
    return quarantine_rows(
        warehouse,
        "export_lines",
        select_malformed_lines(lines),
        ["source_file", "line_no"],
    )


def quarantine_invalid_orders(
    warehouse: Warehouse, feed: DataFrame, locations: DataFrame
) -> DataFrame:
    """Quarantine invalid orders as received, with their validation errors listed in ``faults``."""
    return quarantine_rows(
        warehouse,
        "order_feed",
        find_invalid_orders(repartition_if_needed(feed, "arrival_id"), locations),
        ["arrival_id"],
    )
