"""Import historical orders from spreadsheet exports and JSON raw store files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.jobs.publish import publish_companions, update_book, write_book
from lanebook.jobs.quarantine import quarantine_rows, quarantine_malformed_lines
from lanebook.operators import book
from lanebook.schemas import EXPORT_FIELDS
from lanebook.scratch import materialize, scratch_scope
from lanebook.session import run_concurrently
from lanebook.sources.exports import select_valid_records, scan_exports
from lanebook.sources.json_store import merge_store_files, find_malformed_store_files
from lanebook.sources.warehouse import Warehouse


def read_exports(
    warehouse: Warehouse, export_dir: str, fields: Sequence[str] = EXPORT_FIELDS
) -> DataFrame:
    """Read the valid records from all order exports in a directory and quarantine malformed lines."""
    lines = scan_exports(warehouse.spark, export_dir, fields)
    quarantine_malformed_lines(warehouse, lines)
    return select_valid_records(lines)


def consolidate_exports(
    warehouse: Warehouse,
    export_dir: str,
    locations: DataFrame,
    *,
    with_csv: bool = True
) -> DataFrame:
    """Overwrite the order book with a directory's deduplicated exports and return the ``consolidation_report``."""
    with warehouse.exclusive(), scratch_scope(warehouse.spark):
        lines = scan_exports(warehouse.spark, export_dir, book.BOOK_FIELDS)
        consolidated = book.normalize_exports(
            book.deduplicate_exports(select_valid_records(lines)), locations
        )
        run_concurrently(
            warehouse.spark,
            lambda: write_book(warehouse, consolidated, with_csv=with_csv),
            lambda: quarantine_malformed_lines(warehouse, lines),
        )
        return book.consolidation_report(warehouse.book.read())


def add_export_history(
    warehouse: Warehouse,
    exports: DataFrame,
    locations: DataFrame,
    *,
    with_csv: bool = True
) -> None:
    """Publish the order book from the raw store, adding orders found only in the exports.

    The exports are persisted as the warehouse's export history, so later refreshes retain them. Vendor rows take
    precedence on conflict. Export rows with no matching vendor row and no payment time are quarantined.
    """
    with warehouse.exclusive(), scratch_scope(warehouse.spark):
        export_orders = materialize(
            book.normalize_exports(book.deduplicate_exports(exports))
        )
        undated_orders = book.find_export_only_orders(
            export_orders.filter(F.isnull("payment_time")),
            book.normalize_orders(warehouse.raw_store.read()),
        )
        quarantine_rows(
            warehouse, "undated_exports", undated_orders, book.EXPORT_POSITION
        )
        warehouse.export_history.replace(book.valid_orders(export_orders))
        update_book(warehouse, locations)
        publish_companions(warehouse, with_csv=with_csv)


def import_json_stores(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the raw store with the orders in JSON store files and return the names of malformed files."""
    with warehouse.exclusive():
        _, malformed_files = run_concurrently(
            warehouse.spark,
            lambda: warehouse.raw_store.replace(merge_store_files(files)),
            lambda: quarantine_rows(
                warehouse,
                "store_files",
                find_malformed_store_files(files),
                ["file_name"],
            ),
        )
        return malformed_files
