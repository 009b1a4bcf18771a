"""Queries that consolidate and validate the spreadsheet exports."""

from pyspark.sql import DataFrame, SparkSession

from lanebook.jobs import imports
from lanebook.operators import book, export_quality
from lanebook.plans.shared import read_book_with_keys, warehouse_with_store
from lanebook.schemas import BOOK_COLUMNS
from lanebook.scratch import create_scratch_folder
from lanebook.sources.exports import parse_export_records, unpack_exports
from lanebook.sources.inputs import load
from lanebook.sources.warehouse import Warehouse


def _export_folder(spark: SparkSession, data_dir: str) -> str:
    folder = create_scratch_folder(spark, "exports")
    unpack_exports(load(spark, data_dir, "export_lines"), folder)
    return folder


def _load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_export_records(load(spark, data_dir, "export_lines"))


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the exports to a folder and read their records. Malformed lines are quarantined."""
    return imports.read_exports(
        Warehouse.temporary(spark), _export_folder(spark, data_dir)
    )


def consolidate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order book from each exported order's first record and publish it with its machine table and CSV."""
    warehouse = Warehouse.temporary(spark)
    locations = load(spark, data_dir, "machine_locations")
    imports.consolidate_exports(warehouse, _export_folder(spark, data_dir), locations)
    return warehouse.book.read().select(*BOOK_COLUMNS)


def combine_sales_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an order book that combines the raw store's orders with those found only in the exports."""
    warehouse = warehouse_with_store(spark, data_dir)
    locations = load(spark, data_dir, "machine_locations")
    imports.add_export_history(
        warehouse, _load_exports(spark, data_dir), locations, with_csv=False
    )
    return read_book_with_keys(warehouse)


def export_consolidation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows read, kept and removed during consolidation, and the resulting order book's coverage."""
    return book.consolidation_report(
        book.normalize_exports(book.deduplicate_exports(_load_exports(spark, data_dir)))
    )


def audit_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per file of the assumption that dropped columns are constant, empty or redundant."""
    return export_quality.audit_exports(_load_exports(spark, data_dir))


def conflicting_export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting duplicates in overlapping exports."""
    return export_quality.conflicting_export_orders(_load_exports(spark, data_dir))


def export_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges between each merchant's export files."""
    return export_quality.export_coverage_gaps(_load_exports(spark, data_dir))


def reconcile_exports_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the order books built from the exports and from the raw store."""
    exported = book.normalize_exports(
        book.deduplicate_exports(_load_exports(spark, data_dir))
    )
    return export_quality.reconcile_books(
        exported, book.normalize_orders(load(spark, data_dir, "raw_store"))
    )


def unrefunded_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid orders that failed to ship and have no refund recorded in the exports."""
    return export_quality.unrefunded_failures(_load_exports(spark, data_dir))
