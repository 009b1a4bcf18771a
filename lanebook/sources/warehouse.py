"""The warehouse: all tables that the jobs maintain under one root folder."""

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanebook.schemas import (
    BOOK,
    BOOK_COLUMNS,
    MACHINE_LOCATIONS,
    MACHINES,
    SAVED_BOOK,
    STOCK_SNAPSHOT,
)
from lanebook.scratch import create_scratch_folder
from lanebook.sources.claims import LEASE_SECONDS, claim
from lanebook.sources.keyed_table import KeyedTable
from lanebook.sources.raw_store import RawStore
from lanebook.sources.storage import StoragePath
from lanebook.sources.tables import (
    READER_GRACE_SECONDS,
    DatePartitionedTable,
    VersionedOutput,
    Table,
)

log = logging.getLogger(__name__)

# These columns may be null in exports, but reports use a null machine to mean the whole fleet.
_NEVER_NULL_IN_REPORTS = [
    "order_number",
    "machine_code",
    "product_number",
    "cargo_lane",
]


class Warehouse:
    """The raw store, the order book and all tables derived from them. All state is persisted in files.

    ``grace_seconds`` is how long a table's files stay available to readers after this process supersedes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grace_seconds: float = READER_GRACE_SECONDS,
    ):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.grace_seconds = grace_seconds
        self.raw_store = RawStore(spark, self.path("raw_store"), grace_seconds)
        self.export_history = self.table("export_history", BOOK)
        self.book = self.dated_table(
            "orders", SAVED_BOOK, "order_date", ["machine_code", "product_name"]
        )
        self.machines = self.table("machines", MACHINES)
        self.locations = self.table("machine_locations", MACHINE_LOCATIONS)
        self.book_csv = VersionedOutput(spark, self.path("orders_csv"))
        self.stock = self.table("stock", STOCK_SNAPSHOT)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table or folder in the warehouse."""
        return (self.root / name).uri

    def table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, self.path(name), schema, self.grace_seconds)

    def keyed_table(self, name: str, schema: StructType, key_column: str) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path(name),
            schema,
            key_column,
            grace_seconds=self.grace_seconds,
        )

    def dated_table(
        self, name: str, schema: StructType, date_column: str, sort_by: list[str]
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark,
            self.path(name),
            schema,
            date_column,
            sort_by,
            self.grace_seconds,
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return a DataFrame that reads the saved table."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def report(self, name: str, summary_df: DataFrame) -> None:
        """Publish a one-row summary as the table ``reports/<name>``, and log it."""
        log.info("%s: %s", name, self.save(f"reports/{name}", summary_df).first())

    def scan_book(self) -> DataFrame:
        """Read the order book for reporting, with null identifiers as empty strings. Empty if never published."""
        return self.book.read().select(*BOOK_COLUMNS).fillna("", _NEVER_NULL_IN_REPORTS)

    def exclusive(
        self, lease_seconds: float = LEASE_SECONDS
    ) -> AbstractContextManager[None]:
        """Acquire an exclusive lease on the warehouse, or raise ``WarehouseBusy`` without waiting."""
        return claim(self.root / "_claims", lease_seconds)
