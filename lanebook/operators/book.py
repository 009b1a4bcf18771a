"""Build the typed sales book from raw orders or exports, and query it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.functions import vendor
from lanebook.functions.clock import (
    OptionalDay,
    calendar_fields,
    parse_date,
    parse_local_timestamp,
)
from lanebook.functions.measures import (
    is_shipped,
    machine_label,
    shipped_revenue,
    total,
)
from lanebook.functions.numbers import to_price, to_integer
from lanebook.functions.text import empty_to_null, null_to_empty, strip, zero_pad
from lanebook.operators.keyed import first_per_key
from lanebook.schemas import BOOK_COLUMNS, EXPORT_FIELDS

# The source_file value for rows ingested from the vendor API rather than from an export.
VENDOR_SOURCE = "api"

# Sort order for deduplicating overlapping exports; the first row is kept.
EXPORT_POSITION = ["source_file", "line_no"]

# The export fields used to build the book.
BOOK_FIELDS = [
    name for name in EXPORT_FIELDS if name in {*BOOK_COLUMNS, "commodity_price"}
]


def normalize_orders(
    raw_orders: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Normalize keyed raw orders to the book schema, keeping ``order_key``.

    Orders without a valid payment time are dropped. Missing strings default to '' and missing numbers to 0.
    """
    product_name, cargo_lane = vendor.product_and_lane()
    typed = raw_orders.select(
        "order_key",
        null_to_empty("ddbh").alias("order_number"),
        vendor.payment_time().alias("payment_time"),
        null_to_empty("jqbh").alias("machine_code"),
        product_name.alias("product_name"),
        vendor.product_number().alias("product_number"),
        cargo_lane.alias("cargo_lane"),
        vendor.price().alias("price_eur"),
        vendor.quantity().alias("quantity"),
        vendor.shipping_status().alias("shipping_status"),
        F.lit(VENDOR_SOURCE).alias("source_file"),
    )
    return _add_derived_columns(valid_orders(typed), locations).select(
        "order_key", *BOOK_COLUMNS
    )


def deduplicate_exports(exports: DataFrame) -> DataFrame:
    """Keep the first row per order number, projected to the book's fields, with its occurrence count as ``copies``."""
    projected = exports.select(*EXPORT_POSITION, *BOOK_FIELDS)
    return first_per_key(
        projected, ["order_number"], EXPORT_POSITION, copies=F.count("*")
    )


def normalize_exports(
    exports: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Normalize export rows to the book schema, followed by any extra columns.

    Strings are unchanged. Invalid timestamps and numbers become null, and their rows are kept.
    """
    typed = exports.withColumns(
        {
            "payment_time": parse_local_timestamp(F.col("payment_time"), padded=True),
            "price_eur": to_price("commodity_price"),
            "quantity": to_integer("quantity"),
        }
    ).drop("commodity_price")
    extra_cols = [name for name in typed.columns if name not in BOOK_COLUMNS]
    return _add_derived_columns(typed, locations).select(*BOOK_COLUMNS, *extra_cols)


def _add_derived_columns(df: DataFrame, locations: DataFrame | None) -> DataFrame:
    with_calendar = df.withColumns(calendar_fields(F.col("payment_time")))
    return (
        with_calendar.withColumn("location", F.lit(""))
        if locations is None
        else with_location(with_calendar, locations)
    )


def _conform_to_vendor_schema(export_book: DataFrame) -> DataFrame:
    """Drop export rows without a payment time, and clean the rest as ``normalize_orders`` cleans vendor rows."""
    status = F.col("shipping_status")
    cleaned_cols = {
        "product_name": strip("product_name"),
        "product_number": zero_pad(
            strip("product_number"), vendor.PRODUCT_NUMBER_WIDTH
        ),
        "cargo_lane": zero_pad(strip("cargo_lane"), vendor.LANE_WIDTH),
        "shipping_status": F.coalesce(vendor.translate_status(status), status),
    }
    return (
        valid_orders(export_book)
        .select(*BOOK_COLUMNS)
        .withColumns(cleaned_cols)
        .fillna("")
        .fillna(0)
    )


def find_export_only_orders(
    export_book: DataFrame, vendor_book: DataFrame
) -> DataFrame:
    """Return the export rows whose order number is not in the vendor book. Null and empty numbers never match."""
    vendor_order_numbers = (
        vendor_book.select("order_number")
        .filter(F.col("order_number") != "")
        .distinct()
    )
    return export_book.join(vendor_order_numbers, "order_number", "left_anti")


def combine_books(
    vendor_book: DataFrame, export_book: DataFrame, locations: DataFrame
) -> DataFrame:
    """Union the vendor book with the dated export-only rows, conformed to its schema with a null ``order_key``."""
    export_only = with_location(
        find_export_only_orders(export_book, vendor_book).drop("location"), locations
    )
    return vendor_book.unionByName(
        _conform_to_vendor_schema(export_only), allowMissingColumns=True
    )


def consolidation_report(consolidated: DataFrame) -> DataFrame:
    """Summarize a book built from ``deduplicate_exports`` in one row: rows read, kept and removed, and coverage."""
    return consolidated.agg(
        total("copies").alias("raw_rows"),
        F.count("*").alias("kept_rows"),
        total(F.col("copies") - 1).alias("removed_rows"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count_distinct("machine_code").alias("machines"),
        F.count_distinct("product_name").alias("products"),
        shipped_revenue().alias("shipped_revenue"),
    )


def with_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each machine's ``location``, defaulting to '' when it is missing from the lookup table.

    The lookup table grows with the fleet, so it has no broadcast hint: Spark picks the join strategy by its size.
    """
    joined = df.join(
        locations.select("machine_code", "location"), "machine_code", "left"
    )
    return joined.withColumn("location", null_to_empty("location"))


def with_short_name(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add each product's display name. Apply it after grouping, so that it never merges products."""
    joined = df.join(
        aliases.select("product_name", "short_name"), "product_name", "left"
    )
    return joined.withColumn(
        "short_name", F.coalesce(empty_to_null("short_name"), "product_name")
    )


def machine_dimension(book: DataFrame) -> DataFrame:
    """Count order lines of any status per machine and location."""
    return book.groupBy("machine_code", "location").agg(
        F.count("*").alias("order_lines")
    )


def machine_labels(book: DataFrame, machines: DataFrame | None = None) -> DataFrame:
    """Return each machine's ``label``, using the lexicographically greatest location if it has several.

    Pass the book's saved ``machines`` table, if available, to avoid a full scan of the book.
    """
    machine_locations = machine_dimension(book) if machines is None else machines
    # A string max requires a sort. If the count is unused, Spark drops the pre-aggregation and sorts the whole book.
    max_location = F.max(F.struct("location", "order_lines"))["location"]
    return machine_locations.groupBy("machine_code").agg(
        machine_label(max_location).alias("label")
    )


def valid_orders(book: DataFrame) -> DataFrame:
    """Return the rows that have a payment time."""
    return book.filter(F.isnotnull("payment_time"))


def shipped_orders(book: DataFrame) -> DataFrame:
    """Return the shipped orders, which count as sales."""
    return book.filter(is_shipped())


def dated_sales(book: DataFrame) -> DataFrame:
    """Return the shipped orders that have an order date."""
    return book.filter(is_shipped() & F.isnotnull("order_date"))


def named_products(df: DataFrame) -> DataFrame:
    """Return the rows whose product name is neither null nor empty."""
    return df.filter(F.col("product_name") != "")


def latest_day(book: DataFrame) -> DataFrame:
    """Return one row with the maximum order date across all statuses as ``latest_day``."""
    return book.agg(F.max("order_date").alias("latest_day"))


def resolve_day(day: OptionalDay, candidates: DataFrame) -> Column:
    """Parse ``day`` as a date (null if malformed), defaulting to the latest order date in ``candidates``."""
    return (
        latest_day(candidates).scalar() if day is None else parse_date(F.lit(str(day)))
    )


def orders_on_day(book: DataFrame, day: OptionalDay = None) -> DataFrame:
    """Return the orders for ``day``, by default the book's latest. A malformed date matches no rows."""
    return book.filter(F.col("order_date") == resolve_day(day, book))


def recent_sales(book: DataFrame, days: int) -> DataFrame:
    """Return the sales in the ``days`` calendar days ending on the book's latest day."""
    return shipped_orders(book).filter(
        F.col("order_date") > days_before_latest(book, days)
    )


def days_before_latest(book: DataFrame, days: int) -> Column:
    """Return the date ``days`` before the book's latest day, as a scalar subquery that allows scan pruning."""
    return latest_day(book).select(F.date_sub("latest_day", days)).scalar()


def sort_chronologically(book: DataFrame, **leading_cols: Column) -> DataFrame:
    """Add any ``leading_cols`` and sort by them, then by payment time and the remaining columns with nulls last."""
    sort_cols = [
        "payment_time",
        *[name for name in BOOK_COLUMNS if name != "payment_time"],
    ]
    # Use the input partition ID as a tiebreaker to avoid skew. Otherwise the sort would send
    # all duplicates of a row, however many, to a single task.
    salted = book.select(
        *BOOK_COLUMNS, F.spark_partition_id().alias("read_from")
    ).withColumns(leading_cols)
    return salted.orderBy(
        *leading_cols, *map(F.asc_nulls_last, sort_cols), "read_from"
    ).drop("read_from")


def aggregate_book_by_day(book: DataFrame) -> DataFrame:
    """Aggregate the book to one row per date, machine, location and sold product, with its count of ``lines``.

    Reports that need no finer grain can use it in place of the book. Unshipped rows get a null product and status.
    """
    shipped_only_cols = [
        F.when(is_shipped(), F.col(name)).alias(name)
        for name in ("product_name", "shipping_status")
    ]
    return book.groupBy(
        "order_date", "machine_code", "location", *shipped_only_cols
    ).agg(
        F.sum("price_eur").alias("price_eur"),
        F.sum("quantity").alias("quantity"),
        F.count("*").alias("lines"),
    )


def order_lines(book: DataFrame) -> Column:
    """Return the number of order lines per row: ``lines`` for ``aggregate_book_by_day`` output, otherwise 1."""
    return F.col("lines") if "lines" in book.columns else F.lit(1)
