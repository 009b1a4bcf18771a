"""Data quality checks for the assumptions made when consolidating spreadsheet exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions.clock import parse_local_timestamp
from lanebook.functions.measures import FAILED, is_shipped, shipped_revenue
from lanebook.functions.numbers import is_numerically_equal, to_price
from lanebook.functions.text import matching_condition_names
from lanebook.operators.book import EXPORT_POSITION
from lanebook.operators.keyed import first_per_key
from lanebook.schemas import DATE, EXPORT_FIELDS

# Dropped columns that are expected to be constant within a file.
CONSTANT_COLUMNS = ["merchant_id", "merchant_name"]

# Columns that must match between an exported order and a stored one.
RECONCILED_COLUMNS = [
    "machine_code",
    "payment_time",
    "price_eur",
    "product_name",
    "quantity",
    "shipping_status",
]

# Status of a completed refund.
REFUNDED = "Refunded"


def _redundancy_rules() -> dict[str, Column]:
    """Return the condition under which each column is safe to drop, excluding ``CONSTANT_COLUMNS``."""
    return {
        "machine_name": F.equal_null("machine_name", "machine_code"),
        "tpt_number": F.equal_null("tpt_number", "order_number"),
        "tp_order_no": F.equal_null("tp_order_no", "order_number"),
        "original_price": is_numerically_equal(
            F.col("original_price"), F.col("commodity_price")
        ),
        "payment_amount": is_numerically_equal(
            F.col("payment_amount"), F.col("commodity_price")
        ),
        "discounted_price": is_numerically_equal(F.col("discounted_price"), F.lit("0")),
        "purchaser": F.isnull("purchaser"),
        "refund_time": F.isnull("refund_time"),
        "refund_status": F.isnull("refund_status"),
        "remarks": F.isnull("remarks"),
    }


def audit_exports(exports: DataFrame) -> DataFrame:
    """Count, per file and dropped column, the rows where it is not constant, empty or redundant as expected."""
    rules = _redundancy_rules()
    # Pre-aggregate by file and merchant before unpivoting to one row per column.
    merchant_stats = exports.groupBy("source_file", *CONSTANT_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.min("line_no").alias("first_line"),
        *[F.count_if(~condition).alias(name) for name, condition in rules.items()],
    )

    def build_finding(name: str, value: Column, violation_count: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            value.alias("value"),
            violation_count.alias("broken"),
        )

    findings = [build_finding(name, F.col(name), F.lit(0)) for name in CONSTANT_COLUMNS]
    findings += [build_finding(name, F.lit(None), F.col(name)) for name in rules]
    first_row_mismatches = F.sum("rows") - F.min_by("rows", "first_line")
    return (
        merchant_stats.select(
            "source_file", "rows", "first_line", F.inline(F.array(*findings))
        )
        .groupBy("source_file", "column_name", "value")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("first_line").alias("first_line"),
            F.sum("broken").alias("broken"),
        )
        .groupBy("source_file", "column_name")
        .agg(
            F.sum("rows").alias("rows_checked"),
            (F.sum("broken") + first_row_mismatches).alias("violations"),
        )
    )


def conflicting_export_orders(exports: DataFrame) -> DataFrame:
    """Return orders with conflicting duplicates, where keeping only the first would lose information."""
    variants = (
        exports.groupBy(*EXPORT_FIELDS)
        .agg(F.count("*").alias("copies"), F.min("source_file").alias("kept_file"))
        .filter(F.isnotnull("order_number"))
    )
    # Wrap values in a struct so that min and max do not ignore nulls.
    mismatch_conditions = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in EXPORT_FIELDS
    }
    orders = variants.groupBy("order_number").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        matching_condition_names(mismatch_conditions).alias("differing_fields"),
        F.min("kept_file").alias("kept_file"),
    )
    return orders.filter(F.col("variants") > 1)


def export_coverage_gaps(exports: DataFrame) -> DataFrame:
    """Return the gaps in date coverage between each merchant's export files."""
    payment_date = parse_local_timestamp(F.col("payment_time"), padded=True).cast(DATE)
    file_ranges = (
        exports.groupBy("merchant_id", "source_file")
        .agg(
            F.min(payment_date).alias("first_date"),
            F.max(payment_date).alias("last_date"),
        )
        .dropna()
    )
    # Only the longest range for each start date matters, which leaves one row per merchant and date.
    date_ranges = file_ranges.groupBy("merchant_id", "first_date").agg(
        F.max("last_date").alias("last_date")
    )
    prior_window = (
        Window.partitionBy("merchant_id")
        .orderBy("first_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = date_ranges.select(
        "merchant_id",
        F.date_add(F.max("last_date").over(prior_window), 1).alias("gap_start"),
        F.date_sub("first_date", 1).alias("gap_end"),
    )
    return gaps.withColumn("days", F.datediff("gap_end", "gap_start") + 1).filter(
        F.col("days") > 0
    )


def reconcile_books(export_book: DataFrame, store_book: DataFrame) -> DataFrame:
    """Return order numbers with discrepancies between the books built from exports and from the raw store."""
    has_order_number = F.col("order_number") != ""
    comparison_struct = F.struct(*RECONCILED_COLUMNS)
    exported = export_book.filter(has_order_number).select(
        "order_number", comparison_struct.alias("exported")
    )
    stored = (
        store_book.filter(has_order_number)
        .groupBy("order_number")
        .agg(F.count("*").alias("store_rows"), F.min(comparison_struct).alias("stored"))
    )
    finding = (
        F.when(F.isnull("stored"), "only_export")
        .when(F.isnull("exported"), "only_store")
        .when(F.col("store_rows") > 1, "ambiguous")
        .when(F.col("exported") != F.col("stored"), "differs")
    )
    mismatch_conditions = {
        name: (F.col("finding") == "differs")
        & ~F.equal_null(f"exported.{name}", f"stored.{name}")
        for name in RECONCILED_COLUMNS
    }
    findings = exported.join(stored, "order_number", "full").withColumn(
        "finding", finding
    )
    return findings.filter(F.isnotnull("finding")).select(
        "order_number",
        "finding",
        F.zeroifnull("store_rows").alias("store_rows"),
        matching_condition_names(mismatch_conditions).alias("differing_fields"),
    )


def unrefunded_failures(exports: DataFrame) -> DataFrame:
    """Return paid orders that failed and are not marked as shipped or refunded in any export record.

    A refund that has only been requested is still outstanding; ``refund_status`` reports it, if any record has one.
    """
    is_settled = (
        is_shipped() | F.isnotnull("refund_time") | (F.col("refund_status") == REFUNDED)
    )
    records = exports.filter(F.isnotnull("order_number")).select(
        "order_number",
        "machine_code",
        parse_local_timestamp(F.col("payment_time"), padded=True).alias("payment_time"),
        to_price("payment_amount").alias("amount"),
        (F.col("shipping_status") == FAILED).alias("failed"),
        F.coalesce(is_settled, F.lit(False)).alias("settled"),
        F.col("refund_status").alias("refund"),
        *EXPORT_POSITION,
    )
    refund_due = F.max("failed") & ~F.max("settled")
    orders = first_per_key(
        records,
        ["order_number"],
        EXPORT_POSITION,
        owed=refund_due,
        refund_status=F.max("refund"),
    )
    return orders.filter(F.col("owed") & (F.col("amount") > 0)).drop(
        "failed", "settled", "refund", "owed", "line_no"
    )


def export_contributions(book: DataFrame) -> DataFrame:
    """Summarise a book by source file: row count, date range and shipped revenue."""
    return book.groupBy("source_file").agg(
        F.count("*").alias("kept_rows"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        shipped_revenue().alias("shipped_revenue"),
    )
