"""Incrementally update an export-based order book as export files arrive in a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanebook.functions.text import null_to_empty
from lanebook.jobs.publish import apart_from_store
from lanebook.jobs.quarantine import quarantine_malformed_lines
from lanebook.operators.book import (
    BOOK_FIELDS,
    EXPORT_POSITION,
    deduplicate_exports,
    normalize_exports,
)
from lanebook.operators.keyed import first_per_key
from lanebook.schemas import DATE, LONG, TEXT, build_schema
from lanebook.scratch import materialize
from lanebook.session import run_concurrently
from lanebook.sources.exports import (
    number_lines,
    select_valid_records,
    read_exports_stream,
)
from lanebook.sources.warehouse import Warehouse
from lanebook.streaming.runner import start_stream

# Each order's source position and date partition, so micro-batches avoid scanning the order book.
# A missing order number is stored as ''.
ORDER_INDEX = build_schema(number=TEXT, source_file=TEXT, line_no=LONG, order_date=DATE)


def stream_exports(
    warehouse: Warehouse, folder: str, locations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert complete export files into the order book, regardless of arrival order.

    The result matches a batch consolidation of all files: for duplicate orders, the file that sorts
    first takes precedence, even if it arrives later.
    """
    book = warehouse.book
    index = warehouse.keyed_table("export_order_index", ORDER_INDEX, "number")

    def process_batch(batch_df: DataFrame) -> None:
        lines_df = number_lines(batch_df, folder, BOOK_FIELDS)
        incoming_df, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                _with_dedup_key(
                    normalize_exports(
                        deduplicate_exports(select_valid_records(lines_df)), locations
                    )
                )
            ),
            lambda: quarantine_malformed_lines(warehouse, lines_df),
        )
        if index.note("book_version", 0) != book.version().number:
            # Rebuild the stale index: another job changed the order book, or this stream stopped
            # between writing the order book and writing the index.
            index_df = first_per_key(
                _with_dedup_key(book.read()).to(ORDER_INDEX),
                ["number"],
                EXPORT_POSITION,
            )
            index.replace(index_df, book_version=book.version().number)
        upserts_df = materialize(
            _select_rows_to_upsert(incoming_df, index.lookup(incoming_df))
        )
        deletes_df = upserts_df.filter(F.isnotnull("held")).select(
            "order_number", "held.order_date"
        )
        book.swap_rows(
            "order_number",
            deletes_df,
            upserts_df.drop("copies"),
            **apart_from_store(warehouse)
        )
        index.upsert(upserts_df, book_version=book.version().number)
        index.tidy()

    return start_stream(
        warehouse,
        "exports",
        read_exports_stream(warehouse.spark, folder),
        process_batch,
        interval,
    )


def _with_dedup_key(book_df: DataFrame) -> DataFrame:
    return book_df.withColumn("number", null_to_empty("order_number"))


def _select_rows_to_upsert(incoming_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return incoming rows that are new or have an earlier source position than the existing row.

    The ``held`` column contains the position and date of the row being replaced, if any.
    """
    position = F.struct(*EXPORT_POSITION)
    existing_df = index_df.select(
        "number", F.struct(position.alias("position"), "order_date").alias("held")
    )
    return incoming_df.join(existing_df, "number", "left").filter(
        F.isnull("held") | (position < F.col("held.position"))
    )
