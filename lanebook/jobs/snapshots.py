"""Export JSON Lines snapshots for charts and shareable reports."""

import datetime as dt
import logging
import posixpath
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.functions.clock import to_aware_datetime, business_today
from lanebook.functions.measures import sum_money, total
from lanebook.operators.book import aggregate_book_by_day
from lanebook.operators.sales import nest_days, sales_overview
from lanebook.operators.series import nest_hourly, nest_series
from lanebook.operators.stock import nest_stock
from lanebook.schemas import TIMESTAMP, LONG, MONEY, STOCK_SNAPSHOT, TEXT, build_schema
from lanebook.scratch import materialize, scratch_scope
from lanebook.session import run_concurrently
from lanebook.sources.inputs import create_empty_df
from lanebook.sources.storage import StoragePath
from lanebook.sources.tables import VersionedOutput

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = build_schema(
    dataset=TEXT, documents=LONG, entries=LONG, rev=MONEY, stamp=TIMESTAMP, error=TEXT
)
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Returns the stock view. Receives the order book aggregated by day, which it may use for recent sales.
StockLoader = Callable[[DataFrame], DataFrame]


def export_chart(output: VersionedOutput, book: DataFrame) -> DataFrame:
    """Replace the chart's ``series`` and date ``range`` datasets and return the series read back from storage."""
    with output.draft() as (draft_name, draft_dir):
        series, _ = run_concurrently(
            output.spark,
            lambda: _write_json(nest_series(book), draft_dir, "series"),
            lambda: _write_json(
                sales_overview(book).select("first_date", "last_date"),
                draft_dir,
                "range",
            ),
        )
    output.publish(output.version(), [draft_name])
    return series


def export_snapshot(
    output: VersionedOutput,
    book: DataFrame,
    load_stock: StockLoader,
    snapshot_time: dt.datetime | None = None,
) -> DataFrame:
    """Atomically replace the report snapshot and return its manifest, computed from the written files.

    The snapshot contains the ``series``, ``hourly``, ``days`` and ``stock`` datasets, a ``summary`` and the
    ``manifest``. ``book`` is scanned twice, by day and by hour, both times at the version it was opened at.
    If ``load_stock`` fails, the report is published with empty stock and the error recorded in its manifest.
    """
    with output.draft() as (draft_name, draft_dir), scratch_scope(output.spark):
        manifest = _write_snapshot(
            book, load_stock, to_aware_datetime(snapshot_time), draft_dir
        )
    output.publish(output.version(), [draft_name])
    return manifest


def _write_snapshot(
    book: DataFrame,
    load_stock: StockLoader,
    snapshot_time: dt.datetime,
    output_dir: str,
) -> DataFrame:
    spark = book.sparkSession

    def write_dataset(
        dataset: str,
        df: DataFrame,
        array_column: str,
        revenue: Column,
        error: str | None = None,
    ) -> Column:
        """Write a dataset and return its manifest entry."""
        metrics = [
            F.count("*").alias("documents"),
            total(F.size(array_column)).alias("entries"),
            revenue.alias("rev"),
        ]
        entry = _write_json(df, output_dir, dataset).agg(*metrics).first().asDict()
        entry |= {"dataset": dataset, "stamp": snapshot_time, "error": error}
        return F.struct(
            *[
                F.lit(entry[field.name]).cast(field.dataType).alias(field.name)
                for field in _MANIFEST_SCHEMA
            ]
        )

    def write_stock_dataset() -> Column:
        try:
            return write_dataset(
                "stock", nest_stock(load_stock(daily_sales)), "products", F.lit(None)
            )
        except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
            log.warning("the snapshot goes out without stock", exc_info=True)
            # Remove partial output before writing the empty dataset. If the write itself failed, it will fail again.
            (StoragePath(spark, output_dir) / "stock").remove()
            message = f"{type(error).__name__}: {error}".splitlines()[0]
            return write_dataset(
                "stock",
                nest_stock(create_empty_df(spark, STOCK_SNAPSHOT)),
                "products",
                F.lit(None),
                message,
            )

    daily_sales, hourly_entry = run_concurrently(
        spark,
        lambda: materialize(aggregate_book_by_day(book)),
        lambda: write_dataset(
            "hourly", nest_hourly(book), "orders", _sum_money_array("revenue")
        ),
    )
    series_entry, days_entry, stock_entry, _ = run_concurrently(
        spark,
        lambda: write_dataset(
            "series",
            nest_series(daily_sales, business_today(snapshot_time)),
            "dates",
            _sum_money_array("rev"),
        ),
        lambda: write_dataset(
            "days", nest_days(daily_sales), "products", _sum_money_array("products.rev")
        ),
        write_stock_dataset,
        lambda: _write_json(
            sales_overview(daily_sales).withColumn("stamp", F.lit(snapshot_time)),
            output_dir,
            "summary",
        ),
    )
    manifest = spark.range(1, numPartitions=1).select(
        F.inline(F.array(series_entry, hourly_entry, days_entry, stock_entry))
    )
    return _write_json(manifest, output_dir, "manifest")


def _write_json(df: DataFrame, output_dir: str, dataset: str) -> DataFrame:
    """Write a dataset as JSON Lines and return a DataFrame over the written files."""
    path = posixpath.join(output_dir, dataset)
    df.write.options(ignoreNullFields="false", **_JSON_OPTIONS).json(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
    )


def _sum_money_array(array_column: str) -> Column:
    return sum_money(
        F.aggregate(
            array_column,
            F.lit(0).cast(MONEY),
            lambda acc, amount: (acc + amount).cast(MONEY),
        )
    )
