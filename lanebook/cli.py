"""Run a job against a warehouse: ``python -m lanebook <command> --warehouse <path> ...``."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from lanebook.functions.clock import as_date, business_today
from lanebook.jobs import dashboard, imports, publish, quarantine, snapshots
from lanebook.jobs.catch_up import catch_up
from lanebook.jobs.fetch_windows import merge_windows
from lanebook.jobs.refresh import RefreshJob
from lanebook.jobs.stock import refresh_stock_from_feed
from lanebook.jobs.totals import update_totals
from lanebook.operators import sales, series
from lanebook.plans.index import all_queries
from lanebook.schemas import BOOK_COLUMNS, PRODUCT_ALIASES
from lanebook.session import get_session
from lanebook.sources.claims import WarehouseBusy
from lanebook.sources.inputs import create_empty_df, read_input
from lanebook.sources.json_store import scan_store_files
from lanebook.sources.pages import scan_page_files
from lanebook.sources.tables import VersionedOutput
from lanebook.sources.warehouse import Warehouse
from lanebook.streaming.exports import stream_exports
from lanebook.streaming.orders import stream_feed, stream_pages
from lanebook.streaming.progress import stream_progress
from lanebook.streaming.stock import stream_alerts, stream_stock

log = logging.getLogger("lanebook")

Arguments = argparse.Namespace
Command = Callable[[Warehouse, Arguments], DataFrame | None]

_OPTIONS = {
    "--order-pages": {
        "required": True,
        "help": "Parquet table of landed order responses",
    },
    "--stock-pages": {
        "required": True,
        "help": "Parquet table of landed stock responses",
    },
    "--json-files": {
        "action": "store_true",
        "help": "responses are files: batch_seq=/request_id=/page_no=/*.json",
    },
    "--order-feed": {"required": True, "help": "Parquet table of decoded orders"},
    "--stock-feed": {"required": True, "help": "Parquet table of decoded stock lists"},
    "--machine-locations": {
        "help": "Parquet table of machine_code and location; kept for later runs"
    },
    "--product-aliases": {"help": "Parquet table of product_name and short_name"},
    "--data-dir": {
        "required": True,
        "help": "a folder that holds the input tables as <table>.parquet",
    },
    "--folder": {"required": True, "help": "the folder to read"},
    "--output": {"required": True, "help": "the folder to publish into"},
    "--since": {
        "type": as_date,
        "help": "reload from this date instead of from the store's latest",
    },
    "--today": {"type": as_date, "help": "the business day, as YYYY-MM-DD"},
    "--day": {"help": "the day to report, as YYYY-MM-DD; by default the book's latest"},
    "--now": {
        "type": dt.datetime.fromisoformat,
        "help": "judge freshness at this time; UTC unless it has a zone",
    },
    "--superseded": {
        "action": "store_true",
        "help": "list instead what is no longer current",
    },
    "--force": {
        "action": "store_true",
        "help": "refresh even if the stock is still fresh",
    },
    "--no-csv": {
        "action": "store_false",
        "dest": "with_csv",
        "help": "skip the CSV copy of the book",
    },
    "--buckets": {
        "type": int,
        "help": "change the store's number of buckets; aim for a gigabyte in each",
    },
    "--range": {
        "choices": [*map(str, series.TREND_RANGES), "all"],
        "default": str(series.DEFAULT_TREND_DAYS),
    },
    "--grain": {"choices": series.GRAINS, "default": "day"},
    "--metric": {"choices": list(series.METRICS), "default": "revenue"},
    "--interval": {
        "help": "keep running at this interval, such as '5 minutes'; by default stop when caught up"
    },
    "query": {"help": "a SQL query over the tables orders and machines"},
    "table": {
        "help": "a table or export of the warehouse, such as orders or orders_csv"
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "view": {"choices": ["overview", "cards", "hourly", "stock"]},
    "stream": {"choices": ["feed", "pages", "progress", "stock", "alerts", "exports"]},
}

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _read_input_table(warehouse: Warehouse, args: Arguments, table: str) -> DataFrame:
    return read_input(warehouse.spark, getattr(args, table), table)


def _read_pages(warehouse: Warehouse, args: Arguments, table: str) -> DataFrame:
    return (
        scan_page_files(warehouse.spark, getattr(args, table))
        if args.json_files
        else _read_input_table(warehouse, args, table)
    )


def _load_locations(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Return the stored location lookup, overwriting it first if --machine-locations is given."""
    if args.machine_locations:
        with warehouse.exclusive():
            warehouse.locations.replace(
                _read_input_table(warehouse, args, "machine_locations")
            )
    return warehouse.locations.read()


def _load_product_aliases(warehouse: Warehouse, args: Arguments) -> DataFrame:
    if args.product_aliases:
        return _read_input_table(warehouse, args, "product_aliases")
    return create_empty_df(warehouse.spark, PRODUCT_ALIASES)


def _load_machines(warehouse: Warehouse) -> DataFrame:
    return publish.current_machines(warehouse).fillna("", ["machine_code"])


def _create_refresh_job(warehouse: Warehouse, args: Arguments) -> RefreshJob:
    return RefreshJob(warehouse, _load_locations(warehouse, args), args.with_csv)


@_register_command(
    "refresh",
    "--order-pages",
    "--json-files",
    "--since",
    "--today",
    "--machine-locations",
    "--no-csv",
)
def _refresh(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Ingest new orders from landed responses and publish the order book. Use --since to backfill."""
    return _create_refresh_job(warehouse, args).from_pages(
        _read_pages(warehouse, args, "order_pages"), args.since, args.today
    )


@_register_command(
    "refresh-feed",
    "--order-feed",
    "--since",
    "--today",
    "--machine-locations",
    "--no-csv",
)
def _refresh_feed(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Ingest new orders from the decoded feed and publish the order book. Use --since to backfill."""
    return _create_refresh_job(warehouse, args).from_feed(
        _read_input_table(warehouse, args, "order_feed"), args.since, args.today
    )


@_register_command(
    "refresh-all",
    "--order-pages",
    "--stock-pages",
    "--json-files",
    "--force",
    "--machine-locations",
    "--no-csv",
)
def _refresh_all(warehouse: Warehouse, args: Arguments) -> DataFrame | None:
    """Refresh orders and then stock, unless the stock snapshot is less than five minutes old."""
    order_pages = _read_pages(warehouse, args, "order_pages")
    stock_pages = _read_pages(warehouse, args, "stock_pages")
    return _create_refresh_job(warehouse, args).with_stock(
        order_pages, stock_pages, args.force
    )


@_register_command("refresh-stock", "--stock-feed", "--machine-locations")
def _refresh_stock(warehouse: Warehouse, args: Arguments) -> None:
    """Publish the latest stock snapshot, enriched with recent sales from the order book."""
    feed_df = _read_input_table(warehouse, args, "stock_feed")
    refresh_stock_from_feed(
        warehouse, feed_df, warehouse.scan_book(), _load_locations(warehouse, args)
    )


@_register_command("resume", "--machine-locations", "--no-csv")
def _resume(warehouse: Warehouse, args: Arguments) -> None:
    """Publish the pending changes saved by an interrupted refresh."""
    _create_refresh_job(warehouse, args).resume()


@_register_command("catch-up", "--order-feed", "--machine-locations", "--no-csv")
def _catch_up(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Apply a backlog of refreshes in sequence, then publish the order book."""
    report_df = catch_up(warehouse, _read_input_table(warehouse, args, "order_feed"))
    _create_refresh_job(warehouse, args).resume()
    return report_df


@_register_command("merge-windows", "--folder", "--machine-locations", "--no-csv")
def _merge_windows(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Merge response files from overlapping fetch windows without a date filter, then publish the order book."""
    report_df = merge_windows(warehouse, args.folder)
    _create_refresh_job(warehouse, args).resume()
    return report_df


@_register_command("rebuild", "--machine-locations", "--no-csv")
def _rebuild(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild every date partition of the order book from the raw store."""
    _create_refresh_job(warehouse, args).rebuild()


@_register_command("compact", "--buckets")
def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Compact the saved incremental changes into the raw store's base table."""
    with warehouse.exclusive():
        warehouse.raw_store.table.compact(args.buckets)


@_register_command("consolidate", "--folder", "--machine-locations", "--no-csv")
def _consolidate(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Overwrite the order book with the deduplicated spreadsheet exports from a folder."""
    return imports.consolidate_exports(
        warehouse, args.folder, _load_locations(warehouse, args), with_csv=args.with_csv
    )


@_register_command("add-history", "--folder", "--machine-locations", "--no-csv")
def _add_history(warehouse: Warehouse, args: Arguments) -> None:
    """Add orders found only in a folder's exports to the order book, alongside the vendor's orders."""
    exports_df = imports.read_exports(warehouse, args.folder)
    imports.add_export_history(
        warehouse, exports_df, _load_locations(warehouse, args), with_csv=args.with_csv
    )


@_register_command("import-json", "--folder")
def _import_json(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Overwrite the raw store with the JSON stores from a folder and list any unreadable files."""
    return imports.import_json_stores(
        warehouse, scan_store_files(warehouse.spark, args.folder)
    )


@_register_command("validate", "--order-feed", "--machine-locations")
def _validate(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Quarantine invalid incoming orders and count them by their validation errors."""
    feed_df = _read_input_table(warehouse, args, "order_feed")
    return (
        quarantine.quarantine_invalid_orders(
            warehouse, feed_df, _load_locations(warehouse, args)
        )
        .groupBy("faults")
        .count()
    )


@_register_command("day", "--day")
def _day(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Report sales per machine for a single day."""
    report_df = sales.day_report(
        warehouse.scan_book(), args.day, _load_machines(warehouse)
    )
    return report_df.orderBy(
        report_df.machine_code.asc_nulls_last(),
        report_df.product_rank.asc_nulls_first(),
    )


@_register_command("trend", "--range", "--grain", "--metric", "--today")
def _trend(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Report revenue or orders per day or week, for each machine and the fleet."""
    lookback_days = None if args.range == "all" else int(args.range)
    today = args.today or business_today()
    trend_df = series.sales_trend(
        warehouse.scan_book(),
        today,
        lookback_days,
        [args.grain],
        _load_machines(warehouse),
    )
    return series.select_metric(trend_df, args.metric).orderBy(
        "machine_code", "period_start"
    )


@_register_command("dashboard", "view", "--day", "--now", "--product-aliases")
def _dashboard(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Show the data for a dashboard view."""
    if args.view == "overview":
        return dashboard.load_overview(warehouse, args.now)
    if args.view == "stock":
        return dashboard.load_stock_cards(warehouse, args.now)
    book_df = warehouse.scan_book()
    if args.view == "cards":
        return sales.day_cards(
            book_df,
            _load_product_aliases(warehouse, args),
            args.day,
            _load_machines(warehouse),
        )
    return series.nest_hourly(book_df).orderBy("order_date")


@_register_command("run", "name", "--data-dir")
def _run_query(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a predefined query over a data folder. The warehouse is used only by --save."""
    return all_queries()[args.name](warehouse.spark, args.data_dir)


@_register_command("sql", "query")
def _sql(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a SQL query over the published order book and machine table."""
    book_df = warehouse.book.read().select(*BOOK_COLUMNS)
    return sales.run_book_sql(book_df, publish.current_machines(warehouse), args.query)


@_register_command("chart", "--output")
def _export_chart(warehouse: Warehouse, args: Arguments) -> None:
    """Export each machine's daily time series as JSON."""
    output = VersionedOutput(warehouse.spark, args.output)
    snapshots.export_chart(output, warehouse.scan_book())
    log.info("wrote %s", *output.paths())


@_register_command("snapshot", "--output")
def _export_snapshot(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Export a JSON snapshot of the dashboard datasets."""
    output = VersionedOutput(warehouse.spark, args.output)
    manifest_df = snapshots.export_snapshot(
        output, warehouse.scan_book(), lambda _: warehouse.stock.read()
    )
    log.info("wrote %s", *output.paths())
    return manifest_df


@_register_command("paths", "table", "--superseded")
def _print_table_paths(warehouse: Warehouse, args: Arguments) -> None:
    """Print the paths of a table's current version in order, for tools that read the files directly."""
    output = VersionedOutput(warehouse.spark, warehouse.path(args.table))
    for path in output.superseded_paths() if args.superseded else output.paths():
        print(path)


@_register_command("stream", "stream", "--folder", "--interval", "--machine-locations")
def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming query that updates tables as files land in a folder."""
    locations_df = _load_locations(warehouse, args)
    downstream_updates = (
        partial(publish.update_book, locations=locations_df),
        update_totals,
    )
    start, *stream_args = {
        "feed": (stream_feed, *downstream_updates),
        "pages": (stream_pages, *downstream_updates),
        "progress": (stream_progress, warehouse.raw_store.read()),
        "stock": (stream_stock, locations_df),
        "alerts": (stream_alerts,),
        "exports": (stream_exports, locations_df),
    }[args.stream]
    start(
        warehouse, args.folder, *stream_args, interval=args.interval
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lanebook", description="Sales and stock jobs for a vending fleet."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="the root folder of the published tables"
        )
        subparser.add_argument(
            "--master",
            help="a Spark master, such as local[8]; leave it out under spark-submit",
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--show",
            type=int,
            default=200,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save",
            metavar="TABLE",
            help="also publish the whole result as results/TABLE",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    warehouse = Warehouse(get_session(args.master), args.warehouse)
    try:
        result_df = args.run(warehouse, args)
    except (WarehouseBusy, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        if args.save:
            result_df = warehouse.save(f"results/{args.save}", result_df)
        result_df.show(args.show, truncate=False)
    return 0
