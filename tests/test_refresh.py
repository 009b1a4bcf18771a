"""Tests for incremental refresh, failure recovery and report snapshots.

The malformed responses in these tests are synthetic.
"""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lanebook.jobs.dashboard import load_overview
from lanebook.jobs.imports import add_export_history
from lanebook.jobs.refresh import (
    BOOK_PUBLISHED,
    STOCK_PUBLISHED,
    STORE_SAVED,
    RefreshJob,
    merge_feed,
)
from lanebook.jobs.snapshots import export_snapshot
from lanebook.operators import orders
from lanebook.operators.stock import stock_view
from lanebook.sources.claims import WarehouseBusy
from lanebook.sources.exports import parse_export_records
from lanebook.sources.tables import VersionedOutput
from lanebook.sources.warehouse import Warehouse
from tests.support import (
    make_order_feed_row,
    day,
    export_line,
    page,
    read_published_table,
    make_raw_order,
    make_stock_feed_row,
    make_sale,
    stored,
    table,
    parse_utc_datetime,
    values,
)


@pytest.fixture
def locations(spark):
    return table(
        spark, "machine_locations", [{"machine_code": "M1", "location": "North"}]
    )


@pytest.fixture
def refresh(spark, warehouse, locations):
    """Return a refresh job for a warehouse with orders published through 10 May."""
    existing_orders = [
        stored("old", "2026-05-02 10:00:00"),
        stored("last", "2026-05-10 10:00:00", showchzt="未出货"),
    ]
    warehouse.raw_store.replace(table(spark, "raw_store", existing_orders))
    job = RefreshJob(warehouse, locations, with_csv=False)
    job.resume()
    return job


@pytest.fixture
def feed(spark):
    """Return an order feed fetched on 20 May."""
    raw_orders = [
        make_raw_order("old", "2026-05-03 10:00:00"),
        make_raw_order("last", "2026-05-10 10:00:00"),
        make_raw_order("new", "2026-05-20 10:00:00", spzj="4"),
        make_raw_order("ahead", "2026-05-20 10:00:00"),
        make_raw_order("ahead", "2026-05-21 10:00:00"),
    ]
    return table(
        spark,
        "order_feed",
        [
            make_order_feed_row(arrival_id, order)
            for arrival_id, order in enumerate(raw_orders)
        ],
    )


def get_order_days(warehouse):
    return {
        key: date.day
        for key, date in values(warehouse.book.read(), "order_key", "order_date")
    }


@pytest.mark.parametrize(
    ("latest", "options", "since"),
    [
        ("2026-05-10 bad hour", {}, "2026-05-09"),
        ("2026-05-10 10:00:00", {"overlap_days": 3}, "2026-05-07"),
        ("2026-05-25 10:00:00", {}, "2026-05-19"),
        ("void", {}, "2026-05-01"),
        ("void", {"default_since": "2026-04-01"}, "2026-04-01"),
        ("2026-05-10 10:00:00", {"since": "2026-05-30"}, "2026-05-19"),
    ],
)
def test_incremental_slice_start_date(spark, feed, latest, options, since):
    slice_df = orders.incremental_slice(
        feed, table(spark, "raw_store", [stored("a", latest)]), **options
    )
    assert set(values(slice_df, "since", "today")) == {(day(since), day("2026-05-20"))}


@pytest.mark.parametrize(
    ("today", "windows"),
    [(9, [(1, 7, 1), (8, 9, 0)]), (10, [(1, 7, 1), (8, 10, 1), (9, 10, 1)])],
)
def test_trailing_window_is_added_unless_it_duplicates_weekly_window(
    feed, today, windows
):
    counts_df = orders.ingest_window_counts(feed, "2026-05-01", dt.date(2026, 5, today))
    assert [
        (start.day, end.day, count) for start, end, count in values(counts_df)
    ] == windows


def test_refresh_loads_incremental_range_and_is_idempotent(refresh, feed):
    unchanged_path = refresh.warehouse.book.paths()[0]
    first_report = values(refresh.from_feed(feed))
    second_report = values(refresh.from_feed(feed))

    assert first_report == [
        (day("2026-05-20"), 3, 1, day("2026-05-02"), day("2026-05-20"), 9)
    ]
    assert second_report == [
        (day("2026-05-20"), 3, 0, day("2026-05-02"), day("2026-05-20"), 9)
    ]
    assert get_order_days(refresh.warehouse) == {"old": 2, "last": 10, "new": 20}
    assert unchanged_path in refresh.warehouse.book.paths()


def test_refresh_rewrites_only_changed_partitions_and_rerun_rewrites_none(
    spark, refresh, locations
):
    warehouse = refresh.warehouse
    job = RefreshJob(refresh.warehouse, locations)
    job.resume()
    unchanged_order = make_raw_order("last", "2026-05-10 10:00:00", showchzt="未出货")
    new_order = make_raw_order("new", "2026-05-09 10:00:00")
    feed_df = table(
        spark,
        "order_feed",
        [make_order_feed_row(1, unchanged_order), make_order_feed_row(2, new_order)],
    )

    def list_data_files():
        return {file for file in Path(warehouse.root.uri).rglob("part-*")}

    files_before = list_data_files()
    # Corrupt an unchanged partition to verify that updating the machine counts does not read it.
    (unchanged_file,) = Path(warehouse.book.paths()[0]).glob("part-*")
    original_bytes = unchanged_file.read_bytes()
    unchanged_file.write_bytes(b"deliberately damaged")
    job.from_feed(feed_df)
    unchanged_file.write_bytes(original_bytes)

    written_files = list_data_files() - files_before
    written_partitions = {
        file.parent.name for file in written_files if "=2026-" in file.parent.name
    }
    assert written_partitions == {"order_date=2026-05-09", "day=2026-05-09"}
    assert values(warehouse.machines.read()) == [("M1", "North", 3)]
    assert [Path(path).name[-2:] for path in warehouse.book_csv.paths()] == [
        "02",
        "09",
        "10",
    ]
    job.from_feed(feed_df)
    assert list_data_files() == files_before | written_files


def test_high_water_mark_decreases_when_latest_order_is_backdated(spark, refresh):
    store = refresh.warehouse.raw_store
    assert (store.high_water_mark(), store.size()) == (day("2026-05-10"), 2)
    feed_rows = [
        make_order_feed_row(1, make_raw_order("last", "2026-05-04 10:00:00")),
        make_order_feed_row(2, make_raw_order("undated", None)),
    ]
    refresh.from_whole_feed(table(spark, "order_feed", feed_rows))
    assert (store.high_water_mark(), store.size()) == (day("2026-05-04"), 3)


def test_export_history_persists_across_refreshes_until_superseded_by_feed(
    spark, refresh, locations, feed
):
    line_texts = [
        export_line(order_number, "2026-04-01 10:00:00")
        for order_number in ("n-old", "n-later", "only")
    ]
    line_texts += [export_line("?", "")]
    export_rows = [
        {"source_file": "Order+Details.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(line_texts, 3)
    ]
    add_export_history(
        refresh.warehouse,
        parse_export_records(table(spark, "export_lines", export_rows)),
        locations,
        with_csv=False,
    )

    def refresh_and_get_export_orders(feed_df):
        refresh.from_whole_feed(feed_df)
        return values(
            refresh.warehouse.book.read().filter("order_key IS NULL"), "order_number"
        )

    assert refresh_and_get_export_orders(feed) == ["n-later", "only"]
    later_feed_df = table(
        spark,
        "order_feed",
        [make_order_feed_row(9, make_raw_order("later", "2026-04-02 10:00:00"))],
    )
    assert refresh_and_get_export_orders(later_feed_df) == ["only"]
    assert values(
        read_published_table(refresh.warehouse, "quarantine/undated_exports"),
        "order_number",
    ) == ["?"]


def test_unreadable_refresh_time_is_treated_as_never_refreshed(spark, warehouse):
    now = parse_utc_datetime("2026-05-20 09:00:00")
    warehouse.stock.replace(
        spark.range(0, 1, 1, 1).select(F.lit(now).alias("refreshed_at"))
    )
    assert values(
        load_overview(warehouse, now), "has_book", "last_refresh", "stale"
    ) == [(False, now, False)]
    (file,) = Path(*warehouse.stock.paths()).glob("part-*")
    file.write_bytes(b"deliberately damaged")
    assert values(load_overview(warehouse, now), "last_refresh", "stale") == [
        (None, True)
    ]


def test_backfill_moves_existing_order_to_new_date_partition(refresh, feed):
    refresh.from_feed(feed, since="2026-05-01")
    assert get_order_days(refresh.warehouse) == {"old": 3, "last": 10, "new": 20}
    assert values(refresh.warehouse.machines.read()) == [("M1", "North", 3)]


@pytest.mark.parametrize("dates", [{"since": "1 May"}, {"today": "2026-5-20"}])
def test_malformed_date_is_rejected_before_any_write(warehouse, locations, feed, dates):
    with pytest.raises(ValueError):
        RefreshJob(warehouse, locations).from_feed(feed.limit(0), **dates)
    assert warehouse.raw_store.revision() == 0


def test_empty_feed_leaves_raw_store_unchanged(refresh, feed):
    rows_before = values(refresh.warehouse.raw_store.read())
    merge_feed(refresh.warehouse, feed.limit(0))
    assert values(refresh.warehouse.raw_store.read()) == rows_before


def test_interrupted_refresh_preserves_published_book_and_resumes_from_saved_files(
    spark, refresh, locations, feed
):
    def simulate_failure(step):
        raise ConnectionError(step)

    with pytest.raises(ConnectionError, match=STORE_SAVED):
        RefreshJob(refresh.warehouse, locations, on_step=simulate_failure).from_feed(
            feed
        )
    reopened_warehouse = Warehouse(spark, refresh.warehouse.root.uri)
    assert get_order_days(reopened_warehouse) == {"old": 2, "last": 10}

    RefreshJob(reopened_warehouse, locations).resume()
    assert get_order_days(reopened_warehouse) == {"old": 2, "last": 10, "new": 20}
    assert spark.read.csv(reopened_warehouse.book_csv.paths(), header=True).count() == 3


def test_orders_with_extreme_dates_are_published_and_can_be_corrected(spark, refresh):
    def receive(arrival_id, **order_times):
        feed_rows = [
            make_order_feed_row(arrival_id, make_raw_order(key, order_time))
            for key, order_time in order_times.items()
        ]
        refresh.from_whole_feed(table(spark, "order_feed", feed_rows))

    receive(
        1,
        past="0001-01-01 00:00:00",
        future="9999-12-31 23:59:59",
        skipped="1582-10-11 10:00:00",
    )
    assert get_order_days(refresh.warehouse) == {
        "old": 2,
        "last": 10,
        "past": 1,
        "future": 31,
        "skipped": 11,
    }
    receive(
        2,
        past="2026-05-03 10:00:00",
        future="2026-05-04 10:00:00",
        skipped="2026-05-05 10:00:00",
    )
    assert [
        date.day for date in values(refresh.warehouse.book.read(), "order_date")
    ] == [2, 3, 4, 5, 10]


def test_location_lookup_change_propagates_to_all_partitions(spark, refresh):
    updated_locations_df = table(
        spark, "machine_locations", [{"machine_code": "M1", "location": "South"}]
    )
    RefreshJob(refresh.warehouse, updated_locations_df, with_csv=False).resume()
    assert values(refresh.warehouse.book.read(), "location") == ["South", "South"]


def test_refresh_with_stock_enforces_step_order_throttling_and_locking(
    spark, refresh, locations
):
    steps, warehouse = [], refresh.warehouse
    job = RefreshJob(warehouse, locations, with_csv=False, on_step=steps.append)
    order_pages = table(
        spark,
        "order_pages",
        [page(1, [make_raw_order("new", "2026-05-20 10:00:00")]), page(2, body="<")],
    )
    stock_pages = table(
        spark,
        "stock_pages",
        [page(1, [{"jqbh": "M1", "spbh": "1", "spmc": "Tea", "kcsl": 4}])],
    )
    fetched_at = parse_utc_datetime("2026-05-20 09:00:00")
    expected_stock = [("M1", "1", "North", "Tea", 4, 0, 1, fetched_at)]

    def run(elapsed_seconds, stock_df=stock_pages, **options):
        return job.with_stock(
            order_pages,
            stock_df,
            now=fetched_at + dt.timedelta(seconds=elapsed_seconds),
            **options,
        )

    assert values(run(0), "total_orders", "new_orders", "shipped_revenue") == [
        (3, 1, 5)
    ]
    assert steps == [STORE_SAVED, BOOK_PUBLISHED, STOCK_PUBLISHED]
    assert values(warehouse.stock.read()) == expected_stock

    assert run(299) is None
    with warehouse.exclusive(), pytest.raises(WarehouseBusy):
        run(300)
    with pytest.raises(PySparkException):
        run(
            0,
            stock_pages.withColumn("body", F.raise_error("lost").cast("string")),
            force=True,
        )
    assert (
        run(300, table(spark, "stock_pages", [page(2, body="<", batch_seq=2)]))
        is not None
    )
    assert values(warehouse.stock.read()) == expected_stock
    assert values(
        read_published_table(warehouse, "quarantine/order_pages"), "page_id", "body"
    ) == [(2, "<")]


def test_snapshot_tolerates_unreadable_stock_and_is_overwritten_on_rerun(
    spark, tmp_path, locations
):
    output = VersionedOutput(spark, str(tmp_path))
    snapshot_time = parse_utc_datetime("2026-05-02 22:00:00")
    book_df = table(
        spark, "order_book", [make_sale("2026-05-01 10:00:00", product="Tēja")]
    )
    stock_df = stock_view(
        table(spark, "stock_feed", [make_stock_feed_row(1, 1, 5)]), book_df, locations
    )

    def export_and_collect_manifest(load_stock):
        rows = values(
            export_snapshot(output, book_df, load_stock, snapshot_time),
            "dataset",
            "documents",
            "entries",
            "error",
        )
        return {dataset: stats for dataset, *stats in rows}

    assert export_and_collect_manifest(lambda _: stock_df) == {
        "series": [1, 3, None],
        "hourly": [1, 24, None],
        "days": [1, 1, None],
        "stock": [1, 1, None],
    }
    failing_stock_df = stock_df.withColumn(
        "remaining", F.raise_error("lost").cast("int")
    )
    for load_stock in (
        lambda _: spark.read.parquet(str(tmp_path / "missing")),
        lambda _: failing_stock_df,
    ):
        document_count, entry_count, error = export_and_collect_manifest(load_stock)[
            "stock"
        ]
        assert (document_count, entry_count) == (0, 0) and error

    (snapshot_dir,) = map(Path, output.paths())
    assert list(tmp_path.glob("write=*")) == [snapshot_dir]
    days_json, summary_json = (
        "".join(map(Path.read_text, snapshot_dir.glob(f"{name}/*.json")))
        for name in ("days", "summary")
    )
    assert "Tēja" in days_json
    assert (
        json.loads(summary_json).items()
        >= {"first_date": "2026-05-01", "rev": 2.5, "machines": 1}.items()
    )
