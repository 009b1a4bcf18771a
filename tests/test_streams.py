"""Streaming tests for late, duplicate and split batches, and for recovery from a crash between writes.

The malformed responses and export lines in this module are synthetic test data.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from lanebook.jobs.totals import totals_table, update_totals
from lanebook.operators.orders import feed_arrivals
from lanebook.sources import keyed_table
from lanebook.sources.raw_store import FEED, PAGES, RawStore
from lanebook.sources.tables import RETAINED_VERSION_FILES, VersionedOutput
from lanebook.sources.warehouse import Warehouse
from lanebook.streaming.exports import stream_exports
from lanebook.streaming.orders import stream_feed, stream_pages
from lanebook.streaming.progress import progress_table, stream_progress
from lanebook.streaming.stock import (
    alerts_table,
    live_stock_table,
    stream_alerts,
    stream_stock,
)
from tests.support import (
    make_order_feed_row,
    day,
    export_line,
    page,
    read_published_table,
    make_raw_order,
    make_stock_feed_row,
    stored,
    table,
    parse_utc_datetime,
    values,
    write_table,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def deliver(warehouse, landing):
    """Return a helper that writes rows to a new landing file and runs a stream over all available input."""
    file_counter = count()

    def write_and_run_stream(start_stream, table_name, stream_args, rows):
        if rows:
            write_table(landing / f"{next(file_counter)}.parquet", table_name, rows)
        start_stream(warehouse, str(landing), *stream_args).awaitTermination()

    return write_and_run_stream


@pytest.fixture
def no_locations(spark):
    return table(spark, "machine_locations", [])


@contextmanager
def crash_before_publishing(table_name: str) -> Iterator[None]:
    original_publish = VersionedOutput.publish

    def publish_or_fail(output, *args, **kwargs):
        if output.root.uri.endswith(f"/{table_name}"):
            raise ConnectionError("storage is gone")
        original_publish(output, *args, **kwargs)

    with patch.object(VersionedOutput, "publish", publish_or_fail), pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        yield


@pytest.mark.parametrize("share", [0, 1000], ids=["base rewritten", "revisions merged"])
def test_stream_runs_one_lookup_per_batch_and_bounds_file_count(
    spark, tmp_path, landing, monkeypatch, share
):
    monkeypatch.setattr(keyed_table, "MAX_REVISION_FOLDERS", 2)
    monkeypatch.setattr(keyed_table, "REWRITE_SHARE", share)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), grace_seconds=0)
    num_batches = 6
    with patch.object(
        RawStore, "lookup", autospec=True, side_effect=RawStore.lookup
    ) as lookup_spy:
        for batch_id in range(num_batches):
            orders = [
                make_raw_order(key, f"2026-05-0{batch_id + 1} 10:00:00")
                for key in ("moving", str(batch_id))
            ]
            write_table(
                landing / f"{batch_id}.parquet",
                "order_feed",
                [make_order_feed_row(batch_id, order) for order in orders],
            )
            stream_feed(warehouse, str(landing), update_totals).awaitTermination()

    assert lookup_spy.call_count == num_batches - 1
    assert values(totals_table(warehouse).read().filter("grain = 'day'"), "cnt") == [
        1
    ] * (num_batches - 1) + [2]
    for folder in map(Path, map(warehouse.path, ("raw_store", "sales_totals"))):
        assert len(list(folder.glob("write=*"))) <= 2
        assert len(list(folder.glob("_versions/*.json"))) <= RETAINED_VERSION_FILES


def test_later_refresh_takes_precedence_across_feed_and_pages(spark, warehouse):
    def upsert_and_read(source, arrival_id, batch_seq):
        feed_df = table(
            spark,
            "order_feed",
            [
                make_order_feed_row(
                    arrival_id, make_raw_order("a", str(arrival_id)), batch_seq
                )
            ],
        )
        warehouse.raw_store.upsert_newer(feed_arrivals(feed_df), source=source)
        return values(warehouse.raw_store.read(), "zfsj")

    assert upsert_and_read(FEED, 500, 1) == ["500"]
    assert upsert_and_read(PAGES, 7, 2) == upsert_and_read(FEED, 501, 1) == ["7"]


def test_malformed_page_is_quarantined_once_and_older_page_does_not_overwrite(
    warehouse, deliver
):
    run_batch = partial(deliver, stream_pages, "order_pages", [])
    newer_pages = [
        page(8, [make_raw_order("a", "first"), make_raw_order("a", "second")]),
        page(9, body="<html>"),
    ]
    with crash_before_publishing("raw_store"):
        run_batch(newer_pages)
    run_batch(
        [
            page(7, [make_raw_order("b", "only"), None, make_raw_order("a", "older")]),
            newer_pages[1],
        ]
    )

    assert values(warehouse.raw_store.read(), "order_key", "zfsj") == [
        ("", None),
        ("a", "second"),
        ("b", "only"),
    ]
    assert values(
        read_published_table(warehouse, "quarantine/order_pages"), "page_id"
    ) == [9]


def test_progress_handles_split_and_redelivered_refresh(spark, warehouse, deliver):
    run_batch = partial(
        deliver,
        stream_progress,
        "order_feed",
        [table(spark, "raw_store", [stored("known", None)])],
    )
    arrivals = [
        ("known", 1),
        ("a", 1),
        ("a", 2),
        ("b", 2),
        ("b", 2),
        ("c", 2),
        ("a", 3),
    ]
    rows = [
        make_order_feed_row(i, make_raw_order(key, None), batch_seq)
        for i, (key, batch_seq) in enumerate(arrivals)
    ]
    run_batch(rows[:4])
    assert values(progress_table(warehouse).read()) == [
        (1, 2, 2, 1, 2),
        (2, 2, 2, 1, 3),
    ]
    with crash_before_publishing("refresh_progress"):
        run_batch(rows[3:])
    run_batch([])
    assert values(progress_table(warehouse).read()) == [
        (1, 2, 2, 1, 2),
        (2, 4, 3, 2, 4),
        (3, 1, 1, 0, 4),
    ]


def test_live_stock_merges_split_refresh_and_ignores_stale_refresh(
    warehouse, deliver, no_locations
):
    run_batch = partial(deliver, stream_stock, "stock_feed", [no_locations])
    last_fetched_at = parse_utc_datetime("2026-05-02 09:07:00")
    run_batch(
        [
            make_stock_feed_row(1, 1, 9, spbh="gone"),
            make_stock_feed_row(5, 2, 4),
            make_stock_feed_row(4, 2, 8, fetched_at=last_fetched_at),
        ]
    )
    run_batch(
        [make_stock_feed_row(99, 1, 1), make_stock_feed_row(98, 1, 1, spbh="late")]
    )
    run_batch(
        [make_stock_feed_row(3, 2, 7), make_stock_feed_row(6, 2, None, spbh=None)]
    )
    assert values(
        live_stock_table(warehouse).read(), "product_code", "remaining", "refreshed_at"
    ) == [
        ("0001", 4, last_fetched_at),
        (None, 0, last_fetched_at),
    ]


def test_alerts_are_written_exactly_once_when_stock_levels_write_fails(
    warehouse, deliver
):
    run_batch = partial(deliver, stream_alerts, "stock_feed", [])
    run_batch([make_stock_feed_row(1, 1, 5), make_stock_feed_row(2, 2, 4)])
    with crash_before_publishing("stock_levels"):
        run_batch(
            [make_stock_feed_row(3, 3, 20, spbh="other"), make_stock_feed_row(4, 4, 0)]
        )
    run_batch(
        [
            make_stock_feed_row(4, 4, 0),
            make_stock_feed_row(5, 5, None),
            make_stock_feed_row(6, 6, 20),
        ]
    )
    run_batch(
        [
            make_stock_feed_row(7, 6, 0, spbh="in a later file of the same refresh"),
            make_stock_feed_row(2, 2, 4),
        ]
    )
    assert values(
        alerts_table(warehouse).read(), "batch_seq", "previous_level", "stock_level"
    ) == [
        (1, "ok", "low"),
        (4, "low", "out"),
        (6, "ok", "out"),
        (6, "out", "ok"),
    ]


def test_late_export_takes_precedence_when_file_name_sorts_first(
    warehouse, landing, no_locations
):
    def ingest_export(name, *lines):
        (landing / f"Order+Details {name}.csv").write_text(
            "\n".join(["", "header", *lines])
        )
        stream_exports(warehouse, str(landing), no_locations).awaitTermination()

    ingest_export(
        "b",
        export_line("1", paid="2026-05-01 10:00:00"),
        export_line("2"),
        export_line(""),
        "Total,3",
    )
    with crash_before_publishing("orders"):
        ingest_export("a", export_line("1", paid="bad"), export_line(""), "Total,2")
    ingest_export("c", export_line("2"), export_line("3"))

    order_sources = values(warehouse.book.read(), "order_number", "source_file")
    assert [(number, name[-5]) for number, name in order_sources] == [
        ("1", "a"),
        ("2", "b"),
        ("3", "c"),
        (None, "a"),
    ]
    assert day("2026-05-01") not in values(warehouse.book.read(), "order_date")
    assert values(
        read_published_table(warehouse, "quarantine/export_lines"), "line_text"
    ) == ["Total,2", "Total,3"]


def test_stream_with_trigger_interval_keeps_running(warehouse, landing, tmp_path):
    write_table(tmp_path / "1.parquet", "stock_feed", [make_stock_feed_row(1, 1, 0)])
    query = stream_alerts(warehouse, str(landing), interval="200 milliseconds")
    try:
        query.processAllAvailable()
        (landing / "1.parquet").hardlink_to(tmp_path / "1.parquet")
        query.processAllAvailable()
        assert values(alerts_table(warehouse).read(), "stock_level") == ["out"]
    finally:
        query.stop()
