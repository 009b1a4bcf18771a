"""Tests that the catch-up job produces the same result as running the refreshes sequentially."""

import datetime as dt
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from lanebook.jobs.catch_up import catch_up
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_order_feed_row,
    day,
    get_order_key,
    paid_on,
    make_raw_order,
    stored,
    table,
    time_text,
    values,
)

ONE_DAY = dt.timedelta(days=1)


def stated_date(order):
    date_prefix = time_text(order)[:10]
    try:
        return (
            day(date_prefix) if re.fullmatch(r"\d{4}-\d\d-\d\d", date_prefix) else None
        )
    except ValueError:
        return None


def catch_up_sequentially(store_rows, feed_rows):
    store = {row["order_key"]: row for row in store_rows}
    report = []
    for batch_seq in sorted({row["batch_seq"] for row in feed_rows}):
        batch = sorted(
            (row for row in feed_rows if row["batch_seq"] == batch_seq),
            key=lambda row: row["arrival_id"],
        )
        today = (
            max(row["fetched_at"] for row in batch)
            .astimezone(ZoneInfo("Europe/Riga"))
            .date()
        )
        watermark = max(filter(None, map(stated_date, store.values())), default=None)
        since = min(
            watermark - ONE_DAY if watermark else day("2026-05-01"), today - ONE_DAY
        )
        latest_by_key = {get_order_key(row): row for row in batch}
        upserts = {
            key: row
            for key, row in latest_by_key.items()
            if paid_on(row) and since <= paid_on(row) <= today
        }
        new_order_count = len(upserts.keys() - store.keys())
        store |= upserts
        report.append(
            (
                batch_seq,
                since,
                today,
                len(upserts),
                len(latest_by_key) - len(upserts),
                new_order_count,
                len(store),
            )
        )
    return report, store


def check(spark, warehouse, store_rows, feed_rows):
    warehouse.raw_store.replace(table(spark, "raw_store", store_rows))
    expected_report, expected_store = catch_up_sequentially(store_rows, feed_rows)
    assert (
        values(catch_up(warehouse, table(spark, "order_feed", feed_rows)))
        == expected_report
    )
    store_df = warehouse.raw_store.read()
    expected_rows = sorted(
        (key, row["zfsj"], row["spzj"]) for key, row in expected_store.items()
    )
    assert values(store_df, "order_key", "zfsj", "spzj") == expected_rows
    if expected_report:
        assert set(values(store_df, "fetched_through")) == {expected_report[-1][2]}
    return expected_report


def test_matches_sequential_refreshes_on_fleet_data(spark, warehouse, data_root):
    store, feed = (
        pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        for name in ("raw_store", "order_feed")
    )
    check(spark, warehouse, store.to_pylist(), feed.to_pylist())


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_sequential_refreshes_on_edge_cases(spark, warehouse, seed):
    tables = generate_edge_case_tables(seed)
    check(spark, warehouse, tables["raw_store"], tables["order_feed"])


def test_matches_sequential_refreshes_when_corrections_lower_watermark(
    spark, warehouse
):
    corrections = [
        make_raw_order("a", f"2026-05-{day_of_month:02d} 10:00:00")
        for day_of_month in (9, 3, 8, 7, 2, 1, 6)
    ]
    feed = [
        make_order_feed_row(index, order, batch_seq=index)
        for index, order in enumerate(corrections)
    ]
    report = check(spark, warehouse, [stored("a", "2026-05-10 10:00:00")], feed)
    assert [since.day for _, since, *_ in report] == [9, 8, 8, 7, 6, 6, 6]


def test_matches_sequential_refreshes_from_empty_store(spark, warehouse):
    orders = [
        make_raw_order("early", "2026-04-30 10:00:00"),
        make_raw_order("a", "2026-5-4 10:00:00"),
    ]
    check(
        spark,
        warehouse,
        [],
        [
            make_order_feed_row(index, order, batch_seq=index)
            for index, order in enumerate(orders)
        ],
    )


def test_empty_feed_is_noop(spark, warehouse):
    assert check(spark, warehouse, [stored("a", "2026-05-10 10:00:00")], []) == []
