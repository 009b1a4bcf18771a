"""Tests for the reports, using an order book small enough to verify by hand."""

from decimal import Decimal

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from lanebook.operators import sales, series, stock
from lanebook.operators.book import machine_dimension
from lanebook.plans.sales import dashboard_overview
from lanebook.plans.stock import refresh_stock_snapshot
from tests.support import (
    day,
    make_stock_feed_row,
    collect_records,
    make_sale,
    table,
    parse_utc_datetime,
    values,
    write_table,
)


@pytest.fixture(scope="module")
def book(spark):
    """Return a small order book. 3 and 10 May are Sundays, and the last day has only a failed shipment."""
    rows = [
        make_sale("2026-05-03 23:59:59", location="North"),
        make_sale("2026-05-04 00:00:00"),
        make_sale("2026-05-05 09:10:00", price="5.00", quantity=2),
        make_sale("2026-05-10 09:15:00"),
        make_sale("2026-05-10 09:45:00", product="Soup", price="8.00", quantity=2),
        make_sale("2026-05-10 18:00:00", machine="M2"),
        make_sale(
            "2026-05-11 08:00:00",
            "M3",
            "Soup",
            "4.00",
            quantity=0,
            shipping_status="Shipment failed",
        ),
    ]
    return table(spark, "order_book", rows)


def test_day_report_has_product_rows_subtotals_and_grand_total(book):
    report = sales.day_report(book, "2026-05-10")
    assert values(
        report,
        "row_kind",
        "label",
        "product_rank",
        "product_name",
        "qty",
        "rev",
        "machines",
    ) == [
        ("machine", "Automāts M2", None, None, 1, Decimal("2.50"), 1),
        ("machine", "North", None, None, 3, Decimal("10.50"), 1),
        ("product", "Automāts M2", 1, "Tea", 1, Decimal("2.50"), 1),
        ("product", "North", 1, "Soup", 2, Decimal("8.00"), 1),
        ("product", "North", 2, "Tea", 1, Decimal("2.50"), 1),
        ("total", None, None, None, 4, Decimal("13.00"), 2),
    ]


@pytest.mark.parametrize(
    "asked", [None, "2026-5-10", "2026-05-32", "", "2026-05-10' OR 1=1"]
)
def test_day_report_is_empty_for_day_without_sales_or_malformed_date(book, asked):
    assert sales.day_report(book, asked).isEmpty()


def test_day_cards_include_idle_machines_and_do_not_merge_products_by_alias(
    spark, book
):
    aliases = table(
        spark,
        "product_aliases",
        [{"product_name": name, "short_name": "Hot"} for name in ("Tea", "Soup")],
    )
    assert values(
        sales.day_cards(book, aliases),
        "machine_code",
        "qty",
        "products.name",
        "products.short_name",
    ) == [
        ("M1", 3, ["Soup", "Tea"], ["Hot", "Hot"]),
        ("M2", 1, ["Tea"], ["Hot"]),
        ("M3", 0, [], []),
        (None, 4, ["Soup", "Tea"], ["Hot", "Hot"]),
    ]


def test_overview_distinguishes_last_sale_date_from_latest_order_date(book):
    assert values(sales.sales_overview(book)) == [
        (
            day("2026-05-03"),
            day("2026-05-10"),
            Decimal("23.00"),
            6,
            3,
            day("2026-05-11"),
        )
    ]


def test_missing_book_is_treated_as_empty(spark, tmp_path):
    write_table(
        tmp_path / "stock_feed.parquet", "stock_feed", [make_stock_feed_row(1, 1, 5)]
    )
    write_table(tmp_path / "machine_locations.parquet", "machine_locations", [])
    assert values(dashboard_overview(spark, str(tmp_path))) == [
        (None, None, 0, 0, 0, None)
    ]
    assert values(
        refresh_stock_snapshot(spark, str(tmp_path)), "remaining", "sold7"
    ) == [(5, 0)]


@pytest.mark.parametrize(
    ("today", "dates"),
    [(None, 8), ("2026-05-12", 10), ("2026-05-01", 8), ("2026-06-01", 30)],
)
def test_dense_series_covers_all_machine_dates_and_matches_last_n_days(
    book, today, dates
):
    today = today and day(today)
    dense = values(series.dense_daily_series(book, today))
    assert len(dense) == len({row[:2] for row in dense}) == 3 * dates
    assert values(series.last_n_days(book, 9, today)) == dense[-3 * 9 :]


def test_series_are_empty_when_book_has_no_sales(book):
    failures = book.filter(F.col("shipping_status") == "Shipment failed")
    assert values(series.nest_series(failures, day("2026-05-12"))) == [
        ("M3", "Automāts M3", [], [], [])
    ]
    assert series.dense_daily_series(failures, day("2026-05-12")).isEmpty()


def test_trend_filters_dates_before_weekly_aggregation(book):
    weekly = series.sales_trend(book, day("2026-05-11"), last_days=7, grains=["week"])
    fleet_revenue = series.select_metric(weekly, "revenue").filter(
        F.isnull("machine_code")
    )
    assert values(fleet_revenue, "period_start", "value") == [
        (day("2026-05-04"), 18),
        (day("2026-05-11"), 0),
    ]


def test_unknown_grains_and_metrics_are_rejected(book):
    with pytest.raises(ValueError):
        series.sales_trend(book, day("2026-05-11"), grains=["month"])
    with pytest.raises(ValueError):
        series.select_metric(series.daily_sales(book), "profit")


def test_hourly_daily_and_weekly_totals_match(book):
    weekly = series.weekly_series(series.dense_daily_series(book))
    for df in (series.dense_hourly_series(book), series.daily_sales(book), weekly):
        assert values(df.agg(F.sum("rev"), F.sum("cnt"))) == [(23, 6)]


def test_trailing_units_window_ends_on_latest_order_date_of_any_status(book):
    assert values(stock.trailing_units_sold(book)) == [
        ("M1", "Soup", 2),
        ("M1", "Tea", 3),
        ("M2", "Tea", 1),
    ]


def test_classifies_stock_levels(spark):
    levels = {
        (0, 0): "out",
        (0, 20): "out",
        (5, 20): "low",
        (6, 20): "ok",
        (3, 0): "ok",
        (-1, 20): "low",
    }
    classified = stock.classify_stock(
        spark.createDataFrame(list(levels), "remaining int, capacity int")
    )
    assert {
        (remaining, capacity): level
        for remaining, capacity, level in values(classified)
    } == levels


def test_current_stock_uses_latest_batch_and_deduplicates_readings(spark):
    feed = table(
        spark,
        "stock_feed",
        [
            make_stock_feed_row(9, 1, 7, spbh="gone"),
            make_stock_feed_row(2, 2, 5),
            make_stock_feed_row(3, 2, 3),
        ],
    )
    assert values(stock.current_stock(feed)) == [("M1", "0001", "Tea", 3, 20)]


def test_stock_is_stale_only_above_age_threshold(spark):
    refresh_times = [
        (parse_utc_datetime("2026-05-01 11:55:00"),),
        (parse_utc_datetime("2026-05-01 11:54:59"),),
        (None,),
    ]
    snapshot = spark.createDataFrame(refresh_times, "refreshed_at timestamp")
    freshness = stock.with_freshness(
        snapshot, F.lit(parse_utc_datetime("2026-05-01 12:00:00"))
    )
    assert values(freshness, "age_seconds", "stale") == [
        (300, False),
        (301, True),
        (None, True),
    ]


def test_sql_queries_both_tables_without_modifying_session_views(spark, book):
    spark.range(1).createOrReplaceTempView("orders")
    query = """
        WITH busy AS (SELECT DISTINCT machine_code FROM machines WHERE order_lines > 1)
        SELECT '{x}' AS braces, count(*) AS lines FROM orders JOIN busy USING (machine_code) -- the last line
    """
    try:
        assert collect_records(
            sales.run_book_sql(book, machine_dimension(book), query)
        ) == [{"braces": "{x}", "lines": 5}]
        with pytest.raises(ParseException):
            sales.run_book_sql(book, machine_dimension(book), "DROP VIEW orders;")
        assert spark.table("orders").columns == ["id"]
    finally:
        spark.catalog.dropTempView("orders")


def test_sql_preserves_order_by(book):
    result = sales.run_book_sql(
        book,
        machine_dimension(book),
        "SELECT DISTINCT machine_code FROM orders ORDER BY 1 DESC;",
    )
    assert [row["machine_code"] for row in collect_records(result)] == [
        "M3",
        "M2",
        "M1",
    ]
