"""Edge-case tests for the built-in queries, using small inputs and hand-calculated expected results.

The responses and export lines in this module are synthetic test data.
"""

import json
import math
from decimal import Decimal

import pytest
from lanebook.plans.index import all_queries
from lanebook.schemas import EXPORT_FIELDS
from tests.support import (
    make_order_feed_row,
    write_data_folder,
    day,
    export_line,
    page,
    make_raw_order,
    make_stock_feed_row,
    make_sale,
    stored,
    table,
    parse_utc_datetime,
    values,
    parse_naive_datetime,
)

FAILED_STATUS = "Shipment failed"


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects the selected columns, sorted."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> list:
        return values(
            all_queries()[query_name](spark, write_data_folder(tmp_path, **tables)),
            *columns.split(),
        )

    return run_query


def exported(number: str, paid: str = "2026-05-04 10:00:00", **changes: str) -> str:
    return ",".join(
        (
            dict(zip(EXPORT_FIELDS, export_line(number, paid).split(","))) | changes
        ).values()
    )


def files(**lines: list[str]) -> list[dict]:
    return [
        {
            "source_file": f"Order+Details{name}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for name, file_lines in lines.items()
        for line_no, text in enumerate(file_lines, 3)
    ]


def response(
    page_id: int, request_id: int, page_no: int, total: int | None, orders: list
) -> dict:
    body = json.dumps({"data": {"total": total, "data": orders}})
    window = {"window_start": day("2026-05-01"), "window_end": day("2026-05-07")}
    return page(page_id, body=body, request_id=request_id, page_no=page_no, **window)


def test_unrefunded_failures_include_requested_refunds(ask):
    def make_failed_line(number, **changes):
        return exported(number, shipping_status=FAILED_STATUS, **changes)

    initial_lines = [
        make_failed_line(number)
        for number in ("silent", "asked", "paid", "timed", "shipped")
    ]
    later_lines = [
        make_failed_line("asked", refund_status="Requested"),
        make_failed_line("paid", refund_status="Refunded"),
    ]
    later_lines += [
        make_failed_line("timed", refund_time="2026-05-05 10:00:00"),
        exported("shipped"),
    ]
    later_lines += [make_failed_line("free", payment_amount="0")]
    unrefunded = ask(
        "unrefunded_failures",
        "order_number amount refund_status",
        export_lines=files(a=initial_lines, b=later_lines),
    )
    assert unrefunded == [("asked", 2.5, "Requested"), ("silent", 2.5, None)]


def test_refill_includes_units_sold_once_per_product_name(ask):
    stock_levels = [
        ("M1", "1", 5, 7),
        ("M2", "1", 0, 6),
        ("M2", "2", -1, 6),
        ("M3", "1", 9, 2),
    ]
    feed = [
        make_stock_feed_row(
            2 * i + step, 1 + step, stock[step], jqbh=machine, spbh=code
        )
        for i, (machine, code, *stock) in enumerate(stock_levels)
        for step in (0, 1)
    ]
    sales = [
        make_sale("2026-05-01 18:00", machine, quantity=7)
        for machine in ("M1", "M2", "M3")
    ]
    visits = ask(
        "refill_visits",
        "machine_code products units_added were_sold_out",
        stock_feed=feed,
        order_book=sales,
    )
    assert visits == [("M1", 1, 9, 0), ("M2", 1, 19, 1)]


def test_days_of_cover_sums_stock_across_codes_per_product_name(ask):
    feed = [
        make_stock_feed_row(1, 1, 7),
        make_stock_feed_row(2, 1, 7, spbh="2"),
        make_stock_feed_row(3, 1, -4, spbh="3"),
    ]
    feed += [make_stock_feed_row(4, 1, 5, spbh="4", spmc="Idle")]
    sales = [make_sale("2026-05-01 10:00", quantity=7)]
    assert ask(
        "days_of_cover",
        "product_name codes days_left",
        stock_feed=feed,
        order_book=sales,
    ) == [("Tea", 3, 14)]


def test_capacity_audit_uses_readings_since_last_capacity_change(ask):
    histories = {
        "lowered": [(18, 20), (8, 10)],
        "exceeded": [(11, 10), (8, 10)],
        "half": [(1, 20), (10, 20)],
        "oversized": [(1, 20), (9, 20)],
        "missing": [(5, 20), (4, None)],
    }
    rows = [
        (code, batch_seq, *reading)
        for code, history in histories.items()
        for batch_seq, reading in enumerate(history)
    ]
    feed = [
        make_stock_feed_row(i, batch_seq, stock, spbh=code, kcrl=capacity)
        for i, (code, batch_seq, stock, capacity) in enumerate(rows)
    ]
    assert ask("capacity_audit", "product_code finding most_seen", stock_feed=feed) == [
        ("exceeded", "exceeded", 11),
        ("missing", "missing", 4),
        ("oversized", "oversized", 9),
    ]


def test_missing_pages_are_detected_and_added_to_refetch_plan(ask):
    a = make_raw_order("a", None)
    b = make_raw_order("b", None)
    pages = [
        response(1, 1, 1, 2, [a]),
        response(2, 1, 1, 2, [a, b]),
        response(3, 2, 1, 101, [a]),
    ]
    pages += [
        response(4, 3, 1, 3001, [a]),
        response(5, 4, 1, None, []),
        response(6, 5, 1, 2, [a, a]),
    ]
    assert ask(
        "page_fetch_completeness",
        "request_id responses pages received outcome",
        order_pages=pages,
    ) == [
        (1, 2, 1, 2, "complete"),
        (2, 1, 1, 1, "incomplete"),
        (3, 1, 1, 1, "capped"),
        (4, 1, 0, 0, "unanswered"),
        (5, 1, 1, 1, "incomplete"),
    ]
    plan = ask("refetch_plan", "request_id action missing_pages", order_pages=pages)
    assert [row[1] for row in plan] == [
        "fetch_pages",
        "split_window",
        "repeat_window",
        "repeat_window",
    ]
    assert plan[0][2] == [2, 3]


def test_merge_orders_by_fetch_window_before_page_number(ask):
    old_order = make_raw_order("a", "1")
    new_order = make_raw_order("a", "2")
    other_order = make_raw_order("b", "1")
    pages = [
        response(9, 1, 2, 2, [old_order, other_order]),
        response(1, 2, 1, 1, [new_order]),
    ]
    pages += [page(2, body="<", request_id=3, page_no=1)]
    columns = "request_id received new_orders changed_orders kept_orders total_orders"
    merge_log = ask(
        "merge_fetch_windows", columns, order_pages=pages, raw_store=[stored("a", "1")]
    )
    assert merge_log == [(1, 2, 1, 0, 1, 2), (2, 1, 0, 1, 1, 2), (3, 0, 0, 0, 0, 2)]


def test_field_drift_flags_type_changes_and_uses_last_duplicate_key(ask):
    entries = [
        '{"spzj": "1", "x": null}',
        r'{"spzj": "1", "spzj": 1, "x": null, "": ["a\"b"]}, "{}", 7, {}',
    ]
    pages = [
        page(i, body=f'{{"data": {{"data": [{text}]}}}}', batch_seq=i)
        for i, text in enumerate(entries)
    ]
    assert ask(
        "response_field_drift",
        "batch_seq field json_type entries declared is_new",
        order_pages=pages,
    ) == [
        (0, "spzj", "string", 1, True, False),
        (0, "x", "null", 1, False, False),
        (1, "", "array", 2, False, True),
        (1, "spzj", "number", 2, True, True),
        (1, "x", "null", 2, False, False),
    ]


def test_reverting_to_previous_values_creates_new_version(ask):
    feed = [
        make_order_feed_row(i, make_raw_order("a", None, spzj=price))
        for i, price in enumerate(["1", "1", None, "1"])
    ]
    versions = ask(
        "order_change_history", "version_no arrival_id changed_fields", order_feed=feed
    )
    assert versions == [(1, 0, []), (2, 2, ["spzj"]), (3, 3, ["spzj"])]


def test_lateness_uses_local_days_and_first_arrival_of_new_orders(ask):
    payment_dates = [
        ("late", "05-20"),
        ("late", "05-01"),
        ("ahead", "05-22"),
        ("known", "05-01"),
        ("bad", "13-01"),
    ]
    orders = [
        make_raw_order(key, f"2026-{month_day} 10:00:00")
        for key, month_day in payment_dates
    ]
    store = [stored("known", None)]
    feed = [
        make_order_feed_row(i, order, fetched="2026-05-20 21:00")
        for i, order in enumerate(orders)
    ]
    lateness = ask(
        "order_arrival_lateness",
        "days_late orders covered_share",
        order_feed=feed,
        raw_store=store,
    )
    assert lateness == [(-1, 1, 0.5), (1, 1, 1.0)]


def test_order_date_change_restates_both_days_and_skips_unreported_days(ask):
    store = [stored("a", "2026-05-01 10:00:00"), stored("b", "2026-05-02 10:00:00")]
    feed = [
        make_order_feed_row(1, make_raw_order("a", "2026-05-02 11:00:00")),
        make_order_feed_row(2, make_raw_order("c", "2026-05-03 10:00:00")),
    ]
    columns = "order_date old_cnt new_cnt rev_change"
    changes = ask(
        "daily_revenue_restatements", columns, order_feed=feed, raw_store=store
    )
    assert changes == [(day("2026-05-01"), 1, 0, -2.5), (day("2026-05-02"), 1, 2, 2.5)]


def test_column_audit_compares_prices_numerically(ask):
    lines = [
        exported("1", original_price="2.50"),
        exported("2", payment_amount="2.51", merchant_id="2", remarks="x"),
    ]
    audit = ask(
        "audit_export_columns",
        "column_name rows_checked violations",
        export_lines=files(a=lines),
    )
    assert len(audit) == 12
    assert [row for row in audit if row[2]] == [
        ("merchant_id", 2, 1),
        ("payment_amount", 2, 1),
        ("remarks", 2, 1),
    ]


def test_duplicates_conflict_only_when_values_differ(ask):
    lines = files(
        b=[exported("1"), exported("1"), exported("2")],
        a=[exported("1", remarks="x"), exported("2")],
    )
    columns = "order_number copies variants differing_fields kept_file"
    conflicts = ask("conflicting_export_orders", columns, export_lines=lines)
    assert conflicts == [("1", 3, 2, ["remarks"], "Order+Detailsa.csv")]


def test_adjacent_and_nested_date_ranges_have_no_coverage_gap(ask):
    day_ranges = {
        "a": (1, 9),
        "nested": (2, 3),
        "adjoining": (10, 11),
        "late": (13, 13),
    }
    lines = {
        name: [exported("1", f"2026-05-{day_no:02d} 10:00:00") for day_no in bounds]
        for name, bounds in day_ranges.items()
    }
    assert ask(
        "export_coverage_gaps", "gap_start days", export_lines=files(**lines)
    ) == [(day("2026-05-12"), 1)]


def test_reconciliation_reports_each_finding_type(ask):
    keys = ["same", "price", "twice", "twice2", "fed"]
    store = [stored(key, "2026-05-04 10:00:00", ddbh=key.rstrip("2")) for key in keys]
    lines = files(
        a=[
            exported("same"),
            exported("price", commodity_price="3"),
            exported("twice"),
            exported("old"),
        ]
    )
    columns = "order_number finding differing_fields"
    assert ask(
        "reconcile_exports_with_store", columns, export_lines=lines, raw_store=store
    ) == [
        ("fed", "only_store", []),
        ("old", "only_export", []),
        ("price", "differs", ["price_eur"]),
        ("twice", "ambiguous", []),
    ]


def test_combined_sales_backfill_only_missing_orders_in_feed_format(ask):
    store = [
        stored("a", "2026-05-05 10:00:00", ddbh="both"),
        stored("b", "void", ddbh="voided"),
    ]
    voided_line = exported("voided", shipping_status="已出货!", quantity="")
    lines = files(a=[exported("both"), voided_line, exported("undated", "?")])
    columns = "order_key order_number cargo_lane quantity shipping_status"
    assert ask("combine_sales_books", columns, export_lines=lines, raw_store=store) == [
        ("a", "both", "001", 1, "Goods Shipped"),
        (None, "voided", "007", 0, "Goods Shipped"),
    ]


def test_weekend_demand_is_mean_of_four_weekends_rounded_up(ask):
    units_by_date = {"05-03": 50, "05-08": 5, "05-14": 50, "05-31": 4}
    sales = [
        make_sale(f"2026-{month_day} 10:00", quantity=quantity)
        for month_day, quantity in units_by_date.items()
    ]
    feed = [
        make_stock_feed_row(1, 1, 3),
        make_stock_feed_row(2, 1, 2, spbh="short"),
        make_stock_feed_row(3, 1, -1, spbh="under"),
    ]
    plan = ask(
        "weekend_restock_plan",
        "product_code weekend_demand to_load",
        stock_feed=feed,
        order_book=sales,
    )
    assert plan == [("short", 3, 1), ("under", 3, 3)]


def test_sale_at_reading_timestamp_counts_in_preceding_interval(ask):
    feed = [
        make_stock_feed_row(i, i, stock)
        for i, stock in enumerate([10, 9, None, 5, 20], 1)
    ]
    sales = [
        make_sale("2026-05-01 12:00"),
        make_sale("2026-05-02 12:00"),
        make_sale("2026-05-03 12:00"),
    ]
    movements = ask(
        "stock_movements",
        "batch_seq sold unexplained movement",
        stock_feed=feed,
        order_book=sales,
    )
    assert movements == [(4, 1, -3, "loss"), (5, 0, 15, "refill")]


def test_stockout_lost_revenue_is_estimated_from_previous_28_days(ask):
    feed = [
        make_stock_feed_row(i, i, stock) for i, stock in enumerate([0, 0, -1, 0], 1)
    ]
    prices = {"04-02": "999", "04-03": "14", "04-30": "14", "05-01": "999"}
    sales = [
        make_sale(f"2026-{month_day} 10:00", price=price)
        for month_day, price in prices.items()
    ]
    episodes = ask(
        "stockout_episodes",
        "first_batch_seq readings hours lost_revenue",
        stock_feed=feed,
        order_book=sales,
    )
    assert episodes == [(1, 2, 48, pytest.approx(2)), (4, 1, 0, 0)]


def test_failed_order_as_of_join_includes_reading_at_same_timestamp(ask):
    sales = [
        make_sale(f"2026-05-{day_time}", shipping_status=FAILED_STATUS)
        for day_time in ("01 11:59:59", "01 12:00:00", "02 12:00:00")
    ]
    feed = [make_stock_feed_row(1, 1, 3), make_stock_feed_row(2, 2, 0)]
    causes = ask(
        "stock_at_failed_orders",
        "payment_time cause",
        stock_feed=feed,
        order_book=sales,
    )
    assert [cause for _, cause in causes] == ["unknown", "stocked", "empty"]


def test_detects_added_renamed_and_removed_products(ask):
    feed = [make_stock_feed_row(1, 1, 1), make_stock_feed_row(2, 1, 1, spbh="gone")]
    feed += [
        make_stock_feed_row(3, 2, 1, spmc="Chai"),
        make_stock_feed_row(4, 2, 1, spbh="new"),
    ]
    assert ask(
        "stock_list_changes", "product_code change old_name new_name", stock_feed=feed
    ) == [
        ("0001", "renamed", "Tea", "Chai"),
        ("gone", "removed", "Tea", None),
        ("new", "added", None, "Tea"),
    ]


def test_rolling_units_sold_uses_seven_day_window(ask):
    sales = [make_sale("2026-05-01 10:00", quantity=2), make_sale("2026-05-07 10:00")]
    sales += [make_sale("2026-05-08 10:00", shipping_status=FAILED_STATUS)]
    assert [
        units for _, units in ask("rolling_units_sold", "as_of sold7", order_book=sales)
    ] == [2] * 6 + [3, 1]


def test_totals_by_machine_weekday_and_status(ask):
    sales = [
        make_sale("2026-05-04 10:00", location="A"),
        make_sale("2026-05-05 10:00", location="B", price=None),
        make_sale(None),
    ]
    sales.append(make_sale("2026-05-04 10:00", "M2", shipping_status=FAILED_STATUS))
    kpis = ask("machine_kpis", "machine_code label rev cnt", order_book=sales)
    assert kpis == [
        ("M1", "B", 2.5, 2),
        ("M2", "Automāts M2", 0, 0),
        (None, None, 2.5, 2),
    ]
    weekdays = ask(
        "weekday_demand", "machine_code weekday order_share", order_book=sales
    )
    assert len(weekdays) == 14
    expected_shares = [
        (code, name, 0.5) for code in ("M1", None) for name in ("Monday", "Tuesday")
    ]
    assert [row for row in weekdays if row[2]] == expected_shares
    assert ask(
        "shipping_status_summary",
        "machine_code shipping_status cnt amount order_share",
        order_book=sales,
    ) == [
        ("M1", "Goods Shipped", 3, 5, 1),
        ("M2", FAILED_STATUS, 1, 2.5, 1),
        (None, "Goods Shipped", 3, 5, 0.75),
        (None, FAILED_STATUS, 1, 2.5, 0.25),
    ]


def test_streak_requires_three_failures_on_same_normalized_lane(ask):
    statuses = [
        {"f": FAILED_STATUS, "s": "Goods Shipped"}[letter] for letter in "ffsfffsffff"
    ]
    sales = [
        make_sale(
            f"2026-05-01 10:{minute:02d}",
            cargo_lane=["7", "007"][minute % 2],
            shipping_status=status,
        )
        for minute, status in enumerate(statuses)
    ]
    assert ask(
        "lane_failure_streaks",
        "cargo_lane started_at failures amount ongoing",
        order_book=sales,
    ) == [
        ("007", parse_naive_datetime("2026-05-01 10:03"), 3, 7.5, False),
        ("007", parse_naive_datetime("2026-05-01 10:07"), 4, 10, True),
    ]


def test_inactivity_must_exceed_72_hours(ask):
    sales = [
        make_sale(f"2026-05-{day_time}")
        for day_time in ("01 10:00:00", "04 10:00:00", "07 10:00:01")
    ]
    sales.append(make_sale("2026-05-11 10:00:01", "M2", shipping_status=FAILED_STATUS))
    inactive_periods = ask(
        "machine_silent_periods", "next_sale silent_seconds", order_book=sales
    )
    assert inactive_periods == [
        (parse_naive_datetime("2026-05-07 10:00:01"), 72 * 3600 + 1),
        (None, 96 * 3600),
    ]


def test_anomaly_score_threshold_of_three_is_inclusive(ask):
    order_counts = {
        "spikes": [3, 3, 3, 3, 9],
        "almost": [3, 3, 3, 3, 8],
        "drops": [15, 15, 15, 15, 3],
    }
    sales = [
        make_sale(f"2026-05-{1 + 7 * week:02d} 10:00", machine)
        for machine, counts in order_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    anomalies = ask(
        "unusual_sales_days", "machine_code score direction", order_book=sales
    )
    assert anomalies == [("drops", -3, "drop"), ("spikes", 3, "spike")]


def test_reverting_to_previous_price_or_location_starts_new_period(ask):
    sales = [
        make_sale(f"2026-05-0{day_no} 10:00", price=price, location=price)
        for day_no, price in enumerate("2232", 1)
    ]
    sales.append(make_sale("2026-05-01 11:00", price="9", quantity=2))
    prices = ask(
        "product_price_history",
        "period_no price_eur previous_price cnt",
        order_book=sales,
    )
    assert prices == [(1, 2, None, 2), (2, 3, 2, 1), (3, 2, 3, 1)]
    locations = ask(
        "machine_location_history",
        "period_no location order_lines rev",
        order_book=sales,
    )
    assert locations == [(1, "2", 2, 4), (2, "3", 1, 3), (3, "2", 1, 2)]


def test_elasticity_is_minus_one_when_price_doubles_and_share_halves(ask):
    sales = []
    for week, units in enumerate([4, 2, 4, 2]):
        paid_at = f"2026-05-{4 + 7 * week:02d} 10:00"
        sales += [
            make_sale(paid_at, price="4", quantity=units),
            make_sale(paid_at, product="Flat", price=8 - units, quantity=8 - units),
        ]
    assert ask(
        "price_elasticity", "product_name weeks elasticity intercept", order_book=sales
    ) == [
        ("Flat", 4, None, None),
        ("Tea", 4, pytest.approx(-1), pytest.approx(math.log(0.5))),
    ]


def test_excess_revenue_counts_only_exact_duplicates(ask):
    duplicate_sale = make_sale("2026-05-01 10:00", order_number="7")
    unnumbered_sale = make_sale("2026-05-01 10:00", order_number="")
    sales = [
        duplicate_sale,
        duplicate_sale,
        duplicate_sale | {"machine_code": "M2"},
        unnumbered_sale,
        unnumbered_sale,
    ]
    duplicates = ask(
        "repeated_order_numbers",
        "order_number copies variants machines excess_rev",
        order_book=sales,
    )
    assert duplicates == [("7", 3, 2, 2, Decimal("2.50"))]


def test_like_for_like_growth_excludes_started_and_stopped_machines(ask):
    revenues = [
        ("04", "stays", "10"),
        ("17", "stays", "15"),
        ("04", "stops", "7"),
        ("11", "starts", "100"),
    ]
    sales = [
        make_sale(f"2026-05-{day_no} 10:00", machine, price=price)
        for day_no, machine, price in revenues
    ]
    growth = ask(
        "like_for_like_growth",
        "same_machines started_machines stopped_machines growth",
        order_book=sales,
    )
    assert growth == [(5, 100, -7, 0.5)]
