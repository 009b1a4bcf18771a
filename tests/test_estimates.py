"""Tests that approximate aggregations match exact results within their documented error bounds."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lanebook.operators import sketches
from lanebook.plans import insights
from tests.support import (
    make_order_feed_row,
    get_order_key,
    paid_on,
    make_raw_order,
    read_rows,
    make_sale,
    read_shipped_sales,
    table,
    values,
)


def start_of_week(date):
    return date - dt.timedelta(days=date.weekday())


def test_approx_distinct_orders_and_machines(spark, any_data):
    orders = defaultdict(set)
    machines = defaultdict(set)
    for row in read_rows(any_data, "order_feed"):
        if date := paid_on(row):
            for period in [("day", date), ("week", start_of_week(date)), ("all", None)]:
                orders[period].add(get_order_key(row))
                machines[period].add(row["jqbh"])

    estimates = values(insights.approx_distinct_orders(spark, any_data))
    assert Counter(row[:2] for row in estimates) == Counter(orders.keys())
    for grain, start, estimated_orders, estimated_machines in estimates:
        assert estimated_orders == pytest.approx(len(orders[grain, start]), rel=0.03)
        assert estimated_machines == pytest.approx(
            len(machines[grain, start] - {None, ""}), rel=0.03
        )


def test_daily_sketches_merge_over_date_range(spark):
    orders = [
        make_raw_order(key, f"2026-05-0{day} 10:00:00")
        for key, day in [("a", 1), ("b", 2), ("b", 3), (None, 3)]
    ]
    sketches_df = sketches.daily_order_sketches(
        table(spark, "order_feed", [make_order_feed_row(0, order) for order in orders])
    )
    assert values(
        sketches.distinct_orders_between(sketches_df, "2026-05-02", "2026-05-09")
    ) == [(2, 1)]


def test_approx_order_value_quantiles(spark, any_data):
    prices_by_machine = defaultdict(list)
    for row in read_shipped_sales(any_data):
        if row["price_eur"] is not None:
            prices_by_machine[row["machine_code"]].append(row["price_eur"])
            prices_by_machine[None].append(row["price_eur"])

    estimates = values(insights.approx_order_value_quantiles(spark, any_data))
    assert {machine: count for machine, count, *_ in estimates} == {
        key: len(prices) for key, prices in prices_by_machine.items()
    }
    for machine, count, *quantiles in estimates:
        sorted_prices = sorted(prices_by_machine[machine])
        tolerance = 1 + count / 1000
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_prices, price) + 1
            max_rank = bisect_right(sorted_prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def check_best_sellers(estimates, sales):
    exact_counts = Counter(
        (start_of_week(row["order_date"]), row["product_name"]) for row in sales
    )
    weekly_totals = Counter(start_of_week(row["order_date"]) for row in sales)
    assert {row[:2] for row in estimates} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * weekly_totals[key[0]]
    }
    for week, product, estimated_orders, week_orders in estimates:
        assert week_orders == weekly_totals[week]
        assert exact_counts[week, product] >= 0.009 * week_orders
        assert (
            abs(estimated_orders - exact_counts[week, product]) <= 0.0005 * week_orders
        )


def test_approx_best_sellers(spark, any_data):
    sales = [
        row
        for row in read_shipped_sales(any_data)
        if row["order_date"] and row["product_name"]
    ]
    check_best_sellers(values(insights.approx_best_sellers(spark, any_data)), sales)


def test_approx_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    names = (
        ["exactly 1%"] * 1000
        + ["too few"] * 850
        + ["popular"] * 8150
        + [f"rare {n}" for n in range(90_000)]
    )
    random.Random(1).shuffle(names)
    sales = [make_sale("2026-05-01 10:00:00", product=name) for name in names]
    check_best_sellers(
        values(sketches.weekly_best_sellers(table(spark, "order_book", sales))), sales
    )
