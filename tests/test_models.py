"""Tests for the models: exact counts and totals, holdout accuracy, and absence of data leakage."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanebook.models import (
    appeal,
    assortment,
    failure_risk,
    forecast,
    segments,
    stockout_risk,
    true_demand,
)
from lanebook.models.scores import risk_scores
from lanebook.operators.stock import current_stock
from lanebook.plans import predictions
from lanebook.sources.franchise import to_order_book
from lanebook.sources.inputs import load
from tests.support import (
    assert_same_table,
    read_rows,
    make_stock_feed_row,
    collect_records,
    make_sale,
    read_shipped_sales,
    table,
    values,
    parse_naive_datetime,
)


def latest_day(data_dir):
    return max(
        filter(None, (row["order_date"] for row in read_rows(data_dir, "order_book"))),
        default=None,
    )


def rows_with_age(data_dir, rows):
    """Pair each dated row with its age in days relative to the latest order date."""
    latest = latest_day(data_dir)
    return [
        (row, (latest - row["order_date"]).days) for row in rows if row["order_date"]
    ]


def pairwise_auc(outcomes):
    """Compute AUC by pairwise comparison of (risk, positive count, negative count) tuples."""
    risk, positives, negatives = map(np.array, zip(*outcomes))
    concordant = sum(
        count * (negatives[risk < score].sum() + negatives[risk == score].sum() / 2)
        for score, count, _ in outcomes
    )
    return concordant / positives.sum() / negatives.sum()


def test_forecast_covers_recent_products_with_exact_baselines_and_actuals(
    spark, any_data
):
    baselines, actuals = Counter(), Counter()
    for row, age in rows_with_age(any_data, read_shipped_sales(any_data)):
        if row["product_name"] and 7 <= age < 35:
            baselines[row["machine_code"], row["product_name"]] += row["quantity"] or 0
        actuals[row["machine_code"], row["product_name"], row["order_date"]] += (
            row["quantity"] or 0
        )

    rows = values(predictions.forecast_product_demand(spark, any_data))
    latest = latest_day(any_data)
    expected = [
        (*pair, latest - dt.timedelta(age)) for pair in baselines for age in range(7)
    ]
    assert [row[:3] for row in rows] == sorted(expected)
    for machine, product, date, forecast_qty, baseline_qty, actual_qty in rows:
        assert 0 <= forecast_qty < math.inf
        assert (baseline_qty, actual_qty) == (
            baselines[machine, product] / 28,
            actuals[machine, product, date],
        )


def test_forecast_outperforms_mean_baseline(spark, large_fleet):
    result = predictions.forecast_product_demand(spark, large_fleet)
    predicted, baseline, actual = np.array(
        values(result, "forecast_qty", "baseline_qty", "actual_qty")
    ).T
    error, baseline_error = (
        (((qty - actual) / (1 + baseline)) ** 2).sum() for qty in (predicted, baseline)
    )
    improvement = 1 - error / baseline_error
    assert improvement > 0.07
    assert forecast.forecast_scores(result).first().improvement == pytest.approx(
        improvement
    )


def test_old_sales_affect_forecast_weekday_seasonality(spark):
    recent = [make_sale(f"2026-07-{date:02d} 10:00") for date in range(1, 15)]

    def get_friday_to_monday_ratio(rows):
        qty_by_date = dict(
            values(
                forecast.forecast_demand(table(spark, "order_book", rows)),
                "forecast_date",
                "forecast_qty",
            )
        )
        return qty_by_date[dt.date(2026, 7, 17)] / qty_by_date[dt.date(2026, 7, 20)]

    assert get_friday_to_monday_ratio(recent) == pytest.approx(1)
    assert get_friday_to_monday_ratio(
        [*recent, *[make_sale("2026-01-02 10:00")] * 2]
    ) == pytest.approx(2)


def test_auc_is_exact_for_very_small_risks(spark):
    risks = spark.range(100).withColumn("risk", F.col("id") * 1e-9)
    assert (
        risk_scores(risks, F.lit(1), (F.col("id") >= 60).cast("int")).first().auc == 1
    )


def test_failure_risk_covers_training_lanes_with_exact_outcomes(spark, any_data):
    training_lanes = set()
    attempts = Counter()
    failures = Counter()
    for row, age in rows_with_age(any_data, read_rows(any_data, "order_book")):
        lane = row["machine_code"], row["cargo_lane"].rjust(3, "0")
        if row["cargo_lane"] and row["shipping_status"] in (
            "Goods Shipped",
            "Shipment failed",
        ):
            if age >= 14:
                training_lanes.add(lane)
            else:
                attempts[lane] += 1
                failures[lane] += row["shipping_status"] == "Shipment failed"

    lanes = predictions.shipment_failure_risk(spark, any_data)
    assert values(lanes.drop("risk")) == sorted(
        (*lane, attempts[lane], failures[lane]) for lane in training_lanes
    )
    assert all(0 <= risk <= 1 for risk in values(lanes, "risk"))


def test_failure_risk_predicts_holdout_failures(spark, large_fleet):
    lanes = predictions.shipment_failure_risk(spark, large_fleet)
    holdout = values(lanes, "risk", "test_attempts", "test_failures")
    outcomes = [
        (risk, failures, attempts - failures) for risk, attempts, failures in holdout
    ]
    scores = failure_risk.failure_risk_scores(lanes).first()
    base_rate = scores.events / scores.outcomes
    assert pairwise_auc(outcomes) > 0.75
    assert scores.auc == pytest.approx(pairwise_auc(outcomes))
    assert scores.squared_error < 0.95 * base_rate * (1 - base_rate)


def test_stockout_risk_covers_stock_at_cutoff_with_exact_outcomes(spark, any_data):
    feed = sorted(read_rows(any_data, "stock_feed"), key=lambda row: row["arrival_id"])
    cutoff, *holdout_batches = sorted({row["batch_seq"] for row in feed})[-4:] or [None]
    stock = {(row["jqbh"], row["spbh"], row["batch_seq"]): row["kcsl"] for row in feed}
    expected = []
    for (machine, code, batch_seq), remaining in stock.items():
        if (
            batch_seq == cutoff
            and None not in (machine, code, remaining)
            and remaining > 0
        ):
            holdout_levels = {
                stock.get((machine, code, batch)) for batch in holdout_batches
            } - {None}
            expected.append(
                (
                    machine,
                    code,
                    remaining,
                    0 in holdout_levels if holdout_levels else None,
                )
            )

    products = predictions.stockout_risk(spark, any_data)
    assert values(products.drop("risk")) == sorted(expected)
    assert all(0 <= risk <= 1 for risk in values(products, "risk"))


def test_stockout_risk_predicts_holdout_stockouts(spark, large_fleet):
    products = values(predictions.stockout_risk(spark, large_fleet), "risk", "sold_out")
    assert (
        pairwise_auc(
            [
                (risk, int(sold_out), int(not sold_out))
                for risk, sold_out in products
                if sold_out is not None
            ]
        )
        > 0.8
    )


def test_stockout_risk_with_limited_history(spark):
    readings = [
        make_stock_feed_row(batch, batch, remaining, spbh=str(remaining))
        for batch in range(1, 5)
        for remaining in (1, 30)
    ]
    feed = table(spark, "stock_feed", readings)
    book = table(spark, "order_book", [])
    products = stockout_risk.stockout_risk(feed, book, 3)
    (_, low_stock_risk), (_, high_stock_risk) = values(products, "remaining", "risk")
    assert values(stockout_risk.stockout_risk_scores(products), "model") == [
        "demand_share"
    ]
    assert 0 < high_stock_risk < low_stock_risk < 1
    assert stockout_risk.stockout_risk(feed.filter("batch_seq > 1"), book, 3).isEmpty()


def test_holdout_data_does_not_leak_into_predictions(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    book = load(spark, data_dir, "order_book")
    feed = load(spark, data_dir, "stock_feed")
    cutoff, first_fetch = values(feed.groupBy("batch_seq").agg(F.min("fetched_at")))[-4]
    zeroed_feed = feed.withColumn(
        "kcsl", F.when(F.col("batch_seq") > cutoff, 0).otherwise(F.col("kcsl"))
    )

    def duplicate_orders_after(date):
        return book.union(book.filter(F.col("order_date") > date))

    def assert_same_predictions(original, perturbed, *outcome_cols):
        assert_same_table(
            original.drop(*outcome_cols).toArrow(),
            perturbed.drop(*outcome_cols).toArrow(),
        )

    week_ago, two_weeks_ago = (
        latest_day(data_dir) - dt.timedelta(days) for days in (7, 14)
    )
    assert_same_predictions(
        forecast.forecast_demand(book, 7),
        forecast.forecast_demand(duplicate_orders_after(week_ago), 7),
        "actual_qty",
    )
    assert_same_predictions(
        failure_risk.lane_failure_risk(book, 14),
        failure_risk.lane_failure_risk(duplicate_orders_after(two_weeks_ago), 14),
        "test_attempts",
        "test_failures",
    )
    assert_same_predictions(
        stockout_risk.stockout_risk(feed, book, 3),
        stockout_risk.stockout_risk(
            zeroed_feed, duplicate_orders_after(first_fetch.date() - dt.timedelta(1)), 3
        ),
        "sold_out",
    )


def compute_segment_fit(spark, data_dir):
    """Return each machine's expected demand profile, its hour and weekday counts, and the model's segment rows."""
    counts = defaultdict(lambda: np.zeros(31))
    for row in read_shipped_sales(data_dir):
        if row["order_date"] and row["hour"] in range(24):
            counts[row["machine_code"]][
                [row["hour"], 24 + row["order_date"].weekday()]
            ] += 1
    profiles = {
        machine: bins / bins[:24].sum()
        for machine, bins in counts.items()
        if bins[:24].sum() >= 50
    }
    return (
        profiles,
        counts,
        values(predictions.machine_demand_segments(spark, data_dir)),
    )


def test_machines_are_assigned_to_nearest_centroid(spark, any_data):
    profiles, counts, machines = compute_segment_fit(spark, any_data)
    assert [machine for machine, *_ in machines] == sorted(profiles)
    segment_ids = range(min(4, len(profiles)))
    assert {row[3] for row in machines} == set(segment_ids)
    centroids = [
        np.mean([profiles[row[0]] for row in machines if row[3] == segment_id], axis=0)
        for segment_id in segment_ids
    ]
    for machine, cnt, weekend_share, segment, distance in machines:
        distances = np.linalg.norm(centroids - profiles[machine], axis=1)
        assert (cnt, segment) == (counts[machine][:24].sum(), distances.argmin())
        assert (weekend_share, distance) == pytest.approx(
            (profiles[machine][28:].sum(), distances.min())
        )


def test_segments_explain_most_profile_variance(spark, large_fleet):
    profiles, _, machines = compute_segment_fit(spark, large_fleet)
    assert (
        sum(row[-1] ** 2 for row in machines)
        < 0.2 * len(profiles) * np.var([*profiles.values()], axis=0).sum()
    )


def test_segment_count_does_not_exceed_distinct_profiles(spark):
    times = {"A": "2026-05-04 09:00", "B": "2026-05-04 09:00", "C": "2026-05-09 20:00"}
    book = table(
        spark,
        "order_book",
        [make_sale(time, machine) for machine, time in times.items()],
    )
    result = segments.demand_segments(book, min_orders=1)
    assert values(result.machines, "machine_code", "segment", "distance") == [
        ("A", 0, 0),
        ("B", 0, 0),
        ("C", 1, 0),
    ]
    assert values(result.means, "segment", "machines", "mean_weekend_share") == [
        (0, 2, 0),
        (1, 1, 1),
    ]


def assert_totals_match(scores):
    observed, expected = Counter(), Counter()
    for (
        machine,
        product,
        cnt,
        traffic,
        product_appeal,
        expected_cnt,
        performance,
    ) in scores:
        assert traffic > 0 and product_appeal > 0
        assert (expected_cnt, performance) == pytest.approx(
            (traffic * product_appeal, cnt / expected_cnt)
        )
        for marginal_key in [("machine", machine), ("product", product)]:
            observed[marginal_key] += cnt
            expected[marginal_key] += expected_cnt
    assert expected == pytest.approx(observed, rel=0.001)


def test_expected_orders_match_machine_and_product_totals(spark, any_data):
    recent = [
        row
        for row, age in rows_with_age(any_data, read_shipped_sales(any_data))
        if age < 28 and row["product_name"]
    ]
    scores = values(predictions.product_appeal_scores(spark, any_data))
    assert {row[:2]: row[2] for row in scores} == Counter(
        (row["machine_code"], row["product_name"]) for row in recent
    )
    assert_totals_match(scores)


def test_appeal_converges_with_minimal_product_overlap_between_machines(spark):
    rng = random.Random(1)
    pairs = [(f"M{i}", f"P{i + offset}") for i in range(6) for offset in (0, 1)]
    rows = [
        make_sale("2026-05-01 10:00", *pair)
        for pair in pairs
        for _ in range(rng.randint(1, 200))
    ]
    assert_totals_match(
        values(appeal.compute_appeal_scores(table(spark, "order_book", rows)))
    )


def test_held_out_product_is_top_recommendation(spark):
    clusters = {"gym": range(0, 6), "office": range(6, 12)}
    held_out = {
        f"{cluster}-{i}": products[i % 6]
        for cluster, products in clusters.items()
        for i in range(12)
    }
    rows = [
        make_sale(
            "2026-05-01 10:00", machine, f"P{product}", product_number=str(product + 1)
        )
        for machine, held_out_product in held_out.items()
        for product in clusters[machine.split("-")[0]]
        if product != held_out_product
    ]
    # One machine has just been stocked with its held-out product, under a different spelling.
    stock = current_stock(
        table(
            spark,
            "stock_feed",
            [make_stock_feed_row(1, 1, 5, jqbh="gym-0", spbh="0001", spmc="p 0")],
        )
    )

    recommendations = assortment.recommend_products(
        table(spark, "order_book", rows), stock
    )
    top_products = dict(
        values(recommendations.filter("rank = 1"), "machine_code", "product_name")
    )
    assert top_products.pop("gym-0") != "P0"
    assert top_products == {
        machine: f"P{product}"
        for machine, product in held_out.items()
        if machine != "gym-0"
    }
    assert recommendations.count() == 5 * len(held_out)


def test_leave_one_out_hit_rate_exceeds_random_baseline(spark, large_fleet):
    products_by_machine = defaultdict(set)
    for row, age in rows_with_age(large_fleet, read_shipped_sales(large_fleet)):
        if age < 28 and row["product_name"]:
            products_by_machine[row["machine_code"]].add(row["product_name"])
    rng = random.Random(3)
    held_out = {
        (machine, rng.choice(sorted(products)))
        for machine, products in sorted(products_by_machine.items())
    }
    join_keys = ["machine_code", "product_name"]
    book = load(spark, large_fleet, "order_book").join(
        spark.createDataFrame(list(held_out), join_keys), join_keys, "left_anti"
    )

    recommendations = assortment.recommend_products(
        book, current_stock(table(spark, "stock_feed", []))
    )
    random_hit_rate = assortment.NUM_RECOMMENDATIONS / len(
        set().union(*products_by_machine.values())
    )
    assert (
        len(held_out & set(values(recommendations, *join_keys))) / len(held_out)
        > 4 * random_hit_rate
    )


def test_recommendations_outperform_popularity_baseline_on_clustered_machines(
    spark, large_fleet
):
    rates = assortment.evaluate_hit_rates(
        to_order_book(load(spark, large_fleet, "franchise_sales"))
    ).first()
    assert rates.hit_rate > 1.5 * rates.popularity_hit_rate > 0


def test_estimated_demand_matches_stockout_free_trial_better_than_sales(
    spark, large_fleet
):
    scores = true_demand.trial_scores(
        predictions.franchise_demand_check(spark, large_fleet)
    ).first()
    assert abs(scores.estimate_bias) < abs(scores.sales_bias) / 2
    assert scores.estimate_error < scores.sales_error


def test_recommendations_are_ranked_and_exclude_existing_products(spark, any_data):
    sales = [row for row, _ in rows_with_age(any_data, read_shipped_sales(any_data))]
    stock = collect_records(current_stock(load(spark, any_data, "stock_feed")))
    existing_pairs = {
        (row["machine_code"], row["product_name"]) for row in sales + stock
    }
    scores_by_machine = defaultdict(list)
    for machine, rank, product, score, *_ in values(
        predictions.assortment_recommendations(spark, any_data)
    ):
        assert (machine, product) not in existing_pairs
        assert rank == len(scores_by_machine[machine]) + 1 <= 5
        assert 0 < score <= min(scores_by_machine[machine], default=1) + 1e-9
        scores_by_machine[machine].append(score)


def test_recovers_demand_censored_by_stockouts(spark):
    rng = random.Random(2)
    daily_demand = 4.0
    capacity = 8
    refill_days = 5
    sales, readings, actual_demand = [], [], 0
    for machine in map(str, range(30)):
        remaining = capacity
        for batch_seq in range(1, 22):
            readings.append(
                make_stock_feed_row(len(readings), batch_seq, remaining, jqbh=machine)
            )
            refill_at = rng.random() if batch_seq % refill_days == 0 else None
            elapsed = rng.expovariate(daily_demand)
            while elapsed < 1 and batch_seq < 21:
                if refill_at is not None and elapsed > refill_at:
                    remaining, refill_at = capacity, None
                if remaining:
                    sales.append(
                        make_sale(
                            str(
                                parse_naive_datetime("2026-04-30 12:00")
                                + dt.timedelta(batch_seq + elapsed)
                            ),
                            machine,
                        )
                    )
                actual_demand = actual_demand + 1
                remaining = max(remaining - 1, 0)
                elapsed = elapsed + rng.expovariate(daily_demand)
            remaining = remaining if refill_at is None else capacity

    estimate = true_demand.unconstrained_demand(
        table(spark, "stock_feed", readings), table(spark, "order_book", sales)
    )
    sold, demand, suggested_capacity = estimate.agg(
        F.sum("sold"), F.sum("demand"), F.median("suggested_capacity")
    ).first()
    assert sold == len(sales) < 0.5 * actual_demand
    assert demand == pytest.approx(actual_demand, rel=0.1)
    assert 1.2 < suggested_capacity / (daily_demand * refill_days) < 1.6


def test_demand_is_at_least_sales_and_equal_without_stockouts(spark, any_data):
    for row in collect_records(
        predictions.unconstrained_demand_estimate(spark, any_data)
    ):
        assert 0 <= row["sold_out_days"] <= row["observed_days"]
        assert (
            row["sold"] <= row["demand"] < math.inf and row["suggested_capacity"] >= 0
        )
        assert row["sold_out_days"] > 0 or row["demand"] == row["sold"]
