"""Tests for normalizing raw orders into the typed order book schema."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lanebook.functions.clock import as_date, business_today, to_local_timestamp
from lanebook.functions.numbers import is_numerically_equal
from lanebook.operators.book import normalize_orders
from tests.support import (
    make_order_feed_row,
    day,
    collect_records,
    settings,
    stored,
    table,
    parse_utc_datetime,
    values,
    parse_naive_datetime,
)

PAYMENT_TIME = "2026-05-03 23:59:59"


def parse_order_variations(spark, column, variations):
    """Normalize each order variation and return its ``column`` value, or ``...`` if the order is dropped."""
    raw_rows = [
        stored(str(index), PAYMENT_TIME) | overrides
        for index, overrides in enumerate(variations)
    ]
    values_by_key = {
        row["order_key"]: row[column]
        for row in collect_records(
            normalize_orders(table(spark, "raw_store", raw_rows))
        )
    }
    return [values_by_key.get(str(index), ...) for index in range(len(variations))]


def test_normalizes_all_columns(spark):
    raw_df = table(spark, "raw_store", [stored("a", f"{PAYMENT_TIME}.0", extend5="17")])
    locations_df = table(
        spark, "machine_locations", [{"machine_code": "M1", "location": "North"}]
    )
    assert collect_records(normalize_orders(raw_df, locations_df)) == [
        {
            "order_key": "a",
            "order_number": "n-a",
            "payment_time": parse_naive_datetime(PAYMENT_TIME),
            "order_date": day("2026-05-03"),
            "hour": 23,
            "weekday": "Sunday",
            "machine_code": "M1",
            "location": "North",
            "product_name": "Tea",
            "product_number": "0017",
            "cargo_lane": "001",
            "price_eur": Decimal("2.50"),
            "quantity": 1,
            "shipping_status": "Goods Shipped",
            "source_file": "api",
        }
    ]


def test_falls_back_to_creation_time_for_missing_but_not_invalid_payment_time(spark):
    created_at = "2026-05-04 00:00:00"
    cases = {
        "2026-5-1 9:05:00": parse_naive_datetime("2026-05-01 09:05:00"),
        "": parse_naive_datetime(created_at),
        None: parse_naive_datetime(created_at),
        " ": ...,
        "2026-05-01": ...,
        "2026-05-01T09:05:00": ...,
        "2026-02-30 09:05:00": ...,
        "2026-05-01 09:05:60": ...,
        "0000-01-01 09:05:00": ...,
        "2026-5-1 9:05:00\n": ...,
    }
    assert parse_order_variations(
        spark, "payment_time", [{"zfsj": text, "cjsj": created_at} for text in cases]
    ) == [*cases.values()]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Riga"}):
        assert parse_order_variations(
            spark, "hour", [{"zfsj": "2026-03-29 03:30:00"}]
        ) == [3]


def test_splits_product_name_and_lane_on_last_colon(spark):
    cases = {
        "Tēja:3": ("Tēja", "003"),
        "Promo: Tēja :\u300012\t": ("Promo: Tēja", "012"),
        "🌶:1234": ("🌶", "1234"),
        " Tēja ": ("Tēja", ""),
        "Tēja:": ("Tēja", ""),
        ":7": ("", "007"),
        None: ("", ""),
    }
    variations = [{"extend2": text} for text in cases]
    assert [
        *zip(
            parse_order_variations(spark, "product_name", variations),
            parse_order_variations(spark, "cargo_lane", variations),
        )
    ] == [*cases.values()]


def test_product_numbers_are_zero_padded_without_truncation(spark):
    cases = {" 17 ": "0017", "12345": "12345", " ": "", None: ""}
    assert parse_order_variations(
        spark, "product_number", [{"extend5": text} for text in cases]
    ) == [*cases.values()]


def test_price_fallback_skips_missing_values_and_zero_payment(spark):
    cases = {
        ("0", "5", "6"): "0.00",
        (None, "5", "6"): "5.00",
        (None, "0.0", "6"): "6.00",
        (None, "0.004", "6"): "0.00",
        (None, None, None): "0.00",
        ("4,59", "1e1", " 6 "): "6.00",
        ("2.675", "5", "6"): "2.68",
        ("-2.675", "5", "6"): "-2.68",
        ("9999999999.995", "5", "6"): "5.00",
    }
    variations = [dict(zip(("spzj", "zfje", "ddzj"), prices)) for prices in cases]
    assert parse_order_variations(spark, "price_eur", variations) == [
        *map(Decimal, cases.values())
    ]


def test_quantities_are_truncated(spark):
    cases = {"2": 2, "1.9": 1, "-1.9": -1, "-.5": 0, "+3.": 3, "x": 0, None: 0}
    cases |= {"-2147483648": -(2**31), "2147483648": 0}
    assert parse_order_variations(
        spark, "quantity", [{"spsl": text} for text in cases]
    ) == [*cases.values()]


def test_statuses_are_translated_by_prefix(spark):
    cases = {
        "已出货": "Goods Shipped",
        "出货失败(E1)": "Shipment failed",
        "未出货": "Not shipped",
        "部分已出货": "部分已出货",
        None: "",
    }
    assert parse_order_variations(
        spark, "shipping_status", [{"showchzt": text} for text in cases]
    ) == [*cases.values()]


def test_numeric_equality_ignores_formatting(spark):
    equal_pairs = [
        ("4.5", " 04.50"),
        ("100", "100."),
        ("-0", "+.00"),
        ("x", "x"),
        (None, None),
    ]
    unequal_pairs = [
        ("100", "1"),
        ("1.05", "1.5"),
        ("-1", "1"),
        ("0", None),
        ("0", ""),
        ("1." + "0" * 50 + "1", "1"),
    ]
    pairs_df = spark.createDataFrame(equal_pairs + unequal_pairs, "a string, b string")
    assert set(
        values(pairs_df.filter(is_numerically_equal(F.col("a"), F.col("b"))))
    ) == set(equal_pairs)
    assert set(
        values(pairs_df.filter(~is_numerically_equal(F.col("a"), F.col("b"))))
    ) == set(unequal_pairs)


def test_local_timestamps_ignore_dst_overlap_in_session_time_zone(spark):
    instants = ["2026-11-01 05:30:00", "2026-11-01 06:30:00"]
    feed_df = table(
        spark,
        "order_feed",
        [make_order_feed_row(0, {}, fetched=instant) for instant in instants],
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert values(feed_df.select(F.hour(to_local_timestamp("fetched_at")))) == [
            7,
            8,
        ]


def test_business_date_rolls_over_at_local_midnight():
    assert business_today(parse_utc_datetime("2026-07-16 20:59:59")) == day(
        "2026-07-16"
    )
    assert business_today(parse_naive_datetime("2026-07-16 21:00:00")) == day(
        "2026-07-17"
    )


@pytest.mark.parametrize("text", ["2026-5-1", "20260501", "2026-02-30", "", "soon"])
def test_rejects_malformed_date_parameters(text):
    with pytest.raises(ValueError):
        as_date(text)
