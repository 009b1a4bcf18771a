"""Tests for the physical plan properties that the jobs need in order to scale."""

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from lanebook.jobs.snapshots import export_snapshot
from lanebook.operators.book import sort_chronologically, machine_labels
from lanebook.operators.keyed import join_null_safe
from lanebook.operators.sales import day_product_sales
from lanebook.operators.series import last_n_days
from lanebook.operators.stock import rolling_units_sold, stock_view
from lanebook.plans import ingest, sales
from lanebook.sources import parallelism
from lanebook.sources.inputs import load
from lanebook.sources.raw_store import RawStore
from lanebook.sources.tables import VersionedOutput
from tests.support import (
    get_query_plan,
    make_stock_feed_row,
    make_sale,
    settings,
    stored,
    table,
    values,
)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, large_fleet):
    plan = get_query_plan(sales.dashboard_hourly_profile(spark, large_fleet))
    assert "EqualTo(shipping_status,Goods Shipped)" in plan
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<order_date:date,hour:int,price_eur:decimal(12,2),shipping_status:string>"
    ]


@pytest.mark.parametrize("day", ["2026-05-02", None])
def test_single_day_query_uses_partition_pruning(spark, warehouse, day):
    warehouse.book.replace(
        table(
            spark,
            "order_book",
            [make_sale(f"2026-05-0{date} 10:00") for date in (1, 2)],
        )
    )
    assert re.search(
        r"PartitionFilters: \[.*order_date#\d+ = ",
        get_query_plan(day_product_sales(warehouse.scan_book(), day)),
    )


def test_order_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, large_fleet
):
    plan = get_query_plan(ingest.latest_orders(spark, large_fleet))
    assert "partial_max_by" in plan and "Window" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_machine_labels_use_hash_aggregate_without_sorting_book(spark, large_fleet):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(machine_labels(load(spark, large_fleet, "order_book"))),
        re.MULTILINE,
    )
    assert plan_nodes[:2] == ["Scan", "HashAggregate"]


def test_dense_series_has_no_shuffle_after_zero_fill(spark, large_fleet):
    plan_after_fill = get_query_plan(
        sales.dense_daily_series(spark, large_fleet)
    ).split("Generate")[0]
    assert "Exchange" not in plan_after_fill


@pytest.mark.parametrize("days", [1, 7, 40])
def test_rolling_units_fill_dates_after_aggregation(spark, days):
    rng = random.Random(days)
    sale_rows = [
        make_sale(
            f"2026-05-{rng.randint(1, 28):02} 10:00",
            f"M{rng.randrange(9)}",
            product,
            quantity=quantity,
        )
        for product in ["Tea"] * 30 + [""] * 4
        for quantity in (2, -2, 0, None)
    ]
    expected = Counter()
    for row in sale_rows:
        for as_of in (
            row["order_date"] + dt.timedelta(offset) for offset in range(days)
        ):
            if as_of <= dt.date(2026, 5, 30):
                expected[row["machine_code"], row["product_name"], as_of] += (
                    row["quantity"] or 0
                )

    excluded_rows = [
        make_sale(None),
        make_sale("2026-05-02 10:00", product=None),
        make_sale("2026-05-30 10:00", shipping_status=None),
    ]
    rolling = rolling_units_sold(
        table(spark, "order_book", sale_rows + excluded_rows), days
    )
    assert values(rolling) == sorted((*key, units) for key, units in expected.items())
    plan_after_fill = get_query_plan(rolling).split("Generate")[0]
    assert not re.search("Aggregate|Sort|Window|Exchange", plan_after_fill)


def test_join_with_aggregate_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 300_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, conf_overrides):
        joined = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        totals = joined.groupBy("key").agg(F.max(F.col("id") + F.col("count")))
        totals.toArrow()
        assert "skew=true" in get_query_plan(totals)


def test_bucketed_raw_store_is_not_shuffled(spark, tmp_path):
    store = RawStore(spark, str(tmp_path / "it's 100% odd"))
    store.replace(
        table(spark, "raw_store", [stored(str(key), "old") for key in range(100)])
    )
    changes = table(
        spark, "raw_store", [stored(str(key), "new") for key in range(90, 110)]
    )
    store.upsert(changes)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for df in (store.read(), store.lookup(changes)):
            plan = get_query_plan(df)
            between_join_and_scan = plan.split("Scan parquet spark_catalog")[
                0
            ].rpartition("Join")[2]
            assert "Bucketed: true" in plan and "Exchange" not in between_join_and_scan
        assert values(store.read().groupBy("zfsj").count()) == [
            ("new", 20),
            ("old", 90),
        ]
        assert values(store.changes_since(1).before, "zfsj") == ["old"] * 10
    store.table.compact(buckets=16)
    store.table.compact()
    assert (store.table.note("buckets"), store.read().count()) == (16, 110)
    assert spark.catalog.listTables() == []


def test_snapshot_scans_book_twice(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    book = table(spark, "order_book", [make_sale("2026-05-01 10:00")])
    feed = table(spark, "stock_feed", [make_stock_feed_row(1, 1, 5)])
    locations = table(spark, "machine_locations", [])
    output = VersionedOutput(spark, str(tmp_path))
    export_snapshot(
        output,
        book.mapInArrow(count_rows, book.schema),
        lambda daily: stock_view(feed, daily, locations),
    )
    assert rows_scanned.value == 2


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    duplicates = table(
        spark, "order_book", [make_sale("2026-05-01 10:00")] * 4000
    ).repartition(8)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            len(
                set(
                    values(
                        sort_chronologically(duplicates).select(F.spark_partition_id())
                    )
                )
            )
            > 4
        )


def test_skewed_date_partition_of_large_book_is_written_by_multiple_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(parallelism, "SMALL_INPUT_BYTES", 0)
    rows = [
        make_sale("2026-05-01 10:00", order_number=str(number))
        for number in range(20_000)
    ] + [make_sale(None)]
    table(spark, "order_book", rows).repartition(8).write.parquet(
        str(tmp_path / "book")
    )
    conf_overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with settings(spark, conf_overrides):
        warehouse.book.replace(spark.read.parquet(str(tmp_path / "book")))
    files_per_partition = Counter(
        file.split("/")[-2] for file in warehouse.book.read().inputFiles()
    )
    assert files_per_partition.pop("order_date=2026-05-01") > 3
    assert list(files_per_partition.values()) == [1]


def test_only_inputs_with_few_files_are_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for num_files, should_repartition in [(1, cores > 1), (cores, False)]:
        input_dir = str(tmp_path / f"{num_files} ē+%{should_repartition}")
        spark.range(0, 100, 1, num_files).write.parquet(input_dir)
        assert (
            "Exchange"
            in get_query_plan(
                parallelism.repartition_if_needed(spark.read.parquet(input_dir), "id")
            )
        ) == should_repartition
