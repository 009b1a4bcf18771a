"""End-to-end tests for the CLI."""

import json
from pathlib import Path

import pytest

from lanebook.cli import main
from lanebook.jobs.totals import totals_table
from tests.support import (
    make_order_feed_row,
    write_data_folder,
    export_line,
    page,
    read_published_table,
    make_raw_order,
    make_stock_feed_row,
    parse_utc_datetime,
    values,
    write_table,
)


@pytest.fixture
def run(warehouse):
    return lambda *args: main(
        [*map(str, args), "--warehouse", warehouse.root.uri, "--save", "last"]
    )


@pytest.fixture
def last(warehouse):
    return lambda *columns: values(
        read_published_table(warehouse, "results/last"), *columns
    )


def test_pipeline_from_json_import_to_reports(warehouse, tmp_path, run, last):
    data_dir = write_data_folder(
        tmp_path / "data",
        order_pages=[page(1, [make_raw_order("b", "2026-05-20 10:00:00")])],
        stock_pages=[page(1, [{"jqbh": "M1", "spbh": "1", "spmc": "Tea", "kcsl": 4}])],
        order_feed=[
            make_order_feed_row(
                1, make_raw_order("c", "2026-05-02 10:00:00", spsl="many")
            )
        ],
        stock_feed=[make_stock_feed_row(1, 1, 7)],
        machine_locations=[{"machine_code": "M1", "location": "North"}],
    )

    def build_input_args(*tables):
        table_names = [*tables, "machine_locations"]
        return [
            arg
            for name in table_names
            for arg in (f"--{name.replace('_', '-')}", f"{data_dir}/{name}.parquet")
        ]

    (tmp_path / "store.json").write_text(
        json.dumps({"orders": {"a": make_raw_order("a", "2026-05-19 10:00:00")}})
    )
    assert run("import-json", "--folder", tmp_path / "store.json") == 0
    assert run("refresh-all", *build_input_args("order_pages", "stock_pages")) == 0
    assert last("total_orders", "new_orders") == [(2, 1)]
    run("refresh", "--no-csv", *build_input_args("order_pages"))
    assert last("new_orders") == [0]
    run("catch-up", "--no-csv", *build_input_args("order_feed"))
    assert last("taken", "skipped") == [(0, 1)]
    run(
        "refresh-feed",
        "--since",
        "2026-05-01",
        "--no-csv",
        *build_input_args("order_feed"),
    )
    assert last("new_orders") == [1]
    run("validate", *build_input_args("order_feed"))
    assert last() == [(["bad_number"], 1)]

    run("compact", "--buckets", 2)
    run("rebuild")
    run("refresh-stock", *build_input_args("stock_feed"))
    assert values(warehouse.stock.read(), "remaining", "sold7") == [(7, 2)]

    run("day", "--day", "2026-05-19")
    assert last("row_kind", "label") == [
        ("machine", "North"),
        ("product", "North"),
        ("total", None),
    ]
    run(
        "trend",
        "--range",
        "7",
        "--grain",
        "week",
        "--metric",
        "orders",
        "--today",
        "2026-05-24",
    )
    assert last("machine_code", "value") == [("M1", 2), (None, 2)]
    for view, column, expected in [
        ("overview", "cnt", [3]),
        ("overview", "stale", [True]),
        ("cards", "products.short_name", [["Tea"], ["Tea"]]),
        ("hourly", "total_orders", [1, 1, 1]),
        ("stock", "products.stock_level", [["ok"]]),
    ]:
        run("dashboard", view)
        assert last(column) == expected
    run("dashboard", "overview", "--now", "2026-05-01T12:05:00+03:00")
    assert last("last_refresh", "stale") == [
        (parse_utc_datetime("2026-05-01 09:00:00"), False)
    ]
    run("run", "restock_list", "--data-dir", data_dir)
    assert last("shortage") == [13]
    run("sql", "SELECT location, order_lines FROM machines")
    assert last() == [("North", 3)]
    run("snapshot", "--output", tmp_path / "snapshot")
    assert last("dataset", "documents") == [
        ("days", 3),
        ("hourly", 3),
        ("series", 1),
        ("stock", 1),
    ]
    run("chart", "--output", tmp_path / "chart")
    assert list((tmp_path / "chart").glob("*/series/*.json"))


def test_consolidates_export_folder(warehouse, tmp_path, run, last, capsys):
    assert run("consolidate", "--folder", tmp_path) == 1
    Path(tmp_path, "Order+Details.csv").write_text(
        "\n".join(["title", "header", export_line("1"), export_line("1")])
    )
    assert run("consolidate", "--folder", tmp_path) == 0
    assert last("raw_rows", "kept_rows") == [(2, 1)]
    assert run("resume") == 0
    assert values(warehouse.book.read(), "cargo_lane") == ["7"]
    assert run("add-history", "--folder", tmp_path) == 0
    assert values(warehouse.book.read(), "cargo_lane") == ["007"]
    capsys.readouterr()
    run("paths", "orders_csv")
    assert capsys.readouterr().out.splitlines() == warehouse.book_csv.paths()


def test_streaming_updates_order_book_and_totals(warehouse, tmp_path, run):
    write_table(
        tmp_path / "landing" / "1.parquet",
        "order_pages",
        [page(1, [make_raw_order("a", "2026-05-20 10:00:00")])],
    )
    assert run("stream", "pages", "--folder", tmp_path / "landing") == 0
    assert values(warehouse.book.read(), "order_key") == ["a"]
    assert values(totals_table(warehouse).read(), "grain") == ["day", "hour", "week"]


def test_fails_on_invalid_date_or_locked_warehouse(warehouse, run):
    with pytest.raises(SystemExit):
        run("refresh-feed", "--order-feed", "anywhere", "--since", "yesterday")
    with warehouse.exclusive():
        assert run("resume") == 1
        assert run("resume", "--machine-locations", "anywhere") == 1
    assert warehouse.locations.version().number == 0
