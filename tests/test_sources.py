"""Tests for reading vendor responses, exports and JSON stores, and for the CSV round trip.

The malformed documents and lines in this module are synthetic test data.
"""

import csv
import itertools
import json

import pytest
from pyspark.errors import PySparkException

from lanebook.operators.orders import latest_orders, page_arrivals
from lanebook.sources import exports, json_store, pages
from tests.support import export_line, page, collect_records, settings, table, values


def make_pages_df(spark, *bodies):
    return table(
        spark,
        "order_pages",
        [page(page_id, body=body) for page_id, body in enumerate(bodies)],
    )


def parse_page_orders(pages_df):
    return pages.select_parsed_entries(pages.parse_order_pages(pages_df))


def test_preserves_numeric_literals_and_json_like_strings(spark):
    body = r'{"data": {"data": [{"spzj" : 4.50, "zfje": 1E2, "ddzj": -0, "extend2": ":7", "extend5": "a\":1.0"}]}}'
    orders_df = parse_page_orders(make_pages_df(spark, body))
    assert values(orders_df, "spzj", "zfje", "ddzj", "extend2", "extend5") == [
        ("4.50", "1E2", "-0", ":7", 'a":1.0')
    ]


def test_malformed_entry_does_not_affect_other_entries(spark):
    orders_df = parse_page_orders(
        make_pages_df(spark, '{"data": {"data": [null, 5, {"uuid": "a"}]}}')
    )
    assert values(orders_df, "row_no", "uuid") == [(0, None), (1, None), (2, "a")]


def test_unreadable_pages_yield_no_orders_and_are_reported(spark):
    valid_body = '{"code": "H0000", "data": {"data": [{"uuid": "a"}, {"uuid": "b"}]}}'
    suffixes = [
        ',"msg":"x"',
        ",1",
        ",",
        f",{valid_body}",
        "]",
        "}",
        ',{"_seal":1}]',
        " x",
    ]
    problems = {
        None: "no_body",
        "": "not_json",
        valid_body[:-1]: "not_json",
        valid_body[:50]: "not_json",
        valid_body + valid_body: "not_json",
        f"[{valid_body}]": "not_json",
        **{valid_body + suffix: "not_json" for suffix in suffixes},
        valid_body.replace("H0000", "S9999"): "session_expired",
    }
    pages_df = make_pages_df(spark, *problems, '{"code": 200, "data": null}')
    assert parse_page_orders(pages_df).isEmpty()
    assert (
        dict(
            values(
                pages.select_unreadable_pages(pages.parse_order_pages(pages_df)),
                "body",
                "problem",
            )
        )
        == problems
    )


def test_page_files_are_ordered_by_batch_and_page_number(spark, tmp_path):
    for batch_seq, page_no in [(9, 10), (10, 9), (10, 10)]:
        folder = tmp_path / f"batch_seq={batch_seq}" / f"page_no={page_no}"
        folder.mkdir(parents=True)
        (folder / "response.json").write_text(
            json.dumps({"data": {"data": [{"uuid": "a"}]}}, indent=1)
        )
    arrivals_df = page_arrivals(
        parse_page_orders(pages.scan_page_files(spark, str(tmp_path)))
    )
    assert values(latest_orders(arrivals_df), "batch_seq", "page_no", "copies") == [
        (10, 10, 3)
    ]


def test_later_fetch_window_takes_precedence_and_page_ids_are_unique(spark, tmp_path):
    for request_id, page_no in [(9, 1), (9, 2), (10, 1)]:
        folder = (
            tmp_path / "batch_seq=1" / f"request_id={request_id}" / f"page_no={page_no}"
        )
        folder.mkdir(parents=True)
        (folder / "response.json").write_text(
            json.dumps({"data": {"data": [{"uuid": "a"}]}})
        )
    pages_df = pages.scan_page_files(spark, str(tmp_path))
    assert len(set(values(pages_df, "page_id"))) == 3
    assert values(
        latest_orders(page_arrivals(parse_page_orders(pages_df))),
        "request_id",
        "page_no",
    ) == [(10, 1)]


def test_stock_parsing_falls_back_from_list_to_data_field(spark):
    payloads = [
        {"list": [{"kcsl": " 3.9 "}], "data": [{"kcsl": 1}]},
        {"list": [], "data": [{"kcsl": 4}, {"kcsl": "?"}]},
    ]
    pages_df = make_pages_df(
        spark, *[json.dumps({"data": payload}) for payload in payloads]
    )
    entries_df = pages.select_parsed_entries(pages.parse_stock_pages(pages_df))
    assert values(entries_df, "page_id", "kcsl") == [(0, 3), (1, 4), (1, None)]


def test_merging_json_stores_keeps_latest_record_per_order(spark, tmp_path):
    bulk_orders = {f"k{i}": {"spzj": 1.25} for i in range(20_000)}
    documents = {
        "a+ē.json": '{"fetched_through": "2026-05-02",\n "orders": {"x": {"spzj": 1}, "x": {"spzj": 2.10}}}',
        "b.json": json.dumps(
            {"fetched_through": None, "orders": {"x": {"spzj": 3}, **bulk_orders}},
            indent=1,
        ),
        "cut off.json": '{"fetched_through": "2026-05-03", "orders": {"x": {"spzj": 4}',
    }
    for name, text in documents.items():
        (tmp_path / name).write_text(text)
    files_df = json_store.scan_store_files(spark, str(tmp_path))
    prices = dict(values(json_store.merge_store_files(files_df), "order_key", "spzj"))
    assert prices == dict.fromkeys(bulk_orders, "1.25") | {"x": "2.10"}
    assert values(json_store.find_malformed_store_files(files_df)) == ["cut off.json"]


def test_export_scan_preserves_file_names_and_line_numbers_across_splits(
    spark, tmp_path
):
    names = ["Order+Details a+b (1).csv", "Order+Details [ē] 5%.csv"]
    for name, line_end in zip(names, ["\n", "\r\n"]):
        lines = [
            "",
            "header",
            *[export_line(str(line_no)) for line_no in range(3, 400)],
            "",
            "Total,397",
        ]
        (tmp_path / name).write_text(line_end.join(lines), newline="")
    (tmp_path / "Copy of Order+Details.csv").write_text(f"\n\n{export_line('ignored')}")

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = exports.scan_exports(spark, str(tmp_path))
    assert values(
        exports.select_valid_records(lines),
        "source_file",
        "line_no",
        "order_number",
        "quantity",
    ) == [
        (name, line_no, str(line_no), "1")
        for name in sorted(names)
        for line_no in range(3, 400)
    ]
    assert values(exports.select_malformed_lines(lines)) == [
        (name, 401, "Total,397") for name in sorted(names)
    ]


def test_exports_unpacked_in_chunks_round_trip(spark, tmp_path):
    rows = [
        {"source_file": name, "line_no": line_no, "line_text": f" {name}\r{line_no}\r"}
        for name in (
            "Order+Details 1/2%20@.csv",
            "Order+Details-ē.csv",
            f"Order+Details {'订单明细' * 100}.csv",
        )
        for line_no in (1, 2, 3, 7, 8, 9, 10, 31)
    ]
    lines_df = table(spark, "export_lines", rows[::-1])
    exports.unpack_exports(lines_df, str(tmp_path), piece_lines=4)
    assert values(
        exports.scan_exports(spark, str(tmp_path))
        .filter("line_text != ''")
        .drop("record")
    ) == values(lines_df)


def test_unpack_rejects_embedded_newline(spark, tmp_path):
    lines_df = table(
        spark,
        "export_lines",
        [{"source_file": "Order+Details.csv", "line_no": 3, "line_text": "a\nb"}],
    )
    with pytest.raises(PySparkException, match="holds a line break"):
        exports.unpack_exports(lines_df, str(tmp_path))


def test_export_parsing_matches_strict_csv_reader(spark):
    suffixes = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a ",\\', repeat=length)
    ]
    lines = [f"#1{',' * 20}{suffix}" for suffix in suffixes]

    def parse_last_two_fields(line):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            return None
        return (
            tuple(field or None for field in fields[20:]) if len(fields) == 22 else None
        )

    rows = [
        {"source_file": "Order+Details.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 3)
    ]
    parsed = values(
        exports.parse_export_records(table(spark, "export_lines", rows)),
        "line_no",
        "payment_time",
        "quantity",
    )
    assert {lines[line_no - 3]: tuple(fields) for line_no, *fields in parsed} == {
        line: fields for line in lines if (fields := parse_last_two_fields(line))
    }
