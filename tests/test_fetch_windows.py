"""Tests for landing responses in bundles and merging their fetch windows into the raw store.

The malformed responses and corrupt bundles are synthetic test data.
"""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lanebook.jobs.fetch_windows import merge_windows
from lanebook.sources.pages import scan_page_files, unpack_pages
from tests.support import (
    page,
    read_published_table,
    make_raw_order,
    stored,
    table,
    values,
)

PARTITION_COLUMNS = ["batch_seq", "request_id", "page_no", "page_id"]


def write_response_files(responses_df, output_dir):
    responses_df.select("body", *PARTITION_COLUMNS).write.mode("append").partitionBy(
        *PARTITION_COLUMNS
    ).text(output_dir)


def test_small_responses_are_bundled_into_one_file_per_refresh(spark, tmp_path):
    responses = [
        page(n, [], batch_seq=n % 2, request_id=n // 3, page_no=n % 3)
        for n in range(60)
    ]
    unpack_pages(table(spark, "order_pages", responses), str(tmp_path))
    landed_df = scan_page_files(spark, str(tmp_path))
    assert values(landed_df, "page_id") == list(range(60))
    assert len(landed_df.inputFiles()) == 2


def test_large_window_is_split_into_size_limited_bundles(spark, tmp_path):
    responses = [page(n, body="x" * 999, request_id=1, page_no=1) for n in range(400)]
    unpack_pages(
        table(spark, "order_pages", responses), str(tmp_path), bundle_bytes=100_000
    )
    file_sizes = [file.stat().st_size for file in tmp_path.rglob("*.json")]
    assert len(file_sizes) == 4 and max(file_sizes) < 150_000
    assert values(scan_page_files(spark, str(tmp_path)), "page_id") == list(range(400))


def test_bundled_and_unbundled_responses_read_back_identically(spark, tmp_path):
    bodies = [
        None,
        "",
        "<html>\r\n\n</html>",
        '{\n "data": {"data": [{"spzj": 4.50}]}}',
        '{"a": "ē已\\"\u2028\0',
    ]
    rows = [
        page(2**62 + n, body=body, batch_seq=n - 1, request_id=-n, page_no=1)
        for n, body in enumerate(bodies)
    ]
    responses_df = table(spark, "order_pages", [*rows, page(7)])
    bundled_dir = str(tmp_path / "bundled")
    unbundled_dir = str(tmp_path / "single")
    unpack_pages(responses_df, bundled_dir)
    write_response_files(responses_df, unbundled_dir)
    bundled_rows, unbundled_rows = (
        values(scan_page_files(spark, path), *PARTITION_COLUMNS, "body")
        for path in (bundled_dir, unbundled_dir)
    )
    assert len(bundled_rows) == 6 and bundled_rows == unbundled_rows


def test_corrupt_bundle_raises_instead_of_dropping_responses(spark, tmp_path):
    bundle_dir = tmp_path / "batch_seq=1" / "bundle=0"
    bundle_dir.mkdir(parents=True)
    (bundle_dir / "responses.json").write_text(
        '{"request_id": 1, "page_no": 1, "page_id": 1, "body": "cut o'
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        scan_page_files(spark, str(tmp_path)).collect()


def test_merges_bundled_and_unbundled_responses_idempotently(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "responses")
    bundled_pages = [
        page(n, body="<", request_id=window, page_no=1)
        for n, window in [(1, 1), (2, 1), (3, 2)]
    ]
    bundled_pages += [
        page(
            9,
            [make_raw_order("a", "1"), make_raw_order("b", "1")],
            request_id=1,
            page_no=2,
        )
    ]
    unpack_pages(table(spark, "order_pages", bundled_pages), landing_dir)
    write_response_files(
        table(
            spark,
            "order_pages",
            [page(4, [make_raw_order("a", "2")], request_id=2, page_no=1)],
        ),
        landing_dir,
    )
    warehouse.raw_store.replace(table(spark, "raw_store", [stored("a", "1")]))

    assert values(merge_windows(warehouse, landing_dir)) == [
        (1, 1, 2, 1, 0, 1, 2),
        (1, 2, 1, 0, 1, 1, 2),
    ]
    revision = warehouse.raw_store.revision()
    merge_windows(warehouse, landing_dir)
    assert warehouse.raw_store.revision() == revision
    assert values(warehouse.raw_store.read(), "order_key", "zfsj") == [
        ("a", "2"),
        ("b", "1"),
    ]
    assert values(
        read_published_table(warehouse, "quarantine/order_pages"), "page_id"
    ) == [1, 2, 3]
