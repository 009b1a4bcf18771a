"""Check that each built-in query with reference SQL matches it and uses no cross join or Python UDF."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from lanebook.operators import sequences
from tests.support import (
    assert_same_table,
    get_query_plan,
    queries_with_sql,
    run_sql,
    settings,
)

QUERIES = queries_with_sql()
EXPORT_FOLDER_QUERIES = ["consolidate_exports", "read_export_files"]


def check(spark, name, data_dir):
    query, reference_sql = QUERIES[name]
    result = query(spark, str(data_dir))
    actual = result.toArrow()
    assert_same_table(actual, run_sql(reference_sql, data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result)
    )
    return actual.num_rows


def run_checks_concurrently(request, spark, data_dir):
    """Run the checks for all selected tests that use the calling fixture and return completed futures by query name.

    The checks run concurrently because a single small query cannot keep all cores busy.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in names}


@pytest.fixture(scope="module")
def on_a_fleet(request, spark, data_root):
    return run_checks_concurrently(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_rows):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Riga"}):
        return run_checks_concurrently(request, spark, odd_rows)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_tables):
    return run_checks_concurrently(request, spark, empty_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_fleet_data(on_a_fleet, name):
    assert on_a_fleet[name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases_in_dst_time_zone(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in EXPORT_FOLDER_QUERIES]
)
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize("name", EXPORT_FOLDER_QUERIES)
def test_missing_export_files_raise_error(on_empty_tables, name):
    with pytest.raises(FileNotFoundError):
        on_empty_tables[name].result()


@pytest.mark.parametrize(
    "name", ["export_book_csv", "read_export_files", "product_price_history"]
)
def test_row_positions_are_stable_after_shuffle_output_loss(
    spark, data_root, monkeypatch, name
):
    monkeypatch.setattr(sequences, "LARGE_KEY_ROWS", 3)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(check, spark, name, data_root / "sf0.01")
        # Spark aborts a stage after four consecutive failed attempts.
        for _ in range(3):
            wait([future], timeout=0.6)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    future.result()
