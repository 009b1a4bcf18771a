"""Test helpers for building small tables and comparing results."""

import datetime as dt
import io
import json
import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from functools import cache
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanebook.plans.index import Query, all_queries
from lanebook.schemas import INPUT_TABLES
from lanebook.sources.tables import VersionedOutput
from lanebook.sources.warehouse import Warehouse

# Redirecting stdout affects every thread, and some checks run concurrently.
_STDOUT_LOCK = threading.Lock()


def queries_with_sql() -> dict[str, tuple[Query, str]]:
    """Return each built-in query that has a matching constant in its sibling SQL module, with that SQL."""
    queries = {}
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            statement := getattr(import_module(sql_module), name.upper(), None)
        ):
            queries[name] = query, statement
    return queries


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_naive_datetime(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def parse_utc_datetime(text: str) -> dt.datetime:
    return parse_naive_datetime(text).replace(tzinfo=dt.UTC)


def make_sale(
    paid: str | None,
    machine: str = "M1",
    product: str | None = "Tea",
    price="2.50",
    **overrides,
) -> dict:
    """Build an order book row, defaulting to one shipped unit."""
    paid_at = paid and parse_naive_datetime(paid)
    return {
        "order_number": f"{machine}/{paid}",
        "payment_time": paid_at,
        "order_date": paid_at and paid_at.date(),
        "hour": paid_at and paid_at.hour,
        "weekday": paid_at and paid_at.strftime("%A"),
        "machine_code": machine,
        "location": "",
        "product_name": product,
        "product_number": "0001",
        "cargo_lane": "001",
        "price_eur": price and Decimal(price),
        "quantity": 1,
        "shipping_status": "Goods Shipped",
        "source_file": "api",
    } | overrides


def make_raw_order(uuid: str | None, paid: str | None, **overrides) -> dict:
    """Build a raw vendor order, defaulting to one shipped unit."""
    defaults = {
        "ddbh": uuid and f"n-{uuid}",
        "jqbh": "M1",
        "extend2": "Tea:1",
        "spzj": "2.50",
        "spsl": "1",
    }
    return {"uuid": uuid, "zfsj": paid, "showchzt": "已出货"} | defaults | overrides


def stored(uuid: str, paid: str | None, **overrides) -> dict:
    """Build a raw store row."""
    return {"order_key": uuid, "fetched_through": day("2026-05-10")} | make_raw_order(
        uuid, paid, **overrides
    )


def make_order_feed_row(
    arrival_id: int,
    order: dict,
    batch_seq: int = 1,
    fetched: str = "2026-05-20 09:00:00",
) -> dict:
    """Build an order feed row."""
    return {
        "arrival_id": arrival_id,
        "batch_seq": batch_seq,
        "fetched_at": parse_utc_datetime(fetched),
    } | order


def make_stock_feed_row(
    arrival_id: int, batch_seq: int, remaining: int | None, **overrides
) -> dict:
    """Build a stock feed row fetched at noon Riga time on day ``batch_seq`` of May 2026."""
    fetched_at = parse_utc_datetime("2026-04-30 09:00:00") + dt.timedelta(
        days=batch_seq
    )
    entry = {"jqbh": "M1", "spbh": "0001", "spmc": "Tea", "kcsl": remaining, "kcrl": 20}
    return (
        {"arrival_id": arrival_id, "batch_seq": batch_seq, "fetched_at": fetched_at}
        | entry
        | overrides
    )


def page(page_id: int, entries: list | None = None, **overrides) -> dict:
    """Build a landed vendor response containing ``entries``, unless ``body`` is overridden."""
    body = json.dumps({"code": "H0000", "data": {"data": entries}})
    return {
        "page_id": page_id,
        "batch_seq": 1,
        "fetched_at": parse_utc_datetime("2026-05-20 09:00:00"),
        "body": body,
    } | overrides


def export_line(order_number: str, paid: str = "2026-05-04 10:00:00") -> str:
    """Build a well-formed CSV export line."""
    return f"1,Shop,M1,M1,{order_number},7,17,Tea,2.5,2.5,0,{paid},Goods Shipped,,,,,{order_number},{order_number},2.5,{paid},1"


def get_order_key(order: dict) -> str:
    return order["uuid"] or order["ddbh"] or ""


def time_text(order: dict) -> str:
    return order["zfsj"] or order["cjsj"] or ""


def paid_on(order: dict) -> dt.date | None:
    try:
        return dt.datetime.strptime(time_text(order)[:19], "%Y-%m-%d %H:%M:%S").date()
    except ValueError:
        return None


@cache
def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_shipped_sales(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "order_book")
        if row["shipping_status"] == "Goods Shipped"
    ]


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of input table ``name``. Missing columns are null."""
    return spark.createDataFrame(
        arrow_table(INPUT_TABLES[name], rows), INPUT_TABLES[name]
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(INPUT_TABLES[name], rows), path)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_published_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current version of a warehouse table."""
    return warehouse.spark.read.parquet(
        *VersionedOutput(warehouse.spark, warehouse.path(name)).paths()
    )


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars if only one column is selected."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns or "*"))),
        key=_sort_key,
    )
    return [row[0] if len(row) == 1 else row for row in rows]


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in tbl.to_pylist()), key=_sort_key)
        for tbl in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_type(data_type: pa.DataType) -> Any:
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _sort_key(row: tuple) -> list:
    comparable = (
        repr(value) if isinstance(value, list | dict) else value for value in row
    )
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in comparable
    ]


def _same_value(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
