"""DuckDB SQL equivalents of the plans in ``plans.refresh``."""

from lanebook.plans import common_sql as sql


def _refreshed_store_sql(source_table: str, latest_orders: str, since: str) -> str:
    return sql.merged_store(
        latest_orders,
        f"{sql.PAYMENT_DATE} BETWEEN {since} AND {sql.today(source_table)}",
    )


_BOOK_AFTER_PAGES = sql.normalize_orders(
    _refreshed_store_sql("order_pages", sql.LATEST_IN_PAGES, sql.since("order_pages"))
)
_BACKFILL_SINCE = f"least(DATE '2026-05-01', {sql.today('order_feed')} - 1)"

REBUILD_SALES_BOOK = f"SELECT * FROM {sql.normalize_orders('raw_store')}"

REFRESH_SALES_BOOK = f"SELECT * FROM {_BOOK_AFTER_PAGES}"

BACKFILL_SALES_BOOK = f"""
    SELECT * FROM {sql.normalize_orders(_refreshed_store_sql("order_feed", sql.LATEST_IN_FEED, _BACKFILL_SINCE))}
"""

REFRESH_RUN_SUMMARY = f"""
    WITH store AS {_refreshed_store_sql("order_feed", sql.LATEST_IN_FEED, sql.since("order_feed"))}
    SELECT {sql.today("order_feed")} AS fetched_through, (SELECT count(*) FROM store) AS total_orders,
           (SELECT count(*) FROM store) - (SELECT count(*) FROM raw_store) AS new_orders,
           min(order_date) AS first_date, max(order_date) AS last_date,
           {sql.sum_money(where=sql.IS_SHIPPED)} AS shipped_revenue
    FROM {sql.normalize_orders("store")}
"""

UPSERT_RAW_STORE = f"""
    SELECT merged.*, coalesce({sql.today("order_feed")}, fetched_through) AS fetched_through
    FROM {sql.merged_store(sql.LATEST_IN_FEED)} AS merged LEFT JOIN raw_store USING (order_key)
"""

RESUME_INTERRUPTED_REFRESH = f"""
    SELECT order_date, machine_code, count(*) AS order_lines, count(*) FILTER ({sql.IS_SHIPPED}) AS cnt,
           {sql.sum_money(where=sql.IS_SHIPPED)} AS rev
    FROM {sql.normalize_orders(sql.merged_store(sql.LATEST_IN_FEED))} GROUP BY ALL
"""

REFRESH_ORDERS_AND_STOCK = f"""
    SELECT *, (SELECT max(fetched_at) FROM stock_pages
               WHERE batch_seq = (SELECT max(batch_seq) FROM {sql.PAGE_STOCK})) AS refreshed_at
    FROM {sql.stock_view(sql.current_stock(sql.PAGE_STOCK, "page_id DESC, row_no DESC"), _BOOK_AFTER_PAGES)}
"""


def _overview_sql(book: str) -> str:
    return f"""(
        SELECT min(order_date) FILTER ({sql.IS_SHIPPED}) AS first_date,
               max(order_date) FILTER ({sql.IS_SHIPPED}) AS last_date, {sql.sum_money(where=sql.IS_SHIPPED)} AS rev,
               count(DISTINCT machine_code) AS machines
        FROM {book})"""


DASHBOARD_REFRESH_CYCLE = f"""
    WITH rebuilt AS {sql.normalize_orders("raw_store")},
    stock AS (SELECT count(*) AS stock_rows, max(refreshed_at) AS last_refresh FROM ({REFRESH_ORDERS_AND_STOCK}))
    SELECT load_no, true AS has_book, overview.*, stock.*, last_refresh IS NULL OR load_no = 4 AS stale
    FROM (VALUES (3), (4)) AS loads(load_no), {_overview_sql(_BOOK_AFTER_PAGES)} AS overview, stock
    UNION ALL SELECT 2, true, *, 0, NULL, true FROM {_overview_sql("rebuilt")}
    UNION ALL SELECT 1, false, *, 0, NULL, true FROM {_overview_sql("(FROM rebuilt LIMIT 0)")}
"""

PUBLISH_BOOK_TABLES = "SELECT machine_code, location, count(*) AS order_lines FROM order_book GROUP BY ALL"

EXPORT_BOOK_CSV = """
    SELECT row_no, nullif(order_number, '') AS order_number, date_trunc('second', payment_time) AS payment_time,
           order_date, hour, nullif(weekday, '') AS weekday, nullif(machine_code, '') AS machine_code,
           nullif(location, '') AS location, nullif(product_name, '') AS product_name,
           nullif(product_number, '') AS product_number, nullif(cargo_lane, '') AS cargo_lane, price_eur, quantity,
           nullif(shipping_status, '') AS shipping_status, nullif(source_file, '') AS source_file
    FROM (SELECT *, row_number() OVER (
              ORDER BY payment_time, order_number, order_date, hour, weekday, machine_code, location, product_name,
                       product_number, cargo_lane, price_eur, quantity, shipping_status, source_file) AS row_no
          FROM order_book)
"""
