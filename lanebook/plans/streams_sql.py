"""DuckDB SQL equivalents of the queries in ``plans.streams``, run in batch over the full tables."""

from lanebook.plans import common_sql as sql
from lanebook.plans.exports_sql import CONSOLIDATED_BOOK

STREAM_SALES_BOOK = f"SELECT * FROM {sql.normalize_orders(sql.LATEST_IN_FEED)}"

STREAM_SALES_TOTALS = f"""
    SELECT grain, date_trunc(grain, payment_time) AS period_start,
           CASE WHEN grain <> 'hour' THEN machine_code END AS machine_code, count(*) AS cnt, {sql.sum_money()} AS rev
    FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM ({STREAM_SALES_BOOK}) WHERE {sql.IS_SHIPPED})
    GROUP BY 1, 2, 3
"""

STREAM_PAGES_TO_STORE = f"""
    SELECT merged.*, page_id
    FROM {sql.merged_store(sql.LATEST_IN_PAGES)} AS merged LEFT JOIN {sql.LATEST_IN_PAGES} USING (order_key)
"""

STREAM_REFRESH_PROGRESS = f"""
    WITH arrivals AS (
        SELECT batch_seq, order_key,
               batch_seq = min(batch_seq) OVER (PARTITION BY order_key)
               AND order_key NOT IN (SELECT order_key FROM raw_store) AS is_new
        FROM {sql.KEYED_FEED}),
    counts AS (
        SELECT batch_seq, count(*) AS received, count(DISTINCT order_key) AS orders,
               count(DISTINCT order_key) FILTER (is_new) AS new_orders
        FROM arrivals GROUP BY batch_seq)
    SELECT *, CAST((SELECT count(*) FROM raw_store) + sum(new_orders) OVER (ORDER BY batch_seq) AS BIGINT)
              AS total_orders
    FROM counts
"""

STREAM_STOCK_SNAPSHOT = f"""
    SELECT *, {sql.STOCK_REFRESHED_AT} AS refreshed_at FROM {sql.with_label(sql.current_stock())}
"""

STREAM_LOW_STOCK_ALERTS = f"""
    WITH levels AS (
        SELECT * EXCLUDE (kcsl, kcrl), coalesce(kcsl, 0) AS remaining, coalesce(kcrl, 0) AS capacity,
               {sql.STOCK_LEVEL} AS stock_level
        FROM {sql.OBSERVATIONS})
    SELECT * EXCLUDE (stock_level),
           lag(stock_level, 1, 'ok') OVER (PARTITION BY machine_code, product_code ORDER BY batch_seq)
           AS previous_level, stock_level
    FROM levels QUALIFY previous_level <> stock_level
"""

STREAM_EXPORT_FILES = f"""
    SELECT source_file, count(*) AS kept_rows, min(order_date) AS first_date, max(order_date) AS last_date,
           {sql.sum_money(where=sql.IS_SHIPPED)} AS shipped_revenue
    FROM {CONSOLIDATED_BOOK} GROUP BY source_file
"""
