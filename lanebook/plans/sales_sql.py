"""DuckDB SQL equivalents of the queries in ``plans.sales``."""

from lanebook.plans import common_sql as sql
from lanebook.plans.stock_sql import DASHBOARD_STOCK_CARDS

_NOW = "TIMESTAMPTZ '2026-07-16 21:30:00+00'"
_LABELS = f"(SELECT machine_code, {sql.label('max(location)')} AS label FROM order_book GROUP BY machine_code)"
_UNITS_AND_REVENUE = f"{sql.total()} AS qty, {sql.sum_money()} AS rev"
_PRODUCT_SUBTOTALS = f"{sql.total('qty')} AS qty, {sql.sum_money('rev')} AS rev"
_SERIES_SUBTOTALS = f"{sql.sum_money('rev')} AS rev, {sql.total('cnt')} AS cnt"
_LAST_SALES_DAY = f"(SELECT max(order_date) FROM {sql.DATED_SALES})"


def _ranked_products_sql(partition_by: str) -> str:
    return f"""
        SELECT *, CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY qty DESC, product_name) AS INTEGER)
                  AS product_rank
        FROM (SELECT {partition_by}, product_name, {_UNITS_AND_REVENUE} FROM {sql.DATED_SALES} GROUP BY ALL)"""


def _dense_series_sql(today: str = "NULL") -> str:
    return f"""
        WITH axis AS (
            SELECT CAST(unnest(generate_series(min(order_date), greatest(max(order_date), {today}), INTERVAL 1 DAY))
                        AS DATE) AS order_date
            FROM {sql.DATED_SALES})
        SELECT order_date, machine_code, label, {sql.sum_money()} AS rev, count(shipping_status) AS cnt
        FROM (SELECT *, unnest((SELECT list(order_date) FROM axis)) AS order_date FROM {_LABELS})
        LEFT JOIN {sql.DATED_SALES} USING (order_date, machine_code) GROUP BY ALL"""


def _chart_sql(today: str = "NULL") -> str:
    return f"""
        SELECT machine_code, label, coalesce(dates, []) AS dates, coalesce(rev, []) AS rev, coalesce(cnt, []) AS cnt
        FROM {_LABELS} LEFT JOIN (
            SELECT machine_code, list(order_date ORDER BY order_date) AS dates,
                   list(rev ORDER BY order_date) AS rev, list(cnt ORDER BY order_date) AS cnt
            FROM ({_dense_series_sql(today)}) GROUP BY machine_code) USING (machine_code)"""


DAILY_PRODUCT_SALES = _ranked_products_sql("order_date, machine_code")

DAY_SALES_REPORT = f"""
    WITH lines AS (
        SELECT * FROM ({DAILY_PRODUCT_SALES}) JOIN {_LABELS} USING (machine_code) WHERE order_date = {sql.LATEST_DAY})
    SELECT 'product' AS row_kind, order_date, machine_code, label, product_name, qty, rev,
           CAST(1 AS BIGINT) AS machines, product_rank
    FROM lines
    UNION ALL
    SELECT 'machine', order_date, machine_code, label, NULL, {_PRODUCT_SUBTOTALS}, 1, NULL
    FROM lines GROUP BY order_date, machine_code, label
    UNION ALL
    SELECT 'total', order_date, NULL, NULL, NULL, {_PRODUCT_SUBTOTALS}, count(DISTINCT machine_code), NULL
    FROM lines GROUP BY order_date
"""

DAY_MACHINE_ROSTER = f"""
    SELECT machine_code, label, {_UNITS_AND_REVENUE}
    FROM {_LABELS} LEFT JOIN (SELECT * FROM {sql.SALES} WHERE order_date = {sql.LATEST_DAY}) USING (machine_code)
    GROUP BY ALL
"""

DAY_PRODUCT_TOTALS = f"""
    SELECT order_date, product_name, {_UNITS_AND_REVENUE}
    FROM {sql.SALES} WHERE order_date = {sql.LATEST_DAY} GROUP BY ALL
"""

FLEET_PRODUCT_RANKING = f"""
    SELECT order_date, product_name, coalesce(nullif(short_name, ''), product_name) AS short_name,
           qty, rev, product_rank
    FROM ({_ranked_products_sql("order_date")}) LEFT JOIN product_aliases USING (product_name)
"""

DAY_DOCUMENTS = f"""
    SELECT order_date, machine_code, label, {_PRODUCT_SUBTOTALS},
           list(struct_pack(name := product_name, qty, rev) ORDER BY product_rank) AS products
    FROM ({DAILY_PRODUCT_SALES}) JOIN {_LABELS} USING (machine_code) GROUP BY order_date, machine_code, label
"""

MACHINE_KPIS = f"""
    SELECT machine_code, label, {sql.sum_money()} AS rev, count(order_date) AS cnt
    FROM {_LABELS} LEFT JOIN {sql.DATED_SALES} USING (machine_code)
    GROUP BY GROUPING SETS ((machine_code, label), ())
"""

WEEKDAY_DEMAND = f"""
    WITH sales AS (
        SELECT unnest([machine_code, NULL]) AS machine_code, dayname(order_date) AS sold_on, price_eur
        FROM {sql.DATED_SALES}),
    weekdays AS (
        SELECT *, unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS weekday
        FROM sales)
    SELECT machine_code, weekday, count(*) FILTER (sold_on = weekday) AS cnt,
           {sql.sum_money(where="sold_on = weekday")} AS rev, cnt / count(*) AS order_share
    FROM weekdays GROUP BY machine_code, weekday
"""

SHIPPING_STATUS_SUMMARY = f"""
    SELECT machine_code, shipping_status, count(*) AS cnt, {sql.total()} AS qty, {sql.sum_money()} AS amount,
           count(*) / sum(count(*)) OVER (PARTITION BY machine_code) AS order_share
    FROM order_book GROUP BY GROUPING SETS ((machine_code, shipping_status), (shipping_status))
"""

BOOK_SQL_DAILY_SALES = f"SELECT order_date, count(*) AS cnt, {sql.sum_money()} AS rev FROM {sql.SALES} GROUP BY ALL"

DAILY_MACHINE_SALES = f"""
    SELECT order_date, machine_code, {sql.sum_money()} AS rev, count(*) AS cnt FROM {sql.DATED_SALES} GROUP BY ALL
"""

DENSE_DAILY_SERIES = _dense_series_sql(sql.local_date(_NOW))

WEEKLY_MACHINE_SERIES = f"""
    SELECT week_start, machine_code, CAST(count(DISTINCT order_date) AS INTEGER) AS days, {_SERIES_SUBTOTALS}
    FROM (SELECT *, {sql.week_start("order_date")} AS week_start FROM ({_dense_series_sql()}))
    GROUP BY week_start, ROLLUP (machine_code)
"""

LIKE_FOR_LIKE_GROWTH = f"""
    WITH weeks AS (SELECT * FROM ({WEEKLY_MACHINE_SERIES}) WHERE days = 7)
    SELECT new.week_start, {sql.sum_money("new.rev")} AS rev, {sql.sum_money("old.rev")} AS previous_rev,
           {sql.sum_money("new.rev - old.rev", "new.cnt > 0 AND old.cnt > 0")} AS same_machines,
           {sql.sum_money("new.rev", "old.cnt = 0")} AS started_machines,
           {sql.sum_money("-old.rev", "new.cnt = 0")} AS stopped_machines,
           CAST(same_machines AS DOUBLE) / nullif(previous_rev + stopped_machines, 0) AS growth
    FROM weeks AS new JOIN weeks AS old ON old.machine_code = new.machine_code AND old.week_start = new.week_start - 7
    GROUP BY new.week_start
"""

SALES_DATES = f"SELECT DISTINCT order_date FROM {sql.DATED_SALES}"

DENSE_HOURLY_SERIES = f"""
    SELECT order_date, hour, count(shipping_status) AS cnt, {sql.sum_money()} AS rev
    FROM (SELECT *, CAST(unnest(range(24)) AS INTEGER) AS hour FROM ({SALES_DATES}))
    LEFT JOIN {sql.DATED_SALES} USING (order_date, hour) GROUP BY ALL
"""

DASHBOARD_HOURLY_PROFILE = f"""
    SELECT order_date, list(cnt ORDER BY hour) AS orders, list(rev ORDER BY hour) AS revenue,
           {sql.total("cnt")} AS total_orders, {sql.sum_money("rev")} AS total_revenue
    FROM ({DENSE_HOURLY_SERIES}) GROUP BY order_date
"""

HOURLY_DAY_TOTAL = f"""
    SELECT order_date, total_orders, total_revenue
    FROM ({DASHBOARD_HOURLY_PROFILE}) WHERE order_date = {_LAST_SALES_DAY}
"""

DASHBOARD_OVERVIEW = f"""
    SELECT min(order_date) AS first_date, max(order_date) AS last_date, {sql.sum_money()} AS rev, count(*) AS cnt,
           (SELECT count(DISTINCT machine_code) FROM order_book) AS machines, {sql.LATEST_DAY} AS latest_day
    FROM {sql.DATED_SALES}
"""

DASHBOARD_DAY_CARDS = f"""
    WITH lines AS (
        SELECT machine_code AS seller, product_name, {_UNITS_AND_REVENUE}
        FROM {sql.SALES} WHERE order_date = {_LAST_SALES_DAY} GROUP BY product_name, ROLLUP (machine_code)),
    named AS (
        SELECT lines.*, coalesce(nullif(short_name, ''), product_name) AS short_name
        FROM lines LEFT JOIN product_aliases USING (product_name))
    SELECT {_LAST_SALES_DAY} AS order_date, machine_code, label, {_PRODUCT_SUBTOTALS},
           coalesce(list(struct_pack(name := product_name, short_name, qty, rev) ORDER BY qty DESC, product_name)
                    FILTER (qty IS NOT NULL), []) AS products
    FROM (SELECT * FROM {_LABELS} UNION ALL SELECT NULL, NULL)
    LEFT JOIN named ON seller IS NOT DISTINCT FROM machine_code
    WHERE {_LAST_SALES_DAY} IS NOT NULL GROUP BY machine_code, label
"""

DASHBOARD_SALES_TREND = f"""
    WITH kept AS (SELECT * FROM ({DENSE_DAILY_SERIES}) QUALIFY dense_rank() OVER (ORDER BY order_date DESC) <= 21)
    SELECT grain, period_start, machine_code, {_SERIES_SUBTOTALS}
    FROM (SELECT *, 'day' AS grain, order_date AS period_start FROM kept
          UNION ALL SELECT *, 'week', {sql.week_start("order_date")} FROM kept)
    GROUP BY grain, period_start, ROLLUP (machine_code)
"""

MACHINE_SALES_CHART = _chart_sql()

EXPORT_REPORT_SNAPSHOT = f"""
    SELECT *, {_NOW} AS stamp, CAST(NULL AS VARCHAR) AS error FROM (
        SELECT 'series' AS dataset, count(*) AS documents, {sql.total("len(dates)")} AS entries,
               {sql.sum_money("list_sum(rev)")} AS rev
        FROM ({_chart_sql(sql.local_date(_NOW))})
        UNION ALL
        SELECT 'hourly', count(*), {sql.total("len(orders)")}, {sql.sum_money("total_revenue")}
        FROM ({DASHBOARD_HOURLY_PROFILE})
        UNION ALL
        SELECT 'days', count(*), {sql.total("len(products)")}, {sql.sum_money("rev")} FROM ({DAY_DOCUMENTS})
        UNION ALL
        SELECT 'stock', count(*), {sql.total("len(products)")}, NULL FROM ({DASHBOARD_STOCK_CARDS}))
"""
