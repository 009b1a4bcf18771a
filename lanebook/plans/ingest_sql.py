"""DuckDB SQL equivalents of the plans in ``plans.ingest``."""

from lanebook.plans import common_sql as sql

READ_ORDER_PAGES = f"SELECT page_id, row_no, batch_seq, page_no, {sql.ORDER_FIELDS} FROM {sql.PAGE_ORDERS}"

READ_STOCK_PAGES = f"SELECT * FROM {sql.PAGE_STOCK}"

MERGE_FETCH_WINDOWS = f"""
    WITH offers AS (
        SELECT {sql.ORDER_KEY} AS order_key, batch_seq, request_id, [{sql.ORDER_FIELDS}] AS fields
        FROM {sql.PAGE_ORDERS}
        QUALIFY row_number() OVER (
            PARTITION BY order_key, batch_seq, request_id ORDER BY page_no DESC, page_id DESC, row_no DESC) = 1),
    versions AS (
        SELECT *, lag(fields) OVER history AS before, lead(fields) OVER history AS after
        FROM (FROM offers UNION ALL SELECT order_key, NULL, NULL, [{sql.ORDER_FIELDS}] FROM raw_store)
        WINDOW history AS (PARTITION BY order_key ORDER BY batch_seq NULLS FIRST, request_id)),
    counted AS (
        SELECT batch_seq, request_id, count(order_key) AS received,
               count(order_key) FILTER (before IS NULL) AS new_orders,
               count(before) FILTER (before IS DISTINCT FROM fields) AS changed_orders,
               count(order_key) FILTER (after IS NULL) AS kept_orders
        FROM (SELECT DISTINCT batch_seq, request_id FROM order_pages) LEFT JOIN versions USING (batch_seq, request_id)
        GROUP BY ALL)
    SELECT *, CAST(sum(new_orders) OVER (ORDER BY batch_seq, request_id) AS BIGINT) + (SELECT count(*) FROM raw_store)
              AS total_orders
    FROM counted
"""


def _json_entries_sql(
    source: str, table: str, array_expr: str, declared_fields: str
) -> str:
    return rf"""
        SELECT * FROM (
            SELECT '{source}' AS source, string_split('{declared_fields}', ', ') AS known, batch_seq,
                   unnest(json_extract({array_expr}, '$[*]')) AS entry
            FROM (SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') THEN body END AS document
                  FROM {table})
            WHERE (document ->> 'code') IS DISTINCT FROM 'S9999')
        WHERE json_type(entry) = 'OBJECT'
    """


_STOCK_LIST = "json_extract(document, if(json_array_length(document, '$.data.list') > 0, '$.data.list', '$.data.data'))"

RESPONSE_FIELD_DRIFT = f"""
    WITH objects AS MATERIALIZED (
        SELECT *, row_number() OVER () AS entry_no, count(*) OVER (PARTITION BY source, batch_seq) AS entries,
               min(batch_seq) OVER (PARTITION BY source) AS first_batch
        FROM ({_json_entries_sql("orders", "order_pages", "json_extract(document, '$.data.data')", sql.ORDER_FIELDS)}
              UNION ALL {_json_entries_sql("stock", "stock_pages", _STOCK_LIST, "jqbh, spbh, spmc, kcsl, kcrl, dwmc")})),
    members AS (
        SELECT objects.*, member.key AS field,
               CASE WHEN member.type = 'VARCHAR' THEN 'string'
                    WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(member.type) END AS kind
        FROM objects, json_each(entry) AS member
        QUALIFY row_number() OVER (PARTITION BY entry_no, member.key ORDER BY member.id DESC) = 1)
    SELECT source, batch_seq, field, kind AS json_type, count(*) AS occurrences, entries,
           list_contains(known, field) AS declared,
           batch_seq > first_batch AND batch_seq = min(batch_seq) OVER (PARTITION BY source, field, kind) AS is_new
    FROM members GROUP BY source, batch_seq, field, kind, entries, known, first_batch
"""

IMPORT_JSON_STORE = f"""
    WITH files AS (SELECT file_name, {sql.DOCUMENT} AS document FROM store_files),
    stores AS MATERIALIZED (
        SELECT file_name, document -> 'orders' AS stored,
               {sql.parse_date("(document ->> 'fetched_through')")} AS fetched_through
        FROM files WHERE json_type(document, '$.orders') = 'OBJECT')
    SELECT entry.key AS order_key, {sql.members("entry.value", sql.ORDER_FIELDS)}, fetched_through
    FROM stores, json_each(stored) AS entry
    QUALIFY row_number() OVER (
        PARTITION BY entry.key ORDER BY fetched_through DESC NULLS LAST, file_name DESC, entry.id DESC) = 1
"""

LATEST_ORDERS = f"SELECT order_key, arrival_id, batch_seq, {sql.ORDER_FIELDS}, copies FROM {sql.LATEST_IN_FEED}"

NEW_ORDERS = f"""
    SELECT order_key, first_batch_seq, ddbh, jqbh, zfsj, showchzt
    FROM {sql.LATEST_IN_FEED}
    JOIN (SELECT order_key, min(batch_seq) AS first_batch_seq FROM {sql.KEYED_FEED} GROUP BY ALL) USING (order_key)
    WHERE order_key NOT IN (SELECT order_key FROM raw_store)
"""

HIGH_WATER_MARK = f"SELECT {sql.MARK} AS mark"

INCREMENTAL_SLICE = f"""
    SELECT * FROM (
        SELECT arrival_id, uuid, ddbh, {sql.PAYMENT_DATE} AS payment_date,
               {sql.since("order_feed")} AS since, {sql.today("order_feed")} AS today
        FROM order_feed)
    WHERE payment_date BETWEEN since AND today
"""

FETCH_WINDOW_COUNTS = f"""
    WITH bounds AS (SELECT {sql.today("order_feed")} AS today),
    starts AS (
        SELECT CAST(unnest(generate_series(least(DATE '2026-05-19', today), today, INTERVAL 7 DAY)) AS DATE)
               AS window_start, today
        FROM bounds),
    windows AS (
        SELECT window_start, least(window_start + 6, today) AS window_end FROM starts
        UNION SELECT today - 1, today FROM bounds WHERE today IS NOT NULL),
    paid AS (SELECT order_key, {sql.PAYMENT_DATE} AS paid_on FROM {sql.KEYED_FEED})
    SELECT window_start, window_end, count(DISTINCT order_key) AS orders
    FROM windows LEFT JOIN paid ON paid_on BETWEEN window_start AND window_end
    GROUP BY ALL
"""

_HAS_BAD_NUMBER = " OR ".join(
    f"({column} <> '' AND NOT {sql.is_number(column)})"
    for column in ("spzj", "zfje", "ddzj", "spsl")
)

VALIDATE_ORDER_FEED = f"""
    SELECT * FROM (
        SELECT arrival_id, unnest([
            CASE WHEN concat(uuid, ddbh) = '' THEN 'no_key' END,
            CASE WHEN {sql.PAYMENT_TIME} IS NULL THEN 'bad_time' END,
            CASE WHEN {sql.PAYMENT_TIME} > {sql.local_time("fetched_at")} THEN 'future_time' END,
            CASE WHEN machine_code IS NULL THEN 'unknown_machine' END,
            CASE WHEN concat(extend2) = '' THEN 'no_product' END,
            CASE WHEN concat(spzj, zfje, ddzj) = '' THEN 'no_price' END,
            CASE WHEN {_HAS_BAD_NUMBER} THEN 'bad_number' END,
            CASE WHEN NOT regexp_matches(concat(showchzt), '^(已出货|出货失败|未出货)') THEN 'unknown_status' END
        ]) AS fault, batch_seq
        FROM order_feed LEFT JOIN machine_locations ON jqbh = machine_code)
    WHERE fault IS NOT NULL
"""

PAGE_FETCH_COMPLETENESS = f"""
    WITH requests AS (
        SELECT request_id, min(window_start) AS window_start, max(window_end) AS window_end, count(*) AS responses
        FROM order_pages GROUP BY request_id),
    announced AS (
        SELECT request_id, max(TRY_CAST(regexp_extract(document ->> '$.data.total', '^-?[0-9]+$') AS BIGINT)) AS total
        FROM {sql.readable_pages("order_pages")} GROUP BY request_id),
    came AS (
        SELECT request_id, count(DISTINCT page_no) AS full_pages, count(DISTINCT {sql.ORDER_KEY}) AS order_keys
        FROM {sql.PAGE_ORDERS} GROUP BY request_id)
    SELECT requests.*, coalesce(full_pages, 0) AS pages, total, coalesce(order_keys, 0) AS received,
           CASE WHEN total IS NULL THEN 'unanswered' WHEN received >= total THEN 'complete'
                WHEN total > 3000 THEN 'capped' ELSE 'incomplete' END AS outcome
    FROM requests LEFT JOIN announced USING (request_id) LEFT JOIN came USING (request_id)
"""

REFETCH_PLAN = f"""
    SELECT request_id, window_start, window_end, total - received AS missing_orders,
           CAST(list_filter(generate_series(1, least((coalesce(total, 0) + 49) // 50, 60)),
                            lambda page: NOT list_contains(coalesce(delivered, []), page)) AS INTEGER[])
           AS missing_pages,
           CASE WHEN outcome = 'capped' THEN 'split_window' WHEN len(missing_pages) > 0 THEN 'fetch_pages'
                ELSE 'repeat_window' END AS action
    FROM ({PAGE_FETCH_COMPLETENESS})
    LEFT JOIN (SELECT request_id, list(page_no) AS delivered FROM {sql.PAGE_ORDERS} GROUP BY ALL) USING (request_id)
    WHERE outcome <> 'complete'
"""

_CHANGED_FIELDS = sql.names_where(
    sql.ORDER_FIELDS, "{0} IS DISTINCT FROM lag({0}) OVER arrivals"
)

ORDER_CHANGE_HISTORY = f"""
    WITH compared AS (
        SELECT *, row_number() OVER arrivals = 1 AS is_first, {_CHANGED_FIELDS} AS changed
        FROM {sql.KEYED_FEED} WINDOW arrivals AS (PARTITION BY order_key ORDER BY arrival_id))
    SELECT order_key, CAST(row_number() OVER versions AS INTEGER) AS version_no, arrival_id, showchzt, spzj,
           fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
           CASE WHEN is_first THEN [] ELSE changed END AS changed_fields
    FROM compared WHERE is_first OR len(changed) > 0
    WINDOW versions AS (PARTITION BY order_key ORDER BY arrival_id)
"""

ORDER_ARRIVAL_LATENESS = f"""
    WITH first_arrivals AS (
        SELECT CAST({sql.local_date("fetched_at")} - {sql.PAYMENT_DATE} AS INTEGER) AS days_late
        FROM {sql.KEYED_FEED} WHERE order_key NOT IN (SELECT order_key FROM raw_store)
        QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY arrival_id) = 1)
    SELECT days_late, count(*) AS orders,
           sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS covered_share
    FROM first_arrivals WHERE days_late IS NOT NULL GROUP BY days_late
"""

DAILY_REVENUE_RESTATEMENTS = f"""
    WITH old_book AS {sql.normalize_orders("raw_store")},
    new_book AS {sql.normalize_orders(sql.merged_store(sql.LATEST_IN_FEED))},
    days AS (
        SELECT order_date, machine_code, count(*) FILTER (is_old) AS old_cnt, count(*) FILTER (NOT is_old) AS new_cnt,
               {sql.sum_money(where="is_old")} AS old_rev, {sql.sum_money(where="NOT is_old")} AS new_rev
        FROM (SELECT *, true AS is_old FROM old_book UNION ALL SELECT *, false FROM new_book)
        WHERE {sql.IS_SHIPPED} GROUP BY ALL)
    SELECT *, CAST(new_rev - old_rev AS DECIMAL(22, 2)) AS rev_change FROM days
    WHERE (old_cnt <> new_cnt OR old_rev <> new_rev) AND order_date <= (SELECT max(order_date) FROM old_book)
"""
