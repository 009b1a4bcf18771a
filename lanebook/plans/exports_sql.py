"""DuckDB SQL reference queries for ``plans.exports``."""

from lanebook.plans import common_sql as sql
from lanebook.schemas import EXPORT_FIELDS

_FIELDS = ", ".join(EXPORT_FIELDS)
_COMMA_AND_FIELD = ',("(?:[^"]|"")*"|[^",][^,]*|)'
_PAID_AT = sql.parse_timestamp("payment_time", r"\d\d")

_RECORDS = f"""(
    SELECT source_file, line_no,
           {", ".join(f"nullif(fields[{index}], '') AS {name}" for index, name in enumerate(EXPORT_FIELDS, 1))}
    FROM (SELECT *, list_transform(
              regexp_extract_all(',' || line_text, '{_COMMA_AND_FIELD}', 1),
              lambda field: CASE WHEN field ^@ '"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
          FROM export_lines
          WHERE source_file LIKE 'Order+Details%.csv' AND line_no NOT IN (1, 2)
            AND regexp_full_match(',' || line_text, '(?:{_COMMA_AND_FIELD})*'))
    WHERE len(fields) = 22)"""

CONSOLIDATED_BOOK = f"""(
    SELECT order_number, paid_at AS payment_time, CAST(paid_at AS DATE) AS order_date,
           CAST(hour(paid_at) AS INTEGER) AS hour, dayname(paid_at) AS weekday, machine_code,
           coalesce(location, '') AS location, product_name, product_number, cargo_lane,
           {sql.price("commodity_price")} AS price_eur, {sql.parse_integer("quantity")} AS quantity,
           shipping_status, source_file
    FROM (SELECT *, {_PAID_AT} AS paid_at FROM {_RECORDS}
          QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY source_file, line_no) = 1)
    LEFT JOIN machine_locations USING (machine_code))"""

READ_EXPORT_FILES = f"SELECT * FROM {_RECORDS}"

CONSOLIDATE_EXPORTS = f"SELECT * FROM {CONSOLIDATED_BOOK}"

COMBINE_SALES_BOOKS = f"""
    WITH fed AS {sql.normalize_orders("raw_store")},
    added AS (
        SELECT *, coalesce({sql.strip("product_number")}, '') AS product,
               coalesce({sql.strip("cargo_lane")}, '') AS lane
        FROM {CONSOLIDATED_BOOK} AS exported
        WHERE payment_time IS NOT NULL AND NOT EXISTS (FROM fed WHERE fed.order_number = exported.order_number))
    SELECT * FROM fed
    UNION ALL
    SELECT NULL, coalesce(order_number, ''), payment_time, order_date, hour, weekday, coalesce(machine_code, ''),
           location, coalesce({sql.strip("product_name")}, ''), {sql.zero_pad("product", 4)}, {sql.zero_pad("lane", 3)},
           CAST(coalesce(price_eur, 0) AS DECIMAL(12, 2)), coalesce(quantity, 0), {sql.normalize_status("shipping_status")},
           source_file
    FROM added
"""

EXPORT_CONSOLIDATION_REPORT = f"""
    WITH records AS {_RECORDS}
    SELECT (SELECT count(*) FROM records) AS raw_rows, count(*) AS kept_rows,
           (SELECT count(*) FROM records) - count(*) AS removed_rows,
           min(order_date) AS first_date, max(order_date) AS last_date,
           count(DISTINCT machine_code) AS machines, count(DISTINCT product_name) AS products,
           {sql.sum_money(where=sql.IS_SHIPPED)} AS shipped_revenue
    FROM {CONSOLIDATED_BOOK}
"""


def _prices_differ(left: str, right: str) -> str:
    return f"coalesce({sql.number(left)} <> {sql.number(right)}, {left} IS DISTINCT FROM {right})"


_VIOLATIONS = {
    "merchant_id": "merchant_id IS DISTINCT FROM first_id",
    "merchant_name": "merchant_name IS DISTINCT FROM first_name",
    "machine_name": "machine_name IS DISTINCT FROM machine_code",
    "tpt_number": "tpt_number IS DISTINCT FROM order_number",
    "tp_order_no": "tp_order_no IS DISTINCT FROM order_number",
    "original_price": _prices_differ("original_price", "commodity_price"),
    "payment_amount": _prices_differ("payment_amount", "commodity_price"),
    "discounted_price": _prices_differ("discounted_price", "'0'"),
    "purchaser": "purchaser IS NOT NULL",
    "refund_time": "refund_time IS NOT NULL",
    "refund_status": "refund_status IS NOT NULL",
    "remarks": "remarks IS NOT NULL",
}

AUDIT_EXPORT_COLUMNS = f"""
    WITH records AS MATERIALIZED (
        SELECT *, first_value(merchant_id) OVER lines AS first_id, first_value(merchant_name) OVER lines AS first_name
        FROM {_RECORDS} WINDOW lines AS (PARTITION BY source_file ORDER BY line_no))
""" + " UNION ALL ".join(
    f"""SELECT source_file, '{name}' AS column_name, count(*) AS rows_checked,
               count(*) FILTER ({predicate}) AS violations
        FROM records GROUP BY source_file""" for name, predicate in _VIOLATIONS.items()
)

CONFLICTING_EXPORT_ORDERS = f"""
    SELECT order_number, count(*) AS copies, count(DISTINCT [{_FIELDS}]) AS variants,
           {sql.names_where(_FIELDS, "count(DISTINCT [{0}]) > 1")} AS differing_fields,
           min(source_file) AS kept_file
    FROM {_RECORDS} WHERE order_number IS NOT NULL GROUP BY order_number HAVING variants > 1
"""

EXPORT_COVERAGE_GAPS = f"""
    WITH files AS (
        SELECT merchant_id, min(paid_on) AS first_date, max(paid_on) AS last_date
        FROM (SELECT *, CAST({_PAID_AT} AS DATE) AS paid_on FROM {_RECORDS})
        WHERE merchant_id IS NOT NULL AND paid_on IS NOT NULL GROUP BY merchant_id, source_file),
    covered AS (
        SELECT DISTINCT merchant_id, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS day
        FROM files)
    SELECT merchant_id, day + 1 AS gap_start, next_day - 1 AS gap_end, CAST(next_day - day - 1 AS INTEGER) AS days
    FROM (SELECT *, lead(day) OVER (PARTITION BY merchant_id ORDER BY day) AS next_day FROM covered)
    WHERE next_day > day + 1
"""

_DIFFERING_COLUMNS = sql.names_where(
    "machine_code, payment_time, price_eur, product_name, quantity, shipping_status",
    "exported.{0} IS DISTINCT FROM stored.{0}",
)

RECONCILE_EXPORTS_WITH_STORE = f"""
    WITH exported AS (SELECT * FROM {CONSOLIDATED_BOOK} WHERE order_number <> ''),
    stored AS (
        SELECT DISTINCT ON (order_number) *, count(*) OVER (PARTITION BY order_number) AS copies
        FROM {sql.normalize_orders("raw_store")} WHERE order_number <> ''),
    compared AS (
        SELECT order_number, coalesce(copies, 0) AS store_rows, {_DIFFERING_COLUMNS} AS differing,
               CASE WHEN copies IS NULL THEN 'only_export' WHEN exported.source_file IS NULL THEN 'only_store'
                    WHEN copies > 1 THEN 'ambiguous' WHEN len(differing) > 0 THEN 'differs' END AS finding
        FROM exported FULL JOIN stored USING (order_number))
    SELECT order_number, finding, store_rows,
           CASE WHEN finding = 'differs' THEN differing ELSE [] END AS differing_fields
    FROM compared WHERE finding IS NOT NULL
"""

UNREFUNDED_FAILURES = f"""
    WITH records AS MATERIALIZED {_RECORDS},
    owed AS (
        SELECT order_number FROM records WHERE shipping_status = 'Shipment failed'
        EXCEPT
        SELECT order_number FROM records
        WHERE {sql.IS_SHIPPED} OR refund_time IS NOT NULL OR refund_status = 'Refunded')
    SELECT order_number, machine_code, {_PAID_AT} AS payment_time, {sql.price("payment_amount")} AS amount, source_file,
           max(refund_status) OVER (PARTITION BY order_number) AS refund_status
    FROM records SEMI JOIN owed USING (order_number)
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY source_file, line_no) = 1 AND amount > 0
"""
