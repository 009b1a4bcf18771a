"""DuckDB SQL fragments shared by the ``*_sql`` modules. Relations are parenthesized subqueries.

The SQL favours readability over performance and shares no logic with the Spark code it validates.
"""

ORDER_FIELDS = (
    "uuid, ddbh, zfsj, cjsj, jqbh, extend2, extend5, spzj, zfje, ddzj, spsl, showchzt"
)
ORDER_KEY = "coalesce(nullif(uuid, ''), nullif(ddbh, ''), '')"
IS_SHIPPED = "shipping_status = 'Goods Shipped'"
LATEST_DAY = "(SELECT max(order_date) FROM order_book)"
SALES = f"(SELECT * FROM order_book WHERE {IS_SHIPPED})"
DATED_SALES = (
    f"(SELECT * FROM order_book WHERE {IS_SHIPPED} AND order_date IS NOT NULL)"
)


def sum_money(expr: str = "price_eur", where: str = "true") -> str:
    return f"CAST(coalesce(sum({expr}) FILTER ({where}), 0) AS DECIMAL(22, 2))"


def total(expr: str = "quantity") -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def strip(text: str) -> str:
    return (
        rf"regexp_replace({text}, '^[\t-\r\x85\p{{Z}}]+|[\t-\r\x85\p{{Z}}]+$', '', 'g')"
    )


def is_number(text: str) -> str:
    return rf"regexp_full_match({strip(text)}, '[+-]?(\d+\.?\d*|\.\d+)')"


def number(text: str, sql_type: str = "DECIMAL(38, 18)") -> str:
    return f"CASE WHEN {is_number(text)} THEN TRY_CAST({strip(text)} AS {sql_type}) END"


def price(text: str) -> str:
    return number(text, "DECIMAL(12, 2)")


def parse_integer(text: str) -> str:
    return f"TRY_CAST(trunc({number(text)}) AS INTEGER)"


def zero_pad(code: str, width: int) -> str:
    return f"CASE WHEN {code} = '' THEN '' ELSE repeat('0', {width} - length({code})) || {code} END"


def normalize_status(text: str) -> str:
    return f"""
        CASE WHEN starts_with({text}, '已出货') THEN 'Goods Shipped'
             WHEN starts_with({text}, '出货失败') THEN 'Shipment failed'
             WHEN starts_with({text}, '未出货') THEN 'Not shipped'
             ELSE coalesce({text}, '') END"""


def local_time(timestamp: str) -> str:
    return f"timezone('Europe/Riga', {timestamp})"


def local_date(timestamp: str) -> str:
    return f"CAST({local_time(timestamp)} AS DATE)"


def week_start(date: str) -> str:
    return f"CAST(date_trunc('week', {date}) AS DATE)"


def label(location: str) -> str:
    return f"coalesce(nullif({location}, ''), 'Automāts ' || machine_code)"


def names_where(names: str, condition: str) -> str:
    """Build SQL for a sorted list of the comma-separated ``names`` that satisfy the ``condition`` template."""
    cases = [
        f"CASE WHEN {condition.format(name)} THEN '{name}' END"
        for name in sorted(names.split(", "))
    ]
    return f"list_filter([{', '.join(cases)}], lambda name: name IS NOT NULL)"


def parse_date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({text} AS DATE) END"


def parse_timestamp(text: str, field_pattern: str) -> str:
    pattern = rf"\d{{4}}-{field_pattern}-{field_pattern} {field_pattern}:{field_pattern}:{field_pattern}"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"


_TIME_TEXT = "coalesce(nullif(zfsj, ''), cjsj)"
PAYMENT_TIME = parse_timestamp(f"left({_TIME_TEXT}, 19)", r"\d\d?")
PAYMENT_DATE = f"CAST({PAYMENT_TIME} AS DATE)"
MARK = f"(SELECT max({parse_date(f'left({_TIME_TEXT}, 10)')}) FROM raw_store)"


def today(source: str) -> str:
    return f"(SELECT {local_date('max(fetched_at)')} FROM {source})"


def since(source: str) -> str:
    return f"least(coalesce({MARK} - 1, DATE '2026-05-01'), {today(source)} - 1)"


# Parse the response body as JSON with numbers converted to strings; null unless it is a single valid object.
DOCUMENT = r"""
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
         THEN CAST(regexp_replace(body, '"((?:[^"\\]|\\.)*)"|(-?\d[\d.eE+-]*)', '"\1\2"', 'g') AS JSON) END"""


def members(json_expr: str, field_names: str) -> str:
    return ", ".join(
        f"({json_expr} ->> '{name}') AS {name}" for name in field_names.split(", ")
    )


def readable_pages(table: str) -> str:
    return f"""(
        SELECT * FROM (SELECT * EXCLUDE (body), {DOCUMENT} AS document FROM {table})
        WHERE document IS NOT NULL AND (document ->> 'code') IS DISTINCT FROM 'S9999')"""


def page_entries(table: str, array: str) -> str:
    return f"""(
        SELECT * EXCLUDE (document, entries), unnest(entries) AS entry,
               CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS row_no
        FROM (SELECT *, {array} AS entries FROM {readable_pages(table)}))"""


PAGE_ORDERS = f"""(
    SELECT * EXCLUDE (entry), {members("entry", ORDER_FIELDS)}
    FROM {page_entries("order_pages", "json_extract(document, '$.data.data[*]')")})"""

_STOCK_ARRAY = """
    CASE WHEN json_array_length(document, '$.data.list') > 0 THEN json_extract(document, '$.data.list[*]')
         ELSE json_extract(document, '$.data.data[*]') END"""

PAGE_STOCK = f"""(
    SELECT page_id, row_no, batch_seq, {members("entry", "jqbh, spbh, spmc")},
           {parse_integer("(entry ->> 'kcsl')")} AS kcsl, {parse_integer("(entry ->> 'kcrl')")} AS kcrl,
           {members("entry", "dwmc")}
    FROM {page_entries("stock_pages", _STOCK_ARRAY)})"""

KEYED_FEED = f"(SELECT {ORDER_KEY} AS order_key, * FROM order_feed)"

LATEST_IN_FEED = f"""(
    SELECT *, count(*) OVER (PARTITION BY order_key) AS copies FROM {KEYED_FEED}
    QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY arrival_id DESC) = 1)"""

LATEST_IN_PAGES = f"""(
    SELECT {ORDER_KEY} AS order_key, * FROM {PAGE_ORDERS}
    QUALIFY row_number() OVER (PARTITION BY {ORDER_KEY} ORDER BY page_id DESC, row_no DESC) = 1)"""


def merged_store(updates: str, predicate: str = "true") -> str:
    return f"""(
        WITH incoming AS (SELECT order_key, {ORDER_FIELDS} FROM {updates} WHERE {predicate})
        SELECT * FROM incoming
        UNION ALL
        SELECT order_key, {ORDER_FIELDS} FROM raw_store ANTI JOIN incoming USING (order_key))"""


def normalize_orders(raw: str) -> str:
    name = "CASE WHEN contains(extend2, ':') THEN regexp_extract(extend2, '(?s)^(.*):', 1) ELSE extend2 END"
    return f"""(
        SELECT order_key, coalesce(ddbh, '') AS order_number, paid_at AS payment_time,
               CAST(paid_at AS DATE) AS order_date, CAST(hour(paid_at) AS INTEGER) AS hour,
               dayname(paid_at) AS weekday, machine_code, coalesce(location, '') AS location, product_name,
               {zero_pad("product", 4)} AS product_number, {zero_pad("lane", 3)} AS cargo_lane,
               CAST(coalesce({price("spzj")}, CASE WHEN {number("zfje")} <> 0 THEN {price("zfje")} END,
                             {price("ddzj")}, 0) AS DECIMAL(12, 2)) AS price_eur,
               coalesce({parse_integer("spsl")}, 0) AS quantity,
               {normalize_status("showchzt")} AS shipping_status,
               'api' AS source_file
        FROM (SELECT *, {PAYMENT_TIME} AS paid_at, coalesce(jqbh, '') AS machine_code,
                     coalesce({strip(name)}, '') AS product_name, coalesce({strip("extend5")}, '') AS product,
                     coalesce({strip("regexp_extract(extend2, ':([^:]*)$', 1)")}, '') AS lane
              FROM {raw})
        LEFT JOIN machine_locations USING (machine_code)
        WHERE paid_at IS NOT NULL)"""


def current_stock(raw: str = "stock_feed", order_by: str = "arrival_id DESC") -> str:
    return f"""(
        WITH raw AS (SELECT * FROM {raw})
        SELECT jqbh AS machine_code, spbh AS product_code, spmc AS product_name,
               coalesce(kcsl, 0) AS remaining, coalesce(kcrl, 0) AS capacity
        FROM raw WHERE batch_seq = (SELECT max(batch_seq) FROM raw)
        QUALIFY row_number() OVER (PARTITION BY jqbh, spbh ORDER BY {order_by}) = 1)"""


def with_label(stock: str) -> str:
    return f"""(
        SELECT machine_code, product_code, {label("location")} AS label, product_name, remaining, capacity
        FROM {stock} LEFT JOIN machine_locations USING (machine_code))"""


def last_week_units(book: str = "order_book") -> str:
    return f"""(
        WITH book AS (SELECT * FROM {book})
        SELECT machine_code, product_name, {total()} AS sold7
        FROM book WHERE {IS_SHIPPED} AND order_date >= (SELECT max(order_date) FROM book) - 6 GROUP BY ALL)"""


def stock_view(stock: str, book: str = "order_book") -> str:
    return f"""(
        SELECT stock.*, coalesce(sold7, 0) AS sold7
        FROM {with_label(stock)} AS stock LEFT JOIN {last_week_units(book)} USING (machine_code, product_name))"""


STOCK_REFRESHED_AT = "(SELECT max(fetched_at) FROM stock_feed WHERE batch_seq = (SELECT max(batch_seq) FROM stock_feed))"

STOCK_LEVEL = """
    CASE WHEN remaining = 0 THEN 'out' WHEN capacity <> 0 AND remaining / capacity <= 0.25 THEN 'low'
         ELSE 'ok' END"""

OBSERVATIONS = """(
    SELECT jqbh AS machine_code, spbh AS product_code, batch_seq, fetched_at, spmc AS product_name, kcsl, kcrl
    FROM stock_feed WHERE jqbh IS NOT NULL AND spbh IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_seq, jqbh, spbh ORDER BY arrival_id DESC) = 1)"""
