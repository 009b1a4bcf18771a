"""DuckDB SQL equivalents of the exact (non-approximate) plans in ``plans.insights``."""

from lanebook.plans import common_sql as sql

LANE_FAILURE_STREAKS = f"""
    WITH attempts AS (
        SELECT machine_code, {sql.zero_pad("cargo_lane", 3)} AS lane, payment_time, price_eur, {sql.IS_SHIPPED} AS shipped
        FROM order_book
        WHERE payment_time IS NOT NULL AND cargo_lane <> ''
          AND shipping_status IN ('Goods Shipped', 'Shipment failed')),
    counted AS (
        SELECT *, count(*) FILTER (shipped) OVER (PARTITION BY machine_code, lane ORDER BY payment_time) AS so_far,
               count(*) FILTER (shipped) OVER (PARTITION BY machine_code, lane) AS in_all
        FROM attempts)
    SELECT machine_code, lane AS cargo_lane, min(payment_time) AS started_at, max(payment_time) AS ended_at,
           count(*) AS failures, {sql.sum_money()} AS amount, so_far = in_all AS ongoing
    FROM counted WHERE NOT shipped GROUP BY machine_code, lane, so_far, in_all HAVING count(*) >= 3
"""

MACHINE_SILENT_PERIODS = f"""
    WITH gaps AS (
        SELECT machine_code, payment_time AS last_sale,
               lead(payment_time) OVER (PARTITION BY machine_code ORDER BY payment_time) AS next_sale
        FROM (SELECT DISTINCT machine_code, payment_time FROM {sql.SALES} WHERE payment_time IS NOT NULL))
    SELECT * FROM (
        SELECT *, (epoch_us(coalesce(next_sale, (SELECT max(payment_time) FROM order_book))) - epoch_us(last_sale))
                  // 1000000 AS silent_seconds
        FROM gaps)
    WHERE silent_seconds > 72 * 3600
"""

MACHINE_LOCATION_HISTORY = f"""
    WITH islands AS (
        SELECT *, dense_rank() OVER (PARTITION BY machine_code ORDER BY payment_time, location) AS place,
               dense_rank() OVER (PARTITION BY machine_code, location ORDER BY payment_time) AS repeat_no
        FROM order_book WHERE payment_time IS NOT NULL AND location <> '')
    SELECT machine_code, CAST(row_number() OVER (PARTITION BY machine_code ORDER BY min(place)) AS INTEGER)
           AS period_no, location, min(payment_time) AS first_time, max(payment_time) AS last_time,
           count(*) AS order_lines, {sql.sum_money(where=sql.IS_SHIPPED)} AS rev
    FROM islands GROUP BY machine_code, location, place - repeat_no
"""

UNUSUAL_SALES_DAYS = f"""
    WITH sales AS {sql.DATED_SALES},
    days AS (
        SELECT machine_code,
               CAST(unnest(generate_series(min(order_date), (SELECT max(order_date) FROM sales), INTERVAL 1 DAY))
                    AS DATE) AS order_date
        FROM sales GROUP BY machine_code),
    judged AS (
        SELECT *, CAST(median(cnt) OVER earlier AS DOUBLE) AS expected
        FROM (SELECT machine_code, order_date, count(shipping_status) AS cnt
              FROM days LEFT JOIN sales USING (machine_code, order_date) GROUP BY ALL)
        WINDOW earlier AS (
            PARTITION BY machine_code, isodow(order_date) ORDER BY order_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER earlier = 4)
    SELECT *, (cnt - expected) / sqrt(expected + 1) AS score,
           CASE WHEN score > 0 THEN 'spike' ELSE 'drop' END AS direction
    FROM judged WHERE abs(score) >= 3
"""

PRODUCT_PRICE_HISTORY = f"""
    WITH points AS (
        SELECT machine_code, product_name, payment_time, price_eur, count(*) AS sales
        FROM {sql.SALES} WHERE quantity = 1 AND price_eur > 0 AND payment_time IS NOT NULL AND product_name <> ''
        GROUP BY ALL),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY machine_code, product_name ORDER BY payment_time, price_eur) AS place,
               row_number() OVER (PARTITION BY machine_code, product_name, price_eur ORDER BY payment_time) AS repeat_no
        FROM points)
    SELECT machine_code, product_name, CAST(row_number() OVER periods AS INTEGER) AS period_no, price_eur,
           lag(price_eur) OVER periods AS previous_price, min(payment_time) AS first_time,
           max(payment_time) AS last_time, {sql.total("sales")} AS cnt
    FROM islands GROUP BY machine_code, product_name, price_eur, place - repeat_no
    WINDOW periods AS (PARTITION BY machine_code, product_name ORDER BY min(place))
"""

PRICE_ELASTICITY = f"""
    WITH weekly AS (
        SELECT product_name, {sql.week_start("order_date")} AS week, sum(price_eur) AS paid, sum(quantity) AS units
        FROM {sql.DATED_SALES} WHERE product_name <> '' AND quantity > 0 AND price_eur > 0 GROUP BY ALL),
    points AS (
        SELECT product_name, ln(CAST(paid AS DOUBLE) / units) AS x,
               ln(units / sum(units) OVER (PARTITION BY week)) AS y
        FROM weekly)
    SELECT product_name, count(*) AS weeks,
           CASE WHEN weeks >= 4 AND max(x) - min(x) >= 0.01 THEN regr_slope(y, x) END AS elasticity,
           CASE WHEN weeks >= 4 AND max(x) - min(x) >= 0.01 THEN regr_intercept(y, x) END AS intercept
    FROM points GROUP BY product_name
"""

REPEATED_ORDER_NUMBERS = f"""
    WITH all_rows AS (
        SELECT order_number, count(*) AS copies, count(DISTINCT machine_code) AS machines,
               {sql.sum_money(where=sql.IS_SHIPPED)} AS rev
        FROM order_book GROUP BY order_number),
    distinct_rows AS (
        SELECT order_number, count(*) AS variants, {sql.sum_money(where=sql.IS_SHIPPED)} AS rev
        FROM (SELECT DISTINCT * FROM order_book) GROUP BY order_number)
    SELECT order_number, copies, variants, machines,
           CAST(all_rows.rev - distinct_rows.rev AS DECIMAL(22, 2)) AS excess_rev
    FROM all_rows JOIN distinct_rows USING (order_number) WHERE order_number <> '' AND copies > 1
"""


def _connected_components_sql(links_query: str) -> str:
    """Build SQL that labels each member in ``links_query`` with the smallest member of its connected component."""
    return f"""(
        WITH RECURSIVE links AS (SELECT DISTINCT * FROM ({links_query}) AS given(member, link) WHERE member <> ''),
        edges AS (
            SELECT a.member, b.member AS other FROM links AS a JOIN links AS b USING (link) WHERE link <> ''),
        reached(member, other) AS (
            SELECT member, member FROM links
            UNION SELECT reached.member, edges.other FROM reached JOIN edges ON edges.member = reached.other)
        SELECT member, min(other) AS leader, count(*) AS group_size FROM reached GROUP BY member)"""


ORDER_IDENTITY_GROUPS = f"""
    SELECT member AS order_key, leader AS group_key, group_size
    FROM {_connected_components_sql(f"SELECT order_key, ddbh FROM raw_store UNION SELECT order_key, ddbh FROM {sql.KEYED_FEED}")}
    WHERE group_size > 1
"""

PRODUCT_IDENTITY_GROUPS = f"""
    SELECT product_name, leader AS group_name, group_size,
           CAST(sum(rev) OVER (PARTITION BY leader) AS DECIMAL(22, 2)) AS group_rev
    FROM (SELECT product_name, {sql.sum_money(where=sql.IS_SHIPPED)} AS rev FROM order_book GROUP BY product_name)
    JOIN {_connected_components_sql("SELECT product_name, ltrim(product_number, '0') FROM order_book")} ON member = product_name
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH paused AS (
        SELECT *, payment_time > lag(payment_time) OVER (PARTITION BY machine_code ORDER BY payment_time)
                                 + INTERVAL 120 SECOND AS follows_gap
        FROM {sql.SALES} WHERE payment_time IS NOT NULL AND machine_code <> '' AND product_name <> ''),
    bought AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY product_name) AS own_visits
        FROM (SELECT DISTINCT machine_code, product_name,
                     count(*) FILTER (follows_gap) OVER (PARTITION BY machine_code ORDER BY payment_time) AS visit
              FROM paused))
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS visits,
           count(*) * (SELECT count(DISTINCT (machine_code, visit)) FROM bought) / (a.own_visits * b.own_visits) AS lift
    FROM bought AS a JOIN bought AS b USING (machine_code, visit)
    WHERE a.product_name < b.product_name
    GROUP BY a.product_name, b.product_name, a.own_visits, b.own_visits HAVING count(*) >= 2
"""
