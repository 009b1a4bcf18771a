"""DuckDB SQL equivalents of the queries in ``plans.stock``."""

from lanebook.plans import common_sql as sql

_CURRENT_STOCK = sql.current_stock()
_NON_NULL_READINGS = f"(SELECT * FROM {sql.OBSERVATIONS} WHERE kcsl IS NOT NULL)"
_HISTORY_WINDOW = (
    "history AS (PARTITION BY machine_code, product_code ORDER BY batch_seq)"
)

REFRESH_STOCK_SNAPSHOT = f"SELECT *, {sql.STOCK_REFRESHED_AT} AS refreshed_at FROM {sql.stock_view(_CURRENT_STOCK)}"

DASHBOARD_STOCK_CARDS = f"""
    SELECT machine_code, label,
           list(struct_pack(product_code, name := product_name, remaining, capacity, sold7,
                            stock_level := {sql.STOCK_LEVEL}) ORDER BY remaining, product_code) AS products
    FROM {sql.stock_view(_CURRENT_STOCK)} GROUP BY machine_code, label
"""

LOW_STOCK_RANKING = f"""
    SELECT *, {sql.STOCK_LEVEL} AS stock_level,
           CAST(row_number() OVER (PARTITION BY machine_code ORDER BY remaining, product_code) AS INTEGER)
           AS stock_rank
    FROM {_CURRENT_STOCK}
"""

TRAILING_UNITS_SOLD = f"SELECT * FROM {sql.last_week_units()}"

ROLLING_UNITS_SOLD = f"""
    SELECT machine_code, product_name, as_of, {sql.total()} AS sold7
    FROM (SELECT *, order_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS as_of FROM {sql.DATED_SALES})
    WHERE product_name IS NOT NULL AND as_of <= {sql.LATEST_DAY} GROUP BY ALL
"""

DAYS_OF_COVER = f"""
    SELECT *, remaining / (sold7 / 7) AS days_left
    FROM (SELECT machine_code, label, product_name, sold7, count(*) AS codes,
                 {sql.total("greatest(remaining, 0)")} AS remaining
          FROM {sql.stock_view(_CURRENT_STOCK)} WHERE sold7 > 0 GROUP BY ALL)
"""

RESTOCK_LIST = f"""
    SELECT *, CAST(sum(shortage) OVER (PARTITION BY machine_code) AS BIGINT) AS machine_shortage,
           CAST(sum(shortage) OVER (PARTITION BY product_code) AS BIGINT) AS product_shortage
    FROM (SELECT *, CAST(capacity AS BIGINT) - remaining AS shortage FROM {sql.with_label(_CURRENT_STOCK)})
    WHERE shortage > 0
"""

WEEKEND_RESTOCK_PLAN = f"""
    WITH demand AS (
        SELECT machine_code, product_name, CAST(ceil({sql.total()} / 4) AS BIGINT) AS weekend_demand
        FROM {sql.SALES} WHERE order_date > {sql.LATEST_DAY} - 28 AND isodow(order_date) >= 5 GROUP BY ALL)
    SELECT machine_code, product_code, product_name, remaining, weekend_demand, weekend_demand - remaining AS to_load
    FROM (SELECT * REPLACE (greatest(remaining, 0) AS remaining) FROM {_CURRENT_STOCK})
    JOIN demand USING (machine_code, product_name)
    WHERE weekend_demand > remaining
"""

STOCK_FRESHNESS = """
    WITH refreshed AS (
        SELECT jqbh AS machine_code, max(fetched_at) AS refreshed_at
        FROM stock_feed WHERE jqbh IS NOT NULL GROUP BY ALL),
    aged AS (
        SELECT machine_code, refreshed_at,
               (epoch_us((SELECT max(fetched_at) FROM stock_feed)) - epoch_us(refreshed_at)) // 1000000 AS age_seconds
        FROM refreshed FULL JOIN machine_locations USING (machine_code))
    SELECT *, refreshed_at IS NULL OR age_seconds > 300 AS stale FROM aged
"""

LOCATIONS_FROM_INVENTORY = f"""
    SELECT jqbh AS machine_code, arg_max({sql.strip("dwmc")}, arrival_id) AS location
    FROM stock_feed WHERE jqbh IS NOT NULL AND {sql.strip("dwmc")} <> '' GROUP BY jqbh
"""

FILL_LOCATIONS_FROM_STOCK = f"""
    WITH offers AS (
        SELECT machine_code, location, 'lookup' AS origin, 1 AS priority FROM machine_locations WHERE location <> ''
        UNION SELECT *, 'stock', 2 FROM ({LOCATIONS_FROM_INVENTORY})
        UNION SELECT machine_code, '', 'none', 3 FROM machine_locations
        UNION SELECT machine_code, '', 'none', 3 FROM order_book
        UNION SELECT jqbh, '', 'none', 3 FROM stock_feed WHERE jqbh IS NOT NULL)
    SELECT machine_code, location, origin,
           (SELECT count(*) FROM order_book AS line
            WHERE line.machine_code = offers.machine_code AND line.location = '' AND origin <> 'none') AS lines_filled
    FROM offers QUALIFY row_number() OVER (PARTITION BY machine_code ORDER BY priority) = 1
"""

# DuckDB's Levenshtein distance counts bytes, so map each pair of names to single-byte characters first.
SOLD_BUT_NOT_STOCKED = f"""
    WITH stock AS {_CURRENT_STOCK},
    unmatched AS (
        SELECT * FROM {sql.last_week_units()} ANTI JOIN stock USING (machine_code, product_name)
        WHERE product_name <> ''),
    pairs AS (
        SELECT machine_code, unmatched.product_name, stock.product_name AS suggested_name,
               lower(unmatched.product_name) AS sold, lower(stock.product_name) AS stocked,
               array_to_string(list_distinct(string_split(sold || stocked, '')), '') AS letters,
               array_to_string(list_transform(range(1, 128), lambda code: chr(CAST(code AS INTEGER))), '') AS bytes
        FROM unmatched JOIN stock USING (machine_code)),
    closest AS (
        SELECT machine_code, product_name, suggested_name,
               CAST(levenshtein(translate(sold, letters, bytes), translate(stocked, letters, bytes)) AS INTEGER)
               AS distance
        FROM pairs WHERE distance <= 3
        QUALIFY row_number() OVER (PARTITION BY machine_code, product_name ORDER BY distance, suggested_name) = 1)
    SELECT * FROM unmatched LEFT JOIN closest USING (machine_code, product_name)
"""

STOCK_MOVEMENTS = f"""
    WITH steps AS (
        SELECT *, lag(kcsl) OVER history AS opening, lag(fetched_at) OVER history AS opened_at
        FROM {_NON_NULL_READINGS} WINDOW {_HISTORY_WINDOW}),
    balanced AS (
        SELECT step.machine_code, product_code, batch_seq, opening, kcsl AS closing, {sql.total()} AS sold
        FROM steps AS step LEFT JOIN {sql.SALES} AS sale
          ON sale.machine_code = step.machine_code AND sale.product_name = step.product_name
         AND payment_time > {sql.local_time("opened_at")} AND payment_time <= {sql.local_time("fetched_at")}
        GROUP BY ALL)
    SELECT *, sold + closing - opening AS unexplained,
           CASE WHEN unexplained > 0 THEN 'refill' ELSE 'loss' END AS movement
    FROM balanced WHERE unexplained <> 0
"""

REFILL_VISITS = f"""
    WITH steps AS (
        SELECT *, lag(greatest(kcsl, 0)) OVER history AS opening, lag(fetched_at) OVER history AS opened_at
        FROM {_NON_NULL_READINGS} WINDOW {_HISTORY_WINDOW} QUALIFY opening IS NOT NULL),
    products AS (
        SELECT machine_code, batch_seq, product_name, min(fetched_at) AS seen_at, sum(opening) AS opening,
               sum(greatest(kcsl, 0)) AS closing,
               max([{sql.local_time("opened_at")}, {sql.local_time("fetched_at")}]) AS period
        FROM steps GROUP BY machine_code, batch_seq, product_name, if(product_name IS NULL, product_code, '')),
    refills AS (
        SELECT *, closing - opening + (
            SELECT {sql.total()} FROM {sql.SALES} AS sale
            WHERE sale.machine_code = products.machine_code AND sale.product_name = products.product_name
              AND payment_time > period[1] AND payment_time <= period[2]) AS added
        FROM products),
    visits AS (
        SELECT machine_code, batch_seq, min(seen_at) AS seen_at, count(*) AS products,
               {sql.total("added")} AS units_added, count(*) FILTER (opening = 0) AS were_sold_out
        FROM refills WHERE added > 0 GROUP BY ALL)
    SELECT *, epoch(seen_at - lag(seen_at) OVER (PARTITION BY machine_code ORDER BY batch_seq)) / 3600
              AS hours_since_last
    FROM visits
"""

STOCK_LIST_CHANGES = f"""
    WITH entries AS {sql.OBSERVATIONS},
    successive AS (
        SELECT machine_code, batch_seq AS later,
               lag(batch_seq) OVER (PARTITION BY machine_code ORDER BY batch_seq) AS earlier
        FROM entries GROUP BY machine_code, batch_seq QUALIFY earlier IS NOT NULL),
    old AS (SELECT * FROM successive JOIN entries USING (machine_code) WHERE batch_seq = earlier),
    new AS (SELECT * FROM successive JOIN entries USING (machine_code) WHERE batch_seq = later)
    SELECT machine_code, product_code, later AS batch_seq,
           CASE WHEN old.batch_seq IS NULL THEN 'added' WHEN new.batch_seq IS NULL THEN 'removed'
                WHEN old.product_name IS DISTINCT FROM new.product_name THEN 'renamed' END AS change,
           old.product_name AS old_name, new.product_name AS new_name
    FROM old FULL JOIN new USING (machine_code, product_code, later) WHERE change IS NOT NULL
"""

CAPACITY_AUDIT = f"""
    WITH readings AS {_NON_NULL_READINGS},
    recent AS (
        SELECT * FROM readings WHERE NOT EXISTS (
            FROM readings AS later
            WHERE later.machine_code = readings.machine_code AND later.product_code = readings.product_code
              AND later.batch_seq > readings.batch_seq AND later.kcrl IS DISTINCT FROM readings.kcrl)),
    products AS (
        SELECT machine_code, product_code, last(kcrl ORDER BY batch_seq) AS capacity, max(kcsl) AS most_seen,
               count(*) FILTER (kcsl > opening) AS refills
        FROM (SELECT *, lag(kcsl) OVER history AS opening FROM recent WINDOW {_HISTORY_WINDOW}) GROUP BY ALL)
    SELECT *, CASE WHEN capacity IS NULL OR capacity <= 0 THEN 'missing' WHEN most_seen > capacity THEN 'exceeded'
                   WHEN refills > 0 AND most_seen / capacity < 0.5 THEN 'oversized' END AS finding
    FROM products WHERE finding IS NOT NULL
"""

STOCKOUT_EPISODES = f"""
    WITH numbered AS (
        SELECT *, lead(fetched_at) OVER history AS next_fetched_at,
               row_number() OVER history
               - row_number() OVER (PARTITION BY machine_code, product_code, kcsl = 0 ORDER BY batch_seq) AS island
        FROM {_NON_NULL_READINGS} WINDOW {_HISTORY_WINDOW}),
    episodes AS (
        SELECT machine_code, product_code, min(batch_seq) AS first_batch_seq,
               first(product_name ORDER BY batch_seq) AS product_name,
               first(fetched_at ORDER BY batch_seq) AS started_at,
               last(next_fetched_at ORDER BY batch_seq) AS ended_at, count(*) AS readings,
               (epoch_us(coalesce(ended_at, last(fetched_at ORDER BY batch_seq))) - epoch_us(started_at)) / 3600e6
               AS hours
        FROM numbered WHERE kcsl = 0 GROUP BY machine_code, product_code, island)
    SELECT *, hours / 672 * (
        SELECT CAST({sql.sum_money()} AS DOUBLE) FROM {sql.SALES} AS sale
        WHERE sale.machine_code = episodes.machine_code AND sale.product_name = episodes.product_name
          AND {sql.local_date("started_at")} - order_date BETWEEN 1 AND 28) AS lost_revenue
    FROM episodes
"""

STOCK_AT_FAILED_ORDERS = f"""
    WITH failed AS MATERIALIZED (
        SELECT *, row_number() OVER () AS line FROM order_book
        WHERE shipping_status = 'Shipment failed' AND payment_time IS NOT NULL)
    SELECT order_number, payment_time, machine_code, product_name, kcsl AS remaining, fetched_at AS observed_at,
           CASE WHEN kcsl IS NULL THEN 'unknown' WHEN kcsl <= 0 THEN 'empty' ELSE 'stocked' END AS cause
    FROM failed LEFT JOIN stock_feed
      ON jqbh = machine_code AND spmc = product_name AND kcsl IS NOT NULL
     AND {sql.local_time("fetched_at")} <= payment_time
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY {sql.local_time("fetched_at")} DESC, arrival_id DESC) = 1
"""
