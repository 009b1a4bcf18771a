"""Current stock levels compared with recent demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions.clock import is_weekend, seconds_elapsed
from lanebook.functions.measures import (
    machine_label,
    nulls_last,
    collect_sorted_list,
    total,
)
from lanebook.functions.text import empty_to_null, strip
from lanebook.operators.book import (
    dated_sales,
    latest_day,
    named_products,
    recent_sales,
    with_location,
)
from lanebook.operators.keyed import join_null_safe, last_per_key, scalar_aggregate
from lanebook.operators.similar_names import nearest_names
from lanebook.schemas import LONG, STOCK
from lanebook.scratch import materialize

# The low-stock threshold as a fraction of capacity (inclusive), the sales lookback period, and the
# age after which a stock snapshot is stale.
LOW_STOCK_RATIO = 0.25
DEMAND_DAYS = 7
MAX_AGE_SECONDS = 300

SLOT_KEYS = ["machine_code", "product_code"]

# Stock and sales have no product code in common, so they are joined on the exact product name.
MACHINE_PRODUCT_KEYS = ["machine_code", "product_name"]

_COLUMN_RENAMES = {
    "jqbh": "machine_code",
    "spbh": "product_code",
    "spmc": "product_name",
    "kcsl": "remaining",
    "kcrl": "capacity",
}


def stock_readings(raw: DataFrame) -> DataFrame:
    """Keep the last record per refresh, machine and product code. Duplicates are not summed."""
    order_cols = [
        name for name in ("arrival_id", "page_id", "row_no") if name in raw.columns
    ]
    return last_per_key(
        raw.drop("dwmc").withColumnsRenamed(_COLUMN_RENAMES),
        [*SLOT_KEYS, "batch_seq"],
        order_cols,
    )


def filter_latest_refresh(df: DataFrame) -> DataFrame:
    """Return the rows with the highest ``batch_seq``."""
    return df.filter(F.col("batch_seq") == scalar_aggregate(df, F.max("batch_seq")))


def current_stock(raw: DataFrame) -> DataFrame:
    """Return the readings from the latest refresh, which supersedes earlier ones. Null quantities become 0."""
    readings = stock_readings(filter_latest_refresh(raw))
    return readings.select(*_COLUMN_RENAMES.values()).fillna(
        0, ["remaining", "capacity"]
    )


def with_label(stock: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each machine's ``label`` from the location lookup."""
    extra_cols = [name for name in stock.columns if name not in STOCK.names]
    return (
        with_location(stock, locations)
        .withColumn("label", machine_label())
        .select(*STOCK.names, *extra_cols)
    )


def classify_stock(
    stock: DataFrame, low_stock_ratio: float = LOW_STOCK_RATIO
) -> DataFrame:
    """Add ``stock_level``: out at exactly 0, low up to ``low_stock_ratio`` of a known capacity, otherwise ok."""
    is_low = F.try_divide("remaining", "capacity") <= low_stock_ratio
    level = F.when(F.col("remaining") == 0, "out").when(is_low, "low").otherwise("ok")
    return stock.withColumn("stock_level", level)


def _low_stock_order() -> list[Column]:
    return [F.col("remaining"), *nulls_last("product_code")]


def rank_low_stock(stock: DataFrame) -> DataFrame:
    """Add ``stock_rank``, ranking each machine's products by remaining units in ascending order."""
    machine_window = Window.partitionBy("machine_code").orderBy(*_low_stock_order())
    return stock.withColumn("stock_rank", F.row_number().over(machine_window))


def nest_stock(stock: DataFrame) -> DataFrame:
    """Nest labelled stock with ``sold7`` into one row per machine, listing the lowest-stock products first."""
    name = F.col("product_name").alias("name")
    product = F.struct(
        "product_code", name, "remaining", "capacity", "sold7", "stock_level"
    )
    products = collect_sorted_list(product, _low_stock_order()).alias("products")
    return classify_stock(stock).groupBy("machine_code", "label").agg(products)


def trailing_units_sold(book: DataFrame, days: int = DEMAND_DAYS) -> DataFrame:
    """Sum units sold (``sold7``) per machine and product over the ``days`` ending on the latest order date."""
    return (
        recent_sales(book, days)
        .groupBy(*MACHINE_PRODUCT_KEYS)
        .agg(total("quantity").alias("sold7"))
    )


def stock_with_sales(stock: DataFrame, book: DataFrame) -> DataFrame:
    """Add ``sold7`` to each stock row. Codes that share a name each get the full total; null names get 0."""
    with_sales = join_null_safe(
        stock, trailing_units_sold(book).dropna(), MACHINE_PRODUCT_KEYS
    )
    return with_sales.select(*stock.columns, F.zeroifnull("sold7").alias("sold7"))


def stock_view(raw: DataFrame, book: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the user-facing view of current stock, with machine labels and recent sales."""
    return stock_with_sales(with_label(current_stock(raw), locations), book)


def days_of_cover(view: DataFrame) -> DataFrame:
    """Estimate ``days_left`` until stockout at last week's sales rate, for products with recent sales.

    Sales are keyed by name, so stock is summed across a product's ``codes`` per machine. Negative stock counts as 0.
    """
    grouped = view.filter(F.col("sold7") > 0).groupBy(
        "machine_code", "label", "product_name", "sold7"
    )
    products = grouped.agg(
        F.count("*").alias("codes"),
        F.sum(F.greatest("remaining", F.lit(0))).alias("remaining"),
    )
    return products.withColumn(
        "days_left", F.col("remaining") / F.col("sold7") * DEMAND_DAYS
    )


def rolling_units_sold(book: DataFrame, days: int = DEMAND_DAYS) -> DataFrame:
    """Compute ``sold7`` for every date whose trailing window contains a sale, up to the latest order date.

    The sum changes only when a day's sales enter or leave the window, so it is a running total of those deltas.
    Dates between changes are exploded last, so no task has to buffer them.
    """
    daily_sales = (
        dated_sales(book)
        .filter(F.isnotnull("product_name"))
        .groupBy(*MACHINE_PRODUCT_KEYS, "order_date")
        .agg(total("quantity").alias("qty"))
    )

    def build_delta(offset_days: int, sign: int) -> Column:
        return F.struct(
            F.date_add("order_date", offset_days).alias("since"),
            F.lit(sign).alias("sign"),
        )

    running_window = Window.partitionBy(*MACHINE_PRODUCT_KEYS).orderBy("since")
    # Repartition before exploding each day into two deltas to avoid shuffling twice as many rows.
    periods = (
        daily_sales.repartition(*MACHINE_PRODUCT_KEYS)
        .select(
            *MACHINE_PRODUCT_KEYS,
            "qty",
            F.inline(F.array(build_delta(0, 1), build_delta(days, -1))),
        )
        .select(
            *MACHINE_PRODUCT_KEYS,
            "since",
            F.lead("since").over(running_window).alias("next_change"),
            F.sum("sign").over(running_window).alias("sales_days"),
            F.sum(F.col("sign") * F.col("qty")).over(running_window).alias("sold7"),
        )
        .withColumn(
            "through", F.least(F.date_sub("next_change", 1), latest_day(book).scalar())
        )
    )
    with_sales = periods.filter(
        (F.col("sales_days") > 0) & (F.col("since") <= F.col("through"))
    )
    return with_sales.select(
        *MACHINE_PRODUCT_KEYS,
        F.explode(F.sequence("since", "through")).alias("as_of"),
        "sold7",
    )


def restock_list(stock: DataFrame) -> DataFrame:
    """Return stock rows below capacity with their ``shortage`` and its totals per machine and per product."""
    shortage = F.col("capacity").cast(LONG) - F.col("remaining")
    below_capacity = stock.withColumn("shortage", shortage).filter(
        F.col("shortage") > 0
    )
    by_machine = below_capacity.groupBy("machine_code").agg(
        F.sum("shortage").alias("machine_shortage")
    )
    by_product = below_capacity.groupBy("product_code").agg(
        F.sum("shortage").alias("product_shortage")
    )
    return join_null_safe(
        join_null_safe(below_capacity, by_machine, ["machine_code"]),
        by_product,
        ["product_code"],
    )


def weekend_restock_plan(
    stock: DataFrame, book: DataFrame, weeks: int = 4
) -> DataFrame:
    """Return products stocked below their recent average Friday-to-Sunday demand, with the units ``to_load``."""
    demand = (
        recent_sales(book, 7 * weeks)
        .filter(is_weekend("order_date"))
        .groupBy(*MACHINE_PRODUCT_KEYS)
        .agg(F.ceil(total("quantity") / weeks).alias("weekend_demand"))
    )
    return (
        join_null_safe(stock, demand.dropna(), MACHINE_PRODUCT_KEYS, "inner")
        .withColumn("remaining", F.greatest("remaining", F.lit(0)))
        .withColumn("to_load", F.col("weekend_demand") - F.col("remaining"))
        .filter(F.col("to_load") > 0)
        .select(*SLOT_KEYS, "product_name", "remaining", "weekend_demand", "to_load")
    )


def with_freshness(
    snapshot: DataFrame, now: Column, max_age_seconds: int = MAX_AGE_SECONDS
) -> DataFrame:
    """Add ``age_seconds`` since ``refreshed_at`` and a ``stale`` flag, true if the age is null or over the limit."""
    with_age = snapshot.withColumn(
        "age_seconds", seconds_elapsed("refreshed_at", now).cast(LONG)
    )
    return with_age.withColumn(
        "stale", F.coalesce(F.col("age_seconds") > max_age_seconds, F.lit(True))
    )


def last_refresh_per_machine(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each machine's latest report time as ``refreshed_at``; null for machines found only in the lookup."""
    reports = raw.filter(F.isnotnull("jqbh")).select(
        F.col("jqbh").alias("machine_code"), "fetched_at"
    )
    all_machines = reports.unionByName(
        locations.select("machine_code"), allowMissingColumns=True
    )
    return all_machines.groupBy("machine_code").agg(
        F.max("fetched_at").alias("refreshed_at")
    )


def locations_from_inventory(raw: DataFrame) -> DataFrame:
    """Build a location lookup from each machine's latest non-blank site name in the stock feed."""
    sites = raw.groupBy(F.col("jqbh").alias("machine_code"), "dwmc").agg(
        F.max("arrival_id").alias("seen")
    )
    valid_sites = sites.withColumn("location", empty_to_null(strip("dwmc"))).dropna(
        subset=["machine_code", "location"]
    )
    return valid_sites.groupBy("machine_code").agg(
        F.max_by("location", "seen").alias("location")
    )


def complete_locations(
    locations: DataFrame, raw: DataFrame, book: DataFrame
) -> DataFrame:
    """Resolve each known machine's ``location`` and its ``origin``, and count the order rows it would backfill.

    The operator's lookup takes precedence over the vendor's site names.
    """
    lookup = locations.select("machine_code", empty_to_null("location").alias("listed"))
    sites = locations_from_inventory(raw).withColumnRenamed("location", "site")
    blank_counts = book.groupBy("machine_code").agg(
        F.count_if(F.col("location") == "").alias("blank_lines")
    )
    origin = (
        F.when(F.isnotnull("listed"), "lookup")
        .when(F.isnotnull("site"), "stock")
        .otherwise("none")
    )
    machines = lookup.join(sites, "machine_code", "full").join(
        blank_counts, "machine_code", "full"
    )
    return machines.select(
        "machine_code",
        F.coalesce("listed", "site", F.lit("")).alias("location"),
        origin.alias("origin"),
        F.zeroifnull(F.when(origin != "none", F.col("blank_lines"))).alias(
            "lines_filled"
        ),
    )


def fill_blank_locations(book: DataFrame, locations: DataFrame) -> DataFrame:
    """Backfill empty locations in the order book from the lookup. Existing locations are preserved."""
    joined = with_location(book.withColumnRenamed("location", "recorded"), locations)
    return joined.withColumn(
        "location", F.coalesce(empty_to_null("recorded"), "location")
    ).select(*book.columns)


def sold_but_not_stocked(
    stock: DataFrame, book: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Return recent sales that match no stock row by name, with the closest name stocked in the same machine."""
    stocked = materialize(stock.select(*MACHINE_PRODUCT_KEYS).dropna().distinct())
    unmatched = materialize(
        named_products(trailing_units_sold(book)).join(
            stocked, MACHINE_PRODUCT_KEYS, "left_anti"
        )
    )
    best_matches = nearest_names(
        unmatched, stocked, "machine_code", "product_name", max_edits
    )
    return unmatched.join(best_matches, MACHINE_PRODUCT_KEYS, "left").select(
        *MACHINE_PRODUCT_KEYS,
        "sold7",
        F.col("similar_name").alias("suggested_name"),
        "distance",
    )
